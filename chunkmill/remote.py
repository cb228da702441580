"""Calling outside services from tasks: the transport, retries and quotas."""

from __future__ import annotations

import json
import os
import random
import time
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

# Anything that answers a JSON request: an ``Endpoint``, or a function around a vendor's own client.
Service = Callable[[dict[str, Any]], dict[str, Any]]

# Progress is stored whenever each calling core has made about this many calls, which bounds what a crash repeats.
CALLS_PER_CORE_AND_SLICE = 64


class UnfinishedWorkError(RuntimeError):
    """Some calls failed every attempt. All other work is stored, and the same run started again does the rest."""


@dataclass(frozen=True)
class Endpoint:
    """A service at a URL. Its key is read from the executor's environment, so it never travels in a task.

    The key is sent as a bearer token, or as it is in ``key_header``.
    """

    url: str
    key_variable: str | None = None
    key_header: str | None = None
    timeout_seconds: float = 120.0

    def __call__(self, body: dict[str, Any]) -> dict[str, Any]:
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.key_variable:
            key = os.environ[self.key_variable]
            header = (
                (self.key_header, key)
                if self.key_header
                else ("Authorization", f"Bearer {key}")
            )
            request.add_unredirected_header(*header)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)


def extract_in_request_order(
    results: Sequence[dict[str, Any]], field: str, n_inputs: int
) -> list[Any]:
    """One field of each result, by the ``index`` of its input. A service need not keep the order."""
    ordered = sorted(results, key=lambda result: result["index"])
    if [result["index"] for result in ordered] != list(range(n_inputs)):
        raise ValueError(
            f"the service did not give exactly one result for each of {n_inputs} inputs"
        )
    return [result[field] for result in ordered]


class CallOutcome(NamedTuple):
    value: Any
    error: Exception | None
    attempts: int
    waited_seconds: float


@dataclass(frozen=True)
class RetryPolicy:
    """Waits double from ``first_wait`` seconds, and jitter of up to half keeps tasks from calling in step."""

    attempts: int = 6
    first_wait: float = 5.0
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("there must be at least one attempt")

    def attempt(self, function: Callable[..., Any], *arguments: Any) -> CallOutcome:
        """Call until it works or the attempts are used up, and tell how that went."""
        waits = [0.0] + [
            self.first_wait * 2**n * random.uniform(1, 1.5)
            for n in range(self.attempts - 1)
        ]
        for number, wait in enumerate(waits, start=1):
            if wait:
                self.sleep(wait)
            try:
                return CallOutcome(
                    function(*arguments), None, number, sum(waits[:number])
                )
            except Exception as error:
                last_error = error
        return CallOutcome(None, last_error, self.attempts, sum(waits))

    def call(self, function: Callable[..., Any], *arguments: Any) -> Any:
        """Like ``attempt``, but return the value or raise the last error."""
        outcome = self.attempt(function, *arguments)
        if outcome.error is not None:
            raise outcome.error
        return outcome.value


@dataclass(frozen=True)
class Quota:
    """A service's limits for a whole job. The calls are made by ``n_tasks`` tasks, which share the limits equally."""

    n_tasks: int | None
    requests_per_minute: float = float("inf")
    tokens_per_minute: float = float("inf")
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if (
            min(self.requests_per_minute, self.tokens_per_minute) < float("inf")
            and not self.n_tasks
        ):
            raise ValueError("a limited quota needs the number of tasks that share it")

    @contextmanager
    def request(self, n_tokens: int = 0) -> Iterator[None]:
        """Hold the task after a request, failed or not, until its share of the quota has paid for it."""
        minutes = (self.n_tasks or 1) * max(
            1 / self.requests_per_minute, n_tokens / self.tokens_per_minute
        )
        paid_at = time.monotonic() + 60 * minutes
        try:
            yield
        finally:
            self.sleep(max(paid_at - time.monotonic(), 0))


NO_QUOTA = Quota(n_tasks=None)
