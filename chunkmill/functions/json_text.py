"""A strict JSON parser for the few inputs that Spark's parser rejects or would alter.

Spark's parser limits nesting depth and number length, and reformats numbers that it reads as strings.
"""

from __future__ import annotations

import json
import re
from typing import Any

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NAME = re.compile(rf"[ \t\r\n]*+({_STRING})[ \t\r\n]*+:")
_VALUE = re.compile(
    r"[ \t\r\n]*+(?P<value>(?P<empty>\[[ \t\r\n]*+\]|\{[ \t\r\n]*+\})|(?P<opening>[\[{])"
    rf"|(?P<literal>{_STRING}|true|false|null)|-?(?:0|[1-9][0-9]*+)(?P<decimals>(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?))"
)
_AFTER_VALUE = re.compile(r"[ \t\r\n]*+([,\]}]|\Z)")


class JsonInteger(float):
    """A JSON number with no fraction or exponent. Stored as a float so that literals of any length can be parsed."""


class JsonObject(dict):
    """A JSON object that records each value's span in the source text in ``written``."""

    def __init__(self) -> None:
        super().__init__()
        self.written: dict[str, slice] = {}


def read_json(text: str) -> Any:
    """Parse a single JSON value, raising ``ValueError`` on invalid input. Duplicate keys keep the last value.

    Uses an explicit stack instead of recursion, so nesting depth is unlimited.
    """

    def expect(pattern: re.Pattern, position: int) -> re.Match:
        if match := pattern.match(text, position):
            return match
        raise ValueError(f"invalid JSON at character {position}")

    stack, position = [], 0
    while True:
        key = None
        if stack and isinstance(stack[-1][0], JsonObject):
            match = expect(_NAME, position)
            key, position = json.loads(match[1]), match.end()
        match = expect(_VALUE, position)
        start, position = match.span("value")
        if match["opening"] or match["empty"]:
            value = [] if text[start] == "[" else JsonObject()
        elif match["literal"]:
            value = json.loads(match["literal"])
        else:
            value = (
                float(match["value"])
                if match["decimals"]
                else JsonInteger(match["value"])
            )
        if match["opening"]:
            stack.append((value, key, start))
            continue

        # Add the parsed value to its parent, then pop every container that closes after it.
        while True:
            match = expect(_AFTER_VALUE, position)
            container = stack[-1][0] if stack else None
            if isinstance(container, JsonObject):
                container[key], container.written[key], valid_delimiters = (
                    value,
                    slice(start, position),
                    (",", "}"),
                )
            elif stack:
                container.append(value)
                valid_delimiters = (",", "]")
            else:
                valid_delimiters = ("",)
            if match[1] not in valid_delimiters:
                raise ValueError(f"invalid JSON at character {position}")
            if not stack:
                return value
            position = match.end()
            if match[1] == ",":
                break
            value, key, start = stack.pop()
