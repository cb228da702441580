"""Format conversations for training and compute each turn's offsets, treating the chat template as a black box.

A template is any function from a list of turns to a string. It is applied to successive prefixes of a
conversation, and the text each call appends is that turn's span. Two more calls, with different placeholders
for the turn's text, locate the text within the span. If a later call changes earlier output, the template
rewrites history, and the affected spans are excluded from the loss mask.

This requires the whole conversation and is quadratic in the number of turns. With a local template, a long
conversation is instead rendered in parts, with adjacent turns as context. The parts concatenate to the same text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chunkmill.cluster import join_skewed, checkpoint_and_measure
from chunkmill.llm.distributed import with_running_totals


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

_OFFSET_FIELDS = dict.fromkeys(["start", "end", "text_start", "text_end"], pa.int64())
_TURN_SPAN_TYPE = pa.struct(
    {"role": pa.string(), **_OFFSET_FIELDS, "in_loss": pa.bool_()}
)
_RENDERED_SCHEMA = pa.schema(
    {
        "formatted": pa.string(),
        "turns": pa.list_(_TURN_SPAN_TYPE),
        "rewrites_history": pa.bool_(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)

# Escaping inserts a backslash after the first character of a control token, even if it is already escaped.
_TO_ESCAPE = re.compile(r"<(?=\\*/?s>)|\[(?=\\*(?:/?INST|ROLE)\])")
_ESCAPED = re.compile(rf"({_TO_ESCAPE.pattern})\\")
_TURN_PATTERN = re.compile(
    r"(?:\[ROLE\](?P<role>.*?))?\[INST\](?P<said>.*?)\[/INST\]|(?P<answer>.*?)</s>",
    re.DOTALL,
)


def escape(text: str) -> str:
    """Escape the template's control tokens, leaving all other text unchanged."""
    # Each text is escaped again for every later prefix, and a character check is much cheaper than the regex.
    return _TO_ESCAPE.sub(r"\g<0>\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def instruction_template(turns: Sequence[Turn]) -> str:
    """Format turns as ``<s>[INST]question[/INST]answer</s>``. Roles other than user and assistant get a ``[ROLE]`` tag."""
    pieces = ["<s>"]
    for role, text in turns:
        if role == "assistant":
            pieces.append(f"{escape(text)}</s>")
        else:
            label = "" if role == "user" else f"[ROLE]{escape(role)}"
            pieces.append(f"{label}[INST]{escape(text)}[/INST]")
    return "".join(pieces)


def parse_instructions(formatted: str) -> list[Turn]:
    """Parse the output of ``instruction_template`` back into turns."""
    return [
        (
            Turn("assistant", unescape(match["answer"]))
            if match["said"] is None
            else Turn(
                "user" if match["role"] is None else unescape(match["role"]),
                unescape(match["said"]),
            )
        )
        for match in _TURN_PATTERN.finditer(formatted.removeprefix("<s>"))
    ]


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix of two strings, using binary search."""
    if right.startswith(left):
        return len(left)
    low, high = 0, min(len(left), len(right))
    while low < high:
        mid = (low + high + 1) // 2
        if right.startswith(left[low:mid], low):
            low = mid
        else:
            high = mid - 1
    return low


def render(
    turns: Sequence[Turn],
    template: Template,
    loss_roles: Sequence[str] = ("assistant",),
) -> dict:
    """Return a conversation's ``formatted`` text, the spans of its ``turns`` and the ``rewrites_history`` flag."""
    formatted, spans, valid_spans = "", [], []
    for turn_index, turn in enumerate(turns):
        previous = formatted
        formatted = template(turns[: turn_index + 1])
        start = _common_prefix_length(previous, formatted)
        while valid_spans and valid_spans[-1]["text_end"] > start:
            valid_spans.pop().update(dict.fromkeys(_OFFSET_FIELDS), in_loss=False)
        # An end token emitted only after the last turn moves with each new turn. This does not count as a rewrite.
        if valid_spans:
            valid_spans[-1]["end"] = min(valid_spans[-1]["end"], start)

        probe_a, probe_b = (
            template([*turns[:turn_index], Turn(turn.role, placeholder)])
            for placeholder in "01"
        )
        text_start = min(_common_prefix_length(probe_a, probe_b), len(formatted))
        text_end = max(
            len(formatted)
            - _common_prefix_length(
                probe_a[text_start:][::-1], probe_b[text_start:][::-1]
            ),
            text_start,
        )
        offsets = dict(
            zip(
                _OFFSET_FIELDS,
                (min(start, text_start), len(formatted), text_start, text_end),
            )
        )
        spans.append({"role": turn.role, **offsets, "in_loss": turn.role in loss_roles})
        valid_spans.append(spans[-1])
    return {
        "formatted": formatted,
        "turns": spans,
        "rewrites_history": len(valid_spans) < len(spans),
    }


def render_part(
    turns: Sequence[Turn],
    prev_turn: Turn | None,
    next_turn: Turn | None,
    template: Template,
    loss_roles: Sequence[str],
) -> dict:
    """Render one part of a conversation, using ``prev_turn`` and ``next_turn`` as context when present."""
    if prev_turn is None and next_turn is None:
        return render(turns, template, loss_roles)
    rendered = render(
        [*filter(None, [prev_turn]), *turns, *filter(None, [next_turn])],
        template,
        loss_roles,
    )
    if rendered["rewrites_history"]:
        raise ValueError("the template rewrites history, so it is not local")
    spans = rendered["turns"][prev_turn is not None :][: len(turns)]
    start = spans[0]["start"]
    end = rendered["turns"][-1]["start"] if next_turn else None
    relative_spans = [
        span | {name: span[name] - start for name in _OFFSET_FIELDS} for span in spans
    ]
    return rendered | {
        "formatted": rendered["formatted"][start:end],
        "turns": relative_spans,
    }


def format_conversations(
    turns: DataFrame,
    template: Template = instruction_template,
    loss_roles: Sequence[str] = ("assistant",),
    is_local: bool | None = None,
    max_turns: int = 512,
    max_chars: int = 1 << 20,
) -> DataFrame:
    """Build one training example per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_parts``, the ``formatted`` text, ``rewrites_history`` and ``turns``, which
    holds each turn's role, span, text span and ``in_loss`` flag. Offsets are in code points, and are null for
    a rewritten turn.

    Concatenating a conversation's parts in order always gives the template's output for all its turns. There is one
    part unless the template ``is_local``, meaning each turn's output depends only on that turn and the previous one,
    as in the default template. Long conversations are then split into parts that are rendered in parallel. A turn's
    size is the larger of its fractions of ``max_turns`` and ``max_chars``, and offsets are relative to the part.

    A null text or role is treated as empty, and texts are never split or truncated. Rows with a null ``turn`` sort
    last, ties are broken by role and text, and duplicate rows are kept. Rows with a null ``conv_id`` are
    dropped. Other columns are ignored, and empty input produces empty output.
    """
    if max_turns < 1 or max_chars < 1:
        raise ValueError("max_turns and max_chars must be at least 1")
    order_cols = ["is_unnumbered", "turn", "role", "text"]
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # Turn sizes are scaled to integer units and capped at one part, so part numbers have no gaps.
    units_per_part = max_turns * max_chars
    turn_units = F.greatest(
        F.least(F.length("text"), F.lit(max_chars)).cast("long") * max_turns,
        F.lit(max_chars),
    )
    n_parts = F.ceil(F.sum(turn_units) / units_per_part).alias("n_parts")
    sorted_turns = F.sort_array(F.collect_list(F.struct(*order_cols))).alias("said")
    parts = None
    if template is instruction_template if is_local is None else is_local:
        long_convs = checkpoint_and_measure(
            rows.groupBy("conv_id").agg(n_parts).where(F.col("n_parts") > 1)
        )
        if long_convs.n_rows:
            with_totals = with_running_totals(
                join_skewed(rows, long_convs, ["conv_id"]),
                order_cols,
                ["conv_id"],
                filled=turn_units,
            )
            part = (F.ceil(F.col("filled") / units_per_part) - 1).alias("part")
            parts = (
                with_totals.groupBy("conv_id", part, "n_parts")
                .agg(sorted_turns)
                .checkpoint()
            )
            rows = join_skewed(rows, long_convs, ["conv_id"], "left_anti")

    examples = rows.groupBy("conv_id").agg(sorted_turns)
    null_turn = F.lit(None).cast(examples.schema["said"].dataType.elementType)
    single_part_cols = {
        "part": F.lit(0).cast("long"),
        "n_parts": F.lit(1).cast("long"),
        "before": null_turn,
        "after": null_turn,
    }
    examples = examples.withColumns(single_part_cols)
    if parts is not None:
        prev_turns = parts.select(
            "conv_id",
            (F.col("part") + 1).alias("part"),
            F.element_at("said", -1).alias("before"),
        )
        next_turns = parts.select(
            "conv_id",
            (F.col("part") - 1).alias("part"),
            F.element_at("said", 1).alias("after"),
        )
        with_context = parts.join(prev_turns, ["conv_id", "part"], "left").join(
            next_turns, ["conv_id", "part"], "left"
        )
        examples = examples.unionByName(with_context)

    def to_turn(row: dict | None) -> Turn | None:
        return row and Turn(row["role"], row["text"])

    @F.arrow_udf(from_arrow_schema(_RENDERED_SCHEMA))
    def render_udf(
        conversations: pa.Array, prev_rows: pa.Array, next_rows: pa.Array
    ) -> pa.Array:
        part_args = (
            (
                list(map(to_turn, turn_rows.as_py())),
                to_turn(prev_row.as_py()),
                to_turn(next_row.as_py()),
            )
            for turn_rows, prev_row, next_row in zip(
                conversations, prev_rows, next_rows
            )
        )
        return pa.array(
            [render_part(*args, template, loss_roles) for args in part_args],
            pa.struct(_RENDERED_SCHEMA),
        )

    rendered = examples.withColumn("rendered", render_udf("said", "before", "after"))
    return rendered.select("conv_id", "part", "n_parts", "rendered.*")


def _digest_conversation(conv_id: int, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {
        "conv_id": conv_id,
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        for role, text in parse_instructions(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in filter(itemgetter("in_loss"), part["turns"]):
            text = unescape(part["formatted"][span["text_start"] : span["text_end"]])
            loss_hash.update(text.encode())
            totals["loss_chars"] += len(text)
        totals["formatted_chars"] += len(part["formatted"])
        totals["rewrites_history"] |= part["rewrites_history"]
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse examples formatted with ``instruction_template`` so they can be audited against their source.

    Returns, per conversation, the count and SHA-256 of its turns (role and text on separate lines), and the length
    and SHA-256 of the unescaped text included in the loss. Hashing is sequential, so the parts of a long
    conversation are streamed in order, one batch at a time.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        digests = (
            _digest_conversation(conv_id, conv_parts)
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(batch_rows, _DIGEST_SCHEMA)

    is_single_part = F.col("n_parts") == 1
    sorted_parts = (
        examples.where(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = from_arrow_schema(_DIGEST_SCHEMA)
    return (
        examples.where(is_single_part)
        .mapInArrow(digest_batches, schema)
        .unionByName(sorted_parts.mapInArrow(digest_batches, schema))
    )
