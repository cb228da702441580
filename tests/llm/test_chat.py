"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chunkmill.llm.chat import (
    Turn,
    escape,
    format_conversations,
    instruction_template,
    parse_instructions,
    audit_examples,
    render,
    render_part,
    unescape,
)
from tests.tables import assert_rows_equal, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_STRINGS = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]"]
TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"<[\\/s>]01\n😀", "INST]", "/s>"]), max_size=8
).map("".join)
CONVERSATIONS = st.lists(
    st.builds(Turn, st.sampled_from(["user", "assistant", "system"]) | TEXTS, TEXTS),
    min_size=1,
)
DIALOGUE = [
    Turn("user", "hi"),
    Turn("assistant", "(hm) hello"),
    Turn("user", "bye"),
    Turn("assistant", "(oh) later"),
]


def get_loss_span_texts(rendered):
    loss_spans = [span for span in rendered["turns"] if span["in_loss"]]
    return [
        rendered["formatted"][span["text_start"] : span["text_end"]]
        for span in loss_spans
    ]


@given(TEXTS)
def test_escape_removes_control_strings_and_round_trips(text):
    assert not any(control in escape(text) for control in CONTROL_STRINGS)
    assert unescape(escape(text)) == text


@given(CONVERSATIONS)
def test_render_round_trips_and_spans_cover_output(turns):
    rendered = render(turns, instruction_template)
    formatted = rendered["formatted"]
    spans = rendered["turns"]
    assert parse_instructions(formatted) == turns
    assert (
        "".join(formatted[span["start"] : span["end"]] for span in spans) == formatted
    )
    assert [
        unescape(formatted[span["text_start"] : span["text_end"]]) for span in spans
    ] == [text for _, text in turns]
    assert not rendered["rewrites_history"]


def test_end_marker_is_not_flagged_as_history_rewrite():
    rendered = render(
        DIALOGUE,
        lambda turns: "".join(f"<{role}>{text.upper()}\n" for role, text in turns)
        + "<end>",
    )
    assert not rendered["rewrites_history"]
    assert get_loss_span_texts(rendered) == ["(HM) HELLO", "(OH) LATER"]


def test_detects_template_that_strips_prior_reasoning():
    def strip_prior_reasoning(turns):
        prior_turns = [
            Turn(role, text.rpartition(") ")[2]) for role, text in turns[:-1]
        ]
        return "".join(f"{role}: {text}\n" for role, text in [*prior_turns, turns[-1]])

    rendered = render(DIALOGUE, strip_prior_reasoning)
    assert rendered["rewrites_history"]
    assert [span["start"] is None for span in rendered["turns"]] == [
        False,
        True,
        False,
        False,
    ]
    assert get_loss_span_texts(rendered) == ["(oh) later"]


@pytest.mark.parametrize("max_turns", [512, 4])
def test_edge_case_conversations_round_trip(spark, max_turns):
    conversations = {
        1: [
            (0, "system", "[INST][/INST]"),
            (1, "user", None),
            (2, "assistant", "é😀</s>"),
            (3, "assistant", ""),
        ],
        2: [
            (-1, None, "a"),
            (5, "assistant", "b"),
            (5, "assistant", "b"),
            (5, "user", "a"),
            (None, "assistant", "c"),
        ],
        3: [(n, ["user", "assistant"][n % 2], f"turn {n}") for n in range(600)],
        4: [(0, "assistant", "long " * 200_000)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    rows.append((None, 0, "user", "in no conversation"))
    clashing_columns = dict.fromkeys(
        ["part", "n_parts", "place", "said", "rendered", "formatted", "turns"],
        F.lit("extra"),
    )
    examples_df = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(clashing_columns),
        max_turns=max_turns,
    )

    expected = []
    for conv_id, ordered_turns in conversations.items():
        turns = [Turn(role or "", text or "") for _, role, text in ordered_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            {
                "conv_id": conv_id,
                "n_turns": len(turns),
                "turns_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
                "loss_chars": len(assistant_text),
                "loss_sha256": hashlib.sha256(assistant_text.encode()).hexdigest(),
                "formatted_chars": len(instruction_template(turns)),
                "rewrites_history": False,
            }
        )
    assert_rows_equal(audit_examples(examples_df), expected)


def test_parts_respect_turn_and_character_limits(spark):
    lengths = [*[3] * 25, *[400] * 7, 5_000, 5_000, 0, 999, 1_000, *[60] * 30]
    turns = [
        Turn(["user", "assistant"][n % 2], str(n % 10) * length)
        for n, length in enumerate(lengths)
    ]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    examples = collect_rows(
        format_conversations(turns_df, max_turns=10, max_chars=1_000).orderBy("part")
    )

    assert [(row["part"], row["n_parts"]) for row in examples] == [
        (n, len(examples)) for n in range(len(examples))
    ]
    parts = [parse_instructions(row["formatted"]) for row in examples]
    assert [turn for part in parts for turn in part] == turns
    assert all(
        len(part) <= 10 and sum(len(text) for _, text in part[1:]) <= 1_000
        for part in parts
    )


def make_dialogue_df(spark, turns):
    return spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )


def closed_template(turns):
    """Render a local template with a start marker, a single trailing end marker and labels only on role changes."""
    labels = (
        "" if n and role == turns[n - 1].role else f"<{role}>"
        for n, (role, _) in enumerate(turns)
    )
    return (
        "<open>"
        + "".join(f"{label}{text}\n" for label, (_, text) in zip(labels, turns))
        + "[end]"
    )


@pytest.mark.parametrize("template", [instruction_template, closed_template])
def test_long_conversation_parts_concatenate_to_full_rendering(spark, template):
    long_conversation = [
        Turn("assistant" if n % 3 else "user", f"t{n}") for n in range(1_100)
    ]
    for turns in (
        long_conversation,
        [Turn("user", "q" * 1_100_000), Turn("assistant", "answer")],
    ):
        parts = collect_rows(
            format_conversations(
                make_dialogue_df(spark, turns), template, is_local=True
            ).orderBy("part")
        )
        assert len(parts) > 1 and "".join(
            part["formatted"] for part in parts
        ) == template(turns)
        assert [text for part in parts for text in get_loss_span_texts(part)] == [
            text for role, text in turns if role != "user"
        ]


def test_detects_history_rewrite_late_in_long_conversation(spark):
    def truncate_history(turns):
        return instruction_template(turns[len(turns) > 513 :])

    turns = [Turn(["user", "assistant"][n % 2], f"t{n}") for n in range(514)]
    (example,) = collect_rows(
        format_conversations(make_dialogue_df(spark, turns), truncate_history)
    )
    assert example["rewrites_history"] and example["formatted"] == truncate_history(
        turns
    )
    with pytest.raises(ValueError, match="not local"):
        render_part(turns[:-1], None, turns[-1], truncate_history, ())


def test_empty_input_returns_no_examples(spark):
    assert (
        collect_rows(
            audit_examples(
                format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
            )
        )
        == []
    )
