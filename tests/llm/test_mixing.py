"""Tests for mixing sources to target weights."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from chunkmill.llm.mixing import apply_mix, mix_sources, plan_mix
from tests.llm.corpora import (
    make_document,
    write_documents,
    make_documents_df,
    make_text,
    with_edge_case_ids,
    words_of,
)
from tests.tables import assert_rows_equal, collect_rows

SOURCES = ["hot", "hot", "hot", "Z", "hot", "a", "é", None, "hot", "", "😀", "￿"]
ROWS = [
    *(
        make_document(n, make_text(n, 1 + n % 40), source=SOURCES[n % len(SOURCES)])
        for n in range(300)
    ),
    make_document(300, None, source="a"),
    make_document(301, " \n", source="wordless"),
    make_document(302, "\n" + make_text(0, 9000).replace(" ", " \t"), source="hot"),
    make_document(-1, "one\xa0word", source="tiny"),
]


def reference_mixing_targets(rows):
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(words_of(row["text"]))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped = {}
    while True:
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return sizes, targets | capped
        capped |= newly_capped


def test_each_source_meets_target_word_count(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    data_dir = write_documents(spark, tmp_path, with_edge_case_ids(ROWS))
    plan = collect_rows(mix_sources(spark, data_dir))
    sizes, targets = reference_mixing_targets(ROWS)

    assert sorted((row["doc_id"], row["size"]) for row in plan) == sorted(
        (row["doc_id"], len(words_of(row["text"]))) for row in ROWS
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row["source"] == source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 0.5
        assert all(0 <= row["taken"] <= 2 * row["size"] for row in source_rows)
        assert (
            sum(row["taken"] % row["size"] > 0 for row in source_rows if row["size"])
            <= 1
        )

    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert_rows_equal(mix_sources(spark, data_dir), plan)


def test_apply_mix_outputs_planned_words(spark):
    docs_df = make_documents_df(spark, with_edge_case_ids(ROWS))
    weights_df = spark.createDataFrame(
        [("hot", 9.0), (None, 0.5), ("a", None), ("Z", 0.0)], ["source", "weight"]
    )
    plan_df = plan_mix(docs_df, weights_df, total_ratio=2, max_epochs=3).checkpoint()
    mixed_rows = sorted(
        collect_rows(apply_mix(docs_df, plan_df)), key=lambda row: -len(row["text"])
    )

    assert {row["source"] for row in mixed_rows} == {"hot", None}
    assert {row["size"] for row in mixed_rows} == {"extra"}
    texts = {row["doc_id"]: row["text"] for row in ROWS}
    for plan_row in collect_rows(plan_df):
        copies = [
            row["text"] for row in mixed_rows if row["doc_id"] == plan_row["doc_id"]
        ]
        assert all(texts[plan_row["doc_id"]].startswith(copy) for copy in copies)
        assert (
            words_of(" ".join(copies))
            == (3 * words_of(texts[plan_row["doc_id"]]))[: plan_row["taken"]]
        )


def test_empty_input_returns_empty_plan(spark, tmp_path):
    assert collect_rows(mix_sources(spark, write_documents(spark, tmp_path, []))) == []
