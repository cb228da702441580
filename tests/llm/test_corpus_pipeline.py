"""Tests for the pipeline stages that turn raw documents into training shards."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from chunkmill.llm.language import train_language_model
from corpus_pipeline import STAGES
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_document,
    write_documents,
    make_documents_df,
    make_text,
    with_edge_case_ids,
    words_of,
)
from tests.tables import collect_rows

# A synthetic benchmark item and two synthetic languages, each with its own alphabet.
ITEM = make_text("item", 30, "abcdefgh")
LANGUAGES = [("first", "abcdefgh"), ("second", "mnopqrst")]
CLEAN = [
    make_document(
        n,
        make_text(n, 200, LANGUAGES[n % 2][1]),
        LANGUAGES[n % 2][0],
        f"source {n % 3}",
    )
    for n in range(60)
]
ROWS = [
    *CLEAN,
    make_document(60, make_text("long", 20_000, "abcdefgh")),
    make_document(100, None, "first"),
    make_document(101, "12 345", "first"),
    make_document(102, CLEAN[4]["text"], "first"),
    make_document(103, CLEAN[6]["text"] + " added", "first"),
    make_document(104, f"{make_text('before', 100, 'abcdefgh')}\n{ITEM}", "first"),
]


def tables(spark, data_dir, rows):
    spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return write_documents(spark, data_dir, rows)


def assert_columns_preserved(rows):
    assert all(list(row) == [*ROWS[0], *CLASHING_COLUMNS] for row in rows)
    assert {row[name] for row in rows for name in CLASHING_COLUMNS} == {"extra"}


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", {100, 101}),
        ("near_duplicates", {102, 103}),
        ("decontamination", {104}),
    ],
)
def test_filter_stage_drops_only_expected_documents(spark, tmp_path, name, dropped):
    filtered_df = dict(STAGES)[name](
        spark,
        make_documents_df(spark, with_edge_case_ids(ROWS)),
        tables(spark, tmp_path, []),
    )
    rows = collect_rows(filtered_df)
    assert_columns_preserved(rows)
    texts = {row["doc_id"]: row["text"] for row in rows if row["doc_id"] is not None}
    assert texts == {
        row["doc_id"]: row["text"] for row in ROWS if row["doc_id"] not in dropped
    }


def test_mixing_upsamples_word_count_by_50_percent(spark):
    mixed_df = corpus_pipeline.mix_to_weights(
        spark, make_documents_df(spark, with_edge_case_ids(ROWS)), ""
    )
    rows = collect_rows(mixed_df)
    assert_columns_preserved(rows)
    n_words = sum(len(words_of(row["text"])) for row in ROWS)
    assert sum(len(words_of(row["text"])) for row in rows) == pytest.approx(
        1.5 * n_words, abs=2
    )
    assert all(row["n_chars"] == len(row["text"]) for row in rows)


def test_sharding_preserves_all_rows(spark):
    docs_df = make_documents_df(spark, with_edge_case_ids(ROWS))
    sharded_df = corpus_pipeline.cut_into_shards(spark, docs_df, "")
    assert Counter(sharded_df.drop("shard", "slot").collect()) == Counter(
        docs_df.drop("shard", "slot").collect()
    )


def test_sharding_rarely_leaves_document_copies_adjacent(spark):
    docs_df = make_documents_df(
        spark, [make_document(n // 2, make_text(n // 2, 5)) for n in range(1_000)]
    )
    ids = [
        row.doc_id
        for row in corpus_pipeline.cut_into_shards(spark, docs_df, "")
        .orderBy("shard", "slot")
        .collect()
    ]
    assert (
        len(ids) == 1_000
        and sum(prev_id == next_id for prev_id, next_id in pairwise(ids)) < 10
    )


def test_unlabelled_corpus_skips_language_check_unless_model_is_provided(spark, caplog):
    mixed_lang_doc = make_document(
        200,
        f"{make_text(0, 900, LANGUAGES[0][1])} {make_text(0, 900, LANGUAGES[1][1])}",
    )
    docs_df = make_documents_df(
        spark, [row | {"lang": None} for row in [*ROWS, mixed_lang_doc]]
    )
    unchecked_rows = collect_rows(
        corpus_pipeline.keep_identified_languages(spark, docs_df, "")
    )
    assert_columns_preserved(unchecked_rows)
    assert (
        len(unchecked_rows) == len(ROWS) - 1
        and "languages are not checked" in caplog.text
    )
    classified_df = corpus_pipeline.keep_identified_languages(
        spark, docs_df, "", train_language_model(make_documents_df(spark, CLEAN))
    )
    assert (
        classified_df.dropna(subset="lang").count()
        == classified_df.count()
        == len(ROWS) - 2
    )


def test_pipeline_end_to_end(spark, tmp_path, configure):
    configure(corpus_pipeline.ARROW_BATCH_SETTING, "32m")
    rows = collect_rows(
        corpus_pipeline.run(spark, tables(spark, tmp_path, with_edge_case_ids(ROWS)))
    )
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING) == "32m"
    assert {row["doc_id"] for row in rows} == set(range(61))
    assert {row["lang"] for row in rows} == {"first", "second"}
    assert {row["shard"] for row in rows} == set(range(corpus_pipeline.N_SHARDS))
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(rows)


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, tables(spark, tmp_path, []))) == []
