"""Tests for exact deduplication using content-defined chunk recipes."""

import hashlib

import duckdb
from hypothesis import given
from hypothesis import strategies as st

from chunkmill.llm import exact_dedup
from chunkmill.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    build_chunk_recipes,
    content_defined_chunks,
    exact_duplicates,
    group_exact_duplicates,
)
from tests.llm.corpora import (
    make_document,
    write_documents,
    make_documents_df,
    make_text,
    with_edge_case_ids,
)
from tests.tables import assert_rows_equal, collect_rows

LONG_TEXT = make_text(0, 60_000)


@given(st.binary(max_size=400), st.integers(8, 64))
def test_chunks_respect_max_size_and_reconstruct_text(text, typical_bytes):
    chunks = content_defined_chunks(text, typical_bytes)
    assert b"".join(chunks) == text
    assert max(map(len, chunks)) <= 4 * typical_bytes


def test_insertion_changes_only_nearby_chunk_ids(spark):
    docs_df = make_documents_df(
        spark, [make_document(1, LONG_TEXT), make_document(2, "inserted " + LONG_TEXT)]
    )
    original, shifted = (
        row["recipe"]
        for row in build_chunk_recipes(docs_df).orderBy("doc_id").collect()
    )
    assert len(original) > 100
    assert len(set(shifted) - set(original)) <= 3


def test_texts_without_hot_chunks_are_rarely_rechunked(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    def count_chunk_calls(text, typical_bytes):
        call_count.add(1)
        return [text]

    monkeypatch.setattr(exact_dedup, "content_defined_chunks", count_chunk_calls)
    docs_df = make_documents_df(
        spark, [make_document(n, f"text {n}") for n in range(2_000)]
    )
    assert len(build_chunk_recipes(docs_df).collect()) == 2_000
    assert 2_000 <= call_count.value < 2_100


def test_only_identical_texts_are_grouped(spark, tmp_path):
    chunks = content_defined_chunks(LONG_TEXT.encode(), 2048)
    reordered = b"".join([chunks[1], chunks[0], *chunks[2:]]).decode()
    texts = [
        "a",
        "a",
        "A",
        "a ",
        None,
        "",
        "é",
        "é",
        LONG_TEXT,
        LONG_TEXT,
        LONG_TEXT + ".",
        reordered,
        *["hot"] * 1500,
    ]
    rows = [make_document(n - 3, text) for n, text in enumerate(texts)]

    ids_by_text = {}
    for row in rows:
        ids_by_text.setdefault(row["text"] or "", []).append(row["doc_id"])
    expected = [
        {
            "doc_id": doc_id,
            "keep_id": ids[-1],
            "group_size": len(ids),
            "kept": doc_id == ids[-1],
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    assert_rows_equal(
        exact_duplicates(
            spark, write_documents(spark, tmp_path, with_edge_case_ids(rows))
        ),
        expected,
    )


def test_keeps_smallest_id_when_requested(spark):
    groups_df = group_exact_duplicates(
        make_documents_df(spark, [make_document(1, "a"), make_document(2, "a")]),
        keep_largest_id=False,
    )
    assert sorted(groups_df.collect()) == [(1, 1, 2, True), (2, 1, 2, False)]


def test_sample_report_matches_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert_rows_equal(
        exact_duplicates(spark, sample_dir),
        connection.sql(EXACT_DUPLICATES_SQL).df().to_dict("records"),
    )


def test_empty_input_returns_no_groups(spark, tmp_path):
    assert (
        collect_rows(exact_duplicates(spark, write_documents(spark, tmp_path, [])))
        == []
    )
