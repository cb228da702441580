"""Tests for the postings, filter and IVF tables: partition pruning and staying in sync with the source index."""

import shutil
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from chunkmill.operators.keyword_search import (
    FILTERS,
    FilterTable,
    PostingsTable,
    fetch_by_key,
    filter_index,
    filtered_fulltext_search,
    fulltext_search,
)
from chunkmill.operators.ranking import hybrid_search, semantic_rerank
from chunkmill.operators.vector_search import IvfTable
from chunkmill.schema import INDEX, with_embedding_metadata
from chunkmill.sources.keyed_table import PARTITION_SIZE_SETTING, KeyedTable
from chunkmill.sources.search_table import open_index
from chunkmill.streaming.search import (
    stream_fulltext_search,
    stream_vector_search_refresh,
)
from tests import plain
from tests.tables import add_rows, assert_rows_equal, collect_rows
from tests.test_search import assert_high_recall


def make_chunks_df(spark, **contents):
    return spark.createDataFrame(list(contents.items()), "id string, content string")


def assert_postings_are_current(postings, index):
    rows = collect_rows(postings.follow(index))
    expected = [
        plain.select_fields(row, ["term", "id", "tf", "doc_len"])
        for row in plain.compute_postings(rows)
    ]
    assert_rows_equal(postings.read(), expected)
    assert postings.totals() == (len(rows), sum(row["tf"] for row in expected))


def test_large_term_lookup_prunes_partitions(spark, tmp_path, configure):
    index = KeyedTable(spark, f"{tmp_path}/index", INDEX)
    content = F.format_string("w%d all", "id").alias("content")
    index.replace(spark.range(20_000).select(F.col("id").cast("string"), content))
    configure(PARTITION_SIZE_SETTING, "20000")
    postings = PostingsTable(spark, str(tmp_path))
    postings.follow(index)
    n_partitions = len(postings.rows.partitions())
    assert n_partitions >= 8

    terms_df = spark.range(20_000).select(F.format_string("w%d", "id").alias("term"))
    lookup_df = (
        terms_df.filter(
            F.pmod(F.xxhash64("term"), F.lit(n_partitions)) < n_partitions / 4
        )
        .limit(2_000)
        .checkpoint()
    )
    result_df = postings.read(lookup_df)
    assert (
        len({Path(file).parent for file in result_df.inputFiles()}) == n_partitions / 4
    )
    assert (
        sorted(result_df.select("term").collect()) == sorted(lookup_df.collect())
        and lookup_df.count() == 2_000
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_postings_apply_upserts_and_deletes_incrementally(
    spark, request, tmp_path, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    index = KeyedTable(spark, f"{tmp_path}/index", INDEX)
    postings = PostingsTable(spark, str(tmp_path))
    index.replace(
        make_chunks_df(
            spark, a="red fox", b="red red hen", c=None, d="stays", e="stays", f="stays"
        )
    )
    postings.follow(index)
    initial_partitions = set(postings.rows.partitions())

    index.upsert(
        make_chunks_df(spark, a="?!", c="now red", d="stays"),
        deleted=make_chunks_df(spark, b=""),
    )
    index.upsert(make_chunks_df(spark, g="new"))
    assert_postings_are_current(postings, index)
    assert (
        initial_partitions < set(postings.rows.partitions())
        and postings.notes()["n_voided"] == 3
    )

    index.upsert(
        make_chunks_df(
            spark,
            a="red fox",
            b="back",
            c="again",
            d="changed",
            e="changed",
            f="changed",
        )
    )
    assert_postings_are_current(postings, index)
    assert (
        postings.notes()["n_voided"] == 0
        and postings.rows.read().count() == postings.read().count()
    )


def test_postings_are_rebuilt_when_index_history_is_lost(spark, tmp_path):
    index = KeyedTable(spark, f"{tmp_path}/index", INDEX)
    postings = PostingsTable(spark, str(tmp_path))
    index.replace(make_chunks_df(spark, a="one"))
    postings.follow(index)
    index.upsert(make_chunks_df(spark, a="two"))
    for folder in index.unused_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert_postings_are_current(postings, index)

    shutil.rmtree(tmp_path / "index")
    for content in ("three", "four", "five"):
        index.upsert(make_chunks_df(spark, **{content: content}))
    assert_postings_are_current(postings, index)


def test_postings_detect_source_changes_and_reject_different_index(
    spark, tmp_path, output_dir
):
    queries = [{"query_id": 0, "query_text": "word"}]
    source_dir, other_dir = (
        add_rows(tmp_path / name, index_chunks=[], search_queries=queries)
        for name in ("one", "other")
    )
    assert fulltext_search(spark, source_dir, postings_dir=output_dir).count() == 0
    add_rows(source_dir, index_chunks=[{"id": "a", "content": "word"}])
    assert fulltext_search(spark, source_dir, postings_dir=output_dir).count() == 1
    with pytest.raises(ValueError, match="belongs to"):
        fulltext_search(spark, other_dir, postings_dir=output_dir)


def test_filter_table_applies_upserts_and_deletes_incrementally(spark, tmp_path):
    index = KeyedTable(spark, f"{tmp_path}/index", INDEX)
    filter_table = FilterTable(spark, str(tmp_path))
    schema = "id string, search_result_title string, filename string"
    initial_rows = [
        ("moves", "x", None),
        ("gone", "x", "y"),
        ("bare", None, None),
        *((key, "x", "") for key in "abcd"),
    ]
    index.replace(spark.createDataFrame(initial_rows, schema))
    filter_table.follow(index)
    updates_df = spark.createDataFrame(
        [("moves", None, "x"), ("bare", "y", None), ("a", "x", "")], schema
    )
    index.upsert(updates_df, deleted=make_chunks_df(spark, gone=""))

    rows = collect_rows(filter_table.follow(index))
    fields = FILTERS.values()
    expected_entries = [
        (f"{field}={row[field]}", row)
        for row in rows
        for field in fields
        if row[field] is not None
    ]
    assert_rows_equal(
        filter_table.read(),
        [
            {"scope": scope} | plain.select_fields(row, ["id", *fields])
            for scope, row in expected_entries
        ],
    )
    assert [
        filter_table.notes()[name] for name in ("generation", "n_voided", "n_chunks")
    ] == [1, 3, 6]
    with pytest.raises(ValueError, match="cannot be filtered"):
        FilterTable(spark, str(tmp_path), {"filter_text": "content"}).follow(index)


@pytest.mark.parametrize("job", [filter_index, filtered_fulltext_search])
def test_stored_filter_table_returns_same_results(
    check_on_odd_rows, output_dir, no_broadcasts, job
):
    check_on_odd_rows(job, postings_dir=output_dir)


def test_selective_queries_read_only_matching_partitions(
    spark, tmp_path, output_dir, configure
):
    configure(PARTITION_SIZE_SETTING, "20000")
    index = KeyedTable(spark, f"{tmp_path}/index", INDEX)
    id_column = F.col("id").cast("string")
    columns = {
        "filename": F.concat(id_column, F.lit(".txt")),
        "content": F.format_string("w%d all", "id"),
        "id": id_column,
    }
    index.replace(spark.range(20_000).withColumns(columns))
    queries = [{"query_id": 0, "query_text": "w7 w8", "filter_filename": "7.txt"}]
    data_dir = add_rows(
        tmp_path, search_queries=queries, relevance_labels=[{"query_id": 0, "id": "7"}]
    )
    assert len(index.partitions()) >= 8

    # Build the search tables, then corrupt every index partition without a hit so that reading one would fail.
    for table in (PostingsTable(spark, output_dir), FilterTable(spark, output_dir)):
        table.follow(index)
    required_files = {
        Path(file).name
        for file in index.read(
            keys=make_chunks_df(spark, **{"7": "", "8": ""})
        ).inputFiles()
    }
    for file in Path(index.path).glob("load-*/*/*.parquet"):
        if file.name not in required_files:
            file.write_bytes(b"made-up damage")

    options = {"index_dir": index.path, "postings_dir": output_dir}
    for job, expected_ids in (
        (filter_index, ["7"]),
        (filtered_fulltext_search, ["7"]),
        (semantic_rerank, ["7", "8"]),
    ):
        assert (
            sorted(row.id for row in job(spark, data_dir, **options).collect())
            == expected_ids
        )
    assert fetch_by_key(spark, data_dir, index.path).select("content").collect() == [
        ("w7 all",)
    ]


def test_open_index_provides_snapshot_isolation(spark, tmp_path):
    index = KeyedTable(spark, f"{tmp_path}/index", INDEX)
    index.replace(make_chunks_df(spark, a="before"))
    snapshot = open_index(spark, str(tmp_path), index.path)
    index.upsert(make_chunks_df(spark, a="after"))
    assert snapshot.read(keys=make_chunks_df(spark, a="")).first().content == "before"
    assert (
        open_index(spark, str(tmp_path), index.path).read().first().content == "after"
    )


def test_ivf_search_maintains_recall_for_large_k(spark, tmp_path):
    index = KeyedTable(spark, f"{tmp_path}/index", with_embedding_metadata(INDEX, 3))
    ivf_table = IvfTable(spark, str(tmp_path))
    queries, vectors = np.split(
        np.random.default_rng(0).normal(size=(4_030, 3)).astype(np.float32), [30]
    )
    index.replace(
        spark.createDataFrame(
            list(enumerate(vectors.tolist())), "id long, embedding array<float>"
        )
    )
    ivf_table.follow(index)
    queries_df = spark.createDataFrame(
        list(enumerate(queries.tolist())), "query_id long, embedding array<float>"
    )
    returned_pairs = {
        (hit.query_id, int(hit.id))
        for hit in ivf_table.search(queries_df, k=500).collect()
    }
    nearest_ids = (queries @ vectors.T / np.linalg.norm(vectors, axis=1)).argsort(
        axis=1
    )[:, -500:]
    assert (
        np.mean(
            [
                (query_id, key) in returned_pairs
                for query_id, keys in enumerate(nearest_ids)
                for key in keys
            ]
        )
        >= 0.97
    )


def test_hybrid_search_with_ivf_closely_matches_exact_search(
    spark, sample_dir, output_dir
):
    exact, approximate = (
        set(
            hybrid_search(spark, sample_dir, **options)
            .select("query_id", "id")
            .collect()
        )
        for options in ({}, {"postings_dir": output_dir, "cells_dir": output_dir})
    )
    assert (
        len(approximate) == len(exact)
        and len(exact & approximate) >= 0.95 * len(exact) > 0
    )


def test_streaming_search_uses_latest_index_version(spark, tmp_path, output_dir):
    index = KeyedTable(spark, f"{tmp_path}/index", INDEX)
    index.replace(make_chunks_df(spark, old="word"))
    for query_id in (0, 1):
        add_rows(
            tmp_path, search_queries=[{"query_id": query_id, "query_text": "word"}]
        )
        hits_df = stream_fulltext_search(
            spark, str(tmp_path), output_dir, index_dir=index.path
        )
        index.upsert(
            make_chunks_df(spark, new="word"), deleted=make_chunks_df(spark, old="")
        )
    assert sorted(hits_df.select("query_id", "id").collect()) == [
        (0, "old"),
        (1, "new"),
    ]


def test_ivf_table_updates_incrementally_and_retrains_only_after_large_growth(
    spark, tmp_path
):
    index = KeyedTable(spark, f"{tmp_path}/index", with_embedding_metadata(INDEX, 6))
    ivf_table = IvfTable(spark, str(tmp_path))
    rng = np.random.default_rng(0)
    queries = dict(enumerate(rng.normal(size=(30, 6)).tolist()))
    queries_df = spark.createDataFrame(
        list(queries.items()), "query_id long, embedding array<float>"
    )

    def upsert_and_search(start, stop, deleted=(0, 0)):
        rows = [
            (str(n), rng.normal(size=6).tolist() if n % 7 else None)
            for n in range(start, stop)
        ]
        deleted_df = spark.range(*deleted).select(F.col("id").cast("string"))
        index.upsert(
            spark.createDataFrame(rows, "id string, embedding array<float>"), deleted_df
        )
        indexed_vectors = {
            row["id"]: row["embedding"]
            for row in collect_rows(ivf_table.follow(index))
            if row["embedding"]
        }
        scores = {
            query_id: {
                key: float(
                    plain.l2_normalize(np.float32(query)) @ plain.l2_normalize(vector)
                )
                for key, vector in indexed_vectors.items()
            }
            for query_id, query in queries.items()
        }
        hits = collect_rows(ivf_table.search(queries_df))
        assert bool(hits) == bool(indexed_vectors)
        if indexed_vectors:
            assert_high_recall(hits, scores, 10)
        assert (
            sum(row.n_vectors for row in ivf_table.centres().collect())
            == ivf_table.read().count()
            == len(indexed_vectors)
        )
        return ivf_table.notes()["n_cells"]

    assert upsert_and_search(0, 0) == 0
    assert upsert_and_search(0, 350) == 18
    assert upsert_and_search(200, 600, deleted=(0, 50)) == 18
    assert upsert_and_search(0, 0, deleted=(0, 585)) == 18
    assert upsert_and_search(600, 1_400) == 27
    IvfTable(spark, str(tmp_path), recall=1).follow(index)
    assert ivf_table.notes()["n_probes"] == 27


def test_vector_search_finds_streamed_uploads(spark, sample_dir, sample, output_dir):
    hits = collect_rows(stream_vector_search_refresh(spark, sample_dir, output_dir))
    scores = sample.after_uploads().vector_scores
    assert_high_recall(hits, scores, 10)
    uploaded_ids = {row["id"] for row in sample.winners}
    returned_pairs = {(hit["query_id"], hit["id"]) for hit in hits}
    expected_pairs = [
        (hit["query_id"], hit["id"])
        for hit in plain.rank_top_k(scores, 10)
        if hit["id"] in uploaded_ids
    ]
    assert np.mean([pair in returned_pairs for pair in expected_pairs]) >= 0.8
    assert IvfTable(spark, output_dir).notes()["generation"] == 1
