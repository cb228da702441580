"""Tests for contiguous sharding that minimizes the largest shard size."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chunkmill.llm import sharding
from chunkmill.llm.sharding import assign_shards, shard_documents
from tests.llm.corpora import (
    make_document,
    write_documents,
    make_documents_df,
    make_text,
    with_edge_case_ids,
)
from tests.tables import collect_rows


def optimal_max_shard_size(sizes, n_shards):
    """Return the smallest achievable maximum shard size, using dynamic programming over the last split point."""
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], total - prefix_sums[: i + 1]).min()
                for i, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def assert_contiguous_slots(sharded_rows):
    for shard, n_rows in Counter(row["shard"] for row in sharded_rows).items():
        assert sorted(
            row["slot"] for row in sharded_rows if row["shard"] == shard
        ) == list(range(n_rows))


@pytest.mark.parametrize(
    ("n_groups", "n_hot_rows", "n_shards"),
    [(900, 0, 8), (300, 200, 5), (3, 0, 8), (40, 0, 1)],
)
def test_minimizes_max_shard_size_over_contiguous_partitions(
    spark, monkeypatch, n_groups, n_hot_rows, n_shards
):
    monkeypatch.setattr(sharding, "_CELLS_PER_LOOK", 64)
    rng = random.Random(n_groups)
    groups = [*range(n_groups), *[n_groups // 3] * n_hot_rows]
    rows = [
        (n, group, int(rng.lognormvariate(4, 1)) + 1) for n, group in enumerate(groups)
    ]
    df = spark.createDataFrame(rows, "id long, key long, bytes long")
    sharded_rows = collect_rows(
        assign_shards(df, n_shards, F.col("bytes"), F.col("key"), F.col("id")).orderBy(
            "shard", "slot"
        )
    )

    group_sizes, shard_sizes = Counter(), Counter()
    for row in sharded_rows:
        group_sizes[row["key"]] += row["bytes"]
        shard_sizes[row["shard"]] += row["bytes"]
    assert [(row["key"], row["id"]) for row in sharded_rows] == sorted(
        (group, n) for n, group, _ in rows
    )
    assert len({(row["key"], row["shard"]) for row in sharded_rows}) == n_groups
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        list(group_sizes.values()), n_shards
    )
    assert set(shard_sizes) == set(range(min(n_shards, n_groups)))
    assert_contiguous_slots(sharded_rows)


def test_oversized_last_group_leaves_no_shard_empty(spark):
    df = spark.createDataFrame(
        list(enumerate([*[1] * 20, 500])), "key long, bytes long"
    )
    sharded_df = assign_shards(df, 8, F.col("bytes"), F.col("key"), F.col("key"))
    assert {row["shard"] for row in collect_rows(sharded_df)} == set(range(8))


def test_assigns_all_edge_case_documents_to_shards(spark, tmp_path):
    texts = [
        "é😀",
        "same",
        "same",
        None,
        "",
        make_text(0, 30_000),
        *(make_text(n, 200 * n) for n in range(1, 40)),
    ]
    rows = with_edge_case_ids([make_document(n, text) for n, text in enumerate(texts)])
    sharded_rows = collect_rows(
        shard_documents(spark, write_documents(spark, tmp_path, rows))
    )

    encoded = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    assert Counter(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in sharded_rows
    ) == Counter((doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded)
    assert len({(row["text_crc32"], row["shard"]) for row in sharded_rows}) == len(
        {text for _, text in encoded}
    )
    assert {(row["law"], row["grown_shard"]) for row in sharded_rows} == {
        ("bytes", None)
    }
    assert_contiguous_slots(sharded_rows)


def test_other_columns_pass_through(spark):
    docs = make_documents_df(spark, [make_document(1, "a"), make_document(2, None)])
    sharded_df = assign_shards(
        docs, 2, F.length("text"), F.col("text"), F.col("doc_id")
    )
    assert sharded_df.columns == docs.columns
    rows = sharded_df.select("shard", "slot", "doc_id", "size").collect()
    assert sorted(rows) == [(0, 0, 2, "extra"), (1, 0, 1, "extra")]


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        collect_rows(shard_documents(spark, write_documents(spark, tmp_path, []))) == []
    )
