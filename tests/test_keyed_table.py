"""Tests for the table backing the index: size-based partitioning, partition-level upserts and atomic writes."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chunkmill.cluster import BROADCAST_SETTING
from chunkmill.schema import INDEX
from chunkmill.sources import keyed_table
from chunkmill.sources.keyed_table import PARTITION_SIZE_SETTING, KeyedTable
from tests.tables import get_query_plan

NUMBERS_SCHEMA = "id long, value long"


def make_numbers_df(spark, start, stop, value=None):
    """Build a DataFrame with ids in [start, stop). ``value`` defaults to an incompressible hash of the id."""
    return spark.range(start, stop, 1, 1).withColumn(
        "value", F.xxhash64("id") if value is None else F.lit(value)
    )


@pytest.fixture
def small_partitions(configure):
    configure(PARTITION_SIZE_SETTING, "20000")


def test_failed_write_leaves_table_unchanged(spark, output_dir):
    table = KeyedTable(spark, output_dir, NUMBERS_SCHEMA)
    table.replace(make_numbers_df(spark, 0, 2, 1))
    for write in (table.replace, table.upsert, table.append):
        with pytest.raises(PySparkException):
            write(
                make_numbers_df(spark, 0, 9, 2).filter(
                    F.assert_true(F.col("id") < 8).isNull()
                )
            )
        with pytest.raises(ZeroDivisionError):
            write(
                make_numbers_df(spark, 0, 9, 2),
                approve=lambda staged_df: staged_df.count() / 0,
            )
    table.upsert(make_numbers_df(spark, 1, 3, 3))
    assert dict(table.read().collect()) == {0: 1, 1: 3, 2: 3}
    assert table.version() == 2


def test_partition_count_scales_with_data_size(spark, tmp_path, small_partitions):
    partition_counts = []
    for n_rows in (100, 10_000, 40_000):
        table = KeyedTable(spark, f"{tmp_path}/{n_rows}", NUMBERS_SCHEMA)
        assert (
            table.replace(make_numbers_df(spark, 0, n_rows))
            == table.read().count()
            == n_rows
        )
        assert (
            max(partition.n_bytes for partition in table.partitions()) < 1.25 * 20_000
        )
        partition_counts.append(len(table.partitions()))
    assert partition_counts == [1, 8, 32]


@pytest.mark.parametrize(("expected_bytes", "n_writes"), [(150_000, 1), (30_000, 2)])
def test_accurate_size_estimate_avoids_rewrite(
    spark, output_dir, small_partitions, expected_bytes, n_writes
):
    table = KeyedTable(spark, output_dir, NUMBERS_SCHEMA)
    df = make_numbers_df(spark, 0, 10_000)
    assert table.upsert(df, expected_bytes=expected_bytes) == 10_000
    assert (
        sorted(table.read().collect()) == df.collect() and len(table.partitions()) == 8
    )
    assert (
        spark.read.parquet(f"{output_dir}/load-*/*/*.parquet").count()
        == n_writes * 10_000
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_upsert_rewrites_only_affected_partitions(
    spark, request, tmp_path, small_partitions, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    table = KeyedTable(spark, f"{tmp_path}/it's 100% [mine], a=b", NUMBERS_SCHEMA)
    table.replace(make_numbers_df(spark, 0, 20_000))
    expected = dict(table.read().collect())
    partitions_before = set(table.partitions())

    table.upsert(make_numbers_df(spark, 20_000, 20_500, 1))
    assert partitions_before < set(table.partitions()) and len(table.partitions()) == 17
    table.upsert(make_numbers_df(spark, 7, 9, 2), deleted=spark.range(9, 10))
    assert 1 <= len(partitions_before - set(table.partitions())) <= 3
    assert {Path(folder).name for folder in table.unused_folders()} >= {
        f"part={partition.name}"
        for partition in partitions_before - set(table.partitions())
    }

    del expected[9]
    assert dict(table.read().collect()) == expected | dict.fromkeys(
        range(20_000, 20_500), 1
    ) | {7: 2, 8: 2}
    assert not {"Exchange", "Join"} & set(
        get_query_plan(table.read()).replace("HashJoin", " Join").split()
    )
    assert table.read(version=1).count() == 20_000


@pytest.mark.parametrize(("n_replaced", "n_shuffles"), [(5, 0), (2_000, 1)])
def test_large_upsert_shuffles_existing_rows_at_most_once(
    spark, output_dir, configure, monkeypatch, small_partitions, n_replaced, n_shuffles
):
    table = KeyedTable(spark, output_dir, NUMBERS_SCHEMA)
    first_id = 5_000 - n_replaced
    edge_case_df = spark.createDataFrame(
        [(None, 1), (None, 1), (0, None), (4_999, 2)], NUMBERS_SCHEMA
    )
    table.replace(make_numbers_df(spark, 0, 5_000).union(edge_case_df))
    unchanged_rows = [
        row for row in table.read().collect() if row.id is None or row.id < first_id
    ]

    configure(BROADCAST_SETTING, "2000")
    plans = []
    original_write = table._write_partitions
    monkeypatch.setattr(
        table,
        "_write_partitions",
        lambda df: plans.append(get_query_plan(df)) or original_write(df),
    )
    table.upsert(make_numbers_df(spark, first_id, 8_000, 7))
    assert plans[-1].count("Exchange hashpartitioning") == n_shuffles
    assert Counter(table.read().collect()) == Counter(
        unchanged_rows + [(key, 7) for key in range(first_id, 8_000)]
    )


def test_read_by_key_prunes_partitions(spark, output_dir, small_partitions):
    table = KeyedTable(spark, output_dir, NUMBERS_SCHEMA)
    table.replace(make_numbers_df(spark, 0, 40_000))
    pruned_df = table.read(keys=spark.range(3).select(F.col("id").cast("int")))
    assert len({Path(file).parent for file in pruned_df.inputFiles()}) <= 3
    assert pruned_df.filter(F.col("id") < 3).count() == 3


def test_random_upserts_and_deletes_match_reference_dict(
    spark, output_dir, configure, monkeypatch
):
    configure(PARTITION_SIZE_SETTING, "6000")
    monkeypatch.setattr(keyed_table, "MAX_SMALL_PARTITIONS", 2)
    rng, table, expected = (
        random.Random(0),
        KeyedTable(spark, output_dir, NUMBERS_SCHEMA),
        {},
    )
    for load_no in range(10):
        start, delete_start = rng.randrange(3_000), rng.randrange(3_000)
        stop = start + rng.choice([0, 2, 40, 2_500])
        assert (
            table.upsert(
                make_numbers_df(spark, start, stop, load_no),
                deleted=spark.range(delete_start, delete_start + 50),
            )
            == stop - start
        )
        expected = {
            key: value
            for key, value in expected.items()
            if not delete_start <= key < delete_start + 50
        }
        expected |= dict.fromkeys(range(start, stop), load_no)
    for _ in range(2):
        assert sorted(
            KeyedTable(spark, output_dir, "id long").read().collect()
        ) == sorted(expected.items())
        table.compact()
    assert len({partition.name.split("-")[-1] for partition in table.partitions()}) == 1


def test_small_partitions_are_compacted_with_bounded_write_amplification(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_SMALL_PARTITIONS", 5)
    table = KeyedTable(spark, output_dir, NUMBERS_SCHEMA)
    n_loads = 41
    for load_no in range(n_loads):
        table.append(make_numbers_df(spark, 500 * load_no, 500 * load_no + 500))
    assert (table.read().count(), table.version()) == (500 * n_loads, n_loads)
    assert len(table.partitions()) <= 5
    # Rewriting all small partitions in every compaction would write over 200 loads' worth of rows.
    assert spark.read.parquet(f"{output_dir}/load-*/*").count() <= 500 * 3.5 * n_loads


def test_upsert_with_older_schema_preserves_added_columns(spark, output_dir):
    KeyedTable(spark, output_dir, "id long").replace(make_numbers_df(spark, 0, 1, 0))
    KeyedTable(spark, output_dir, "id long, value int").upsert(
        make_numbers_df(spark, 1, 2, 1)
    )
    KeyedTable(spark, output_dir, "id long").upsert(spark.range(2, 3))
    assert dict(KeyedTable(spark, output_dir, "id long").read().collect()) == {
        0: None,
        1: 1,
        2: None,
    }


def test_schema_and_metadata_are_stored_per_version(spark, output_dir):
    table = KeyedTable(spark, output_dir, INDEX)
    df = spark.range(2).select(F.col("id").cast("string"))
    table.replace(df, approve=lambda staged_df: {"n_rows": staged_df.count()})
    table.upsert(df)
    assert KeyedTable(spark, output_dir, "id string").read().schema == INDEX
    assert (
        table.notes()["n_rows"] == 2
        and table.notes()["stamp"] != table.notes(1)["stamp"]
    )
    table.replace(df)
    assert "n_rows" not in table.notes()


def test_concurrent_write_conflict_rejects_later_commit(spark, output_dir):
    slow_writer, fast_writer = (
        KeyedTable(spark, output_dir, NUMBERS_SCHEMA) for _ in range(2)
    )
    with pytest.raises(FileExistsError):
        slow_writer.upsert(
            make_numbers_df(spark, 0, 1, 1),
            approve=lambda _: {
                "n": fast_writer.upsert(make_numbers_df(spark, 0, 1, 2))
            },
        )
    assert slow_writer.read().collect() == [(0, 2)]
