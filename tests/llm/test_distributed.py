"""Tests for prefix sums and group aggregates on skewed data."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chunkmill.llm.distributed import (
    with_group_aggregates,
    early_shuffle_cleanup,
    with_running_totals,
)
from tests.tables import assert_rows_equal, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which 50% of the rows have key 0 and 10% have a null key."""
    id_col = F.col("id")
    return spark.range(6000).withColumn(
        "key", F.when(id_col % 2 == 0, 0).when(id_col % 10 != 1, id_col)
    )


def test_group_aggregates_match_window_without_partition_skew(skewed, configure):
    configure("spark.sql.adaptive.enabled", "false")
    df, window = skewed, Window.partitionBy("key")
    result_df = with_group_aggregates(df, ["key"], first=F.min("id"), size=F.count("*"))
    assert_rows_equal(
        result_df,
        collect_rows(
            df.withColumns(
                {"first": F.min("id").over(window), "size": F.count("*").over(window)}
            )
        ),
    )
    partition_sizes_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("first").alias("n_rows")
    )
    assert max(row["n_rows"] for row in partition_sizes_df.collect()) < 6000 / 4


def test_running_totals_carry_across_partitions(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = skewed.fillna(-1)
    expected_df = df.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows_equal(
        with_running_totals(df, ["id"], ["key"], total=F.col("id")).select(
            expected_df.columns
        ),
        collect_rows(expected_df),
    )


def test_early_shuffle_cleanup_restores_session_config(spark):
    original_value = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    with early_shuffle_cleanup(spark):
        checkpointed_df = spark.range(100).repartition(3).checkpoint()
    assert checkpointed_df.count() == 100
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_value
    )
