"""Skew-tolerant prefix sums and group aggregates, and session configuration helpers for long-running jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkmill.cluster import broadcast_if_small, ensure_checkpoint_dir

# Fraction of rows sampled to detect hot keys.
SAMPLE_FRACTION = 0.01


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a Spark config value for the actions in the block, and restore the original value on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def early_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete the shuffle files of each step in the block as soon as its result is materialized.

    Otherwise they remain until the driver JVM runs garbage collection, so a multi-step job needs disk space
    for all its shuffles combined rather than just the largest.
    """
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    sample: DataFrame | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to every row, like a window function, while handling heavily skewed keys.

    Non-skewed groups use a window, which shuffles the rows once. Hot groups are aggregated map-side and their
    rows are salted. Sampling only detects hot keys; both paths aggregate all rows and give the same values.
    ``rows`` is scanned up to three times. If it is expensive to compute, pass a ``sample`` built from a fraction
    of its input to save one scan.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    max_hot_keys = 4 * max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    sample = rows.sample(SAMPLE_FRACTION, seed=0) if sample is None else sample
    key_counts = (
        sample.groupBy(F.xxhash64(*keys).alias("_key_hash")).count().checkpoint()
    )
    n_sampled, max_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    skew_threshold = max((n_sampled or 0) / max_hot_keys, 3)
    if (max_count or 0) <= skew_threshold:
        return rows.withColumns(
            {
                name: agg_expr.over(Window.partitionBy(*keys))
                for name, agg_expr in aggregates.items()
            }
        )

    # Each hot key holds more than 1 / max_hot_keys of the sample, so there are fewer than max_hot_keys to broadcast.
    hot_keys = key_counts.filter(F.col("count") > skew_threshold)
    hot_groups = (
        rows.withColumn("_key_hash", F.xxhash64(*keys))
        .join(F.broadcast(hot_keys), "_key_hash", "left_semi")
        .groupBy(*keys)
        .agg(
            F.struct(
                *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
            ).alias("_hot")
        )
    )
    salted_window = Window.partitionBy(*keys, "_salt")
    return (
        rows.join(broadcast_if_small(hot_groups), list(keys), "left")
        .withColumn("_salt", F.when(F.col("_hot").isNotNull(), F.hash(*rows.columns)))
        .withColumns(
            {
                name: F.coalesce(F.col("_hot")[name], agg_expr.over(salted_window))
                for name, agg_expr in aggregates.items()
            }
        )
        .select(*rows.columns, *aggregates)
    )


def with_running_totals(
    rows: DataFrame,
    order_cols: Sequence[str],
    within: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Add an inclusive running total of each value, partitioned by the ``within`` keys, which must be non-null.

    Rows are range-partitioned by the sort order, so a hot group spans many tasks. Each partition sums its own
    rows and adds the group's total from the preceding partitions. Range boundaries come from sampling, so the
    partitions are checkpointed first to prevent a retry from reassigning rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    partitioned = (
        rows.repartitionByRange(*within, *order_cols)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )

    # Only a group that continues from an earlier partition needs an offset, so there is at most one row per partition.
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        partitioned.groupBy("_range", *within)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            "_range",
            *within,
            *(F.sum(name).over(preceding_window).alias(name) for name in values),
        )
        .dropna(subset=list(values))
    )
    running_window = (
        Window.partitionBy("_range", *within)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(F.broadcast(partition_offsets), ["_range", *within], "left")
        .withColumns(
            {
                name: F.zeroifnull(name) + F.sum(value).over(running_window)
                for name, value in values.items()
            }
        )
        .drop("_range")
    )
