"""Shared Spark utilities: checkpoint storage, size-based broadcast joins, key salting and row numbering."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

# Maximum uncompressed size, in bytes, of a DataFrame that may be broadcast.
BROADCAST_SETTING = "spark.chunkmill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20
_TARGET_PARTITION_BYTES = 256 << 10


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chunkmill-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, where data survives executor loss."""
    return f"{ensure_checkpoint_dir(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to 4 MB for actions run inside the block, then restore the previous limit.

    Spark's default of 64 MB holds 10,000 vectors. A Python worker needs several times its batch size in memory,
    and a task runs one worker per Python operator.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_SETTING)
    spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_SETTING, previous_limit)


def in_portions(values: pa.Array) -> Iterator[pa.Array]:
    """Yield zero-copy slices of an array in order, each at most 256 kB or a single value.

    Spark reuses Python workers across operators, and a worker retains its peak memory allocation. Operators that
    need many times their input size should therefore process one slice at a time.
    """
    if values.nbytes <= _TARGET_PARTITION_BYTES or len(values) == 1:
        yield values
    else:
        yield from in_portions(values[: len(values) // 2])
        yield from in_portions(values[len(values) // 2 :])


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before expensive row-wise work, unless there are already enough partitions."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *keys)
        if df.rdd.getNumPartitions() < 2 * n_cores
        else df
    )


class MeasuredDataFrame(NamedTuple):
    rows: DataFrame
    n_rows: int
    fits_broadcast: bool


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def checkpoint_and_measure(df: DataFrame) -> MeasuredDataFrame:
    """Checkpoint a DataFrame and measure its row count and size in the same pass.

    Spark's own estimate after a join or an aggregation can be off by orders of magnitude, and adaptive
    execution corrects it only once the other side of the join has been shuffled.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    row_bytes = F.lit(8 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            row_bytes += F.zeroifnull(F.array_size(field.name)) * 8
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    obs = Observation()
    checkpointed_df = df.observe(
        obs, F.count("*").alias("n_rows"), F.sum(row_bytes).alias("n_bytes")
    ).checkpoint()
    stats = obs.get
    return MeasuredDataFrame(
        checkpointed_df,
        stats["n_rows"],
        (stats["n_bytes"] or 0) <= get_broadcast_threshold(spark),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast or sort-merge join hint based on its measured size."""
    measured = checkpoint_and_measure(df)
    return measured.rows.hint("broadcast" if measured.fits_broadcast else "merge")


def join_skewed(
    left_df: DataFrame,
    right_df: DataFrame | MeasuredDataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join where ``left_df`` may be skewed on the join keys.

    A small ``right_df`` is broadcast to avoid shuffling ``left_df``. Otherwise each hot key is salted in
    proportion to its row count, and only the right-side rows that match a hot key are replicated.
    """
    right_df, _, is_small = (
        right_df
        if isinstance(right_df, MeasuredDataFrame)
        else checkpoint_and_measure(right_df)
    )
    if is_small:
        return left_df.join(F.broadcast(right_df), list(keys), how)
    return _join_salted(left_df, right_df, keys, how)


def skew_safe_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join a possibly skewed DataFrame to a large lookup table with unique keys.

    A small ``df`` is broadcast to avoid shuffling the lookup table. Otherwise hot keys are salted.
    """
    df, _, is_small = checkpoint_and_measure(df)
    return (
        lookup_df.join(F.broadcast(df), list(keys))
        if is_small
        else _join_salted(df, lookup_df, keys, "inner")
    )


def _join_salted(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # A key is hot if its row count exceeds one bucket, so there are fewer hot keys than buckets.
    spark = left_df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = 4 * max(n_partitions, spark.sparkContext.defaultParallelism)
    left_df, right_df = (
        df.withColumn("_key_hash", F.xxhash64(*keys)) for df in (left_df, right_df)
    )
    key_counts_df = left_df.groupBy("_key_hash").count().checkpoint()
    rows_per_bucket = max(
        (key_counts_df.agg(F.sum("count")).first()[0] or 0) / n_buckets, 1
    )
    hot_keys_df = key_counts_df.filter(F.col("count") > rows_per_bucket).select(
        "_key_hash", F.ceil(F.col("count") / rows_per_bucket).alias("_n_salts")
    )

    # Derive the salt from a row hash rather than a random number so that task retries are deterministic.
    hashable_cols = [
        field.name
        for field in left_df.schema
        if not isinstance(field.dataType, MapType)
    ]
    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted_df = (
        left_df.join(F.broadcast(hot_keys_df), "_key_hash", "left")
        .withColumn("_salt", F.pmod(F.xxhash64(*hashable_cols), n_salts))
        .drop("_key_hash", "_n_salts")
    )
    replicated_df = (
        right_df.join(F.broadcast(hot_keys_df), "_key_hash", "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .drop("_key_hash", "_n_salts")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def add_row_numbers(sorted_df: DataFrame, col_name: str) -> DataFrame:
    """Add consecutive zero-based row numbers to a sorted DataFrame without moving it to a single partition.

    Rows are numbered within each partition, then offset by the row count of the preceding partitions. Range
    boundaries are sampled, so the rows are materialized first to keep the numbering stable across retries.
    """
    spark = sorted_df.sparkSession
    df = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), col_name: F.monotonically_increasing_id()}
    )
    staging_dir = new_folder(spark, "numbered")
    df.write.parquet(staging_dir)
    df = spark.read.schema(df.schema).parquet(staging_dir)

    # This global window sees only one row per partition, regardless of table size.
    prior_partitions = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        df.groupBy("_range")
        .agg(F.min(col_name).alias("first"), F.count("*").alias("n_rows"))
        .select(
            "_range",
            (
                F.zeroifnull(F.sum("n_rows").over(prior_partitions)) - F.col("first")
            ).alias("_shift"),
        )
        .checkpoint()
    )
    numbered_df = df.join(F.broadcast(offsets_df), "_range").withColumn(
        col_name, F.col(col_name) + F.col("_shift")
    )
    return numbered_df.drop("_range", "_shift")


def iter_slices(
    df: DataFrame, index_col: str, n_rows: int, slice_size: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(slice_id, DataFrame)`` slices by zero-based ``index_col``. Each is read without scanning the others."""
    if n_rows <= slice_size:
        yield 0, df
        return
    staging_dir = new_folder(df.sparkSession, "slices")
    df.withColumn("_slice", F.floor(F.col(index_col) / slice_size)).write.partitionBy(
        "_slice"
    ).parquet(staging_dir)
    for slice_id in range(-(-n_rows // slice_size)):
        yield slice_id, df.sparkSession.read.schema(df.schema).parquet(
            f"{staging_dir}/_slice={slice_id}"
        )
