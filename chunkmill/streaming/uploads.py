"""Upsert queued chunks and snapshot files into the index, handling out-of-order and at-least-once delivery."""

from __future__ import annotations

import logging
import operator
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.cluster import new_folder, repartition_if_small
from chunkmill.functions.chunks import ACCEPTED, validate_chunk
from chunkmill.functions.vectors import l1_norm
from chunkmill.operators.indexing import get_latest_per_id, reset_index
from chunkmill.schema import (
    CHUNK_UPLOADS_SCHEMA,
    EMBEDDING_DIMENSIONS,
    INDEX,
    TEXT_FIELDS,
    get_embedding_dimensions,
)
from chunkmill.sources.files import stream_files
from chunkmill.sources.keyed_table import KeyedTable
from chunkmill.sources.paths import escape_glob, glob_paths, qualify_path
from chunkmill.sources.search_table import SearchTable
from chunkmill.sources.snapshots import (
    JSON,
    JSONL,
    SNAPSHOTS_TABLE,
    read_snapshot_records,
)

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = "saved_day string, n_uploads long, n_refused long, n_embedded long, content_bytes long"
# Ordering columns for deduplicating snapshot records by id; the latest record is kept.
RECORD_VERSION = ("modified_micros", "path", "record_no")
_LEDGER_BUCKETS = 64


def get_latest_valid_uploads(
    uploads: DataFrame,
    order_by: Sequence[str],
    output_dir: str,
    batch_id: int,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Return the micro-batch rows that are the latest valid version of their id so far, and log new rejections.

    Rows with text and vectors are too large for a state store, so a narrow ledger table tracks each upload's id
    and ``order_by`` columns, the first of which must be numeric. The ledger is bucketed by a hash of the id, and
    in each bucket only entries no older than the micro-batch's oldest row are relevant. That predicate is pushed
    down to Parquet, so a very late row only causes a scan of its own bucket. A replayed micro-batch overwrites
    its own ledger entries and rejected rows.
    """
    validated_df = uploads.withColumn("verdict", validate_chunk(dimensions))
    is_accepted = F.col("verdict") == ACCEPTED

    bucket = F.pmod(F.hash("id"), F.lit(_LEDGER_BUCKETS)).alias("bucket")
    entries = validated_df.select(
        "id", *order_by, "verdict", bucket, F.lit(batch_id).cast("long").alias("batch")
    )
    ledger = KeyedTable(
        uploads.sparkSession,
        f"{output_dir}/ledger",
        entries.schema,
        "batch",
        ["bucket", order_by[0]],
    )
    lower_bounds = (
        entries.groupBy("bucket").agg(F.min(order_by[0])).collect()
        if ledger.exists()
        else []
    )
    predicates = (
        (F.col("bucket") == bucket_id) & (F.col(order_by[0]) >= bound)
        for bucket_id, bound in lower_bounds
    )
    prior_df = ledger.read().filter(
        (F.col("batch") < batch_id) & reduce(operator.or_, predicates, F.lit(False))
    )
    ledger.upsert(entries)

    rejected_df = (
        validated_df.filter(~is_accepted)
        .dropDuplicates(list(order_by))
        .join(prior_df, list(order_by), "left_anti")
    )
    rejected_df.write.parquet(
        f"{output_dir}/failure_log/batch={batch_id}", mode="overwrite"
    )

    applied_versions = (
        prior_df.filter(is_accepted)
        .groupBy("id")
        .agg(F.max(F.struct(*order_by)).alias("applied"))
    )
    return (
        get_latest_per_id(validated_df.filter(is_accepted), order_by)
        .join(applied_versions, "id", "left")
        .filter(F.col("applied").isNull() | (F.struct(*order_by) > F.col("applied")))
        .drop("verdict", "applied")
    )


class CheckpointClaim(NamedTuple):
    """Whether a stream is resuming, and a token with the same lifetime as its checkpoint and hence its batch ids."""

    is_resumed: bool
    token: str


def claim_checkpoint(
    spark: SparkSession, output_dir: str, purpose: str
) -> CheckpointClaim:
    """Bind the checkpoint in ``output_dir`` to ``purpose``, a one-line description of the stream.

    Raises ``ValueError`` if it was created for a different source or target, since reusing it would skip files.
    """
    if not glob_paths(spark, f"{output_dir}/checkpoint", "offsets/[0-9]*"):
        token = uuid.uuid4().hex
        claim_df = spark.range(0, 1, 1, 1).select(F.lit(f"{token} {purpose}"))
        claim_df.write.mode("overwrite").text(f"{output_dir}/purpose")
        return CheckpointClaim(False, token)
    token, _, stored_purpose = (
        spark.read.text(escape_glob(f"{output_dir}/purpose"))
        .first()
        .value.partition(" ")
    )
    if stored_purpose != purpose:
        raise ValueError(
            f"the stream in {output_dir} loads {stored_purpose}; use another folder for {purpose}"
        )
    return CheckpointClaim(True, token)


def stream_snapshots(
    location: str,
    layout: str,
    index: KeyedTable,
    output_dir: str,
    recreate: bool,
    files_per_trigger: int = 1_000,
) -> int:
    """Upsert the snapshot files that this stream has not processed yet, and return the number of rows loaded.

    With ``recreate``, the first batch with valid records overwrites the index, so neither corrupt files nor a
    restart can truncate it. Resuming fails if the location, layout or index has changed, or the index is missing.
    """
    spark = index.spark
    checkpoint_dir = f"{output_dir}/checkpoint"
    purpose = f"{layout} files from {qualify_path(spark, location)} into {qualify_path(spark, index.path)}"
    if claim_checkpoint(spark, output_dir, purpose).is_resumed and not index.exists():
        raise FileNotFoundError(
            f"the stream in {output_dir} has loaded files into {index.path}, which is gone"
        )
    file_stream = stream_files(
        spark, location, f"{output_dir}/arrivals", files_per_trigger
    )
    reset_index(index, recreate=False)
    ledger = KeyedTable(spark, f"{output_dir}/ledger", "verdict string, batch long")
    row_counts = []

    def has_valid_rows(max_batch_id: int) -> bool:
        return (
            not ledger.read()
            .filter((F.col("verdict") == ACCEPTED) & (F.col("batch") <= max_batch_id))
            .isEmpty()
        )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        overwrite = recreate and not (batch_id and has_valid_rows(batch_id - 1))
        schema = index.declared if overwrite else index.schema
        records = read_snapshot_records(
            batch_df, layout, f"{output_dir}/broken_files/batch={batch_id}", schema
        )
        records = records.withColumn("modified_micros", F.unix_micros("modified_at"))
        latest_df = get_latest_valid_uploads(
            records,
            RECORD_VERSION,
            output_dir,
            batch_id,
            get_embedding_dimensions(schema),
        )
        row_counts.append(
            index.replace(latest_df)
            if overwrite and has_valid_rows(batch_id)
            else index.upsert(latest_df)
        )
        log.info("%d rows loaded into %s so far", sum(row_counts), index.path)

    (
        file_stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return sum(row_counts)


def stream_json_to_index(
    spark: SparkSession,
    data_dir: str,
    snapshots: str = SNAPSHOTS_TABLE,
    output_dir: str | None = None,
    files_per_trigger: int = 1_000,
) -> DataFrame:
    """Upsert JSON array snapshots into the existing index in micro-batches.

    For each id, the record from the most recently modified file is kept, regardless of arrival order.
    """
    output_dir = output_dir or new_folder(spark, "stream-json")
    index = KeyedTable(spark, f"{output_dir}/index", INDEX)
    if not index.exists():
        initial_df = spark.read.schema(INDEX).parquet(
            f"{data_dir}/index_chunks.parquet"
        )
        index.replace(repartition_if_small(initial_df, "id"))
    location = f"{data_dir}/{snapshots}"
    stream_snapshots(
        location,
        JSON,
        index,
        output_dir,
        recreate=False,
        files_per_trigger=files_per_trigger,
    )
    return index.read().select(
        *TEXT_FIELDS, l1_norm(F.col("embedding")).alias("embedding_l1")
    )


def stream_jsonl_to_index(
    spark: SparkSession,
    data_dir: str,
    snapshots: str = SNAPSHOTS_TABLE,
    output_dir: str | None = None,
    files_per_trigger: int = 1_000,
) -> DataFrame:
    """Recreate the index once, then upsert JSON Lines snapshots into it in micro-batches."""
    output_dir = output_dir or new_folder(spark, "stream-jsonl")
    index = KeyedTable(spark, f"{output_dir}/index", INDEX)
    location = f"{data_dir}/{snapshots}"
    stream_snapshots(
        location,
        JSONL,
        index,
        output_dir,
        recreate=True,
        files_per_trigger=files_per_trigger,
    )
    return index.read().select(
        *TEXT_FIELDS, l1_norm(F.col("embedding")).alias("embedding_l1")
    )


def stream_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    files_per_trigger: int,
    search_tables: Sequence[SearchTable] = (),
) -> KeyedTable:
    """Upsert queued uploads into the index in ``output_dir``, syncing its search tables after each micro-batch."""
    index = KeyedTable(spark, f"{output_dir}/index", INDEX)
    if not index.exists():
        initial_df = spark.read.schema(INDEX).parquet(
            f"{data_dir}/index_chunks.parquet"
        )
        index.replace(repartition_if_small(initial_df, "id"))
    for table in search_tables:
        table.follow(index)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        n_loaded = index.upsert(
            get_latest_valid_uploads(
                batch_df,
                ["upload_id"],
                output_dir,
                batch_id,
                get_embedding_dimensions(index.schema),
            )
        )
        log.info("%d rows loaded into %s", n_loaded, index.path)
        for table in search_tables:
            table.follow(index)

    (
        spark.readStream.schema(CHUNK_UPLOADS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{data_dir}/{{chunk_uploads.parquet}}")
        .writeStream.foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return index


def stream_upsert_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_trigger: int = 1_000,
) -> DataFrame:
    """Upsert queued uploads into the index. A late or redelivered upload never overwrites a newer one.

    Each rejected upload is written to ``failure_log`` once. The final index matches that of ``upsert_index``.
    """
    index = stream_uploads(
        spark,
        data_dir,
        output_dir or new_folder(spark, "stream-uploads"),
        files_per_trigger,
    )
    return index.read().select(
        *TEXT_FIELDS, l1_norm(F.col("embedding")).alias("embedding_l1")
    )


def stream_upload_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_trigger: int = 1_000,
) -> DataFrame:
    """Track upload progress as counts of records, rejections, embeddings and bytes per UTC day.

    Duplicates can arrive arbitrarily late, so there is no watermark. The deduplication state holds one id per
    upload; use the RocksDB state store for large queues.
    """
    output_dir = output_dir or new_folder(spark, "upload-progress")
    progress = KeyedTable(
        spark, f"{output_dir}/progress", PROGRESS_SCHEMA, key="saved_day"
    )

    # Derive the date from epoch days so it does not depend on the session time zone.
    utc_date = F.date_from_unix_date(
        F.floor(F.unix_seconds("saved_at") / 86_400).cast("int")
    )
    is_accepted = F.col("is_accepted")
    daily_metrics = (
        spark.readStream.schema(CHUNK_UPLOADS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{data_dir}/{{chunk_uploads.parquet}}")
        .select(
            "upload_id",
            F.coalesce(utc_date.cast("string"), F.lit("unknown")).alias("saved_day"),
            (validate_chunk() == ACCEPTED).alias("is_accepted"),
            F.col("embedding").isNotNull().alias("is_embedded"),
            F.zeroifnull(F.octet_length("content")).alias("n_bytes"),
        )
        .dropDuplicates(["upload_id"])
        .groupBy("saved_day")
        .agg(
            F.count("*").alias("n_uploads"),
            F.count_if(~is_accepted).alias("n_refused"),
            F.count_if(is_accepted & F.col("is_embedded")).alias("n_embedded"),
            F.sum(F.when(is_accepted, F.col("n_bytes")).otherwise(0)).alias(
                "content_bytes"
            ),
        )
    )
    (
        daily_metrics.writeStream.outputMode("update")
        .foreachBatch(lambda changed_days, _: progress.upsert(changed_days))
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return progress.read()
