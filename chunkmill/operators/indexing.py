"""Create, load, back up and validate the search index.

The index is a ``KeyedTable`` at ``<output_dir>/index``. If it does not exist, jobs initialize it from a copy
of the ``index_chunks`` table, which is never modified.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chunkmill.cluster import (
    ensure_checkpoint_dir,
    join_skewed,
    new_folder,
    repartition_if_small,
)
from chunkmill.functions.chunks import ACCEPTED, extract_doc_ordinal, validate_chunk
from chunkmill.functions.vectors import l1_norm
from chunkmill.schema import (
    CHUNK_UPLOADS_SCHEMA,
    EMBEDDING_DIMENSIONS,
    INDEX,
    NOT_FOUND,
    TEXT_FIELDS,
    get_embedding_dimensions,
)
from chunkmill.sources.keyed_table import ValidationHook, KeyedTable

log = logging.getLogger(__name__)


class LoadRejectedError(RuntimeError):
    """Raised when a staged load fails validation before commit, leaving the index unchanged."""


def guard_against_loss(
    index: KeyedTable, report_paths: Sequence[str], min_retained_ratio: float = 0.0
) -> ValidationHook:
    """Return a validation hook that protects a non-empty index from data loss when it is replaced.

    The hook rejects a load if its row count is at most ``min_retained_ratio`` times the live count and any report
    in ``report_paths`` lists corrupt files or rejected records. An error-free load may be any size, even empty.
    """

    def validate_load(staged_df: DataFrame) -> None:
        if index.partitions() and (
            n_staged := staged_df.count()
        ) <= min_retained_ratio * (n_live := index.read().count()):
            if nonempty_reports := [
                path
                for path in report_paths
                if not index.spark.read.parquet(path).isEmpty()
            ]:
                raise LoadRejectedError(
                    f"{n_staged} rows would replace the {n_live} of {index.path}; see {nonempty_reports}"
                )

    return validate_load


def get_latest_per_id(uploads_df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest full row for each ``id``. Partial aggregation keeps the shuffle small for hot keys."""
    value_cols = [name for name in uploads_df.columns if name != "id"]
    latest_df = uploads_df.groupBy("id").agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("winner")
    )
    return latest_df.select("id", "winner.*")


def validate_and_deduplicate_uploads(
    uploads_df: DataFrame,
    order_cols: Sequence[str],
    failure_log_path: str,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Return the latest valid upload for each id, and write rejected rows to the failure log.

    Validation runs before deduplication so an invalid upload cannot supersede a valid one.
    """
    rejected_df = uploads_df.withColumn("verdict", validate_chunk(dimensions)).filter(
        F.col("verdict") != ACCEPTED
    )
    observation = Observation()
    rejected_df = rejected_df.dropDuplicates(list(order_cols)).observe(
        observation, F.count("*").alias("n_rows")
    )
    rejected_df.write.parquet(failure_log_path, mode="overwrite")
    if n_rejected := observation.get["n_rows"]:
        log.warning(
            "%d rows were refused; they are in %s", n_rejected, failure_log_path
        )
    return get_latest_per_id(
        uploads_df.filter(validate_chunk(dimensions) == ACCEPTED), order_cols
    )


def require_valid(
    chunks_df: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Return the chunks unchanged, with a lazy assertion that fails the job on the first invalid chunk."""
    status = validate_chunk(dimensions)
    message = F.format_string("the index refuses chunk %s: %s", "id", status)
    return chunks_df.filter(F.assert_true(status == ACCEPTED, message).isNull())


def reset_index(index: KeyedTable, recreate: bool) -> None:
    """Create an empty index with the declared schema. An existing index is only replaced if ``recreate`` is set."""
    if recreate or not index.exists():
        index.replace(index.spark.createDataFrame([], index.declared).limit(0))


def copy_index(source: KeyedTable, target_path: str) -> KeyedTable:
    """Copy an index and its schema for backup or restore, and verify the copy by row count and checksum."""
    if not source.exists():
        raise FileNotFoundError(f"there is no index at {source.path}")
    source_df = source.read()
    target = KeyedTable(source.spark, target_path, source.schema)
    target.replace(source_df)

    checksum = _fingerprint(source_df.columns).cast("decimal(20,0)")
    reconciliation_df = source_df.select(
        F.lit(1).alias("row"), checksum.alias("checksum")
    ).union(target.read().select(F.lit(-1), -checksum))
    if any(reconciliation_df.agg(F.sum("row"), F.sum("checksum")).first()):
        raise RuntimeError(f"the copy at {target_path} differs from {source.path}")
    return target


def _fingerprint(fields: Sequence[str]) -> Column:
    """Compute a 64-bit hash of an index row. Spark's hash skips nulls, so null indicators are hashed too."""
    return F.xxhash64(*fields, *map(F.isnull, fields), F.array_size("embedding"))


def create_or_reset_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_name: str = "index",
) -> DataFrame:
    """Reset the index with ``recreate`` off, then on. Return its stored schema and non-null counts after each reset."""
    output_dir = output_dir or new_folder(spark, "reset-index")
    path = f"{output_dir}/{index_name}"
    index = KeyedTable(spark, path, INDEX)
    if not index.exists():
        seed_df = spark.read.schema(INDEX).parquet(f"{data_dir}/index_chunks.parquet")
        index.replace(repartition_if_small(seed_df, "id"))

    count_dfs = []
    for recreate, count_col in ((False, "n_kept"), (True, "n_left")):
        reset_index(index, recreate)
        non_null_counts_df = index.read().agg(
            *(F.count(field).alias(field) for field in INDEX.names)
        )
        count_dfs.append(
            non_null_counts_df.unpivot([], INDEX.names, "field_name", count_col)
        )

    attributes = ("is_key", "filterable", "searchable", "retrievable", "dimensions")
    stored_fields = [
        {
            "field_name": field.name,
            "field_no": position,
            "field_type": field.dataType.simpleString(),
        }
        | {attribute: field.metadata.get(attribute) for attribute in attributes}
        for position, field in enumerate(KeyedTable(spark, path, INDEX).schema)
    ]
    schema_df = spark.createDataFrame(
        pa.Table.from_pylist(stored_fields),
        "field_name string, field_no int, field_type string, is_key boolean, filterable boolean, "
        "searchable boolean, retrievable boolean, dimensions int",
    )
    return schema_df.join(count_dfs[0], "field_name").join(count_dfs[1], "field_name")


def validate_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate queued chunks against the index constraints, and write accepted and rejected rows separately.

    A single pass writes both partitions: ``uploads/accepted=true`` and the failure log ``uploads/accepted=false``.
    """
    output_dir = output_dir or new_folder(spark, "validate-uploads")
    uploads_df = spark.read.schema(CHUNK_UPLOADS_SCHEMA).parquet(
        f"{data_dir}/chunk_uploads.parquet"
    )
    validated_df = (
        uploads_df.dropDuplicates(["upload_id"])
        .withColumn("verdict", validate_chunk())
        .withColumn("accepted", F.col("verdict") == ACCEPTED)
    )
    validated_df.write.partitionBy("accepted").parquet(
        f"{output_dir}/uploads", mode="overwrite"
    )
    stored_df = spark.read.schema(validated_df.schema).parquet(f"{output_dir}/uploads")
    return stored_df.select(
        "upload_id",
        "id",
        "verdict",
        F.octet_length("content").cast("long").alias("content_bytes"),
        F.array_size("embedding").alias("embedding_dims"),
    )


def upsert_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert queued chunks into the index. The latest valid upload for each id replaces the entire row.

    Nulls in an upload overwrite stored values, and no rows are deleted. Rejected uploads are written to
    ``failure_log``. Returns the index with each embedding summarized by its L1 norm.
    """
    output_dir = output_dir or new_folder(spark, "upsert-index")
    index = KeyedTable(spark, f"{output_dir}/index", INDEX)
    if not index.exists():
        seed_df = spark.read.schema(INDEX).parquet(f"{data_dir}/index_chunks.parquet")
        index.replace(repartition_if_small(seed_df, "id"))

    uploads_df = spark.read.schema(CHUNK_UPLOADS_SCHEMA).parquet(
        f"{data_dir}/chunk_uploads.parquet"
    )
    n_loaded = index.upsert(
        validate_and_deduplicate_uploads(
            uploads_df,
            ["upload_id"],
            f"{output_dir}/failure_log",
            get_embedding_dimensions(index.schema),
        )
    )
    log.info("%d rows loaded into %s", n_loaded, index.path)
    return index.read().select(
        *TEXT_FIELDS, l1_norm(F.col("embedding")).alias("embedding_l1")
    )


def preview_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what an upsert would insert or update, and which stale chunks of re-uploaded documents would remain.

    Rows are compared by fingerprint, so only ids and hashes are shuffled, never text or vectors.
    """
    index_df = spark.read.schema(INDEX).parquet(f"{data_dir}/index_chunks.parquet")
    uploads_df = spark.read.schema(CHUNK_UPLOADS_SCHEMA).parquet(
        f"{data_dir}/chunk_uploads.parquet"
    )

    ensure_checkpoint_dir(spark)
    fingerprint = _fingerprint(INDEX.names)
    document_key = extract_doc_ordinal(F.col("id")).alias("document")
    accepted_df = uploads_df.filter(validate_chunk() == ACCEPTED).select(
        "id", "upload_id", fingerprint.alias("uploaded")
    )
    latest_df = get_latest_per_id(accepted_df, ["upload_id"]).checkpoint()

    reuploaded_df = latest_df.select(
        document_key, F.lit(True).alias("is_reuploaded")
    ).distinct()
    existing_df = join_skewed(
        index_df.select("id", document_key, fingerprint.alias("stored")),
        reuploaded_df,
        ["document"],
        "left",
    )
    change_type = (
        F.when(F.col("stored").isNull(), "new")
        .when(F.col("uploaded") == F.col("stored"), "same")
        .when(F.col("uploaded").isNotNull(), "changed")
        .when(F.col("is_reuploaded"), "leftover")
        .otherwise("untouched")
    )
    return existing_df.join(latest_df, "id", "full").select(
        "id", "upload_id", change_type.alias("effect")
    )


def rebuild_index_with_backup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up the live index, rebuild it from the queued chunks only, and return the rows of both versions.

    The backup is verified before the live index is modified. Use ``restore_index`` to roll back.
    """
    output_dir = output_dir or new_folder(spark, "rebuild-index")
    live_index = KeyedTable(spark, f"{output_dir}/index", INDEX)
    if not live_index.exists():
        seed_df = spark.read.schema(INDEX).parquet(f"{data_dir}/index_chunks.parquet")
        live_index.replace(repartition_if_small(seed_df, "id"))

    backup_index = copy_index(live_index, f"{output_dir}/backup")
    uploads_df = spark.read.schema(CHUNK_UPLOADS_SCHEMA).parquet(
        f"{data_dir}/chunk_uploads.parquet"
    )
    live_index.replace(
        validate_and_deduplicate_uploads(
            uploads_df, ["upload_id"], f"{output_dir}/failure_log"
        )
    )

    summary_cols = [*TEXT_FIELDS, l1_norm(F.col("embedding")).alias("embedding_l1")]
    backup_df = backup_index.read().select(
        F.lit("backup").alias("store"), *summary_cols
    )
    return backup_df.union(live_index.read().select(F.lit("live"), *summary_cols))


def restore_index(spark: SparkSession, output_dir: str) -> DataFrame:
    """Restore the live index from the backup created by ``rebuild_index_with_backup``."""
    return copy_index(
        KeyedTable(spark, f"{output_dir}/backup", INDEX), f"{output_dir}/index"
    ).read()


def index_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chunks with content, embeddings and known shareholders for each value of each filterable field.

    Null values are grouped separately and flagged with ``is_missing``.
    """
    index_df = spark.read.schema(INDEX).parquet(f"{data_dir}/index_chunks.parquet")
    filterable_fields = [field.name for field in INDEX if field.metadata["filterable"]]
    checks = {
        "n_with_content": F.col("content") != "",
        "n_embedded": F.col("embedding").isNotNull(),
        "n_with_shareholders": ~F.col("actionnaires").isin("", NOT_FOUND),
    }
    return (
        index_df.withColumns(checks)
        .unpivot(list(checks), filterable_fields, "field_name", "value")
        .groupBy(
            "field_name",
            F.isnull("value").alias("is_missing"),
            F.nvl("value", F.lit("")).alias("field_value"),
        )
        .agg(
            F.count("*").alias("n_chunks"),
            *(F.count_if(name).alias(name) for name in checks),
        )
    )
