"""End-to-end jobs that load source files or saved snapshots into an external search service.

Delivery statuses are stored in an ``Outbox``, so a rerun with the same ``output_dir`` sends only undelivered
records. Without a receiver, the jobs do a dry run against a flaky stub, recording retry delays instead of
sleeping. A dry run writes to a separate directory, so its output cannot be mistaken for a real delivery.
"""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chunkmill.cluster import (
    ensure_checkpoint_dir,
    iter_slices,
    join_skewed,
    new_folder,
    add_row_numbers,
)
from chunkmill.functions.vectors import l1_norm
from chunkmill.operators.chunking import (
    BpeTokenizer,
    ChunkRule,
    Tokenizer,
    split_into_chunks,
)
from chunkmill.operators.delivery import (
    NO_SLEEP_RETRY,
    Delivery,
    Outbox,
    Receiver,
    DryRunReceiver,
    require_sent,
)
from chunkmill.operators.documents import (
    FILE_ORDER,
    to_numbered_documents,
    with_row_text,
)
from chunkmill.operators.embedding import EmbeddingConfig, HashingEmbedder
from chunkmill.operators.enrichment import enrich, build_shareholder_lookup
from chunkmill.operators.indexing import LoadRejectedError
from chunkmill.remote import CALLS_PER_CORE_AND_SLICE, NO_QUOTA, Quota, RetryPolicy
from chunkmill.schema import (
    EMBEDDING_DIMENSIONS,
    INDEX,
    TEXT_FIELDS,
    UPLOAD_BATCH_SIZE,
    with_embedding_metadata,
)
from chunkmill.sources.corpus import CORPUS_TABLE, read_records, route_files
from chunkmill.sources.files import list_files, stream_files
from chunkmill.sources.paths import qualify_path
from chunkmill.sources.snapshots import (
    JSON,
    SNAPSHOTS_TABLE,
    list_snapshot_files,
    read_snapshot_records,
    write_snapshot,
)
from chunkmill.streaming.uploads import RECORD_VERSION, claim_checkpoint


def _compute_load_fingerprint(delivery: Delivery, *contents: object) -> str:
    """Return a fingerprint that identifies a load by its target, batch size, schema and contents."""
    return json.dumps(
        [
            delivery.target,
            delivery.batch_size,
            delivery.schema.json(),
            *map(str, contents),
        ]
    )


def _count_and_checksum(rows: DataFrame) -> tuple[int, object]:
    return tuple(
        rows.agg(
            F.count("*"),
            F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")),
        ).first()
    )


def deliver_chunks(
    chunks: DataFrame,
    embedding: EmbeddingConfig | None,
    snapshot: tuple[str, str] | None,
    delivery: Delivery,
    output_dir: str,
) -> DataFrame:
    """Embed the chunks of numbered documents, write an optional ``snapshot`` (path, layout), and send them.

    Batches follow source order, and their statuses are persisted after each slice. Embedded chunks are materialized
    first, so each is embedded once, and neither the snapshot nor the receiver's index is modified unless all succeed.
    Returns the stored ``statuses`` joined with the chunks as sent.
    """
    spark = chunks.sparkSession
    fields = delivery.schema.names
    ensure_checkpoint_dir(spark)
    sort_cols = ["doc_idx", "token_offset", "id"]
    conformed = chunks.to(
        StructType([*chunks.select("doc_idx", "token_offset").schema, *delivery.schema])
    )
    numbered_chunks = add_row_numbers(
        conformed.checkpoint().orderBy(*sort_cols), "place"
    ).select("place", *fields)
    n_chunks, checksum = _count_and_checksum(numbered_chunks)
    load_id = _compute_load_fingerprint(
        delivery, n_chunks, checksum, embedding and embedding.model
    )
    if embedding:
        numbered_chunks = embedding.add_durably(numbered_chunks, output_dir, ["place"])
        # Embeddings from a paid model are already persisted, and without a snapshot are read at most once, to be sent.
        if embedding.is_free or snapshot:
            staging_dir = new_folder(spark, "embedded")
            numbered_chunks.write.parquet(staging_dir)
            numbered_chunks = spark.read.schema(numbered_chunks.schema).parquet(
                staging_dir
            )
    if snapshot:
        write_snapshot(numbered_chunks, *snapshot, delivery.schema)

    outbox = Outbox(spark, output_dir, delivery, load_id, "place long")
    outbox.resend_failed()
    # Parallelism, and so slice size, may differ on a rerun, so each step is keyed by the cumulative count of chunks sent.
    n_tasks = delivery.quota.n_tasks or spark.sparkContext.defaultParallelism
    n_sent = outbox.last_step or 0
    slice_size = CALLS_PER_CORE_AND_SLICE * n_tasks * delivery.batch_size
    if n_sent < n_chunks or not outbox.is_begun:
        batch_no = F.floor(F.col("place") / delivery.batch_size).alias("batch_no")
        unsent = numbered_chunks.select(
            "place", *fields, batch_no, (F.col("place") - n_sent).alias("turn")
        ).filter("turn >= 0")
        for slice_no, slice_df in iter_slices(
            unsent, "turn", n_chunks - n_sent, slice_size
        ):
            outbox.send(
                slice_df.drop("turn"),
                min(n_sent + (slice_no + 1) * slice_size, n_chunks),
            )

    statuses = outbox.log_failures().select(
        "place",
        "batch_no",
        (F.col("place") % delivery.batch_size).cast("int").alias("slot"),
        F.col("last_attempts").alias("attempts"),
        "status",
        "waited_seconds",
        "error",
        "run_no",
    )
    return numbered_chunks.join(statuses, "place").drop("place")


def _chunk_files(
    spark: SparkSession,
    location: str,
    output_dir: str,
    rule: ChunkRule,
    tokenizer: Tokenizer,
) -> DataFrame:
    tokenizer.require_vocabulary(spark)
    files = route_files(list_files(spark, location))
    records = read_records(
        files, f"{output_dir}/unreadable_files", prepare=with_row_text
    )

    is_lookup = F.col("route") == "lookup"
    lookup = build_shareholder_lookup(records.filter(is_lookup), FILE_ORDER)
    numbered_docs = to_numbered_documents(records.filter(~is_lookup), FILE_ORDER)
    return split_into_chunks(
        enrich(numbered_docs, lookup), F.col("doc_idx"), rule, tokenizer
    )


def finish_ingest(
    spark: SparkSession,
    location: str,
    output_dir: str,
    embedding: EmbeddingConfig,
    delivery: Delivery,
    tokenizer: Tokenizer = BpeTokenizer(),
    rule: ChunkRule = ChunkRule(),
) -> DataFrame:
    """Ingest the files at ``location`` into a receiver, resuming after embedding or search service outages.

    An incomplete run writes a failure log and raises ``UnfinishedWorkError``. A rerun embeds only texts that have
    no vector from this model yet, and sends only batches that this receiver has not accepted. The receiver
    recreates its index once, after every chunk is embedded. Changed files start a new load, which reuses
    existing vectors but is sent in full. Returns each chunk with its delivery status.
    """
    delivery = replace(delivery, schema=embedding.index_for(delivery.schema))
    chunks = _chunk_files(spark, location, output_dir, rule, tokenizer)
    return require_sent(deliver_chunks(chunks, embedding, None, delivery, output_dir))


def ingest_corpus_to_receiver(
    spark: SparkSession,
    data_dir: str,
    corpus: str = CORPUS_TABLE,
    output_dir: str | None = None,
    receiver: Receiver | None = None,
    embedding: EmbeddingConfig = EmbeddingConfig(HashingEmbedder(768)),
    tokenizer: Tokenizer = BpeTokenizer("byte_bpe_multi_50k"),
    rule: ChunkRule = ChunkRule(),
    batch_size: int = UPLOAD_BATCH_SIZE,
    retry: RetryPolicy = RetryPolicy(),
    quota: Quota = NO_QUOTA,
) -> DataFrame:
    """Chunk and embed the corpus, write a JSON snapshot, then recreate and load the receiver's index.

    The index uses the embedder's dimensions. A batch that exhausts its retries is recorded and does not block others.
    """
    output_dir = output_dir or new_folder(spark, "ingest-receiver")
    if receiver is None:
        receiver = DryRunReceiver(unreliable=True)
        retry = NO_SLEEP_RETRY
        output_dir = f"{output_dir}/rehearsal"
    delivery = Delivery(
        receiver, embedding.index_for(INDEX), True, batch_size, retry, quota
    )
    chunks = _chunk_files(spark, f"{data_dir}/{corpus}", output_dir, rule, tokenizer)
    results = deliver_chunks(
        chunks, embedding, (f"{output_dir}/snapshot", JSON), delivery, output_dir
    )
    embedding_l1 = l1_norm(F.col("embedding")).alias("embedding_l1")
    return results.select(
        *TEXT_FIELDS, embedding_l1, "batch_no", "slot", "attempts", "status"
    )


def deliver_snapshots(
    spark: SparkSession,
    location: str,
    layout: str | None,
    delivery: Delivery,
    output_dir: str,
    streaming: bool,
    files_per_trigger: int = 1_000,
) -> DataFrame:
    """Send all records from snapshot files in the given ``layout`` (both if None), batched per file.

    Records are versioned by file modification time, path and record number. Returns the stored statuses, where
    ``is_current`` marks the latest delivered record for each id, which is the version the receiver holds.
    Streaming sends only unprocessed files and retries failed batches. The receiver recreates its index once,
    just before the first records are sent, so an input of only corrupt files cannot truncate it.
    """

    def open_outbox(load_id: str) -> Outbox:
        version_schema = "modified_micros long, path string, record_no long"
        outbox = Outbox(
            spark,
            output_dir,
            delivery,
            load_id,
            version_schema,
            within=RECORD_VERSION[:2],
        )
        outbox.resend_failed()
        return outbox

    def send_files(files: DataFrame, batch_id: int) -> None:
        if outbox.last_step is not None and batch_id <= outbox.last_step:
            return
        report_dir = f"{output_dir}/broken_files/batch={batch_id}"
        records = read_snapshot_records(files, layout, report_dir, delivery.schema)
        if (
            not outbox.is_begun
            and records.isEmpty()
            and not spark.read.parquet(report_dir).isEmpty()
        ):
            if streaming or not delivery.recreate:
                return
            raise LoadRejectedError(
                f"no record is readable, so the receiver keeps its index; see {report_dir}"
            )
        ordering_cols = {
            "modified_micros": F.unix_micros("modified_at"),
            "batch_no": F.floor(F.col("record_no") / delivery.batch_size),
        }
        outbox.send(records.withColumns(ordering_cols).drop("modified_at"), batch_id)

    if streaming:
        stream_description = f"{layout or 'all'} files from {qualify_path(spark, location)} into {delivery.target}"
        outbox = open_outbox(
            claim_checkpoint(spark, output_dir, stream_description).token
        )
        (
            stream_files(spark, location, f"{output_dir}/arrivals", files_per_trigger)
            .writeStream.foreachBatch(send_files)
            .option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
    else:
        snapshot_files = list_snapshot_files(
            spark, location, layout, required=delivery.recreate
        )
        file_metadata = snapshot_files.select(
            "path", F.unix_micros("modified_at"), "n_bytes"
        )
        outbox = open_outbox(
            _compute_load_fingerprint(
                delivery,
                qualify_path(spark, location),
                *_count_and_checksum(file_metadata),
            )
        )
        send_files(snapshot_files, 0)

    statuses = (
        outbox.log_failures()
        .drop("attempts", "batch", "chunk")
        .withColumnRenamed("last_attempts", "attempts")
    )
    version = F.struct(*RECORD_VERSION)
    latest_versions = (
        statuses.filter(F.col("status") == "delivered")
        .groupBy("id")
        .agg(F.max(version).alias("latest"))
    )
    is_current = version.eqNullSafe(F.col("latest"))
    return (
        join_skewed(statuses, latest_versions, ["id"], "left")
        .withColumn("is_current", is_current)
        .drop("latest")
    )


def stream_snapshots_to_receiver(
    spark: SparkSession,
    data_dir: str,
    snapshots: str = SNAPSHOTS_TABLE,
    output_dir: str | None = None,
    receiver: Receiver | None = None,
    dimensions: int = EMBEDDING_DIMENSIONS,
    recreate: bool = True,
    batch_size: int = UPLOAD_BATCH_SIZE,
    retry: RetryPolicy = RetryPolicy(),
    streaming: bool = True,
    quota: Quota = NO_QUOTA,
) -> DataFrame:
    """Upload snapshots in either layout incrementally, or as a batch job if ``streaming`` is False.

    Records are sent as is, even with a missing or duplicate id. Corrupt files are listed in ``broken_files``.
    """
    output_dir = output_dir or new_folder(spark, "stream-receiver")
    if receiver is None:
        receiver = DryRunReceiver(unreliable=True, dimensions=dimensions)
        retry = NO_SLEEP_RETRY
        output_dir = f"{output_dir}/rehearsal"
    delivery = Delivery(
        receiver,
        with_embedding_metadata(INDEX, dimensions),
        recreate,
        batch_size,
        retry,
        quota,
    )
    statuses = deliver_snapshots(
        spark, f"{data_dir}/{snapshots}", None, delivery, output_dir, streaming
    )
    return statuses.select(
        "path", "record_no", "id", "batch_no", "attempts", "status", "is_current"
    )
