"""Streaming ingestion of files, source rows and lookup rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.cluster import new_folder, repartition_if_small
from chunkmill.functions.text import name_key
from chunkmill.functions.vectors import l1_norm
from chunkmill.operators.chunking import (
    BpeTokenizer,
    ChunkRule,
    Tokenizer,
    split_into_chunks,
)
from chunkmill.operators.documents import FILE_ORDER, to_documents, with_row_text
from chunkmill.operators.embedding import EmbeddingConfig
from chunkmill.operators.enrichment import (
    enrich,
    build_shareholder_lookup,
    with_shareholders,
)
from chunkmill.schema import (
    INDEX,
    METADATA_FIELDS,
    SEARCH_RESULTS_SCHEMA,
    SHAREHOLDER_RESULTS_SCHEMA,
    TEXT_FIELDS,
)
from chunkmill.sources.corpus import CORPUS_TABLE, read_records, route_files
from chunkmill.sources.files import list_files, stream_files
from chunkmill.sources.keyed_table import KeyedTable
from chunkmill.sources.paths import glob_paths
from chunkmill.sources.snapshots import JSONL, write_snapshot

LOOKUP_SCHEMA = "name_key string, actionnaires string"


def stream_corpus_to_index(
    spark: SparkSession,
    data_dir: str,
    corpus: str = CORPUS_TABLE,
    output_dir: str | None = None,
    files_per_trigger: int = 1_000,
    rule: ChunkRule = ChunkRule(),
    tokenizer: Tokenizer = BpeTokenizer(),
) -> DataFrame:
    """Index CSV and text files as they arrive, using the lookup table built on the first run.

    A document's ordinal is the MD5 of its path plus its row number, so ids don't depend on arrival order.
    """
    output_dir = output_dir or new_folder(spark, "stream-corpus")
    index = KeyedTable(spark, f"{output_dir}/index", INDEX)
    lookup = KeyedTable(
        spark, f"{output_dir}/shareholders", LOOKUP_SCHEMA, key="name_key"
    )
    if not lookup.exists():
        lookup_files = route_files(
            list_files(spark, f"{data_dir}/{corpus}"), extensions=()
        )
        lookup_rows = read_records(
            lookup_files, f"{output_dir}/unreadable_lookup_files"
        )
        lookup.replace(build_shareholder_lookup(lookup_rows, FILE_ORDER))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = read_records(
            batch_df,
            f"{output_dir}/unreadable_files/batch={batch_id}",
            prepare=with_row_text,
        )
        documents = to_documents(
            enrich(repartition_if_small(records, *FILE_ORDER), lookup.read())
        )
        index.upsert(
            split_into_chunks(
                documents, F.concat_ws("-", F.md5("path"), "row_no"), rule, tokenizer
            )
        )

    file_stream = stream_files(
        spark, f"{data_dir}/{corpus}", f"{output_dir}/arrivals", files_per_trigger
    )
    (
        route_files(file_stream)
        .filter(F.col("route").isin("csv", "txt"))
        .writeStream.foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return index.read().select(*TEXT_FIELDS)


def stream_enriched_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_trigger: int = 1_000,
    rule: ChunkRule = ChunkRule(),
    embedding: EmbeddingConfig = EmbeddingConfig(),
    tokenizer: Tokenizer = BpeTokenizer(),
) -> DataFrame:
    """Clean, enrich, chunk and embed incoming source rows, and append them to a JSON Lines snapshot.

    Writes are idempotent: each micro-batch has its own snapshot subdirectory, which is overwritten on replay.
    """
    output_dir = output_dir or new_folder(spark, "stream-chunks")
    lookup = KeyedTable(
        spark, f"{output_dir}/shareholders", LOOKUP_SCHEMA, key="name_key"
    )
    if not lookup.exists():
        lookup_rows = spark.read.schema(SHAREHOLDER_RESULTS_SCHEMA).parquet(
            f"{data_dir}/shareholder_results.parquet"
        )
        lookup.replace(build_shareholder_lookup(lookup_rows))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        documents = to_documents(
            enrich(repartition_if_small(batch_df, "row_id"), lookup.read())
        )
        chunks = split_into_chunks(documents, F.col("row_id"), rule, tokenizer)
        embedded_chunks = embedding.add_durably(chunks, output_dir, for_snapshot=True)
        write_snapshot(
            embedded_chunks, f"{output_dir}/snapshot/batch-{batch_id}", JSONL
        )

    (
        spark.readStream.schema(SEARCH_RESULTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{data_dir}/{{search_results.parquet}}")
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    batch_dirs = glob_paths(spark, f"{output_dir}/snapshot", "batch-*")
    snapshot_df = spark.read.schema(INDEX).json(
        batch_dirs, mode="FAILFAST", lineSep="\n"
    )
    embedding_l1 = l1_norm(F.col("embedding")).alias("embedding_l1")
    return snapshot_df.select(
        "id", *METADATA_FIELDS, "actionnaires", "content", embedding_l1
    )


def stream_shareholder_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_trigger: int = 1_000,
) -> DataFrame:
    """Incrementally update the shareholder lookup. The state holds one small row per company and never expires."""
    output_dir = output_dir or new_folder(spark, "stream-lookup")
    lookup = KeyedTable(
        spark,
        f"{output_dir}/shareholders",
        f"{LOOKUP_SCHEMA}, row_id long",
        key="name_key",
    )

    lookup_rows = (
        spark.readStream.schema(SHAREHOLDER_RESULTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{data_dir}/{{shareholder_results.parquet}}")
        .filter(F.col("name").isNotNull())
    )
    latest_per_company = (
        with_shareholders(lookup_rows)
        .groupBy(name_key(F.col("name")).alias("name_key"))
        .agg(
            F.max_by("actionnaires", "row_id").alias("actionnaires"),
            F.max("row_id").alias("row_id"),
        )
    )
    (
        latest_per_company.writeStream.outputMode("update")
        .foreachBatch(lambda changed_companies, _: lookup.upsert(changed_companies))
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return lookup.read()
