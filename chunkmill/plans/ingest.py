"""End-to-end pipelines that ingest files or tables into an index, or reload it from snapshots.

The index is never truncated before a load. New rows are committed atomically, so the previous version
stays readable if the run fails.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chunkmill.cluster import new_folder, repartition_if_small
from chunkmill.functions.vectors import l1_norm
from chunkmill.operators.chunking import (
    BpeTokenizer,
    ChunkRule,
    Tokenizer,
    split_into_chunks,
    with_pieces,
)
from chunkmill.operators.documents import (
    FILE_ORDER,
    TABLE_ORDER,
    combine_sources,
    to_documents,
    to_numbered_documents,
    with_row_text,
)
from chunkmill.operators.embedding import EmbeddingConfig
from chunkmill.operators.enrichment import (
    build_attribute_lookup,
    enrich,
    build_shareholder_lookup,
)
from chunkmill.operators.indexing import (
    validate_and_deduplicate_uploads,
    guard_against_loss,
    require_valid,
)
from chunkmill.schema import (
    EMBEDDING_DIMENSIONS,
    INDEX,
    NOT_FOUND,
    SEARCH_RESULTS_SCHEMA,
    SHAREHOLDER_RESULTS_SCHEMA,
    TEXT_FIELDS,
    TEXT_REPORTS_SCHEMA,
    UPLOAD_BATCH_SIZE,
    index_field,
    get_embedding_dimensions,
    with_embedding_metadata,
)
from chunkmill.sources.corpus import CORPUS_TABLE, read_records, route_files
from chunkmill.sources.files import list_files
from chunkmill.sources.keyed_table import KeyedTable
from chunkmill.sources.paths import bytes_per_folder
from chunkmill.sources.snapshots import (
    JSON,
    JSONL,
    RECORD_ORDER,
    SNAPSHOTS_TABLE,
    list_snapshot_files,
    read_snapshot,
    read_snapshot_records,
    write_snapshot,
)

log = logging.getLogger(__name__)

COMPANY_FIELDS = (
    index_field("category", filterable=True),
    index_field("legal_status", filterable=True),
)


def ingest_corpus_to_index(
    spark: SparkSession,
    data_dir: str,
    corpus: str = CORPUS_TABLE,
    output_dir: str | None = None,
    rule: ChunkRule = ChunkRule(),
    tokenizer: Tokenizer = BpeTokenizer(),
) -> DataFrame:
    """Run the default pipeline: clean, enrich and chunk the files, write a JSON snapshot and rebuild the index.

    Unreadable files are reported and skipped. The index is loaded from the snapshot, so both contain the same
    chunks. Returns the index.
    """
    output_dir = output_dir or new_folder(spark, "ingest")
    tokenizer.require_vocabulary(spark)
    files = route_files(list_files(spark, f"{data_dir}/{corpus}"))
    records = read_records(
        files, f"{output_dir}/unreadable_files", prepare=with_row_text
    )

    is_lookup = F.col("route") == "lookup"
    lookup = build_shareholder_lookup(records.filter(is_lookup), FILE_ORDER)
    documents = to_numbered_documents(records.filter(~is_lookup), FILE_ORDER)
    chunks = split_into_chunks(
        enrich(documents, lookup), F.col("doc_idx"), rule, tokenizer
    )
    n_chunks = write_snapshot(chunks, f"{output_dir}/snapshot", JSON)

    index = KeyedTable(spark, f"{output_dir}/index", INDEX)
    n_loaded = index.replace(
        require_valid(read_snapshot(spark, f"{output_dir}/snapshot", JSON))
    )
    log.info(
        "%d documents gave %d chunks, and %d rows were loaded",
        documents.count(),
        n_chunks,
        n_loaded,
    )
    return index.read().select(
        *TEXT_FIELDS, F.col("embedding").isNotNull().alias("has_embedding")
    )


def ingest_corpus_with_embeddings(
    spark: SparkSession,
    data_dir: str,
    corpus: str = CORPUS_TABLE,
    output_dir: str | None = None,
    rule: ChunkRule = ChunkRule(),
    embedding: EmbeddingConfig = EmbeddingConfig(),
    tokenizer: Tokenizer = BpeTokenizer(),
) -> DataFrame:
    """Chunk the files with the model's tokenizer, embed the chunks and build an index tied to that model.

    The index is loaded from the JSON Lines snapshot, so each chunk is embedded only once.
    """
    output_dir = output_dir or new_folder(spark, "ingest-vectors")
    tokenizer.require_vocabulary(spark)
    files = route_files(list_files(spark, f"{data_dir}/{corpus}"))
    records = read_records(
        files, f"{output_dir}/unreadable_files", prepare=with_row_text
    )

    is_lookup = F.col("route") == "lookup"
    lookup = build_shareholder_lookup(records.filter(is_lookup), FILE_ORDER)
    documents = to_numbered_documents(records.filter(~is_lookup), FILE_ORDER)
    chunks = split_into_chunks(
        enrich(documents, lookup), F.col("doc_idx"), rule, tokenizer
    )
    embedded_chunks = embedding.add_durably(chunks, output_dir, for_snapshot=True)
    n_chunks = write_snapshot(embedded_chunks, f"{output_dir}/snapshot", JSONL)

    dimensions = embedding.embedder.dimensions
    index = KeyedTable(spark, f"{output_dir}/index", embedding.index_for(INDEX))
    n_loaded = index.replace(
        require_valid(read_snapshot(spark, f"{output_dir}/snapshot", JSONL), dimensions)
    )
    log.info("%d chunks were embedded, and %d rows were loaded", n_chunks, n_loaded)
    return index.read().select(
        *TEXT_FIELDS, l1_norm(F.col("embedding")).alias("embedding_l1")
    )


def ingest_into_existing_index(
    spark: SparkSession,
    data_dir: str,
    corpus: str = CORPUS_TABLE,
    output_dir: str | None = None,
    rule: ChunkRule = ChunkRule(),
    tokenizer: Tokenizer = BpeTokenizer(),
) -> DataFrame:
    """Upsert only the CSV files into an existing index, without lookup enrichment or a snapshot.

    A chunk with an existing id replaces the entire row, including its vector. All other rows are unchanged.
    """
    output_dir = output_dir or new_folder(spark, "ingest-csv")
    index = KeyedTable(spark, f"{output_dir}/index", INDEX)
    if not index.exists():
        seed_rows = spark.read.schema(INDEX).parquet(f"{data_dir}/index_chunks.parquet")
        index.replace(repartition_if_small(seed_rows, "id"))

    tokenizer.require_vocabulary(spark)
    files = route_files(list_files(spark, f"{data_dir}/{corpus}")).filter(
        F.col("route") == "csv"
    )
    records = read_records(
        files, f"{output_dir}/unreadable_files", prepare=with_row_text
    )
    documents = to_numbered_documents(records, FILE_ORDER).withColumn(
        "actionnaires", F.lit(NOT_FOUND)
    )
    n_loaded = index.upsert(
        split_into_chunks(documents, F.col("doc_idx"), rule, tokenizer)
    )
    log.info("%d rows were loaded", n_loaded)
    return index.read().select(
        *TEXT_FIELDS, l1_norm(F.col("embedding")).alias("embedding_l1")
    )


def save_table_chunks(
    spark: SparkSession,
    data_dir: str,
    snapshot_dir: str,
    rule: ChunkRule = ChunkRule(),
    embedding: EmbeddingConfig | None = None,
    tokenizer: Tokenizer = BpeTokenizer(),
    compressed: bool = False,
) -> None:
    """Prepare, chunk and optionally embed the rows and reports in the source tables, and write them as JSON Lines.

    Paid embeddings are cached next to the snapshot. Vectors are large when serialised as text, so set
    ``compressed`` if the snapshot is retained for ``resume_upload``.
    """
    tokenizer.require_vocabulary(spark)
    source_rows = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    reports = spark.read.schema(TEXT_REPORTS_SCHEMA).parquet(
        f"{data_dir}/text_reports.parquet"
    )
    lookup_rows = spark.read.schema(SHAREHOLDER_RESULTS_SCHEMA).parquet(
        f"{data_dir}/shareholder_results.parquet"
    )

    documents = to_numbered_documents(
        combine_sources(source_rows, reports), TABLE_ORDER
    )
    chunks = split_into_chunks(
        enrich(documents, build_shareholder_lookup(lookup_rows)),
        F.col("doc_idx"),
        rule,
        tokenizer,
    )
    if embedding:
        chunks = embedding.add_durably(
            chunks, snapshot_dir.rstrip("/").rpartition("/")[0], for_snapshot=True
        )
    n_chunks = write_snapshot(chunks, snapshot_dir, JSONL, compressed=compressed)
    log.info("%d documents gave %d chunks", documents.count(), n_chunks)


def ingest_tables_to_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ChunkRule = ChunkRule(),
    embedding: EmbeddingConfig | None = None,
    tokenizer: Tokenizer = BpeTokenizer(),
) -> DataFrame:
    """Run the full ingest over the rows and reports in the source tables, and rebuild the index."""
    output_dir = output_dir or new_folder(spark, "ingest-tables")
    save_table_chunks(
        spark, data_dir, f"{output_dir}/snapshot", rule, embedding, tokenizer
    )
    index = KeyedTable(
        spark, f"{output_dir}/index", embedding.index_for(INDEX) if embedding else INDEX
    )
    dimensions = get_embedding_dimensions(index.declared)
    n_loaded = index.replace(
        require_valid(read_snapshot(spark, f"{output_dir}/snapshot", JSONL), dimensions)
    )
    log.info("%d rows were loaded", n_loaded)
    return index.read().select(*TEXT_FIELDS)


def resume_upload(
    spark: SparkSession, output_dir: str, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Resume an interrupted ingest using only the JSON Lines snapshot it wrote.

    Every chunk is upserted, so the load is idempotent. If the interrupted run never created the index, it is
    created with ``dimensions`` as its vector size.
    """
    chunks = read_snapshot(spark, f"{output_dir}/snapshot", JSONL)
    index = KeyedTable(
        spark, f"{output_dir}/index", with_embedding_metadata(INDEX, dimensions)
    )
    # The compressed snapshot size approximates the size of the same chunks in the index.
    expected_bytes = bytes_per_folder(spark, f"{output_dir}/snapshot", "*.gz").total()
    n_loaded = index.upsert(
        require_valid(chunks, get_embedding_dimensions(index.schema)),
        expected_bytes=expected_bytes,
    )
    log.info("%d rows were loaded", n_loaded)
    return index.read().select(
        *TEXT_FIELDS, l1_norm(F.col("embedding")).alias("embedding_l1")
    )


def ingest_with_added_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    added_fields: Sequence[StructField] = COMPANY_FIELDS,
    rule: ChunkRule = ChunkRule(),
    tokenizer: Tokenizer = BpeTokenizer(),
) -> DataFrame:
    """Evolve the index schema with company attribute fields, and upsert the source rows.

    Existing rows are not backfilled, so their new fields read as null.
    """
    output_dir = output_dir or new_folder(spark, "ingest-fields")
    index = KeyedTable(
        spark, f"{output_dir}/index", StructType([*INDEX, *added_fields])
    )
    if not index.exists():
        seed_rows = spark.read.schema(INDEX).parquet(f"{data_dir}/index_chunks.parquet")
        index.replace(repartition_if_small(seed_rows, "id"))
    source_rows = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    lookup_rows = spark.read.schema(SHAREHOLDER_RESULTS_SCHEMA).parquet(
        f"{data_dir}/shareholder_results.parquet"
    )
    attribute_rows = spark.read.parquet(f"{data_dir}/company_attributes.parquet")

    added_columns = [field.name for field in added_fields]
    companies = build_shareholder_lookup(lookup_rows).join(
        build_attribute_lookup(attribute_rows, added_columns), "name_key", "full"
    )
    documents = to_documents(
        enrich(repartition_if_small(source_rows, "row_id"), companies)
    )
    n_loaded = index.upsert(
        split_into_chunks(documents, F.col("row_id"), rule, tokenizer)
    )
    log.info("%d rows were loaded", n_loaded)
    return index.read().select(
        *TEXT_FIELDS, *added_columns, l1_norm(F.col("embedding")).alias("embedding_l1")
    )


def ingest_counts(
    spark: SparkSession,
    data_dir: str,
    corpus: str = CORPUS_TABLE,
    output_dir: str | None = None,
    rule: ChunkRule = ChunkRule(),
) -> DataFrame:
    """Dry-run the default pipeline and return its totals, without numbering documents or modifying the index."""
    output_dir = output_dir or new_folder(spark, "ingest-counts")
    files = route_files(list_files(spark, f"{data_dir}/{corpus}"))
    records = read_records(
        files, f"{output_dir}/unreadable_files", prepare=with_row_text
    )

    route = F.col("route")
    lookup = build_shareholder_lookup(records.filter(route == "lookup"), FILE_ORDER)
    enriched_records = enrich(
        repartition_if_small(records.filter(route != "lookup"), *FILE_ORDER), lookup
    )
    n_bytes = F.aggregate(
        "pieces.content",
        F.lit(0).cast("long"),
        lambda total, text: total + F.octet_length(text),
    )
    document_metrics = with_pieces(to_documents(enriched_records), rule).select(
        F.lit(1).alias("n_documents"),
        (~F.col("actionnaires").isin("", NOT_FOUND)).cast("int").alias("n_enriched"),
        F.size("pieces").alias("n_chunks"),
        n_bytes.alias("content_bytes"),
    )
    metrics = (
        files.select(route.isin("csv", "txt").cast("int").alias("n_files"))
        .unionByName(
            records.select((route == "csv").cast("int").alias("n_csv_rows")),
            allowMissingColumns=True,
        )
        .unionByName(document_metrics, allowMissingColumns=True)
    )
    totals = metrics.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metrics.columns)
    )
    return totals.withColumn("n_batches", F.ceil(F.col("n_chunks") / UPLOAD_BATCH_SIZE))


def reload_json_snapshot(
    spark: SparkSession,
    data_dir: str,
    snapshots: str = SNAPSHOTS_TABLE,
    output_dir: str | None = None,
    dimensions: int = EMBEDDING_DIMENSIONS,
    min_kept_share: float = 0.0,
) -> DataFrame:
    """Rebuild the index from JSON array snapshots, without re-chunking or re-embedding.

    Corrupt files are listed in ``broken_files`` and rejected records in ``failure_log``. Valid records are
    deduplicated by id, keeping the one from the latest file. If any file or record was rejected, an existing index
    is replaced only if the new row count exceeds ``min_kept_share`` of the old one (by default, any non-empty load).
    """
    output_dir = output_dir or new_folder(spark, "reload-json")
    index = KeyedTable(
        spark, f"{output_dir}/index", with_embedding_metadata(INDEX, dimensions)
    )
    files = list_snapshot_files(
        spark, f"{data_dir}/{snapshots}", JSON, required=index.exists()
    )
    records = read_snapshot_records(files, JSON, f"{output_dir}/broken_files")
    data_loss_check = guard_against_loss(
        index,
        [f"{output_dir}/broken_files", f"{output_dir}/failure_log"],
        min_kept_share,
    )
    n_loaded = index.replace(
        validate_and_deduplicate_uploads(
            records, RECORD_ORDER, f"{output_dir}/failure_log", dimensions
        ),
        data_loss_check,
    )
    log.info("%d rows were loaded", n_loaded)
    return index.read().select(
        *TEXT_FIELDS, l1_norm(F.col("embedding")).alias("embedding_l1")
    )


def reload_jsonl_snapshot(
    spark: SparkSession,
    data_dir: str,
    snapshots: str = SNAPSHOTS_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert JSON Lines snapshots into the existing index.

    Input is validated and deduplicated as in ``reload_json_snapshot``. Index rows with other ids are unchanged.
    """
    output_dir = output_dir or new_folder(spark, "reload-jsonl")
    index = KeyedTable(spark, f"{output_dir}/index", INDEX)
    if not index.exists():
        seed_rows = spark.read.schema(INDEX).parquet(f"{data_dir}/index_chunks.parquet")
        index.replace(repartition_if_small(seed_rows, "id"))

    files = list_snapshot_files(spark, f"{data_dir}/{snapshots}", JSONL)
    records = read_snapshot_records(
        files, JSONL, f"{output_dir}/broken_files", index.schema
    )
    n_loaded = index.upsert(
        validate_and_deduplicate_uploads(
            records,
            RECORD_ORDER,
            f"{output_dir}/failure_log",
            get_embedding_dimensions(index.schema),
        )
    )
    log.info("%d rows were loaded", n_loaded)
    return index.read().select(
        *TEXT_FIELDS, l1_norm(F.col("embedding")).alias("embedding_l1")
    )
