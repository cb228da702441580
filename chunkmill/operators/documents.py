"""Build documents from source rows and text files by cleaning, enriching, combining and numbering them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.cluster import (
    ensure_checkpoint_dir,
    new_folder,
    add_row_numbers,
    repartition_if_small,
)
from chunkmill.functions.text import (
    NON_SPACE,
    collapse_whitespace,
    is_valid,
    name_key,
    normalize_plain_text,
    valid_or_null,
    visible_text,
)
from chunkmill.operators.enrichment import enrich, build_shareholder_lookup
from chunkmill.schema import (
    CONTENT_FIELDS,
    METADATA_FIELDS,
    SEARCH_RESULTS_SCHEMA,
    SHAREHOLDER_RESULTS_SCHEMA,
    SOURCE_FIELDS,
    TEXT_REPORTS_SCHEMA,
)
from chunkmill.sources.corpus import (
    CORPUS_TABLE,
    LOOKUP_FIELDS,
    read_records,
    route_files,
)
from chunkmill.sources.files import list_files

# Sort keys for the read order of files and tables, which determines document numbers and the last lookup row.
FILE_ORDER = ("path", "row_no")
TABLE_ORDER = ("source_path", "kind", "row_id")


def assembled_content(fields: Sequence[str] = CONTENT_FIELDS) -> Column:
    """Strip HTML from a source row's valid content fields and join them with newlines. The result is never null."""
    cleaned = F.transform(F.filter(F.array(*fields), is_valid), visible_text)
    return F.btrim(F.array_join(cleaned, "\n"), F.lit("\n"))


def combine_sources(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """Union the source row and text report tables, using the record layout of a file corpus."""
    csv_sources = rows.select(
        F.col("source_file").alias("source_path"),
        F.lit("csv").alias("kind"),
        "row_id",
        *SOURCE_FIELDS,
    )
    text_sources = reports.select(
        F.col("path").alias("source_path"),
        F.lit("txt").alias("kind"),
        F.lit(0).cast("long").alias("row_id"),
        F.substring_index("path", "/", -1).alias("filename"),
        normalize_plain_text(F.col("body")).alias("file_text"),
    )
    return csv_sources.unionByName(text_sources, allowMissingColumns=True)


def with_row_text(
    records: DataFrame,
    content_fields: Sequence[str] = CONTENT_FIELDS,
    metadata_fields: Sequence[str] = METADATA_FIELDS,
) -> DataFrame:
    """Replace the content fields with a cleaned ``row_text`` column to avoid storing or shuffling raw HTML."""
    content_only_fields = set(content_fields) - {*metadata_fields, *LOOKUP_FIELDS}
    return records.withColumn("row_text", assembled_content(content_fields)).drop(
        *content_only_fields
    )


def to_documents(
    sources: DataFrame,
    content_fields: Sequence[str] = CONTENT_FIELDS,
    metadata_fields: Sequence[str] = METADATA_FIELDS,
) -> DataFrame:
    """Add the ``content`` column and set invalid metadata values to null.

    Rows that are empty after cleaning are dropped. Whole-file records, which have ``file_text``, are always kept.
    """
    row_text = (
        F.col("row_text")
        if "row_text" in sources.columns
        else assembled_content(content_fields)
    )
    # Filter by exploding an array of zero or one element. With ``where``, Catalyst would clean every page twice.
    content = F.array_remove(F.array(row_text), "")
    if "file_text" in sources.columns:
        content = F.when(
            F.col("file_text").isNotNull(), F.array("file_text")
        ).otherwise(content)
    return (
        sources.withColumn("content", F.explode(content))
        .withColumns({field: valid_or_null(F.col(field)) for field in metadata_fields})
        .drop("file_text", *(set(content_fields) - {"content", *metadata_fields}))
    )


def to_numbered_documents(
    sources: DataFrame,
    order_by: Sequence[str],
    content_fields: Sequence[str] = CONTENT_FIELDS,
    metadata_fields: Sequence[str] = METADATA_FIELDS,
) -> DataFrame:
    """Build documents and assign a zero-based ``doc_idx``, ordered by the ``order_by`` columns.

    Range partitioning uses the full sort key, so one huge export spans many tasks. Raw rows are cleaned after the
    shuffle, because Spark evaluates the input of a range shuffle twice, first to sample it.
    """
    # Roughly keep the input partition count, rounded to a multiple of the cores for full task waves.
    n_cores = sources.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * max(sources.rdd.getNumPartitions() // n_cores, 1)
    documents = to_documents(
        sources.repartitionByRange(n_partitions, *order_by),
        content_fields,
        metadata_fields,
    )
    return add_row_numbers(documents.sortWithinPartitions(*order_by), "doc_idx")


def valid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, 'nan' and valid values per export file and field.

    Documents include only valid values, so this shows how much of an export will be indexed.
    """
    rows = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    cell = F.col("cell")
    state = (
        F.when(cell.isNull(), "null")
        .when(is_valid(cell), "valid")
        .when(cell.rlike(NON_SPACE), "nan")
    )
    return (
        rows.unpivot("source_file", list(SOURCE_FIELDS), "field_name", "cell")
        .withColumn("state", state.otherwise("blank"))
        .groupBy("source_file", "field_name")
        .agg(
            *(
                F.count_if(F.col("state") == name).alias(f"n_{name}")
                for name in ("null", "blank", "nan", "valid")
            )
        )
    )


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each source row's page.

    Tags are removed without inserting a separator, and whitespace is collapsed; see ``visible_text`` for the rules.
    """
    rows = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    return repartition_if_small(rows, "row_id").select(
        "row_id", visible_text(F.col("page_content")).alias("clean_content")
    )


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse all kinds of whitespace in the reports and count the characters removed."""
    reports = spark.read.schema(TEXT_REPORTS_SCHEMA).parquet(
        f"{data_dir}/text_reports.parquet"
    )
    collapsed = reports.withColumn("content", collapse_whitespace(F.col("body")))
    n_removed = (F.length("body") - F.length("content")).cast("long")
    return collapsed.select("path", "content", n_removed.alias("n_removed"))


def assemble_content(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = CONTENT_FIELDS
) -> DataFrame:
    """Build each source row's text from its content fields and count the valid fields.

    Fields are validated before cleaning, so a markup-only field counts as valid and leaves an empty line.
    """
    rows = spark.read.parquet(f"{data_dir}/search_results.parquet")
    n_fields = F.size(F.filter(F.array(*fields), is_valid))
    return repartition_if_small(rows, "row_id").select(
        "row_id", assembled_content(fields).alias("content"), n_fields.alias("n_fields")
    )


def project_metadata(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = METADATA_FIELDS
) -> DataFrame:
    """Select each source row's metadata without trimming or cleaning it. Invalid values become null."""
    rows = spark.read.parquet(f"{data_dir}/search_results.parquet")
    return rows.select(
        "row_id", *(valid_or_null(F.col(field)).alias(field) for field in fields)
    )


def drop_empty_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per export file, the rows that become documents and the rows dropped for having no text."""
    rows = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    has_valid_field = F.exists(F.array(*CONTENT_FIELDS), is_valid)
    outcome = F.when(~has_valid_field, "without_fields").when(
        assembled_content() == "", "markup_only"
    )
    return (
        repartition_if_small(rows, "row_id")
        .withColumn("outcome", outcome.otherwise("documents"))
        .groupBy("source_file")
        .agg(
            F.count_if(F.col("outcome") == "documents").alias("n_documents"),
            F.count_if(F.col("outcome") == "without_fields").alias("n_without_fields"),
            F.count_if(F.col("outcome") == "markup_only").alias("n_markup_only"),
        )
    )


def prepare_csv_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write non-empty source rows as documents with cleaned text, valid metadata and shareholders."""
    output_dir = output_dir or new_folder(spark, "prepare-documents")
    rows = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    lookup_rows = spark.read.schema(SHAREHOLDER_RESULTS_SCHEMA).parquet(
        f"{data_dir}/shareholder_results.parquet"
    )

    enriched = enrich(
        repartition_if_small(rows, "row_id"), build_shareholder_lookup(lookup_rows)
    )
    documents = to_documents(enriched).select(
        "row_id", "source_file", *METADATA_FIELDS, "actionnaires", "content"
    )
    documents.write.parquet(f"{output_dir}/documents", mode="overwrite")
    return spark.read.schema(documents.schema).parquet(f"{output_dir}/documents")


def union_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the documents from source rows and text reports, keeping duplicates.

    Reports are only trimmed, with no HTML cleaning or enrichment, and empty reports are kept.
    """
    rows = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    reports = spark.read.schema(TEXT_REPORTS_SCHEMA).parquet(
        f"{data_dir}/text_reports.parquet"
    )
    lookup_rows = spark.read.schema(SHAREHOLDER_RESULTS_SCHEMA).parquet(
        f"{data_dir}/shareholder_results.parquet"
    )

    sources = repartition_if_small(combine_sources(rows, reports), *TABLE_ORDER)
    documents = to_documents(enrich(sources, build_shareholder_lookup(lookup_rows)))
    return documents.select(
        *TABLE_ORDER, *METADATA_FIELDS, "actionnaires", "filename", "content"
    )


def document_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the documents from 0 in read order. Only their keys are sorted, not their text.

    Chunk ids are derived from these numbers. Rows without content are skipped, but empty reports are numbered.
    """
    rows = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    reports = spark.read.schema(TEXT_REPORTS_SCHEMA).parquet(
        f"{data_dir}/text_reports.parquet"
    )

    ensure_checkpoint_dir(spark)
    keys = (
        to_documents(repartition_if_small(combine_sources(rows, reports), *TABLE_ORDER))
        .select(*TABLE_ORDER)
        .checkpoint()
    )
    return add_row_numbers(keys.orderBy(*TABLE_ORDER), "doc_idx")


def read_documents(
    spark: SparkSession,
    data_dir: str,
    corpus: str = CORPUS_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Load a corpus of CSV and text files into one table of cleaned, enriched and numbered documents.

    ``doc_idx`` is ordered by path and row, so it doesn't depend on the file listing order.
    """
    output_dir = output_dir or new_folder(spark, "read-documents")
    files = route_files(list_files(spark, f"{data_dir}/{corpus}"))
    records = read_records(
        files, f"{output_dir}/unreadable_files", prepare=with_row_text
    )

    is_lookup = F.col("route") == "lookup"
    lookup = build_shareholder_lookup(records.filter(is_lookup), FILE_ORDER)
    numbered = to_numbered_documents(records.filter(~is_lookup), FILE_ORDER)
    documents = enrich(numbered, lookup).select(
        "doc_idx", *FILE_ORDER, *METADATA_FIELDS, "actionnaires", "filename", "content"
    )
    documents.write.parquet(f"{output_dir}/documents", mode="overwrite")
    return spark.read.schema(documents.schema).parquet(f"{output_dir}/documents")


def approx_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies, distinct links and page size quantiles per language in one pass, using sketches.

    Row counts are exact. Rows without a valid language are grouped under ''.
    """
    rows = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    profile_input = rows.select(
        F.coalesce(valid_or_null(F.col("page_language")), F.lit("")).alias(
            "page_language"
        ),
        # Append a suffix because the HLL sketch ignores '', which is a valid key here.
        F.concat(name_key(F.col("name")), F.lit(".")).alias("company"),
        valid_or_null(F.col("search_result_link")).alias("link"),
        F.octet_length("page_content").cast("long").alias("n_bytes"),
    )
    quantiles = F.percentile_approx("n_bytes", [0.5, 0.95], accuracy=1_000)
    # With 2**14 buckets the standard error of a distinct count is 0.8%.
    return profile_input.groupBy("page_language").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("company", 14)).alias("n_companies"),
        F.hll_sketch_estimate(F.hll_sketch_agg("link", 14)).alias("n_links"),
        quantiles[0].alias("median_bytes"),
        quantiles[1].alias("p95_bytes"),
    )
