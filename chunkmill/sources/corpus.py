"""Readers for a corpus of CSV exports, lookup files and text files.

Spark's CSV reader assumes one encoding and one column order for all files, and partially loads malformed
files. These exports vary in both, and a malformed one must be rejected entirely, so each file is decoded and
parsed individually with Column expressions.

Every job reads ``corpus``, either a table of files or a directory, from ``data_dir``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chunkmill.cluster import new_folder
from chunkmill.functions.text import normalize_plain_text, visible_text
from chunkmill.schema import CONTENT_FIELDS, METADATA_FIELDS, SOURCE_FIELDS
from chunkmill.sources.files import (
    UnreadableFilesError,
    list_files,
    read_parts,
    store_records,
)
from chunkmill.sources.splitting import (
    BLANK_LINES_PATTERN,
    CSV_CELL_PATTERN,
    CSV_RECORD_PATTERN,
    CsvSplitter,
)

log = logging.getLogger(__name__)

CORPUS_TABLE = "corpus_files.parquet"
EXTENSIONS = (".csv", ".txt")
LOOKUP_PATH = "data/actionnaires.csv"
LOOKUP_FIELDS = ("name", "results")
# File statuses, from most to least severe.
STATUSES = ("vanished", "undecodable", "empty", "malformed", "missing_columns", "ok")

# Cell values that represent null in spreadsheet and DataFrame exports.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Matches UTF-16 read as one character per byte: a byte-order mark, then single code units and surrogate pairs.
_VALID_UTF16_PATTERN = (
    r"(?s)\A(?:\xff\xfe(?:.[^\xd8-\xdf]|.[\xd8-\xdb].[\xdc-\xdf])*+"
    r"|\xfe\xff(?:[^\xd8-\xdf].|[\xd8-\xdb].[\xdc-\xdf].)*+)\z"
)
# A record with an unterminated quote consumes the rest of the file and is captured as ''.
_NEXT_RECORD_PATTERN = (
    rf"\G(?:\A\x{{FEFF}})?+{BLANK_LINES_PATTERN}(?:({CSV_RECORD_PATTERN})|(?s:.+))"
)
_NEXT_CELL_PATTERN = rf"\G({CSV_CELL_PATTERN})[,\r\n]"
# Matches text up to an escaped quote ("", captured as "), or up to the closing quote plus any trailing text.
_QUOTED_SEGMENT_PATTERN = r'(?s)\G(?:\A")?+([^"]*)"(?:(")|(.*))'


class Reader(NamedTuple):
    """Reader for a one-document-per-file format. ``extract`` converts bytes to text, or null to reject the file."""

    name: str
    extract: Callable[[Column], Column]


TEXT_READER = Reader(
    "txt", lambda body: normalize_plain_text(F.try_validate_utf8(body.cast("string")))
)
HTML_READER = Reader(
    "html", lambda body: visible_text(F.try_validate_utf8(body.cast("string")))
)
READERS = {".txt": TEXT_READER}


def route_files(
    files_df: DataFrame,
    extensions: Sequence[str] = EXTENSIONS,
    lookup_path: str = LOOKUP_PATH,
    readers: Mapping[str, Reader] = READERS,
) -> DataFrame:
    """Add ``filename``, ``extension`` and ``route`` ('lookup', 'csv', a reader name or 'ignored') columns."""
    routes = {".csv": "csv"} | {
        extension: reader.name for extension, reader in readers.items()
    }
    extension = F.col("extension")
    is_lookup = (extension == ".csv") & F.lower("path").contains(lookup_path.lower())
    route = F.when(is_lookup & F.lit(lookup_path != ""), "lookup")
    for enabled_extension in sorted(
        routes.keys() & {name.lower() for name in extensions}
    ):
        route = route.when(extension == enabled_extension, routes[enabled_extension])
    return (
        files_df.withColumn("filename", F.substring_index("path", "/", -1))
        .withColumn(
            "extension", F.lower(F.regexp_extract("filename", r"(?s).(\.[^.]+)\z", 1))
        )
        .withColumn("route", route.otherwise("ignored"))
    )


def parse_files(
    routed_df: DataFrame,
    readers: Mapping[str, Reader] = READERS,
    content_fields: Sequence[str] = CONTENT_FIELDS,
    metadata_fields: Sequence[str] = METADATA_FIELDS,
) -> DataFrame:
    """Parse each file, or each part of a large file, into ``encoding``, ``status``, ``n_records`` and ``records``.

    CSV and lookup records contain the given fields and the lookup columns, matched by header name. Any other
    file yields a single record with only ``file_text`` populated.
    """
    parts_df = read_parts(
        routed_df.filter(F.col("route") != "ignored"), {"csv": CsvSplitter()}
    )
    decoded_df = _decode(
        parts_df.withColumn("is_table", F.col("route").isin("csv", "lookup")), readers
    )
    cells_df = _split_into_cells(decoded_df, content_fields)
    parsed_df = _map_cells_to_records(
        cells_df,
        list(dict.fromkeys([*content_fields, *metadata_fields, *LOOKUP_FIELDS])),
    )
    return parsed_df.select(
        "path",
        "part_no",
        "route",
        F.when(~F.col("is_table"), F.col("filename")).alias("filename"),
        "encoding",
        "status",
        F.when(F.col("is_table"), F.size("lines") - 1).otherwise(1).alias("n_records"),
        "records",
    )


def _decode(files_df: DataFrame, readers: Mapping[str, Reader]) -> DataFrame:
    """Add ``encoding`` and ``text``. CSV files fall back from UTF-8 to UTF-16; other files use their reader."""
    body, is_table = F.col("body"), F.col("is_table")
    is_utf8 = F.is_valid_utf8(body.cast("string"))
    is_utf16 = is_table & F.decode(body, "ISO-8859-1").rlike(_VALID_UTF16_PATTERN)
    encoding = F.when(is_utf8, "utf-8").when(is_utf16, "utf-16")

    text = F.when(F.col("encoding") == "utf-16", F.decode(body, "UTF-16"))
    text = text.when(is_table & (F.col("encoding") == "utf-8"), body.cast("string"))
    for reader in dict.fromkeys(readers.values()):
        text = text.when(F.col("route") == reader.name, reader.extract(body))
    return files_df.withColumn("encoding", encoding).withColumn("text", text)


def _split_into_cells(
    decoded_df: DataFrame, content_fields: Sequence[str]
) -> DataFrame:
    """Tokenize CSV text into ``lines`` (arrays of still-quoted cells), and add ``header`` and ``status``."""
    records = F.regexp_extract_all(
        F.concat("text", F.lit("\n")), F.lit(_NEXT_RECORD_PATTERN), 1
    )
    lines = F.transform(
        records,
        lambda record: F.regexp_extract_all(record, F.lit(_NEXT_CELL_PATTERN), 1),
    )

    # A record with no cells indicates an unterminated quote.
    is_malformed = F.exists(
        "lines", lambda cells: ~F.size(cells).between(1, F.size("header"))
    )
    has_lookup_columns = F.array_contains("header", "name") & F.array_contains(
        "header", "results"
    )
    has_content_column = F.arrays_overlap("header", F.lit(list(content_fields)))
    has_required_columns = F.when(
        F.col("route") == "lookup", has_lookup_columns
    ).otherwise(has_content_column)
    status = (
        F.when(F.col("body").isNull(), "vanished")
        .when(F.col("text").isNull(), "undecodable")
        .when(~F.col("is_table"), "ok")
        .when(F.col("header").isNull(), "empty")
        .when(is_malformed, "malformed")
        .when(~has_required_columns, "missing_columns")
        .otherwise("ok")
    )
    return (
        decoded_df.withColumn("lines", F.when(F.col("is_table"), lines))
        .withColumn("header", F.transform(F.get("lines", 0), _unquote))
        .withColumn("status", status)
    )


def _map_cells_to_records(cells_df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``records``: an array with one struct of ``columns`` per data row, or null for a rejected file."""
    is_table = F.col("is_table")
    status = F.col("status")
    positions = F.transform(
        F.lit(columns), lambda name: F.array_position("header", name).cast("int") - 1
    )

    def extract_values(cells: Column) -> Column:
        values = F.transform(
            "positions", lambda position: _unquote(F.get(cells, position))
        )
        return F.transform(
            values, lambda value: F.when(~value.isin(*MISSING_MARKERS), value)
        )

    def build_record(values: Column) -> Column:
        fields = [
            F.get(values, position).alias(name) for position, name in enumerate(columns)
        ]
        return F.struct(*fields, F.when(~is_table, F.col("text")).alias("file_text"))

    table_rows = F.transform(F.slice("lines", 2, F.size("lines")), extract_values)
    single_empty_row = F.array(F.array())
    records = F.transform(
        F.when(is_table, table_rows).otherwise(single_empty_row), build_record
    )
    # An export with no content columns is reported, but its rows are still loaded.
    is_accepted = (status == "ok") | (
        (status == "missing_columns") & (F.col("route") == "csv")
    )
    return cells_df.withColumn("positions", positions).withColumn(
        "records", F.when(is_accepted, records)
    )


def _unquote(cell: Column) -> Column:
    return F.when(
        cell.startswith('"'), F.regexp_replace(cell, _QUOTED_SEGMENT_PATTERN, "$1$2$3")
    ).otherwise(cell)


def _most_severe_status(status: Column) -> Column:
    """Aggregate the statuses of a file's parts to the most severe one."""
    return F.min_by(status, F.array_position(F.lit(list(STATUSES)), status))


def read_records(
    routed_df: DataFrame,
    report_dir: str,
    readers: Mapping[str, Reader] = READERS,
    content_fields: Sequence[str] = CONTENT_FIELDS,
    metadata_fields: Sequence[str] = METADATA_FIELDS,
    strict: bool = False,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Parse and prepare the routed files once, and return their records with a per-file ``row_no``.

    Files whose status is not 'ok' are reported in ``report_dir``. They fail the run only in ``strict`` mode.
    """
    parts_df = parse_files(routed_df, readers, content_fields, metadata_fields).drop(
        "encoding", "n_records"
    )
    records_df = store_records(
        parts_df.withColumnRenamed("status", "file_status"), "row_no", prepare
    )

    status = F.col("file_status")
    errors_df = (
        records_df.filter(status != "ok")
        .groupBy("path", "route")
        .agg(_most_severe_status(status).alias("status"))
    )
    observation = Observation()
    errors_df.observe(observation, F.count("*").alias("n_files")).write.parquet(
        report_dir, mode="overwrite"
    )
    if n_files := observation.get["n_files"]:
        message = f"{n_files} files are unreadable or lack columns; they are listed in {report_dir}"
        if strict:
            raise UnreadableFilesError(message)
        log.warning(message)
    return records_df.filter(F.col("row_no").isNotNull()).drop("file_status")


def scan_corpus(
    spark: SparkSession,
    data_dir: str,
    corpus: str = CORPUS_TABLE,
    extensions: Sequence[str] = EXTENSIONS,
    lookup_path: str = LOOKUP_PATH,
) -> DataFrame:
    """List the input files and route each to a reader based only on its path.

    Lookup files are routed separately so that their rows never become documents.
    """
    files_df = route_files(
        list_files(spark, f"{data_dir}/{corpus}"), extensions, lookup_path
    )
    return files_df.select("path", "filename", "extension", "route", "n_bytes")


def scan_csv(
    spark: SparkSession,
    data_dir: str,
    corpus: str = CORPUS_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Read CSV exports with mixed encodings and headers into one DataFrame of raw string values.

    Columns are matched by header name, and missing-value markers become null. A file that cannot be decoded,
    has an unterminated quote or has a row with more cells than its header is skipped and reported in
    ``unreadable_files``.
    """
    output_dir = output_dir or new_folder(spark, "scan-csv")
    files_df = route_files(list_files(spark, f"{data_dir}/{corpus}")).filter(
        F.col("route") == "csv"
    )
    return read_records(files_df, f"{output_dir}/unreadable_files").select(
        "path", "row_no", *SOURCE_FIELDS
    )


def scan_text(
    spark: SparkSession,
    data_dir: str,
    corpus: str = CORPUS_TABLE,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read each text file as one document. Invalid UTF-8 is reported, and fails the run in ``strict`` mode."""
    output_dir = output_dir or new_folder(spark, "scan-text")
    files_df = route_files(list_files(spark, f"{data_dir}/{corpus}")).filter(
        F.col("route") == "txt"
    )
    records_df = read_records(files_df, f"{output_dir}/unreadable_files", strict=strict)
    return records_df.select("path", "filename", F.col("file_text").alias("content"))


def scan_lookup(
    spark: SparkSession,
    data_dir: str,
    corpus: str = CORPUS_TABLE,
    output_dir: str | None = None,
    lookup_path: str = LOOKUP_PATH,
) -> DataFrame:
    """Read the shareholder lookup files, if any. Files missing a required column are reported."""
    output_dir = output_dir or new_folder(spark, "scan-lookup")
    files_df = route_files(
        list_files(spark, f"{data_dir}/{corpus}"),
        extensions=(),
        lookup_path=lookup_path,
    )
    return read_records(files_df, f"{output_dir}/unreadable_files").select(
        "path", "row_no", *LOOKUP_FIELDS
    )


def scan_added_format(
    spark: SparkSession,
    data_dir: str,
    corpus: str = CORPUS_TABLE,
    output_dir: str | None = None,
    added_readers: Mapping[str, Reader] | None = None,
) -> DataFrame:
    """Read text files plus the formats in ``added_readers``, which is keyed by extension and defaults to HTML."""
    output_dir = output_dir or new_folder(spark, "scan-formats")
    readers = READERS | dict(
        added_readers or {".html": HTML_READER, ".htm": HTML_READER}
    )
    files_df = route_files(
        list_files(spark, f"{data_dir}/{corpus}"), list(readers), "", readers
    )
    records_df = read_records(files_df, f"{output_dir}/unreadable_files", readers)
    return records_df.select(
        "path",
        F.col("route").alias("reader"),
        "filename",
        F.col("file_text").alias("content"),
    )


def check_corpus_files(
    spark: SparkSession,
    data_dir: str,
    corpus: str = CORPUS_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate the corpus before a large run, returning each file's status, encoding and record count.

    The result is written to ``files``, and files that fail validation are also listed in ``unreadable_files``.
    """
    output_dir = output_dir or new_folder(spark, "check-corpus")
    parts_df = parse_files(route_files(list_files(spark, f"{data_dir}/{corpus}")))
    status = _most_severe_status(F.col("status"))
    report_df = parts_df.groupBy("path", "route").agg(
        F.when(status != "undecodable", F.max("encoding")).alias("encoding"),
        status.alias("status"),
        F.when(status == "ok", F.sum("n_records")).otherwise(0).alias("n_records"),
    )
    report_df.write.parquet(f"{output_dir}/files", mode="overwrite")
    report_df = spark.read.schema(report_df.schema).parquet(f"{output_dir}/files")
    report_df.filter(F.col("status") != "ok").write.parquet(
        f"{output_dir}/unreadable_files", mode="overwrite"
    )
    return report_df
