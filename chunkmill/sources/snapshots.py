"""Chunk snapshots: JSON files from which an index can be loaded without chunking or embedding again.

There are two layouts, named after their extensions: one array of records per ``.json`` file, or one
record per line of a ``.jsonl`` file. ``read_snapshot`` is the fast reader for the output of
``write_snapshot``. ``read_snapshot_records`` reads unvalidated files and rejects a malformed file in its
entirety, which Spark's JSON source cannot do.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from chunkmill.cluster import new_folder, small_arrow_batches, repartition_if_small
from chunkmill.functions.chunks import ACCEPTED, validate_chunk
from chunkmill.functions.json_text import JsonObject, JsonInteger, read_json
from chunkmill.functions.vectors import l1_norm, format_json_values
from chunkmill.schema import FILES_SCHEMA, INDEX, TEXT_FIELDS
from chunkmill.sources.files import (
    UnreadableFilesError,
    list_files,
    read_parts,
    store_records,
)
from chunkmill.sources.paths import glob_paths, list_paths
from chunkmill.sources.splitting import JsonArraySplitter, JsonLinesSplitter

log = logging.getLogger(__name__)

SNAPSHOTS_TABLE = "snapshot_files.parquet"
JSON, JSONL = "json", "jsonl"
# Sort order for deduplication: the last record for each id is kept.
RECORD_ORDER = ("modified_at", "path", "record_no")

# Readers load a whole array at once, so array files are capped at about 24 MB. The writer buffers one line at a time.
_ARRAY_FILE_LINES, _ARRAY_LINE_BYTES = 24, 1 << 20
_LINE_PATTERN = r"\G[ \t\r\n]*+([^\r\n]+)"
# Matches what Spark's parser can produce when it coerces an object, an array or a decimal to a string field.
_MAYBE_REWRITTEN_PATTERN = (
    r"""(?s)\A(?:\{.*\}|\[.*\]|"-?Infinity"|-?0|-?[0-9]+\.[0-9E-]+)\z"""
)
_DECIMALS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_no": pa.int64(),
        "pointer": pa.string(),
        "is_list": pa.bool_(),
        "numbers": pa.list_(pa.float64()),
    }
)


class UnfinishedSnapshotError(RuntimeError):
    """The snapshot is missing or was only partially written."""


def write_snapshot(
    chunks: DataFrame,
    folder: str,
    layout: str,
    schema: StructType = INDEX,
    compressed: bool = False,
) -> int:
    """Write the chunks' index fields without a shuffle, and return the chunk count.

    An existing snapshot is overwritten only after all chunks are staged in the shared folder, so it is preserved
    if chunking or embedding fails. A ``compressed`` snapshot uses gzip and can only be read by ``read_snapshot``.
    The ``embedding`` column is either an array or a string produced by ``format_json_values``.
    """
    if layout not in (JSON, JSONL):
        raise ValueError(f"the layout must be {JSON!r} or {JSONL!r}, not {layout!r}")
    spark = chunks.sparkSession
    existing_paths = list_paths(spark, folder)
    for path in existing_paths:
        if not re.fullmatch(
            r".*/(part-[^/]*\.jsonl?(\.gz)?|_SUCCESS|_temporary)", path
        ):
            raise FileExistsError(
                f"{path} is not part of an earlier snapshot, so it is not overwritten"
            )

    json_df = _as_json_objects(chunks, schema)
    if existing_paths:
        staging_dir = new_folder(spark, "snapshot")
        with small_arrow_batches(spark):
            json_df.write.parquet(staging_dir)
        json_df = spark.read.schema(json_df.schema).parquet(staging_dir)

    observation = Observation()
    json_df = json_df.observe(observation, F.count("*").alias("n_chunks"))
    if layout == JSON:
        writer = json_df.mapInArrow(_join_into_arrays, json_df.schema).write.option(
            "maxRecordsPerFile", _ARRAY_FILE_LINES
        )
    else:
        writer = json_df.write
    if compressed:
        writer = writer.option("compression", "gzip").option(
            "zlib.compress.level", "BEST_SPEED"
        )
    # Only the CSV writer supports a custom file extension. Serialized JSON never contains a raw control
    # character, so with these options each value is written verbatim on its own line.
    with small_arrow_batches(spark):
        writer.option("extension", layout).csv(
            folder, mode="overwrite", sep="\x01", quote="", escape="", lineSep="\n"
        )
    return observation.get["n_chunks"]


def _as_json_objects(chunks: DataFrame, schema: StructType) -> DataFrame:
    """Serialize each chunk's non-null index fields as one line of JSON in a ``text`` column."""
    text_fields = [
        name for name in schema.names if name in chunks.columns and name != "embedding"
    ]
    json_options = {"ignoreNullFields": "true"}
    without_vector = F.to_json(F.struct(*text_fields), json_options)
    if "embedding" not in chunks.columns:
        return chunks.select(without_vector.alias("text"))

    with_empty_vector = F.to_json(
        F.struct(*text_fields, F.array().alias("embedding")), json_options
    )
    with_vector = F.concat(
        F.rtrim(with_empty_vector, F.lit("]}")), "numbers", F.lit("]}")
    )
    text = F.when(F.col("numbers").isNull(), without_vector).otherwise(with_vector)
    is_serialized = chunks.schema["embedding"].dataType == StringType()
    numbers = F.col("embedding") if is_serialized else _json_numbers("embedding")
    return chunks.withColumn("numbers", numbers).select(text.alias("text"))


@F.arrow_udf(StringType())
def _json_numbers(vectors: pa.Array) -> pa.Array:
    return format_json_values(vectors)


def _join_into_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate a partition's records into JSON arrays of bounded size, avoiding a ``collect_list`` shuffle.

    Every array except the last has ``_ARRAY_FILE_LINES`` lines, after which the writer starts a new file.
    """
    for line_no, (line, next_line) in enumerate(
        pairwise(chain(_join_into_lines(batches), [None]))
    ):
        prefix = b"" if line_no % _ARRAY_FILE_LINES else b"["
        suffix = b"," if next_line and (line_no + 1) % _ARRAY_FILE_LINES else b"]"
        yield pa.record_batch({"text": pa.array([prefix + line + suffix], pa.string())})


def _join_into_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    buffer, n_bytes = [], 0
    for batch in batches:
        for record in batch["text"].cast(pa.binary()).to_pylist():
            buffer.append(record)
            n_bytes += len(record)
            if n_bytes >= _ARRAY_LINE_BYTES:
                yield b",".join(buffer)
                buffer, n_bytes = [], 0
    if buffer:
        yield b",".join(buffer)


def read_snapshot(
    spark: SparkSession, folder: str, layout: str, schema: StructType = INDEX
) -> DataFrame:
    """Read the chunks written by ``write_snapshot``. Fails if the snapshot is incomplete or corrupt."""
    other_layout = JSONL if layout == JSON else JSON
    if not glob_paths(spark, folder, "_SUCCESS") or glob_paths(
        spark, folder, f"*.{other_layout}"
    ):
        raise UnfinishedSnapshotError(
            f"there is no finished {layout} snapshot at {folder}"
        )
    return spark.read.schema(schema).json(
        folder, mode="FAILFAST", multiLine=layout == JSON, lineSep="\n"
    )


def _has_layout(layout: str | None) -> Column:
    return F.col("path").endswith(f".{layout or JSON}") | F.col("path").endswith(
        f".{layout or JSONL}"
    )


def list_snapshot_files(
    spark: SparkSession, location: str, layout: str | None, required: bool = False
) -> DataFrame:
    """List the files of one or both layouts in a folder or file table. Raises if a write is in progress.

    Set ``required`` to also raise when no files are found, so that a good index is not replaced by an empty one.
    """
    files = list_files(spark, location).where(_has_layout(layout))
    if glob_paths(spark, location, "part-*.{json,jsonl}.gz"):
        raise UnreadableFilesError(
            f"the snapshot at {location} is compressed; load it with read_snapshot"
        )
    if glob_paths(spark, location, "{_temporary,*/_temporary}") or (
        required and files.isEmpty()
    ):
        raise UnfinishedSnapshotError(f"there is no finished snapshot at {location}")
    return files


def parse_snapshots(files: DataFrame, schema: StructType = INDEX) -> DataFrame:
    """Return one row per file, or per part of a large file, with its ``layout`` and, unless ``broken``, ``records``."""
    parts = _parse_with_spark(files, schema)
    return parts.withColumn(
        "records", F.coalesce("records", _parse_with_fallback(schema))
    ).select(
        "path",
        "modified_at",
        "part_no",
        "layout",
        F.col("records").isNull().alias("broken"),
        "records",
    )


def _parse_with_spark(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse each part into ``records`` where Spark's parser is reliable; otherwise keep its text in ``_doubtful``.

    ``from_json`` ignores trailing text and returns partial results, so each input is wrapped in an envelope that
    captures errors and ends with a checksum of the content, which the content cannot spoof. The few inputs that
    fail to parse, or in which Spark may have coerced a value, are left to the strict fallback parser.
    """
    path = F.col("path")
    text = F.col("text")
    checksum = F.col("seal")
    is_array = F.col("layout") == JSON
    parts = read_parts(
        files.where(_has_layout(None)),
        {JSON: JsonArraySplitter(), JSONL: JsonLinesSplitter()},
    ).withColumns(
        {
            "layout": F.substring_index(path, ".", -1),
            "text": F.try_validate_utf8(F.col("body").cast("string")),
            "seal": F.xxhash64("body").cast("string"),
        }
    )

    envelope = (
        StructType()
        .add("arrays", ArrayType(ArrayType(schema)))
        .add("seal", "string")
        .add("error", "string")
    )
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "error",
    }

    def parse(value: Column) -> Column:
        as_array = F.when(is_array, value).otherwise(
            F.concat(F.lit("["), value, F.lit("]"))
        )
        wrapped = F.concat(
            F.lit('{"arrays":['), as_array, F.lit('],"seal":"'), checksum, F.lit('"}')
        )
        return F.from_json(wrapped, envelope, options)

    def is_valid_record(record: Column) -> Column:
        return record.isNotNull() & F.coalesce(
            F.forall(record["embedding"], F.isnotnull), F.lit(True)
        )

    def is_invalid(parsed: Column) -> Column:
        records = F.get(parsed["arrays"], 0)
        is_single_value = (F.size(parsed["arrays"]) == 1) & (
            is_array | (F.size(records) == 1)
        )
        is_valid = (
            parsed["error"].isNull()
            & (parsed["seal"] == checksum)
            & is_single_value
            & F.forall(records, is_valid_record)
        )
        return ~is_valid.eqNullSafe(True)

    def may_be_coerced(record: Column) -> Column:
        string_values = F.array(
            *(record[field.name] for field in schema if field.dataType == StringType())
        )
        return F.exists(
            string_values, lambda value: value.rlike(_MAYBE_REWRITTEN_PATTERN)
        ).eqNullSafe(True)

    lines = F.regexp_extract_all(text, F.lit(_LINE_PATTERN), 1)
    records = F.flatten(F.flatten(F.col("parsed.arrays")))
    is_reliable = ~F.exists("parsed", is_invalid) & ~F.exists(records, may_be_coerced)
    return (
        parts.withColumn(
            "parsed",
            F.transform(F.when(is_array, F.array(text)).otherwise(lines), parse),
        )
        .select(
            "path",
            "modified_at",
            "part_no",
            "layout",
            "text",
            F.when(is_reliable, records).alias("records"),
        )
        .withColumn("_doubtful", F.when(F.col("records").isNull(), text))
        .drop("text")
    )


def _parse_with_fallback(schema: StructType) -> Column:
    """Parse a part's ``_doubtful`` text in Python, returning null if it is missing or malformed."""
    return_type = ArrayType(
        StructType([StructField(field.name, field.dataType) for field in schema])
    )

    @F.arrow_udf(return_type)
    def parse_strictly(texts: pa.Array, layouts: pa.Array) -> pa.Array:
        parsed = [
            _parse_records_strictly(text.as_py(), layout.as_py(), schema.names)
            for text, layout in zip(texts, layouts)
        ]
        return pa.array(parsed, to_arrow_type(return_type))

    return parse_strictly.asNondeterministic()("_doubtful", "layout")


def _is_record_list(values: Any) -> bool:
    """Check that ``values`` is a list of objects whose embeddings are each absent, null or a list of numbers."""
    if not isinstance(values, list) or not all(
        isinstance(value, dict) for value in values
    ):
        return False
    vectors = (
        value["embedding"] for value in values if value.get("embedding") is not None
    )
    return all(
        isinstance(vector, list) and set(map(type, vector)) <= {float, JsonInteger}
        for vector in vectors
    )


def _parse_records_strictly(
    text: str | None, layout: str, fields: list[str]
) -> list[dict] | None:
    """Parse snapshot records, keeping non-string values in text fields as raw JSON. Return None if malformed."""
    if text is None:
        return None
    try:
        if layout == JSON:
            values, lines = read_json(text), None
        else:
            lines = [line for line in re.split(r"[\r\n]", text) if line.strip(" \t")]
            values = list(map(read_json, lines))
    except ValueError:
        return None
    if not _is_record_list(values):
        return None

    def extract_field(record: JsonObject, name: str, source: str) -> Any:
        value = record.get(name)
        if value is None or name == "embedding":
            return value
        return (
            value if isinstance(value, str) else source[record.written[name]]
        ).encode(errors="replace")

    sources = lines or [text] * len(values)
    return [
        {name: extract_field(record, name, source) for name in fields}
        for record, source in zip(values, sources)
    ]


def read_snapshot_records(
    files: DataFrame,
    layout: str | None,
    report_dir: str,
    schema: StructType = INDEX,
    strict: bool = False,
) -> DataFrame:
    """Parse the files of one or both layouts once, and return their records numbered per file as ``record_no``.

    Malformed files are listed in ``report_dir`` and fail the run only in ``strict`` mode. Parts that Spark parses
    reliably are parsed and stored entirely in the JVM; only the rest go to Python, in a separate step.
    """

    def reparse(unparsed: DataFrame) -> DataFrame:
        parts = unparsed.withColumn("records", _parse_with_fallback(schema))
        return parts.withColumns(
            {
                "broken": F.col("records").isNull(),
                "_doubtful": F.lit(None).cast("string"),
            }
        )

    parts = _parse_with_spark(files.where(_has_layout(layout)), schema).withColumn(
        "broken", F.col("records").isNull()
    )
    rows = store_records(parts, "record_no", reread=reparse).drop("layout", "_doubtful")
    malformed_files = (
        rows.where(F.col("broken")).select("path", "modified_at").distinct()
    )
    observation = Observation()
    malformed_files.observe(observation, F.count("*").alias("n_files")).write.parquet(
        report_dir, mode="overwrite"
    )
    if n_files := observation.get["n_files"]:
        message = (
            f"{n_files} snapshot files are broken; they are listed in {report_dir}"
        )
        if strict:
            raise UnreadableFilesError(message)
        log.warning(message)
    return rows.where(F.col("record_no").isNotNull()).drop("broken")


def write_chunks_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the indexed chunks as one JSON array per file, then read the snapshot back and return it."""
    output_dir = output_dir or new_folder(spark, "write-json")
    chunks = spark.read.schema(INDEX).parquet(f"{data_dir}/index_chunks.parquet")
    write_snapshot(repartition_if_small(chunks, "id"), f"{output_dir}/snapshot", JSON)
    snapshot = read_snapshot(spark, f"{output_dir}/snapshot", JSON)
    return snapshot.select(
        *TEXT_FIELDS, l1_norm(F.col("embedding")).alias("embedding_l1")
    )


def write_chunks_jsonl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the indexed chunks as JSON Lines, then read the snapshot back and return it."""
    output_dir = output_dir or new_folder(spark, "write-jsonl")
    chunks = spark.read.schema(INDEX).parquet(f"{data_dir}/index_chunks.parquet")
    write_snapshot(repartition_if_small(chunks, "id"), f"{output_dir}/snapshot", JSONL)
    snapshot = read_snapshot(spark, f"{output_dir}/snapshot", JSONL)
    return snapshot.select(
        *TEXT_FIELDS, l1_norm(F.col("embedding")).alias("embedding_l1")
    )


def scan_chunks_json(
    spark: SparkSession,
    data_dir: str,
    snapshots: str = SNAPSHOTS_TABLE,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read the records of JSON array snapshots with the index schema, including invalid chunks.

    Unknown fields are ignored, and non-string values in text fields are kept as raw JSON. A file that is not
    exactly one array of records yields no rows; it is listed in ``broken_files`` and fails a ``strict`` run.
    """
    output_dir = output_dir or new_folder(spark, "scan-json")
    files = list_files(spark, f"{data_dir}/{snapshots}")
    records = read_snapshot_records(
        files, JSON, f"{output_dir}/broken_files", strict=strict
    )
    return records.select("path", "record_no", *TEXT_FIELDS, *_embedding_summary())


def scan_chunks_jsonl(
    spark: SparkSession,
    data_dir: str,
    snapshots: str = SNAPSHOTS_TABLE,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read the records of JSON Lines snapshots. A file with any malformed line is rejected entirely."""
    output_dir = output_dir or new_folder(spark, "scan-jsonl")
    files = list_files(spark, f"{data_dir}/{snapshots}")
    records = read_snapshot_records(
        files, JSONL, f"{output_dir}/broken_files", strict=strict
    )
    return records.select("path", "record_no", *TEXT_FIELDS, *_embedding_summary())


def _embedding_summary() -> list[Column]:
    """Return the embedding's dimension count and L1 norm. A value that overflows float32 appears as infinity."""
    absolute_sum = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + F.abs(x))
    return [
        F.array_size("embedding").alias("embedding_dims"),
        absolute_sum.alias("embedding_l1"),
    ]


def check_snapshot_files(
    spark: SparkSession, data_dir: str, snapshots: str = SNAPSHOTS_TABLE
) -> DataFrame:
    """Report which snapshot files are malformed and how many records would load, before an index is dropped.

    Files are validated independently, so an id that appears in several files is counted in each.
    """
    parts = parse_snapshots(list_files(spark, f"{data_dir}/{snapshots}"))
    records = parts.select(
        "path",
        "layout",
        "broken",
        F.posexplode_outer("records").alias("record_no", "record"),
    )
    validated = records.select(
        "path", "layout", "broken", "record_no", "record.*"
    ).withColumn(
        "loads", F.when(F.col("record_no").isNotNull(), validate_chunk() == ACCEPTED)
    )
    is_valid = F.col("loads")
    is_malformed = F.max("broken")
    counts = {
        "n_records": F.count(is_valid),
        "n_refused": F.count_if(~is_valid),
        "n_ids": F.count_distinct(F.when(is_valid, F.col("id"))),
        "n_embedded": F.count_if(is_valid & F.col("embedding").isNotNull()),
    }
    return validated.groupBy("path", "layout").agg(
        is_malformed.alias("broken"),
        *(
            F.when(is_malformed, 0).otherwise(count).alias(name)
            for name, count in counts.items()
        ),
    )


def normalize_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every decimal in the records of JSON array snapshots as a float, with its JSON Pointer.

    Unknown fields are included. They have no schema or depth limit, so each file is parsed once in Python.
    A list containing only decimals, such as a vector, is returned as one array for Spark to explode.
    """
    files = (
        spark.read.schema(FILES_SCHEMA)
        .parquet(f"{data_dir}/{SNAPSHOTS_TABLE}")
        .where(F.col("path").endswith(f".{JSON}"))
    )
    pointer = F.when(F.col("is_list"), F.concat_ws("/", "pointer", "index")).otherwise(
        F.col("pointer")
    )
    return (
        repartition_if_small(files.select("path", "body"), "path")
        .mapInArrow(_find_decimals, from_arrow_schema(_DECIMALS_SCHEMA))
        .select(
            "path",
            "record_no",
            "pointer",
            "is_list",
            F.posexplode("numbers").alias("index", "number"),
        )
        .select("path", "record_no", pointer.alias("pointer"), "number")
    )


def _find_decimals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, body in zip(batch["path"].to_pylist(), batch["body"]):
            rows = [
                (path, record_no, *entry)
                for record_no, record in enumerate(_parse_json_array(body.as_py()))
                for entry in _iter_decimals(record)
            ]
            if rows:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_DECIMALS_SCHEMA))
                )


def _parse_json_array(body: bytes) -> list[dict]:
    """Parse a file's records with all their fields. Return an empty list if the file is malformed."""
    try:
        try:
            # parse_constant=int rejects NaN and Infinity, which Python's parser would otherwise accept.
            values = json.loads(
                body.decode(), parse_int=JsonInteger, parse_constant=int
            )
        except RecursionError:
            values = read_json(body.decode())
    except ValueError:
        return []
    return values if _is_record_list(values) else []


def _iter_decimals(record: dict) -> Iterator[tuple[str, bool, list[float]]]:
    """Yield a record's decimals using an explicit stack, since nesting may exceed Python's recursion limit."""
    stack: list[tuple[str, Any]] = [("", record)]
    while stack:
        pointer, value = stack.pop()
        if type(value) is float:
            yield pointer, False, [value]
        elif isinstance(value, dict):
            tokens = (
                name.replace("~", "~0")
                .replace("/", "~1")
                .encode(errors="replace")
                .decode()
                for name in value
            )
            stack += (
                (f"{pointer}/{token}", member)
                for token, member in zip(tokens, value.values())
            )
        elif isinstance(value, list) and set(map(type, value)) == {float}:
            yield pointer, True, value
        elif isinstance(value, list):
            stack += ((f"{pointer}/{index}", item) for index, item in enumerate(value))
