"""Load files as DataFrame rows, from either a directory or a table of files.

Spark's file sources skip empty files and names that start with an underscore or a dot. In a corpus these
are valid documents, and omitting one would shift every subsequent chunk id. Directories are therefore listed
and read in tasks through Arrow file systems. Large files are split into byte ranges, each wrapped as a valid
file of its format, so they are read and parsed in parallel without being shuffled or fully loaded into memory.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from functools import cache, partial
from itertools import islice
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from chunkmill.cluster import (
    ensure_checkpoint_dir,
    join_skewed,
    new_folder,
    repartition_if_small,
)
from chunkmill.schema import FILES_SCHEMA
from chunkmill.sources.paths import escape_glob, glob_paths, qualify_path
from chunkmill.sources.splitting import FilePart, Splitter

PART_SIZE_SETTING = "spark.chunkmill.filePartBytes"
DEFAULT_PART_BYTES = 32 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 << 10
_ENTRIES_SCHEMA = "path string, modified_at timestamp, n_bytes long, is_folder boolean"
_ENTRIES_PER_PAGE = 10_000
_FILE = ["root", "path", "n_bytes"]
_FILE_TYPES = "root string, path string, n_bytes long"
_PART = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "head": pa.binary(), "tail": pa.binary()}
)
_PART_TYPE = "struct<start: long, end: long, head: binary, tail: binary>"

Transform = Callable[[DataFrame], DataFrame]


class UnreadableFilesError(RuntimeError):
    """Raised in strict mode for files that would otherwise be reported and skipped."""


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path``, ``modified_at`` and ``n_bytes`` of the files at ``location`` without opening them.

    A location ending in ``.parquet`` is a table with a ``body`` per file. Any other is a single file or a
    directory, to which the paths are relative. Listing runs one Spark job per directory level.
    """
    location = location.rstrip("/")
    if location.endswith(".parquet"):
        files_df = spark.read.schema(FILES_SCHEMA).parquet(location)
        return files_df.withColumn("n_bytes", F.octet_length("body").cast("long"))

    root, file_info = _resolve_location(spark, location)
    if file_info.is_file:
        entries_df = spark.createDataFrame(
            _entries_to_table(
                [file_info], len(file_info.path) - len(file_info.base_name)
            )
        )
    else:
        ensure_checkpoint_dir(spark)
        entries_df = None
        folders_df = spark.range(0, 1, 1, 1).select(F.lit("").alias("path"))
        while not folders_df.isEmpty():
            level_df = folders_df.mapInArrow(
                partial(_list_folders, root), _ENTRIES_SCHEMA
            ).checkpoint()
            entries_df = level_df if entries_df is None else entries_df.union(level_df)
            folders_df = repartition_if_small(
                level_df.filter(F.col("is_folder")).select("path"), "path"
            )
    return (
        entries_df.filter(~F.col("is_folder"))
        .drop("is_folder")
        .withColumn("root", F.lit(root))
    )


def stream_files(
    spark: SparkSession, location: str, arrivals_dir: str, files_per_trigger: int
) -> DataFrame:
    """Like ``list_files``, but return a streaming DataFrame of the files that have arrived so far.

    Spark's streaming file source skips some file names and ignores modified files. New entries in a directory
    listing are therefore appended to a table in ``arrivals_dir``, and that table is streamed instead.
    """
    parent, _, name = escape_glob(qualify_path(spark, location)).rpartition("/")
    if name.endswith(".parquet"):
        reader = spark.readStream.schema(FILES_SCHEMA).option(
            "maxFilesPerTrigger", files_per_trigger
        )
        return reader.parquet(f"{parent}/{{{name}}}")

    files_df = list_files(spark, location)
    seen_files_df = spark.read.schema(files_df.schema).parquet(
        *glob_paths(spark, arrivals_dir, "*.parquet")
    )
    new_files_df = files_df.join(seen_files_df, files_df.columns, "left_anti")
    if n_batches := math.ceil(new_files_df.count() / files_per_trigger):
        writer = new_files_df.repartition(n_batches).write.option(
            "maxRecordsPerFile", files_per_trigger
        )
        writer.parquet(arrivals_dir, mode="append")
    reader = spark.readStream.schema(files_df.schema).option("maxFilesPerTrigger", 1)
    return reader.parquet(f"{escape_glob(arrivals_dir)}/*.parquet")


def read_parts(files_df: DataFrame, splitters: Mapping[str, Splitter]) -> DataFrame:
    """Add ``part_no`` and ``body`` to a file listing. Filter it first, since every listed file is opened.

    A large file whose extension has a splitter is split into parts that are read in parallel. A body stored in a
    table is never split: a cell holds at most 2 GB, roughly the input of a few scan tasks. The body is null if the
    file was deleted after listing, or if a split file has changed size. Any other error fails the task.
    """
    if "body" in files_df.columns:
        return repartition_if_small(files_df, "path").withColumn("part_no", F.lit(0))

    spark = files_df.sparkSession
    part_bytes = int(spark.conf.get(PART_SIZE_SETTING, str(DEFAULT_PART_BYTES)))
    is_large = (F.col("n_bytes") > 2 * part_bytes) & F.lower(
        F.substring_index("path", ".", -1)
    ).isin(list(splitters))
    cost_bytes, has_large = files_df.agg(
        F.sum(F.col("n_bytes") + _OPEN_COST_BYTES), F.max(is_large)
    ).first()
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((cost_bytes or 0) / (4 * DEFAULT_PART_BYTES)),
    )

    parts_df = files_df.withColumns(
        {"part_no": F.lit(0), "part": F.lit(None).cast(_PART_TYPE)}
    )
    if has_large:
        # Only a small summary per byte range is shuffled, and each task combines one file's summaries at a time.
        offsets = F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(part_bytes))
        ranges_df = (
            files_df.filter(is_large)
            .select(*_FILE)
            .distinct()
            .withColumn("start", F.explode(offsets))
        )
        splits_df = (
            ranges_df.repartition(n_tasks, "path", "start")
            .mapInArrow(
                partial(_summarize_ranges, splitters, part_bytes),
                f"{_FILE_TYPES}, start long, summary string",
            )
            .groupBy(*_FILE)
            .applyInArrow(
                lambda ranges: _split_file(splitters, ranges),
                f"{_FILE_TYPES}, part_no int, part {_PART_TYPE}",
            )
        )
        parts_df = parts_df.filter(~is_large).unionByName(
            files_df.filter(is_large).join(splits_df.checkpoint().hint("merge"), _FILE)
        )
    schema = parts_df.drop("part").withColumn("body", F.lit(None).cast("binary")).schema
    return parts_df.repartition(n_tasks, "path", "part_no").mapInArrow(
        _read_parts, schema
    )


def store_records(
    parts_df: DataFrame,
    position: str,
    prepare: Transform | None = None,
    reread: Transform | None = None,
) -> DataFrame:
    """Materialize parsed files as one row per record, with a zero-based per-file index in the ``position`` column.

    ``parts_df`` has an array of structs, ``records``, that is null for a rejected part, which rejects the whole
    file. Rejected and empty files retain rows with a null ``position`` so that they can be reported.
    ``prepare`` can reduce the record columns before they are written. ``reread`` is a slower fallback parser whose
    result is final: it receives the other columns of any rejected parts and adds their ``records``.
    """
    rows_df, metrics = _store_rows(parts_df, position, prepare)
    if reread and metrics["has_refused"]:
        rejected_df = rows_df.filter(F.col("_refused")).select(
            *parts_df.drop("records").columns
        )
        rows_df = rows_df.filter(~F.col("_refused")).unionByName(
            _store_rows(reread(rejected_df), position, prepare)[0]
        )

    if metrics["last_part"]:
        # Parts were indexed and validated independently, so offset their positions and propagate rejections per file.
        file_window = Window.partitionBy("path")
        part_offsets_df = (
            rows_df.groupBy("path", "part_no")
            .agg(
                F.count(position).alias("n_records"),
                F.max("_refused").alias("_refused"),
            )
            .withColumn(
                "_start",
                F.sum("n_records").over(file_window.orderBy("part_no"))
                - F.col("n_records"),
            )
            .withColumn("_file_refused", F.max("_refused").over(file_window))
            .withColumn("_n_parts", F.count("*").over(file_window))
            .filter(F.col("_n_parts") > 1)
            .select("path", "part_no", "_start", "_file_refused")
        )
        position_in_file = F.when(F.col("_file_refused"), None).otherwise(
            F.col(position) + F.zeroifnull("_start")
        )
        rows_df = join_skewed(
            rows_df, part_offsets_df, ["path", "part_no"], "left"
        ).withColumn(position, position_in_file)
    return rows_df.drop("part_no", "_refused", "_start", "_file_refused")


def _store_rows(
    parts_df: DataFrame, position: str, prepare: Transform | None
) -> tuple[DataFrame, dict[str, Any]]:
    spark = parts_df.sparkSession
    passthrough_columns = [name for name in parts_df.columns if name != "records"]
    rows_df = (
        parts_df.withColumn("_refused", F.col("records").isNull())
        .select(
            *passthrough_columns,
            "_refused",
            F.posexplode_outer("records").alias(position, "record"),
        )
        .select(
            *passthrough_columns, "_refused", F.col(position).cast("long"), "record.*"
        )
    )
    rows_df = prepare(rows_df) if prepare else rows_df
    folder = new_folder(spark, "records")
    observation = Observation()
    metric_exprs = F.max("part_no").alias("last_part"), F.max("_refused").alias(
        "has_refused"
    )
    rows_df.observe(observation, *metric_exprs).write.parquet(folder)
    return spark.read.schema(rows_df.schema).parquet(folder), observation.get


@cache
def arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path a task uses for a URI resolved by ``qualify_path`` on the driver."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), os.path.normpath(uri.removeprefix("file:"))
    scheme, authority, path = re.fullmatch(r"(\w+)://([^/]*)(.*)", uri).groups()
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    )
    return filesystem, base_path.rstrip("/") + path


def _resolve_location(spark: SparkSession, location: str) -> tuple[str, fs.FileInfo]:
    """Return the root directory for relative paths and the ``FileInfo`` of ``location``."""
    uri = qualify_path(spark, location)
    filesystem, path = arrow_file_system(uri)
    file_info = filesystem.get_file_info(path)
    if file_info.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"there is nothing at {location}")
    return uri.rpartition("/")[0] if file_info.is_file else uri, file_info


def _entries_to_table(found: list[fs.FileInfo], prefix_length: int) -> pa.Table:
    return pa.table(
        {
            "path": pa.array(
                [entry.path[prefix_length:] for entry in found], pa.string()
            ),
            "modified_at": pa.array(
                [entry.mtime for entry in found], pa.timestamp("us", "UTC")
            ),
            "n_bytes": pa.array([entry.size for entry in found], pa.int64()),
            "is_folder": pa.array(
                [entry.type == fs.FileType.Directory for entry in found], pa.bool_()
            ),
        }
    )


def _iter_folder_entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[fs.FileInfo]:
    """Yield directory entries. Local listings are paginated; for other stores, Arrow only returns a full listing."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(fs.FileSelector(folder))
        return
    with os.scandir(folder) as entries:
        while page := [entry.path for entry in islice(entries, _ENTRIES_PER_PAGE)]:
            yield from filesystem.get_file_info(page)


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = arrow_file_system(root)
    for batch in batches:
        for folder in batch["path"].to_pylist():
            entries = _iter_folder_entries(
                filesystem, f"{base_path}/{folder}".rstrip("/")
            )
            valid_entries = (
                entry
                for entry in entries
                if entry.type in (fs.FileType.File, fs.FileType.Directory)
            )
            while page := list(islice(valid_entries, _ENTRIES_PER_PAGE)):
                yield from _entries_to_table(page, len(base_path) + 1).to_batches()


def _apply_to_file(
    entry: dict, func: Callable[[pa.NativeFile], Any], is_in_parts: bool = True
) -> Any:
    """Apply ``func`` to a listed file. Return None if it is missing or a size change invalidated its byte ranges."""
    filesystem, base_path = arrow_file_system(entry["root"])
    with suppress(FileNotFoundError), filesystem.open_input_file(
        f"{base_path}/{entry['path']}"
    ) as file:
        if not is_in_parts or file.size() == entry["n_bytes"]:
            return func(file)
    return None


def _get_splitter(entry: dict, splitters: Mapping[str, Splitter]) -> Splitter:
    return splitters[entry["path"].rpartition(".")[2].lower()]


def _summarize_ranges(
    splitters: Mapping[str, Splitter],
    part_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def summarize(entry: dict) -> str | None:
        bounds = entry["start"], min(entry["start"] + part_bytes, entry["n_bytes"])
        return _apply_to_file(
            entry,
            lambda file: json.dumps(
                _get_splitter(entry, splitters).summarize(file, *bounds)
            ),
        )

    for batch in batches:
        yield batch.append_column(
            "summary", pa.array(map(summarize, batch.to_pylist()), pa.string())
        )


def _split_file(splitters: Mapping[str, Splitter], ranges: pa.Table) -> pa.Table:
    entry = ranges.slice(0, 1).to_pylist()[0]
    summaries = ranges.sort_by("start")["summary"].to_pylist()
    splitter, parts = _get_splitter(entry, splitters), None
    if None not in summaries:
        parts = _apply_to_file(
            entry, lambda file: splitter.cut(file, list(map(json.loads, summaries)))
        )
    # Emit a single part for a missing file so that it can still be reported.
    parts = parts or [FilePart(0, entry["n_bytes"])]
    rows = ranges.drop_columns(["start", "summary"]).take([0] * len(parts))
    numbered_rows = rows.append_column(
        "part_no", pa.array(range(len(parts)), pa.int32())
    )
    return numbered_rows.append_column(
        "part", pa.array([part._asdict() for part in parts], _PART)
    )


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_part(part: dict | None, file: pa.NativeFile) -> bytes:
        if part is None:
            return file.read()
        return (
            part["head"]
            + file.read_at(part["end"] - part["start"], part["start"])
            + part["tail"]
        )

    for batch in batches:
        for row_index, entry in enumerate(batch.select([*_FILE, "part"]).to_pylist()):
            body = _apply_to_file(
                entry,
                partial(read_part, entry["part"]),
                is_in_parts=entry["part"] is not None,
            )
            yield batch.slice(row_index, 1).drop_columns("part").append_column(
                "body", pa.array([body], pa.binary())
            )
