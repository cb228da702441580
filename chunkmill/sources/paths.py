"""Driver-side helpers for the Hadoop file systems that Spark reads and writes."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?,\[\]{}]", r"\\\g<0>", path)


def _get_file_system(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme that Spark would use for it."""
    fs, path = _get_file_system(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_file_system(spark, location)
    return fs.exists(path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in a folder that match a glob, including Spark's marker files. Empty if the folder is missing."""
    fs, path = _get_file_system(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def list_paths(spark: SparkSession, location: str) -> list[str]:
    """List a folder's entries, or the location itself if it is a file. Empty if the location does not exist."""
    fs, path = _get_file_system(spark, location)
    return (
        [status.getPath().toString() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def bytes_per_folder(spark: SparkSession, folder: str, pattern: str) -> Counter[str]:
    """Return the total size of the files that match a glob, grouped by parent folder name."""
    fs, path = _get_file_system(spark, f"{escape_glob(folder)}/{pattern}")
    sizes: Counter[str] = Counter()
    for status in fs.globStatus(path) or ():
        sizes[status.getPath().toString().split("/")[-2]] += status.getLen()
    return sizes


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _get_file_system(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file by renaming a temporary file. An existing file is never overwritten."""
    fs, path = _get_file_system(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"another job has written {location} in the meantime")
