"""Find exact duplicate texts using content-defined chunking.

Chunk boundaries are determined by a hash of the preceding few bytes. Identical chunks get the same id,
and a text's recipe is the ordered list of its chunk ids. The text is shuffled once, in chunks of bounded
size; later shuffles move only recipes. Equality never relies on a hash alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.llm.corpus import deduplicate_by_doc_id, text_slices
from chunkmill.llm.distributed import SAMPLE_FRACTION, with_group_aggregates

_HASHED_BYTES = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# DuckDB SQL equivalent of ``exact_duplicates``.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""


def content_defined_chunks(text: bytes, target_bytes: int) -> list[bytes]:
    """Split a text into chunks of 0.25 to 4 times ``target_bytes``; the last chunk may be shorter or empty."""
    min_bytes = max(target_bytes // 4, _HASHED_BYTES)
    max_bytes = 4 * target_bytes
    hash_threshold = np.uint64(2**64 // target_bytes)
    boundaries = [0]
    while len(text) - boundaries[-1] > min_bytes:
        min_end = boundaries[-1] + min_bytes
        max_end = min(boundaries[-1] + max_bytes, len(text))
        byte_windows = np.ndarray(
            max_end - min_end + 1,
            "<u8",
            text,
            offset=min_end - _HASHED_BYTES,
            strides=1,
        )
        is_boundary = byte_windows * _MULTIPLIER < hash_threshold
        is_boundary[-1] = True
        boundaries.append(min_end + int(is_boundary.argmax()))
    if boundaries[-1] < len(text) or not text:
        boundaries.append(len(text))
    return [text[start:end] for start, end in pairwise(boundaries)]


def build_chunk_recipes(docs: DataFrame, target_bytes: int = 2048) -> DataFrame:
    """Return each ``doc_id`` with its ``recipe`` of ordered chunk ids. A chunk is identified by its first occurrence."""
    if target_bytes < _HASHED_BYTES:
        raise ValueError(f"typical_bytes must be at least {_HASHED_BYTES}")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in text_slices(batch):
                chunks = [
                    content_defined_chunks(text or b"", target_bytes)
                    for text in batch_slice["text"].to_pylist()
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch_slice["doc_id"],
                        "chunks": pa.array(chunks, pa.list_(pa.binary())),
                    }
                )

    def explode_chunks(texts: DataFrame) -> DataFrame:
        return (
            texts.mapInArrow(chunk_batches, "doc_id long, chunks array<binary>")
            .select("doc_id", F.posexplode("chunks").alias("position", "chunk"))
            .withColumn("digest", F.xxhash64("chunk"))
        )

    texts = deduplicate_by_doc_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    )
    # The digest only speeds up the sort. Chunks with equal digests are still compared byte by byte.
    chunks_with_ids = with_group_aggregates(
        explode_chunks(texts),
        ["digest", "chunk"],
        sample=explode_chunks(texts.sample(SAMPLE_FRACTION, seed=0)),
        chunk_id=F.min(F.struct("doc_id", "position")),
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("position", "chunk_id")))
    return chunks_with_ids.groupBy("doc_id").agg(
        sorted_chunks["chunk_id"].alias("recipe")
    )


def group_exact_duplicates(
    docs: DataFrame, keep_largest_id: bool = True, target_bytes: int = 2048
) -> DataFrame:
    """Return each document's ``keep_id`` (the id retained from its duplicate group), ``group_size`` and ``kept`` flag.

    Texts are compared exactly, so normalise ``text`` first for looser matching. A null text is treated as empty,
    and texts are never truncated. Document ids are handled by ``deduplicate_by_doc_id``, other columns are
    ignored, and empty input produces empty output.
    """
    recipes = (
        build_chunk_recipes(docs, target_bytes)
        .withColumn("digest", F.xxhash64("recipe"))
        .checkpoint()
    )
    grouped = with_group_aggregates(
        recipes,
        ["digest", "recipe"],
        keep_id=F.max("doc_id") if keep_largest_id else F.min("doc_id"),
        group_size=F.count("*"),
    )
    return grouped.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or duplicate, keeping the largest id per group, and add the SHA-256 of its text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    digests = deduplicate_by_doc_id(docs).select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    )
    return group_exact_duplicates(docs, keep_largest_id=True).join(digests, "doc_id")
