"""Shared helpers for corpus operators: deduplication by document id and word tokenization."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Split on ASCII whitespace only, so word counts do not depend on the Unicode version.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_SLICE_BYTES = 2 << 20


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, preserving all columns.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is kept.
    The ids are checked first to avoid shuffling full rows when there are no duplicates. The number of dropped
    rows is logged as a warning.
    """
    has_id = F.col("doc_id").isNotNull()
    n_rows = F.col("count")
    dropped_counts = F.sum(F.when(~has_id, n_rows)), F.sum(F.when(has_id, n_rows - 1))
    n_null_ids, n_duplicates = (
        docs.groupBy("doc_id").count().agg(*map(F.zeroifnull, dropped_counts)).first()
    )
    if n_null_ids or n_duplicates:
        log.warning(
            "%d rows without a doc_id and %d rows that repeat one are left out",
            n_null_ids,
            n_duplicates,
        )
    valid_docs = docs.filter(has_id)
    if not n_duplicates:
        return valid_docs
    dedup_window = Window.partitionBy("row.doc_id").orderBy(
        F.col("row.text").desc(), F.xxhash64(F.to_json("row"))
    )
    return (
        valid_docs.select(F.struct("*").alias("row"))
        .withColumn("version", F.row_number().over(dedup_window))
        .filter(F.col("version") == 1)
        .select("row.*")
    )


def text_slices(
    batch: pa.RecordBatch, n_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices of about ``n_bytes`` of text, to bound intermediate array sizes."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // n_bytes, prepend=-1))
    for start, n_rows in zip(starts, np.diff(starts, append=len(sizes))):
        yield batch.slice(start, n_rows)


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the vocabulary of the texts, and each text as indices into it. A null text has no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.greater(pc.binary_length(tokens.values), 0)
    words = pc.dictionary_encode(tokens.values.filter(is_word))
    cumulative_words = np.concatenate(
        [[0], np.cumsum(is_word.to_numpy(zero_copy_only=False))]
    )
    offsets = cumulative_words[tokens.offsets.to_numpy()].tolist()
    indices = words.indices.to_numpy()
    return words.dictionary, [
        indices[start:end] for start, end in zip(offsets, offsets[1:])
    ]


def hashed_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the 64-bit word hashes of each text. Each distinct word is hashed only once."""
    vocabulary, encoded_texts = dictionary_encode_words(texts)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(vocabulary.cast(pa.large_binary()))),
        np.uint64,
    )
    return [hashes[indices] for indices in encoded_texts]
