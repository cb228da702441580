"""Select documents similar to a target corpus using importance resampling (Xie et al., 2023).

Both corpora are represented as bags of hashed word n-grams. Each bucket is scored by the log ratio of its relative
frequency in the target corpus to that in the raw corpus, and a document's weight is the mean log ratio of its
features. Gumbel top-k sampling then selects documents without replacement, in proportion to their importance.

Each task concatenates a batch of texts with sentinel separators and tokenizes it in one regex pass. The sentinel
positions mark document boundaries, and a binary search over them masks out n-grams that span two documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.cluster import (
    ensure_checkpoint_dir,
    add_row_numbers,
    repartition_if_small,
)
from chunkmill.llm.corpus import deduplicate_by_doc_id, text_slices

# Log ratios, weights and noise are fixed-point integers (thousandths), so sums are order-independent.
SCALE = 1_000
# Limits the data collected and broadcast by the driver to 32 MB.
MAX_BUCKETS = 1 << 22

# This byte never occurs in valid UTF-8, so the sentinel cannot collide with document text.
_SENTINEL = b"\xff"
_WORD_OR_SENTINEL = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")


class _ExtractedFeatures(NamedTuple):
    """The word count of each text, and the source row index and hash bucket of each feature."""

    n_words: np.ndarray
    rows: np.ndarray
    buckets: np.ndarray


@dataclass(frozen=True)
class HashedNgramFeatures:
    """N-grams of ``min_words`` to ``max_words`` words, joined by spaces and hashed with CRC-32 into ``n_buckets``.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """

    min_words: int = 1
    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if (
            not 1 <= self.min_words <= self.max_words
            or not 1 <= self.n_buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"features need 1 <= min_words <= max_words, and 1 to {MAX_BUCKETS} buckets"
            )

    def find(self, texts: pa.Array) -> _ExtractedFeatures:
        concatenated = _SENTINEL.join(
            [*texts.cast(pa.large_binary()).fill_null(b"").to_pylist(), b""]
        )
        tokens = _WORD_OR_SENTINEL.findall(concatenated.lower())
        is_sentinel = np.asarray(
            pc.equal(
                pa.array(tokens, pa.large_binary()),
                pa.scalar(_SENTINEL, pa.large_binary()),
            )
        )
        text_ends = np.flatnonzero(is_sentinel)
        positions = np.arange(len(tokens))
        row_indices = np.searchsorted(text_ends, positions)
        remaining_words = text_ends[row_indices] - positions

        # Compute each n-gram's checksum incrementally from that of its (n-1)-gram prefix.
        checksums = list(map(zlib.crc32, tokens))
        feature_rows = []
        buckets = []
        space_prefixed_tokens = (
            [b" " + token for token in tokens] if self.max_words > 1 else []
        )
        for ngram_size in range(1, self.max_words + 1):
            if ngram_size > 1:
                checksums = list(
                    map(zlib.crc32, space_prefixed_tokens[ngram_size - 1 :], checksums)
                )
            if ngram_size >= self.min_words:
                starts = np.flatnonzero(remaining_words >= ngram_size)
                feature_rows.append(row_indices[starts])
                buckets.append(np.array(checksums, np.int64)[starts] % self.n_buckets)
        return _ExtractedFeatures(
            np.diff(text_ends, prepend=-1) - 1,
            np.concatenate(feature_rows),
            np.concatenate(buckets),
        )

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count features per bucket across all documents. Each task emits at most one row per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.n_buckets, np.int64)
            for chunk in chain.from_iterable(map(text_slices, batches)):
                counts += np.bincount(
                    self.find(chunk["text"]).buckets, minlength=self.n_buckets
                )
            nonempty_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
            )

        partial_counts = docs.select(F.col("text").cast("string")).mapInArrow(
            count_partition, "bucket long, n long"
        )
        bucket_totals = (
            partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros(self.n_buckets, np.int64)
        counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["n"].to_numpy()
        return counts


def compute_bucket_log_ratios(
    raw_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-raw log probability ratio with add-one smoothing, in thousandths rounded down."""
    raw_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (raw_counts, target_counts)
    )
    ratios = (target_counts + 1.0) * raw_total / ((raw_counts + 1.0) * target_total)
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64)


def compute_importance_weights(
    docs: DataFrame, features: HashedNgramFeatures, log_ratios: np.ndarray
) -> DataFrame:
    """Compute ``n_words``, ``n_features`` and ``weight`` (mean log ratio) per document, without a shuffle.

    ``docs`` must have ``doc_id`` and ``text`` columns.
    """
    broadcast_log_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chain.from_iterable(map(text_slices, batches)):
            n_words, row_indices, buckets = features.find(chunk["text"])
            n_features = np.bincount(row_indices, minlength=chunk.num_rows)
            totals = np.bincount(
                row_indices, broadcast_log_ratios.value[buckets], chunk.num_rows
            ).astype(np.int64)
            columns = [
                chunk["doc_id"],
                n_words,
                n_features,
                totals // n_features.clip(min=1),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_words", "n_features", "weight"]
            )

    return docs.select("doc_id", "text").mapInArrow(
        compute_weights, "doc_id long, n_words long, n_features long, weight long"
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from only the seed and ``doc_id``, so task retries are deterministic."""
    hash_prefix = F.left(
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256),
        F.lit(8),
    )
    uniform = (F.conv(hash_prefix, 16, 10).cast("long") + 0.5) / 2**32
    return F.floor(-SCALE * F.ln(-F.ln(uniform)))


def sample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    seed: int = 0,
) -> DataFrame:
    """Sample ``percent`` of the documents with at least ``min_words`` words, favouring those similar to ``target``.

    Returns every ``doc_id`` with ``n_words``, ``n_features``, ``weight``, ``score`` (weight plus noise) and its
    1-based ``rank`` in the sample, or a null rank if not sampled. Features are counted over both full corpora,
    and only the numeric columns are sorted.

    Null or empty texts have no features and a weight of 0. Duplicate texts and duplicate target rows are all
    counted, and score ties are broken by ID. An empty target favours rare features. Texts are never truncated.
    IDs are handled by ``deduplicate_by_doc_id``, other columns are ignored, and empty input produces empty output.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    ensure_checkpoint_dir(docs.sparkSession)
    texts = repartition_if_small(
        deduplicate_by_doc_id(
            docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        ),
        "doc_id",
    )
    log_ratios = compute_bucket_log_ratios(
        features.count(texts), features.count(target)
    )
    scored = compute_importance_weights(texts, features, log_ratios).withColumn(
        "score", F.col("weight") + _gumbel_noise(seed)
    )

    scored = scored.checkpoint()
    is_eligible = F.col("n_words") >= min_words
    sample_size = percent * scored.filter(is_eligible).count() // 100
    ranked = add_row_numbers(
        scored.orderBy(is_eligible.desc(), F.desc("score"), "doc_id"), "place"
    )
    return ranked.select(
        *scored.columns,
        F.when(F.col("place") < sample_size, F.col("place") + 1).alias("rank"),
    )


def resample(docs: DataFrame, sample_ranks: DataFrame) -> DataFrame:
    """Return the documents selected by ``sample_by_importance``, with all their columns."""
    return deduplicate_by_doc_id(docs).join(
        sample_ranks.filter(F.col("rank").isNotNull()).select("doc_id"),
        "doc_id",
        "left_semi",
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by unigram similarity to the benchmark, and rank the sampled 10%."""
    docs, target = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    sample_ranks = sample_by_importance(
        docs,
        target,
        percent=10,
        min_words=20,
        features=HashedNgramFeatures(1, 1, 10_000),
        seed=2024,
    )
    return sample_ranks.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )
