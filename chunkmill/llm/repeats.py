"""Find candidate duplicate windows in a corpus without shuffling every window.

A window's anchor is the minimum hash of its n-grams, which are a third of its length (Schleimer, Wilkerson
and Aiken, 2003). Identical windows have the same anchor, and adjacent windows usually share one, so a single row
represents a run of consecutive windows. Each of three stages resolves most of the remaining windows:

1. Partition runs by anchor, salting hot anchors. A run with a unique anchor contains no duplicates, and a run
   with the same fingerprint as an earlier run duplicates all of its windows.
2. Range-sort the remaining runs (e.g. the ends of a copied passage) by anchor and compare them window by window.
3. That sort can split a hot anchor across tasks, so bucket unresolved windows at batch boundaries by fingerprint.

Matches are based on 64-bit fingerprints and are only candidates. Callers must verify them against the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkmill.cluster import repartition_if_small
from chunkmill.llm.corpus import hashed_words, text_slices

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

_HASH_BASE = 0x9E3779B97F4A7C15
# Number of windows per block when hashing long texts.
_BLOCK_SIZE = 1 << 17
# Approximate number of windows per bucket in stage 3.
_BUCKET_WINDOWS = 1 << 17
# Fraction of documents sampled to detect hot anchors.
_SAMPLED_SHARE = 0.01

_RUN_SCHEMA = "doc_id long, start long, n_windows long, anchor long"
_MATCH_RESULT_SCHEMA = "doc_id long, start long, n_windows long, twin_doc long, twin_start long, open_keys array<long>"
_SORT_KEYS = ["anchor", "doc_id", "start"]


class SymbolEncoding(NamedTuple):
    """A function that encodes texts as integer arrays, and the dtype of those arrays."""

    read: Callable[[pa.Array], list[np.ndarray]]
    dtype: type


def _utf8_bytes(texts: pa.Array) -> list[np.ndarray]:
    return [
        np.frombuffer(text or b"", np.uint8)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


BYTES = SymbolEncoding(_utf8_bytes, np.uint8)
WORDS = SymbolEncoding(hashed_words, np.uint64)


def mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end of each maximal run of true values in a boolean mask."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(edges[::2], edges[1::2]))


@cache
def _powers(n_bits: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(2**n_bits, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]


class _RollingHash:
    """Karp-Rabin fingerprints for any slice of a sequence, computed from prefix sums."""

    def __init__(self, symbols: np.ndarray):
        powers, self._inverse_powers = _powers(len(symbols).bit_length())
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            np.add(symbols, 1, dtype=np.uint64) * powers[1 : len(symbols) + 1],
            out=self._sums[1:],
        )

    def sliding(self, length: int) -> np.ndarray:
        sums = self._sums[length:] - self._sums[:-length]
        return (sums * self._inverse_powers[: len(sums)]).view(np.int64)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        ).view(np.int64)


def iter_anchored_runs(
    symbols: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the start offsets, window counts, anchors and fingerprints of a text's runs, one block at a time.

    A run ends when the position of the leftmost minimum-hash n-gram changes, so all windows in a run are distinct.
    """
    ngram_size = max(window_size // 3, 1)
    ngrams_per_window = window_size - ngram_size + 1
    for block_start in range(0, len(symbols) - window_size + 1, _BLOCK_SIZE):
        hasher = _RollingHash(
            symbols[block_start : block_start + _BLOCK_SIZE + window_size - 1]
        )
        anchors = ngram_hashes = hasher.sliding(ngram_size)
        n_covered = 1
        while n_covered < ngrams_per_window:
            shift = min(n_covered, ngrams_per_window - n_covered)
            anchors = np.minimum(anchors[:-shift], anchors[shift:])
            n_covered += shift
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (
            ngram_hashes[: len(anchors) - 1] == anchors[:-1]
        )
        boundaries = np.flatnonzero(is_boundary)
        starts, ends = boundaries[:-1], boundaries[1:]
        yield block_start + starts, ends - starts, anchors[starts], hasher.between(
            starts, ends + (window_size - 1)
        )


def _first_occurrence_indices(fingerprints: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each fingerprint."""
    _, first_indices, inverse_indices = np.unique(
        fingerprints, return_index=True, return_inverse=True
    )
    return first_indices[inverse_indices]


def _build_match_results(
    runs: pa.RecordBatch,
    twins: pa.RecordBatch | None = None,
    open_keys: pa.ListArray | None = None,
) -> pa.RecordBatch:
    """Build result rows for runs, with either their earlier matches (``twins``) or unresolved keys (``open_keys``)."""
    nulls = pa.nulls(runs.num_rows, pa.int64())
    return pa.record_batch(
        {name: runs[name] for name in ("doc_id", "start", "n_windows")}
        | {
            "twin_doc": nulls if twins is None else twins["doc_id"],
            "twin_start": nulls if twins is None else twins["start"],
            "open_keys": (
                open_keys
                if twins is None
                else pa.nulls(runs.num_rows, pa.list_(pa.int64()))
            ),
        }
    )


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)], dtype=np.int32), values
    )


def _expand_runs_to_windows(runs: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
    """Explode runs into windows, returning each window's run index and a batch of ``doc_id`` and ``start``."""
    n_windows = runs["n_windows"].to_numpy()
    run_indices = np.repeat(np.arange(len(n_windows)), n_windows)
    starts = (runs["start"].to_numpy() - (np.cumsum(n_windows) - n_windows))[
        run_indices
    ] + np.arange(len(run_indices))
    return run_indices, pa.record_batch(
        {"doc_id": runs["doc_id"].take(run_indices), "start": starts}
    )


def _find_consecutive_ranges(
    *window_batches: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the row ranges whose windows are consecutive in every batch."""
    is_range_start = np.arange(window_batches[0].num_rows) == 0
    for windows in window_batches:
        is_range_start[1:] |= (np.diff(windows["doc_id"]) != 0) | (
            np.diff(windows["start"]) != 1
        )
    range_starts = np.flatnonzero(is_range_start)
    return range_starts, np.diff(range_starts, append=len(is_range_start))


def _merge_duplicate_windows(
    windows: pa.RecordBatch, twins: pa.RecordBatch
) -> pa.RecordBatch:
    """Build match results, merging consecutive duplicate windows into a run when their matches are also consecutive."""
    range_starts, lengths = _find_consecutive_ranges(windows, twins)
    return _build_match_results(
        windows.take(range_starts).append_column("n_windows", pa.array(lengths)),
        twins=twins.take(range_starts),
    )


def _drop_singleton_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Drop runs with a unique anchor from a batch sorted by anchor.

    The first, last and salted anchors are always kept because they may also appear in other batches.
    """
    anchors = runs["anchor"].to_numpy()
    is_same_anchor = np.concatenate([[True], anchors[1:] == anchors[:-1], [True]])
    return runs.filter(
        is_same_anchor[:-1] | is_same_anchor[1:] | np.asarray(runs["salt"].is_valid())
    )


def _compare_runs(
    docs: DataFrame, window_size: int, encoding: SymbolEncoding
) -> DataFrame:
    """Stage 1: match whole runs across all documents. Unresolved runs carry their anchor in ``open_keys``.

    Sampling only determines which anchors are salted; it does not affect which duplicate windows are found.
    """

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def concat_blocks(blocks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            columns = [np.concatenate(column) for column in zip(*blocks)]
            return pa.record_batch(
                columns, ["doc_id", "start", "n_windows", "anchor", "fingerprint"]
            )

        # Flush by row count rather than bytes, since periodic text produces one run per period.
        buffer, n_rows = [], 0
        for chunk in chain.from_iterable(map(text_slices, batches)):
            for doc_id, symbols in zip(
                chunk["doc_id"].to_pylist(), encoding.read(chunk["text"])
            ):
                for starts, *other_columns in iter_anchored_runs(symbols, window_size):
                    buffer.append(
                        (np.full(len(starts), doc_id), starts, *other_columns)
                    )
                    n_rows += len(starts)
                    if n_rows >= _BLOCK_SIZE:
                        yield concat_blocks(buffer)
                        buffer, n_rows = [], 0
        if buffer:
            yield concat_blocks(buffer)

    def match_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = _drop_singleton_runs(batch).sort_by(
                [(name, "ascending") for name in _SORT_KEYS]
            )
            first_indices = _first_occurrence_indices(runs["fingerprint"].to_numpy())
            is_first = first_indices == np.arange(len(first_indices))
            yield _build_match_results(
                runs.filter(~is_first), twins=runs.take(first_indices[~is_first])
            )

            unresolved_runs = _drop_singleton_runs(runs.filter(is_first))
            yield _build_match_results(
                unresolved_runs,
                open_keys=_to_list_array(
                    unresolved_runs["anchor"].to_numpy(),
                    np.ones(unresolved_runs.num_rows, int),
                ),
            )

    # An anchor is hot if it has more rows than one even split, so there are fewer than n_splits hot anchors.
    spark = docs.sparkSession
    schema = f"{_RUN_SCHEMA}, fingerprint long"
    n_splits = 4 * max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    anchor_counts = (
        docs.sample(_SAMPLED_SHARE, seed=0)
        .mapInArrow(extract_runs, schema)
        .groupBy("anchor")
        .count()
        .checkpoint()
    )
    skew_threshold = max(
        (anchor_counts.agg(F.sum("count")).first()[0] or 0) / n_splits, 3
    )
    hot_anchors = anchor_counts.filter(F.col("count") > skew_threshold).select(
        "anchor", F.ceil(F.col("count") / skew_threshold).alias("n_salts")
    )
    return (
        repartition_if_small(docs, "doc_id")
        .mapInArrow(extract_runs, schema)
        .join(F.broadcast(hot_anchors), "anchor", "left")
        .withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), "n_salts"))
        .drop("n_salts")
        .repartition("anchor", "salt")
        # A single sort key lets Spark use radix sort. Most runs are singletons, so break ties after dropping those.
        .sortWithinPartitions("anchor")
        .mapInArrow(match_runs, _MATCH_RESULT_SCHEMA)
    )


def _compare_windows(
    docs: DataFrame,
    unresolved_runs: DataFrame,
    window_size: int,
    encoding: SymbolEncoding,
) -> DataFrame:
    """Stage 2: match individual windows. Runs still unresolved carry their window fingerprints in ``open_keys``."""

    def fetch_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch):
                symbols_by_doc = dict(
                    zip(chunk["doc_id"].to_pylist(), encoding.read(chunk["text"]))
                )
                runs = pa.RecordBatch.from_struct_array(chunk["runs"].flatten())
                run_spans = zip(
                    *(
                        runs[name].to_numpy().tolist()
                        for name in ("doc_id", "start", "n_windows")
                    )
                )
                run_bytes = [
                    symbols_by_doc[doc_id][
                        start : start + n + window_size - 1
                    ].tobytes()
                    for doc_id, start, n in run_spans
                ]
                yield runs.append_column("symbols", pa.array(run_bytes, pa.binary()))

    def match_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in batches:
            run_indices, windows = _expand_runs_to_windows(runs)
            window_indices = np.arange(len(run_indices))
            symbols = np.frombuffer(
                b"".join(runs["symbols"].to_pylist()), encoding.dtype
            )
            fingerprints = _RollingHash(symbols).sliding(window_size)[
                window_indices + run_indices * (window_size - 1)
            ]
            first_indices = _first_occurrence_indices(fingerprints)
            is_duplicate = first_indices != window_indices
            yield _merge_duplicate_windows(
                windows.filter(is_duplicate), windows.take(first_indices[is_duplicate])
            )

            anchors = runs["anchor"].to_numpy()
            is_unresolved = (
                ~is_duplicate & np.isin(anchors, anchors[[0, -1]])[run_indices]
            )
            range_starts, lengths = _find_consecutive_ranges(
                windows.filter(is_unresolved)
            )
            boundary_runs = (
                windows.filter(is_unresolved)
                .take(range_starts)
                .append_column("n_windows", pa.array(lengths))
            )
            yield _build_match_results(
                boundary_runs,
                open_keys=_to_list_array(fingerprints[is_unresolved], lengths),
            )

    run_fields = F.struct(
        "doc_id", "start", "n_windows", F.col("open_keys")[0].alias("anchor")
    )
    return (
        docs.join(
            unresolved_runs.groupBy("doc_id").agg(
                F.collect_list(run_fields).alias("runs")
            ),
            "doc_id",
        )
        .mapInArrow(fetch_symbols, f"{_RUN_SCHEMA}, symbols binary")
        .repartitionByRange(*_SORT_KEYS)
        .sortWithinPartitions(*_SORT_KEYS)
        .mapInArrow(match_windows, _MATCH_RESULT_SCHEMA)
    )


def _compare_across_batches(unresolved_runs: DataFrame) -> DataFrame:
    """Stage 3: match unresolved windows across batches by bucketing their fingerprints.

    Each stage 2 batch emits an unresolved fingerprint at most once, so buckets are not skewed. Each batch
    shuffles one row of arrays per bucket instead of one row per window.
    """
    n_windows = unresolved_runs.agg(F.sum("n_windows")).first()[0] or 0
    n_buckets = n_windows // _BUCKET_WINDOWS + int(
        unresolved_runs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    columns = ["doc_id", "start", "fingerprint"]

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in batches:
            windows = _expand_runs_to_windows(runs)[1].append_column(
                "fingerprint", runs["open_keys"].flatten()
            )
            bucket_ids = (windows["fingerprint"].to_numpy() >> 16) % n_buckets
            windows = windows.take(np.argsort(bucket_ids))
            buckets, sizes = np.unique(bucket_ids, return_counts=True)
            yield pa.record_batch(
                {"bucket": buckets}
                | {name: _to_list_array(windows[name], sizes) for name in columns}
            )

    def match_within_bucket(bucket: pa.Table) -> pa.Table:
        windows = pa.record_batch(
            {name: bucket[name].combine_chunks().flatten() for name in columns}
        )
        windows = windows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        first_indices = _first_occurrence_indices(windows["fingerprint"].to_numpy())
        is_duplicate = first_indices != np.arange(len(first_indices))
        return pa.table(
            _merge_duplicate_windows(
                windows.filter(is_duplicate), windows.take(first_indices[is_duplicate])
            )
        )

    bucketed_windows = unresolved_runs.mapInArrow(
        assign_buckets,
        "bucket long, doc_id array<long>, start array<long>, fingerprint array<long>",
    )
    return bucketed_windows.groupBy("bucket").applyInArrow(
        match_within_bucket, _MATCH_RESULT_SCHEMA
    )


def find_duplicate_windows(
    docs: DataFrame, window_size: int, encoding: SymbolEncoding
) -> DataFrame:
    """Return runs of all windows whose fingerprint occurs earlier, ordered by ``doc_id`` and then offset.

    Each row is a candidate match between the ``n_windows`` windows from ``start`` in ``doc_id`` and those from
    ``twin_start`` in ``twin_doc``. Each duplicate window is reported once. ``docs`` must have unique IDs.
    """
    is_unresolved = F.col("open_keys").isNotNull()
    run_matches = _compare_runs(docs, window_size, encoding).checkpoint()
    window_matches = _compare_windows(
        docs, run_matches.filter(is_unresolved), window_size, encoding
    ).checkpoint()
    cross_batch_matches = _compare_across_batches(window_matches.filter(is_unresolved))

    # Gaps and islands: runs that are consecutive in both documents have the same total gap (n_others) before them.
    shift = F.col("twin_start") - F.col("start")
    alignment_spec = Window.partitionBy("doc_id", "twin_doc", "shift").orderBy("start")
    return (
        run_matches.filter(~is_unresolved)
        .unionByName(window_matches.filter(~is_unresolved))
        .unionByName(cross_batch_matches)
        .withColumn("shift", shift)
        .withColumn(
            "n_others",
            F.col("start")
            + F.col("n_windows")
            - F.sum("n_windows").over(alignment_spec),
        )
        .groupBy("doc_id", "twin_doc", "shift", "n_others")
        .agg(
            F.min("start").alias("start"),
            F.min("twin_start").alias("twin_start"),
            F.sum("n_windows").alias("n_windows"),
        )
        .drop("shift", "n_others")
    )
