"""Remove duplicate byte substrings from the corpus, using a suffix array built by prefix doubling.

Suffixes are first ranked by their leading bytes. In each round, Spark pairs a suffix's rank with the rank at
a growing offset, sorts the pairs and re-ranks them, which doubles the prefix length that a rank represents
(Manber and Myers, 1993). Suffixes with a unique rank are pruned. Once the length reaches the threshold,
suffixes of equal rank share the same prefix, and all but the first occurrence are duplicates.

Sorting one row per byte would shuffle dozens of times the corpus size, so the suffix array is sparse: a
fingerprint prefilter drops suffixes that cannot be duplicates or whose bytes are covered by neighbouring ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkmill.cluster import ensure_checkpoint_dir, new_folder
from chunkmill.llm.corpus import deduplicate_by_doc_id, text_slices
from chunkmill.llm.distributed import with_group_aggregates, early_shuffle_cleanup
from chunkmill.llm.repeats import (
    BYTES,
    SPANS_TYPE,
    find_duplicate_windows,
    mask_to_spans,
)

# Maximum prefix length for the first round, which sorts by the raw bytes.
_FIRST_ROUND_BYTES = 32


def _select_candidate_suffixes(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``positions`` to rank per document: enough to cover each candidate duplicate, plus their matches."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    start = F.col("start")
    last = F.col("start") + F.col("n_windows") - 1
    first_aligned = start + F.pmod(-start, F.lit(min_bytes))
    aligned = F.when(
        first_aligned <= last, F.sequence(first_aligned, last, F.lit(min_bytes))
    ).otherwise(F.array())
    run_boundaries = F.array(
        F.when(~F.lag(last).over(doc_window).eqNullSafe(start - 1), start),
        F.when(~F.lead(start).over(doc_window).eqNullSafe(last + 1), last),
    )
    match_position = F.col("position") - start + F.col("twin_start")
    match_location = F.struct(
        F.col("twin_doc").alias("doc_id"), match_position.alias("position")
    )
    return (
        find_duplicate_windows(texts, min_bytes, BYTES)
        .withColumn("chosen", F.array_union(aligned, F.array_compact(run_boundaries)))
        .withColumn("position", F.explode("chosen"))
        .select(F.inline(F.array(F.struct("doc_id", "position"), match_location)))
        .distinct()
        .groupBy("doc_id")
        .agg(F.collect_list("position").alias("positions"))
    )


def _extract_leading_bytes(
    candidates: DataFrame, prefix_lengths: list[int]
) -> DataFrame:
    """Return the leading bytes of the candidate suffixes and of the suffixes they are paired with in later rounds.

    ``depth`` is the longest prefix length at which a suffix is needed.
    """

    def expand_positions(
        doc_id: int, text: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        depths = np.full(len(positions), prefix_lengths[-1])
        for longer, shorter in pairwise(reversed(prefix_lengths)):
            depths = np.concatenate([depths, np.full(len(positions), shorter)])
            positions = np.concatenate([positions, positions + (longer - shorter)])
        positions, max_depth_indices = np.unique(positions, return_index=True)
        keys = sliding_window_view(text, prefix_lengths[0])[positions]
        return (
            np.full(len(positions), doc_id),
            positions,
            depths[max_depth_indices],
            keys,
        )

    def extract_sort_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = map(
                    expand_positions,
                    part["doc_id"].to_pylist(),
                    BYTES.read(part["text"]),
                    np.asarray(part["positions"]),
                )
                *columns, keys = (np.concatenate(column) for column in zip(*rows))
                keys = pa.Array.from_buffers(
                    pa.binary(prefix_lengths[0]),
                    len(keys),
                    [None, pa.py_buffer(keys.tobytes())],
                )
                yield pa.record_batch(
                    [*columns, keys.cast(pa.binary())],
                    ["doc_id", "position", "depth", "bytes"],
                )

    return candidates.mapInArrow(
        extract_sort_keys, "doc_id long, position long, depth long, bytes binary"
    )


def find_repeated_suffixes(candidates: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``doc_id`` and ``position`` of candidate suffixes whose first ``min_bytes`` match an earlier candidate's.

    ``candidates`` has ``doc_id``, ``text`` and the ``positions`` to rank, each at least ``min_bytes`` from the end.
    """
    spark = candidates.sparkSession
    prefix_lengths = [min_bytes]
    while prefix_lengths[0] > _FIRST_ROUND_BYTES:
        prefix_lengths.insert(0, (prefix_lengths[0] + 1) // 2)

    # Ranks are only compared for equality, so each group's minimum id serves as its rank, avoiding global numbering.
    suffixes = _extract_leading_bytes(candidates, prefix_lengths).withColumn(
        "suffix_id", F.monotonically_increasing_id()
    )
    sort_key = ["bytes"]
    for length, next_length in pairwise([*prefix_lengths, None]):
        staging_dir = new_folder(spark, f"suffixes-{length}")
        suffixes.write.parquet(staging_dir, compression="zstd")
        suffixes = spark.read.schema(suffixes.schema).parquet(staging_dir)
        if next_length is None or suffixes.isEmpty():
            break
        offset = next_length - length
        offset_window = (
            Window.partitionBy("doc_id")
            .orderBy("position")
            .rangeBetween(offset, offset)
        )
        suffixes = (
            with_group_aggregates(
                suffixes, sort_key, new_rank=F.min("suffix_id"), n_equal=F.count("*")
            )
            .filter(F.col("n_equal") > 1)
            .select(
                "doc_id",
                "position",
                "depth",
                "suffix_id",
                F.col("new_rank").alias("rank"),
            )
            .withColumn("rank_at_offset", F.min("rank").over(offset_window))
            .filter(
                F.col("rank_at_offset").isNotNull() & (F.col("depth") >= next_length)
            )
        )
        sort_key = ["rank", "rank_at_offset"]

    location = F.struct("doc_id", "position")
    ranked = with_group_aggregates(suffixes, sort_key, first=F.min(location))
    return ranked.filter(F.col("first") < location).select("doc_id", "position")


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, screen: bool = True
) -> DataFrame:
    """Remove every run of ``min_bytes`` consecutive UTF-8 bytes that also occurs earlier in the corpus.

    An earlier occurrence has a smaller ``doc_id``, or a smaller offset in the same document. Matches are found
    in the original input and may overlap, but never cross documents. Returns ``doc_id``, ``n_bytes``, the
    maximal ``removed`` spans, and the ``kept`` bytes, which are binary because a span may end inside a character.
    Setting ``screen=False`` skips the fingerprint prefilter and ranks every suffix, with the same result.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Among longer identical
    texts, only the first retains any bytes. Texts are never truncated. Ids are handled by
    ``deduplicate_by_doc_id``, other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    ensure_checkpoint_dir(docs.sparkSession)
    texts = deduplicate_by_doc_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    )
    with early_shuffle_cleanup(docs.sparkSession):
        if screen:
            candidates = texts.join(
                _select_candidate_suffixes(texts, min_bytes).checkpoint(), "doc_id"
            )
        else:
            last_position = F.octet_length("text").cast("long") - min_bytes
            candidates = texts.filter(last_position >= 0).withColumn(
                "positions", F.sequence(F.lit(0), last_position)
            )
        duplicates = find_repeated_suffixes(candidates, min_bytes)
        duplicates_by_doc = (
            duplicates.groupBy("doc_id")
            .agg(F.collect_list("position").alias("positions"))
            .checkpoint()
        )

    def remove_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sizes, spans, cleaned_texts = [], [], []
                for text, positions in zip(
                    BYTES.read(part["text"]), part["positions"].to_pylist()
                ):
                    is_removed = np.zeros(len(text), bool)
                    for position in positions or ():
                        is_removed[position : position + min_bytes] = True
                    sizes.append(len(text))
                    spans.append(mask_to_spans(is_removed))
                    cleaned_texts.append(text[~is_removed].tobytes())
                columns = [
                    part["doc_id"],
                    pa.array(sizes),
                    pa.array(spans, SPANS_TYPE),
                    pa.array(cleaned_texts),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])

    return texts.join(duplicates_by_doc, "doc_id", "left").mapInArrow(
        remove_duplicate_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte count in duplicate spans of 100 bytes or more, and a hash of the remaining bytes."""
    cleaned = remove_repeated_bytes(
        spark.read.parquet(f"{data_dir}/documents.parquet"), min_bytes=100
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.array_size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
