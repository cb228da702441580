"""Detect benchmark items in documents using SimHash over item-sized sliding windows.

Each item, and each document window of the same length as an item, has a 64-bit SimHash of its weighted
word shingles (Charikar, 2002). The fingerprints are split into blocks. Two fingerprints within the Hamming radius
are within a smaller distance in at least one block, so an equi-join on blocks finds every such pair (Norouzi,
Punjani and Fleet, 2012). Candidate pairs are verified by their exact weighted Jaccard similarity.

The weight a window shares with an item is bounded by the weight of its shingles that occur anywhere in the benchmark.
Windows whose bound misses the similarity threshold, nearly all of a typical corpus, are pruned before fingerprinting.
Items are grouped into size bands so that a very long item does not widen the search for short ones. All matching
logic uses Column expressions.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkmill.cluster import (
    broadcast_if_small,
    ensure_checkpoint_dir,
    join_skewed,
    repartition_if_small,
)
from chunkmill.llm.corpus import deduplicate_by_doc_id

log = logging.getLogger(__name__)

_N_BITS = 64
# Item sizes in a band, in shingles, are within this ratio. Small items do not benefit from banding and share one band.
_BAND_RATIO, _SMALL_SIZE = 4, 128
# Scripts that are written without spaces: Thai and Lao, Myanmar, Khmer, kana and Han. Each character is a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_LETTER = r"[\p{L}\p{M}\p{N}]"
# Matching ignores case, punctuation and whitespace. The ASCII ranges are only a fast path to skip the Unicode checks.
_WORD = rf"[a-z0-9[[^\x00-\x7F{_UNSPACED_SCRIPT_RANGES}]&&{_LETTER}]]++|[[^\x00-\x7F]&&{_LETTER}]"

_MATCH_SCHEMA = "doc_id long, item_id long, first_word long, n_words long, distance int, similarity double"
_WINDOW_COLUMNS = ("first_word", "n_words", "distance", "similarity")
_SEGMENT_KEYS = ["doc_id", "span", "first"]
_DELTA_TYPE = (
    "struct<start: int, n_shingles: int, window_weight: long, shared_weight: long>"
)


class _Benchmark(NamedTuple):
    items: DataFrame
    item_shingles: DataFrame
    weights: DataFrame
    greatest_weight: int
    least_weights: dict[int, int]


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0).alias("words")


def _explode_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``words`` into one row per ``shingle``, with its ``position``."""
    last_start = F.array_size("words") - shingle_words
    words = (
        F.get("words", F.col("position") + offset) for offset in range(shingle_words)
    )
    return (
        df.withColumn(
            "position",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumn("shingle", F.concat_ws(" ", *words))
        .drop("words")
    )


def _build_bit_masks(bit_sets) -> Column:
    """Build an array literal with a 64-bit mask for each set of bit positions."""
    return F.lit(
        np.array(
            [sum(1 << int(bit) for bit in bits) for bits in bit_sets], np.uint64
        ).view(np.int64)
    )


def _simhash_votes(shingle: Column) -> Column:
    """Return a shingle's SimHash vote vector: +weight for each set bit of its hash and -weight for each unset bit."""
    bits = F.sequence(F.lit(0), F.lit(_N_BITS - 1))
    return F.transform(
        bits, lambda bit: shingle["weight"] * (2 * F.getbit(shingle["hash"], bit) - 1)
    )


def _add_votes(one: Column, other: Column) -> Column:
    return F.zip_with(one, other, lambda x, y: x + y)


def _prefix_sums(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix sums with a Hillis-Steele scan, doubling the stride at each step.

    Appending one sum at a time would be quadratic, since ``aggregate`` copies its accumulator at every element.
    """

    def scan_step(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums,
            lambda value, index: F.coalesce(
                add(value, F.get(sums, index - stride)), value
            ),
        )

    steps = F.sequence(F.lit(0), F.floor(F.log2(F.array_size(values))))
    return F.aggregate(
        F.transform(steps, lambda step: F.pow(2, step).cast("int")), values, scan_step
    )


def _simhash_fingerprint(start_votes: Column, end_votes: Column) -> Column:
    """Compute the SimHash of the shingles between two vote prefix sums, setting each bit whose total increased."""
    bits = F.zip_with(
        start_votes, end_votes, lambda before, after: (after > before).cast("long")
    )
    return F.aggregate(
        bits, F.lit(0).cast("long"), lambda acc, bit: F.shiftleft(acc, 1).bitwiseOR(bit)
    )


def _split_into_passages(item_words: DataFrame, passage_words: int) -> DataFrame:
    """Split longer items into passages of ``passage_words`` with 50% overlap, each treated as a separate item."""
    last_start = F.array_size("words") - passage_words
    starts = F.array_union(
        F.sequence(F.lit(0), last_start, F.lit(max(passage_words // 2, 1))),
        F.array(last_start),
    )
    passages = F.transform(
        starts, lambda start: F.slice("words", start + 1, passage_words)
    )
    return item_words.select(
        "item",
        "item_id",
        F.posexplode(F.when(last_start > 0, passages)).alias("passage", "words"),
    ).withColumn("item", F.xxhash64("item", "passage"))


def _extract_item_cores(
    shingles: DataFrame, weights: DataFrame, max_weight: int, min_similarity: float
) -> DataFrame:
    """Trim each item to its first through last unique shingle, if this retains most but not all of its weight."""
    item_window = Window.partitionBy("item")
    position = F.col("position")
    weight = F.col("weight")
    unique_position = F.when(weight == max_weight, position)
    return (
        join_skewed(shingles, weights, ["shingle"])
        .withColumn(
            "is_core",
            position.between(
                F.min(unique_position).over(item_window),
                F.max(unique_position).over(item_window),
            ),
        )
        .withColumn(
            "share",
            F.sum(F.when(F.col("is_core"), weight)).over(item_window)
            / F.sum(weight).over(item_window),
        )
        .filter(
            F.col("is_core") & (F.col("share") >= min_similarity) & (F.col("share") < 1)
        )
        .withColumn("item", F.xxhash64("item", F.lit("core")))
        .select(*shingles.columns)
    )


def _prepare_benchmark(
    item_words: DataFrame,
    shingle_words: int,
    passage_words: int | None,
    min_similarity: float,
) -> _Benchmark:
    """Fingerprint the items, weighting shingles by inverse document frequency to downweight shared templates."""
    max_weight = item_words.count().bit_length()
    shingles = _explode_shingles(item_words, shingle_words).checkpoint()
    weight = max_weight - F.floor(F.log2(F.count_distinct("item")))
    weights = shingles.groupBy("shingle").agg(weight.alias("weight"))
    if passage_words is not None:
        passages = _explode_shingles(
            _split_into_passages(item_words, passage_words).drop("passage"),
            shingle_words,
        )
        cores = _extract_item_cores(shingles, weights, max_weight, min_similarity)
        shingles = shingles.unionByName(passages).unionByName(cores).checkpoint()
    item_shingles = shingles.groupBy("item", "shingle").agg(
        F.count("*").alias("n_in_item")
    )

    zero_votes = F.array_repeat(F.lit(0).cast("long"), _N_BITS)
    weighted_hashes = F.collect_list(
        F.struct(F.xxhash64("shingle").alias("hash"), "weight")
    )
    total_votes = F.aggregate(
        weighted_hashes,
        zero_votes,
        lambda acc, shingle: _add_votes(acc, _simhash_votes(shingle)),
    )
    items = (
        join_skewed(shingles, weights, ["shingle"])
        .groupBy("item", "item_id")
        .agg(
            F.count("*").cast("int").alias("size"),
            F.sum("weight").alias("item_weight"),
            _simhash_fingerprint(zero_votes, total_votes).alias("item_fingerprint"),
        )
        .checkpoint()
    )
    # Safe to collect: the number of distinct sizes is bounded by the longest item's word count.
    min_weights = dict(
        sorted(items.groupBy("size").agg(F.min("item_weight")).collect())
    )
    return _Benchmark(items, item_shingles, weights, max_weight, min_weights)


def _build_size_bands(min_weights: dict[int, int], min_similarity: float) -> Column:
    """Build an array of bands, each with its ``shortest`` size, longest size (``span``), ``least_weight`` and ``slack``.

    Shingles absent from the benchmark get the maximum weight, so a match in the band has fewer than ``slack`` of them.
    """
    bands: list[list[int]] = []
    for size in min_weights:
        if not bands or size > max(_BAND_RATIO * bands[-1][0], _SMALL_SIZE):
            bands.append([])
        bands[-1].append(size)

    def build_band_struct(sizes: list[int]) -> Column:
        span = sizes[-1]
        fields = (
            sizes[0],
            span,
            min(map(min_weights.get, sizes)),
            span - math.floor(min_similarity * span) + 1,
        )
        return F.struct(*map(F.lit, fields)).cast(
            "struct<shortest: int, span: int, least_weight: long, slack: int>"
        )

    return F.array(*map(build_band_struct, bands))


def _find_candidate_segments(
    texts: DataFrame,
    benchmark_index: _Benchmark,
    shingle_words: int,
    min_similarity: float,
) -> DataFrame:
    """Find document segments dense in benchmark shingles, returning their ``first`` position and ``shingles``.

    For each band, window starts are bucketed into spans as long as its longest item. A segment covers ``n_starts``
    starts from one span, so its length is bounded however much of the benchmark a document contains. It is padded
    by the band's slack beyond the benchmark shingles, so no matching window is truncated.
    """
    span = F.col("span")
    min_weight = F.col("least_weight")
    slack = F.col("slack")
    words = _extract_words()
    shingle_hash = F.xxhash64("shingle").alias("hash")
    positions = _explode_shingles(texts.select("doc_id", words), shingle_words).select(
        "doc_id", "position", shingle_hash
    )

    current_span_start = F.col("position") - F.col("position") % span
    segment_start = F.greatest("span_start", F.col("first_hit") - slack)
    n_starts = F.col("span_start") + span - segment_start
    n_words = F.col("last_hit") + slack + shingle_words - segment_start
    bounds = F.struct(
        "shortest",
        "span",
        segment_start.alias("first"),
        n_starts.alias("n_starts"),
        n_words.alias("n_words"),
    )
    bounds_by_doc = (
        join_skewed(
            positions, benchmark_index.weights.select(shingle_hash, "weight"), ["hash"]
        )
        .select(
            "*",
            F.inline(_build_size_bands(benchmark_index.least_weights, min_similarity)),
        )
        .withColumn(
            "span_start",
            F.explode(F.array(current_span_start - span, current_span_start)),
        )
        .groupBy("doc_id", "shortest", "span", "least_weight", "slack", "span_start")
        .agg(
            F.sum("weight").alias("known"),
            F.min("position").alias("first_hit"),
            F.max("position").alias("last_hit"),
        )
        .filter(
            (F.col("known") / min_weight >= min_similarity)
            & (F.col("span_start") >= 0)
            & (n_starts > 0)
        )
        .groupBy("doc_id")
        .agg(F.collect_list(bounds).alias("places"))
    )

    segments = F.transform(
        "places",
        lambda seg: seg.withField(
            "words", F.slice("words", seg["first"] + 1, seg["n_words"])
        ),
    )
    # Candidate documents are rare, so broadcast their bounds when small enough to avoid shuffling the texts.
    candidate_docs = texts.join(broadcast_if_small(bounds_by_doc), "doc_id")
    segment_words = candidate_docs.select("doc_id", "places", words).select(
        "doc_id", F.inline(segments)
    )
    shingle_struct = F.struct(
        "position",
        "shingle",
        shingle_hash,
        F.coalesce("weight", F.lit(benchmark_index.greatest_weight)).alias("weight"),
        F.zeroifnull("weight").alias("known_weight"),
    )
    return (
        join_skewed(
            _explode_shingles(segment_words, shingle_words),
            benchmark_index.weights,
            ["shingle"],
            "left",
        )
        .groupBy(*_SEGMENT_KEYS, "shortest", "n_starts")
        .agg(F.sort_array(F.collect_list(shingle_struct)).alias("shingles"))
    )


def _window_fingerprints(
    segments: DataFrame, min_weights: dict[int, int], min_similarity: float
) -> DataFrame:
    """Return the ``start``, ``size`` and ``fingerprint`` of each window with enough benchmark shingle weight to match.

    The union weight of a window and an item is at least the window's weight and the minimum item weight for that size.
    """
    zero_votes = F.array_repeat(F.lit(0).cast("long"), _N_BITS)
    prefix_sums = {
        "tallies": F.concat(
            F.array(zero_votes),
            _prefix_sums(F.transform("shingles", _simhash_votes), _add_votes),
        )
    }
    for name in ("weight", "known_weight"):
        prefix_sums[name] = F.concat(
            F.lit([0]),
            _prefix_sums(F.col("shingles")[name], lambda one, other: one + other),
        )
    sizes, min_item_weights = (
        F.lit(np.array(list(values), np.int32)) for values in zip(*min_weights.items())
    )

    def build_windows_at(start: Column) -> Column:
        def get_end(size: Column) -> Column:
            return F.least(start + size, F.array_size("shingles"))

        def may_match(size: Column, index: Column) -> Column:
            known_weight, window_weight = (
                F.get(name, get_end(size)) - F.get(name, start)
                for name in ("known_weight", "weight")
            )
            is_in_band = size.between(F.col("shortest"), F.col("span"))
            return is_in_band & (
                known_weight / F.greatest(window_weight, F.get(min_item_weights, index))
                >= min_similarity
            )

        def build_window(size: Column) -> Column:
            fingerprint = _simhash_fingerprint(
                F.get("tallies", start), F.get("tallies", get_end(size))
            )
            return F.struct(
                start.alias("start"),
                size.alias("size"),
                fingerprint.alias("fingerprint"),
            )

        return F.transform(F.filter(sizes, may_match), build_window)

    windows = F.flatten(
        F.transform(F.sequence(F.lit(0), F.col("n_starts") - 1), build_windows_at)
    )
    return segments.withColumns(prefix_sums).select(*_SEGMENT_KEYS, F.inline(windows))


def _match_short_items(
    texts: DataFrame, item_words: DataFrame, lengths: list[int]
) -> DataFrame:
    """Find exact matches for items shorter than a shingle, using the whole item as the join key.

    All item ``lengths`` are handled in a single pass over the texts.
    """
    short_items = item_words.filter(F.array_size("words").isin(lengths))
    items = short_items.select("item_id", F.array_join("words", " ").alias("shingle"))
    n_words = F.col("n_words")
    last_start = F.array_size("words") - F.col("n_words")
    words = (
        F.when(n_words > offset, F.get("words", F.col("position") + offset))
        for offset in range(max(lengths))
    )
    ngrams = (
        texts.select("doc_id", _extract_words())
        .withColumn("n_words", F.explode(F.lit(lengths)))
        .withColumn(
            "position",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .select(
            "doc_id", "position", "n_words", F.concat_ws(" ", *words).alias("shingle")
        )
    )
    return join_skewed(ngrams, items, ["shingle"]).select(
        "doc_id",
        "item_id",
        F.col("position").cast("long").alias("first_word"),
        n_words.cast("long"),
        F.lit(0).alias("distance"),
        F.lit(1.0).alias("similarity"),
    )


def find_pairs_within_radius(
    windows: DataFrame, items: DataFrame, radius: int, n_blocks: int
) -> DataFrame:
    """Find all pairs of equal ``size`` whose ``fingerprint`` and ``item_fingerprint`` differ in at most ``radius`` bits.

    Uses multi-index hashing: at least one block of such a pair differs in at most ``radius // n_blocks`` bits,
    so each item block is indexed under every value within that Hamming distance.
    """
    blocks = np.array_split(np.arange(_N_BITS), n_blocks)
    distances = range(radius // n_blocks + 1)
    variants = [
        (bits, flipped)
        for bits in blocks
        for n in distances
        for flipped in combinations(bits, n)
    ]
    masks, flips = (_build_bit_masks(bit_sets) for bit_sets in zip(*variants))
    index = (
        items.select(
            "*", F.inline(F.arrays_zip(masks.alias("mask"), flips.alias("flip")))
        )
        .withColumn(
            "block",
            F.col("item_fingerprint")
            .bitwiseAND(F.col("mask"))
            .bitwiseXOR(F.col("flip")),
        )
        .drop("flip")
    )
    probes = windows.withColumn("mask", F.explode(_build_bit_masks(blocks))).withColumn(
        "block", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return (
        join_skewed(probes, index, ["size", "mask", "block"])
        .withColumn(
            "distance",
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))),
        )
        .filter(F.col("distance") <= radius)
        .drop("mask", "block", "fingerprint", "item_fingerprint")
        .distinct()
    )


def _with_similarity(
    candidates: DataFrame, segments: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    """Add ``n_shingles`` and the exact weighted Jaccard ``similarity`` to each candidate window-item pair.

    An item's candidate windows overlap heavily, so they are not compared individually. Each shingle emits deltas
    at the start offsets where it enters and leaves the sliding window, and running sums of the deltas give every
    window's weights. The cost is linear in the item's length.
    """
    pair_keys = [*_SEGMENT_KEYS, "item", "size"]
    covered_shingles = F.slice(
        "shingles",
        F.col("lowest") + 1,
        F.col("highest") - F.col("lowest") + F.col("size"),
    )
    occurrences = (
        candidates.groupBy(*pair_keys)
        .agg(F.min("start").alias("lowest"), F.max("start").alias("highest"))
        .join(segments, _SEGMENT_KEYS)
        .select(*pair_keys, F.inline(covered_shingles))
        .groupBy(*pair_keys, "shingle", "weight")
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
    )

    def build_deltas(position: Column, occurrence_index: Column) -> Column:
        # If a shingle occurs n times in the item, only its first n occurrences in the window count as shared.
        nth_prev_position = F.get(
            "positions", (occurrence_index - F.zeroifnull("n_in_item")).cast("int")
        )
        entry_start = position - F.col("size") + 1
        weight = F.col("weight")
        zero = F.lit(0)
        deltas = [
            (entry_start, F.lit(1), weight, zero),
            (F.greatest(entry_start, nth_prev_position + 1), zero, zero, weight),
            (position + 1, F.lit(-1), -weight, -weight),
        ]
        return F.array(*(F.struct(*delta).cast(_DELTA_TYPE) for delta in deltas))

    running_window = (
        Window.partitionBy(*pair_keys)
        .orderBy("start")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    union_weight = (
        F.col("window_weight") + F.col("item_weight") - F.col("shared_weight")
    )
    return (
        join_skewed(occurrences, item_shingles, ["item", "shingle"], "left")
        .select(*pair_keys, F.inline(F.flatten(F.transform("positions", build_deltas))))
        .unionByName(candidates, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in ("n_shingles", "window_weight", "shared_weight")
            }
        )
        .filter(F.col("distance").isNotNull())
        .select(
            *candidates.columns,
            "n_shingles",
            (F.col("shared_weight") / union_weight).alias("similarity"),
        )
    )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 17,
    n_blocks: int = 6,
    passage_words: int | None = None,
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with the best window's location and scores.

    The location is ``first_word`` (zero-based) and ``n_words``; the scores are the Hamming ``distance`` and the
    ``similarity``. Ties go to the earliest window. A complete, unedited item is always found. An edited item is
    found if a window is within the radius, which gives over 90% recall even at the similarity threshold.

    An excerpt of a long item is not similar enough to match it. With ``passage_words``, longer items are also split
    into passages of that length, which finds every excerpt at least 1.5 times as long, and items are also matched
    with their shared template removed. Among tied windows at the same position, the longest is kept.

    Items shorter than ``shingle_words`` match wherever their exact words occur, so remove any that are common
    phrases. Items with no words match nothing, and their count is logged. Null and empty documents match
    nothing. Windows stop at the end of the document, and texts are never truncated. Items are deduplicated,
    and a null ``item_id`` is reported as null. Document ids are handled by ``deduplicate_by_doc_id``, other columns
    are ignored, and the result is empty if either input is empty.
    """
    if (
        shingle_words < 1
        or not 0 < min_similarity <= 1
        or radius < 0
        or not 1 <= n_blocks <= _N_BITS
    ):
        raise ValueError(
            "shingle_words, min_similarity, radius or n_blocks is out of range"
        )
    if passage_words is not None and passage_words < shingle_words:
        raise ValueError("a passage must be at least as long as a shingle")
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    items = benchmark.select("item_id", "text").distinct()
    item_words = items.select(
        F.xxhash64("item_id", "text").alias("item"),
        F.col("item_id").cast("long"),
        _extract_words(),
    )
    item_words = item_words.checkpoint()
    n_words = F.zeroifnull(F.array_size("words"))
    short_item_counts = dict(
        item_words.filter(n_words < shingle_words).groupBy(n_words).count().collect()
    )
    if n_empty_items := short_item_counts.pop(0, 0):
        log.warning(
            "%d benchmark items have no word, and cannot be searched for", n_empty_items
        )

    texts = repartition_if_small(
        deduplicate_by_doc_id(docs.select(F.col("doc_id").cast("long"), "text")),
        "doc_id",
    )
    matches = (
        [_match_short_items(texts, item_words, sorted(short_item_counts))]
        if short_item_counts
        else []
    )
    benchmark_index = _prepare_benchmark(
        item_words, shingle_words, passage_words, min_similarity
    )
    if benchmark_index.least_weights:
        segments = _find_candidate_segments(
            texts, benchmark_index, shingle_words, min_similarity
        ).checkpoint()
        windows = _window_fingerprints(
            repartition_if_small(segments, *_SEGMENT_KEYS),
            benchmark_index.least_weights,
            min_similarity,
        )
        candidates = find_pairs_within_radius(
            windows, benchmark_index.items, radius, n_blocks
        ).checkpoint()
        scored = _with_similarity(candidates, segments, benchmark_index.item_shingles)
        first_word = (F.col("first") + F.col("start")).cast("long")
        n_words = F.col("n_shingles") + (shingle_words - 1)
        with_offsets = scored.withColumns(
            {"first_word": first_word, "n_words": n_words}
        )
        matches.append(
            with_offsets.filter(F.col("similarity") >= min_similarity).select(
                "doc_id", "item_id", *_WINDOW_COLUMNS
            )
        )
    if not matches:
        return spark.createDataFrame([], _MATCH_SCHEMA)

    ranking_key = F.struct(
        "similarity", -F.col("first_word"), "n_words", -F.col("distance")
    )
    return (
        reduce(DataFrame.union, matches)
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct(*_WINDOW_COLUMNS), ranking_key).alias("window"))
        .select("doc_id", "item_id", "window.*")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and highest similarity.

    A match on a 50-word passage of a longer item counts as a match on that item.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    match_stats = (
        find_benchmark_items(
            docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), passage_words=50
        )
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    doc_ids = docs.select("doc_id").dropna().distinct()
    return (
        doc_ids.join(match_stats, "doc_id", "left")
        .fillna(0)
        .select(
            "doc_id",
            (F.col("n_items") > 0).alias("contaminated"),
            "n_items",
            "similarity",
        )
    )
