"""Run a Jaccard similarity self-join on word shingle sets, and cluster the documents into connected components.

Sets are compared in tiles, each within one size band. In a tile, every set has a hashed bitmap, and the Hamming
distance between two bitmaps gives an upper bound on the overlap of their sets (Sandes, Teodoro and Melo, 2020).
Only candidate pairs that pass this bitmap filter are verified by exact intersection. No step has false negatives.

Tiling a whole band would compare all pairs, so prefix filtering first divides each band into blocks. Every set is
split into parts by shingle hash. Similar sets differ in few shingles and therefore in few parts, so under a global
ordering of parts their prefixes must overlap. Sets that share a prefix part form a block, and only blocks are tiled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chunkmill.cluster import (
    ensure_checkpoint_dir,
    join_skewed,
    checkpoint_and_measure,
    repartition_if_small,
)
from chunkmill.llm.corpus import hashed_words, deduplicate_by_doc_id, text_slices
from chunkmill.llm.distributed import with_group_aggregates, early_shuffle_cleanup

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A part's key stores its band in the low bits and its frequency table cell in the high bits.
_N_BANDS = 64
_CELL_BITS = 18
# A tile holds one or two slices of a block. A slice holds about this many sets or shingles, whichever is hit first.
_SLICE_SETS = 512
_SLICE_SHINGLES = 1 << 20
# Approximate number of sets replicated to every slice of their block, as a fraction of the slice size.
_SHARED_FRACTION = 1 / 16
_BITS_PER_SHINGLE = 4

_BLOCK_KEYS = ["band", "leader"]
_EDGE_SCHEMA = "doc_id long, root long"
_SUMMARY_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "counts": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches sets of ``shingle_words``-word shingles whose Jaccard similarity is at least ``threshold``."""

    shingle_words: int
    threshold: Fraction

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        for words in hashed_words(pc.ascii_lower(texts)):
            shingles = words
            for offset in range(1, min(self.shingle_words, len(words))):
                shingles = shingles[:-1] * _MULTIPLIER + words[offset:]
            shingles = np.sort(shingles)
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )

    def most_differences(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set of this size and a similar set."""
        return size * self.threshold.denominator // self.threshold.numerator - size

    def parts(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys and sizes of a set's parts, for its own band and every band that could hold a larger match.

        Band ``b`` covers sets of up to ``2 ** b`` shingles. An empty set belongs to no band.
        """
        if not (size := len(shingles)):
            return
        for band in range(
            (size - 1).bit_length(),
            (size + self.most_differences(size) - 1).bit_length() + 1,
        ):
            n_parts = 2 * (self.most_differences(2**band) + 1)
            part_ids = (shingles % n_parts).astype(np.intp)
            keys = np.arange(n_parts, 2 * n_parts, dtype=np.uint64) * _MULTIPLIER
            np.add.at(keys, part_ids, shingles)
            yield keys // _N_BANDS * _N_BANDS + band, np.bincount(
                part_ids, minlength=n_parts
            )

    def _possible_links(
        self, sets: list[np.ndarray], pair_filter: Callable[[int, slice], np.ndarray]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(i, j, min_overlap)`` for each pair that passes ``pair_filter`` and the length and bitmap filters.

        ``sets`` must be sorted by ascending size.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        bitmaps = np.zeros(
            (len(sets), _BITS_PER_SHINGLE * sizes[-1] // 64 + 1), np.uint64
        )
        for bitmap, shingles in zip(bitmaps, sets):
            np.bitwise_xor.at(
                bitmap, (shingles % len(bitmap)).astype(np.intp), 1 << (shingles >> 58)
            )

        numerator, denominator = self.threshold.as_integer_ratio()
        end_indices = np.searchsorted(
            sizes, sizes * denominator // numerator, side="right"
        )
        for i in range(len(sets)):
            candidates = (
                i + 1 + np.flatnonzero(pair_filter(i, slice(i + 1, end_indices[i])))
            )
            size_sums = sizes[i] + sizes[candidates]
            required = -(-size_sums * numerator // (numerator + denominator))
            # Each differing bit implies at least one shingle in the symmetric difference.
            bound = (
                size_sums
                - np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
                    axis=1, dtype=np.int64
                )
            ) // 2
            yield from zip(
                repeat(i),
                candidates[bound >= required].tolist(),
                required[bound >= required].tolist(),
            )

    def connect(self, tile: pa.Table) -> pa.Table:
        """Merge the components of similar sets in a tile, and return the rows that get a smaller ``root``.

        Sets that already share a root are not compared.
        """
        tile = tile.take(pc.sort_indices(pc.binary_length(tile["shingles"])))
        sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in tile["shingles"].to_pylist()
        ]
        roots = tile["root"].to_numpy().copy()
        for i, j, min_overlap in self._possible_links(
            sets, lambda i, candidates: roots[candidates] != roots[i]
        ):
            low, high = sorted((roots[i], roots[j]))
            if (
                low != high
                and len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                >= min_overlap
            ):
                roots[roots == high] = low
        return pa.table({"doc_id": tile["doc_id"], "root": roots}).filter(
            roots != tile["root"].to_numpy()
        )

    def count_links(self, tile: pa.Table) -> pa.Table:
        """Count the documents similar to each set in a tile. A pair is counted only in its first shared block."""
        tile = tile.take(pc.sort_indices(pc.binary_length(tile["shingles"])))
        sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in tile["shingles"].to_pylist()
        ]
        earlier_blocks = [
            set(map(tuple, blocks)) for blocks in tile["earlier_blocks"].to_pylist()
        ]
        slices = tile["slice"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        first_slice, second_slice = tile["tile"][0].as_py()

        def belongs_to_tile(i: int, candidates: slice) -> np.ndarray:
            return (slices[candidates] != slices[i]) | (first_slice == second_slice)

        n_linked = np.zeros(len(sets), np.int64)
        for i, j, min_overlap in self._possible_links(sets, belongs_to_tile):
            is_first_shared_block = earlier_blocks[i].isdisjoint(earlier_blocks[j])
            if (
                is_first_shared_block
                and len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                >= min_overlap
            ):
                n_linked[i] += n_copies[j]
                n_linked[j] += n_copies[i]
        return pa.table({"doc_id": tile["doc_id"], "n_linked": n_linked}).filter(
            n_linked > 0
        )


def _summarize_shingle_sets(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return one row per set with its size and digest, and one per task with a fixed-size table of part ``counts``."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**_CELL_BITS, np.int64)
        for batch in batches:
            for chunk in text_slices(batch):
                rows = []
                for doc_id, shingles in zip(
                    chunk["doc_id"].to_pylist(), similarity.shingle_sets(chunk["text"])
                ):
                    digest = xxhash.xxh3_128_digest(shingles)
                    rows.append(
                        {
                            "doc_id": doc_id,
                            "n_shingles": len(shingles),
                            "digest": digest,
                        }
                    )
                    for keys, _ in similarity.parts(shingles):
                        np.add.at(
                            counts, (keys >> (64 - _CELL_BITS)).astype(np.intp), 1
                        )
                yield pa.RecordBatch.from_pylist(rows, _SUMMARY_SCHEMA)
        yield pa.RecordBatch.from_pylist([{"counts": counts}], _SUMMARY_SCHEMA)

    return texts.mapInArrow(summarize_partition, from_arrow_schema(_SUMMARY_SCHEMA))


def _with_representatives(summaries: DataFrame) -> DataFrame:
    """Add ``representative``, the smallest ``doc_id`` with an identical set. Each empty set represents only itself."""
    empty_set_key = (
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(0).alias("apart")
    )
    sets = summaries.where(F.col("doc_id").isNotNull()).select(
        "doc_id", "n_shingles", "digest", empty_set_key
    )
    return with_group_aggregates(
        sets, ["digest", "apart"], representative=F.min("doc_id")
    ).drop("digest", "apart")


def _compute_frequency_penalties(summaries: DataFrame) -> np.ndarray:
    """Return a penalty per frequency table cell: 0 for a typical count, else its log-scaled excess over the median.

    Boilerplate makes some parts frequent. Ranking them last keeps unrelated documents out of the same block.
    """
    task_counts = summaries.select(F.posexplode("counts").alias("cell", "n")).where(
        F.col("n") > 0
    )
    cell_totals = task_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2**_CELL_BITS)
    counts[cell_totals["cell"].to_numpy()] = cell_totals["n"].to_numpy()
    median = np.median(counts)
    return np.log2(
        1 + (counts - median).clip(min=0) // (5 * np.sqrt(median) + 50)
    ).astype(np.uint8)


def _compute_prefix_keys(
    texts: DataFrame, penalties: np.ndarray, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each set's prefix ``keys``, ranking its parts rarest first and then largest first.

    In each band, the prefix has one more part than a similar set can differ in.
    """
    penalties_bc = texts.sparkSession.sparkContext.broadcast(penalties)

    def select_prefix_keys(shingles: np.ndarray) -> np.ndarray:
        prefixes = [shingles[:0]]
        for keys, sizes in similarity.parts(shingles):
            rarest_first = np.lexsort(
                (keys, -sizes, penalties_bc.value[keys >> (64 - _CELL_BITS)])
            )
            prefixes.append(
                keys[rarest_first[: similarity.most_differences(len(shingles)) + 1]]
            )
        return np.concatenate(prefixes).view(np.int64)

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch):
                keys = pa.array(
                    map(select_prefix_keys, similarity.shingle_sets(chunk["text"])),
                    pa.list_(pa.int64()),
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "keys": keys})

    return texts.mapInArrow(compute_keys, "doc_id long, keys array<long>")


def _blocks(keys: DataFrame) -> DataFrame:
    """Assign sets that share a prefix key to blocks, identified by ``band`` and ``leader``.

    A key's leader is its smallest ``doc_id``. Keys with the same band and leader form one block, so near-duplicates
    are compared once instead of once per key.
    """
    postings = keys.select("doc_id", F.explode("keys").alias("key"))
    return (
        with_group_aggregates(
            postings, ["key"], leader=F.min("doc_id"), n_sets=F.count("*")
        )
        .where(F.col("n_sets") > 1)
        .select(F.pmod("key", F.lit(_N_BANDS)).alias("band"), "leader", "doc_id")
        .distinct()
    )


def _build_sorted_shingle_arrays(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def serialize_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch):
                arrays = [
                    shingles.tobytes()
                    for shingles in similarity.shingle_sets(chunk["text"])
                ]
                yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": arrays})

    return texts.mapInArrow(serialize_shingles, "doc_id long, shingles binary")


def _slice_size() -> Column:
    return F.least(
        F.lit(_SLICE_SETS), F.ceil(_SLICE_SHINGLES / F.pow(F.lit(2), "band"))
    )


def _tiles_within_slices(blocks: DataFrame) -> DataFrame:
    """Build one tile per slice, replicating a few sets across their block to connect large near-duplicate groups."""
    n_slices = F.ceil(F.col("n_sets") / _slice_size())
    bucket = F.pmod(F.xxhash64("doc_id"), "n_sets")
    is_replicated = bucket < _SHARED_FRACTION * _slice_size()
    tiles = F.when(is_replicated, F.sequence(F.lit(0), n_slices - 1)).otherwise(
        F.array(bucket % n_slices)
    )
    sized_blocks = with_group_aggregates(blocks, _BLOCK_KEYS, n_sets=F.count("*"))
    return sized_blocks.select(
        *_BLOCK_KEYS, "doc_id", F.col("doc_id").alias("root"), tiles.alias("tiles")
    )


def _tiles_across_slices(blocks: DataFrame, roots: DataFrame) -> DataFrame | None:
    """Return the tiles still needed for multi-slice blocks, or ``None`` if there are none.

    Sets in a block's largest component need not be compared with each other. The remaining, unresolved sets fill
    the first slices, and each of those slices is paired with every slice.
    """
    members = blocks.join(roots, "doc_id", "left").withColumn(
        "root", F.coalesce("root", "doc_id")
    )
    n_sets, main_size = F.sum("count"), F.max("count")
    pending = checkpoint_and_measure(
        members.groupBy(*_BLOCK_KEYS, "root")
        .count()
        .groupBy(*_BLOCK_KEYS)
        .agg(
            F.max_by("root", "count").alias("main_root"),
            n_sets.alias("n_sets"),
            main_size.alias("n_settled"),
        )
        .where(F.col("n_sets") > F.greatest("n_settled", _slice_size()))
    )
    if not pending.n_rows:
        return None

    is_unresolved = F.col("root") != F.col("main_root")
    id_hash = F.xxhash64("doc_id")
    n_unresolved_slices = F.ceil((F.col("n_sets") - F.col("n_settled")) / _slice_size())
    n_main_slices = F.ceil(F.col("n_settled") / _slice_size())
    slice_id = F.when(is_unresolved, F.pmod(id_hash, n_unresolved_slices)).otherwise(
        n_unresolved_slices + F.pmod(id_hash, n_main_slices)
    )
    n_tiles = F.when(is_unresolved, n_unresolved_slices + n_main_slices).otherwise(
        n_unresolved_slices
    )
    tiles = F.transform(
        F.sequence(F.lit(0), n_tiles - 1),
        lambda other_id: F.sort_array(F.array(slice_id, other_id)),
    )
    return join_skewed(members, pending, _BLOCK_KEYS).select(
        *_BLOCK_KEYS, "doc_id", "root", tiles.alias("tiles")
    )


def _compare_in_tiles(
    members: DataFrame, arrays: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return edges with the same connectivity as each tile's similar pairs, using at most one per set and tile."""
    return (
        members.join(arrays, "doc_id")
        .select(
            *_BLOCK_KEYS, F.explode("tiles").alias("tile"), "doc_id", "root", "shingles"
        )
        .groupBy(*_BLOCK_KEYS, "tile")
        .applyInArrow(lambda tile: similarity.connect(tile), _EDGE_SCHEMA)
    )


def _count_linked_documents(
    sets: DataFrame, blocks: DataFrame, arrays: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``n_linked``, the number of documents with a similar but not identical set, per matched representative.

    All pairs of slices in a block are compared. Tiles emit only counts, never the pairs themselves.
    """
    copy_counts = sets.groupBy(F.col("representative").alias("doc_id")).agg(
        F.count("*").alias("n_copies")
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy(*_BLOCK_KEYS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_slices = F.ceil(F.col("n_sets") / _slice_size())
    tiles = F.transform(
        F.sequence(F.lit(0), n_slices - 1),
        lambda other_id: F.sort_array(F.array("slice", other_id)),
    )
    return (
        with_group_aggregates(blocks, _BLOCK_KEYS, n_sets=F.count("*"))
        .withColumn(
            "earlier_blocks",
            F.collect_list(F.array(*_BLOCK_KEYS)).over(preceding_window),
        )
        .withColumn("slice", F.pmod(F.xxhash64("doc_id"), n_slices))
        .join(copy_counts, "doc_id")
        .join(arrays, "doc_id")
        .withColumn("tile", F.explode(tiles))
        .groupBy(*_BLOCK_KEYS, "tile")
        .applyInArrow(
            lambda tile: similarity.count_links(tile), "doc_id long, n_linked long"
        )
        .groupBy("doc_id")
        .agg(F.sum("n_linked").alias("n_linked"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from ``doc_id`` to a smaller ``root``, map each non-root id to the smallest id in its component.

    Alternating large-star and small-star steps (Kiveris et al., 2014) converge in few rounds even on long chains.
    """
    while True:
        edges = edges.where(F.col("doc_id") != F.col("root")).distinct().checkpoint()
        symmetric_edges = edges.select(
            F.col("doc_id").alias("node"), F.col("root").alias("neighbour")
        ).union(edges.select("root", "doc_id"))
        unconverged_nodes = (
            symmetric_edges.groupBy("node")
            .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
            .where((F.col("least") < F.col("node")) & (F.col("degree") > 1))
        )
        if not unconverged_nodes.count():
            return edges

        large_stars = (
            with_group_aggregates(symmetric_edges, ["node"], least=F.min("neighbour"))
            .where(F.col("neighbour") > F.col("node"))
            .select(
                F.col("neighbour").alias("doc_id"),
                F.least("node", "least").alias("root"),
            )
            .checkpoint()
        )
        edges = with_group_aggregates(
            large_stars, ["doc_id"], least=F.min("root")
        ).select(
            F.explode(F.array("doc_id", "root")).alias("doc_id"),
            F.col("least").alias("root"),
        )


def group_similar_texts(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    ``count_links`` adds ``n_links``, the exact number of other documents similar to it. Clustering is linear in
    the size of a near-duplicate group, whereas counting has to intersect every pair in the group.

    Words are ASCII-lowercased, and shingles are compared by 64-bit hash. The threshold is inclusive. A text with
    fewer than ``shingle_words`` words has one shingle. A text that is null or has no words has no shingles and
    forms its own component. Texts are never truncated, and identical sets are deduplicated before comparison.
    Ids are handled as in ``deduplicate_by_doc_id``, other columns are ignored, and empty input gives empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    similarity = JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator()
    )
    ensure_checkpoint_dir(docs.sparkSession)
    texts = repartition_if_small(
        deduplicate_by_doc_id(
            docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        ),
        "doc_id",
    )
    with early_shuffle_cleanup(docs.sparkSession):
        summaries = _summarize_shingle_sets(texts, similarity).checkpoint()
        sets = _with_representatives(summaries).checkpoint()
        representatives = sets.where(F.col("doc_id") == F.col("representative"))
        keys = _compute_prefix_keys(
            texts, _compute_frequency_penalties(summaries), similarity
        ).join(representatives, "doc_id", "left_semi")
        blocks = _blocks(keys.checkpoint()).checkpoint()
        arrays = _build_sorted_shingle_arrays(
            texts.join(blocks, "doc_id", "left_semi"), similarity
        ).checkpoint()
        roots = connected_components(
            _compare_in_tiles(_tiles_within_slices(blocks), arrays, similarity)
        )
        if (remaining_tiles := _tiles_across_slices(blocks, roots)) is not None:
            roots = connected_components(
                roots.union(_compare_in_tiles(remaining_tiles, arrays, similarity))
            )
        members = sets.join(roots, "doc_id", "left")
        if count_links:
            members = members.join(
                _count_linked_documents(sets, blocks, arrays, similarity),
                "doc_id",
                "left",
            )
        members = members.checkpoint()

    # Propagate each representative's results to its exact duplicates. These groups can be heavily skewed.
    aggregates = {"component_id": F.min(F.coalesce("root", "doc_id"))}
    if count_links:
        is_duplicate = F.col("doc_id") != F.col("representative")
        aggregates["n_links"] = F.sum(
            F.when(is_duplicate, 1).otherwise(F.zeroifnull("n_linked"))
        )
    return with_group_aggregates(members, ["representative"], **aggregates).select(
        "doc_id", "n_shingles", *aggregates
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return group_similar_texts(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        shingle_words=3,
        threshold=0.9,
    )
