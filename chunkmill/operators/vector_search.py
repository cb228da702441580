"""Exact and approximate nearest-neighbour search over chunks by cosine similarity.

Spark pairs blocks of queries with blocks of chunks; each task scores its block with a matrix multiplication and
emits only the top-k chunks per query. Approximate search uses an inverted file (IVF) index over k-means cells
(Jégou, Douze and Schmid, 2011) without quantisation, so its scores are exact cosine similarities.

Every job searches ``index_chunks``, or the index that an ingest wrote to ``index_dir``.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from chunkmill.cluster import (
    MeasuredDataFrame,
    broadcast_if_small,
    join_skewed,
    checkpoint_and_measure,
    new_folder,
    small_arrow_batches,
    repartition_if_small,
)
from chunkmill.functions.vectors import (
    is_valid_vector,
    pack_vectors,
    to_matrix,
    unit_rows,
)
from chunkmill.operators.clustering import (
    CENTROIDS_SCHEMA,
    MATMUL_BLOCK_ROWS,
    TILE_VECTORS,
    Router,
    fit_kmeans,
    group_neighbouring_cells,
    group_rows_by_cell,
)
from chunkmill.operators.embedding import EmbeddingConfig, HashingEmbedder
from chunkmill.operators.keyword_search import (
    FILTERS,
    require_filterable,
    select_top_hits,
)
from chunkmill.schema import SEARCH_QUERIES_SCHEMA, get_embedding_dimensions
from chunkmill.sources.keyed_table import KeyedTable
from chunkmill.sources.search_table import (
    DerivedRows,
    SearchTable,
    read_search_index,
    open_index,
)

log = logging.getLogger(__name__)

CELL_VECTORS_SCHEMA = "id string, cell int, distance double, vector binary"

# Maximum number of chunks a task unpacks for scoring at once (12 MB at 1,536 dimensions).
_CHUNKS_PER_MATMUL = 1_024
# Queries are streamed while chunks are buffered, so a task takes this many times as many queries as chunks.
_QUERY_TILES_PER_TASK = 4
_CALIBRATION_NEIGHBOURS = 10
# Recalibrate the probe count once this fraction of the vectors is new. Retrain the centroids once additions exceed
# this multiple of the training set size, at which point a growing table needs twice as many cells.
_RECALIBRATED_SHARE, _RETRAINED_SHARE = 0.1, 3


@F.arrow_udf(BinaryType())
def packed(vectors: pa.Array) -> pa.Array:
    return pack_vectors(to_matrix(vectors))


def _find_top_k_matches(
    queries: pa.Table,
    chunks: pa.Table | Iterable[pa.RecordBatch],
    k: int,
    filters: Mapping[str, str],
) -> pa.Table:
    """Return the top ``k`` chunks for each query, ranked by rounded cosine similarity and then by id.

    Chunks are scored one slice at a time, and only a small multiple of ``k`` matches per query is kept between slices.
    """
    candidates = [
        pa.schema(
            {"query_no": pa.int64(), "id": pa.string(), "score": pa.float64()}
        ).empty_table()
    ]
    n_pending = 0
    for query_indices, block in _pair_queries_with_chunks(
        queries, chunks.to_batches() if isinstance(chunks, pa.Table) else chunks
    ):
        block_queries = (
            queries
            if len(query_indices) == queries.num_rows
            else queries.take(query_indices)
        )
        for start in range(0, block.num_rows, _CHUNKS_PER_MATMUL):
            matches = _search_slice(
                block_queries,
                pa.table(block.slice(start, _CHUNKS_PER_MATMUL)),
                k,
                filters,
            )
            query_numbers = pa.array(query_indices[matches["query_no"].to_numpy()])
            candidates.append(
                matches.set_column(0, "query_no", query_numbers).cast(
                    candidates[0].schema
                )
            )
            n_pending += matches.num_rows
            if n_pending > 2 * k * queries.num_rows:
                candidates = [_keep_top_k(candidates, k)]
                n_pending = 0
    top_k = _keep_top_k(candidates, k)
    return top_k.set_column(0, "query_id", queries["query_id"].take(top_k["query_no"]))


def _pair_queries_with_chunks(
    queries: pa.Table, chunks: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield query row indices with the chunks to search: all chunks, or only those in a probed ``cell``."""
    if "probes" not in queries.column_names:
        yield from ((np.arange(queries.num_rows), batch) for batch in chunks)
        return
    probes = queries["probes"].combine_chunks()
    query_indices = probes.value_parent_indices().to_numpy()
    queries_by_cell = {
        cell: np.unique(query_indices[rows])
        for cell, rows in group_rows_by_cell(probes.flatten().to_numpy())
    }
    for batch in chunks:
        for cell, rows in group_rows_by_cell(batch["cell"].to_numpy()):
            if cell in queries_by_cell:
                yield queries_by_cell[cell], batch.take(rows)


def _keep_top_k(matches: list[pa.Table], k: int) -> pa.Table:
    sort_keys = [
        ("query_no", "ascending"),
        ("score", "descending"),
        ("id", "ascending"),
    ]
    ranked = pa.concat_tables(matches).sort_by(sort_keys)
    query_numbers = ranked["query_no"].to_numpy()
    return ranked.filter(
        np.arange(len(query_numbers)) - np.searchsorted(query_numbers, query_numbers)
        < k
    )


def _search_slice(
    queries: pa.Table, chunks: pa.Table, k: int, filters: Mapping[str, str]
) -> pa.Table:
    """Return each query's top ``k`` matches in a slice of chunks. ``query_no`` is the query's row index."""
    chunks = chunks.sort_by("id")
    chunk_vectors = unit_rows(to_matrix(chunks["vector"]))
    n_chunks, results = chunks.num_rows, []
    for start in range(0, queries.num_rows, MATMUL_BLOCK_ROWS):
        block = queries.slice(start, MATMUL_BLOCK_ROWS)
        scaled_scores = np.rint(
            unit_rows(to_matrix(block["vector"])) @ chunk_vectors.T * 1e6
        )
        for column, field in filters.items():
            values = pc.unique(block[column]).drop_null()
            query_codes = (
                pc.index_in(block[column], values).fill_null(-1).to_numpy()[:, None]
            )
            chunk_codes = pc.index_in(chunks[field], values).fill_null(-1).to_numpy()
            scaled_scores[(query_codes >= 0) & (query_codes != chunk_codes)] = -np.inf

        # Combine score and id order into one sort key so that ties at rank k are broken by id.
        sort_key = np.arange(n_chunks) - scaled_scores * n_chunks
        top_indices = np.argpartition(sort_key, min(k, n_chunks) - 1, axis=1)[:, :k]
        rows = np.repeat(np.arange(block.num_rows), top_indices.shape[1])
        columns = top_indices.ravel()
        scores = scaled_scores[rows, columns] / 1e6
        matches = {
            "query_no": start + rows,
            "id": chunks["id"].take(columns),
            "score": scores,
        }
        results.append(pa.table(matches).filter(np.isfinite(scores)))
    return pa.concat_tables(results)


def _broadcast_search(
    chunks: DataFrame,
    queries: pa.Table,
    k: int,
    filters: Mapping[str, str],
    id_type: str = "long",
) -> DataFrame:
    """Broadcast a query set known to be small and search each partition without shuffling the chunks."""
    broadcast_queries = chunks.sparkSession.sparkContext.broadcast(
        queries.combine_chunks()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if broadcast_queries.value.num_rows:
            yield from _find_top_k_matches(
                broadcast_queries.value, batches, k, filters
            ).to_batches()

    with small_arrow_batches(chunks.sparkSession):
        return select_top_hits(
            chunks.mapInArrow(
                search_partition, f"query_id {id_type}, id string, score double"
            ),
            k,
        ).checkpoint()


def find_nearest_chunks(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    filters: Mapping[str, str] | None = None,
    dimensions: int | None = None,
) -> DataFrame:
    """Return the exact ``k`` nearest chunks for each query by ``embedding``, skipping invalid vectors.

    Vectors must have ``dimensions`` values, which defaults to the dimensions in the index schema.
    """
    filters = filters or {}
    require_filterable(index, filters)
    is_valid = is_valid_vector(
        F.col("embedding"), dimensions or get_embedding_dimensions(index.schema)
    )
    vector = F.col("embedding").alias("vector")
    chunks = index.filter(is_valid).select("id", vector, *filters.values())
    return _find_exact_neighbours(
        chunks,
        queries.filter(is_valid).select("query_id", vector, *filters),
        k,
        filters,
    )


def _find_exact_neighbours(
    chunks: DataFrame, queries: DataFrame, k: int, filters: Mapping[str, str]
) -> DataFrame:
    """Run a brute-force search, broadcasting the queries if they fit and otherwise shuffling both sides into tiles."""
    queries, _, fits_broadcast = checkpoint_and_measure(queries)
    if fits_broadcast:
        return _broadcast_search(
            chunks, queries.toArrow(), k, filters, dict(queries.dtypes)["query_id"]
        )
    return find_nearest_in_cells(
        chunks.withColumn("cell", F.lit(0)),
        queries.withColumn("probes", F.lit([0])),
        k,
        filters,
    )


def find_nearest_in_cells(
    chunks: DataFrame,
    queries: DataFrame,
    k: int,
    filters: Mapping[str, str] | None = None,
    tile_vectors: int = TILE_VECTORS,
    groups: Sequence[int] | None = None,
) -> DataFrame:
    """Return the ``k`` nearest chunks for each query, among those whose ``cell`` is in its ``probes``.

    A query is replicated once per cell group it probes. ``groups`` maps each cell to its group; by default each cell
    is its own group. Large groups are split on both sides, and every query part is paired with every chunk part, so
    no match is missed and no task holds more than one tile. Both inputs are scanned twice, first to count rows.
    """
    spark = chunks.sparkSession
    filters = filters or {}

    def get_group(cell: Column) -> Column:
        # Catalyst folds the JSON literal into a constant array.
        return (
            F.get(F.from_json(F.lit(json.dumps(groups)), "array<int>"), cell)
            if groups
            else cell
        )

    chunks = chunks.select(
        "id",
        "cell",
        "vector",
        *filters.values(),
        get_group(F.col("cell")).alias("group"),
    )
    queries = (
        queries.select("query_id", "probes", "vector", *filters)
        .withColumn(
            "group", F.explode(F.array_distinct(F.transform("probes", get_group)))
        )
        .withColumn(
            "probes", F.filter("probes", lambda cell: get_group(cell) == F.col("group"))
        )
        .withColumn("cell", F.get("probes", 0))
    )
    is_query = F.col("is_query")
    n_tiles = F.col("n_chunk_parts") * F.col("n_query_parts")
    tile_layout = broadcast_if_small(
        chunks.select("group", F.lit(False).alias("is_query"))
        .union(queries.select("group", F.lit(True)))
        .groupBy("group")
        .agg(
            F.ceil(F.count_if(~is_query) / tile_vectors).alias("n_chunk_parts"),
            F.ceil(F.count_if(is_query) / (_QUERY_TILES_PER_TASK * tile_vectors)).alias(
                "n_query_parts"
            ),
        )
        .filter(n_tiles > 0)
        # The unpartitioned window is small: one row per group, and roughly one group per tile of chunks.
        .withColumn(
            "first_tile", F.sum(n_tiles).over(Window.orderBy("group")) - n_tiles
        )
    )

    def assign_tiles(df: DataFrame, key: str, side: str, other_side: str) -> DataFrame:
        tile = (
            F.col("first_tile")
            + F.col("query_part") * F.col("n_chunk_parts")
            + F.col("chunk_part")
        )
        return (
            df.join(tile_layout, "group")
            .withColumn(f"{side}_part", F.pmod(F.hash(key), f"n_{side}_parts"))
            .withColumn(
                f"{other_side}_part",
                F.explode(F.sequence(F.lit(0), F.col(f"n_{other_side}_parts") - 1)),
            )
            .select(
                *df.columns,
                tile.cast("int").alias("tile"),
                (2 * tile + int(side == "query")).alias("turn"),
            )
        )

    # Use one partition per tile so that the sort does not spill.
    tiles = (
        assign_tiles(chunks, "id", "chunk", "query")
        .unionByName(
            assign_tiles(queries, "query_id", "query", "chunk"),
            allowMissingColumns=True,
        )
        .repartitionById(tile_layout.agg(F.sum(n_tiles)).first()[0] or 1, "tile")
        .sortWithinPartitions("turn", "cell")
    )
    schema = f"query_id {dict(queries.dtypes)['query_id']}, id string, score double"
    with small_arrow_batches(spark):
        return select_top_hits(
            tiles.mapInArrow(partial(_search_tiles, k, filters), schema), k
        ).checkpoint()


def _search_tiles(
    k: int, filters: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each tile's chunks (even ``turn``), then stream its queries (next ``turn``) against them in blocks."""
    slices = (
        (turn, batch.slice(rows[0], len(rows)))
        for batch in batches
        for turn, rows in group_rows_by_cell(batch["turn"].to_numpy())
    )
    chunk_batches, chunk_turn = [], None
    for turn, turn_slices in groupby(slices, key=lambda item: item[0]):
        turn_batches = (batch for _, batch in turn_slices)
        if turn % 2 == 0:
            chunk_batches, chunk_turn = [], turn
            chunk_batches += turn_batches
        elif turn - 1 == chunk_turn:
            for queries in _coalesce_batches(turn_batches, 2 * MATMUL_BLOCK_ROWS):
                yield from _find_top_k_matches(
                    queries, chunk_batches, k, filters
                ).to_batches()


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``n_rows`` rows. The last table may be smaller."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= n_rows:
            yield pa.Table.from_batches(pending).combine_chunks()
            pending = []
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


@F.arrow_udf(DoubleType())
def _distance_to_centroid(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
    return pa.array(
        np.linalg.norm(unit_rows(to_matrix(vectors)) - to_matrix(centroids), axis=1)
    )


def _with_centroid_distances(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    joined = join_skewed(vectors, centroids, ["cell"])
    return joined.select(
        "id",
        "cell",
        _distance_to_centroid("vector", "centre").alias("distance"),
        "vector",
    )


def _prepare_valid_vectors(chunks: DataFrame) -> MeasuredDataFrame:
    valid_chunks = chunks.filter(
        is_valid_vector(F.col("embedding"), get_embedding_dimensions(chunks.schema))
    )
    return checkpoint_and_measure(
        repartition_if_small(valid_chunks, "id").select(
            "id", packed("embedding").alias("vector")
        )
    )


class IvfTable(SearchTable):
    """IVF index for approximate search, stored as ``vectors`` (partitioned by cell) and ``centres`` (the centroids).

    The ``n`` valid vectors of an index are clustered into ``ceil(sqrt(n))`` cells by k-means. Nothing is written if
    it does not converge within ``max_passes``. Vectors added later are assigned to the nearest centroid. A search
    probes enough cells to reach the target ``recall``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        recall: float = 0.97,
        max_passes: int = 100,
    ):
        super().__init__(
            spark,
            f"{folder}/vectors",
            CELL_VECTORS_SCHEMA,
            key="cell",
            fields=["embedding"],
            recall=recall,
        )
        self._centres = KeyedTable(
            spark, f"{folder}/centres", CENTROIDS_SCHEMA, key="cell", sorted_by=["cell"]
        )
        self.recall, self.max_passes = recall, max_passes

    def centres(self) -> DataFrame:
        return self._centres.read(self.notes()["centres_version"])

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the approximate ``k`` nearest chunks for each valid ``embedding``, reading only the probed cells."""
        valid_queries = queries.filter(
            is_valid_vector(F.col("embedding"), self.notes()["width"])
        )
        # Probe extra cells because real queries are further from the chunks than chunks are from each other.
        # A k larger than the one used for calibration also spreads the neighbours over more cells.
        probe_multiplier = 2 * math.ceil(k / _CALIBRATION_NEIGHBOURS)
        routed_queries = self.with_probes(
            valid_queries.select("query_id", packed("embedding").alias("vector")),
            k,
            probe_multiplier,
        )
        chunks = self.read(
            routed_queries.select(F.explode("probes").alias("cell"))
        ).drop("distance")
        routed_queries, _, fits_broadcast = checkpoint_and_measure(routed_queries)
        if fits_broadcast:
            return _broadcast_search(
                chunks,
                routed_queries.toArrow(),
                k,
                {},
                dict(routed_queries.dtypes)["query_id"],
            )
        return find_nearest_in_cells(chunks, routed_queries, k, groups=self.groups())

    def with_probes(
        self, queries: DataFrame, k: int, probe_multiplier: int = 1
    ) -> DataFrame:
        """Add the cells to probe for each ``vector``, including extra cells if needed to cover ``k`` vectors."""
        metadata = self.notes()
        if not metadata["n_chunks"]:
            return queries.withColumn("probes", F.lit([0]))
        with small_arrow_batches(queries.sparkSession), Router(
            self.centres(), metadata["n_cells"]
        ) as router:
            probes = router.nearest_cells(
                "vector", probe_multiplier * metadata["n_probes"], min_vectors=k
            )
            return queries.withColumn("probes", probes).checkpoint()

    def groups(self) -> list[int]:
        """Return each cell's group, packing neighbouring cells up to the tile size while leaving a group per core.

        A query probes nearby cells, so it is replicated to far fewer groups than it has probes.
        """
        metadata = self.notes()
        max_vectors = min(
            TILE_VECTORS,
            metadata["n_chunks"] // self.spark.sparkContext.defaultParallelism,
        )
        return group_neighbouring_cells(
            self.centres(), metadata["n_cells"], max_vectors
        )

    def _derive(self, chunks: DataFrame) -> DerivedRows:
        vectors, n_vectors, _ = _prepare_valid_vectors(chunks)
        n_cells = math.isqrt(n_vectors - 1) + 1 if n_vectors else 0
        n_probes = 1
        if n_vectors:
            assignments, centroids, _ = fit_kmeans(
                vectors, n_vectors, n_cells, self.max_passes
            )
            vectors = vectors.join(broadcast_if_small(assignments), "id").checkpoint()
            n_probes = self._probes_needed(vectors, n_vectors, centroids, n_cells)
            rows = _with_centroid_distances(vectors, centroids)
        else:
            rows, centroids = (
                self.spark.createDataFrame([], schema)
                for schema in (CELL_VECTORS_SCHEMA, CENTROIDS_SCHEMA)
            )
        self._centres.replace(centroids)
        metadata = {
            "n_chunks": n_vectors,
            "n_cells": n_cells,
            "n_probes": n_probes,
            "width": get_embedding_dimensions(chunks.schema),
        }
        counts = {"n_trained_on": n_vectors, "n_untrained": 0, "n_uncalibrated": 0}
        return rows, lambda: metadata | counts | {
            "centres_version": self._centres.version()
        }

    def _derive_change(
        self, removed: DataFrame, added: DataFrame
    ) -> DerivedRows | None:
        metadata, (vectors, n_added, _) = self.notes(), _prepare_valid_vectors(added)
        counts = {
            name: metadata[name] + n_added for name in ("n_untrained", "n_uncalibrated")
        }
        if (
            not metadata["n_cells"]
            or counts["n_untrained"] > _RETRAINED_SHARE * metadata["n_trained_on"]
        ):
            return None
        with Router(self.centres(), metadata["n_cells"]) as router:
            vectors = vectors.withColumn(
                "cell", router.nearest_cells("vector")[0]
            ).checkpoint()

        retained_vectors = self.read().join(
            broadcast_if_small(removed.select("id")), "id", "left_anti"
        )
        merged_vectors = retained_vectors.drop("distance").unionByName(vectors)
        cell_sizes = merged_vectors.groupBy("cell").agg(F.count("*").alias("n_vectors"))
        self._centres.replace(
            self.centres()
            .drop("n_vectors")
            .join(cell_sizes, "cell", "left")
            .fillna({"n_vectors": 0})
        )
        centroids = self._centres.read()
        counts["n_chunks"] = n_vectors = centroids.agg(F.sum("n_vectors")).first()[0]
        if n_vectors and counts["n_uncalibrated"] > _RECALIBRATED_SHARE * n_vectors:
            n_probes = self._probes_needed(
                merged_vectors, n_vectors, centroids, metadata["n_cells"]
            )
            counts |= {"n_probes": n_probes, "n_uncalibrated": 0}
        return _with_centroid_distances(vectors, centroids), lambda: counts | {
            "centres_version": self._centres.version()
        }

    def _probes_needed(
        self, vectors: DataFrame, n_vectors: int, centroids: DataFrame, n_cells: int
    ) -> int:
        """Estimate how many of the nearest cells must be probed to reach the target ``recall``.

        This is data-dependent, so it is measured by an exact search for a sample of the vectors. The sample is sized
        for a standard error of ``0.4 * (1 - recall)``. Each vector's top match is itself and is excluded.
        """
        if self.recall >= 1:
            return n_cells
        n_queries = math.ceil(self.recall / (1 - self.recall) / 0.4**2)
        is_query = (
            F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(n_vectors)) < n_queries
        )
        with Router(centroids, n_cells) as router:
            queries = vectors.filter(is_query).select(
                F.col("id").alias("query_id"), "vector"
            )
            queries = queries.withColumn(
                "cells", router.nearest_cells("vector", n_cells)
            ).checkpoint()
        # Only a neighbour's cell is needed, so use it as the id.
        cell_vectors = vectors.select(
            F.col("cell").cast("string").alias("id"), "vector"
        )
        neighbours = _find_exact_neighbours(
            cell_vectors, queries.drop("cells"), _CALIBRATION_NEIGHBOURS + 1, {}
        )
        neighbour_cells = neighbours.filter(F.col("rank") > 1).join(
            queries.drop("vector"), "query_id"
        )
        cell_rank = F.array_position("cells", F.col("id").cast("int"))
        n_probes = (
            neighbour_cells.agg(F.ceil(F.percentile(cell_rank, self.recall))).first()[0]
            or 1
        )
        log.info(
            "a recall of %.2f takes %d of %d cells", self.recall, n_probes, n_cells
        )
        return n_probes


def vector_search(
    spark: SparkSession, data_dir: str, k: int = 10, index_dir: str | None = None
) -> DataFrame:
    """Find the exact nearest chunks for each query vector, ignoring the query's filters.

    Queries and chunks are skipped if their vector is null, non-finite, zero or has the wrong dimensions.
    """
    index = read_search_index(spark, data_dir, index_dir)
    queries = spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(
        f"{data_dir}/search_queries.parquet"
    )
    return find_nearest_chunks(index, queries, k)


def filtered_vector_search(
    spark: SparkSession, data_dir: str, k: int = 10, index_dir: str | None = None
) -> DataFrame:
    """Find the exact nearest chunks among those that match each query's filters."""
    index = read_search_index(spark, data_dir, index_dir)
    queries = spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(
        f"{data_dir}/search_queries.parquet"
    )
    return find_nearest_chunks(index, queries, k, FILTERS)


def text_vector_search(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    embedding: EmbeddingConfig = EmbeddingConfig(HashingEmbedder(scaled=False)),
    index_dir: str | None = None,
) -> DataFrame:
    """Embed the query text and the chunks with the same embedder, then run a vector search.

    Stored vectors are ignored because embeddings from different models are not comparable.
    """
    index = read_search_index(spark, data_dir, index_dir).select("id", "content")
    queries = spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(
        f"{data_dir}/search_queries.parquet"
    )

    chunks = embedding.add_to(repartition_if_small(index, "id"))
    embedded_queries = embedding.add_to(
        queries.select("query_id", "query_text"), "query_text"
    )
    return find_nearest_chunks(
        chunks, embedded_queries, k, dimensions=embedding.embedder.dimensions
    )


def train_vector_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Build the IVF table and return each chunk's cell and distance to the centroid.

    The distance is measured from the L2-normalised vector to the mean of its cell.
    """
    output_dir = output_dir or new_folder(spark, "vector-cells")
    ivf_table = IvfTable(spark, output_dir)
    ivf_table.follow(open_index(spark, data_dir, index_dir))
    return ivf_table.read().drop("vector")


def vector_search_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    index_dir: str | None = None,
) -> DataFrame:
    """Find the approximate nearest chunks for each query using the IVF table in ``output_dir``.

    The table is built if it does not exist, and otherwise synced with the index.
    """
    ivf_table = IvfTable(spark, output_dir or new_folder(spark, "vector-cells"))
    ivf_table.follow(open_index(spark, data_dir, index_dir))
    return ivf_table.search(
        spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(
            f"{data_dir}/search_queries.parquet"
        ),
        k,
    )


def related_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    recall: float = 0.97,
    index_dir: str | None = None,
) -> DataFrame:
    """Precompute 'more like this' results by running an approximate search for every indexed chunk.

    Writes ``k`` neighbours for each chunk with a valid vector to the ``related`` table, excluding self-matches.
    """
    output_dir = output_dir or new_folder(spark, "related-chunks")
    ivf_table = IvfTable(spark, output_dir, recall)
    ivf_table.follow(open_index(spark, data_dir, index_dir))

    # Duplicate vectors have the same neighbours, so only the first is used as a query. Ties are broken by lowest id,
    # so only the first k + 1 duplicates can ever match. Unique vectors bypass the window to avoid a shuffle.
    hashed_vectors = ivf_table.read().withColumn("query_id", F.sha2("vector", 256))
    duplicate_hashes = checkpoint_and_measure(
        hashed_vectors.groupBy("query_id")
        .count()
        .filter(F.col("count") > 1)
        .select("query_id")
    )
    pruned_vectors = (
        join_skewed(hashed_vectors, duplicate_hashes, ["query_id"], "left_semi")
        .withColumn(
            "copy_no", F.row_number().over(Window.partitionBy("query_id").orderBy("id"))
        )
        .filter(F.col("copy_no") <= k + 1)
        .unionByName(
            join_skewed(
                hashed_vectors, duplicate_hashes, ["query_id"], "left_anti"
            ).withColumn("copy_no", F.lit(1))
        )
        .checkpoint()
    )
    queries = ivf_table.with_probes(
        pruned_vectors.filter(F.col("copy_no") == 1).select("query_id", "vector"), k + 1
    )
    chunks = pruned_vectors.select("id", "vector", "cell")
    neighbours = find_nearest_in_cells(
        chunks, queries, k + 1, groups=ivf_table.groups()
    ).drop("rank")

    candidates = (
        join_skewed(
            hashed_vectors.select("query_id", F.col("id").alias("own_id")),
            neighbours,
            ["query_id"],
        )
        .filter(F.col("id") != F.col("own_id"))
        .select(F.col("own_id").alias("query_id"), "id", "score")
    )
    related = select_top_hits(candidates, k).toDF("id", "rank", "related_id", "score")
    related.write.parquet(f"{output_dir}/related", mode="overwrite")
    return spark.read.schema(related.schema).parquet(f"{output_dir}/related")
