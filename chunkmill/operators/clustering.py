"""k-means that scales to sqrt(n) cells for n vectors, without comparing every vector with every centroid.

Nearby centroids form a group with a mean (its hub) and a radius. A vector is compared with the hubs, and then
only with the centroids of the nearest groups. By the triangle inequality, the distance to a hub minus its radius
is a lower bound for every centroid in the group, so groups can be pruned safely. The bound is weak in high
dimensions, so training also limits the number of groups probed, based on a sample. Vectors are not shuffled
between iterations.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chunkmill.functions.vectors import pack_vectors, to_matrix, unit_rows

log = logging.getLogger(__name__)

CENTROIDS_SCHEMA = "cell int, n_vectors long, centre array<float>"

# Maximum number of vectors processed at once (100 MB at 1,536 dimensions): one side of a tile, one block of
# centroids or one partition of the initialization sample. Larger inputs use more tiles, blocks and partitions.
TILE_VECTORS = 16_384
MATMUL_BLOCK_ROWS = 512

_SAMPLES_PER_CELL = 20
_CONVERGENCE_FRACTION = 0.97
# Target nearest-centroid recall and sample size, used to choose how many groups to probe during training.
_ROUTED_SHARE, _ROUTING_SAMPLE = 0.995, 2_000
# Subtracted from the lower bound; larger than the rounding error of float32 dot products.
_ROUNDING_TOLERANCE = 2e-3


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the maximum number of iterations."""


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances from unit-length points to the centroids."""
    return np.maximum(
        1 + np.einsum("ij,ij->i", centroids, centroids) - 2 * (points @ centroids.T), 0
    )


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index and squared distance, computed in blocks to bound memory use."""
    indices, distances = [], []
    for start in range(0, len(points), MATMUL_BLOCK_ROWS):
        block = _squared_distances(points[start : start + MATMUL_BLOCK_ROWS], centroids)
        indices.append(block.argmin(axis=1))
        distances.append(block.min(axis=1))
    return np.concatenate(indices), np.concatenate(distances)


def group_rows_by_cell(cells: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return zip(unique_cells.tolist(), np.split(order, starts[1:]))


def _kmeans_plus_plus(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """Choose initial centroids from a sample using batched greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each round favours points far from the selected centroids and keeps the best of several trials. The first
    round is larger and samples uniformly, so that a dense region gets several cells rather than one oversize cell.
    """
    rng = np.random.default_rng(0)
    unique_points = np.stack(
        list({hashlib.blake2b(point).digest(): point for point in sample}.values())
    )
    squared_distances, selected = np.full(len(unique_points), 4.0), []

    def sample_candidates(n_centroids: int) -> tuple[np.ndarray, np.ndarray]:
        candidates = rng.choice(
            len(unique_points),
            n_centroids,
            replace=False,
            p=squared_distances / squared_distances.sum(),
        )
        candidate_distances = _find_nearest_centroids(
            unique_points, unique_points[candidates]
        )[1]
        return candidates, np.minimum(
            squared_distances,
            np.where(candidate_distances < 1e-5, 0, candidate_distances),
        )

    while (
        n_remaining := min(n_cells - len(selected), np.count_nonzero(squared_distances))
    ) > 0:
        batch_size = min(n_remaining, math.ceil(n_cells / (24 if selected else 8)))
        candidates, squared_distances = min(
            (sample_candidates(batch_size) for _ in range(4)),
            key=lambda trial: trial[1].sum(),
        )
        selected += list(candidates)

    centroids = unique_points[selected]
    for _ in range(5 if selected else 0):
        for cell, rows in group_rows_by_cell(
            _find_nearest_centroids(sample, centroids)[0]
        ):
            centroids[cell] = sample[rows].mean(axis=0)
    return centroids


def _iter_centroid_blocks(centroids: DataFrame, n_cells: int) -> Iterator[pa.Table]:
    """Yield the centroids ordered by ``cell``, in blocks of at most ``TILE_VECTORS``."""
    for first_cell in range(0, n_cells, TILE_VECTORS):
        if block := centroids.filter(
            F.col("cell").between(first_cell, first_cell + TILE_VECTORS - 1)
        ).toArrow():
            yield block.sort_by("cell")


def _bisect_centroids(centroids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Split the centroids with weighted 2-means and return the mask of one side. Neither side is empty."""
    is_left = np.arange(len(centroids)) < len(centroids) // 2
    for _ in range(10):
        left, right = (
            weights[mask] @ centroids[mask] / weights[mask].sum()
            for mask in (is_left, ~is_left)
        )
        is_nearer_left = centroids @ (left - right) > (left @ left - right @ right) / 2
        if (
            is_nearer_left.all()
            or not is_nearer_left.any()
            or (is_nearer_left == is_left).all()
        ):
            break
        is_left = is_nearer_left
    return is_left


def group_neighbouring_cells(
    centroids: DataFrame, n_cells: int, max_vectors: int
) -> list[int]:
    """Group nearby cells and return each cell's group id. Only a single-cell group can exceed ``max_vectors``."""
    groups = np.arange(n_cells)
    for block in _iter_centroid_blocks(centroids, n_cells):
        cells = block["cell"].to_numpy()
        sizes = block["n_vectors"].to_numpy()
        means = to_matrix(block["centre"])
        pending = [np.arange(len(cells))]
        while pending:
            rows = pending.pop()
            if len(rows) == 1 or sizes[rows].sum() <= max_vectors:
                groups[cells[rows]] = cells[rows[0]]
            else:
                is_left = _bisect_centroids(means[rows], np.float32(sizes[rows] + 1))
                pending += [rows[is_left], rows[~is_left]]
    return groups.tolist()


class Routes(NamedTuple):
    """Each point's nearest ``cells`` and their ``distances``, nearest first, plus the total comparison count."""

    cells: np.ndarray
    distances: np.ndarray
    n_compared: int


def _merge_offers(
    cells: np.ndarray, distances: np.ndarray, candidates: list[tuple[np.ndarray, ...]]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``candidates``, given as (rows, cells, distances) arrays, into each point's top-n nearest cells."""
    n_points, n = cells.shape
    current = np.repeat(np.arange(n_points), n), cells.ravel(), distances.ravel()
    rows, all_cells, all_distances = map(np.concatenate, zip(current, *candidates))
    order = np.lexsort((all_distances, rows))
    top_n = order[
        np.searchsorted(rows[order], np.arange(n_points))[:, None] + np.arange(n)
    ]
    return all_cells[top_n], all_distances[top_n]


class Router:
    """Finds the nearest centroids on executors. Materialize any results before the ``with`` block exits.

    Centroids are collected to the driver and broadcast one block at a time, and a task loads a block only if a
    vector is routed to it. Without a ``sample`` the search is exact; with one, only ``n_routes`` groups are probed.
    """

    def __init__(
        self, centroids: DataFrame, n_cells: int, sample: np.ndarray | None = None
    ):
        self.sizes = np.zeros(n_cells, np.int64)
        self._blocks = []
        self._homes = []
        hubs = []
        radii = []
        cell_to_group = np.zeros(n_cells, int)
        nearest_per_block = []
        for block in _iter_centroid_blocks(centroids, n_cells):
            cells = block["cell"].to_numpy()
            means = to_matrix(block["centre"])
            self.sizes[cells] = block["n_vectors"].to_numpy()
            normalized_means = unit_rows(means, np.float32)
            groups = []
            seeds = _kmeans_plus_plus(normalized_means, math.isqrt(len(cells) - 1) + 1)
            for _, rows in group_rows_by_cell(
                _find_nearest_centroids(normalized_means, seeds)[0]
            ):
                cell_to_group[cells[rows]] = len(hubs)
                self._homes.append((len(self._blocks), len(groups)))
                groups.append((cells[rows], means[rows]))
                hubs.append(means[rows].mean(axis=0))
                radii.append(np.linalg.norm(means[rows] - hubs[-1], axis=1).max())
            self._blocks.append(centroids.sparkSession.sparkContext.broadcast(groups))
            if sample is not None:
                indices, distances = _find_nearest_centroids(sample, means)
                nearest_per_block.append((cells[indices], distances))

        self._hubs = np.stack(hubs)
        self._radii = np.array(radii)
        self.n_routes = len(hubs)
        if sample is not None:
            candidates, distances = map(np.stack, zip(*nearest_per_block))
            rows = np.arange(len(sample))
            hub_distances = _squared_distances(sample, self._hubs)
            target_hub_distances = hub_distances[
                rows, cell_to_group[candidates[distances.argmin(axis=0), rows]]
            ]
            n_probes_needed = (hub_distances <= target_hub_distances[:, None]).sum(
                axis=1
            )
            self.n_routes = int(
                np.quantile(n_probes_needed, _ROUTED_SHARE, method="higher")
            )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for block in self._blocks:
            block.destroy()

    def route(self, points: np.ndarray, n: int = 1) -> Routes:
        """Return the ``n`` nearest cells for each unit-length point, padded with -1 if fewer are found."""
        hub_distances = np.sqrt(_squared_distances(points, self._hubs))
        ranks = hub_distances.argsort(axis=1).argsort(axis=1)
        lower_bounds = np.square(
            np.maximum(hub_distances - self._radii - _ROUNDING_TOLERANCE, 0)
        )
        cells = np.full((len(points), n), -1, np.int32)
        distances = np.full((len(points), n), np.inf, np.float32)
        n_compared, n_probed = hub_distances.size, 0

        # Probe groups in batches of doubling size; each batch tightens the pruning bound for the next.
        while n_probed < self.n_routes:
            batch_end = min(max(2 * n_probed, 1), self.n_routes)
            should_probe = (
                (ranks >= n_probed)
                & (ranks < batch_end)
                & (lower_bounds <= distances[:, -1:])
            )
            groups = np.flatnonzero(should_probe.any(axis=0))
            candidates = []
            n_candidates = 0
            for group in groups:
                (block_idx, group_offset), rows = self._homes[group], np.flatnonzero(
                    should_probe[:, group]
                )
                group_cells, means = self._blocks[block_idx].value[group_offset]
                group_distances = _squared_distances(points[rows], means)
                upper_bounds = distances[rows, -1:]
                if len(group_cells) > n:
                    upper_bounds = np.minimum(
                        upper_bounds,
                        np.partition(group_distances, n - 1, axis=1)[:, n - 1 : n],
                    )
                point_idx, cell_idx = np.nonzero(group_distances <= upper_bounds)
                candidates.append(
                    (
                        rows[point_idx],
                        group_cells[cell_idx],
                        group_distances[point_idx, cell_idx],
                    )
                )
                n_compared = n_compared + group_distances.size
                n_candidates = n_candidates + len(point_idx)
                # Buffer candidates: merging after every group would re-sort all ``n`` cells to add only a few.
                if n_candidates >= cells.size or group == groups[-1]:
                    cells, distances = _merge_offers(cells, distances, candidates)
                    candidates, n_candidates = [], 0
            n_probed = batch_end
        return Routes(cells, np.sqrt(distances), n_compared)

    def nearest_cells(self, vector: str, n: int = 1, min_vectors: int = 0) -> Column:
        """Return the ``n`` nearest cells, nearest first, adding more until their total size reaches ``min_vectors``."""

        @F.arrow_udf("array<int>")
        def nearest_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # This many cells reach ``min_vectors`` even if they are the smallest ones.
            n_worst_case = (
                int(np.searchsorted(np.sort(self.sizes).cumsum(), min_vectors)) + 1
            )
            n_candidates = min(max(n, n_worst_case), len(self.sizes))
            batch_size = max(TILE_VECTORS * MATMUL_BLOCK_ROWS // n_candidates, 1)
            for vectors in batches:
                for start in range(0, len(vectors), batch_size):
                    points = unit_rows(
                        to_matrix(vectors[start : start + batch_size]), np.float32
                    )
                    cells = self.route(points, n_candidates).cells
                    n_preceding_vectors = (
                        self.sizes[cells].cumsum(axis=1) - self.sizes[cells]
                    )
                    is_selected = (cells >= 0) & (
                        (np.arange(n_candidates) < n)
                        | (n_preceding_vectors < min_vectors)
                    )
                    offsets = np.concatenate(
                        [[0], is_selected.sum(axis=1).cumsum()]
                    ).astype(np.int32)
                    yield pa.ListArray.from_arrays(offsets, cells[is_selected])

        return nearest_cells.asNondeterministic()(vector)


def _hash_sample(
    vectors: DataFrame, n_vectors: int, sample_size: int, salt: str = ""
) -> DataFrame:
    id_hash = F.xxhash64("id", F.lit(salt)) if salt else F.xxhash64("id")
    return vectors.filter(F.pmod(id_hash, F.lit(n_vectors)) < sample_size)


def _init_centroids(vectors: DataFrame, n_vectors: int, n_cells: int) -> DataFrame:
    """Initialize the centroids on executors, sampling a fixed number of vectors per cell regardless of input size.

    A sample larger than one tile is partitioned into regions, whose centroids are initialized recursively. Each
    region then initializes a range of cells, with oversize regions split into several partitions. Hash-based
    sampling makes the result deterministic.
    """
    sample_size = min(_SAMPLES_PER_CELL * n_cells, n_vectors)
    sample = _hash_sample(vectors, n_vectors, sample_size).withColumn(
        "region", F.lit(0)
    )
    if (n_regions := math.ceil(sample_size / TILE_VECTORS)) > 1:
        with Router(
            _init_centroids(vectors, n_vectors, n_regions), n_regions
        ) as router:
            sample = sample.withColumn(
                "region", router.nearest_cells("vector")[0]
            ).checkpoint()

    # Safe to collect: there is one row per region, and only one region per tile of the sample.
    regions, sizes = np.array(sorted(sample.groupBy("region").count().collect())).T
    bounds = n_cells * np.cumsum([0, *sizes]) // sizes.sum()
    allocations = {
        "region": regions,
        "first": bounds[:-1],
        "n_cells": np.diff(bounds),
        "n_parts": -(-sizes // TILE_VECTORS),
    }

    def init_partition_centroids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids, points = [], []
        for batch in batches:
            ids += batch["id"].to_pylist()
            points.extend(unit_rows(to_matrix(batch["vector"]), np.float32))
        points = np.stack(
            [points[row] for row in pc.sort_indices(pa.array(ids)).to_pylist()]
        )
        first_cell, n_region_cells, n_parts, part = (
            batch[name][0].as_py() for name in ("first", "n_cells", "n_parts", "part")
        )
        cells = np.arange(
            first_cell + part, first_cell + n_region_cells, n_parts, dtype=np.int32
        )
        centroids = pa.array(
            list(_kmeans_plus_plus(points, len(cells))), pa.list_(pa.float32())
        )
        sizes = np.zeros(len(centroids), np.int64)
        yield pa.record_batch(
            {"cell": cells[: len(centroids)], "n_vectors": sizes, "centre": centroids}
        )

    return (
        sample.join(
            F.broadcast(vectors.sparkSession.createDataFrame(pa.table(allocations))),
            "region",
        )
        .withColumn("part", F.pmod(F.hash("id"), "n_parts"))
        .groupBy("region", "part")
        .applyInArrow(init_partition_centroids, CENTROIDS_SCHEMA)
        .checkpoint()
    )


def _compute_centroid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n_vectors = 0.0, 0
    for batch in batches:
        cell = batch["cell"][:1]
        total += to_matrix(batch["total"]).sum(axis=0, dtype=np.float64)
        n_vectors += pc.sum(batch["n_vectors"]).as_py()
    yield pa.record_batch(
        {
            "cell": cell,
            "n_vectors": [n_vectors],
            "centre": [np.float32(total / n_vectors)],
        }
    )


class ClusteringResult(NamedTuple):
    """One iteration's ``cell`` assignment per ``id``, centroids (``CENTROIDS_SCHEMA``) and comparison count."""

    members: DataFrame
    centres: DataFrame
    n_compared: int


def _run_kmeans_iteration(vectors: DataFrame, router: Router) -> ClusteringResult:
    """Assign vectors to cells and recompute the centroids, shuffling only one partial sum per task and cell."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        ids = defaultdict(list)
        n_compared = 0
        for batch in batches:
            points = unit_rows(to_matrix(batch["vector"]), np.float32)
            routes = router.route(points)
            batch_ids = batch["id"].to_numpy(zero_copy_only=False)
            n_compared += routes.n_compared
            for cell, rows in group_rows_by_cell(routes.cells.ravel()):
                totals[cell] += points[rows].sum(axis=0, dtype=np.float64)
                ids[cell] += batch_ids[rows].tolist()
        if totals:
            columns = [
                pa.array(list(totals), pa.int32()),
                pack_vectors(np.stack(list(totals.values()))),
                list(ids.values()),
            ]
            yield pa.record_batch(
                [*columns, [n_compared] + [0] * (len(ids) - 1)],
                ["cell", "total", "ids", "work"],
            )

    with router:
        sums = vectors.mapInArrow(
            compute_partial_sums, "cell int, total binary, ids array<string>, work long"
        )
        observation = Observation()
        sums = sums.observe(observation, F.sum("work").alias("n_compared")).checkpoint()
    partial_aggregates = sums.select(
        "cell", "total", F.array_size("ids").alias("n_vectors")
    )
    centroids = (
        partial_aggregates.groupBy("cell")
        .applyInArrow(_compute_centroid, CENTROIDS_SCHEMA)
        .checkpoint()
    )
    return ClusteringResult(
        sums.select("cell", F.explode("ids").alias("id")),
        centroids,
        observation.get["n_compared"],
    )


def fit_kmeans(
    vectors: DataFrame, n_vectors: int, n_cells: int, max_passes: int = 100
) -> ClusteringResult:
    """Run k-means until few vectors are reassigned to another cell.

    ``vectors`` holds materialized rows of ``id`` and packed ``vector``. Vectors are L2-normalized for clustering.
    """
    initial_centroids = _init_centroids(vectors, n_vectors, n_cells)
    sample_table = (
        _hash_sample(vectors, n_vectors, _ROUTING_SAMPLE, "routing")
        .toArrow()
        .sort_by("id")
    )
    sample = unit_rows(to_matrix(sample_table["vector"]), np.float32)

    # If tasks would emit nearly one partial sum per vector, repartition once by cell to co-locate nearby vectors.
    if 4 * (n_partitions := vectors.rdd.getNumPartitions()) * n_cells > max(
        n_vectors, TILE_VECTORS
    ):
        with Router(initial_centroids, n_cells, sample) as router:
            assigned = vectors.withColumn("cell", router.nearest_cells("vector")[0])
            vectors = (
                assigned.repartitionByRange(n_partitions, "cell", "id")
                .drop("cell")
                .checkpoint()
            )

    result = _run_kmeans_iteration(vectors, Router(initial_centroids, n_cells, sample))
    for _ in range(max_passes):
        next_result = _run_kmeans_iteration(
            vectors, Router(result.centres, n_cells, sample)
        )
        n_unchanged = result.members.join(
            next_result.members, ["id", "cell"], "left_semi"
        ).count()
        log.info(
            "%d of %d vectors kept their cell, after %d comparisons",
            n_unchanged,
            n_vectors,
            next_result.n_compared,
        )
        if n_unchanged >= _CONVERGENCE_FRACTION * n_vectors:
            return result
        result = next_result
    raise ConvergenceError(
        f"the {n_cells} cells have not settled after {max_passes} passes"
    )
