"""Tests for hub-based nearest-centroid routing and the k-means implementation built on it."""

import math

import numpy as np
import pyarrow as pa
import pytest

from chunkmill.functions.vectors import pack_vectors, to_matrix, unit_rows
from chunkmill.operators import clustering
from chunkmill.operators.clustering import CENTROIDS_SCHEMA, Router, fit_kmeans
from tests.tables import get_query_plan


def make_synthetic_vectors(n_vectors, dimensions, n_clusters):
    """Generate unit vectors around n_clusters random centres, or uniformly distributed if n_clusters is 0."""
    rng = np.random.default_rng(0)
    centres = (
        2 * rng.normal(size=(n_clusters, dimensions))
        if n_clusters
        else np.zeros((1, dimensions))
    )
    return unit_rows(
        rng.choice(centres, n_vectors) + rng.normal(size=(n_vectors, dimensions)),
        np.float32,
    )


def make_centroids_df(spark, centroids, cell_sizes):
    columns = {
        "cell": np.arange(len(centroids), dtype=np.int32),
        "n_vectors": cell_sizes,
        "centre": list(centroids),
    }
    return spark.createDataFrame(pa.table(columns), CENTROIDS_SCHEMA)


@pytest.mark.parametrize("width, n_subjects", [(3, 0), (64, 0), (64, 20)])
def test_distance_bound_never_prunes_nearest_centroids(
    spark, monkeypatch, width, n_subjects
):
    monkeypatch.setattr(clustering, "TILE_VECTORS", 256)
    points, centroids = np.split(
        make_synthetic_vectors(1_400, width, n_subjects), [500]
    )
    centroids = centroids * np.linspace(0.8, 1, 900, dtype=np.float32)[:, None]
    with Router(make_centroids_df(spark, centroids, np.ones(900, int)), 900) as router:
        routes = router.route(points, n=5)
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert routes.distances == pytest.approx(np.sort(distances)[:, :5], abs=1e-3)
    assert np.take_along_axis(distances, routes.cells, axis=1) == pytest.approx(
        routes.distances, abs=1e-3
    )
    if width == 3:
        assert routes.n_compared < distances.size / 4


def test_ranking_all_cells_merges_once_per_round_not_per_group(spark, monkeypatch):
    monkeypatch.setattr(clustering, "TILE_VECTORS", 256)
    points, centroids = np.split(make_synthetic_vectors(2_068, 16, 0), [20])
    original_merge = clustering._merge_offers
    merge_calls = []
    monkeypatch.setattr(
        clustering,
        "_merge_offers",
        lambda *args: merge_calls.append(1) or original_merge(*args),
    )
    with Router(
        make_centroids_df(spark, centroids, np.ones(2_048, int)), 2_048
    ) as router:
        routes = router.route(points, n=2_050)
    assert router.n_routes == 128 and len(merge_calls) <= 8
    assert (np.sort(routes.cells) == [-1, -1, *range(2_048)]).all()
    distances = np.linalg.norm(
        points[:, None] - centroids[routes.cells[:, :-2]], axis=2
    )
    assert routes.distances[:, :-2] == pytest.approx(np.sort(distances), abs=1e-3)
    assert routes.distances[:, :-2] == pytest.approx(distances, abs=1e-3)


def test_probing_expands_until_min_candidates_is_reached(spark):
    angles = np.linspace(0, 3, 8)
    centroids = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)
    query = spark.createDataFrame(pa.table({"vector": pack_vectors(centroids[:1])}))
    with Router(
        make_centroids_df(spark, centroids, [0, 4, 0, 0, 5, 1, 90, 90]), 8
    ) as router:
        probes = query.select(
            *(
                router.nearest_cells("vector", 2, min_candidates)
                for min_candidates in (0, 4, 10, 999)
            )
        ).first()
    assert list(probes) == [[0, 1], [0, 1], [0, 1, 2, 3, 4, 5], list(range(8))]


@pytest.mark.parametrize(
    "width, n_subjects, most_compared", [(4, 0, 0.35), (48, 30, 0.35), (48, 0, 1.15)]
)
def test_kmeans_iteration_limits_comparisons_and_avoids_shuffle(
    spark, monkeypatch, width, n_subjects, most_compared
):
    monkeypatch.setattr(clustering, "TILE_VECTORS", 128)
    points = make_synthetic_vectors(20_000, width, n_subjects)
    n_cells = math.ceil(math.sqrt(20_000))
    table = pa.table(
        {"id": [f"{n:05}" for n in range(20_000)], "vector": pack_vectors(points)}
    )
    vectors = spark.createDataFrame(table).repartition(40).checkpoint()
    plans = []
    checkpoint = type(vectors).checkpoint
    monkeypatch.setattr(
        type(vectors),
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or checkpoint(df),
    )
    assignments, centroid_table, n_compared = fit_kmeans(vectors, 20_000, n_cells)

    iteration_plans = [plan for plan in plans if "sum_cells" in plan]
    assert len(iteration_plans) >= 2 and not any(
        "Exchange" in plan for plan in iteration_plans
    )
    assert n_compared < most_compared * 20_000 * n_cells

    cells = assignments.toArrow().sort_by("id")["cell"].to_numpy()
    centroid_table = centroid_table.toArrow().sort_by("cell")
    assert centroid_table["cell"].to_pylist() == list(range(n_cells))
    centroids = to_matrix(centroid_table["centre"])
    assert centroids == pytest.approx(
        np.array([points[cells == cell].mean(axis=0) for cell in range(n_cells)]),
        abs=1e-5,
    )
    assert (
        np.mean(
            (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
            == cells
        )
        >= 0.95
    )
