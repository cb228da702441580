"""Tests for filtered, keyword and vector retrieval, both exact and approximate."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chunkmill.functions.vectors import pack_vectors
from chunkmill.operators import clustering, keyword_search, ranking, vector_search
from chunkmill.schema import INDEX
from chunkmill.sources.search_table import open_index
from tests import plain
from tests.tables import add_rows, assert_rows_equal, get_query_plan, collect_rows


def read_index_and_queries(spark, data_dir):
    index_df = spark.read.schema(INDEX).parquet(f"{data_dir}/index_chunks.parquet")
    return index_df, spark.read.parquet(f"{data_dir}/search_queries.parquet")


@pytest.mark.parametrize(
    "job",
    [
        keyword_search.fetch_by_key,
        keyword_search.filter_index,
        keyword_search.fulltext_search,
        keyword_search.filtered_fulltext_search,
        keyword_search.search_with_context,
        vector_search.vector_search,
        vector_search.filtered_vector_search,
        vector_search.text_vector_search,
    ],
)
def test_handles_edge_case_rows(check_on_odd_rows, job):
    check_on_odd_rows(job)


@pytest.mark.parametrize(
    "job",
    [
        keyword_search.filtered_fulltext_search,
        keyword_search.search_with_context,
        vector_search.filtered_vector_search,
    ],
)
def test_search_without_broadcast_joins(check_on_odd_rows, no_broadcasts, job):
    check_on_odd_rows(job)


def test_search_uses_stored_postings_and_totals(
    spark, check_on_odd_rows, odd, output_dir
):
    check_on_odd_rows(keyword_search.build_postings, output_dir=output_dir)
    for job in (
        keyword_search.fulltext_search,
        keyword_search.filtered_fulltext_search,
        keyword_search.search_with_context,
        ranking.hybrid_search,
        ranking.semantic_rerank,
    ):
        check_on_odd_rows(job, postings_dir=output_dir)
    postings = keyword_search.PostingsTable(spark, output_dir)
    assert postings.totals() == (
        len(odd.index),
        sum(row["tf"] for row in odd.build_postings()),
    )
    assert postings.rows.version() == 1


@pytest.mark.parametrize("field", ["actionnaires", "content", "unknown"])
def test_rejects_non_filterable_fields(spark, odd_dir, field):
    with pytest.raises(ValueError, match=f"cannot be filtered on .'{field}'."):
        keyword_search.filter_index(spark, odd_dir, {"filter_title": field})


@pytest.mark.parametrize("k", [1, 10])
def test_common_term_pruning_preserves_top_k(spark, tmp_path, k):
    rng = np.random.default_rng(k)

    def generate_text(max_words):
        return " ".join(
            f"w{n}" for n in rng.zipf(1.3, rng.integers(1, max_words)) % 200
        )

    data_dir = add_rows(
        tmp_path,
        index_chunks=[
            {"id": f"doc_{n}_0", "content": generate_text(40)} for n in range(1500)
        ],
        search_queries=[
            {"query_id": n, "query_text": generate_text(9)} for n in range(300)
        ],
    )
    expected = plain.rank_top_k(plain.ExpectedResults(data_dir).keyword_scores, k)
    assert_rows_equal(keyword_search.fulltext_search(spark, data_dir, k), expected)


def test_search_recovers_from_lost_shuffle_output(spark, odd_dir, odd):
    passages_df = keyword_search.search_with_context(spark, odd_dir)
    passages_df.collect()
    spark.sparkContext._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )
    assert_rows_equal(passages_df, odd.search_with_context())


def test_applies_partial_top_k_before_shuffle(spark, odd_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        keyword_search.fulltext_search(spark, odd_dir)
    )


def test_filtered_query_scores_only_chunks_with_matching_terms(
    spark, tmp_path, monkeypatch
):
    original_score = keyword_search.TermCounts.score
    pair_counts = []

    def count_and_score(term_counts, pairs_df, *extra_columns):
        pair_counts.append(pairs_df.filter(F.col("query_id") == 0).count())
        return original_score(term_counts, pairs_df, *extra_columns)

    monkeypatch.setattr(keyword_search.TermCounts, "score", count_and_score)
    data_dir = add_rows(
        tmp_path,
        index_chunks=[
            {"id": str(n), "content": f"common w{n}", "page_language": "fr"}
            for n in range(300)
        ],
        search_queries=[
            {"query_id": 0, "query_text": "w7", "filter_language": "fr"},
            {"query_id": 1, "query_text": "common"},
        ],
    )
    assert keyword_search.filtered_fulltext_search(spark, data_dir).count() == 11
    assert pair_counts == [1]


def test_scan_term_counts_shuffles_once(spark, odd_dir, monkeypatch):
    index_df = spark.range(0, 100, 1, 20).select(
        F.col("id").cast("string"), F.lit("alpha x alpha").alias("content")
    )
    original_checkpoint = type(index_df).checkpoint
    plans = []
    monkeypatch.setattr(
        type(index_df),
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or original_checkpoint(df),
    )
    term_counts = keyword_search.scan_term_counts(
        index_df, read_index_and_queries(spark, odd_dir)[1]
    )
    assert plans[-1].count("Exchange hashpartitioning") == 1
    assert (
        term_counts.n_chunks,
        term_counts.total_length,
        term_counts.chunks.first().tfs,
    ) == (100, 300, {"alpha": 2})


def test_search_raises_when_index_is_missing(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no index"):
        keyword_search.fulltext_search(spark, odd_dir, index_dir=str(tmp_path))


def test_small_tiles_return_exact_nearest_neighbours(spark, odd_dir, odd):
    index_df, requests_df = read_index_and_queries(spark, odd_dir)
    chunks_df, queries_df = (
        df.filter(F.col(key).isin(*valid_ids)).select(
            key, F.col("embedding").alias("vector"), F.lit(0).alias("cell")
        )
        for df, key, valid_ids in (
            (index_df, "id", odd.vectors),
            (requests_df, "query_id", odd.vector_scores),
        )
    )
    queries_df = queries_df.withColumn("probes", F.array("cell"))
    assert_rows_equal(
        vector_search.find_nearest_in_cells(chunks_df, queries_df, 10, tile_vectors=2),
        odd.vector_search(),
    )


def test_cells_probed_together_are_searched_in_one_group(spark):
    cluster_ids = np.random.default_rng(0).permutation(24) % 4
    cells = np.arange(24, dtype=np.int32)
    centroids = np.float32(
        np.eye(4)[cluster_ids] + np.random.default_rng(1).normal(0, 0.05, (24, 4))
    )
    centroids_df = spark.createDataFrame(
        pa.table({"cell": cells, "n_vectors": [1] * 24, "centre": list(centroids)})
    )
    groups = clustering.group_neighbouring_cells(centroids_df, 24, max_vectors=6)
    assert len(set(groups)) == len(set(zip(groups, cluster_ids))) == 4

    probes = [cells[cluster_ids == cluster_id] for cluster_id in cluster_ids]
    chunks_df = spark.createDataFrame(
        pa.table(
            {"id": cells.astype(str), "cell": cells, "vector": pack_vectors(centroids)}
        )
    )
    queries_df = spark.createDataFrame(
        pa.table(
            {"query_id": cells, "probes": probes, "vector": pack_vectors(centroids)}
        )
    )
    scores = {
        query_id: {
            str(cell): float(
                plain.l2_normalize(centroids[query_id])
                @ plain.l2_normalize(centroids[cell])
            )
            for cell in probed_cells
        }
        for query_id, probed_cells in enumerate(probes)
    }
    assert_rows_equal(
        vector_search.find_nearest_in_cells(chunks_df, queries_df, 8, groups=groups),
        plain.rank_top_k(scores, 8),
    )


def compute_kmeans_inertia(points, k, seed):
    centroids = np.random.default_rng(seed).choice(points, k, replace=False)
    for _ in range(30):
        cells = (points @ centroids.T - (centroids**2).sum(1) / 2).argmax(1)
        centroids = np.array(
            [
                points[cells == n].mean(0) if n in cells else centroids[n]
                for n in range(k)
            ]
        )
    return ((points - centroids[cells]) ** 2).sum()


def test_ivf_cell_quality_is_close_to_converged_kmeans(
    spark, sample_dir, sample, output_dir
):
    ids, cells, distances = zip(
        *sorted(
            vector_search.train_vector_cells(spark, sample_dir, output_dir).collect()
        )
    )
    assert list(ids) == list(sample.vectors)
    points, cells = np.array(
        [plain.l2_normalize(sample.vectors[key]) for key in ids]
    ), np.array(cells)
    k = math.ceil(math.sqrt(len(points)))
    centroids = {cell: points[cells == cell].mean(0) for cell in set(cells)}
    centroid_distances = np.array(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids.values()]
    )

    assert set(centroids) <= set(range(k))
    assert distances == pytest.approx(
        [np.linalg.norm(p - centroids[cell]) for p, cell in zip(points, cells)],
        abs=1e-6,
    )
    assert np.mean(distances <= centroid_distances.min(0) + 1e-6) >= 0.95
    assert np.sum(np.square(distances)) <= 1.25 * np.median(
        [compute_kmeans_inertia(points, k, seed) for seed in range(5)]
    )
    for row in vector_search.IvfTable(spark, output_dir).centres().collect():
        assert row.centre == pytest.approx(centroids[row.cell], abs=1e-6)


def test_unconverged_ivf_cells_are_not_stored(spark, odd_dir, tmp_path):
    with pytest.raises(clustering.ConvergenceError):
        vector_search.IvfTable(spark, str(tmp_path), max_passes=0).follow(
            open_index(spark, odd_dir, None)
        )
    assert not list(tmp_path.iterdir())


@pytest.fixture(scope="module")
def formless_dir(tmp_path_factory):
    """Write random vectors with no cluster structure (the worst case for IVF), a third of them identical."""
    vectors = np.random.default_rng(0).normal(size=(640, 1536)).astype(np.float32)
    return add_rows(
        tmp_path_factory.mktemp("formless"),
        index_chunks=[
            {"id": f"doc_{n}_0", "embedding": vectors[n if n % 3 else 0]}
            for n in range(600)
        ],
        search_queries=[
            {"query_id": n, "embedding": vectors[n]} for n in range(600, 640)
        ],
    )


def assert_high_recall(hits, scores, k):
    """Assert hit lists are full, sorted and correctly scored, with at least 90% of hits meeting the exact top-k cutoff."""
    hits_by_query = plain.group_rows(hits, "query_id")
    expected_scores = {
        query_id: {hit["id"]: scores[query_id][hit["id"]] for hit in rows}
        for query_id, rows in hits_by_query.items()
    }
    exact_hits = plain.rank_top_k(scores, k)
    assert_rows_equal(hits, plain.rank_top_k(expected_scores, k))
    assert len(hits) == len(exact_hits)
    cutoff_scores = {hit["query_id"]: hit["score"] for hit in exact_hits}
    assert (
        np.mean([hit["score"] >= cutoff_scores[hit["query_id"]] for hit in hits]) >= 0.9
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "formless_dir"])
def test_approximate_search_has_high_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    hits = collect_rows(vector_search.vector_search_approx(spark, data_dir))
    assert_high_recall(hits, plain.ExpectedResults(data_dir).vector_scores, 10)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "formless_dir"])
def test_related_chunks_has_high_recall_and_excludes_self_matches(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    vectors = plain.ExpectedResults(data_dir).vectors
    scores = plain.compute_cosine_scores(vectors, vectors)
    for key in scores:
        del scores[key][key]
    related_df = vector_search.related_chunks(spark, data_dir).toDF(
        "query_id", "rank", "id", "score"
    )
    assert_high_recall(collect_rows(related_df), scores, 5)


@pytest.mark.parametrize("embedding", [None, [1.0] * 1536])
def test_related_chunks_is_empty_for_single_chunk(spark, tmp_path, embedding):
    data_dir = add_rows(tmp_path, index_chunks=[{"id": "a", "embedding": embedding}])
    assert vector_search.related_chunks(spark, data_dir).isEmpty()
