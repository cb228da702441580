"""Test that a task's memory usage during vector scoring does not grow with batch size."""

import tracemalloc

import numpy as np
import pyarrow as pa

from chunkmill.functions.vectors import pack_vectors, unit_rows
from chunkmill.operators.vector_search import _find_top_k_matches


def measure_peak_megabytes(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1] >> 20
    finally:
        tracemalloc.stop()


def test_full_tile_scoring_is_exact_with_bounded_memory():
    rng = np.random.default_rng(0)
    unique_vectors = rng.standard_normal((4_096, 1_536), np.float32)
    vectors = np.tile(unique_vectors, (4, 1))
    ids = rng.permutation(16_384).astype(str)
    categories = np.arange(16_384) % 3
    filter_values = [None, 0, 1, 7] * 128
    chunks = pa.table({"id": ids, "vector": pack_vectors(vectors), "side": categories})
    queries = pa.table(
        {
            "query_id": np.arange(512),
            "vector": pack_vectors(unique_vectors[:512]),
            "wanted": filter_values,
        }
    )

    matches, peak_mb = measure_peak_megabytes(
        _find_top_k_matches, queries, chunks, 6, {"wanted": "side"}
    )

    for query_id, scores in enumerate(
        np.rint(unit_rows(unique_vectors[:8]) @ unit_rows(vectors).T * 1e6) / 1e6
    ):
        candidates = [
            (-score, key)
            for score, key, category in zip(scores, ids, categories)
            if filter_values[query_id] in (None, category)
        ]
        hits = [
            (-row["score"], row["id"])
            for row in matches.to_pylist()
            if row["query_id"] == query_id
        ]
        assert sorted(hits) == sorted(candidates)[:6]
    assert peak_mb < 64
