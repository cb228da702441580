"""Tests for matrix operations on vectors."""

import numpy as np

from chunkmill.functions.vectors import unit_rows
from tests.test_vector_memory import measure_peak_megabytes


def test_normalizes_rows_without_float64_copy():
    matrix = np.random.default_rng(0).standard_normal((10_000, 1_536), np.float32)
    matrix[:3] = np.float32([[0], [3e38], [1e-44]])
    normalized, peak_mb = measure_peak_megabytes(unit_rows, matrix, np.float32)
    assert np.array_equal(normalized, unit_rows(matrix).astype(np.float32))
    assert peak_mb < 1.1 * (matrix.nbytes >> 20)
