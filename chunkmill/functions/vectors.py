"""Validation and executor-side matrix operations for embedding columns."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from chunkmill.cluster import in_portions
from chunkmill.schema import EMBEDDING_DIMENSIONS

PARTIAL_SUMS_SCHEMA = "position long, vector binary"


def has_invalid_element(vector: Column) -> Column:
    """Return whether any element is null, NaN or infinite; false for a null vector."""
    # Unlike a lambda, array_contains supports codegen. It returns null if there is no match and an element is null.
    nan, pos_inf, neg_inf = (
        F.array_contains(vector, F.lit(x).cast("float"))
        for x in (math.nan, math.inf, -math.inf)
    )
    return F.coalesce(nan | pos_inf | neg_inf, vector.isNotNull())


def is_valid_vector(vector: Column, dimensions: int = EMBEDDING_DIMENSIONS) -> Column:
    """Return whether a vector is valid for cosine similarity: of the expected dimension, finite and nonzero."""
    is_zero = (F.array_max(vector) == 0) & (F.array_min(vector) == 0)
    return (
        F.array_size(vector).eqNullSafe(dimensions)
        & ~has_invalid_element(vector)
        & ~is_zero
    )


def l1_norm(vector: Column) -> Column:
    """Compute the L1 norm over the finite elements. Used to summarize long vectors in reports."""
    return F.aggregate(
        F.array_remove(vector, F.lit(0).cast("float")),
        F.lit(0.0),
        lambda acc, x: F.when(F.abs(x) < math.inf, acc + F.abs(x)).otherwise(acc),
    )


@F.arrow_udf(DoubleType())
def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute cosine similarity; null unless both vectors are finite, nonzero and of equal dimension."""
    similarities = np.full(len(left), np.nan)
    left_dims, right_dims = (
        pc.list_value_length(side).fill_null(0).to_numpy() for side in (left, right)
    )
    for dim in np.unique(left_dims[(left_dims == right_dims) & (left_dims > 0)]):
        indices = np.flatnonzero((left_dims == dim) & (right_dims == dim))
        a, b = to_matrix(left.take(indices)), to_matrix(right.take(indices))
        with np.errstate(all="ignore"):
            ab, aa, bb = (
                np.einsum("ij,ij->i", x, y, dtype=np.float64)
                for x, y in ((a, b), (a, a), (b, b))
            )
            similarities[indices] = ab / np.sqrt(aa * bb)
    return pa.array(similarities, mask=~np.isfinite(similarities))


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as little-endian float32 bytes, which Spark shuffles and stores far faster than arrays."""
    return pa.array(
        [row.tobytes() for row in matrix.astype("<f4", copy=False)], pa.binary()
    )


def format_json_values(vectors: pa.Array) -> pa.Array:
    """Format each vector as comma-separated JSON numbers. Five times as fast as ``to_json`` for sparse vectors.

    JSON has no NaN, so null and non-finite elements are written as 1e999. That parses as infinity, so a reload
    rejects only that record rather than the whole file.
    """
    formatted = []
    for batch in in_portions(vectors):
        values = batch.flatten()
        dims = pc.list_value_length(batch).fill_null(0).to_numpy()
        literals = (
            pc.if_else(pc.is_finite(values), values, None)
            .cast(pa.string())
            .fill_null("1e999")
        )
        offsets = np.append(0, dims).cumsum(dtype=np.int32)
        formatted.append(
            pc.binary_join(
                pa.ListArray.from_arrays(offsets, literals, mask=batch.is_null()), ","
            )
        )
    return pa.concat_arrays(formatted)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists or ``pack_vectors`` output to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_nested(vectors.type):
        values = vectors.flatten().to_numpy(zero_copy_only=False)
    else:
        values = np.frombuffer(b"".join(vectors.to_pylist()), "<f4")
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def unit_rows(matrix: np.ndarray, dtype: type = np.float64) -> np.ndarray:
    """Return a copy with each row L2-normalized; zero rows stay zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))
    return np.divide(
        matrix,
        np.where(norms > 0, norms, 1.0)[:, None],
        out=np.empty_like(matrix, dtype),
    )


def sum_partial_matrices(
    partial_sums_df: DataFrame, shape: tuple[int, int]
) -> np.ndarray:
    """Aggregate the per-task partial sums (``PARTIAL_SUMS_SCHEMA``) of a training pass into a model-sized matrix.

    Rows are partitioned by position and summed on the executors, so the driver collects each matrix row once
    regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for position, row in zip(
                batch["position"].to_pylist(), to_matrix(batch["vector"])
            ):
                totals[position] = totals.get(position, 0) + row.astype(np.float64)
        if totals:
            yield pa.record_batch(
                {
                    "position": list(totals),
                    "vector": pack_vectors(np.stack(list(totals.values()))),
                }
            )

    summed = (
        partial_sums_df.repartition("position")
        .mapInArrow(sum_partition, PARTIAL_SUMS_SCHEMA)
        .toArrow()
    )
    matrix = np.zeros(shape, np.float32)
    matrix[summed["position"].to_numpy()] = to_matrix(summed["vector"]).reshape(
        len(summed), shape[1]
    )
    return matrix
