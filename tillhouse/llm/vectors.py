"""Shared utilities for embedding operators: vector validation, deduplication and matrix conversion."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_vectors_by_id(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one ``vector`` per ``id``, or null if none is valid (all values finite and at least one non-zero).

    Rows with a null id are dropped. If an id has several valid vectors, the one that sorts last is kept.
    """
    vector = F.col(vector_column)
    is_finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    valid_vector = F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"), valid_vector.alias("vector")
    )
    return (
        vectors.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common dimension (the larger on a tie) and its row count, or (0, 0) if there are no vectors."""
    dimension_counts = (
        vectors.filter("vector IS NOT NULL")
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    return tuple(
        dimension_counts.orderBy(F.desc("count"), F.desc("length")).first() or (0, 0)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors of the same dimension to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), dimension)
    )


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, scaling it first so that squared values neither overflow nor underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
