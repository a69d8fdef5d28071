"""Embedding columns as packed vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED_SCHEMA = "vec_id long, vector binary, length double"


def packed_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id``, ``vector``, the numbers as the bytes of float64 values, and its ``length``.

    Both are null where the embedding is null, empty or zero, or holds a
    null or a number that is not finite: such vectors have no direction.
    """

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(column)
            numbers = lists.flatten().cast(pa.float64())
            numbers = numbers.fill_null(float("nan")).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            rows = [numbers[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]
            packed = [r.tobytes() if len(r) and np.isfinite(r).all() and r.any() else None for r in rows]
            length = [None if p is None else float(np.linalg.norm(r)) for p, r in zip(packed, rows)]
            columns = [batch.column("vec_id").cast(pa.int64()), pa.array(packed, pa.binary()), pa.array(length, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "length"])

    return vectors.select("vec_id", column).mapInArrow(tasks, PACKED_SCHEMA)


def unpacked(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors in a packed column, a pair for each dimension that occurs."""
    packed = column.to_pylist()
    sizes = np.array([len(p) for p in packed])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, np.frombuffer(b"".join(packed[r] for r in rows), np.float64).reshape(len(rows), -1)


def unit(matrix: np.ndarray) -> np.ndarray:
    """The rows of a matrix scaled to length 1, without overflow for very large or small numbers."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
