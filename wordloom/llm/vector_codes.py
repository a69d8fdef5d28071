"""Short codes for vectors, by product quantisation in whole numbers.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry in a small codebook of its own.  The codebooks are improved by
Lloyd's algorithm.  All arithmetic is exact, so codes do not depend on how rows
fall into tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.session import materialize

# Largest scaled component.  Sums of squared differences then stay exact in double precision.
_LARGEST = 2.0**21
_ROWS_AT_ONCE = 4096

Codebooks = list[np.ndarray]


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, carry: Sequence[str] = ()
) -> tuple[DataFrame, Codebooks]:
    """``(vec_id, *carry, entry_numbers, error)`` of every usable vector, and the codebooks.

    ``entry_numbers`` has one byte for each part: the number of its codebook
    entry.  ``error`` is the squared distance between the vector and its
    entries.  A component ``x`` is taken as ``floor(scale * x)``, limited to
    2**21 in size.  Vectors that are null, or hold a null or a number that is
    not finite, are left out; so are those of another length than the vector
    with the smallest id.  Parts are equal where the length allows it.

    A codebook starts as that part of the vectors with the ``entries`` smallest
    ids (fewer, if there are fewer vectors; at most 256).  Each round assigns
    all parts and moves every entry to the mean of its parts, rounded down.

    Between rounds each part keeps its entry number and exact distance.  Where
    the entry stayed in place, only entries that moved can be nearer, so the
    part is compared with those alone; other parts see the whole codebook.
    Equal distances go to the lower entry either way.  Each assignment is
    written to the shared folder; the driver holds the codebooks and nothing
    that grows with the table.
    """
    if not 0 < entries <= 256:
        raise ValueError("an entry number must fit into a byte")
    finite = lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))
    usable = vectors.select("vec_id", *carry, "embedding").where(
        F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False)))
    )
    first = usable.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    width = len(first[0]["embedding"]) if first else 0
    usable = usable.where(F.size("embedding") == width)
    start = _whole_numbers(np.array([r["embedding"] for r in first if len(r["embedding"]) == width], float), scale)
    codebooks = np.array_split(start.reshape(len(start), width), parts, axis=1)

    state, moved = usable, None
    for _ in range(rounds):
        state = materialize(_assign(state, codebooks, moved, scale), "vector-codes")
        previous, codebooks = codebooks, _means(state, codebooks, scale)
        moved = [np.flatnonzero((a != b).any(axis=1)) for a, b in zip(previous, codebooks)]
    state = materialize(_assign(state, codebooks, moved, scale).drop("embedding", "distances"), "vector-codes")
    return state, codebooks


def _whole_numbers(components: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(components * scale), -_LARGEST, _LARGEST)


def _matrix(batch: pa.RecordBatch, width: int, scale: int) -> np.ndarray:
    numbers = batch.column("embedding").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return _whole_numbers(numbers, scale).reshape(batch.num_rows, width)


def _assign(rows: DataFrame, codebooks: Codebooks, moved: list[np.ndarray] | None, scale: int) -> DataFrame:
    """Give every part its nearest entry.  ``moved`` lists the entries that changed since the last time, if any."""
    known = ("entry_numbers", "distances", "error")
    plain = rows.drop(*known)
    added = [T.StructField(c, t) for c, t in zip(known, (T.BinaryType(), T.BinaryType(), T.LongType()))]
    names, schema = plain.columns, T.StructType([*plain.schema.fields, *added])
    width, n_parts = sum(c.shape[1] for c in codebooks), len(codebooks)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, _ROWS_AT_ONCE) for i in range(0, whole.num_rows, _ROWS_AT_ONCE)):
                vectors, n = _matrix(batch, width, scale), batch.num_rows
                numbers, distances = np.zeros((n, n_parts), np.uint8), np.zeros((n, n_parts))
                if moved is not None:
                    numbers[:] = np.frombuffer(b"".join(batch.column("entry_numbers").to_pylist()), np.uint8).reshape(n, -1)
                    distances[:] = np.frombuffer(b"".join(batch.column("distances").to_pylist())).reshape(n, -1)
                edges = np.cumsum([0] + [c.shape[1] for c in codebooks])
                for p, book in enumerate(codebooks):
                    points = vectors[:, edges[p] : edges[p + 1]]
                    if moved is None:
                        numbers[:, p], distances[:, p] = _nearest(points, book)
                    else:
                        _update(points, book, moved[p], numbers[:, p], distances[:, p])
                columns = [batch.column(c) for c in names]
                columns += [pa.array([r.tobytes() for r in a], pa.binary()) for a in (numbers, distances)]
                columns.append(pa.array(distances.sum(axis=1).astype(np.int64)))
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *known])

    return rows.mapInArrow(tasks, schema)


def _nearest(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest entry of each point; the first one of equals."""
    squared = (points**2).sum(axis=1)[:, None] - 2 * points @ book.T + (book**2).sum(axis=1)
    best = squared.argmin(axis=1)
    return best, squared[np.arange(len(points)), best]


def _update(points: np.ndarray, book: np.ndarray, moved: np.ndarray, numbers: np.ndarray, distances: np.ndarray) -> None:
    """Bring numbers and distances up to date in place, after the entries ``moved`` changed."""
    if not len(moved):
        return
    lost = np.isin(numbers, moved)
    if lost.any():
        numbers[lost], distances[lost] = _nearest(points[lost], book)
    stayed = np.flatnonzero(~lost)
    if len(stayed):
        best, distance = _nearest(points[stayed], book[moved])
        best, old, at = moved[best], numbers[stayed], distances[stayed]
        nearer = (distance < at) | ((distance == at) & (best < old))
        numbers[stayed[nearer]], distances[stayed[nearer]] = best[nearer], distance[nearer]


def _means(state: DataFrame, codebooks: Codebooks, scale: int) -> Codebooks:
    """Each entry as the mean of its parts, rounded down; entries without parts stay.

    Tasks add up their own vectors, so one row per task, entry and component is shuffled.
    """
    widths = [c.shape[1] for c in codebooks]
    width, part_of = sum(widths), np.repeat(np.arange(len(codebooks)), widths)
    n_entries = len(codebooks[0])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((width, n_entries), np.int64), np.zeros((width, n_entries), np.int64)
        for batch in batches:
            vectors = _matrix(batch, width, scale)
            numbers = np.frombuffer(b"".join(batch.column("entry_numbers").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            for i, part in enumerate(part_of):
                sums[i] += np.bincount(numbers[:, part], vectors[:, i], n_entries).astype(np.int64)
                counts[i] += np.bincount(numbers[:, part], minlength=n_entries)
        component, entry = np.nonzero(counts)
        columns = [component, entry, sums[component, entry], counts[component, entry]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["component", "entry", "total", "n"])

    partial = state.select("embedding", "entry_numbers").mapInArrow(tasks, "component long, entry long, total long, n long")
    means = np.concatenate(codebooks, axis=1)
    for r in partial.groupBy("component", "entry").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        means[r["entry"], r["component"]] = r["total"] // r["n"]
    return np.split(means, np.cumsum(widths)[:-1], axis=1)
