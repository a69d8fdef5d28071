"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random by sign flips and fast Hadamard transforms; its
hash is the axis it then lies closest to, with the direction.  Several hashes
form the key of a bucket, and several tables of buckets make up for neighbours
that fall apart in one.  Each vector also probes the buckets it nearly fell
into.  Vectors that meet in a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.groups import block_pairs, spanning_labels
from wordloom.llm.shingles import mix
from wordloom.llm.vectors import packed_vectors, unit, unpacked
from wordloom.operators.components import connected_components
from wordloom.session import materialize

# Two vectors of 64 dimensions with a cosine of 0.9 meet in one table with a
# probability of 0.29, so 28 tables miss 7 such pairs in 100,000.
TABLES = 28
HASHES = 3
ROTATIONS = 3
# Bucket members that a task compares at a time, on average.
GROUP_ROWS = 4096


def similar_vectors(vectors: DataFrame, min_cosine: float = 0.9, tables: int = TABLES, hashes: int = HASHES) -> DataFrame:
    """Link vectors with a cosine of at least ``min_cosine``, in double precision.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns a row per input row: ``vec_id``; ``n_links``, the other vectors
    linked directly; ``component_id``, the smallest ``vec_id`` reachable by
    links, its own included; and ``kept``, whether that is its own.

    Null, empty and zero vectors, those with null or non-finite numbers, and
    vectors of different dimensions are never linked.  Equal vectors count one
    by one in ``n_links`` but are compared once.  A row without ``vec_id`` has
    no links and null in the last two columns.
    """
    packed = materialize(packed_vectors(vectors).drop("length"), "vectors")
    usable = packed.where("vector IS NOT NULL AND vec_id IS NOT NULL")
    same = usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    same = materialize(same, "distinct-vectors")
    probes = same.mapInArrow(lambda b: _bucket_rows(b, tables, hashes), "bucket long, node long, home boolean")
    probes = materialize(probes, "buckets")
    shared = (
        probes.groupBy("bucket")
        .agg(F.min("node").alias("first"), F.max("node").alias("last"), F.max("home").alias("home"))
        .where("first < last AND home")
        .select("bucket")
    )
    meeting = materialize(probes.join(shared, "bucket").select("bucket", "node"), "meetings")
    # Dealt as ids; the vectors join last, so that they are shuffled to the comparing tasks only.
    pairs = block_pairs(meeting, "bucket", "node").join(same.select("node", "vector"), "node")
    groups = F.lit(meeting.count() // GROUP_ROWS + 1)
    links = (
        pairs.withColumn("task", F.pmod(F.xxhash64("bucket", "left", "right"), groups))
        .groupBy("task")
        .applyInArrow(lambda group: _bucket_links(group, min_cosine), "a long, b long")
    )
    found = materialize(connected_components(links), "linked-vectors")
    counts = (
        block_pairs(found, "component", "node")
        .join(same, "node")
        .groupBy("component", "left", "right")
        .applyInArrow(lambda group: _count_links(group, min_cosine), "node long, links long")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    nodes = same.join(found, "node", "left").join(counts, "node", "left")
    rows = packed.join(nodes, "vector", "left")
    linked = F.when(F.col("vec_id").isNotNull(), F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "node", "vec_id"))
    return rows.select(
        "vec_id", F.coalesce(linked, F.lit(0)).cast("long").alias("n_links"), component.alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def rotated(matrix: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows after alternating sign flips and Hadamard transforms; their length is a power of two."""
    rows, size = matrix.shape
    for flips in signs:
        matrix = matrix * flips
        width = 1
        while width < size:
            halves = matrix.reshape(rows, -1, 2, width)
            matrix = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2)
            width *= 2
        matrix = matrix.reshape(rows, size) / size**0.5
    return matrix


def _bucket_rows(batches: Iterator[pa.RecordBatch], tables: int, hashes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch.column("node").to_numpy()
        for rows, matrix in unpacked(batch.column("vector")):
            size = 1 << max(1, (matrix.shape[1] - 1).bit_length())
            padded = np.zeros((len(rows), size), np.float32)
            padded[:, : matrix.shape[1]] = unit(matrix)
            draws = np.random.default_rng(size)
            for table in range(tables):
                first, second = np.empty((2, hashes, len(rows)), np.uint64)
                for k in range(hashes):
                    turned = rotated(padded, draws.choice(np.array([-1, 1], np.float32), (ROTATIONS, size)))
                    first[k], second[k] = _closest_axes(turned)
                # The home bucket, then those with one hash replaced by the second closest axis.
                for swapped in range(-1, hashes):
                    key = np.full(len(rows), matrix.shape[1] * 1_000 + table, np.uint64)
                    for k in range(hashes):
                        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + (second if k == swapped else first)[k])
                    home = np.full(len(rows), swapped < 0)
                    columns = [pa.array(key.view(np.int64)), pa.array(nodes[rows]), pa.array(home)]
                    yield pa.RecordBatch.from_arrays(columns, names=["bucket", "node", "home"])


def _closest_axes(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size, rows = np.abs(turned), np.arange(len(turned))
    found = []
    for _ in range(2):
        axis = size.argmax(axis=1)
        found.append((2 * axis + (turned[rows, axis] > 0)).astype(np.uint64))
        size[rows, axis] = -1
    return found[0], found[1]


def _bucket_links(group: pa.Table, min_cosine: float) -> pa.Table:
    """Links that join what is connected within each pair of blocks of a bucket."""
    nodes = group.column("node").to_numpy()
    keys = np.stack([group.column(c).to_numpy().astype(np.int64) for c in ("bucket", "left", "right")])
    found = [np.zeros((2, 0), np.int64)]
    for rows, matrix in unpacked(group.column("vector")):
        # Smallest first: a group that meets in many buckets gives the same links in each.
        order = np.lexsort([nodes[rows], *keys[:, rows]])
        rows, matrix = rows[order], unit(matrix[order])
        cuts = np.flatnonzero((np.diff(keys[:, rows]) != 0).any(axis=0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
            linked = matrix[a:b] @ matrix[a:b].T >= min_cosine
            if linked.sum() > b - a:
                labels = spanning_labels(linked)
                joined = labels != np.arange(b - a)
                found.append(np.stack([nodes[rows[a:b]][joined], nodes[rows[a:b]][labels[joined]]]))
    a, b = np.unique(np.concatenate(found, axis=1), axis=1)
    return pa.table({"a": a, "b": b})


def _count_links(group: pa.Table, min_cosine: float) -> pa.Table:
    """How many vectors each member is linked with, within one pair of blocks of a component."""
    nodes, copies, block = (group.column(c).to_numpy() for c in ("node", "copies", "block"))
    counts = np.zeros(len(nodes), np.int64)
    across = group.column("left")[0].as_py() != group.column("right")[0].as_py()
    for rows, matrix in unpacked(group.column("vector")):
        matrix = unit(matrix)
        linked = matrix @ matrix.T >= min_cosine
        np.fill_diagonal(linked, False)
        if across:
            linked &= block[rows][:, None] != block[rows][None, :]
        counts[rows] = linked @ copies[rows]
    return pa.table({"node": nodes, "links": counts})
