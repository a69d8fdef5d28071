"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors become codes: the signs after rotations that are learned on a sample so
that rounding to signs loses little.  A code is split into substrings, and each
is indexed by its value.  If two codes differ in at most ``radius`` bits, some
substring differs in at most its share of them, so probing the close values of
every substring retrieves all codes within the radius.  Those are ranked by the
original numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.vectors import packed_vectors, unpacked
from wordloom.operators.ranking import top_k_per_group
from wordloom.session import materialize

SAMPLE_ROWS = 10_000
CODE_BITS = 256
# Share of true neighbours, within the sample, that lie inside the radius.
COVERED = 0.98
# Rows of the index, and queries, that meet in one task on average.
BLOCK_ROWS = 65_536
BLOCK_QUERIES = 1_024
# Queries that probe a block's index at a time.
PROBED_TOGETHER = 32
# Up to this many differing bits, the close values of a substring are looked up one by one.
FEW_BITS = 2

# All values of a 16-bit substring, those with few bits first, and how many have at most 0, 1, ... bits.
_FLIPS = np.argsort(np.bitwise_count(np.arange(1 << 16)), kind="stable").astype(np.uint16)
_WITHIN = np.cumsum(np.bincount(np.bitwise_count(np.arange(1 << 16)), minlength=17))


@dataclass(frozen=True)
class CodeModel:
    """Projections that give the bits, the length of the longest vector, and the search radius in bits."""

    projections: np.ndarray
    longest: float
    radius: int

    def codes(self, matrix: np.ndarray, query: bool) -> np.ndarray:
        """The substrings of each row's code.

        Rows get one more coordinate, which makes all but the queries equally
        long: the largest inner product is then the smallest angle.
        """
        return np.packbits(self._lifted(matrix, query) @ self.projections > 0, axis=1).view(np.uint16)

    def _lifted(self, matrix: np.ndarray, query: bool) -> np.ndarray:
        scaled = matrix / self.longest
        rest = np.zeros(len(matrix)) if query else np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.column_stack([scaled, rest])


def fit_codes(packed: DataFrame, neighbours: int, sample_rows: int = SAMPLE_ROWS) -> CodeModel | None:
    """Learn rotations and radius from at most ``sample_rows`` vectors, chosen by a hash of their id.

    Returns None if there are no vectors.
    """
    longest = packed.agg(F.max("length")).first()[0]
    if longest is None:
        return None
    chosen = packed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()
    sample = max((matrix for _, matrix in unpacked(chosen.column(0))), key=len)
    lifted = CodeModel(np.zeros((0, 0)), longest, 0)._lifted(sample, query=False)
    axes = np.linalg.eigh(lifted.T @ lifted)[1]
    flat, draws, parts = lifted @ axes, np.random.default_rng(5), []
    for _ in range(-(-CODE_BITS // lifted.shape[1])):
        turn = np.linalg.qr(draws.normal(size=axes.shape))[0]
        for _ in range(15):
            # The rotation that brings the vectors closest to their own signs.
            left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn))
            turn = left @ right
        parts.append(axes @ turn)
    model = CodeModel(np.concatenate(parts, axis=1)[:, :CODE_BITS], longest, 0)
    products = sample[:500] @ sample.T
    np.fill_diagonal(products, -np.inf)
    near = np.argsort(-products, axis=1)[:, : max(1, min(neighbours, len(sample) - 1))]
    codes = model.codes(sample, query=False)
    differing = _distances(model.codes(sample[:500], query=True)[:, None, :], codes[near])
    return CodeModel(model.projections, longest, int(np.quantile(differing, COVERED)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, without the query itself.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller ``vec_id``.  A query
    gets fewer rows only if there are fewer vectors.

    Null, empty and zero vectors, those with null or non-finite numbers, rows
    without an id, and vectors of another dimension than most take no part.
    Repeated rows of a vector are all found; repeated queries count once.

    The index is held in blocks.  Every query visits each of them, and the best
    ``k`` of each block are merged, so no task holds all vectors or all queries.
    """
    index = packed_vectors(vectors).where("vector IS NOT NULL AND vec_id IS NOT NULL")
    index = materialize(index, "index")
    asked = packed_vectors(queries).where("vector IS NOT NULL AND vec_id IS NOT NULL").dropDuplicates(["vec_id"])
    asked = materialize(asked, "queries")
    model = fit_codes(index, k)
    blocks, groups = index.count() // BLOCK_ROWS + 1, asked.count() // BLOCK_QUERIES + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = index.select("vec_id", "vector", own(blocks).alias("block"), every(groups).alias("part"))
    right = asked.select("vec_id", "vector", every(blocks).alias("block"), own(groups).alias("part"))
    found = (
        left.groupBy("block", "part")
        .cogroup(right.groupBy("block", "part"))
        .applyInArrow(lambda rows, wanted: _search(rows, wanted, model, k), "query_id long, vec_id long, score double")
    )
    best = top_k_per_group(found, k, ["query_id"], [F.col("score").desc(), F.col("vec_id")])
    return best.select("query_id", "rank", "vec_id", "score")


def _distances(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ others).sum(axis=-1, dtype=np.int64)


def _search(rows: pa.Table, wanted: pa.Table, model: CodeModel | None, k: int) -> pa.Table:
    """The best ``k`` of one block for each of its queries."""
    # Without a model there are queries but no vectors to search.
    width = model.projections.shape[0] - 1 if model else 0
    vectors = {m.shape[1]: (rows.column("vec_id").to_numpy()[at], m) for at, m in unpacked(rows.column("vector"))}
    queries = {m.shape[1]: (wanted.column("vec_id").to_numpy()[at], m) for at, m in unpacked(wanted.column("vector"))}
    query_ids, ids, scores = [], [], []
    if width in vectors and width in queries:
        (vec_ids, matrix), (asked, points) = vectors[width], queries[width]
        index = _SubstringIndex(model.codes(matrix, query=False))
        found = index.within(model.codes(points, query=True), model.radius)
        for query_id, point, near in zip(asked.tolist(), points, found):
            near = near[vec_ids[near] != query_id]
            if len(near) < k:
                # Too few codes inside the radius: this block is ranked whole.
                near = np.flatnonzero(vec_ids != query_id)
            products = matrix[near] @ point
            if len(near) > k:
                kept = products >= np.partition(products, len(near) - k)[len(near) - k]
                near, products = near[kept], products[kept]
            order = np.lexsort([vec_ids[near], -products])[:k]
            query_ids.append(np.full(len(order), query_id))
            ids.append(vec_ids[near[order]])
            scores.append(products[order])
    none = np.zeros(0, np.int64)
    return pa.table(
        {
            "query_id": np.concatenate([none, *query_ids]),
            "vec_id": np.concatenate([none, *ids]),
            "score": np.concatenate([np.zeros(0), *scores]),
        }
    )


class _SubstringIndex:
    """Codes listed by the value of each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.words = np.ascontiguousarray(codes.view(np.uint64).T)
        # For each substring the values that occur, in order, and which of them each code has.
        self.tables = [np.unique(column, return_inverse=True) for column in codes.T]

    def within(self, codes: np.ndarray, radius: int) -> Iterator[np.ndarray]:
        """For each of ``codes``, the rows whose code differs from it in at most ``radius`` bits.

        If ``radius = q * substrings + r``, one of the first ``r + 1`` substrings
        differs in at most ``q`` bits or one of the others in at most ``q - 1``.
        A value of a substring is compared once, however many rows have it.
        """
        share, more = divmod(radius, codes.shape[1])
        for start in range(0, len(codes), PROBED_TOGETHER):
            batch = codes[start : start + PROBED_TOGETHER]
            met = np.zeros((self.words.shape[1], len(batch)), bool)
            for k, (values, numbers) in enumerate(self.tables):
                met |= np.take(_close(values, batch[:, k], share - (k > more)), numbers, axis=0)
            for words, own in zip(batch.view(np.uint64), np.ascontiguousarray(met.T)):
                near = np.flatnonzero(own)
                differing = np.zeros(len(near), np.uint16)
                for column, word in zip(self.words, words):
                    differing += np.bitwise_count(column[near] ^ word)
                yield near[differing <= radius]


def _close(values: np.ndarray, wanted: np.ndarray, bits: int) -> np.ndarray:
    """Whether each of the sorted ``values`` (rows) differs from each wanted one (columns) in at most ``bits`` bits."""
    if bits > FEW_BITS:
        return np.bitwise_count(values[:, None] ^ wanted) <= bits
    # So few values are close that looking them up takes less than comparing all.
    close = np.zeros((len(values), len(wanted)), bool)
    flips = _FLIPS[: _WITHIN[bits] if bits >= 0 else 0]
    probes = wanted[:, None] ^ flips
    places = np.minimum(np.searchsorted(values, probes), len(values) - 1)
    columns, hits = np.nonzero(values[places] == probes)
    close[places[columns, hits], columns] = True
    return close
