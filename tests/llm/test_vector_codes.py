"""Vector codes against a plain search of every entry in whole numbers."""

from __future__ import annotations

import math
import random

import pytest

from wordloom.llm.vector_codes import compress_vectors


def plain_codes(vectors, parts, entries, rounds, scale):
    numbers = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(numbers.values()))) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in numbers.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: [min((distance(v[p], e), k) for k, e in enumerate(books[p])) for p in range(parts)] for i, v in cut.items()}
    for _ in range(rounds):
        near = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                members = [cut[i][p] for i in cut if near[i][p][1] == k]
                if members:
                    books[p][k] = tuple(sum(c) // len(members) for c in zip(*members))
    return {i: (bytes(k for _, k in v), sum(d for d, _ in v)) for i, v in assign().items()}, books


@pytest.mark.parametrize(("n", "rounds"), [(400, 4), (5, 2), (400, 0)])
def test_codes_equal_a_full_search(spark, n, rounds):
    draw = random.Random(n + rounds)
    # Few distinct values, so that many distances are equal.
    vectors = {i: [draw.choice([-0.5, -0.1, 0.0, 0.2, 0.7]) for _ in range(8)] for i in range(n)}
    rows = [(i, v, i % 3 or None, "x") for i, v in vectors.items()]
    odd = [(-1, None), (-2, [None] * 8), (-3, [float("nan")] * 8), (-4, [float("inf")] + [0.0] * 7), (n + 1, [1.0])]
    rows += [(i, v, None, "x") for i, v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, error string").repartition(5)
    codes, books = compress_vectors(table, parts=4, entries=16, rounds=rounds, carry=["label"])
    want, want_books = plain_codes(vectors, 4, 16, rounds, 256)
    assert {r["vec_id"]: (bytes(r["entry_numbers"]), r["error"]) for r in codes.collect()} == want
    assert [[tuple(map(int, e)) for e in b] for b in books] == want_books


def test_repeated_rows_huge_numbers_and_no_rows(spark):
    rows = [(1, [1e300, 0.0]), (1, [1e300, 0.0]), (2, [0.5, -1e300]), (None, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    codes, _ = compress_vectors(table, parts=2)
    assert [r["error"] for r in codes.collect()] == [0] * 4
    codes, books = compress_vectors(table.limit(0))
    assert codes.count() == 0 and all(not b.size for b in books)
