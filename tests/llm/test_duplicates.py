"""Near-duplicates, repeated passages and components against brute force on small tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.llm import repeated_passages, shingles
from wordloom.operators.components import connected_components
from wordloom.llm.cross_polytope import similar_vectors
from wordloom.llm.groups import block_pairs
from wordloom.llm.hamming_index import _SubstringIndex, nearest_vectors
from wordloom.llm.minmax_duplicates import drop_near_duplicates, near_duplicates
from wordloom.llm.repeated_passages import remove_repeats
from wordloom.llm.suffix_groups import suffix_array

DOCS = "doc_id long, text string, component_id string"


def lowest_linked(nodes, linked):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            found[a] = min([found[a]] + [found[b] for b in nodes if b != a and linked(a, b)])
    return found


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (5, 4)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_two_members_of_a_group_meet_once(spark):
    members = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 99)], "g long, id long")
    rows = block_pairs(members, "g", "id", block_members=8).collect()
    meetings = Counter()
    for pair in {(r["g"], r["left"], r["right"]) for r in rows}:
        inside = [r for r in rows if (r["g"], r["left"], r["right"]) == pair]
        for a in inside:
            for b in inside:
                if a["id"] < b["id"] and {a["block"], b["block"]} == {pair[1], pair[2]}:
                    meetings[a["id"], b["id"]] += 1
    assert len(meetings) == 50 * 49 // 2 and set(meetings.values()) == {1}


def made_up_documents():
    """Invented texts: edited copies, exact copies, white space, nothing at all."""
    draw = random.Random(4)
    base = [[draw.choice(["la", "Lo", "mi", "na", "to", "ré", "su"]) + str(draw.randrange(40)) for _ in range(60)] for _ in range(5)]
    rows = []
    for i in range(60):
        words = list(draw.choice(base))
        for _ in range(draw.randrange(4)):
            words[draw.randrange(60)] = "edit"
        rows.append((i, draw.choice([" ", "\t", "\n "]).join(words), "x"))
    return rows + [(60, None, None), (61, "", ""), (62, " \n", "x"), (63, "One two", "x"), (64, "oNE\ttwo", "x"), (65, "y " * 3000, "x")]


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, size, percent):
    rows = made_up_documents()
    sets = {}
    for i, text, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    linked = lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    want = lowest_linked(list(sets), linked)
    got = near_duplicates(spark.createDataFrame(rows, DOCS), size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_one_document_of_a_group_stays_with_its_columns(spark):
    rows = [(3, "a b c d e f", "p"), (2, "A b c d e f", "q"), (2, "A b c d e f", "q"), (9, "other", "r"), (None, "other", "s"), (None, None, "t")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert Counter(map(tuple, kept.collect())) == Counter([rows[1], *rows[3:]])
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_judged_on_their_own(spark):
    rows = [(5, "a b c d e f", "p"), (5, "g h i j k l", "q"), (5, "g h i j k l", "q"), (5, "m n o p q r", "r")]
    rows += [(3, "A b c d e f", "s"), (9, "G h i j k l", "t"), (None, "a b c d e f", "u")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert Counter(map(tuple, kept.collect())) == Counter([rows[1], rows[3], rows[4], rows[6]])


def test_suffix_arrays_match_sorting():
    draw = random.Random(1)
    for _ in range(2000):
        symbols = [draw.randrange(draw.choice([1, 2, 5])) for _ in range(draw.randrange(30))]
        assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def without_repeats(rows, size):
    """What should remain of each text, by comparing all strings of ``size`` bytes."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[k : k + size] for _, b in texts for k in range(len(b) - size + 1))
    want = Counter()
    for i, data in texts:
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - size + 1):
            if seen[data[k : k + size]] > 1:
                gone[k : k + size] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want[i, len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone) if not g)] += 1
    return want


@pytest.mark.parametrize("core_blocks", [repeated_passages.CORE_BLOCKS, 2])
def test_repeated_strings_match_brute_force(spark, monkeypatch, core_blocks):
    monkeypatch.setattr(repeated_passages, "CORE_BLOCKS", core_blocks)
    monkeypatch.setattr(repeated_passages, "KEY_ROWS", core_blocks)
    draw, size = random.Random(3), 400
    base = ["".join(draw.choice("abé \n") for _ in range(900)) for _ in range(4)]
    # Invented texts: cut-outs of shared passages between noise, periodic texts, exact lengths.
    rows = [
        (i, draw.choice(base)[draw.randrange(300) :][: draw.randrange(350, 700)] + "xy" * draw.randrange(90) + draw.choice(base)[500:])
        for i in range(80)
    ]
    rows += [(900, "a" * 3000), (901, "ab" * 900), (903, None), (904, ""), (905, "z" * 400), (906, "z" * 400), (907, "q" * 400), (906, "z" * 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeats(docs).collect())
    assert got == without_repeats(rows, size)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_a_passage_of_very_many_texts_is_not_sorted_in_one_task(spark, monkeypatch):
    draw = random.Random(8)
    noise = lambda n: "".join(draw.choice("abcdefghij\0") for _ in range(n))
    # Invented texts: one passage between different letters.
    passage, sort = noise(430), repeated_passages._repeated_windows
    rows = [(i, noise(draw.randrange(50)) + passage + noise(draw.randrange(50))) for i in range(1500)]

    def bounded(group):
        _, blocks = np.unique(group.column("core").to_numpy(), return_counts=True)
        assert blocks.max() <= 1024
        return sort(group)

    monkeypatch.setattr(repeated_passages, "_repeated_windows", bounded)
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found)
    assert got == without_repeats(rows, 400)


def test_a_passage_of_very_many_texts_is_not_joined_in_one_task(spark, monkeypatch):
    draw = random.Random(9)
    noise = lambda n: "".join(draw.choice("abcdefghij") for _ in range(n))
    # Invented texts: one passage before different letters.
    passage, store = noise(600), repeated_passages.materialize
    rows = [(i, passage + noise(40)) for i in range(1500)]
    together = []

    def watched(df, purpose):
        if purpose == "repeated-anchors":
            tasks = df.groupBy("anchor", F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"))
            together.extend(r["n"] for r in tasks.collect())
        return store(df, purpose)

    monkeypatch.setattr(repeated_passages, "materialize", watched)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    # Small tables would be broadcast anyway; large ones are not.
    spark.conf.set(threshold, "-1")
    try:
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
        found = remove_repeats(docs).collect()
    finally:
        spark.conf.set(threshold, before)
    assert together and max(together) <= 1024
    got = Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found)
    assert got == without_repeats(rows, 400)


def made_up_vectors():
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 24))
    near = [centres[i % 6] + draw.normal(size=24) * 0.12 * (i % 4) for i in range(90)]
    rows = [(i, v.tolist(), "x") for i, v in enumerate([*near, *draw.normal(size=(60, 24))])]
    odd = [None, [], [0.0] * 24, [1.0, None] * 12, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    return rows, [(1000 + i, v, "x") for i, v in enumerate(odd)]


def test_similar_vectors_match_brute_force(spark):
    rows, odd = made_up_vectors()
    matrix = np.array([v for _, v, _ in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = matrix @ matrix.T >= 0.9
    want = lowest_linked(range(len(rows)), lambda a, b: linked[a, b])
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, node string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in similar_vectors(vectors).collect()}
    expected = {i: (int(linked[i].sum()) - 1, want[i], want[i] == i) for i in range(len(rows))}
    assert got == expected | {i: (0, i, True) for i, _, _ in odd}
    assert similar_vectors(vectors.limit(0)).count() == 0


def test_nearest_vectors_reach_the_recall_and_rank_exactly(spark):
    rows, odd = made_up_vectors()
    matrix = np.array([v for _, v, _ in rows]) * np.linspace(0.5, 2, len(rows))[:, None]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(matrix)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank string")
    got = nearest_vectors(vectors, vectors.where("vec_id % 10 = 0"), k=5).collect()
    products, hits = matrix @ matrix.T, 0
    for i in range(0, len(rows), 10):
        own = sorted((r for r in got if r["query_id"] == i), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [r["score"] for r in own] == pytest.approx(sorted((products[i, r["vec_id"]] for r in own), reverse=True))
        nearest = [j for j in np.argsort(-products[i]).tolist() if j != i][:5]
        hits += len({r["vec_id"] for r in own} & set(nearest))
    assert hits >= 0.9 * 5 * len(range(0, len(rows), 10))
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_vectors(few, few.where("vec_id = 2")).orderBy("rank").collect()] == [(2, 1, 1, 1.0), (2, 2, 3, 1.0)]
    assert nearest_vectors(few.limit(0), few).count() == 0


def test_codes_within_a_radius_are_found_for_many_queries_at_once():
    draws = np.random.default_rng(3)
    centres = draws.integers(0, 1 << 16, (8, 16), dtype=np.uint16)
    flips = np.packbits(draws.random((600, 256)) < 0.1, axis=1).view(np.uint16)
    codes = np.concatenate([centres[draws.integers(0, 8, 600)] ^ flips, centres, centres])
    index, queries = _SubstringIndex(codes), codes[::9]
    # Repeated codes share their values, and each value is kept once.
    assert all(len(values) == len(np.unique(column)) for (values, _), column in zip(index.tables, codes.T))
    differing = np.bitwise_count(queries[:, None, :] ^ codes).sum(axis=2, dtype=int)
    for radius in (0, 7, 15, 16, 40, 61, 108, 130, 255, 256):
        found = list(index.within(queries, radius))
        assert len(found) == len(queries)
        assert all(np.array_equal(rows, np.flatnonzero(near <= radius)) for rows, near in zip(found, differing))
    opposite = _SubstringIndex(np.array([[0] * 16, [65535] * 16], np.uint16))
    assert [rows.tolist() for rows in opposite.within(np.zeros((1, 16), np.uint16), 255)] == [[0]]


def test_shingles_do_not_depend_on_how_texts_are_read(monkeypatch):
    draw = random.Random(9)
    texts = ["".join(draw.choice("aB \té") for _ in range(draw.randrange(120))).encode() for _ in range(60)] + [b"x" * 500, b""]
    raw = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    want = shingles.shingle_hashes(raw, offsets, 3)
    for block in (1, 7, 64):
        monkeypatch.setattr(shingles, "_BLOCK", block)
        shingles._power_table.cache_clear()
        got = shingles.shingle_hashes(raw, offsets, 3)
        assert np.array_equal(got[0], want[0]) and np.array_equal(got[1], want[1])
    monkeypatch.undo()
    shingles._power_table.cache_clear()
