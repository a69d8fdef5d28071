"""Exact duplicates against grouping the texts in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from wordloom.llm.digest_merge import exact_duplicates


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("partitions", [1, 40])
def test_copies_get_one_id(spark, keep, best, partitions):
    texts = ["same"] * 70 + ["Same", "same ", "", "", None, "é", "é", "x" * 300_000, "x" * 300_000]
    rows = [(i * 7 % 101, t, "clash", -1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, run int").repartition(partitions)
    ids = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids[text or ""].append(doc_id)
    got = {r["doc_id"]: r for r in exact_duplicates(docs, keep=keep, fan_in=3).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        group, row = ids[text or ""], got[doc_id]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (best(group), len(group), doc_id == best(group))


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = Counter(tuple(r[:4]) for r in exact_duplicates(docs).collect())
    assert got == {(1, 1, 3, True): 2, (None, 1, 3, False): 1, (None, None, 1, True): 1}
    assert exact_duplicates(docs.limit(0)).count() == 0
