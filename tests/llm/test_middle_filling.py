"""Texts arranged with the middle last: the rule stated with plain slices, and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re

from wordloom.llm.middle_filling import fill_in_middle, restore_text

TOKENS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    tokens = TOKENS.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(d % (len(tokens) + 1) for d in draws[:2])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return text, "plain", len(tokens), None, None
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if draws[3] % 100 < 80:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(tokens), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(tokens), len(prefix), len(middle)


def test_arranged_texts_follow_the_rule_and_can_be_restored(spark):
    draw = random.Random(3)
    pieces = ["a", "é", "漢字", "😀", " ", "\n", "\t ", " ", "<P", ">", "<", "S>", "M"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(25))) for _ in range(600)]
    texts += ["", None, " ", "word", "  lead", "trail \n", "has <M> mark", "long word " * 200_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    got = restore_text(fill_in_middle(docs)).collect()
    assert len(got) == len(texts) and {r["form"] for r in got} == {"plain", "psm", "spm"}
    for row in got:
        text = texts[row["doc_id"]] or ""
        assert tuple(row[1:-1]) == expected(row["doc_id"], text)
        assert row["restored"] == text


def test_rates_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "one two three"), (7, "one two three"), (7, "one two three")], "doc_id long, text string")
    always = fill_in_middle(docs, moved_percent=100, suffix_first_percent=0).collect()
    assert {r["form"] for r in always} == {"psm"} and len({r["output"] for r in always if r["doc_id"] == 7}) == 1
    assert {r["form"] for r in fill_in_middle(docs, moved_percent=0).collect()} == {"plain"}
    assert restore_text(fill_in_middle(docs.limit(0))).count() == 0
