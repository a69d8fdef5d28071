"""Properties of the text profiles, checked on generated strings.

Each example is a batch of strings evaluated in one Spark job and compared
with a plain-Python statement of the same rules.
"""

from __future__ import annotations

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordloom.functions.text import strip_accents, transliterate, word_tokens, hashtag_tokens
from wordloom.operators.frequency import stop_word_stats, word_count

ALPHABET = (
    "abcxyzABCXYZ0123456789 \t\r\n  ﻿.,:;_{}'\"¡!¿?()<>#&/[]-+%€«»º²"
    "áéíóúüñçÁÉÍÓÚÜÑÇàèâêôãõßẞæÆœŒøØłŁ‘’“”–—ĀǅǄ"
    "ÅḀẠỳ́é日本語Ωπ😀"
)
texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=40)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

EXTRA = {"ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "‘": "'", "’": "'",
         "“": '"', "”": '"', "–": "-", "—": "-", " ": " ", "﻿": ""}
SPLIT_PUNCT = set(".,:;_{}'\"¡!¿?()<>#&/[]-0123456789")


def py_translit(s: str) -> str:
    out = []
    for ch in s:
        if ch in EXTRA:
            out.append(EXTRA[ch])
            continue
        d = unicodedata.normalize("NFD", ch)
        if len(d) > 1 and d[0].isascii() and d[0].isalpha() and all(unicodedata.category(m).startswith("M") for m in d[1:]):
            out.append(d[0])
        else:
            out.append(ch)
    return "".join(out)


def py_strip(s: str) -> str:
    d = unicodedata.normalize("NFD", s)
    return unicodedata.normalize("NFC", "".join(c for c in d if unicodedata.category(c) != "Mn"))


def is_space(ch: str) -> bool:
    return ch in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85" or unicodedata.category(ch) in ("Zs", "Zl", "Zp")


def py_words(s: str) -> list[str]:
    tokens, cur = [], []
    for ch in py_translit(s).upper():
        if is_space(ch) or ch in SPLIT_PUNCT:
            if cur:
                tokens.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur:
        tokens.append("".join(cur))
    return tokens


def py_hashtags(s: str) -> list[str]:
    tokens, cur = [], []
    for ch in py_strip(s).lower():
        if ch.isascii() and (ch.isalnum() or ch in "#_"):
            cur.append(ch)
        else:
            if cur:
                tokens.append("".join(cur))
            cur = []
    if cur:
        tokens.append("".join(cur))
    return tokens


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id BIGINT, text STRING")


@SETTINGS
@given(values=texts)
def test_profiles_match_plain_python(spark, values):
    rows = _frame(spark, values).select(
        "id",
        transliterate("text").alias("t"),
        strip_accents("text").alias("s"),
        word_tokens("text").alias("w"),
        hashtag_tokens("text").alias("h"),
    ).collect()
    for r in rows:
        v = values[r["id"]]
        assert r["t"] == py_translit(v)
        assert r["s"] == py_strip(v)
        assert r["w"] == py_words(v)
        assert r["h"] == py_hashtags(v)


@SETTINGS
@given(values=texts)
def test_folding_is_idempotent(spark, values):
    df = _frame(spark, values)
    rows = df.select(
        (transliterate(transliterate("text")) == transliterate("text")).alias("t"),
        (strip_accents(strip_accents("text")) == strip_accents("text")).alias("s"),
    ).collect()
    assert all(r["t"] and r["s"] for r in rows)


@SETTINGS
@given(values=texts, stops=st.lists(st.sampled_from(["a", "de", "la", "X", "Á", "#"]), max_size=4))
def test_counts_add_up_and_ignore_partitioning(spark, values, stops):
    df = _frame(spark, values)
    stop = spark.createDataFrame([(w.upper(),) for w in stops] + [("ZZZ",)], "word STRING")
    one = sorted(tuple(r) for r in word_count(df.coalesce(1), "text", "words", stop).collect())
    many = sorted(tuple(r) for r in word_count(df.repartition(7), "text", "words", stop).collect())
    assert one == many
    stats = stop_word_stats(df, "text", "words", stop).collect()
    if stats:
        (s,) = stats
        assert s["n_tokens"] == s["n_removed"] + s["n_kept"]
        assert s["n_kept"] == sum(n for _, n in one)
        assert s["n_tokens"] == sum(len(py_words(v)) for v in values if v is not None)


def test_ascii_is_unchanged(spark):
    ascii_text = "".join(chr(c) for c in range(32, 127))
    (r,) = spark.createDataFrame([(ascii_text,)], "text STRING").select(
        transliterate("text").alias("t"), strip_accents("text").alias("s")
    ).collect()
    assert r["t"] == ascii_text and r["s"] == ascii_text


def test_null_text_stays_null(spark):
    (r,) = spark.createDataFrame([(None,)], "text STRING").select(
        transliterate("text").alias("t"), word_tokens("text").alias("w"), F.lit(1).alias("one")
    ).collect()
    assert r["t"] is None and r["w"] is None


def test_every_code_point_loses_its_accents(spark):
    points = [c for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    # A letter on each side keeps the characters apart, and a bar marks the end.
    chunks = [points[i : i + 4096] for i in range(0, len(points), 4096)]
    rows = [(k, "".join(f"x{chr(c)}|" for c in chunk)) for k, chunk in enumerate(chunks)]
    got = spark.createDataFrame(rows, "k INT, s STRING").select("k", strip_accents("s").alias("s")).collect()
    expected = {k: "".join(f"x{py_strip(chr(c))}|" for c in chunk) for k, chunk in enumerate(chunks)}
    assert {r["k"]: r["s"] for r in got} == expected
