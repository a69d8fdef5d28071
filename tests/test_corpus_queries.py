"""Corpus queries against their DuckDB expected-result SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duck, sf_dir
from wordloom.plans import corpus

QUERIES = [
    "top_10_words",
    "last_10_words",
    "corpus_word_frequency",
    "document_term_counts",
    "word_document_frequency",
    "word_counts_by_lang",
    "top_10_words_per_lang",
    "corpus_snapshot",
    "snapshot_word_frequency",
    "transliterated_text",
    "document_token_counts",
    "document_word_positions",
    "corpus_stop_word_stats",
    "document_stop_word_stats",
    "normalized_stop_lists",
    "document_keywords",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_expected_sql(spark, name, folder):
    data_dir = sf_dir(folder)
    got = getattr(corpus, name)(spark, data_dir).collect()
    expected = duck(data_dir).execute(getattr(corpus, name.upper() + "_SQL")).fetchall()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collocations_match_expected_sql(spark, folder):
    got = corpus.corpus_collocations(spark, sf_dir(folder)).collect()
    # Large terms of opposite sign leave an error of some 1e-9.
    assert_same_rows(got, duck(sf_dir(folder)).execute(corpus.CORPUS_COLLOCATIONS_SQL).fetchall(), digits=6)
    assert folder == "odd" or len(got) > 20


def test_ranks_are_dense_and_ordered(spark):
    rows = corpus.corpus_word_frequency(spark, sf_dir("sf0.01")).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["n"], r["word"]) for r in rows]
    assert keys == sorted(keys)


def test_top_10_is_prefix_of_frequency(spark):
    data_dir = sf_dir("sf0.01")
    top = {(r["rank"], r["word"], r["n"]) for r in corpus.top_10_words(spark, data_dir).collect()}
    freq = corpus.corpus_word_frequency(spark, data_dir).where("rank <= 10").collect()
    assert top == {(r["rank"], r["word"], r["n"]) for r in freq}


def test_document_tokens_words_laws(spark):
    data_dir = sf_dir("odd")
    rows = corpus.document_tokens_words(spark, data_dir).collect()
    counts = {r["file_id"]: r["n_words"] for r in corpus.document_token_counts(spark, data_dir).collect()}
    assert len(rows) == len(counts)
    for r in rows:
        if r["tokens"] is None:
            assert counts[r["file_id"]] is None
            continue
        assert counts[r["file_id"]] == len(r["tokens"])
        for t in r["tokens"]:
            assert t and t == t.upper()
            assert not any(c.isspace() or c in "0123456789.,:;_{}'\"¡!¿?()<>#&/[]-" for c in t)


def test_every_file_with_known_words_has_a_main_topic(spark):
    data_dir = sf_dir("sf0.01")
    found = corpus.corpus_topics(spark, data_dir, topics=4).collect()
    rows = [r for r in found if r["topic"] is not None]
    files = corpus.document_token_counts(spark, data_dir).where("n_words > 500").collect()
    assert {r["file_id"] for r in files} <= {r["file_id"] for r in rows}
    assert len({r["file_id"] for r in rows}) == len(rows)
    assert all(0 <= r["topic"] < 4 and 0.25 <= r["share"] <= 1 and len(r["topic_words"]) == 10 for r in rows)
    every = corpus.document_token_counts(spark, data_dir).select("file_id").collect()
    assert sorted(r["file_id"] for r in found) == sorted(r["file_id"] for r in every)
    assert all(r["share"] == 0 and r["topic_words"] is None for r in found if r["topic"] is None)


def test_files_without_shared_words_have_a_row_without_a_topic(spark):
    # The smallest corpus folders have files with no word that ten files share.
    for folder in ("sf0.001", "odd"):
        files = corpus.document_token_counts(spark, sf_dir(folder)).select("file_id").collect()
        rows = corpus.corpus_topics(spark, sf_dir(folder), topics=2).collect()
        assert sorted(str(r["file_id"]) for r in rows) == sorted(str(r["file_id"]) for r in files)
        assert all((r["topic"] is None) == (r["share"] == 0) for r in rows)


def test_stop_stats_add_up(spark):
    data_dir = sf_dir("odd")
    (s,) = corpus.corpus_stop_word_stats(spark, data_dir).collect()
    assert s["n_tokens"] == s["n_removed"] + s["n_kept"]
    total = corpus.corpus_word_frequency(spark, data_dir).agg({"n": "sum"}).collect()[0][0]
    assert s["n_kept"] == total
