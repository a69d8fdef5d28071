"""Physical-plan properties the queries rely on to scale."""

from __future__ import annotations

import pytest

from oracle import sf_dir
from wordloom.plans import QUERIES


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


TEXT_QUERIES = [
    "top_10_words",
    "word_counts_by_lang",
    "document_term_counts",
    "top_hashtags",
    "descript_tokens",
    "crime_vocabulary",
]


@pytest.mark.parametrize("name", TEXT_QUERIES)
def test_no_python_evaluation(spark, name):
    plan = plan_text(QUERIES[name](spark, sf_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_stop_words_are_removed_with_a_broadcast_join(spark):
    plan = plan_text(QUERIES["top_10_words"](spark, sf_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "TakeOrderedAndProject" in plan


def test_word_count_has_one_shuffle_of_tokens(spark):
    from wordloom.plans import corpus

    plan = plan_text(corpus.corpus_word_counts(spark, sf_dir("sf0.01")))
    # One shuffle by word for the counts; the others are the scan spread and the
    # small stop-list side (its distinct and its broadcast).
    assert plan.count("hashpartitioning(word") == 2
    assert "partial_count" in plan


@pytest.mark.parametrize("name", ["top_10_words_per_lang", "corpus_snapshot", "stream_source_top_words", "category_top_terms"])
def test_group_limits_run_before_the_shuffle(spark, name):
    plan = plan_text(QUERIES[name](spark, sf_dir("sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_text(QUERIES["wednesday_reports"](spark, sf_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(day_of_week), EqualTo(day_of_week,Wednesday)]" in plan
    plan = plan_text(QUERIES["top_10_words"](spark, sf_dir("sf0.01")))
    assert "ReadSchema: struct<body:string>" in plan
