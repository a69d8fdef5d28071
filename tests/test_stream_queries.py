"""Stream queries, as registered: a full replay of the table, compared with SQL."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duck, sf_dir
from wordloom.plans import stream

QUERIES = [
    "top_hashtags",
    "accent_stripped_text",
    "stream_top_words",
    "stream_last_words",
    "stream_word_counts_per_batch",
    "stream_removed_counts",
    "stream_running_word_totals",
    "stream_event_minute_word_counts",
    "stream_clean_tokens",
    "stream_lines_ingest",
    "stream_dedup_lines",
    "stream_dedup_lines_within_delay",
    "stream_hourly_top_hashtags",
    "stream_source_top_words",
    "stream_trending_hashtags",
    "stream_host_sessions",
]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_expected_sql(spark, name):
    data_dir = sf_dir("sf0.01")
    got = getattr(stream, name)(spark, data_dir).collect()
    assert_same_rows(got, duck(data_dir).execute(getattr(stream, name.upper() + "_SQL")).fetchall())


@pytest.mark.parametrize("name", ["top_hashtags", "accent_stripped_text", "stream_removed_counts", "stream_source_top_words"])
def test_matches_expected_sql_on_odd_rows(spark, name):
    data_dir = sf_dir("odd")
    got = getattr(stream, name)(spark, data_dir).collect()
    assert_same_rows(got, duck(data_dir).execute(getattr(stream, name.upper() + "_SQL")).fetchall())
