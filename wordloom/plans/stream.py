"""Stream queries: each replays ``stream_lines`` through its streaming job.

A query starts the job on the table as a file stream, lets it process all
available input (``availableNow``), and returns the job's result table.  Output
and checkpoint folders are new folders under the session's shared checkpoint
folder, so every call is an independent run.  The ``*_SQL`` constants state
the final results in DuckDB SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.frequency import count_words, kept_words
from wordloom.operators.ranking import by_count, top_k, top_k_per_group
from wordloom.operators.stopwords import normalize_stop_list
from wordloom.plans.duckdb_text import hashtag_tokens_sql, stop_list_sql, strip_accents_sql
from wordloom.functions.text import strip_accents
from wordloom.session import work_dir
from wordloom.sources.tables import LINE_DELIVERY_SCHEMA, STREAM_LINE_SCHEMA, read_table
from wordloom.streaming import hourly, jobs, sessions
from wordloom.streaming.lines import read_line_stream, stream_source_path


def stream_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``stream`` list normalised with the ``hashtags`` profile."""
    return normalize_stop_list(read_table(spark, data_dir, "stop_words"), "hashtags", "stream")


def _run(
    spark: SparkSession, data_dir: str, purpose: str, start, *args, table="stream_lines", schema=STREAM_LINE_SCHEMA, **kwargs
) -> str:
    root = work_dir(spark, purpose)
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    lines = read_line_stream(spark, stream_source_path(data_dir, table), schema=schema)
    query = start(lines, *args, out, checkpoint, **kwargs)
    query.awaitTermination()
    return out


def _batch_stats(spark: SparkSession, data_dir: str, *reports: str) -> str:
    stop = stream_stop_words(spark, data_dir)
    return _run(spark, data_dir, "batch-word-stats", jobs.start_batch_word_stats, stop, reports=reports)


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 kept words of every 5-second batch of arrival time."""
    return jobs.read_report(spark, _batch_stats(spark, data_dir, "top_words"), "top_words")


def stream_last_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 lexically last kept words of every 5-second batch."""
    return jobs.read_report(spark, _batch_stats(spark, data_dir, "last_words"), "last_words")


def stream_word_counts_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept-word counts within every 5-second batch."""
    return jobs.read_batch_word_counts(spark, _batch_stats(spark, data_dir))


def stream_removed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop words removed per 5-second batch, with the running total."""
    return jobs.read_removed_hours(spark, _batch_stats(spark, data_dir, "removed_hours"))


def stream_running_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run(spark, data_dir, "running-totals", jobs.start_running_word_totals, stream_stop_words(spark, data_dir))
    return jobs.read_running_word_totals(spark, out)


def stream_event_minute_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run(
        spark, data_dir, "event-minutes", jobs.start_event_minute_word_counts, stream_stop_words(spark, data_dir)
    )
    return jobs.read_event_minute_word_counts(spark, out)


def stream_clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run(spark, data_dir, "clean-tokens", jobs.start_clean_tokens, stream_stop_words(spark, data_dir))
    return spark.read.parquet(out).select("line_id", "pos", "word")


def stream_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run(spark, data_dir, "ingest", jobs.start_line_ingest)
    return jobs.read_line_table(spark, out)


def stream_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run(spark, data_dir, "dedup", jobs.start_dedup_lines)
    return jobs.read_line_table(spark, out)


def stream_dedup_lines_within_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries without those that repeat a line within ten minutes of its last kept one."""
    out = _run(
        spark, data_dir, "dedup-within-delay", jobs.start_dedup_within_delay,
        table="line_deliveries", schema=LINE_DELIVERY_SCHEMA, delay_seconds=600,
    )
    return jobs.read_kept_deliveries(spark, out)


def stream_hourly_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 hashtags per hour of arrival; open hours are flushed at the end."""
    out = _run(spark, data_dir, "hourly-hashtags", jobs.start_hourly_hashtags, stream_stop_words(spark, data_dir))
    jobs.emit_hours(spark, out)
    return jobs.read_hourly_hashtags(spark, out)


def stream_day_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 words of the 24 hours up to the end of each hour, from bounded summaries."""
    out = _run(spark, data_dir, "day-top-words", hourly.start_day_top_words, stream_stop_words(spark, data_dir))
    return hourly.read_day_top_words(spark, out)


def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags used far more in an hour than in an average hour of the day before."""
    out = _run(spark, data_dir, "trending-hashtags", hourly.start_trending_hashtags, stream_stop_words(spark, data_dir))
    return hourly.read_trending_hashtags(spark, out)


def stream_window_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 words per closed 5-second event-time window (10 minutes lateness)."""
    out = _run(spark, data_dir, "window-top-words", jobs.start_window_top_words, stream_stop_words(spark, data_dir))
    return jobs.read_window_top_words(spark, out)


def stream_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of lines of each collector host, ended by a pause of more than five minutes."""
    out = _run(spark, data_dir, "host-sessions", sessions.start_host_sessions)
    return sessions.read_host_sessions(spark, out)


# ---------------------------------------------------------------- batch queries over the stream table


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most used hashtags over the whole stream table."""
    lines = read_table(spark, data_dir, "stream_lines", spread_out=True).select("value")
    words = kept_words(lines, "value", "hashtags", stream_stop_words(spark, data_dir))
    counts = count_words(words.where(F.col("word").startswith("#"))).withColumnRenamed("word", "hashtag")
    best = top_k(counts, 20, by_count("n", "hashtag"))
    return best.select(F.col("rank").cast("int"), "hashtag", "n")


def accent_stripped_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stream line with its diacritics removed, one row per line id."""
    lines = read_table(spark, data_dir, "stream_lines", spread_out=True).select("line_id", "value").distinct()
    return lines.select("line_id", strip_accents(F.col("value")).alias("text"))


# ---------------------------------------------------------------- expected-result SQL

_STREAM_STOP = stop_list_sql("stream", "hashtags")

_STREAM_TOKENS = f"""
(SELECT line_id, received_at, event_at, t.pos::INTEGER AS pos, t.word
 FROM (SELECT line_id, received_at, event_at, {hashtag_tokens_sql('value')} AS toks FROM stream_lines) s,
      LATERAL (SELECT unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS pos) t)
"""

_KEPT = f"(SELECT * FROM {_STREAM_TOKENS} WHERE word NOT IN (SELECT word FROM {_STREAM_STOP}))"

_BATCH = "to_timestamp(floor(epoch_us(received_at) / 5000000) * 5)"

STREAM_WORD_COUNTS_PER_BATCH_SQL = f"""
SELECT {_BATCH} AS batch_start, word, count(*)::BIGINT AS n FROM {_KEPT} GROUP BY 1, 2
"""

STREAM_TOP_WORDS_SQL = f"""
SELECT batch_start, rank::INTEGER AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, word) AS rank
  FROM ({STREAM_WORD_COUNTS_PER_BATCH_SQL})) WHERE rank <= 10
"""

STREAM_LAST_WORDS_SQL = f"""
SELECT batch_start, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY word DESC) AS k
  FROM ({STREAM_WORD_COUNTS_PER_BATCH_SQL})) WHERE k <= 10
"""

STREAM_REMOVED_COUNTS_SQL = f"""
WITH t AS (SELECT {_BATCH} AS batch_start, word FROM {_STREAM_TOKENS}),
     lines AS (SELECT DISTINCT {_BATCH} AS batch_start FROM stream_lines),
     r AS (SELECT batch_start, count(*) AS n FROM t WHERE word IN (SELECT word FROM {_STREAM_STOP}) GROUP BY 1),
     b AS (SELECT l.batch_start, coalesce(r.n, 0)::BIGINT AS n_removed FROM lines l LEFT JOIN r USING (batch_start))
SELECT batch_start, n_removed,
       sum(n_removed) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS n_removed_total
FROM b
"""

STREAM_RUNNING_WORD_TOTALS_SQL = f"SELECT word, count(*)::BIGINT AS n FROM {_KEPT} GROUP BY word"

STREAM_EVENT_MINUTE_WORD_COUNTS_SQL = f"""
SELECT date_trunc('minute', event_at) AS window_start, word, count(*)::BIGINT AS n
FROM {_KEPT} WHERE event_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_CLEAN_TOKENS_SQL = f"SELECT line_id, pos, word FROM {_KEPT}"

STREAM_LINES_INGEST_SQL = "SELECT line_id, received_at, event_at, source, file_name, value FROM stream_lines"

STREAM_DEDUP_LINES_SQL = """
SELECT DISTINCT line_id, received_at, event_at, source, file_name, value FROM stream_lines
"""

STREAM_DEDUP_LINES_WITHIN_DELAY_SQL = """
WITH RECURSIVE kept AS (
  SELECT line_id, min({'t': delivered_at, 'id': delivery_id}) AS first FROM line_deliveries GROUP BY line_id
  UNION ALL
  SELECT d.line_id, min({'t': d.delivered_at, 'id': d.delivery_id})
  FROM kept k JOIN line_deliveries d ON d.line_id = k.line_id AND d.delivered_at > k.first.t + INTERVAL 10 MINUTE
  GROUP BY d.line_id)
SELECT d.delivery_id, d.line_id, d.delivered_at, d.source, d.value
FROM line_deliveries d JOIN kept k ON d.delivery_id = k.first.id
"""

STREAM_HOURLY_TOP_HASHTAGS_SQL = f"""
SELECT hour_start, rank::INTEGER AS rank, hashtag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, hashtag) AS rank FROM (
    SELECT date_trunc('hour', received_at) AS hour_start, word AS hashtag, count(*)::BIGINT AS n
    FROM {_KEPT} WHERE starts_with(word, '#') GROUP BY 1, 2)) WHERE rank <= 10
"""

STREAM_TRENDING_HASHTAGS_SQL = f"""
WITH u AS (SELECT date_trunc('hour', received_at) AS hour_start, word AS hashtag, count(*)::BIGINT AS n
           FROM {_KEPT} WHERE starts_with(word, '#') GROUP BY 1, 2),
     s AS (SELECT *, coalesce((SELECT sum(p.n) FROM u p WHERE p.hashtag = u.hashtag AND p.hour_start < u.hour_start
                               AND p.hour_start >= u.hour_start - INTERVAL 24 HOUR), 0) / 24.0::DOUBLE AS usual FROM u),
     r AS (SELECT *, round((n - usual) / sqrt(usual + 1), 9) AS score FROM s
           WHERE hour_start >= (SELECT date_trunc('hour', min(received_at)) FROM stream_lines) + INTERVAL 24 HOUR)
SELECT hour_start, rank::INTEGER AS rank, hashtag, n, usual, score FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY score DESC, hashtag) AS rank FROM r WHERE score > 0)
WHERE rank <= 10
"""

STREAM_HOST_SESSIONS_SQL = """
WITH l AS (SELECT DISTINCT line_id, source, received_at FROM stream_lines WHERE received_at IS NOT NULL),
     g AS (SELECT *, coalesce(received_at > lag(received_at) OVER w + INTERVAL 5 MINUTE, true)::INTEGER AS fresh
           FROM l WINDOW w AS (PARTITION BY source ORDER BY received_at, line_id)),
     s AS (SELECT *, sum(fresh) OVER (PARTITION BY source ORDER BY received_at, line_id ROWS UNBOUNDED PRECEDING) AS k FROM g)
SELECT source, min(received_at) AS session_start, max(received_at) AS last_line_at, count(*)::BIGINT AS n_lines
FROM s GROUP BY source, k
HAVING max(received_at) + INTERVAL 15 MINUTE <= (SELECT max(received_at) FROM stream_lines)
"""

TOP_HASHTAGS_SQL = f"""
SELECT rank::INTEGER AS rank, hashtag, n FROM (
  SELECT word AS hashtag, count(*)::BIGINT AS n, row_number() OVER (ORDER BY count(*) DESC, word) AS rank
  FROM {_KEPT} WHERE starts_with(word, '#') GROUP BY word) WHERE rank <= 20
"""

ACCENT_STRIPPED_TEXT_SQL = f"SELECT DISTINCT line_id, {strip_accents_sql('value')} AS text FROM stream_lines"


def stream_source_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent kept words sent by each collector host.

    One host sends a large share of all lines; counting per ``(source, word)``
    is combined inside each task, and the per-host ranking keeps only ``k``
    rows per host and task before the final shuffle.
    """
    lines = read_table(spark, data_dir, "stream_lines", spread_out=True).select("source", "value")
    words = kept_words(lines, "value", "hashtags", stream_stop_words(spark, data_dir), keep=["source"])
    best = top_k_per_group(count_words(words, ["source"]), k, ["source"], by_count())
    return best.select("source", F.col("rank").cast("int"), "word", "n")


STREAM_SOURCE_TOP_WORDS_SQL = f"""
SELECT source, rank::INTEGER AS rank, word, n FROM (
  SELECT source, word, count(*)::BIGINT AS n,
         row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, word) AS rank
  FROM (SELECT s.source, t.word FROM {_KEPT} t JOIN (SELECT DISTINCT line_id, source FROM stream_lines) s USING (line_id))
  GROUP BY source, word) WHERE rank <= 10
"""
