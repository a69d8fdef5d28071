"""Reports over the last day of a text stream, renewed every hour.

A job keeps a small summary of each hour of arrival.  A report for an hour comes
from the summaries of that hour and the day before it, so its cost does not
depend on how long the stream has run.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordloom.operators.joins import bounded_local
from wordloom.operators.ranking import by_count, top_k_per_group
from wordloom.session import local_frame
from wordloom.sources.tables import spread
from wordloom.streaming.jobs import (
    AVAILABLE_NOW, COMPACT_EVERY, compact_batches, compaction_due, read_batches, stream_writer,
    write_batch,
)
from wordloom.streaming.lines import kept_tokens

HOURS = 24
# Words in the summary of an hour.  A count is too low by at most 1 / 2001 of the hour's words.
SUMMARY_WORDS = 2000

_COUNTS = "hour BIGINT, word STRING, n BIGINT"
_PROGRESS = "latest BIGINT, earliest_negated BIGINT"
_TOP_WORDS = "hour BIGINT, rank INT, word STRING, n_estimate BIGINT"
_TRENDING = "hour BIGINT, rank INT, hashtag STRING, n BIGINT, usual DOUBLE, score DOUBLE"


def start_day_top_words(
    lines: DataFrame, stop: DataFrame, out: str, checkpoint: str, trigger=AVAILABLE_NOW, name=None,
    k: int = 10, summary_words: int = SUMMARY_WORDS, compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """The ``k`` most frequent kept words of the 24 hours up to the end of each hour.

    Each hour keeps at most ``summary_words`` words with counts.  When there are
    more, the count of the first word left out is taken off all others, so what
    is lost is never more than one part in ``summary_words + 1`` of the hour's
    words.  Summaries add up with the same bound, over micro-batches and hours,
    and late lines just count.
    """
    stop = bounded_local(stop)
    spark, root = lines.sparkSession, os.path.join(out, "summaries")

    def summarise(batch: DataFrame, hours: list[int], batch_id: int) -> None:
        counts = kept_tokens(batch, stop, ["hour"]).groupBy("hour", "word").agg(F.count(F.lit(1)).alias("n"))
        known = _newest(read_batches(spark, root, _COUNTS).where(_among(hours) & (F.col("batch_id") < batch_id)))
        total = counts.unionByName(known.select("hour", "word", "n")).groupBy("hour", "word").agg(F.sum("n").alias("n"))
        write_batch(heaviest(total, summary_words), root, batch_id)

    def report(hours: list[int]) -> DataFrame:
        words = _newest(read_batches(spark, root, _COUNTS).where(_among(_before(hours))))
        in_windows = words.select(F.explode(F.sequence("hour", F.col("hour") + HOURS - 1)).alias("hour"), "word", "n")
        totals = in_windows.where(_among(hours)).groupBy("hour", "word").agg(F.sum("n").alias("n_estimate"))
        best = top_k_per_group(totals, k, ["hour"], by_count("n_estimate"))
        return best.select("hour", F.col("rank").cast("int"), "word", "n_estimate")

    tables = {root: (_COUNTS, ["hour"], "latest_group")}
    return _start_hourly_report(lines, out, checkpoint, trigger, name, summarise, report, HOURS - 1, _TOP_WORDS, tables, compact_every)


def heaviest(counts: DataFrame, k: int) -> DataFrame:
    """At most ``k`` words of each hour, with the count of the next one taken off (Misra and Gries)."""
    ranked = top_k_per_group(counts, k + 1, ["hour"], by_count())
    cut = F.coalesce(F.max(F.when(F.col("rank") == k + 1, F.col("n"))).over(Window.partitionBy("hour")), F.lit(0))
    return ranked.withColumn("n", F.col("n") - cut).where("n > 0").select("hour", "word", "n")


def start_trending_hashtags(
    lines: DataFrame, stop: DataFrame, out: str, checkpoint: str, trigger=AVAILABLE_NOW, name=None,
    k: int = 10, compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Each hour's hashtags that are used far more than in an average hour of the day before.

    ``score`` is ``(n - usual) / sqrt(usual + 1)``, where ``usual`` is the use per
    hour over the 24 hours before.
    """
    stop = bounded_local(stop)
    spark, root = lines.sparkSession, os.path.join(out, "partials")

    def summarise(batch: DataFrame, hours: list[int], batch_id: int) -> None:
        tags = kept_tokens(batch, stop, ["hour"]).where(F.col("word").startswith("#"))
        write_batch(tags.groupBy("hour", "word").agg(F.count(F.lit(1)).alias("n")), root, batch_id)

    def report(hours: list[int]) -> DataFrame:
        parts = read_batches(spark, root, _COUNTS).where(_among(_before(hours, HOURS + 1)))
        hourly = parts.groupBy("hour", "word").agg(F.sum("n").alias("n"))
        later = F.explode(F.sequence(F.lit(0), F.lit(HOURS))).alias("later")
        spread_out = hourly.select("hour", "word", "n", later).withColumn("hour", F.col("hour") + F.col("later"))
        now = F.coalesce(F.sum(F.when(F.col("later") == 0, F.col("n"))), F.lit(0))
        past = F.coalesce(F.sum(F.when(F.col("later") > 0, F.col("n"))), F.lit(0))
        used = spread_out.where(_among(hours)).groupBy("hour", F.col("word").alias("hashtag")).agg(
            now.cast("bigint").alias("n"), (past / F.lit(float(HOURS))).alias("usual")
        )
        scored = used.where("n > 0").withColumn("score", F.round((F.col("n") - F.col("usual")) / F.sqrt(F.col("usual") + 1), 9))
        best = top_k_per_group(scored.where("score > 0"), k, ["hour"], by_count("score", "hashtag"))
        return best.select("hour", F.col("rank").cast("int"), "hashtag", "n", "usual", "score")

    tables = {root: (_COUNTS, ["hour", "word"], "sum")}
    return _start_hourly_report(lines, out, checkpoint, trigger, name, summarise, report, HOURS, _TRENDING, tables, compact_every)


def read_day_top_words(spark: SparkSession, out: str) -> DataFrame:
    """``(window_end, rank, word, n_estimate)`` of every hour up to now, the current one included."""
    rows = _read_reports(spark, out, _TOP_WORDS)
    return rows.select(_start_of(F.col("hour") + 1).alias("window_end"), "rank", "word", "n_estimate")


def read_trending_hashtags(spark: SparkSession, out: str) -> DataFrame:
    """``(hour_start, rank, hashtag, n, usual, score)`` of every hour that has a whole day before it."""
    first = -(_progress(spark, out)[1] or 0)
    rows = _read_reports(spark, out, _TRENDING).where(F.col("hour") >= F.lit(first + HOURS))
    return rows.select(_start_of(F.col("hour")).alias("hour_start"), "rank", "hashtag", "n", "usual", "score")


def _start_hourly_report(
    lines: DataFrame, out: str, checkpoint: str, trigger, name,
    summarise: Callable[[DataFrame, list[int], int], None], report: Callable[[list[int]], DataFrame],
    reach: int, schema: str, tables: dict[str, tuple[str, list[str], str]], compact_every: int | None,
) -> StreamingQuery:
    """Summarise the hours of each micro-batch and renew the reports that depend on them.

    ``reach`` is the number of later hours whose reports a line changes.  Hours
    count from the epoch.  An hour's report is written to ``out/reports`` once a
    line has arrived after its end, and again when a late line changes it;
    readers take the newest.  The report of the hour that is still open goes to
    ``out/open``, which the next micro-batch replaces.
    """
    spark = lines.sparkSession
    hourly = lines.select(F.floor(F.unix_seconds("received_at") / 3600).alias("hour"), "value").where("hour IS NOT NULL")
    reports, progress = os.path.join(out, "reports"), os.path.join(out, "progress")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()
        try:
            touched = sorted(r["hour"] for r in batch.select("hour").distinct().collect())
            before = _progress(spark, out, batch_id)[0]
            summarise(batch, touched, batch_id)
        finally:
            batch.unpersist()
        write_batch(local_frame(spark, [(touched[-1], -touched[0])] if touched else [], _PROGRESS), progress, batch_id)
        if not touched:
            return
        latest = max(touched[-1], before if before is not None else touched[-1])
        due = {h + later for h in touched for later in range(reach + 1)}
        if before is not None:
            due |= set(range(before, latest))
        for hours, root in ((sorted(h for h in due if h < latest), reports), ([latest], os.path.join(out, "open"))):
            # A row without a rank stands for the hour itself, so that a report left empty replaces an older one.
            marks = local_frame(spark, [(h,) for h in hours], "hour BIGINT")
            write_batch(report(hours).unionByName(marks, allowMissingColumns=True), root, batch_id)
        if compaction_due(batch_id, compact_every):
            for root, (columns, keys, how) in tables.items():
                compact_batches(spark, root, columns, keys, how, batch_id)
            compact_batches(spark, progress, _PROGRESS, [], "max", batch_id)
            for name in ("reports", "open"):
                compact_batches(spark, os.path.join(out, name), schema, ["hour"], "latest_group", batch_id)

    return stream_writer(hourly, checkpoint, trigger, name).foreachBatch(process).start()


def _progress(spark: SparkSession, out: str, before: int | None = None) -> tuple[int | None, int | None]:
    """Latest hour seen and the negated earliest one, by the micro-batches before one."""
    rows = read_batches(spark, os.path.join(out, "progress"), _PROGRESS)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    return tuple(rows.agg(F.max("latest"), F.max("earliest_negated")).first())


def _read_reports(spark: SparkSession, out: str, schema: str) -> DataFrame:
    latest = _progress(spark, out)[0]
    closed = read_batches(spark, os.path.join(out, "reports"), schema)
    still_open = read_batches(spark, os.path.join(out, "open"), schema).where(F.col("hour") == F.lit(latest))
    return _newest(closed.unionByName(still_open)).where("rank IS NOT NULL").drop("batch_id")


def _newest(rows: DataFrame) -> DataFrame:
    """Each hour's rows from the last micro-batch that wrote any for it."""
    newest = F.max("batch_id").over(Window.partitionBy("hour"))
    return rows.withColumn("_newest", newest).where("batch_id = _newest").drop("_newest")


def _among(hours: Iterable[int]) -> Column:
    return F.col("hour").isin(list(hours))


def _before(hours: list[int], n: int = HOURS) -> list[int]:
    """``hours`` and those before them, ``n`` in all for each."""
    return sorted({h - back for h in hours for back in range(n)})


def _start_of(hour) -> Column:
    return F.timestamp_seconds(hour * 3600)
