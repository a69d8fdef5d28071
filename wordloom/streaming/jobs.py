"""Streaming jobs and the readers of their output tables.

Each ``start_*`` function takes a streaming DataFrame of lines, starts a query
that checkpoints into ``checkpoint`` and writes under ``out``, and returns the
``StreamingQuery``.  Each ``read_*`` function turns the output folder into the
job's result table with a batch read.

``trigger`` is ``{"availableNow": True}`` to process what has arrived and stop
(replays, tests, scheduled runs) or ``{"processingTime": "5 seconds"}`` for a
continuously running job.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from wordloom.operators.joins import bounded_broadcast, bounded_local
from wordloom.operators.ranking import by_count, top_k_per_group
from wordloom.session import local_frame
from wordloom.sources.tables import LINE_DELIVERY_SCHEMA, STREAM_LINE_SCHEMA, spread
from wordloom.streaming.lines import batch_start, flagged_tokens, kept_tokens
from wordloom.streaming.range_sums import RANGE_SCHEMA, hour_of, range_sums, totals_before

AVAILABLE_NOW = {"availableNow": True}
BATCH_SECONDS = 5
# How long a delivered line counts as a repeat, and how long a delivery may be overtaken by others.
DELAY_SECONDS = 600
ALLOWANCE_SECONDS = 3600

_MICROS = 1_000_000
_HOUR = 3600 * _MICROS


def stream_writer(df: DataFrame, checkpoint: str, trigger: dict, name: str | None):
    w = df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
    return w.queryName(name) if name else w


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``root/batch_id=N``, replacing a previous
    attempt of the same micro-batch."""
    df.write.mode("overwrite").parquet(os.path.join(root, f"batch_id={batch_id}"))
    _own_folders.setdefault(root, set()).add(f"batch_id={batch_id}")


# Folders of micro-batches and compactions that this process wrote, by table.  No others are ever removed.
_own_folders: dict[str, set[str]] = {}


def remove_folded(spark: SparkSession, root: str, upto: int) -> None:
    """Delete the folders under ``root`` that hold micro-batches up to ``upto``, if this process wrote them.

    To be called once no reader needs them: what they held is part of a newer folder.
    """
    jvm = spark.sparkContext._jvm
    own = _own_folders.get(root, set())
    for name in [n for n in own if int(n.partition("=")[2]) <= upto]:
        path = jvm.org.apache.hadoop.fs.Path(os.path.join(root, name))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        own.discard(name)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """``path`` read with ``schema``, or an empty table if nothing was written there."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path now, so a missing folder is caught here
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return local_frame(spark, [], schema)
        raise


# Micro-batches between compactions of a job's per-batch output folders.
COMPACT_EVERY = 500


def compacted_root(root: str) -> str:
    return root.rstrip("/") + ".compacted"


def latest_compaction(spark: SparkSession, root: str) -> int | None:
    """Highest ``N`` of a finished compaction ``<root>.compacted/upto=N``.

    Lists one folder of the shared file system; a compaction counts only once
    its write has committed (``_SUCCESS``).
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(compacted_root(root))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    done = [
        int(st.getPath().getName()[len("upto="):])
        for st in fs.listStatus(path)
        if st.getPath().getName().startswith("upto=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    return max(done) if done else None


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All micro-batch outputs under ``root`` (empty if none was written).

    When a compaction exists, its rows stand for every micro-batch up to its
    ``N`` (tagged ``batch_id = N``) and only later batch folders are read; the
    filter on the ``batch_id`` partition column prunes the older folders.
    """
    parts = read_parquet_or_empty(spark, root, schema + ", batch_id BIGINT")
    upto = latest_compaction(spark, root)
    if upto is None:
        return parts
    compacted = spark.read.schema(schema).parquet(f"{compacted_root(root)}/upto={upto}")
    return compacted.withColumn("batch_id", F.lit(upto).cast("bigint")).unionByName(
        parts.where(F.col("batch_id") > F.lit(upto))
    )


def compact_batches(
    spark: SparkSession, root: str, schema: str, keys: list[str], how: str, before: int | None = None
) -> None:
    """Fold the micro-batch outputs under ``root`` into ``<root>.compacted/upto=N``.

    Only batches before ``before`` are folded (a job compacts during micro-batch
    ``before``, whose own output stays a separate folder), so ``N`` is the
    newest folded batch.

    ``how`` says how rows of one key combine: ``sum`` (partial counts),
    ``latest`` (published updates: the newest row per key), ``max`` (progress
    marks) or ``latest_group`` (emissions: every row of the newest batch per
    key).  Readers of the output give the same result before and after.  A
    re-run of the same micro-batch rewrites the same compaction.

    Folders that the previous compaction had folded already are deleted: a reader
    that is still at work may need that compaction and what came later, but
    nothing older.  So a table's folders stay few however long its job runs.
    """
    previous = latest_compaction(spark, root)
    rows = read_batches(spark, root, schema)
    if before is not None:
        rows = rows.where(F.col("batch_id") < F.lit(before))
    upto = rows.agg(F.max("batch_id")).first()[0]
    if upto is None or upto == previous:
        return
    values = [c.split()[0] for c in schema.split(",") if c.split()[0] not in keys]
    if how == "sum":
        out = rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in values])
    elif how == "max":
        out = rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in values])
    elif how == "latest":
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        out = latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    elif how == "latest_group":
        newest = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
        out = rows.join(newest, [*keys, "batch_id"]).drop("batch_id")
    else:
        raise ValueError(f"unknown compaction {how!r}")
    cols = [c.split()[0] for c in schema.split(",")]
    out.select(*cols).write.mode("overwrite").parquet(f"{compacted_root(root)}/upto={upto}")
    _own_folders.setdefault(compacted_root(root), set()).add(f"upto={upto}")
    if previous is not None:
        remove_folded(spark, root, previous)
        remove_folded(spark, compacted_root(root), previous - 1)


def compaction_due(batch_id: int, every: int | None) -> bool:
    return bool(every) and batch_id > 0 and batch_id % every == 0


# ---------------------------------------------------------------- stateless


def start_line_ingest(lines: DataFrame, out: str, checkpoint: str, trigger=AVAILABLE_NOW, name=None) -> StreamingQuery:
    """Land every line unchanged in a Parquet table partitioned by received day."""
    dated = lines.withColumn("received_day", F.to_date("received_at"))
    w = stream_writer(dated, checkpoint, trigger, name).format("parquet").partitionBy("received_day")
    return w.outputMode("append").start(out)


def read_line_table(spark: SparkSession, out: str) -> DataFrame:
    cols = ["line_id", "received_at", "event_at", "source", "file_name", "value"]
    return spark.read.schema(STREAM_LINE_SCHEMA).parquet(out).select(*cols)


def start_clean_tokens(
    lines: DataFrame, stop: DataFrame, out: str, checkpoint: str, trigger=AVAILABLE_NOW, name=None
) -> StreamingQuery:
    """Append ``(line_id, pos, word)`` for every kept token as lines arrive."""
    stop = bounded_local(stop)
    toks = kept_tokens(lines, stop, ["line_id"])
    return stream_writer(toks, checkpoint, trigger, name).format("parquet").outputMode("append").start(out)


# ---------------------------------------------------------------- stateful


def start_dedup_lines(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    trigger=AVAILABLE_NOW,
    name=None,
    salt_buckets: int = 16,
) -> StreamingQuery:
    """Append the first delivery of every ``line_id``; later copies are dropped.

    Seen ids live in the checkpointed state store without expiry, because a
    copy may arrive arbitrarily late; use the RocksDB state store provider so
    the state spills to local disk and is checkpointed incrementally.

    A line delivered very many times would send every copy to one task, so
    deduplication runs in two stateful stages: first on ``(line_id, salt)``,
    with the salt a seeded uniform draw over ``salt_buckets`` values (stable
    when a micro-batch is replayed, because its input splits are), which
    spreads the copies of a hot id over that many tasks; then on ``line_id``,
    which receives at most ``salt_buckets`` copies of an id per micro-batch.
    Only redelivered ids take more than one salt value, so the first stage's
    state stays close to the number of distinct ids.  ``salt_buckets=1``
    deduplicates in a single stage.
    """
    if salt_buckets > 1:
        salted = lines.withColumn("_salt", (F.rand(7) * salt_buckets).cast("int"))
        firsts = salted.dropDuplicates(["line_id", "_salt"]).dropDuplicates(["line_id"]).drop("_salt")
    else:
        firsts = lines.dropDuplicates(["line_id"])
    return stream_writer(firsts, checkpoint, trigger, name).format("parquet").outputMode("append").start(out)


def start_dedup_within_delay(
    deliveries: DataFrame, out: str, checkpoint: str, trigger=AVAILABLE_NOW, name=None,
    delay_seconds: int = DELAY_SECONDS, allowance_seconds: int = ALLOWANCE_SECONDS,
) -> StreamingQuery:
    """Append deliveries, without those that repeat a line soon after it was kept.

    A delivery is dropped if it comes at most ``delay_seconds`` after the last
    kept one of its ``line_id``; dropped ones do not extend the delay.

    Deliveries may arrive out of order.  Each waits until one has arrived that
    is ``allowance_seconds`` younger, and is then decided in order of
    ``delivered_at``, so micro-batches and the order of arrival do not change
    the result.  One that arrives even later is dropped if a newer delivery of
    its line was kept within the last delay, and decided at once otherwise.

    Each micro-batch sorts its ripe deliveries by line and time and passes over
    them once, so a line delivered very many times needs no more memory than
    others.  What the next one must know is written beside the output, and only
    the newest two such folders stay: the deliveries that wait, and the lines
    kept so recently that a repeat may still come.  :func:`read_kept_deliveries`
    decides the waiting ones as if the input had ended.
    """
    spark = deliveries.sparkSession
    waiting_root = _waiting_root(out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("kept", F.lit(False))
        if batch_id > 0:
            before = os.path.join(waiting_root, f"batch_id={batch_id - 1}")
            rows = rows.unionByName(spark.read.schema(_WAITING).parquet(before))
        rows = rows.persist()
        decided = None
        try:
            time = F.unix_micros("delivered_at")
            horizon = (rows.agg(F.max(time)).first()[0] or 0) - allowance_seconds * _MICROS
            ripe = F.col("kept") | F.coalesce(time <= horizon, F.lit(True))
            decided = _outside_delay(rows.where(ripe), delay_seconds).persist()
            write_batch(decided.where(~F.col("kept")).drop("kept"), out, batch_id)
            last = decided.groupBy("line_id").agg(F.max("delivered_at").alias("delivered_at"), F.lit(True).alias("kept"))
            open_lines = last.where(time >= horizon - delay_seconds * _MICROS)
            waiting = rows.where(~ripe).unionByName(open_lines, allowMissingColumns=True)
            write_batch(waiting, waiting_root, batch_id)
        finally:
            rows.unpersist()
            if decided is not None:
                decided.unpersist()
        remove_folded(spark, waiting_root, batch_id - 2)

    return stream_writer(deliveries, checkpoint, trigger, name).foreachBatch(publish).start()


def _waiting_root(out: str) -> str:
    return out.rstrip("/") + ".waiting"


def _outside_delay(rows: DataFrame, delay_seconds: int) -> DataFrame:
    """``rows`` without those within the delay after the last kept one of their line.

    Rows marked ``kept`` were kept before: at most one of each line, which comes
    first.
    """
    timed = rows.withColumn("_micros", F.coalesce(F.unix_micros("delivered_at"), F.lit(0)))
    ordered = timed.repartition("line_id").sortWithinPartitions("line_id", F.desc("kept"), "_micros", "delivery_id")
    delay = delay_seconds * _MICROS
    return ordered.mapInArrow(lambda batches: _pass_over(batches, delay), ordered.schema).drop("_micros")


def _pass_over(batches: Iterator[pa.RecordBatch], delay: int) -> Iterator[pa.RecordBatch]:
    line, last = object(), 0
    for batch in batches:
        n, lines = batch.num_rows, batch.column("line_id")
        if not n:
            continue
        times = batch.column("_micros").to_numpy()
        numbers = lines.dictionary_encode(null_encoding="encode").indices.to_numpy()
        starts = np.flatnonzero(np.append(True, np.diff(numbers) != 0))
        # What came before a line's last known kept delivery counts as if it came with it.
        known = batch.column("kept").to_numpy(zero_copy_only=False)[starts]
        floor = np.where(known, times[starts], np.iinfo(np.int64).min)
        goes_on = lines[0].as_py() == line
        if goes_on:
            floor[0] = last
        times = np.maximum(times, np.repeat(floor, np.diff(np.append(starts, n))))
        # Longer gaps, and those between lines, all mean the same: the next row is kept.
        gaps = np.minimum(np.diff(times), delay + 1)
        gaps[starts[1:] - 1] = delay + 1
        place = np.append(0, np.cumsum(gaps))
        following = np.searchsorted(place, place + delay, side="right").tolist()
        at = int(np.searchsorted(place, delay - min(int(times[0]) - last, delay + 1), side="right")) if goes_on else 0
        keep = np.zeros(n, bool)
        while at < n:
            keep[at] = True
            at = following[at]
        newest = np.flatnonzero(keep[starts[-1] :])
        if len(newest):
            last = int(times[starts[-1] + newest[-1]])
        line = lines[n - 1].as_py()
        yield batch.filter(pa.array(keep))


def read_kept_deliveries(spark: SparkSession, out: str, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """All deliveries kept so far, those included that still wait for late ones."""
    columns = LINE_DELIVERY_SCHEMA.names
    published = read_parquet_or_empty(spark, out, LINE_DELIVERY_SCHEMA).select(*columns)
    waiting = read_parquet_or_empty(spark, _waiting_root(out), _WAITING + ", batch_id BIGINT")
    newest = waiting.agg(F.max("batch_id")).first()[0]
    rest = _outside_delay(waiting.where(F.col("batch_id") == F.lit(newest)).drop("batch_id"), delay_seconds)
    return published.unionByName(rest.where(~F.col("kept")).select(*columns))


def _start_upserts(
    updates: DataFrame, out: str, checkpoint: str, trigger, name, keys: list[str], schema: str,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Publish the rows a stateful aggregation updated in each micro-batch.

    Every ``compact_every`` micro-batches the published rows are compacted to
    the newest row per key.
    """
    spark = updates.sparkSession

    def publish(df: DataFrame, batch_id: int) -> None:
        write_batch(df, out, batch_id)
        if compaction_due(batch_id, compact_every):
            compact_batches(spark, out, schema, keys, "latest", before=batch_id)

    return stream_writer(updates, checkpoint, trigger, name).outputMode("update").foreachBatch(publish).start()


def read_latest(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """Newest published value per key: the row of the highest micro-batch id."""
    rows = read_batches(spark, out, schema)
    value_cols = [c.split()[0] for c in schema.split(",") if c.split()[0] not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


_WAITING = "delivery_id BIGINT, line_id BIGINT, delivered_at TIMESTAMP, source STRING, value STRING, kept BOOLEAN"
_RUNNING = "word STRING, n BIGINT"
_MINUTES = "window_start TIMESTAMP, word STRING, n BIGINT"


def start_running_word_totals(
    lines: DataFrame, stop: DataFrame, out: str, checkpoint: str, trigger=AVAILABLE_NOW, name=None,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Running count of every kept word, kept in checkpointed state."""
    stop = bounded_local(stop)
    counts = kept_tokens(lines, stop, []).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start_upserts(counts, out, checkpoint, trigger, name, ["word"], _RUNNING, compact_every)


def read_running_word_totals(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["word"], _RUNNING)


def start_event_minute_word_counts(
    lines: DataFrame, stop: DataFrame, out: str, checkpoint: str, trigger=AVAILABLE_NOW, name=None,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Counts per 1-minute window of event time, updated when late lines arrive.

    No watermark: a line is counted however late it is, so window state is
    kept for the life of the job.
    """
    stop = bounded_local(stop)
    timed = lines.where(F.col("event_at").isNotNull())
    toks = kept_tokens(timed, stop, ["event_at"])
    counts = toks.groupBy(F.window("event_at", "1 minute")["start"].alias("window_start"), "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _start_upserts(counts, out, checkpoint, trigger, name, ["window_start", "word"], _MINUTES, compact_every)


def read_event_minute_word_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["window_start", "word"], _MINUTES)


# ---------------------------------------------------------------- per-batch partial sums

_WORDS = "batch_start TIMESTAMP, word STRING, n BIGINT"
_REMOVED = "batch_start TIMESTAMP, n_removed BIGINT"


def start_batch_word_stats(
    lines: DataFrame,
    stop: DataFrame,
    out: str,
    checkpoint: str,
    trigger=AVAILABLE_NOW,
    name=None,
    seconds: int = BATCH_SECONDS,
    compact_every: int | None = COMPACT_EVERY,
    reports: Sequence[str] = ("top_words", "last_words", "removed_counts"),
) -> StreamingQuery:
    """Per micro-batch, partial word counts and stop-word removals per 5-second batch.

    Writes ``out/words/batch_id=N`` with ``(batch_start, word, n)`` and
    ``out/removed/batch_id=N`` with ``(batch_start, n_removed)`` for every
    batch holding at least one line.
    The micro-batch is tokenised once and its counts are cached for both
    outputs.  The stop list is the static table given at start, so a restart
    reloads it.

    After each micro-batch the ``reports`` hold the finished rows of every
    5-second batch seen so far: ``out/top_words``, ``out/last_words`` and
    ``out/removed_counts`` are plain Parquet tables for any reader.

    A late line changes the running total of every later batch, so it makes
    ``removed_counts`` write all later hours again.  For a stream that runs for
    long, choose ``removed_hours`` instead, from the first start on: it writes
    the changed hours only, and :func:`read_removed_hours` adds the totals.
    """
    stop = bounded_local(stop)
    spark = lines.sparkSession
    stamped = lines.select(batch_start("received_at", seconds).alias("batch_start"), "value")

    def process(mb: DataFrame, batch_id: int) -> None:
        toks = flagged_tokens(spread(mb), stop, ["batch_start"], keep_empty=True)
        counts = toks.groupBy("batch_start", "word", "is_stop").agg(F.count(F.lit(1)).alias("n")).persist()
        try:
            words = counts.where(F.col("word").isNotNull() & ~F.col("is_stop"))
            write_batch(words.select("batch_start", "word", "n"), os.path.join(out, "words"), batch_id)
            n_removed = F.sum(F.when(F.col("is_stop"), F.col("n")).otherwise(0)).alias("n_removed")
            write_batch(counts.groupBy("batch_start").agg(n_removed), os.path.join(out, "removed"), batch_id)
        finally:
            counts.unpersist()
        _update_reports(spark, out, reports, batch_id)
        if compaction_due(batch_id, compact_every):
            compact_batches(spark, os.path.join(out, "words"), _WORDS, ["batch_start", "word"], "sum", batch_id)
            compact_batches(spark, os.path.join(out, "removed"), _REMOVED, ["batch_start"], "sum", batch_id)
            if "removed_hours" in reports:
                ranges = os.path.join(out, "removed_ranges")
                compact_batches(spark, ranges, RANGE_SCHEMA, ["level", "node"], "sum", batch_id)

    return stream_writer(stamped, checkpoint, trigger, name).foreachBatch(process).start()


_REPORT_SCHEMAS = {
    "top_words": "batch_start TIMESTAMP, rank INT, word STRING, n BIGINT",
    "last_words": _WORDS,
    "removed_counts": _REMOVED + ", n_removed_total BIGINT",
    "removed_hours": _REMOVED + ", n_in_hour BIGINT",
}


def _update_reports(spark: SparkSession, out: str, reports: Sequence[str], batch_id: int) -> None:
    """Replace the hours of each report that micro-batch ``batch_id`` changed.

    A report is partitioned by ``hour``, the hours since the epoch.  Only hours
    that received lines are computed again, from the partial sums; the running
    total also changes in all later ones.  A repeated micro-batch replaces the
    same hours with the same rows.
    """
    seen = spark.read.schema(_REMOVED).parquet(os.path.join(out, "removed", f"batch_id={batch_id}"))
    hour = hour_of("batch_start")
    hours = sorted(r[0] for r in seen.select(hour).distinct().collect() if r[0] is not None)
    if not hours:
        return
    since = F.col("batch_start") >= F.timestamp_seconds(F.lit(hours[0] * 3600))
    changed = since & (F.col("batch_start") < F.timestamp_seconds(F.lit((hours[-1] + 1) * 3600))) & hour.isin(hours)
    if "removed_hours" in reports:
        removed = seen.where(hour.isNotNull()).select(hour.alias("hour"), F.col("n_removed").alias("n"))
        write_batch(range_sums(removed), os.path.join(out, "removed_ranges"), batch_id)
    rows = {
        "top_words": lambda: read_batch_top_words(spark, out).where(changed),
        "last_words": lambda: read_batch_last_words(spark, out).where(changed),
        "removed_counts": lambda: read_removed_counts(spark, out).where(since),
        "removed_hours": lambda: _removed_within_hours(spark, out, changed),
    }
    for name in reports:
        dated = rows[name]().withColumn("hour", hour).repartition("hour")
        replace = dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour")
        replace.parquet(os.path.join(out, name))


def read_report(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A finished report of :func:`start_batch_word_stats`, as its job left it."""
    return read_parquet_or_empty(spark, os.path.join(out, name), _REPORT_SCHEMAS[name]).drop("hour")


def read_batch_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(batch_start, word, n)``: partial sums combined over micro-batches."""
    parts = read_batches(spark, os.path.join(out, "words"), _WORDS)
    return parts.groupBy("batch_start", "word").agg(F.sum("n").cast("bigint").alias("n"))


def read_batch_top_words(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    best = top_k_per_group(read_batch_word_counts(spark, out), k, ["batch_start"], by_count())
    return best.select("batch_start", F.col("rank").cast("int"), "word", "n")


def read_batch_last_words(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    last = top_k_per_group(read_batch_word_counts(spark, out), k, ["batch_start"], [F.col("word").desc()])
    return last.select("batch_start", "word", "n")


def _removed_per_batch(spark: SparkSession, out: str) -> DataFrame:
    parts = read_batches(spark, os.path.join(out, "removed"), _REMOVED)
    return parts.groupBy("batch_start").agg(F.sum("n_removed").cast("bigint").alias("n_removed"))


def read_removed_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(batch_start, n_removed, n_removed_total)`` with the running total."""
    return running_total(_removed_per_batch(spark, out), "batch_start", "n_removed", "n_removed_total")


def _removed_within_hours(spark: SparkSession, out: str, changed: Column) -> DataFrame:
    """The changed batches, with a running total that starts anew every hour."""
    so_far = Window.partitionBy(hour_of("batch_start")).orderBy("batch_start").rowsBetween(Window.unboundedPreceding, 0)
    return _removed_per_batch(spark, out).where(changed).withColumn("n_in_hour", F.sum("n_removed").over(so_far))


def read_removed_hours(
    spark: SparkSession, out: str, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """``(batch_start, n_removed, n_removed_total)`` from the ``removed_hours`` report of a job.

    ``since`` and ``before`` choose a stretch of time.  Only its hours are read,
    and a few sums of longer ranges that stand for all that came earlier.
    """
    schema = _REPORT_SCHEMAS["removed_hours"] + ", hour BIGINT"
    rows = read_parquet_or_empty(spark, os.path.join(out, "removed_hours"), schema)
    for bound, start in ((since, True), (before, False)):
        if bound is not None:
            limit = F.lit(bound).cast("timestamp")
            time, hour = F.col("batch_start"), F.lit(int(bound.timestamp() // 3600))
            rows = rows.where((time >= limit) & (F.col("hour") >= hour) if start else (time < limit) & (F.col("hour") <= hour))
    sums = read_batches(spark, os.path.join(out, "removed_ranges"), RANGE_SCHEMA)
    total = (F.col("n_in_hour") + F.col("before")).alias("n_removed_total")
    return rows.join(totals_before(rows, sums), "hour").select("batch_start", "n_removed", total)


def running_total(df: DataFrame, time_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add the cumulative sum of ``value_col`` in ``time_col`` order.

    A window over the whole table would run in one task, so the sum is built
    per day (a window partitioned by day) plus the totals of all earlier days
    (one row per day, joined after a size check).
    """
    day = F.to_date(F.col(time_col))
    with_day = df.withColumn("_day", day)
    within = Window.partitionBy("_day").orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)
    per_day = with_day.groupBy("_day").agg(F.sum(value_col).alias("_day_total"))
    before = per_day.select(
        "_day",
        F.coalesce(
            F.sum("_day_total").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    out = with_day.withColumn("_within", F.sum(value_col).over(within)).join(bounded_broadcast(before), "_day")
    return out.select(*df.columns, (F.col("_within") + F.col("_before")).cast("bigint").alias(out_col))


# ---------------------------------------------------------------- hourly hashtags

_HOUR_PARTIALS = "hour_start TIMESTAMP, hashtag STRING, n BIGINT"
_HOUR_ROWS = "hour_start TIMESTAMP, rank INT, hashtag STRING, n BIGINT"


def start_hourly_hashtags(
    lines: DataFrame,
    stop: DataFrame,
    out: str,
    checkpoint: str,
    trigger=AVAILABLE_NOW,
    name=None,
    k: int = 10,
    allowance_seconds: int = 0,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Hashtag counts per hour of arrival, emitted once an hour is complete.

    Each micro-batch writes partial ``(hour_start, hashtag, n)`` sums and the
    latest arrival time it saw.  An hour is complete once a line has arrived
    ``allowance_seconds`` after its end.  The micro-batch then emits the top-k
    rows of every complete hour it touched or completed into
    ``out/hours/batch_id=N``; a copy that arrives after its hour was emitted
    re-emits that hour with the corrected counts, and readers take each hour's
    newest emission.  :func:`emit_hours` flushes the open hours at the end of
    the input.
    """
    stop = bounded_local(stop)
    spark = lines.sparkSession
    hourly = lines.select("received_at", F.window("received_at", "1 hour")["start"].alias("hour_start"), "value")

    def process(mb: DataFrame, batch_id: int) -> None:
        mb = spread(mb).persist()
        try:
            toks = kept_tokens(mb, stop, ["hour_start"]).where(F.col("word").startswith("#"))
            parts = toks.groupBy("hour_start", F.col("word").alias("hashtag")).agg(F.count(F.lit(1)).alias("n"))
            write_batch(parts, os.path.join(out, "partials"), batch_id)
            touched = mb.agg(
                F.max("received_at").alias("latest"),
                F.collect_set(F.unix_micros("hour_start")).alias("hours"),
            )
            write_batch(touched.select("latest"), os.path.join(out, "progress"), batch_id)
            (touched_hours,) = [r["hours"] for r in touched.collect()]
        finally:
            mb.unpersist()
        progress = read_batches(spark, os.path.join(out, "progress"), "latest TIMESTAMP")
        latest, before = progress.agg(
            F.max(F.unix_micros("latest")),
            F.max(F.when(F.col("batch_id") < batch_id, F.unix_micros("latest"))),
        ).first()
        if latest is None:
            return
        horizon = latest - allowance_seconds * _MICROS
        prior = before - allowance_seconds * _MICROS if before is not None else None
        due = {h for h in touched_hours if h + _HOUR <= horizon} | _hours_closing_between(prior, horizon)
        if due:
            emit_hours(spark, out, sorted(due), k, batch_id)
        if compaction_due(batch_id, compact_every):
            parts_root, progress_root = os.path.join(out, "partials"), os.path.join(out, "progress")
            compact_batches(spark, parts_root, _HOUR_PARTIALS, ["hour_start", "hashtag"], "sum", batch_id)
            compact_batches(spark, progress_root, "latest TIMESTAMP", [], "max", batch_id)
            compact_batches(spark, os.path.join(out, "hours"), _HOUR_ROWS, ["hour_start"], "latest_group", batch_id)

    return stream_writer(hourly, checkpoint, trigger, name).foreachBatch(process).start()


def _hours_closing_between(prior: int | None, horizon: int) -> set[int]:
    """Starts (epoch microseconds) of the hours whose end passed the horizon in
    this micro-batch; they may have received all their lines earlier."""
    if prior is None:
        return set()
    out = set()
    t = (prior // _HOUR) * _HOUR - _HOUR
    while t + _HOUR <= horizon:
        if t + _HOUR > prior:
            out.add(t)
        t += _HOUR
    return out


def emit_hours(
    spark: SparkSession, out: str, hours: list | None = None, k: int = 10, batch_id: int | None = None
) -> None:
    """Emit the top-k hashtags of ``hours`` (epoch-microsecond hour starts) as emission ``batch_id``.

    Without arguments this is the end-of-input flush: every hour is emitted
    again under the id of the last micro-batch, replacing that micro-batch's
    own emission with a superset of it.  Open hours thus appear with the
    counts seen so far, and a resumed job supersedes them as they complete.
    """
    parts = read_batches(spark, os.path.join(out, "partials"), _HOUR_PARTIALS)
    if batch_id is None:
        # Every micro-batch leaves a progress row, also one without hashtags, and
        # the last one's folder is never folded into a compaction.
        progress = read_batches(spark, os.path.join(out, "progress"), "latest TIMESTAMP")
        batch_id = progress.agg(F.max("batch_id")).first()[0]
        if batch_id is None:
            return
    if hours is not None:
        parts = parts.where(F.col("hour_start").isin([F.timestamp_micros(F.lit(h)) for h in hours]))
    counts = parts.groupBy("hour_start", "hashtag").agg(F.sum("n").cast("bigint").alias("n"))
    best = top_k_per_group(counts, k, ["hour_start"], by_count("n", "hashtag"))
    write_batch(best.select("hour_start", F.col("rank").cast("int"), "hashtag", "n"), os.path.join(out, "hours"), batch_id)


def read_hourly_hashtags(spark: SparkSession, out: str) -> DataFrame:
    """Each hour's rows from its newest emission."""
    rows = read_batches(spark, os.path.join(out, "hours"), _HOUR_ROWS)
    newest = rows.groupBy("hour_start").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["hour_start", "batch_id"]).select("hour_start", "rank", "hashtag", "n")


# ---------------------------------------------------------------- event-time windows


def start_window_top_words(
    lines: DataFrame,
    stop: DataFrame,
    out: str,
    checkpoint: str,
    trigger=AVAILABLE_NOW,
    name=None,
    seconds: int = BATCH_SECONDS,
    lateness: str = "10 minutes",
    k: int = 10,
) -> StreamingQuery:
    """Top-k words per event-time window, closed once the watermark passes it.

    Lines later than ``lateness`` behind the newest event time are dropped by
    the watermark; each window is emitted exactly once, in the micro-batch in
    which it closes, and ranked there.
    """
    stop = bounded_local(stop)
    timed = lines.where(F.col("event_at").isNotNull())
    toks = kept_tokens(timed, stop, ["event_at"])
    counts = (
        toks.withWatermark("event_at", lateness)
        .groupBy(F.window("event_at", f"{seconds} seconds").alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "word", "n")
    )

    def process(mb: DataFrame, batch_id: int) -> None:
        best = top_k_per_group(mb, k, ["window_start"], by_count())
        write_batch(best.select("window_start", F.col("rank").cast("int"), "word", "n"), out, batch_id)

    return stream_writer(counts, checkpoint, trigger, name).outputMode("append").foreachBatch(process).start()


def read_window_top_words(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out, "window_start TIMESTAMP, rank INT, word STRING, n BIGINT")
    return rows.drop("batch_id")

