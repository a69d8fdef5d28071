"""Bursts of lines of each collector host, from event-time sessions with state that expires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordloom.streaming.jobs import AVAILABLE_NOW, read_parquet_or_empty, stream_writer

PAUSE_SECONDS = 300
ALLOWANCE_SECONDS = 600

_SESSIONS = "source STRING, session_start TIMESTAMP, last_line_at TIMESTAMP, n_lines BIGINT"


def start_host_sessions(
    lines: DataFrame, out: str, checkpoint: str, trigger=AVAILABLE_NOW, name=None,
    pause_seconds: int = PAUSE_SECONDS, allowance_seconds: int = ALLOWANCE_SECONDS,
) -> StreamingQuery:
    """Append a row for each burst of lines that a host sent without a longer pause.

    A burst ends when its host has sent nothing for more than ``pause_seconds``
    by ``received_at``.  Its row is written once a line of any host has arrived
    ``allowance_seconds`` after that, and never changes.  Until then lines may
    arrive in any order, and one that fills a pause joins two bursts.

    A line delivered again counts once.  Copies that come later than the
    allowance are dropped, and so are lines without ``received_at``.  Ids and
    bursts leave the state with the same delay, so it stays as small as the
    last few minutes of the stream.  Lines without a host form bursts of their
    own, with a null ``source``.

    With ``spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition``
    each task joins a host's lines before they are shuffled, so a host that
    sends very many does not burden one task.
    """
    timed = lines.where(F.col("received_at").isNotNull()).select("line_id", "source", "received_at")
    once = timed.withWatermark("received_at", f"{allowance_seconds} seconds").dropDuplicates(["line_id", "received_at"])
    burst = F.session_window("received_at", f"{pause_seconds} seconds").alias("burst")
    sessions = once.groupBy("source", burst).agg(
        F.max("received_at").alias("last_line_at"), F.count(F.lit(1)).alias("n_lines")
    )
    rows = sessions.select("source", F.col("burst.start").alias("session_start"), "last_line_at", "n_lines")
    return stream_writer(rows, checkpoint, trigger, name).format("parquet").outputMode("append").start(out)


def read_host_sessions(spark: SparkSession, out: str) -> DataFrame:
    """``(source, session_start, last_line_at, n_lines)`` of every burst that has ended."""
    return read_parquet_or_empty(spark, out, _SESSIONS)
