"""Bursts of lines of each host, over restarts and out of order."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from wordloom.sources.tables import STREAM_LINE_SCHEMA
from wordloom.streaming.lines import read_line_stream
from wordloom.streaming.sessions import read_host_sessions, start_host_sessions


def test_bursts_join_over_restarts_and_end_after_a_pause(spark, scratch_dir):
    start = datetime(2024, 3, 4, tzinfo=timezone.utc)
    # Made-up lines: id, host, minute of arrival.  Every file is read by a run of its own.
    files = [
        [(1, "a", 0), (2, "a", 5), (2, "a", 5), (3, "b", 3), (4, None, 4), (5, "a", 10.5)],
        # A repeated line, and one that fills the pause of host b.
        [(3, "b", 3), (6, "b", 11), (7, "b", 7), (8, "c", None)],
        [(9, "a", 60)],
        # Too late: a copy of a line of an ended burst.
        [(1, "a", 0), (10, "b", 61), (11, "b", 100)],
    ]
    incoming, out = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "out")
    at = lambda minute: None if minute is None else start + timedelta(minutes=minute)
    for rows in files:
        timed = [(i, at(m), None, host, "file", "text") for i, host, m in rows]
        spark.createDataFrame(timed, STREAM_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
        start_host_sessions(read_line_stream(spark, incoming), out, os.path.join(scratch_dir, "ck")).awaitTermination()
    minutes = lambda t: (t.astimezone(timezone.utc) - start).total_seconds() / 60
    got = {(r["source"], minutes(r["session_start"]), minutes(r["last_line_at"]), r["n_lines"]) for r in read_host_sessions(spark, out).collect()}
    assert got == {("a", 0, 5, 2), ("a", 10.5, 10.5, 1), ("b", 3, 11, 3), (None, 4, 4, 1), ("a", 60, 60, 1), ("b", 61, 61, 1)}
