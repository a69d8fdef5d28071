"""Running totals from sums of time ranges."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from wordloom.operators.stopwords import normalize_stop_list
from wordloom.sources.tables import STREAM_LINE_SCHEMA
from wordloom.streaming import jobs
from wordloom.streaming.lines import read_line_stream
from wordloom.streaming.range_sums import LEVELS, range_sums, totals_before


def test_totals_match_plain_sums(spark):
    draw = random.Random(6)
    # Hours of the years 1 and 9999, around the epoch, and of today.
    hours = [-17_259_888, 70_389_527, -1, 0, 1, *(draw.randrange(470_000, 470_300) for _ in range(200))]
    values = [(h, draw.randrange(-3, 50)) for h in hours]
    tables = [spark.createDataFrame(part, "hour BIGINT, n BIGINT") for part in (values[:90], values[90:])]
    sums = range_sums(tables[0]).unionByName(range_sums(tables[1]))
    asked = spark.createDataFrame([(h,) for h in [*hours, 470_500]], "hour BIGINT")
    got = {r["hour"]: r["before"] for r in totals_before(asked, sums).collect()}
    assert got == {h: sum(n for other, n in values if other < h) for h in [*hours, 470_500]}
    assert range_sums(tables[0].limit(1)).count() <= LEVELS


@pytest.mark.parametrize("compact_every", [None, 1])
def test_a_late_line_writes_its_own_hour_only(spark, scratch_dir, compact_every):
    start = datetime(2024, 3, 4, tzinfo=timezone.utc)
    stop = normalize_stop_list(spark.createDataFrame([("el",)], "word STRING"), "hashtags")
    incoming, out = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "out")
    # Made-up lines, by their minute of arrival; the second file holds two late ones, the third a newer one.
    files = [[(5 * i, "el " * (i % 4) + "sol") for i in range(60)], [(62, "el el"), (62, None)], [(400, "el mar")]]
    lines, written = [], []
    for number, rows in enumerate(files):
        lines += rows
        timed = [(number, start + timedelta(minutes=m), None, "host", "file", text) for m, text in rows]
        spark.createDataFrame(timed, STREAM_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
        jobs.start_batch_word_stats(
            read_line_stream(spark, incoming), stop, out, os.path.join(scratch_dir, "ck"),
            compact_every=compact_every, reports=["removed_hours"],
        ).awaitTermination()
        report = os.path.join(out, "removed_hours")
        folders = [f for f in os.listdir(report) if f.startswith("hour=")]
        written.append({f: sorted(os.listdir(os.path.join(report, f))) for f in folders})
    assert [f for f in written[0] if written[0][f] != written[1][f]] == [f"hour={int(start.timestamp()) // 3600 + 1}"]
    removed = {}
    for minute, text in lines:
        removed[minute] = removed.get(minute, 0) + (text or "").split().count("el")
    want = [(start + timedelta(minutes=m), n, sum(c for o, c in removed.items() if o <= m)) for m, n in sorted(removed.items())]
    utc = lambda df: [(r[0].astimezone(timezone.utc), r[1], r[2]) for r in df.orderBy("batch_start").collect()]
    assert utc(jobs.read_removed_hours(spark, out)) == want
    since, before = start + timedelta(minutes=90), start + timedelta(minutes=180)
    assert utc(jobs.read_removed_hours(spark, out, since, before)) == [r for r in want if since <= r[0] < before]
