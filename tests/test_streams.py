"""Stream jobs: results equal the whole-table answer across a stop and restart.

Lines of the odd table (nulls, blanks, repeated deliveries) are staged as
several Parquet files in arrival order.  The first half is processed and the
job stops; the rest arrives; the job resumes from its checkpoint.  The final
tables must equal the expected-result SQL over the whole table, so nothing was lost
or counted twice.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from oracle import assert_same_rows, duck, sf_dir
from wordloom.plans import stream
from wordloom.sources.tables import LINE_DELIVERY_SCHEMA, STREAM_LINE_SCHEMA
from wordloom.streaming import hourly, jobs
from wordloom.streaming.lines import read_line_stream

N_FILES = 4


def _stage(root: str, upto: int, table: str = "stream_lines") -> str:
    """Write the first ``upto`` of ``N_FILES`` arrival-ordered chunks of the lines."""
    src = pq.read_table(os.path.join(sf_dir("odd"), f"{table}.parquet"))
    if table == "line_deliveries":
        src = src.sort_by([("delivered_at", "ascending"), ("delivery_id", "ascending")])
    folder = os.path.join(root, "incoming")
    os.makedirs(folder, exist_ok=True)
    step = -(-src.num_rows // N_FILES)
    for i in range(upto):
        path = os.path.join(folder, f"lines-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(src.slice(i * step, step), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def _run_twice(spark, root: str, start, *args):
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    for upto in (N_FILES // 2, N_FILES):
        folder = _stage(root, upto)
        lines = read_line_stream(spark, folder, max_files_per_trigger=1)
        start(lines, *args, out, checkpoint).awaitTermination()
    return out


@pytest.fixture(scope="module")
def odd_duck():
    return duck(sf_dir("odd"))


@pytest.fixture(scope="module")
def stop(spark):
    return stream.stream_stop_words(spark, sf_dir("odd"))


def test_batch_stats_survive_restart(spark, scratch_dir, odd_duck, stop):
    out = _run_twice(spark, scratch_dir, jobs.start_batch_word_stats, stop)
    for name, reader in [
        ("STREAM_TOP_WORDS_SQL", jobs.read_batch_top_words),
        ("STREAM_LAST_WORDS_SQL", jobs.read_batch_last_words),
        ("STREAM_WORD_COUNTS_PER_BATCH_SQL", jobs.read_batch_word_counts),
        ("STREAM_REMOVED_COUNTS_SQL", jobs.read_removed_counts),
    ]:
        assert_same_rows(reader(spark, out).collect(), odd_duck.execute(getattr(stream, name)).fetchall())
    # The finished reports need no reader of this library.
    for report, name in [
        ("top_words", "STREAM_TOP_WORDS_SQL"),
        ("last_words", "STREAM_LAST_WORDS_SQL"),
        ("removed_counts", "STREAM_REMOVED_COUNTS_SQL"),
    ]:
        rows = spark.read.parquet(os.path.join(out, report)).drop("hour").collect()
        assert_same_rows(rows, odd_duck.execute(getattr(stream, name)).fetchall())


def test_running_totals_survive_restart(spark, scratch_dir, odd_duck, stop):
    out = _run_twice(spark, scratch_dir, jobs.start_running_word_totals, stop)
    got = jobs.read_running_word_totals(spark, out).collect()
    assert_same_rows(got, odd_duck.execute(stream.STREAM_RUNNING_WORD_TOTALS_SQL).fetchall())


def test_event_minute_counts_survive_restart(spark, scratch_dir, odd_duck, stop):
    out = _run_twice(spark, scratch_dir, jobs.start_event_minute_word_counts, stop)
    got = jobs.read_event_minute_word_counts(spark, out).collect()
    assert_same_rows(got, odd_duck.execute(stream.STREAM_EVENT_MINUTE_WORD_COUNTS_SQL).fetchall())


def test_dedup_drops_copies_across_restart(spark, scratch_dir, odd_duck):
    out = _run_twice(spark, scratch_dir, jobs.start_dedup_lines)
    got = jobs.read_line_table(spark, out).collect()
    assert_same_rows(got, odd_duck.execute(stream.STREAM_DEDUP_LINES_SQL).fetchall())


def test_repeats_within_the_delay_are_dropped_across_restart(spark, scratch_dir, odd_duck):
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")
    for upto in (N_FILES // 2, N_FILES):
        folder = _stage(scratch_dir, upto, "line_deliveries")
        lines = read_line_stream(spark, folder, max_files_per_trigger=1, schema=LINE_DELIVERY_SCHEMA)
        jobs.start_dedup_within_delay(lines, out, checkpoint).awaitTermination()
    got = jobs.read_kept_deliveries(spark, out).collect()
    assert_same_rows(got, odd_duck.execute(stream.STREAM_DEDUP_LINES_WITHIN_DELAY_SQL).fetchall())


def test_delay_counts_from_the_last_kept_delivery(spark, scratch_dir):
    # Made-up deliveries of two lines, in minutes; every file is a micro-batch of its own.
    import datetime

    start = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc)
    files = [[(1, 7, 0), (2, 7, 6), (3, 8, 6)], [(4, 7, 10), (5, 7, 11), (6, 8, 16)], [(7, 7, 21), (8, 7, 21.5), (9, 8, 90)]]
    folder = os.path.join(scratch_dir, "incoming")
    for rows in files:
        timed = [(d, line, start + datetime.timedelta(minutes=m), None, "") for d, line, m in rows]
        spark.createDataFrame(timed, LINE_DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        lines = read_line_stream(spark, folder, schema=LINE_DELIVERY_SCHEMA)
        jobs.start_dedup_within_delay(lines, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")).awaitTermination()
    got = jobs.read_kept_deliveries(spark, os.path.join(scratch_dir, "out")).collect()
    assert sorted(r["delivery_id"] for r in got) == [1, 3, 5, 8, 9]
    # Half an hour after its last delivery, line 7 is remembered for late ones only; the older folders are gone.
    remembered = spark.read.parquet(os.path.join(scratch_dir, "out.waiting", "batch_id=2")).collect()
    assert sorted((r["line_id"], r["kept"]) for r in remembered) == [(7, True), (8, False)]
    assert sorted(os.listdir(os.path.join(scratch_dir, "out.waiting"))) == ["batch_id=1", "batch_id=2"]


def test_order_of_arrival_does_not_change_what_is_kept(spark, scratch_dir):
    # Made-up deliveries of five lines within an hour, in seconds, dealt over three micro-batches at random.
    import datetime
    import random

    draw = random.Random(4)
    start = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc)
    rows = [(i, draw.choice([7, 7, 7, 8, 9, 10, None]), draw.randrange(0, 3600, 30)) for i in range(300)]
    kept, last = set(), {}
    for delivery, line, second in sorted(rows, key=lambda r: (r[2], r[0])):
        if line not in last or second > last[line] + 600:
            kept.add(delivery)
            last[line] = second
    folder, out = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "out")
    draw.shuffle(rows)
    for part in range(3):
        timed = [(d, line, start + datetime.timedelta(seconds=s), None, "") for d, line, s in rows[part::3]]
        spark.createDataFrame(timed, LINE_DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        lines = read_line_stream(spark, folder, schema=LINE_DELIVERY_SCHEMA)
        jobs.start_dedup_within_delay(lines, out, os.path.join(scratch_dir, "ck")).awaitTermination()
    assert {r["delivery_id"] for r in jobs.read_kept_deliveries(spark, out).collect()} == kept


@pytest.mark.parametrize("rows_at_once", [1, 3, 1000])
def test_a_pass_over_sorted_deliveries_equals_a_plain_loop(rows_at_once):
    import random

    import pyarrow as pa

    draw = random.Random(rows_at_once)
    rows, want = [], []
    for line in [None, *range(40)]:
        known = draw.choice([None, draw.randrange(100)])
        times = sorted(draw.randrange(100) for _ in range(draw.randrange(12)))
        rows += ([(line, known, True)] if known is not None else []) + [(line, t, False) for t in times]
        last = None
        for row in (r for r in rows if r[0] == line):
            if last is None or row[1] > last + 10:
                want.append(row)
                last = row[1]
    table = pa.table({"line_id": pa.array([r[0] for r in rows], pa.int64()), "_micros": [r[1] for r in rows], "kept": [r[2] for r in rows]})
    got = [tuple(r.values()) for b in jobs._pass_over(iter(table.to_batches(rows_at_once)), 10) for r in b.to_pylist()]
    assert got == want


def test_ingest_keeps_every_delivery_once(spark, scratch_dir, odd_duck):
    out = _run_twice(spark, scratch_dir, jobs.start_line_ingest)
    got = jobs.read_line_table(spark, out).collect()
    assert_same_rows(got, odd_duck.execute(stream.STREAM_LINES_INGEST_SQL).fetchall())
    assert {p.split("=")[0] for p in os.listdir(out) if "=" in p} == {"received_day"}


def test_clean_tokens_survive_restart(spark, scratch_dir, odd_duck, stop):
    out = _run_twice(spark, scratch_dir, jobs.start_clean_tokens, stop)
    got = spark.read.parquet(out).select("line_id", "pos", "word").collect()
    assert_same_rows(got, odd_duck.execute(stream.STREAM_CLEAN_TOKENS_SQL).fetchall())


def test_hourly_hashtags_emit_complete_hours_and_flush(spark, scratch_dir, odd_duck, stop):
    out = _run_twice(spark, scratch_dir, jobs.start_hourly_hashtags, stop)
    expected = odd_duck.execute(stream.STREAM_HOURLY_TOP_HASHTAGS_SQL).fetchall()
    emitted = jobs.read_hourly_hashtags(spark, out).collect()
    last_hour = max(r[0] for r in expected)
    complete = [r for r in expected if r[0] != last_hour]
    assert {r["hour_start"] for r in emitted} <= {r[0].replace(tzinfo=None) for r in complete}
    jobs.emit_hours(spark, out)
    assert_same_rows(jobs.read_hourly_hashtags(spark, out).collect(), expected)


def test_rerun_of_a_micro_batch_replaces_its_output(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 1)], "word STRING, n BIGINT")
    root = os.path.join(scratch_dir, "parts")
    jobs.write_batch(rows, root, 7)
    jobs.write_batch(rows, root, 7)
    assert jobs.read_batches(spark, root, "word STRING, n BIGINT").count() == 1


def test_window_top_words_ranks_closed_windows(spark, scratch_dir, stop):
    out = _run_twice(spark, scratch_dir, jobs.start_window_top_words, stop)
    rows = jobs.read_window_top_words(spark, out).collect()
    assert rows
    by_window: dict = {}
    for r in rows:
        by_window.setdefault(r["window_start"], []).append(r)
    for group in by_window.values():
        assert sorted(r["rank"] for r in group) == list(range(1, len(group) + 1))
        ordered = sorted(group, key=lambda r: r["rank"])
        assert [(-r["n"], r["word"]) for r in ordered] == sorted((-r["n"], r["word"]) for r in group)


def test_late_lines_count_until_their_window_closes(spark, scratch_dir, stop):
    # Made-up lines of one word each: seconds of event time, and the micro-batch they arrive in.
    import datetime
    from collections import Counter

    start = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc)
    files = [[(0, "aa"), (1, "aa"), (6, "bb"), (700, "cc")], [(4, "aa"), (109, "dd"), (101, "dd"), (1500, "ee")], [(3, "aa"), (650, "ff"), (2200, "gg")]]
    folder, out = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "out")
    newest, want = 0, Counter()
    for number, rows in enumerate(files):
        at = lambda second: start + datetime.timedelta(seconds=second)
        lines = [(100 * number + i, at(s), at(s), "h", "f", word) for i, (s, word) in enumerate(rows)]
        spark.createDataFrame(lines, STREAM_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        # A line counts if its window had not closed before this micro-batch.
        want.update((s // 5 * 5, word) for s, word in rows if s // 5 * 5 + 5 > newest - 600)
        newest = max(newest, *(s for s, _ in rows))
        query = jobs.start_window_top_words(read_line_stream(spark, folder), stop, out, os.path.join(scratch_dir, "ck"))
        query.awaitTermination()
    closed = {(at(s), word): n for (s, word), n in want.items() if s + 5 <= newest - 600}
    got = {(r["window_start"].replace(tzinfo=datetime.timezone.utc), r["word"]): r["n"] for r in jobs.read_window_top_words(spark, out).collect()}
    assert got == closed and len(closed) >= 4
    # Only the windows that are still open have state.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == len(want) - len(closed)


def test_hourly_flush_then_resume_stays_exact(spark, scratch_dir, odd_duck, stop):
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")
    for upto in (N_FILES // 2, N_FILES):
        folder = _stage(scratch_dir, upto)
        jobs.start_hourly_hashtags(read_line_stream(spark, folder, max_files_per_trigger=1), stop, out, checkpoint).awaitTermination()
        jobs.emit_hours(spark, out)
    expected = odd_duck.execute(stream.STREAM_HOURLY_TOP_HASHTAGS_SQL).fetchall()
    assert_same_rows(jobs.read_hourly_hashtags(spark, out).collect(), expected)


def _run_twice_compacting(spark, root: str, start, *args):
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    for upto in (N_FILES // 2, N_FILES):
        folder = _stage(root, upto)
        lines = read_line_stream(spark, folder, max_files_per_trigger=1)
        start(lines, *args, out, checkpoint, compact_every=1).awaitTermination()
    return out


def test_compaction_keeps_batch_stats_exact(spark, scratch_dir, odd_duck, stop):
    out = _run_twice_compacting(spark, scratch_dir, jobs.start_batch_word_stats, stop)
    assert jobs.latest_compaction(spark, os.path.join(out, "words")) == N_FILES - 2
    for name, reader in [
        ("STREAM_TOP_WORDS_SQL", jobs.read_batch_top_words),
        ("STREAM_WORD_COUNTS_PER_BATCH_SQL", jobs.read_batch_word_counts),
        ("STREAM_REMOVED_COUNTS_SQL", jobs.read_removed_counts),
    ]:
        assert_same_rows(reader(spark, out).collect(), odd_duck.execute(getattr(stream, name)).fetchall())


def test_compaction_keeps_running_totals_exact(spark, scratch_dir, odd_duck, stop):
    out = _run_twice_compacting(spark, scratch_dir, jobs.start_running_word_totals, stop)
    assert jobs.latest_compaction(spark, out) is not None
    got = jobs.read_running_word_totals(spark, out).collect()
    assert_same_rows(got, odd_duck.execute(stream.STREAM_RUNNING_WORD_TOTALS_SQL).fetchall())


def test_compaction_keeps_event_minutes_exact(spark, scratch_dir, odd_duck, stop):
    out = _run_twice_compacting(spark, scratch_dir, jobs.start_event_minute_word_counts, stop)
    got = jobs.read_event_minute_word_counts(spark, out).collect()
    assert_same_rows(got, odd_duck.execute(stream.STREAM_EVENT_MINUTE_WORD_COUNTS_SQL).fetchall())


def test_compaction_keeps_hourly_hashtags_exact(spark, scratch_dir, odd_duck, stop):
    out = _run_twice_compacting(spark, scratch_dir, jobs.start_hourly_hashtags, stop)
    assert jobs.latest_compaction(spark, os.path.join(out, "hours")) is not None
    jobs.emit_hours(spark, out)
    expected = odd_duck.execute(stream.STREAM_HOURLY_TOP_HASHTAGS_SQL).fetchall()
    assert_same_rows(jobs.read_hourly_hashtags(spark, out).collect(), expected)


def test_single_stage_dedup_gives_the_same_rows(spark, scratch_dir, odd_duck):
    out = _run_twice(spark, scratch_dir, lambda lines, o, c: jobs.start_dedup_lines(lines, o, c, salt_buckets=1))
    got = jobs.read_line_table(spark, out).collect()
    assert_same_rows(got, odd_duck.execute(stream.STREAM_DEDUP_LINES_SQL).fetchall())


def test_dedup_with_one_hot_line(spark, scratch_dir):
    # Made-up deliveries: one line id arrives 3000 times across two files, others once.
    import datetime

    import pyarrow as pa

    t = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc)
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    for f in range(2):
        ids = [7] * 1500 + [1000 + f * 10 + i for i in range(10)]
        table = pa.table({
            "line_id": pa.array(ids, pa.int64()),
            "received_at": pa.array([t] * len(ids), pa.timestamp("us", tz="UTC")),
            "event_at": pa.array([None] * len(ids), pa.timestamp("us", tz="UTC")),
            "source": pa.array(["h"] * len(ids)),
            "file_name": pa.array([f"f{f}"] * len(ids)),
            "value": pa.array(["#hot"] * len(ids)),
        })
        pq.write_table(table, os.path.join(folder, f"lines-{f}.parquet"))
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    jobs.start_dedup_lines(read_line_stream(spark, folder, max_files_per_trigger=1), out, checkpoint).awaitTermination()
    ids = sorted(r["line_id"] for r in jobs.read_line_table(spark, out).collect())
    assert ids == sorted([7] + [1000 + f * 10 + i for f in range(2) for i in range(10)])


def test_hourly_flush_just_after_a_compaction_keeps_the_open_hour(spark, scratch_dir, stop):
    # Made-up lines: only the first file has a hashtag, and the job stops after compacting.
    import datetime

    import pyarrow as pa

    t = datetime.datetime(2024, 3, 4, 10, 5, tzinfo=datetime.timezone.utc)
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    for f, value in enumerate(["#Only once", "plain", "plain again"]):
        stamp = pa.array([t + datetime.timedelta(seconds=f)], pa.timestamp("us", tz="UTC"))
        table = pa.table({
            "line_id": pa.array([f], pa.int64()), "received_at": stamp, "event_at": stamp,
            "source": ["h"], "file_name": [f"f{f}"], "value": [value],
        })
        pq.write_table(table, os.path.join(folder, f"lines-{f}.parquet"))
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    lines = read_line_stream(spark, folder, max_files_per_trigger=1)
    jobs.start_hourly_hashtags(lines, stop, out, checkpoint, compact_every=2).awaitTermination()
    jobs.emit_hours(spark, out)
    assert [(r["rank"], r["hashtag"], r["n"]) for r in jobs.read_hourly_hashtags(spark, out).collect()] == [(1, "#only", 1)]


def test_trending_hashtags_survive_restart(spark, scratch_dir, odd_duck, stop):
    out = _run_twice(spark, scratch_dir, lambda *a: hourly.start_trending_hashtags(*a, compact_every=1), stop)
    got = hourly.read_trending_hashtags(spark, out).collect()
    assert_same_rows(got, odd_duck.execute(stream.STREAM_TRENDING_HASHTAGS_SQL).fetchall())


@pytest.mark.parametrize("summary_words", [40, 2000])
def test_day_top_words_stay_within_the_error(spark, scratch_dir, odd_duck, stop, summary_words):
    start = lambda *a: hourly.start_day_top_words(*a, summary_words=summary_words, compact_every=1)
    out = _run_twice(spark, scratch_dir, start, stop)
    exact = odd_duck.execute(f"""
        WITH c AS (SELECT epoch_us(batch_start) // 3600000000 AS hour, word, sum(n) AS n FROM ({stream.STREAM_WORD_COUNTS_PER_BATCH_SQL}) GROUP BY 1, 2),
             h AS (SELECT unnest(range((SELECT min(epoch_us(received_at) // 3600000000) FROM stream_lines),
                                       (SELECT max(epoch_us(received_at) // 3600000000) + 1 FROM stream_lines))) AS hour)
        SELECT h.hour, word, sum(n) FROM h JOIN c ON c.hour BETWEEN h.hour - 23 AND h.hour GROUP BY 1, 2""").fetchall()
    windows: dict[int, dict[str, int]] = {}
    for hour, word, n in exact:
        windows.setdefault(int(hour), {})[word] = int(n)
    got: dict[int, dict[str, int]] = {}
    for row in hourly.read_day_top_words(spark, out).selectExpr("unix_seconds(window_end) div 3600 - 1 AS hour", "word", "n_estimate").collect():
        got.setdefault(row["hour"], {})[row["word"]] = row["n_estimate"]
    assert set(got) == set(windows)
    for hour, words in windows.items():
        lost = sum(words.values()) / (summary_words + 1)
        assert len(got[hour]) == min(10, len(words)) or summary_words < 2000
        assert all(words[w] - lost <= n <= words[w] for w, n in got[hour].items())
        assert max((n for w, n in words.items() if w not in got[hour]), default=0) <= min(got[hour].values()) + lost
    # No hour keeps more words than it may.
    summaries = jobs.read_batches(spark, os.path.join(out, "summaries"), "hour BIGINT, word STRING, n BIGINT")
    assert summaries.groupBy("hour", "batch_id").count().agg({"count": "max"}).first()[0] <= summary_words
