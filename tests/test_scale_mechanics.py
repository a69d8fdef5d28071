"""Mechanisms the queries rely on at scale, checked against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wordloom.operators.joins import bounded_broadcast
from wordloom.operators.ranking import by_count, global_rank, top_k_per_group
from wordloom.sources import tables
from wordloom.streaming.jobs import _HOUR, _hours_closing_between


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_global_rank_matches_a_sort_with_heavy_ties(spark):
    rng = random.Random(7)
    # A made-up frequency table: a third of the words share the count 1.
    rows = [(f"w{i:05d}", 1 if i % 3 == 0 else rng.randint(1, 40)) for i in range(20_000)]
    df = spark.createDataFrame(rows, "word STRING, n BIGINT").repartition(13)
    ranked = {r["word"]: r["rank"] for r in global_rank(df, by_count()).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [ranked[w] for w, _ in expected] == list(range(1, len(rows) + 1))


def test_broadcast_falls_back_to_a_shuffle_join_above_its_bound(spark):
    big = spark.range(5000).select((F.col("id") % 50).cast("string").alias("word"))
    small = spark.createDataFrame([(str(i),) for i in range(0, 50, 2)], "word STRING")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(bounded_broadcast(small, max_rows=100), "word", "left_anti")
        unhinted = big.join(bounded_broadcast(small, max_rows=10), "word", "left_anti")
        assert "BroadcastHashJoin" in _plan(hinted)
        assert "BroadcastHashJoin" not in _plan(unhinted)
        assert sorted(hinted.collect()) == sorted(unhinted.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_top_k_per_group_with_one_hot_group(spark):
    # A made-up table where one group holds a third of all rows.
    rows = [("hot", f"w{i}", i % 17) for i in range(3000)] + [(f"g{i % 20}", f"w{i}", i % 5) for i in range(6000)]
    df = spark.createDataFrame(rows, "g STRING, word STRING, n BIGINT").repartition(8)
    got = {(r["g"], r["rank"], r["word"]) for r in top_k_per_group(df, 3, ["g"], by_count()).collect()}
    expected = set()
    for g in {r[0] for r in rows}:
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        expected |= {(g, i + 1, r[1]) for i, r in enumerate(best)}
    assert got == expected


def test_hours_close_once_their_end_passes_the_horizon():
    h = 1_709_510_400 * 1_000_000  # a whole UTC hour, in microseconds
    assert _hours_closing_between(None, h + 5 * _HOUR) == set()
    assert _hours_closing_between(h + 10, h + _HOUR + 10) == {h}
    assert _hours_closing_between(h + 10, h + 3 * _HOUR) == {h, h + _HOUR, h + 2 * _HOUR}
    assert _hours_closing_between(h + _HOUR, h + _HOUR + 5) == set()


def test_a_table_in_one_row_group_is_dealt_over_tasks_by_its_rows(spark, scratch_dir, monkeypatch):
    spark.range(40_000).coalesce(1).write.parquet(f"{scratch_dir}/numbers.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        # The file has many splits, but its one row group falls to a single task.
        sizes = lambda df: [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
        assert sizes(tables.read_table(spark, scratch_dir, "numbers")) == [40_000]
        cores = spark.sparkContext.defaultParallelism
        spread_out = sizes(tables.read_table(spark, scratch_dir, "numbers", spread_out=True))
        assert sum(spread_out) == 40_000 and max(spread_out) <= 40_000 / cores * 1.1
        monkeypatch.setattr(tables, "TASK_ROWS", 1000)
        by_rows = sizes(tables.read_table(spark, scratch_dir, "numbers", spread_out=True))
        assert sum(by_rows) == 40_000 and max(by_rows) <= 1100
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
