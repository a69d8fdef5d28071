"""Approximate summaries with fixed size: distinct counts, quantiles, counts.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` are Spark
built-ins whose per-task state does not grow with the data.  Theta
sketches keep the distinct values of a day, and KLL sketches the spread of a
column, in summaries that can be stored and combined later.  The count-min
sketch is built from plain aggregations: each token adds one to ``depth``
cells of a ``depth x width`` grid, chosen by seeded hashes.  Every task
pre-aggregates its own cells, so the shuffle carries at most ``depth x width``
rows per task, and the grid is small enough to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.joins import broadcast_if_within
from wordloom.session import local_frame


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """One row ``(n_estimate)``: distinct non-null values of ``col``."""
    return df.agg(F.approx_count_distinct(F.col(col), rsd).alias("n_estimate"))


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row with a column ``p<100*q>`` per probability, each a value of ``col``.

    The rank of each returned value is within ``1 / accuracy`` of the exact
    rank, relative to the row count.
    """
    q = F.percentile_approx(F.col(col), list(probs), accuracy)
    agg = df.agg(q.alias("_q"))
    return agg.select(*[F.col("_q")[i].alias(f"p{round(p * 100)}") for i, p in enumerate(probs)])


def cms_shape(eps: float, confidence: float) -> tuple[int, int]:
    """``(width, depth)`` of a count-min sketch with error ``eps * total`` and
    failure probability ``1 - confidence`` per key."""
    width = math.ceil(math.e / eps)
    depth = max(1, math.ceil(math.log(1.0 / (1.0 - confidence))))
    return width, depth


def _cells(df: DataFrame, key: str, width: int, depth: int) -> DataFrame:
    """``(columns..., row, col)``: the ``depth`` cells a key hashes to."""
    rows = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    return rows.withColumn("col", F.pmod(F.xxhash64(F.col(key), F.col("row")), F.lit(width)).cast("int"))


def count_min_sketch(counts: DataFrame, key: str, width: int, depth: int) -> DataFrame:
    """The sketch grid ``(row, col, count)`` of keys that occur ``n`` times each."""
    return _cells(counts, key, width, depth).groupBy("row", "col").agg(F.sum("n").alias("count"))


def count_min_estimates(
    keys: DataFrame, key: str, eps: float = 0.001, confidence: float = 0.999
) -> DataFrame:
    """``(key, n_estimate)`` for every distinct key, from a count-min sketch.

    An estimate never falls below the true count, and exceeds it by more than
    ``eps`` times the total count with probability at most ``1 - confidence``.
    The grid is broadcast after a size check; each distinct key probes its
    ``depth`` cells and keeps the smallest.  The keys are counted once: the grid
    adds up their counts, and the same aggregation gives the distinct keys.
    """
    width, depth = cms_shape(eps, confidence)
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    grid = count_min_sketch(counts, key, width, depth)
    probes = _cells(counts, key, width, depth).join(broadcast_if_within(grid, width * depth), ["row", "col"])
    return probes.groupBy(key).agg(F.min("count").cast("bigint").alias("n_estimate"))


# Distinct values that a theta sketch counts exactly, as a power of two.  Beyond it the standard error is 0.8 %.
THETA_SIZE = 14
# Values that a KLL sketch keeps per level.  Ranks are then off by about 0.2 % of the rows.
KLL_SIZE = 1500


def daily_value_sketches(df: DataFrame, time: str, value: str, size: int = THETA_SIZE) -> DataFrame:
    """``(day, sketch)``: a summary of the distinct non-null values of each day in UTC.

    Summaries of any days combine into one for all of them, so later questions
    need no second look at the rows.  A sketch holds at most ``2 ** size`` hashes.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int")).alias("day")
    hashed = F.when(F.col(value).isNotNull(), F.xxhash64(value))
    return df.groupBy(day).agg(F.theta_sketch_agg(hashed, size).alias("sketch"))


def distinct_in_range(sketches: DataFrame, first_day: str, last_day: str, size: int = THETA_SIZE) -> DataFrame:
    """One row ``(n_estimate)``: distinct values from ``first_day`` to ``last_day``, both included."""
    chosen = sketches.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    union = chosen.agg(F.theta_union_agg("sketch", size).alias("sketch"))
    return union.select(F.coalesce(F.theta_sketch_estimate("sketch"), F.lit(0)).cast("bigint").alias("n_estimate"))


def monthly_distinct(sketches: DataFrame, size: int = THETA_SIZE) -> DataFrame:
    """Distinct values of each month, of the year up to it, and of it and the month before alike.

    Returns ``(month_start, n_month, n_year, n_returning)`` for the months that
    have daily sketches.
    """
    estimate = lambda c: F.theta_sketch_estimate(c).cast("bigint")
    month = F.trunc("day", "month").alias("month_start")
    months = sketches.groupBy(month).agg(F.theta_union_agg("sketch", size).alias("sketch"))
    later = F.explode(F.sequence(F.lit(0), F.lit(11))).alias("later")
    years = (
        months.select("month_start", "sketch", later)
        .groupBy(F.add_months("month_start", F.col("later")).alias("month_start"))
        .agg(F.theta_union_agg("sketch", size).alias("year"))
    )
    before = months.select(F.add_months("month_start", 1).alias("month_start"), F.col("sketch").alias("before"))
    found = months.join(years, "month_start").join(before, "month_start", "left")
    returning = F.when(F.col("before").isNotNull(), estimate(F.theta_intersection("sketch", "before")))
    return found.select(
        "month_start",
        estimate("sketch").alias("n_month"),
        estimate("year").alias("n_year"),
        F.coalesce(returning, F.lit(0)).cast("bigint").alias("n_returning"),
    )


def quantiles_by_group(df: DataFrame, group: str, cols: Sequence[str], probs: Sequence[float], size: int = KLL_SIZE) -> DataFrame:
    """Quantiles of columns for each ``group`` and, with a null group, for all rows.

    Returns ``(group, column_name, n)`` and a column ``p05`` for a probability of
    0.05.  Nulls and NaN do not count.  Quantiles are values of the column.  The
    rows are read once: the sketches of the groups add up to that of all rows.
    """
    number = lambda c: F.when(~F.isnan(c), F.col(c).cast("double"))
    stacked = df.select(group, F.stack(F.lit(len(cols)), *[x for c in cols for x in (F.lit(c), number(c))]).alias("column_name", "value"))
    each = stacked.groupBy(group, "column_name").agg(
        F.count("value").alias("n"), F.kll_sketch_agg_double("value", size).alias("sketch")
    )
    total = each.groupBy("column_name").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", size).alias("sketch"))
    null = F.lit(None).cast(df.schema[group].dataType).alias(group)
    # Start from the names, so that a table without rows has a row per column too.
    total = local_frame(df.sparkSession, [(c,) for c in cols], "column_name STRING").join(total, "column_name", "left")
    total = total.select(null, "column_name", F.coalesce("n", F.lit(0)).alias("n"), "sketch")
    both = each.where(F.col(group).isNotNull()).unionByName(total)
    found = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, map(float, probs)))))
    named: list[Column] = [found[i].alias(f"p{round(100 * p):02d}") for i, p in enumerate(probs)]
    return both.select(group, "column_name", "n", *named)
