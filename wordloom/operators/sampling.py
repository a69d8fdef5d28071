"""Repeatable samples, splits and sampled estimates over any table.

Draws come from :func:`wordloom.functions.hashing.uniform`, a hash of a row key,
so a sample or split is the same on every run, layout and retry, and all copies
of a key fall on the same side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.hashing import uniform
from wordloom.operators.ranking import top_k


def with_uniform(df: DataFrame, key: str, names: Sequence[str] = ("split",), seed: int = 654) -> DataFrame:
    """Add one uniform ``[0, 1)`` column per name, ``u_<name>``."""
    return df.select("*", *[uniform(F.col(key), seed, n).alias(f"u_{n}") for n in names])


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int = 654, name: str = "sample") -> DataFrame:
    """Rows whose key draws below ``fraction``; a pushed-down projection filter."""
    return df.where(uniform(F.col(key), seed, name) < F.lit(fraction))


def split_label(key: str, train_fraction: float = 0.75, seed: int = 654, name: str = "split") -> Column:
    """``'train'`` when the key draws below ``train_fraction``, else ``'test'``."""
    return F.when(uniform(F.col(key), seed, name) < F.lit(train_fraction), F.lit("train")).otherwise(
        F.lit("test")
    )


def train_test_split(
    df: DataFrame, key: str, train_fraction: float = 0.75, seed: int = 654, name: str = "split"
) -> tuple[DataFrame, DataFrame]:
    """Disjoint ``(train, test)`` sides that together hold every row."""
    u = uniform(F.col(key), seed, name)
    return df.where(u < F.lit(train_fraction)), df.where(u >= F.lit(train_fraction))


def estimate_share(df: DataFrame, predicate: Column, scale: float = 1.0) -> DataFrame:
    """One row ``(n, hits, estimate)``: scaled share of rows meeting ``predicate``.

    A null predicate counts as a miss; the estimate is null on empty input.
    """
    hit = F.coalesce(predicate, F.lit(False))
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(hit).alias("hits"))
    return agg.withColumn("estimate", _scaled_share(scale))


def estimate_share_by_block(
    df: DataFrame, predicate: Column, key: str, blocks: int, scale: float = 1.0
) -> DataFrame:
    """``(block, n, hits, estimate)`` per non-empty block plus a pooled row.

    The block is ``pmod(key, blocks)``.  The pooled row (block null) adds up the
    per-block rows, whose aggregation Spark runs once for both, and is there for
    an empty table too; its estimate is the n-weighted mean of the block estimates.
    """
    hit = F.coalesce(predicate, F.lit(False))
    blocked = df.select(F.pmod(F.col(key), F.lit(blocks)).cast("int").alias("block"), hit.alias("_hit"))
    each = blocked.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.count_if("_hit").alias("hits"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    pooled = each.agg(total("n"), total("hits")).select(F.lit(None).cast("int").alias("block"), "n", "hits")
    agg = each.unionByName(pooled)
    return agg.withColumn("estimate", _scaled_share(scale))


def share_intervals(sample: DataFrame, group: str, key: str, z: float = 1.96) -> DataFrame:
    """Each group's share of the rows that ``sample`` was drawn from, with an interval.

    Returns ``(group, n, hits, estimate, low, high)``.  ``sample`` was drawn by
    ``key``, as :func:`hash_sample` does.  With the default ``z`` about 95 of 100
    such intervals contain the true share, for rare groups too (Wilson's score
    interval).  Rows that share a key come together or not at all and say less
    than as many single ones, so they widen it.
    """
    repeats = sample.groupBy(group, key).agg(F.count(F.lit(1)).alias("_rows"))
    groups = repeats.groupBy(group).agg(F.sum("_rows").alias("hits"), F.sum(F.col("_rows") * F.col("_rows")).alias("_squares"))
    total = groups.agg(F.sum("hits")).scalar()
    p, n = F.col("estimate"), F.col("n") * F.col("hits") / F.col("_squares")
    spread = F.sqrt(p * (1 - p) / n + F.lit(z * z / 4) / (n * n)) * z
    middle, scale = p + F.lit(z * z / 2) / n, 1 + F.lit(z * z) / n
    measured = groups.withColumn("n", total).withColumn("estimate", F.col("hits") / F.col("n"))
    return measured.select(
        group,
        "n",
        "hits",
        "estimate",
        F.greatest(F.lit(0.0), F.least(p, (middle - spread) / scale)).alias("low"),
        F.least(F.lit(1.0), F.greatest(p, (middle + spread) / scale)).alias("high"),
    )


def weighted_sample(df: DataFrame, key: str, weight: str, k: int, seed: int = 654, name: str = "weighted") -> DataFrame:
    """``k`` rows without replacement, each with a chance in proportion to ``weight``, and their ``rank``.

    Every row draws an exponential waiting time that is the shorter the larger
    its weight, and the ``k`` shortest win.  The draws come from a hash of
    ``key``, so the sample is repeatable; each task keeps its own ``k`` best rows
    and nothing is sorted whole.  Rows without a positive weight never win.
    """
    u = uniform(F.col(key), seed, name)
    waiting = F.when(u > 0, -F.log(u) / F.col(weight))
    drawn = df.where(F.col(weight) > 0).withColumn("_waiting", waiting)
    return top_k(drawn, k, [F.col("_waiting").asc_nulls_last(), F.col(key).asc()]).drop("_waiting")


def _scaled_share(scale: float) -> Column:
    return F.lit(scale) * F.try_divide(F.col("hits").cast("double"), F.col("n").cast("double"))
