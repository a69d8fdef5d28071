"""Ordering operators: top-k, top-k per group and a distributed global rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.session import materialize


def by_count(count_col: str = "n", key_col: str = "word") -> list[Column]:
    """Most frequent first, ties by key ascending (code-point order)."""
    return [F.col(count_col).desc(), F.col(key_col).asc()]


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank_col``.

    ``orderBy().limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
    its own k best rows and only those reach the final merge, so no full sort
    or shuffle of ``df`` happens.  The numbering then runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    k: int,
    group: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k within the group.

    A ``row_number`` filter lets Spark insert a ``WindowGroupLimit`` before the
    shuffle, so each task forwards at most k rows per group and a hot group
    reaches its final task already cut down to k rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..N in ``order``, without moving rows to one task.

    ``order`` must be a total order (it ends with a unique key).  A window
    without ``partitionBy`` would sort the whole table in a single task.
    Instead the rows are range-partitioned on the order (a distributed sort)
    and written once to the shared folder, each with its range partition and
    its position inside it (``monotonically_increasing_id`` keeps the position
    in its low 33 bits).  A row's rank is the number of rows in earlier range
    partitions plus its position; only one count per partition comes back to
    the driver.  The stored positions make the result independent of how the
    written table is read back.
    """
    pid = F.spark_partition_id()
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*",
        pid.alias("_range"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)).alias("_pos"),
    )
    stored = materialize(tagged, "ranked")
    sizes = stored.groupBy("_range").count().collect()
    offsets: list[Column] = []
    running = 0
    for row in sorted(sizes, key=lambda r: r["_range"]):
        offsets += [F.lit(row["_range"]), F.lit(running)]
        running += row["count"]
    if not offsets:
        return stored.drop("_range", "_pos").withColumn(rank_col, F.lit(None).cast("bigint"))
    offset = F.create_map(*offsets)[F.col("_range")]
    ranked = stored.withColumn(rank_col, (offset + F.col("_pos") + 1).cast("bigint"))
    return ranked.drop("_range", "_pos")
