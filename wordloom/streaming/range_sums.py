"""Running totals over years of hours, from sums of time ranges.

Hours are the leaves of a binary tree whose nodes hold the sum of 1, 2, 4, ...
hours.  A late value changes one node of each level at most, and the total
before an hour is the sum of one node of each level at most.  So neither costs
more the longer a stream has run, and no later total is written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**27 hours, counted from 2**25 hours before the epoch, hold all timestamps that Spark can express.
LEVELS = 27
_ORIGIN = 1 << 25

RANGE_SCHEMA = "level INT, node BIGINT, n BIGINT"


def hour_of(time: str) -> Column:
    """Whole hours from the epoch to a timestamp column."""
    return F.floor(F.unix_seconds(time) / 3600).cast("bigint")


def range_sums(values: DataFrame) -> DataFrame:
    """``(level, node, n)``: the sums of ``values(hour, n)`` over every range that a total may need.

    Those are the first halves of larger ranges.  Sums of several tables add up.
    """
    nodes = _with_nodes(values).where("node % 2 = 0")
    return nodes.groupBy("level", "node").agg(F.sum("n").cast("bigint").alias("n"))


def totals_before(hours: DataFrame, sums: DataFrame) -> DataFrame:
    """``(hour, before)``: for each distinct ``hour``, the sum of all values of earlier hours.

    ``sums`` are rows of :func:`range_sums`, also of several tables.
    """
    asked = _with_nodes(hours.select("hour").distinct()).where("node % 2 = 1").withColumn("node", F.col("node") - 1)
    found = asked.join(sums, ["level", "node"], "left")
    return found.groupBy("hour").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("before"))


def _with_nodes(rows: DataFrame) -> DataFrame:
    levels = rows.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    return levels.withColumn("node", F.expr(f"shiftright(hour + {_ORIGIN}L, level)"))
