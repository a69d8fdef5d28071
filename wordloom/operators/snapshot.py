"""Latest-version snapshots: keep the newest row of every key.

Files read again after an edit arrive as new rows for an old path.  The corpus
table keeps one row per path, the newest, and an upsert is the same rule
applied to the union of the table and the new reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``newest_first`` order.

    ``row_number() == 1`` lets Spark insert a per-task group limit before the
    shuffle, so a key with many versions sends one row per task onwards.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop(
        "_version_rank"
    )


def upsert_latest(
    current: DataFrame, updates: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]
) -> DataFrame:
    """The table ``current`` after merging ``updates``: newest row per key wins."""
    return latest_per_key(current.unionByName(updates), keys, newest_first)
