"""Comparing all members of a group with each other, in blocks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Average members of a block; a task holds two blocks at a time.
BLOCK_MEMBERS = 256


def block_pairs(members: DataFrame, group: str, key: str, block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """Repeat each member once for every pair of blocks of its group that it belongs to.

    A group of up to ``block_members`` is one block.  A larger one is dealt into
    blocks by a hash of ``key``, and ``(group, left, right)`` names a pair of
    them, so every two members meet in exactly one pair: where ``left`` and
    ``right`` are their blocks.  ``block`` is the member's own one.  No task
    receives a whole group, and no pair of members becomes a row.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / F.lit(block_members)).cast("int").alias("_blocks"))
    dealt = members.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    return (
        dealt.select("*", other)
        .withColumn("left", F.least("block", "_other"))
        .withColumn("right", F.greatest("block", "_other"))
        .drop("_blocks", "_other")
    )


def spanning_labels(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row that links reach from it."""
    labels = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(linked, labels, len(labels)).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if np.array_equal(lower, labels):
            return labels
        labels = lower
