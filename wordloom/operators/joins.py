"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (in rows) that is sent whole to every executor.  Stop
# lists, vocabularies and per-class tables sit far below it; beyond it the join
# falls back to a shuffle join planned by Spark.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast if it has at most ``max_rows`` rows.

    The check runs ``small.limit(max_rows + 1).count()``, a job that reads at
    most ``max_rows + 1`` rows of the lookup table and never touches the large
    side.  Above the bound the DataFrame is returned unhinted, and Spark's
    planner and adaptive execution choose a shuffle join.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def broadcast_if_within(small: DataFrame, n_rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast when its known row count is within the bound.

    For tables built from driver-side lists (a vocabulary, a label set) whose
    size is already known, so no counting job is needed.
    """
    return F.broadcast(small) if n_rows <= max_rows else small


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with a lookup table, broadcasting it when its size allows."""
    return big.join(bounded_broadcast(small, max_rows), on=on, how=how)


def bounded_local(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Take a bounded lookup table into the plan once, broadcast.

    For a static side that a long-running job joins in every micro-batch (a
    stop list): within the bound its rows are collected once and held as a
    local relation, so micro-batches neither recompute nor re-check it.  Above
    the bound the table is returned as it is and joined by shuffle.
    """
    from wordloom.session import local_frame

    rows = small.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return small
    return F.broadcast(local_frame(small.sparkSession, [tuple(r) for r in rows], small.schema))
