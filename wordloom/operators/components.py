"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours over to the smallest node it sees, then its smaller ones.  Both
    are a minimum per node, combined before the shuffle, and a join back, which
    adaptive execution splits for a node with very many edges.  The edges never
    grow in number and end as one star per component.  Each step is written to
    the shared folder, so a lost executor costs no earlier step.  Self-loops
    and repeated edges do no harm; no edges give no rows.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "components")
    state = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        links = (
            both.join(lowest, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
            .distinct()
        )
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(moved.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "components")
        previous, state = state, _fingerprint(links)
        if state == previous:
            break
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())
