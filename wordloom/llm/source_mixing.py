"""Mixing documents of several sources to target weights by Poisson replication.

A source's mean repetition rate is its target share of the mixture over its
share of the corpus.  Every document draws its number of copies from the
Poisson distribution with that mean, by inverting the distribution at a uniform
value hashed from its id, or from the whole row where it has none.  Draws need no knowledge of other documents, and a
recomputed task makes the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.joins import bounded_broadcast

# Exponent of the default weights: 1 keeps the sources' shares, 0 makes them equal.
FLATTEN = 0.7
# A larger mean is split into equal parts, one draw each, so the table of the distribution stays short.
MAX_PART_MEAN = 50.0


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    exponent: float = FLATTEN,
    seed: int = 17,
    source: str = "source",
    key: str = "doc_id",
    copy_column: str | None = None,
) -> DataFrame:
    """Repeat or drop documents so that sources reach their weights, in shuffled order.

    ``weights(<source>, weight)`` has one row per source, of any positive scale;
    a source that is missing there, or has a null or negative weight, counts as
    0 and leaves the mixture.  Without ``weights`` a source of ``n`` documents
    weighs ``n ** exponent``.  The result has about as many rows as ``docs`` and
    the same columns, each copy a row of its own; ``copy_column`` adds the
    number of the copy, from 1.

    Documents with a null source form a source of their own.  Rows that agree
    in ``key`` get the same number of copies; a row with a null key has a draw
    of its own, which only equal rows share.  The order is that of a hash of key and copy number within and across the
    partitions, so neighbouring rows come from all over the corpus.
    """
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(F.count("*").alias("_n"))
    if weights is None:
        weighted = sizes.withColumn("_weight", F.pow("_n", F.lit(float(exponent))))
    else:
        given = weights.select(F.col(source).alias("_given"), F.col("weight").cast("double").alias("_weight"))
        weighted = sizes.join(given, F.col("_source").eqNullSafe(F.col("_given")), "left").drop("_given")
        weighted = weighted.withColumn("_weight", F.greatest(F.coalesce("_weight", F.lit(0.0)), F.lit(0.0)))
    totals = weighted.agg(F.sum("_n").alias("_all"), F.sum("_weight").alias("_sum"))
    mean = F.coalesce(F.try_divide(F.col("_weight") * F.col("_all"), F.col("_sum") * F.col("_n")), F.lit(0.0))
    rates = (
        weighted.join(F.broadcast(totals))
        .withColumn("_mean", mean)
        .withColumn("_parts", F.greatest(F.ceil(F.col("_mean") / MAX_PART_MEAN), F.lit(1)).cast("int"))
        .withColumn("_cdf", _poisson_cdf(F.col("_mean") / F.col("_parts")))
        .select("_source", "_parts", "_cdf")
    )
    # Null where there is a key; a hash passes over nulls.
    unkeyed = F.when(F.col(key).isNull(), F.xxhash64(F.struct("*")))
    rows = docs.select(
        F.struct("*").alias("_row"), F.col(key).alias("_key"), unkeyed.alias("_unkeyed"), F.col(source).alias("_own")
    )
    drawn = rows.join(bounded_broadcast(rates), F.col("_own").eqNullSafe(F.col("_source")))
    # The upper 53 bits of a hash, as a value from 0 to below 1.
    uniform = lambda part: F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_key", "_unkeyed", part), 11) / F.lit(2.0**53)
    copies = F.aggregate(
        F.sequence(F.lit(1), "_parts"),
        F.lit(0),
        lambda n, part: n + F.size(F.filter("_cdf", lambda below: below <= uniform(part))),
    )
    copied = drawn.withColumn("_copies", copies).where("_copies > 0")
    copied = copied.select("_row", "_key", F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
    # A repeated key needs no hash of its own: its rows may stand side by side.
    order = copied.withColumn("_order", F.xxhash64(F.lit(seed + 1), "_key", "_copy", F.xxhash64("_row")))
    shuffled = order.repartition("_order").sortWithinPartitions("_order")
    return shuffled.select("_row.*", *([F.col("_copy").alias(copy_column)] if copy_column else []))


def _poisson_cdf(mean):
    """Array of P(count <= k) for k = 0, 1, ... until it reaches 1 within double precision."""
    last = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("below"))

    def extend(state, k):
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["below"], F.array(F.element_at(state["below"], -1) + p)).alias("below"))

    return F.aggregate(F.sequence(F.lit(1), last), start, extend)["below"]
