"""Table profiling: group counts, null and distinct counts, summary statistics.

Per-column profiles are computed in a single aggregation over the table and
then unpivoted with ``stack``, so a ten-column profile scans the table once
instead of once per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.ranking import top_k


def _stack(pairs: Sequence[tuple[str, Sequence[Column]]], names: Sequence[str]) -> Column:
    """``stack(n, name1, v11, v12, ..., name2, ...)`` as an expression."""
    args: list[Column] = [F.lit(len(pairs))]
    for label, values in pairs:
        args.append(F.lit(label))
        args.extend(values)
    return F.stack(*args).alias(*names)


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per group ``(keys..., n)``; null is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def top_groups(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` largest groups ``(rank, key, n)``, ties by key ascending."""
    best = top_k(count_by(df, [key]), k, [F.col("n").desc(), F.col(key).asc()])
    return best.select(F.col("rank").cast("int"), key, "n")


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, n_null)`` for every column, in one scan."""
    cols = list(cols or df.columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.select(_stack([(c, [F.col(c)]) for c in cols], ["column_name", "n_null"]))


def distinct_count_expr(c: str) -> Column:
    """Exact distinct values of ``c`` with null counted as one value.

    Wrapping the value in a struct makes null a comparable value: the struct
    itself is never null, so ``count(DISTINCT struct(c))`` counts it.
    """
    return F.count_distinct(F.struct(F.col(c)))


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, n_distinct)``, exact, null counted as a value."""
    cols = list(cols or df.columns)
    agg = df.agg(*[distinct_count_expr(c).alias(c) for c in cols])
    return agg.select(_stack([(c, [F.col(c)]) for c in cols], ["column_name", "n_distinct"]))


def approx_distinct_counts(df: DataFrame, cols: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """``(column_name, n_distinct_estimate)`` of non-null values (HyperLogLog++).

    The columns are stacked into ``(column_name, hash)`` rows and counted with
    one sketch per column group.  A single wide aggregation holding one
    precise sketch per column needs thousands of buffer fields, too many for
    generated code; one sketch per group keeps the aggregate compiled.  Each
    task's state is one fixed-size sketch per column, whatever the data size.
    Hashing first gives every column the same type; null stays null and is
    not counted.
    """
    cols = list(cols or df.columns)
    hashed = [F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.xxhash64(F.col(c))) for c in cols]
    stacked = df.select(_stack([(c, [h]) for c, h in zip(cols, hashed)], ["column_name", "h"]))
    counted = stacked.groupBy("column_name").agg(F.approx_count_distinct("h", rsd).alias("n"))
    # Start from the names, so that a table without rows has a row per column too.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name STRING")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_distinct_estimate")
    )


def schema_report(df: DataFrame) -> list[tuple[int, str, str]]:
    """``(position, column_name, data_type)`` from the schema (no data read)."""
    return [(i + 1, f.name, f.dataType.simpleString().upper()) for i, f in enumerate(df.schema.fields)]


def column_profile(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type, n_null, n_distinct)`` in one aggregation."""
    cols = df.columns
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append(distinct_count_expr(c).alias(f"d{i}"))
    agg = df.agg(*aggs)
    pairs = [
        (c, [F.lit(p).cast("int"), F.lit(t), F.col(f"n{p - 1}"), F.col(f"d{p - 1}")])
        for p, c, t in schema_report(df)
    ]
    out = agg.select(_stack(pairs, ["column_name", "position", "data_type", "n_null", "n_distinct"]))
    return out.select("position", "column_name", "data_type", "n_null", "n_distinct")


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, n, mean, stddev, min, max)`` over non-null values.

    Typed doubles, unlike ``DataFrame.describe`` which returns strings.  The
    sample deviation is null below two values.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    agg = df.agg(*aggs)
    pairs = [
        (c, [F.col(f"n{i}"), F.col(f"mean{i}"), F.col(f"sd{i}"), F.col(f"min{i}"), F.col(f"max{i}")])
        for i, c in enumerate(cols)
    ]
    return agg.select(_stack(pairs, ["column_name", "n", "mean", "stddev", "min", "max"]))


def group_means(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Mean of each column per group, ``avg_<col>``, after an optional filter."""
    src = df if where is None else df.where(where)
    return src.groupBy(*keys).agg(*[F.avg(F.col(c)).alias(f"avg_{c}") for c in cols])


def distinct_per_group(df: DataFrame, key: str, col: str, out: str = "n_distinct") -> DataFrame:
    """Distinct values of ``col`` per ``key`` (null counted), with row counts.

    Counting ``(key, col)`` pairs first and then the pairs per key is two
    partial aggregations, cheaper than a distinct-count rewrite.
    """
    pairs = df.groupBy(key, col).agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.groupBy(key).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias(out)
    )
