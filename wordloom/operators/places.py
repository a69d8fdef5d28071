"""Places on a map where rows pile up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.components import connected_components
from wordloom.session import materialize

# Neighbours of a cell that have a larger number; the others see it as theirs.
_LATER_NEIGHBOURS = [(0, 1), (1, -1), (1, 0), (1, 1)]
_HALF = 1 << 31


def _cell(cell_x: Column, cell_y: Column) -> Column:
    """One number for a cell, in the order of ``cell_x``, then ``cell_y``."""
    return cell_x * (2 * _HALF) + cell_y + _HALF


def hotspots(df: DataFrame, category: str, x: str = "x", y: str = "y", cells_per_unit: int = 500, density: int = 3) -> DataFrame:
    """Groups of neighbouring map cells that hold far more rows than most.

    A cell is dense if it has at least ``density`` times the rows of an average
    cell with rows.  Dense cells that touch, at a corner too, belong together.
    Returns a row per group: its first cell ``(cell_x, cell_y)``, ``n_cells``,
    ``n_reports``, the mean place ``(center_x, center_y)`` and ``top_category``,
    the most frequent category (the first by name of equals).  Rows whose
    coordinates are missing or no longitude and latitude are left out.

    The rows are read once and added up per cell and category; all else works on
    these sums, and a place with very many rows is a few of them.
    """
    placed = df.where(F.col(x).between(-180, 180) & F.col(y).between(-90, 90))
    number = lambda c: F.floor(F.lit(float(cells_per_unit)) * F.col(c))
    sums = placed.groupBy(_cell(number(x), number(y)).alias("cell"), F.col(category).alias("category")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sum_x"), F.sum(y).alias("sum_y")
    )
    sums = materialize(sums, "map-cells")
    cells = sums.groupBy("cell").agg(F.sum("n").alias("n"))
    n_rows, n_cells = cells.agg(F.sum("n"), F.count(F.lit(1))).first()
    dense = materialize(cells.where(F.col("n") * n_cells >= density * (n_rows or 0)).select("cell"), "dense-cells")

    shifts = F.explode(F.array(*[F.lit(dx * 2 * _HALF + dy) for dx, dy in _LATER_NEIGHBOURS]))
    beside = dense.select(F.col("cell").alias("a"), shifts.alias("shift")).select("a", (F.col("a") + F.col("shift")).alias("b"))
    touching = beside.join(dense.select(F.col("cell").alias("b")), "b")
    groups = dense.join(connected_components(touching).withColumnRenamed("node", "cell"), "cell", "left")
    groups = groups.select("cell", F.coalesce("component", "cell").alias("first"))

    per_category = sums.join(groups, "cell").groupBy("first", "category").agg(
        F.sum("n").alias("n"), F.sum("sum_x").alias("sum_x"), F.sum("sum_y").alias("sum_y")
    )
    totals = per_category.groupBy("first").agg(
        F.sum("n").alias("n_reports"),
        (F.sum("sum_x") / F.sum("n")).alias("center_x"),
        (F.sum("sum_y") / F.sum("n")).alias("center_y"),
        F.min(F.struct(-F.col("n"), F.col("category").alias("category")))["category"].alias("top_category"),
    )
    found = totals.join(groups.groupBy("first").agg(F.count(F.lit(1)).alias("n_cells")), "first")
    return found.select(
        F.shiftright("first", 32).alias("cell_x"),
        (F.col("first").bitwiseAND(2 * _HALF - 1) - _HALF).alias("cell_y"),
        "n_cells",
        "n_reports",
        "center_x",
        "center_y",
        "top_category",
    )
