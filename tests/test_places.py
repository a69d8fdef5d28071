"""Map hotspots against a flood fill in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from oracle import sf_dir
from wordloom.operators.places import hotspots
from wordloom.plans import crime


def flood_fill(rows):
    """``{(cell_x, cell_y): (n_cells, n_reports, center_x, center_y, top_category)}`` of ``(x, y, category)`` rows."""
    cells: dict[tuple[int, int], list] = {}
    for x, y, category in rows:
        if x is not None and y is not None and -180 <= x <= 180 and -90 <= y <= 90:
            cells.setdefault((math.floor(500.0 * x), math.floor(500.0 * y)), []).append((x, y, category))
    n_rows = sum(map(len, cells.values()))
    dense, found = {c for c, r in cells.items() if len(r) * len(cells) >= 3 * n_rows}, {}
    while dense:
        group, edge = set(), [dense.pop()]
        while edge:
            x, y = edge.pop()
            group.add((x, y))
            near = {(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & dense
            dense -= near
            edge += near
        inside = [r for c in group for r in cells[c]]
        top = min(Counter(r[2] for r in inside).items(), key=lambda c: (-c[1], c[0]))[0]
        mean = [math.fsum(r[i] for r in inside) / len(inside) for i in (0, 1)]
        found[min(group)] = (len(group), len(inside), *(pytest.approx(m, abs=1e-9) for m in mean), top)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incident_hotspots_equal_a_flood_fill(spark, folder):
    rows = [tuple(r) for r in crime.crime_reports_clean(spark, sf_dir(folder)).select("x", "y", "category").collect()]
    got = {tuple(r[:2]): tuple(r[2:]) for r in crime.incident_hotspots(spark, sf_dir(folder)).collect()}
    assert got == flood_fill(rows) and got


def test_a_chain_of_cells_is_one_hotspot(spark):
    # Made-up places: a diagonal chain across both axes, a single cell, and many thin ones.
    chain = [(i / 500 + 0.001, i / 500 + 0.001, "B" if i % 2 else "A") for i in range(-6, 6) for _ in range(20)]
    rows = chain + [(50.001, 50.001, "C")] * 30 + [(100 + i / 100, -20.0, "D") for i in range(90)]
    rows += [(None, 1.0, "D"), (float("nan"), 1.0, "D"), (1.0, 90.1, "D"), (180.0, 90.0, None)]
    got = {tuple(r[:2]): tuple(r[2:]) for r in hotspots(spark.createDataFrame(rows, "x double, y double, category string"), "category").collect()}
    assert got == flood_fill(rows)
    assert got[(-6, -6)][0] == 12 and len(got) == 2
