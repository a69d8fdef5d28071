"""Order-insensitive comparison of Spark results with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("text_files", "stop_words", "stream_lines", "line_deliveries", "crime_reports", "crime_reports_unscored")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm_value(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_rows, duck_rows, digits: int = 9) -> None:
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a != b:
        sa, sb = set(map(repr, a)), set(map(repr, b))
        only_spark = [r for r in a if repr(r) not in sb][:5]
        only_duck = [r for r in b if repr(r) not in sa][:5]
        raise AssertionError(
            f"{len(a)} Spark rows vs {len(b)} DuckDB rows\n"
            f"only in Spark: {only_spark}\nonly in DuckDB: {only_duck}"
        )
