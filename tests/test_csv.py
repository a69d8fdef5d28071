"""CSV exports with line breaks in their fields, read whole and in small blocks."""

from __future__ import annotations

import csv
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.sources.csv_records import csv_records
from wordloom.sources.tables import read_csv, read_csv_in_parts, split_quarantine

SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("text", T.StringType()), T.StructField("more", T.StringType())])


@pytest.fixture()
def small_blocks(spark):
    """Files are read in blocks of 64 bytes, so that many fields run over their ends."""
    names = {"spark.sql.files.maxPartitionBytes": "64b", "spark.sql.files.openCostInBytes": "0"}
    before = {n: spark.conf.get(n) for n in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _write(path, rows, **how):
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, **how).writerows([["n", "text", "more"], *rows])


def test_blocks_of_a_file_give_its_records(spark, scratch_dir, small_blocks):
    draw = random.Random(2)
    pieces = ["a", " ", ",", '"', "\n", "\r\n", "é", "long " * 20]
    text = lambda: "".join(draw.choice(pieces) for _ in range(draw.randrange(6)))
    rows = {}
    for name, ends in (("a", "\n"), ("b", "\r\n")):
        found = [(i, text() + "|", "x" + text()) for i in range(120)]
        rows |= {(name, i): r for i, *r in found}
        _write(os.path.join(scratch_dir, f"{name}.csv"), found, lineterminator=ends, quoting=csv.QUOTE_NONNUMERIC)
    got = read_csv_in_parts(spark, scratch_dir, SCHEMA)
    assert {(os.path.basename(r["source_file"])[0], r["n"]): [r["text"], r["more"]] for r in got.collect()} == rows
    assert got.where("_corrupt_record IS NOT NULL").count() == 0
    assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 20


def test_parts_equal_the_whole_file_reader(spark, scratch_dir, small_blocks):
    # Made-up rows: missing, quoted empty and padded fields, an empty line, a number that is none, a short row.
    with open(os.path.join(scratch_dir, "odd.csv"), "w", encoding="utf-8") as file:
        file.write('n,text,more\n1,,""\n\n2," pad ", x\nzwei,"a\nb",c\n3,"end\n\n"\n4,"",last')
    columns = ["n", "text", "more"]
    whole = {tuple(r) for r in read_csv(spark, scratch_dir, SCHEMA).select(*columns).collect()}
    parts = read_csv_in_parts(spark, scratch_dir, SCHEMA)
    assert {tuple(r) for r in parts.select(*columns).collect()} == whole and len(whole) == 5
    assert {r[0][:4] for r in parts.where("_corrupt_record IS NOT NULL").select("_corrupt_record").collect()} == {"zwei", "3,\"e"}


def test_records_are_parsed_before_they_are_written(spark, scratch_dir):
    # Made-up rows, one of which does not fit the schema.
    _write(os.path.join(scratch_dir, "rows.csv"), [(1, "a", ""), ("two", "b", None), (3, "c\nd", "e")])
    good, bad = split_quarantine(read_csv_in_parts(spark, scratch_dir, SCHEMA))
    assert sorted(r["n"] for r in good.collect()) == [1, 3]
    assert [r["raw_record"] for r in bad.collect()] == ["two,b,"]
    # The scan of stored records skips those that were parsed well, instead of parsing all again.
    assert "IsNotNull(found.record._corrupt_record)" in bad._jdf.queryExecution().executedPlan().toString()


def test_files_without_rows(spark, scratch_dir):
    _write(os.path.join(scratch_dir, "head.csv"), [])
    open(os.path.join(scratch_dir, "nothing.csv"), "w").close()
    assert csv_records(spark, scratch_dir).count() == 0
    assert read_csv_in_parts(spark, scratch_dir, SCHEMA).agg(F.sum("n")).first()[0] is None
