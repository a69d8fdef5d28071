"""CSV exports whose fields span lines, read by many tasks.

Spark gives a CSV file with line breaks inside fields to one task, because a
line may or may not start a record.  Counting quotation marks settles it: a
record starts at a line with an even number of them before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.session import materialize

# How much of a record a row holds: all of it, its first lines, or later ones.
WHOLE, OPENING, LATER = range(3)

_PARTS = "source_file string, block long, kind int, first boolean, record string"


def csv_records(
    spark: SparkSession, path: str, quote: str = '"', parse: Callable[[Column], Column] = lambda record: record
) -> DataFrame:
    """``(record, source_file)`` of every record under ``path``, header rows left out.

    Each file starts with a header.  Fields that hold a quotation mark must be
    quoted and the mark in them doubled, as CSV writers do.  Records keep their
    line breaks; empty lines between them are skipped.  ``parse`` makes ``record``
    from the text of a record.

    A first scan adds up the marks of every block of a file, without Python; the
    driver then holds one entry for each block that starts inside a field.  The
    second scan cuts the blocks into records side by side and writes them parsed,
    so that readers of the result never parse them again.  The few records that run
    over the end of a block are put together afterwards.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block")
    )
    marks = F.sum(F.length("value") - F.length(F.translate("value", quote, "")))
    in_file = Window.partitionBy("source_file").orderBy("block")
    before = F.sum("marks").over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    blocks = lines.groupBy("source_file", "block").agg(marks.alias("marks")).withColumn("before", before)
    inside = {(r["source_file"], r["block"]) for r in blocks.where("before % 2 = 1").collect()}

    def found(whole: Column) -> Column:
        """A record's ``parse``, null for headers, empty lines and parts of records."""
        return F.when(whole & ~F.col("first") & (F.col("text") != ""), F.struct(parse(F.col("text")).alias("record"))).alias("found")

    text, whole = F.regexp_replace("record", "\r$", ""), F.col("kind") == WHOLE
    parts = lines.mapInArrow(lambda batches: _cut_blocks(batches, inside, quote), _PARTS).withColumn("text", text)
    piece = F.when(~whole, F.col("record")).alias("record")
    parts = materialize(parts.select("source_file", "block", "kind", "first", piece, found(whole)), "csv-records")
    in_order = in_file.orderBy("block", F.desc("kind"))
    cut = parts.where(~whole).withColumn("number", F.count_if(F.col("kind") == OPENING).over(in_order))
    pieces = F.array_sort(F.collect_list(F.struct("block", (-F.col("kind")).alias("place"), "record")))
    joined = cut.groupBy("source_file", "number").agg(
        F.bool_or("first").alias("first"), F.array_join(F.transform(pieces, lambda p: p["record"]), "\n").alias("record")
    )
    joined = joined.withColumn("text", text).select("source_file", found(F.lit(True)))
    records = parts.where(whole).select("source_file", "found").unionByName(joined)
    return records.where("found IS NOT NULL").select("found.record", "source_file")


def _cut_blocks(batches: Iterator[pa.RecordBatch], inside: set[tuple[str, int]], quote: str) -> Iterator[pa.RecordBatch]:
    """Records of the blocks that a task reads, whose lines arrive in order."""
    block, held, within, first = None, None, False, False

    def rows(records: pa.Array, kind: int) -> pa.RecordBatch:
        nonlocal first
        header = np.zeros(len(records), bool)
        header[:1] = first
        first = False
        columns = [pa.repeat(block[0], len(records)), pa.repeat(block[1], len(records))]
        columns += [pa.array(np.full(len(records), kind, np.int32)), pa.array(header), records]
        return pa.RecordBatch.from_arrays(columns, names=["source_file", "block", "kind", "first", "record"])

    def rest() -> Iterator[pa.RecordBatch]:
        """What is left at the end of a block."""
        if held is not None and len(held):
            complete = not within and pc.sum(pc.count_substring(held, quote)).as_py() % 2 == 0
            yield rows(_joined(held, np.array([0])), WHOLE if complete else LATER if within else OPENING)

    for batch in batches:
        values, files, starts = batch.column("value"), batch.column("source_file"), batch.column("block").to_numpy()
        numbers = files.dictionary_encode().indices.to_numpy()
        edges = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(starts) != 0)) + 1
        for low, high in zip([0, *edges.tolist()], [*edges.tolist(), len(values)]):
            if low == high:
                continue
            current = files[low].as_py(), int(starts[low])
            if current != block:
                yield from rest()
                block, held, within, first = current, None, current in inside, current[1] == 0
            lines = values.slice(low, high - low)
            held = lines if held is None else pa.concat_arrays([held, lines])
            marks = np.asarray(pc.count_substring(held, quote))
            begins = np.flatnonzero((np.cumsum(marks) - marks + within) % 2 == 0)
            if not len(begins):
                continue
            if begins[0]:
                yield rows(_joined(held[: begins[0]], np.array([0])), LATER)
            if len(begins) > 1:
                yield rows(_joined(held[begins[0] : begins[-1]], begins[:-1] - begins[0]), WHOLE)
            held, within = held[begins[-1] :], False
    yield from rest()


def _joined(lines: pa.Array, begins: np.ndarray) -> pa.Array:
    """Lines put together into records, which begin at the given ones."""
    lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(lines)), pa.int32()), lines)
    return pc.binary_join(lists, "\n")
