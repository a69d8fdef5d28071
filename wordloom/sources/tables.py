"""Table, folder, CSV and stream readers.

Library code never names a data folder: every reader takes its path as an
argument.  Readers return lazy DataFrames, so Catalyst prunes the columns a
query does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.session import local_frame
from wordloom.sources.csv_records import csv_records
from wordloom.sources.listing import empty_files

# Rows of a stored table that one task handles at most, so that what it reads or caches stays small.
TASK_ROWS = 500_000

# Typed layout of the labelled incident reports (CSV export and table).
CRIME_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("dates", T.TimestampType()),
        T.StructField("category", T.StringType()),
        T.StructField("descript", T.StringType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("pd_district", T.StringType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)

# Lines received from a text stream; file streams always use this schema.
STREAM_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("event_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Lines as relays deliver them, each delivery with its own number and time.
LINE_DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    spread_out: bool = False,
) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``.

    ``columns`` narrows the scan (Catalyst would prune anyway; naming them keeps
    the plan readable).  ``spread_out`` applies :func:`spread_table` for tables
    whose rows feed CPU-heavy text work.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return spread_table(df) if spread_out else df


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread an under-partitioned scan over the cluster's cores.

    A Parquet file is split by row group, so a table stored in a few large row
    groups is scanned by a few tasks however many cores exist, and every
    narrow step after the scan (tokenising, hashing) runs in those tasks too.
    When the scan would leave more than half of the default parallelism idle,
    the rows are round-robined over that many tasks (one shuffle of the
    selected columns).  A large table already scans as thousands of splits, so
    for it this is a no-op and adds no shuffle.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def spread_table(df: DataFrame) -> DataFrame:
    """:func:`spread` for a stored Parquet table, by its rows as well as its splits.

    All rows of a row group fall to one task, and the other splits of the file
    are empty.  So where the splits are enough, their rows are counted, which
    reads only the files' footers.  If one has more than ``TASK_ROWS``, or twice
    its share, the rows are dealt over as many tasks as their number asks for.
    """
    dealt = spread(df)
    if dealt is not df:
        return dealt
    splits = df.groupBy(F.spark_partition_id()).count()
    rows, most = splits.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    target = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))
    return df.repartition(target) if most > min(TASK_ROWS, math.ceil(2 * rows / target)) else df


def read_text_folder(
    spark: SparkSession, path: str, recursive: bool = True, include_empty: bool = True
) -> DataFrame:
    """Read every file under ``path`` whole, one row per file.

    Returns ``(path, modified_at, body)``: the file's full URI, its modification
    time and its content decoded as UTF-8.  ``path`` may be a folder or a glob.
    Spark's file sources skip zero-length files, so with ``include_empty`` those
    are added as rows with an empty body, from a listing made by the tasks.
    """
    reader = spark.read.format("text").option("wholetext", "true")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"),
    )
    if not include_empty:
        return df
    return df.unionByName(empty_files(spark, path, recursive).withColumn("body", F.lit("")))


def from_texts(spark: SparkSession, texts: Iterable[str | None], start_id: int = 0) -> DataFrame:
    """Distribute an in-memory list of documents as ``(doc_id, text)``."""
    rows = [(start_id + i, t) for i, t in enumerate(texts)]
    return local_frame(spark, rows, "doc_id BIGINT, text STRING")


# What the reader takes an empty unquoted field for.  Unicode reserves these two
# code points as noncharacters, so no text is mistaken for null.
CSV_NULL = "\uffff\ufffe"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    corrupt_column: str = "_corrupt_record",
    multi_line: bool = True,
    **options: str,
) -> DataFrame:
    """Read a CSV export with a header row.

    With a ``schema``, fields are parsed permissively: a row that does not fit
    keeps its raw text in ``corrupt_column`` (and nulls elsewhere) instead of
    failing the job, so callers can quarantine it.  Without one, types are
    inferred.  Quoted fields keep their white space.  An empty field is null and
    a quoted empty one an empty string, so no text stands for null.  Quoted
    fields may span lines; exports without such fields can turn ``multi_line``
    off, and several tasks then share a large file.
    """
    reader = (
        spark.read.option("header", "true")
        .option("multiLine", str(multi_line).lower())
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", CSV_NULL)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .options(**options)
    )
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(corrupt_column, T.StringType())])
    return (
        reader.schema(with_corrupt)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt_column)
        .csv(path)
    )


def read_csv_in_parts(
    spark: SparkSession, path: str, schema: T.StructType, corrupt_column: str = "_corrupt_record", **options: str
) -> DataFrame:
    """As :func:`read_csv` with a schema, but several tasks share a large file.

    Fields may still span lines: :func:`~wordloom.sources.csv_records.csv_records`
    finds where records start, and Spark parses them.  The result has the column
    ``source_file`` too.  The parsed records are written once to the shared folder.
    """
    given = {
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": CSV_NULL,
        "timestampFormat": CSV_TIMESTAMP_FORMAT,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": corrupt_column,
    } | options
    with_corrupt = T.StructType([*schema.fields, T.StructField(corrupt_column, T.StringType())])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in with_corrupt)
    records = csv_records(spark, path, given.get("quote", '"'), lambda record: F.from_csv(record, fields, given))
    return records.select("record.*", "source_file")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV export that :func:`read_csv` reads back unchanged."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


def split_quarantine(parsed: DataFrame, corrupt_column: str = "_corrupt_record") -> tuple[DataFrame, DataFrame]:
    """``(good, quarantined)`` rows of a permissive parse.

    ``quarantined`` keeps the raw text and the file it came from.  Spark refuses
    queries on a raw CSV that reference only the corrupt-record column, so it
    also carries the file path.
    """
    bad = F.col(corrupt_column).isNotNull()
    if "source_file" not in parsed.columns:
        parsed = parsed.withColumn("source_file", F.col("_metadata.file_path"))
    good = parsed.where(~bad).drop(corrupt_column, "source_file")
    quarantined = parsed.where(bad).select(F.col(corrupt_column).alias("raw_record"), "source_file")
    return good, quarantined


def load_csv_table(
    spark: SparkSession, csv_path: str, schema: T.StructType, out_path: str, quarantine_path: str
) -> DataFrame:
    """Parse a CSV export with ``schema``, write the typed rows to ``out_path``
    and the rows that failed to parse to ``quarantine_path`` (both Parquet).

    Several tasks share a large file.  Returns the typed table as written.
    """
    good, bad = split_quarantine(read_csv_in_parts(spark, csv_path, schema))
    good.write.mode("overwrite").parquet(out_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(out_path)
