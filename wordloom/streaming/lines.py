"""Reading and cleaning a stream of text lines."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.functions.text import hashtag_tokens
from wordloom.sources.tables import STREAM_LINE_SCHEMA


def stream_source_path(data_dir: str, name: str) -> str:
    """Path a file stream watches for the table ``name`` under ``data_dir``.

    A file source watches a folder or a glob, not a single file.  The glob
    ``name.parque[t]`` matches exactly the table, whether it is stored as one
    file or as a folder of part files.
    """
    return os.path.join(data_dir, f"{name}.parque[t]")


def read_line_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
    schema: T.StructType = STREAM_LINE_SCHEMA,
) -> DataFrame:
    """Lines arriving as files under ``path``, with the line schema.

    Parquet (or any typed format) files carry the columns of ``schema``
    themselves and are read with it explicitly.  Plain text files (``file_format="text"``)
    carry one line per text line: each is stamped with the time its
    micro-batch started and the file it came from, and the other columns are
    null.
    """
    if file_format == "text":
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        raw = reader.load(path)
        return raw.select(
            F.lit(None).cast("bigint").alias("line_id"),
            F.current_timestamp().alias("received_at"),
            F.lit(None).cast("timestamp").alias("event_at"),
            F.lit(None).cast("string").alias("source"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("value"),
        )
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, shaped like the line schema.

    A socket carries bare text, so each line is stamped with the time its
    micro-batch started (``received_at``) and the other columns are null.  A
    socket cannot be replayed, so jobs on it cannot promise recovery from a
    checkpoint; use a file or message-queue source for that.
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
    return raw.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.current_timestamp().alias("received_at"),
        F.lit(None).cast("timestamp").alias("event_at"),
        F.lit(f"{host}:{port}").alias("source"),
        F.lit(None).cast("string").alias("file_name"),
        F.col("value"),
    )


def batch_start(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket holding ``ts``, aligned to the epoch."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.window(col, f"{seconds} seconds")["start"]


def flagged_tokens(lines: DataFrame, stop: DataFrame, keep: list[str], keep_empty: bool = False) -> DataFrame:
    """``keep`` columns, ``pos``, ``word`` and ``is_stop`` per hashtag-profile token.

    With ``keep_empty`` every line yields at least one row (a null ``word``
    when it has no tokens), so line counts survive the explode.  ``stop`` is a
    static table that the job takes once at start (``bounded_local``).
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    toks = lines.select(*keep, explode(hashtag_tokens(F.col("value"))).alias("pos", "word"))
    flag = stop.select("word").distinct().withColumn("is_stop", F.lit(True))
    joined = toks.join(flag, "word", "left")
    return joined.select(*keep, F.col("pos").cast("int").alias("pos"), "word", F.coalesce("is_stop", F.lit(False)).alias("is_stop"))


def kept_tokens(lines: DataFrame, stop: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``pos`` and ``word`` of every token that is not a stop word."""
    toks = lines.select(*keep, F.posexplode(hashtag_tokens(F.col("value"))).alias("pos", "word"))
    kept = toks.join(stop.select("word"), "word", "left_anti")
    return kept.select(*keep, F.col("pos").cast("int").alias("pos"), "word")
