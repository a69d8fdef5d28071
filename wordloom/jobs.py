"""Command-line job entry points.

Each job takes its input paths, parameters and an output path, runs on the
session ``spark-submit`` provides (or a local one), and writes Parquet::

    python -m wordloom.jobs word-frequency --text-files T --stop-words S --output O
    python -m wordloom.jobs snapshot --folder F --output O [--corpus C] [--lang es]
    python -m wordloom.jobs load-csv --csv F --output O --quarantine Q
    python -m wordloom.jobs profile-reports --csv F --output O [--typed]
    python -m wordloom.jobs train-category --reports R --model M --output O [--kind forest]
    python -m wordloom.jobs score-category --reports U --model M --output O
    python -m wordloom.jobs stream top-words --lines L --stop-words S --output O --checkpoint C
    python -m wordloom.jobs query NAME --input DIR --output O

Batch outputs are written with ``overwrite``; stream jobs resume from their
checkpoint folder.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.hashing import uniform
from wordloom.operators import classify as C
from wordloom.operators.frequency import count_words, kept_words
from wordloom.operators.ranking import by_count, global_rank
from wordloom.operators.snapshot import latest_per_key, upsert_latest
from wordloom.operators.stopwords import normalize_stop_list, read_stop_words_file
from wordloom.sources.tables import (
    CRIME_REPORT_SCHEMA, LINE_DELIVERY_SCHEMA, STREAM_LINE_SCHEMA, load_csv_table, read_text_folder, spread, spread_table,
)
from wordloom.streaming import jobs as stream_jobs
from wordloom.streaming.lines import read_line_stream, read_socket_stream


def _session() -> SparkSession:
    return SparkSession.builder.appName("wordloom").getOrCreate()


# ---------------------------------------------------------------- batch jobs


def word_frequency(
    spark: SparkSession,
    text_files: str | None,
    stop_words: str | None,
    output: str,
    stop_list: str = "es",
    text_folder: str | None = None,
    stop_words_file: str | None = None,
) -> DataFrame:
    """Ranked word frequencies of a corpus, written in rank order.

    The corpus is a table with a ``body`` column (``text_files``) or a folder
    of text files read whole (``text_folder``); the stop list is a table with
    ``list_name`` and ``word`` (``stop_words``, list ``stop_list``) or a text
    file with one entry per line (``stop_words_file``).
    """
    if text_folder:
        files = spread(read_text_folder(spark, text_folder, include_empty=False).select("body"))
    else:
        files = spread_table(spark.read.parquet(text_files).select("body"))
    if stop_words_file:
        stop = read_stop_words_file(spark, stop_words_file, "words")
    else:
        stop = normalize_stop_list(spark.read.parquet(stop_words), "words", stop_list)
    ranked = global_rank(count_words(kept_words(files, "body", "words", stop)), by_count())
    ranked.select("word", "n", "rank").orderBy("rank").write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def snapshot(
    spark: SparkSession, folder: str, output: str, corpus: str | None = None, lang: str | None = None
) -> DataFrame:
    """Read every file under ``folder`` whole and upsert it into the corpus.

    A file's id is a hash of its path and modification time, so a file read
    again unchanged keeps its id.  ``lang`` is the folder's declared language
    (null when unknown).  Rows of ``corpus`` (the previous version of the
    table, if any) are kept unless a newer read of the same path replaces
    them.  The result goes to ``output``, a new version of the table.
    """
    reads = read_text_folder(spark, folder).select(
        F.xxhash64("path", "modified_at").alias("file_id"),
        "path",
        F.lit(lang).cast("string").alias("lang"),
        "modified_at",
        "body",
    )
    newest_first = [F.col("modified_at").desc(), F.col("file_id").desc()]
    if corpus:
        current = spark.read.parquet(corpus).select("file_id", "path", "lang", "modified_at", "body")
        table = upsert_latest(current, reads, ["path"], newest_first)
    else:
        table = latest_per_key(reads, ["path"], newest_first)
    table.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def load_csv(spark: SparkSession, csv: str, output: str, quarantine: str) -> DataFrame:
    """Typed incident reports from a CSV export; unparsable rows to ``quarantine``."""
    return load_csv_table(spark, csv, CRIME_REPORT_SCHEMA, output, quarantine)


def profile_reports(spark: SparkSession, csv: str, output: str, infer_types: bool = True) -> DataFrame:
    """Profile incident reports read from a CSV export with a header row.

    Writes ``output/columns`` (position, name, type, nulls, distinct values with
    null counted), ``output/categories`` (reports and distinct descriptions per
    category) and ``output/cardinality`` (distinct categories and descriptions).
    Types are inferred from the file unless ``infer_types`` is off, in which
    case the typed report schema is used.
    """
    from wordloom.operators import profiling
    from wordloom.sources.tables import read_csv, split_quarantine

    if infer_types:
        reports = read_csv(spark, csv)
    else:
        reports, _ = split_quarantine(read_csv(spark, csv, CRIME_REPORT_SCHEMA))
    reports = reports.persist()
    try:
        profiling.column_profile(reports).write.mode("overwrite").parquet(os.path.join(output, "columns"))
        per_category = profiling.distinct_per_group(reports, "category", "descript", "n_descriptions")
        per_category.select("category", F.col("n_rows").alias("n_reports"), "n_descriptions").write.mode(
            "overwrite"
        ).parquet(os.path.join(output, "categories"))
        cardinality = reports.agg(
            profiling.distinct_count_expr("category").alias("n_categories"),
            profiling.distinct_count_expr("descript").alias("n_descriptions"),
        )
        cardinality.write.mode("overwrite").parquet(os.path.join(output, "cardinality"))
    finally:
        reports.unpersist()
    return spark.read.parquet(os.path.join(output, "columns"))


def train_category(
    spark: SparkSession,
    reports: str,
    model_path: str,
    output: str,
    kind: str = "forest",
    seed: int = 654,
    train_fraction: float = 0.75,
) -> DataFrame:
    """Fit description features and a category classifier on the training split.

    Writes the held-out predictions to ``output/predictions``, the misclassified
    held-out rows to ``output/misclassified`` and the support-weighted F1 to
    ``output/metrics``; saves the fitted vocabulary, labels and model to
    ``model_path`` for :func:`score_category`.
    """
    rows = C.with_tokens(spread_table(spark.read.parquet(reports)).select("incident_id", "category", "descript"), "descript")
    cached = rows.persist()
    u = uniform(F.col("incident_id"), seed, "split")
    train, test = cached.where(u < train_fraction), cached.where(u >= train_fraction)
    terms = C.vocabulary_terms(C.fit_vocabulary(train))
    vocab = C.vocabulary_frame(spark, terms)
    labels = C.label_frame(spark, C.label_index(train))
    keep = ["incident_id", "descript", "category"]
    fit = {"naive-bayes": C.fit_naive_bayes, "forest": C.fit_random_forest}.get(kind, C.fit_logistic_regression)
    model = fit(train, vocab, labels)
    model.save(model_path, spark)
    preds = model.predict(test, keep)
    preds.write.mode("overwrite").parquet(os.path.join(output, "predictions"))
    cached.unpersist()
    written = spark.read.parquet(os.path.join(output, "predictions"))
    written.where(F.col("predicted_category") != F.col("category")).write.mode("overwrite").parquet(
        os.path.join(output, "misclassified")
    )
    C.weighted_f1(C.confusion(written)).write.mode("overwrite").parquet(os.path.join(output, "metrics"))
    return written


def score_category(spark: SparkSession, reports: str, model_path: str, output: str) -> DataFrame:
    """Score new reports with a model saved by :func:`train_category`."""
    new = C.with_tokens(spread_table(spark.read.parquet(reports)).select("report_id", "descript"), "descript")
    preds = C.FittedClassifier.load(spark, model_path).predict(new, ["report_id"])
    preds.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def run_query(spark: SparkSession, name: str, input_dir: str, output: str) -> DataFrame:
    """Run a named query over the tables in ``input_dir`` and write its result."""
    from wordloom.plans import QUERIES

    result = QUERIES[name](spark, input_dir)
    result.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


# ---------------------------------------------------------------- stream jobs

STREAM_JOBS = {
    "top-words": (stream_jobs.start_batch_word_stats, True),
    "hourly-hashtags": (stream_jobs.start_hourly_hashtags, True),
    "running-totals": (stream_jobs.start_running_word_totals, True),
    "event-minutes": (stream_jobs.start_event_minute_word_counts, True),
    "window-top-words": (stream_jobs.start_window_top_words, True),
    "clean-tokens": (stream_jobs.start_clean_tokens, True),
    "ingest": (stream_jobs.start_line_ingest, False),
    "dedup": (stream_jobs.start_dedup_lines, False),
    "dedup-deliveries": (stream_jobs.start_dedup_within_delay, False),
}


def run_stream(
    spark: SparkSession,
    job: str,
    lines: str,
    output: str,
    checkpoint: str,
    stop_words: str | None = None,
    stop_list: str = "stream",
    every_seconds: int | None = None,
    max_files_per_trigger: int | None = None,
    socket: str | None = None,
    file_format: str = "parquet",
):
    """Start a stream job; with ``every_seconds`` it keeps running, else it
    processes what has arrived and stops.  The stop list is read at start, so
    a restart picks up a changed list."""
    start, needs_stop = STREAM_JOBS[job]
    schema = LINE_DELIVERY_SCHEMA if job == "dedup-deliveries" else STREAM_LINE_SCHEMA
    if socket:
        host, port = socket.rsplit(":", 1)
        source = read_socket_stream(spark, host, int(port))
    else:
        source = read_line_stream(spark, lines, max_files_per_trigger, file_format, schema)
    trigger = {"processingTime": f"{every_seconds} seconds"} if every_seconds else stream_jobs.AVAILABLE_NOW
    args = []
    if needs_stop:
        if not stop_words:
            raise ValueError(f"stream job {job} needs --stop-words")
        args.append(normalize_stop_list(spark.read.parquet(stop_words), "hashtags", stop_list))
    query = start(source, *args, output, checkpoint, trigger=trigger, name=f"wordloom-{job}")
    query.awaitTermination()
    if job == "hourly-hashtags" and not every_seconds:
        stream_jobs.emit_hours(spark, output)
    return query


# ---------------------------------------------------------------- command line


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wordloom.jobs")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("word-frequency")
    corpus = p.add_mutually_exclusive_group(required=True)
    corpus.add_argument("--text-files", help="table with a body column")
    corpus.add_argument("--text-folder", help="folder of text files, each read whole")
    stops = p.add_mutually_exclusive_group(required=True)
    stops.add_argument("--stop-words", help="table of stop lists")
    stops.add_argument("--stop-words-file", help="text file, one entry per line")
    p.add_argument("--stop-list", default="es")
    p.add_argument("--output", required=True)

    p = sub.add_parser("snapshot")
    p.add_argument("--folder", required=True)
    p.add_argument("--corpus")
    p.add_argument("--lang")
    p.add_argument("--output", required=True)

    p = sub.add_parser("load-csv")
    p.add_argument("--csv", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine", required=True)

    p = sub.add_parser("profile-reports")
    p.add_argument("--csv", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--typed", action="store_true", help="use the report schema instead of inferring types")

    p = sub.add_parser("train-category")
    p.add_argument("--reports", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--kind", choices=["forest", "naive-bayes", "logistic"], default="forest")

    p = sub.add_parser("score-category")
    p.add_argument("--reports", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("stream")
    p.add_argument("name", choices=sorted(STREAM_JOBS))
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines", help="folder where line files arrive")
    source.add_argument("--socket", help="host:port of a text socket (no recovery)")
    p.add_argument("--stop-words")
    p.add_argument("--stop-list", default="stream")
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--every-seconds", type=int)
    p.add_argument("--max-files-per-trigger", type=int)
    p.add_argument("--format", default="parquet", help="format of the line files: parquet, json, text ...")

    a = parser.parse_args(argv)
    spark = _session()
    if a.job == "word-frequency":
        word_frequency(
            spark, a.text_files, a.stop_words, a.output, a.stop_list, a.text_folder, a.stop_words_file
        )
    elif a.job == "snapshot":
        snapshot(spark, a.folder, a.output, a.corpus, a.lang)
    elif a.job == "load-csv":
        load_csv(spark, a.csv, a.output, a.quarantine)
    elif a.job == "profile-reports":
        profile_reports(spark, a.csv, a.output, infer_types=not a.typed)
    elif a.job == "train-category":
        train_category(spark, a.reports, a.model, a.output, a.kind)
    elif a.job == "score-category":
        score_category(spark, a.reports, a.model, a.output)
    elif a.job == "query":
        run_query(spark, a.name, a.input, a.output)
    elif a.job == "stream":
        run_stream(
            spark, a.name, a.lines, a.output, a.checkpoint, a.stop_words, a.stop_list,
            a.every_seconds, a.max_files_per_trigger, a.socket, a.format,
        )
    return 0


if __name__ == "__main__":
    sys.exit(main())
