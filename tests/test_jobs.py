"""Command-line jobs: outputs equal the corresponding queries."""

from __future__ import annotations

import datetime
import os

from oracle import assert_same_rows, sf_dir
from wordloom import jobs
from wordloom.plans import QUERIES, classify, corpus
from wordloom.sources.tables import write_csv


def test_word_frequency_job_writes_ranked_table(spark, scratch_dir):
    data_dir = sf_dir("sf0.01")
    out = os.path.join(scratch_dir, "freq")
    jobs.main([
        "word-frequency",
        "--text-files", os.path.join(data_dir, "text_files.parquet"),
        "--stop-words", os.path.join(data_dir, "stop_words.parquet"),
        "--output", out,
    ])
    written = spark.read.parquet(out)
    assert_same_rows(written.collect(), corpus.corpus_word_frequency(spark, data_dir).collect())
    first = written.limit(3).collect()
    assert [r["rank"] for r in first] == [1, 2, 3]


def test_snapshot_job_upserts_newer_reads(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "entrada", "cuentos")
    os.makedirs(folder)
    # Made-up files; the second read sees one edited file and one new file.
    for name, body in [("a.txt", "uno dos"), ("b.TXT", "tres")]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    root = os.path.join(scratch_dir, "entrada")
    v1 = os.path.join(scratch_dir, "corpus-v1")
    jobs.main(["snapshot", "--folder", root, "--output", v1, "--lang", "es"])
    assert spark.read.parquet(v1).count() == 2
    assert {r["lang"] for r in spark.read.parquet(v1).collect()} == {"es"}

    edited = os.path.join(folder, "a.txt")
    with open(edited, "w", encoding="utf-8") as f:
        f.write("uno dos cuatro")
    later = datetime.datetime(2030, 1, 1).timestamp()
    os.utime(edited, (later, later))
    with open(os.path.join(folder, "c.txt"), "w", encoding="utf-8") as f:
        f.write("")
    v2 = os.path.join(scratch_dir, "corpus-v2")
    jobs.snapshot(spark, root, v2, corpus=v1)
    rows = spark.read.parquet(v2).collect()
    bodies = {os.path.basename(r["path"]): r["body"] for r in rows}
    assert bodies == {"a.txt": "uno dos cuatro", "b.TXT": "tres", "c.txt": ""}
    assert len({r["path"] for r in rows}) == len(rows)


def test_train_and_score_naive_bayes_round_trip(spark, scratch_dir):
    data_dir = sf_dir("sf0.01")
    model, out = os.path.join(scratch_dir, "model"), os.path.join(scratch_dir, "train")
    jobs.train_category(spark, os.path.join(data_dir, "crime_reports.parquet"), model, out, kind="naive-bayes")
    preds = spark.read.parquet(os.path.join(out, "predictions")).select("incident_id", "category", "predicted_category", "probability")
    assert_same_rows(preds.collect(), classify.crime_naive_bayes(spark, data_dir).collect(), digits=7)
    scored = os.path.join(scratch_dir, "scored")
    jobs.score_category(spark, os.path.join(data_dir, "crime_reports_unscored.parquet"), model, scored)
    assert_same_rows(
        spark.read.parquet(scored).collect(), classify.score_unscored_naive_bayes(spark, data_dir).collect(), digits=7
    )
    (m,) = spark.read.parquet(os.path.join(out, "metrics")).collect()
    assert m["weighted_f1"] > 0.5


def test_forest_model_saves_and_loads(spark, scratch_dir):
    data_dir = sf_dir("sf0.01")
    model, out = os.path.join(scratch_dir, "model"), os.path.join(scratch_dir, "train")
    jobs.train_category(spark, os.path.join(data_dir, "crime_reports.parquet"), model, out, kind="forest")
    scored = os.path.join(scratch_dir, "scored")
    jobs.score_category(spark, os.path.join(data_dir, "crime_reports_unscored.parquet"), model, scored)
    assert spark.read.parquet(scored).count() == spark.read.parquet(
        os.path.join(data_dir, "crime_reports_unscored.parquet")
    ).count()


def test_query_job_and_registry(spark, scratch_dir):
    data_dir = sf_dir("sf0.01")
    out = os.path.join(scratch_dir, "q")
    jobs.main(["query", "top_10_categories", "--input", data_dir, "--output", out])
    assert_same_rows(spark.read.parquet(out).collect(), QUERIES["top_10_categories"](spark, data_dir).collect())
    assert all(query.__name__ == name for name, query in QUERIES.items())


def test_profile_reports_job_reads_csv(spark, scratch_dir):
    data_dir = sf_dir("sf0.01")
    csv = os.path.join(scratch_dir, "reports_csv")
    write_csv(spark.read.parquet(os.path.join(data_dir, "crime_reports.parquet")), csv)
    out = os.path.join(scratch_dir, "profile")
    jobs.main(["profile-reports", "--csv", csv, "--output", out, "--typed"])
    cols = {r["column_name"]: r for r in spark.read.parquet(os.path.join(out, "columns")).collect()}
    assert cols["incident_id"]["data_type"] == "BIGINT" and cols["x"]["data_type"] == "DOUBLE"
    expected = {(r["category"], r["n_reports"], r["n_descriptions"]) for r in QUERIES["crime_reports_profile"](spark, data_dir).collect()}
    got = {tuple(r) for r in spark.read.parquet(os.path.join(out, "categories")).collect()}
    assert got == expected
    inferred = os.path.join(scratch_dir, "profile_inferred")
    jobs.profile_reports(spark, csv, inferred)
    types = {r["column_name"]: r["data_type"] for r in spark.read.parquet(os.path.join(inferred, "columns")).collect()}
    assert types["incident_id"] in ("INT", "BIGINT") and types["y"] == "DOUBLE"


def test_word_frequency_from_a_folder_and_a_stop_word_file(spark, scratch_dir):
    from test_properties import py_words

    folder = os.path.join(scratch_dir, "cuentos")
    os.makedirs(folder)
    # Made-up texts and stop list.
    texts = {"uno.txt": "¿Qué tal? El niño y la niña – «juntos» 3 veces.\n", "dos.TXT": "La Niña, el NIÑO... ¡y más!"}
    for name, body in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    stop_file = os.path.join(scratch_dir, "stop.txt")
    with open(stop_file, "w", encoding="utf-8") as f:
        f.write("el\nla\ny\n  más\t\n")
    out = os.path.join(scratch_dir, "freq")
    jobs.main(["word-frequency", "--text-folder", folder, "--stop-words-file", stop_file, "--output", out])
    stops = {w for line in ["el", "la", "y", "  más\t"] for w in py_words(line)}
    expected: dict[str, int] = {}
    for body in texts.values():
        for w in py_words(body):
            if w not in stops:
                expected[w] = expected.get(w, 0) + 1
    got = {r["word"]: r["n"] for r in spark.read.parquet(out).collect()}
    assert got == expected


def test_socket_lines_take_the_line_schema(spark):
    from wordloom.streaming.lines import read_socket_stream

    lines = read_socket_stream(spark, "localhost", 9999)
    assert lines.isStreaming
    assert [f.name for f in lines.schema.fields] == ["line_id", "received_at", "event_at", "source", "file_name", "value"]


def test_stream_job_over_plain_text_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    # Made-up stream lines, one text file per arrival.
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("El café, más café y #té\n\n")
    stop = os.path.join(scratch_dir, "stop_words.parquet")
    spark.createDataFrame([(1, "stream", "el"), (2, "stream", "más")], "entry_id BIGINT, list_name STRING, word STRING").write.parquet(stop)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    jobs.main(["stream", "top-words", "--lines", folder, "--format", "text", "--stop-words", stop, "--output", out, "--checkpoint", ck])
    from wordloom.streaming import jobs as stream_jobs

    counts = {r["word"]: r["n"] for r in stream_jobs.read_batch_word_counts(spark, out).collect()}
    assert counts == {"cafe": 2, "y": 1, "#te": 1}
    (removed,) = stream_jobs.read_removed_counts(spark, out).collect()
    assert removed["n_removed"] == 2
