"""Operators on small inputs built here, including odd rows (nulls, blanks)."""

from __future__ import annotations

import datetime
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wordloom.functions.hashing import uniform
from wordloom.functions.text import descript_tokens, hashtag_tokens, word_tokens
from wordloom.operators import profiling
from wordloom.operators.frequency import stop_word_stats, word_count
from wordloom.operators.sampling import estimate_share, estimate_share_by_block, with_uniform
from wordloom.operators.stopwords import default_stop_words, normalize_stop_list
from wordloom.sources.tables import from_texts, read_text_folder
from wordloom.streaming import jobs
from wordloom.streaming.lines import read_line_stream

TEXTS = [
    (1, "¡Hola, señor Muñoz! ¿Trae 2 cafés?"),
    (2, "Dijo “tienes” y ya, hola"),
    (3, "#Spark año_2020 x+z Straße"),
    (4, ""),
    (5, None),
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(TEXTS, "id BIGINT, text STRING")


def test_three_profiles(texts):
    rows = {
        r["id"]: r
        for r in texts.select(
            "id",
            word_tokens("text").alias("w"),
            hashtag_tokens("text").alias("h"),
            descript_tokens("text").alias("d"),
        ).collect()
    }
    assert rows[1]["w"] == ["HOLA", "SENOR", "MUNOZ", "TRAE", "CAFES"]
    assert rows[1]["h"] == ["hola", "senor", "munoz", "trae", "2", "cafes"]
    assert rows[1]["d"] == ["hola", "se", "or", "mu", "oz", "trae", "2", "caf", "s"]
    assert rows[2]["w"] == ["DIJO", "TIENES", "Y", "YA", "HOLA"]
    assert rows[3]["w"] == ["SPARK", "ANO", "X+Z", "STRASSE"]
    assert rows[3]["h"] == ["#spark", "ano_2020", "x", "z", "stra", "e"]
    assert rows[3]["d"] == ["spark", "a", "o_2020", "x", "z", "stra", "e"]
    assert rows[4]["w"] == [] and rows[4]["h"] == [] and rows[4]["d"] == []
    assert rows[5]["w"] is None and rows[5]["h"] is None and rows[5]["d"] == []


def test_word_count_with_spanish_default_list(spark, texts):
    stop = default_stop_words(spark, "spanish")
    counts = {r["word"]: r["n"] for r in word_count(texts, "text", "words", stop).collect()}
    assert counts == {
        "HOLA": 2, "ANO": 1, "CAFES": 1, "DIJO": 1, "MUNOZ": 1,
        "SENOR": 1, "SPARK": 1, "STRASSE": 1, "TRAE": 1, "X+Z": 1,
    }
    (s,) = stop_word_stats(texts, "text", "words", stop).collect()
    assert (s["n_tokens"], s["n_removed"], s["n_kept"]) == (14, 3, 11)


def test_stop_list_normalisation_handles_pasted_entries(spark):
    # Made-up pasted entries: padding, case, accents, repeats, blanks and two words on a line.
    raw = spark.createDataFrame(
        [("es", " Más\t"), ("es", "mas"), ("es", "ÉL"), ("es", ""), ("es", "   "), ("es", None), ("es", "de la")],
        "list_name STRING, word STRING",
    )
    words = sorted(r["word"] for r in normalize_stop_list(raw, "words", "es").collect())
    assert words == ["DE", "EL", "LA", "MAS"]
    tags = sorted(r["word"] for r in normalize_stop_list(raw, "hashtags", "es").collect())
    assert tags == ["de", "el", "la", "mas"]


@pytest.fixture(scope="module")
def incidents(spark):
    rows = [
        ("THEFT", "theft from car", "Wednesday", 1.0, 10.0),
        ("THEFT", "theft from car", "Wednesday", 3.0, 20.0),
        ("THEFT", "stolen bike", "Monday", 5.0, 30.0),
        ("FRAUD", "forged cheque", "Wednesday", None, 40.0),
        ("FRAUD", None, "Friday", 7.0, 50.0),
        ("NOISE", "loud party", "Friday", 9.0, None),
    ]
    return spark.createDataFrame(rows, "Category STRING, Descript STRING, DayOfWeek STRING, X DOUBLE, Y DOUBLE")


def test_profiling_operators(incidents):
    (x,) = profiling.describe(incidents, ["X"]).collect()
    assert (x["n"], x["mean"], x["min"], x["max"]) == (5, 5.0, 1.0, 9.0)
    assert math.isclose(x["stddev"], 3.162278, rel_tol=1e-6)
    means = {
        r["Category"]: (r["avg_X"], r["avg_Y"])
        for r in profiling.group_means(incidents, ["Category"], ["X", "Y"], F.col("DayOfWeek") == "Wednesday").collect()
    }
    assert means == {"THEFT": (2.0, 15.0), "FRAUD": (None, 40.0)}
    distinct = {r["column_name"]: r["n_distinct"] for r in profiling.distinct_counts(incidents).collect()}
    assert distinct["Descript"] == 5
    per = {r["Category"]: r["n_distinct"] for r in profiling.distinct_per_group(incidents, "Category", "Descript").collect()}
    assert per == {"THEFT": 2, "FRAUD": 2, "NOISE": 1}
    nulls = {r["column_name"]: r["n_null"] for r in profiling.null_counts(incidents).collect()}
    assert nulls == {"Category": 0, "Descript": 1, "DayOfWeek": 0, "X": 1, "Y": 1}
    assert profiling.schema_report(incidents)[3] == (4, "X", "DOUBLE")


def test_hashed_share_estimates_pi(spark):
    points = with_uniform(spark.range(1_000_000), "id", ["x", "y"], seed=654)
    inside = F.col("u_x") * F.col("u_x") + F.col("u_y") * F.col("u_y") <= 1
    (r,) = estimate_share(points, inside, scale=4).collect()
    assert r["hits"] == 785_532
    assert math.isclose(r["estimate"], 3.142128, abs_tol=1e-6)
    blocks = estimate_share_by_block(points, inside, "id", 3, scale=4).collect()
    pooled = [b for b in blocks if b["block"] is None][0]
    assert pooled["hits"] == 785_532 and sum(b["n"] for b in blocks if b["block"] is not None) == 1_000_000
    assert abs(pooled["estimate"] - math.pi) < 0.05


def test_estimate_share_is_null_on_empty_input(spark):
    (r,) = estimate_share(spark.range(0), F.col("id") > 0).collect()
    assert (r["n"], r["hits"], r["estimate"]) == (0, 0, None)


def test_uniform_depends_only_on_key(spark):
    df = spark.range(1000)
    a = {r["id"]: r["u"] for r in df.select("id", uniform("id").alias("u")).collect()}
    b = {r["id"]: r["u"] for r in df.repartition(7).select("id", uniform("id").alias("u")).collect()}
    assert a == b and all(0 <= u < 1 for u in a.values())


def _lines(rows):
    schema = pa.schema(
        [
            ("line_id", pa.int64()),
            ("received_at", pa.timestamp("us", tz="UTC")),
            ("event_at", pa.timestamp("us", tz="UTC")),
            ("source", pa.string()),
            ("file_name", pa.string()),
            ("value", pa.string()),
        ]
    )
    return pa.table({name: [r[i] for r in rows] for i, name in enumerate(schema.names)}, schema=schema)


def test_two_batch_stream_with_restart(spark, scratch_dir):
    t0 = datetime.datetime(2024, 3, 4, 0, 0, 1, tzinfo=datetime.timezone.utc)
    batches = [
        [(1, t0, t0, "h", "f0", "El café, más café y #té")],
        [(2, t0 + datetime.timedelta(seconds=5), None, "h", "f1", "el zumo #té #té café")],
    ]
    stop = normalize_stop_list(spark.createDataFrame([("el",), ("más",)], "word STRING"), "hashtags")
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for i, rows in enumerate(batches):
        pq.write_table(_lines(rows), os.path.join(incoming, f"b{i}.parquet"))
        q = jobs.start_batch_word_stats(read_line_stream(spark, incoming), stop, out, checkpoint)
        q.awaitTermination()
    top = [(r["word"], r["n"]) for r in jobs.read_batch_top_words(spark, out, k=1).orderBy("batch_start").collect()]
    last = [(r["word"], r["n"]) for r in jobs.read_batch_last_words(spark, out, k=1).orderBy("batch_start").collect()]
    removed = [(r["n_removed"], r["n_removed_total"]) for r in jobs.read_removed_counts(spark, out).orderBy("batch_start").collect()]
    assert top == [("cafe", 2), ("#te", 2)]
    assert last == [("y", 1), ("zumo", 1)]
    assert removed == [(2, 2), (1, 3)]


def test_stop_list_with_repeated_entries_flags_each_token_once(spark):
    texts = spark.createDataFrame([(1, "a b a")], "id BIGINT, text STRING")
    stop = spark.createDataFrame([("A",), ("A",)], "word STRING")
    (s,) = stop_word_stats(texts, "text", "words", stop).collect()
    assert (s["n_tokens"], s["n_removed"], s["n_kept"]) == (3, 2, 1)


def test_folders_are_read_with_their_empty_files(spark, scratch_dir):
    files = {"a.txt": "x", "empty.txt": "", "one/two/b.TXT": "y", "one/two/none.txt": "", "one/_temporary/c": "", "other/.d": ""}
    for name, body in files.items():
        path = os.path.join(scratch_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as file:
            file.write(body)
        os.utime(path, (1_700_000_000, 1_700_000_000))
    found = lambda *args: {
        r["path"].rpartition(os.path.basename(scratch_dir) + "/")[2]: r["body"]
        for r in read_text_folder(spark, *args).where("modified_at = timestamp_seconds(1700000000)").collect()
    }
    assert found(scratch_dir) == {"a.txt": "x", "empty.txt": "", "one/two/b.TXT": "y", "one/two/none.txt": ""}
    assert found(scratch_dir, False) == {"a.txt": "x", "empty.txt": ""}
    assert found(os.path.join(scratch_dir, "*", "two")) == {"one/two/b.TXT": "y", "one/two/none.txt": ""}


def test_texts_at_hand_become_numbered_documents(spark):
    docs = from_texts(spark, ["El café", None, ""], start_id=5)
    assert [tuple(r) for r in docs.orderBy("doc_id").collect()] == [(5, "El café"), (6, None), (7, "")]
    assert {r["word"]: r["n"] for r in word_count(docs, "text", "words", None).collect()} == {"EL": 1, "CAFE": 1}
    assert from_texts(spark, []).count() == 0
