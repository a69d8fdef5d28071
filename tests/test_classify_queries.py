"""Classifier queries: exact naive Bayes against expected-result SQL, F1 floors for
the Spark ML models, and the laws every classifier must keep."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck, sf_dir
from wordloom.operators import classify as C
from wordloom.plans import classify

EXACT = [
    "descript_tokens",
    "crime_vocabulary",
    "descript_term_counts",
    "category_label_index",
    "crime_naive_bayes",
    "misclassified_reports",
    "confusion_counts",
    "per_category_f1",
    "classifier_weighted_f1",
    "score_unscored_naive_bayes",
    "text_file_language_classifier",
    "category_top_terms",
]


@pytest.mark.parametrize("name", EXACT)
def test_matches_expected_sql(spark, name):
    data_dir = sf_dir("sf0.01")
    got = getattr(classify, name)(spark, data_dir).collect()
    expected = duck(data_dir).execute(getattr(classify, name.upper() + "_SQL")).fetchall()
    assert_same_rows(got, expected, digits=7)


@pytest.mark.parametrize("name", ["crime_naive_bayes", "descript_term_counts", "crime_vocabulary"])
def test_matches_expected_sql_on_odd_rows(spark, name):
    data_dir = sf_dir("odd")
    got = getattr(classify, name)(spark, data_dir).collect()
    expected = duck(data_dir).execute(getattr(classify, name.upper() + "_SQL")).fetchall()
    assert_same_rows(got, expected, digits=7)


def _f1_and_floor(spark, preds, data_dir):
    f1 = C.weighted_f1(C.confusion(preds)).collect()[0]["weighted_f1"]
    top = classify.crime_features(spark, data_dir).labels.orderBy("label").first()["category"]
    floor = C.weighted_f1(C.confusion(preds.withColumn("predicted_category", F.lit(top)))).collect()[0]
    return f1, floor["weighted_f1"]


@pytest.mark.parametrize("name", ["crime_category_classifier", "crime_logistic_regression"])
def test_spark_ml_models_beat_majority_class(spark, name):
    data_dir = sf_dir("sf0.01")
    preds = getattr(classify, name)(spark, data_dir).cache()
    f1, floor = _f1_and_floor(spark, preds, data_dir)
    assert f1 >= floor
    assert preds.count() > 0
    training = {r["category"] for r in classify.crime_features(spark, data_dir).labels.collect()}
    assert {r["predicted_category"] for r in preds.select("predicted_category").distinct().collect()} <= training


def test_logistic_probability_is_a_probability(spark):
    data_dir = sf_dir("sf0.01")
    preds = classify.crime_logistic_regression(spark, data_dir)
    n_classes = classify.crime_features(spark, data_dir).labels.count()
    lo, hi = preds.agg(F.min("probability"), F.max("probability")).first()
    assert 1.0 / n_classes - 1e-9 <= lo and hi <= 1.0


def test_equal_term_counts_get_equal_predictions(spark):
    data_dir = sf_dir("sf0.01")
    preds = classify.score_unscored_reports(spark, data_dir)
    reports = C.with_tokens(
        spark.read.parquet(f"{data_dir}/crime_reports_unscored.parquet").select("report_id", "descript"), "descript"
    )
    _, model = classify.fit_category_forest(spark, data_dir)
    vocab = set(model.terms)
    bags: dict[tuple, set[str]] = {}
    tokens = {r["report_id"]: r["tokens_kept"] for r in reports.collect()}
    for r in preds.collect():
        bag = tuple(sorted(t for t in tokens[r["report_id"]] if t in vocab))
        bags.setdefault(bag, set()).add(r["predicted_category"])
    assert all(len(v) == 1 for v in bags.values())


def test_unseen_category_is_never_predicted(spark):
    rows = classify.crime_naive_bayes(spark, sf_dir("odd")).collect()
    training = {r["category"] for r in classify.crime_features(spark, sf_dir("odd")).labels.collect()}
    assert all(r["predicted_category"] in training for r in rows)


def test_smoothing_is_tuned_on_training_reports_alone(spark, tmp_path):
    # Plain naive Bayes over the same folds; draws come from the md5 of the key.
    import hashlib
    import math
    import re
    from collections import Counter

    source = spark.read.parquet(os.path.join(sf_dir("odd"), "crime_reports.parquet"))
    draw = lambda name, key: int(hashlib.md5(f"654:{name}:{key}".encode()).hexdigest()[:8], 16) / 2**32
    rows = [
        (r["category"], [t for t in re.split("[^a-z0-9_]+", (r["descript"] or "").lower()) if t and t != "from"], int(5 * draw("fold", r["incident_id"])))
        for r in source.collect() if draw("split", r["incident_id"]) < 0.75
    ]

    def f1(rest, held, s):
        totals, files = Counter(t for _, ts, _ in rest for t in ts), Counter(t for _, ts, _ in rest for t in set(ts))
        vocab = {t for t in totals if files[t] >= 10}
        classes = Counter(c for c, _, _ in rest)
        terms = {c: Counter(t for k, ts, _ in rest if k == c for t in ts if t in vocab) for c in classes}
        order = sorted(classes, key=lambda c: (-classes[c], c))
        score = lambda c, ts: math.log(classes[c] + s) + sum(
            math.log((terms[c][t] + s) / (terms[c].total() + s * len(vocab))) for t in ts if t in vocab
        )
        pairs = Counter((c, max(order, key=lambda k: round(score(k, ts), 9))) for c, ts, _ in held)
        support, found = Counter(c for c, _, _ in held), Counter()
        for (_, p), n in pairs.items():
            found[p] += n
        return sum(k / len(held) * 2 * pairs[c, c] / (k + found[c]) for c, k in support.items())

    want = {
        s: sum(f1([r for r in rows if r[2] != i], [r for r in rows if r[2] == i], s) for i in range(5)) / 5
        for s in classify.SMOOTHINGS
    }
    got = classify.category_classifier_tuning(spark, sf_dir("odd")).collect()
    assert {r["smoothing"]: r["mean_f1"] for r in got} == pytest.approx(want, abs=1e-6)
    assert [r["smoothing"] for r in got if r["selected"]] == [max(want, key=lambda s: (round(want[s], 4), s))]


def test_forest_tasks_stay_small_however_many_rows_there_are(spark, monkeypatch):
    rows = [(i, "ABC"[i % 3], f"{'xyz'[i % 3]} common word{i % 7}") for i in range(4000)]
    reports = C.with_tokens(spark.createDataFrame(rows, "id INT, category STRING, descript STRING").coalesce(1), "descript")
    vocab, labels = C.fit_vocabulary(reports), C.label_index(reports)
    fitted = []
    fit = C.RandomForestClassifier.fit
    monkeypatch.setattr(C.RandomForestClassifier, "fit", lambda self, data: fitted.append(data) or fit(self, data))
    monkeypatch.setattr(C, "FOREST_TASK_BYTES", 4 * 11 * 100)  # a hundred rows of eleven terms
    model = C.fit_random_forest(reports, vocab, labels)
    sizes = fitted[0].groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 4000
    assert max(r["count"] for r in sizes) <= 110
    assert model.predict(reports, ["category"]).where("category = predicted_category").count() == 4000


def test_tuning_counts_the_terms_of_the_reports_once(spark, monkeypatch):
    counted, vectorized = [], []
    totals, vectorizer = C.term_totals, C.count_vectorizer
    monkeypatch.setattr(C, "term_totals", lambda *args, **named: counted.append(1) or totals(*args, **named))

    def count_vectorizer(terms, tokens_col="tokens_kept", out_col="features"):
        vectorized.append(tokens_col)
        return vectorizer(terms, tokens_col, out_col)

    monkeypatch.setattr(C, "count_vectorizer", count_vectorizer)
    assert classify.category_classifier_tuning(spark, sf_dir("sf0.001")).where("selected").count() == 1
    # For the refitted vocabulary too; each report's vector is made once for its fold and once for the refitted model.
    assert len(counted) == 1
    assert vectorized.count("tokens_kept") == classify.FOLDS + 1


def test_vocabulary_is_the_same_from_totals_at_hand(spark):
    rows = [(i % 3, ["b", "a", "b"][: i % 4] + [None, "c"][i % 2 :]) for i in range(40)] + [(None, None), (1, [])]
    docs = spark.createDataFrame(rows, "part INT, tokens_kept ARRAY<STRING>")
    want = C.fit_vocabulary(docs, min_df=5).orderBy("idx").collect()
    assert C.fit_vocabulary(docs, min_df=5, totals=C.term_totals(docs, by=["part"])).orderBy("idx").collect() == want
    assert [r["term"] for r in want] == ["b", "c", "a"]


def test_cross_validation_reads_the_reports_as_often_for_many_smoothings_as_for_one(spark):
    rows = [(i, "AAB"[i % 3], f"{'xxy'[i % 3]} word{i % 7}", i % 2) for i in range(600)]
    reports = C.with_tokens(spark.createDataFrame(rows, "id INT, category STRING, descript STRING, fold INT"), "descript")

    def rows_read(smoothings):
        seen = spark.sparkContext.accumulator(0)

        @F.udf("int")
        def counted(fold):
            seen.add(1)
            return fold

        means = C.cross_validate_smoothing(reports.withColumn("fold", counted.asNondeterministic()("fold")), F.col("fold"), 2, smoothings)
        assert set(means.values()) == {1.0}
        return seen.value

    assert rows_read([0.1, 0.5, 1.0, 5.0]) == rows_read([1.0])


def test_naive_bayes_from_totals_equals_the_one_from_rows(spark):
    rows = [(c, f"{'xyz'[i % 3]} common common word{i % 7}") for i, c in enumerate("AABACABBAC" * 20)] + [("rare", ""), ("D", "x")]
    reports = C.with_tokens(spark.createDataFrame(rows, "category STRING, descript STRING"), "descript")
    vocab, labels = C.fit_vocabulary(reports), C.label_index(reports)
    for smoothing, model in zip((0.1, 5.0), C.fit_naive_bayes_from_totals(C.term_totals(reports, by=["category"]), vocab, labels, (0.1, 5.0))):
        want = C.fit_naive_bayes(reports, vocab, labels, smoothing=smoothing).model
        assert model.model.pi.toArray() == pytest.approx(want.pi.toArray(), abs=1e-12)
        assert model.model.theta.toArray() == pytest.approx(want.theta.toArray(), abs=1e-12)
