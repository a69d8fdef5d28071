"""Approximate queries checked against exact answers within their stated error."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck, sf_dir
from wordloom.operators.sampling import hash_sample, share_intervals, weighted_sample
from wordloom.operators.sketches import (
    cms_shape, count_min_estimates, daily_value_sketches, distinct_in_range, monthly_distinct, quantiles_by_group,
)
from wordloom.plans import corpus, crime


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sampled_top_words_matches_expected_sql(spark, folder):
    data_dir = sf_dir(folder)
    got = corpus.sampled_top_words(spark, data_dir).collect()
    assert_same_rows(got, duck(data_dir).execute(corpus.SAMPLED_TOP_WORDS_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_words_within_five_percent(spark, folder):
    data_dir = sf_dir(folder)
    (est,) = corpus.approx_distinct_words(spark, data_dir).collect()
    exact = corpus.corpus_word_counts(spark, data_dir).count()
    assert abs(est["n_words_estimate"] - exact) <= 0.05 * exact


def test_document_length_quantiles_within_rank_error(spark):
    data_dir = sf_dir("sf0.01")
    (row,) = corpus.approx_document_length_quantiles(spark, data_dir).collect()
    values = sorted(
        r["n_words"] for r in corpus.document_token_counts(spark, data_dir).collect() if r["n_words"] is not None
    )
    n = len(values)
    for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        v = row[name]
        assert v in values
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_word_count_estimates_never_undercount(spark):
    data_dir = sf_dir("sf0.01")
    exact = {r["word"]: r["n"] for r in corpus.corpus_word_counts(spark, data_dir).collect()}
    est = {r["word"]: r["n_estimate"] for r in corpus.approx_word_counts(spark, data_dir).collect()}
    assert set(est) == set(exact)
    total = sum(exact.values())
    assert all(est[w] >= exact[w] for w in exact)
    within = sum(1 for w in exact if est[w] <= exact[w] + 0.001 * total)
    assert within >= 0.99 * len(exact)


def test_count_min_against_brute_force_with_a_hot_key(spark):
    # A made-up key stream where one key holds a third of all rows.
    rows = [("hot",)] * 3000 + [(f"k{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "key STRING")
    est = {r["key"]: r["n_estimate"] for r in count_min_estimates(df, "key", eps=0.01, confidence=0.99).collect()}
    exact: dict[str, int] = {}
    for (k,) in rows:
        exact[k] = exact.get(k, 0) + 1
    assert set(est) == set(exact)
    assert all(est[k] >= exact[k] for k in exact)
    assert est["hot"] <= 3000 + 0.01 * len(rows)
    assert cms_shape(0.01, 0.99) == (272, 5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_addresses_by_month_stay_within_the_error(spark, folder):
    exact = duck(sf_dir(folder)).execute("""
        WITH m AS (SELECT DISTINCT date_trunc('month', dates)::DATE AS month, address FROM crime_reports)
        SELECT month, count(DISTINCT address),
               (SELECT count(DISTINCT address) FROM m y WHERE y.month <= o.month AND y.month > o.month - INTERVAL 12 MONTH),
               (SELECT count(*) FROM m a JOIN m b USING (address) WHERE a.month = o.month AND b.month = o.month - INTERVAL 1 MONTH),
               (SELECT count(DISTINCT address) FROM m b WHERE b.month IN (o.month, o.month - INTERVAL 1 MONTH))
        FROM m o GROUP BY month""").fetchall()
    got = {r["month_start"]: r for r in crime.distinct_addresses_by_month(spark, sf_dir(folder)).collect()}
    assert set(got) == {r[0] for r in exact}
    for month, n_month, n_year, n_returning, n_both in exact:
        row = got[month]
        assert abs(row["n_month"] - n_month) <= 0.05 * n_month and abs(row["n_year"] - n_year) <= 0.05 * n_year
        assert abs(row["n_returning"] - n_returning) <= 0.05 * n_both


def test_daily_sketches_answer_any_range(spark):
    # Made-up visits: each day has 3,000 visitors, of whom 1,000 come again the next day.
    visits = spark.range(90_000).select(
        F.timestamp_seconds(F.floor(F.col("id") / 3000) * 86_400 + 5).alias("at"),
        (F.floor(F.col("id") / 3000) * 2000 + F.col("id") % 3000).cast("string").alias("who"),
    )
    odd = visits.limit(1).select("at", F.lit("").alias("who")).unionByName(visits.limit(1).select("at", F.lit(None).cast("string").alias("who")))
    sketches = daily_value_sketches(visits.unionByName(odd), "at", "who", size=12).persist()
    for first, last in ((1, 1), (3, 9), (1, 30)):
        (row,) = distinct_in_range(sketches, f"1970-01-{first:02d}", f"1970-01-{last:02d}", size=12).collect()
        assert row["n_estimate"] == pytest.approx((last - first + 1) * 2000 + 1000, rel=0.06)
    assert distinct_in_range(sketches, "1980-01-01", "1981-01-01").first()[0] == 0
    assert monthly_distinct(sketches.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coordinate_quantiles_stay_within_the_rank_error(spark, folder):
    rows = crime.crime_reports(spark, sf_dir(folder)).select("category", "x", "y").collect()
    got = crime.coordinate_quantiles_by_category(spark, sf_dir(folder)).collect()
    assert len(got) == 2 * (len({r["category"] for r in rows}) + 1)
    for row in got:
        of_group = [r[row["column_name"]] for r in rows if row["category"] in (None, r["category"])]
        values = sorted(v for v in of_group if v is not None and not math.isnan(v))
        assert row["n"] == len(values)
        for q in (5, 25, 50, 75, 95) if values else ():
            places = [i + 1 for i, v in enumerate(values) if v == row[f"p{q:02d}"]]
            assert min(abs(p - q / 100 * len(values)) for p in places) <= max(1, 0.01 * len(values))


def test_quantiles_of_groups_without_numbers(spark):
    df = spark.createDataFrame([("a", None), ("a", float("nan")), ("b", 2.0), ("b", 1.0)], "g string, v double")
    got = {r["g"]: tuple(r[2:]) for r in quantiles_by_group(df, "g", ["v"], [0.5]).collect()}
    assert got == {"a": (0, None), "b": (2, 1.0), None: (2, 1.0)}


def test_share_intervals_follow_the_laws(spark):
    data_dir = sf_dir("sf0.01")
    rows = crime.category_share_intervals(spark, data_dir).collect()
    theft, (single,) = [r for r in rows if r["category"] == "THEFT"], crime.sampled_category_share(spark, data_dir).collect()
    assert (theft[0]["n"], theft[0]["hits"], theft[0]["estimate"]) == tuple(single)
    assert sum(r["hits"] for r in rows) == rows[0]["n"]
    for r in rows:
        assert 0 <= r["low"] <= r["estimate"] <= r["high"] <= 1
        w = 1.96 * math.sqrt(r["estimate"] * (1 - r["estimate"]) / r["n"])
        if min(r["hits"], r["n"] - r["hits"]) >= 100:
            assert max(abs(r["low"] - (r["estimate"] - w)), abs(r["high"] - (r["estimate"] + w))) <= 0.25 * w


def test_intervals_contain_the_true_share_as_often_as_they_say(spark):
    # Made-up keys with one to three rows each; "rare" holds 1 % of them.
    group = F.when(F.col("id") % 100 == 0, "rare").when(F.col("id") % 3 == 0, "third").otherwise("rest")
    rows = spark.range(20_000).select("id", group.alias("g"), F.explode(F.sequence(F.lit(1), 1 + F.col("id") % 7 % 3)).alias("copy")).persist()
    total = rows.count()
    truth = {r["g"]: r["count"] / total for r in rows.groupBy("g").count().collect()}
    hits = [
        r["low"] <= truth[r["g"]] <= r["high"]
        for seed in range(20)
        for r in share_intervals(hash_sample(rows, "id", 0.05, seed), "g", "id").collect()
    ]
    assert 0.88 <= sum(hits) / len(hits) <= 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weighted_file_sample_matches_expected_sql(spark, folder):
    got = corpus.weighted_file_sample(spark, sf_dir(folder)).collect()
    assert_same_rows(got, duck(sf_dir(folder)).execute(corpus.WEIGHTED_FILE_SAMPLE_SQL).fetchall())


def test_chance_to_be_drawn_first_equals_the_weight(spark):
    rows = spark.range(4).select(F.col("id"), (F.col("id")).alias("weight")).persist()
    first = [weighted_sample(rows, "id", "weight", 1, seed).first()["id"] for seed in range(80)]
    # Weights 0, 1, 2 and 3.
    assert [first.count(i) / 80 for i in range(4)] == pytest.approx([0, 1 / 6, 2 / 6, 3 / 6], abs=0.17)
    assert weighted_sample(rows, "id", "weight", 10).count() == 3
