"""Profiling and sampling queries against their DuckDB expected-result SQL."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duck, sf_dir
from wordloom.plans import crime

QUERIES = [
    "crime_reports_profile",
    "reports_by_weekday",
    "weekday_category_counts",
    "top_10_categories",
    "crime_null_counts",
    "crime_distinct_counts",
    "crime_column_profile",
    "describe_coordinates",
    "wednesday_reports",
    "wednesday_means_by_category",
    "reports_missing_descript",
    "category_description_pairs",
    "report_uniforms",
    "crime_train_test_split",
    "sampled_category_share",
    "sampled_share_by_block",
    "crime_reports_clean",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_expected_sql(spark, name, folder):
    data_dir = sf_dir(folder)
    got = getattr(crime, name)(spark, data_dir).collect()
    expected = duck(data_dir).execute(getattr(crime, name.upper() + "_SQL")).fetchall()
    assert_same_rows(got, expected)


def test_approx_distinct_within_five_percent(spark):
    data_dir = sf_dir("odd")
    est = {r["column_name"]: r["n_distinct_estimate"] for r in crime.approx_distinct_counts(spark, data_dir).collect()}
    con = duck(data_dir)
    for c in crime.REPORT_COLUMNS:
        exact = con.execute(f"SELECT count(DISTINCT {c}) FROM crime_reports").fetchone()[0]
        assert abs(est[c] - exact) <= 0.05 * exact, (c, est[c], exact)


def test_cleaning_a_cleaned_table_changes_nothing(spark):
    once = crime.crime_reports_clean(spark, sf_dir("odd"))
    assert_same_rows(crime.clean_reports(once).collect(), once.collect())


def test_split_is_disjoint_and_complete(spark):
    rows = crime.crime_train_test_split(spark, sf_dir("odd")).collect()
    sides: dict[int, set[str]] = {}
    for r in rows:
        sides.setdefault(r["incident_id"], set()).add(r["split"])
    assert all(len(s) == 1 for s in sides.values())
    n_train = sum(1 for r in rows if r["split"] == "train")
    assert 0.7 < n_train / len(rows) < 0.8
