"""Profiling and sampling queries over the labelled incident reports.

Every row of ``crime_reports`` counts, repeats included, unless a query says it
keeps one row per ``incident_id``.  Values are compared exactly: weekday
spellings that differ in case or white space are different groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.hashing import uniform
from wordloom.operators import profiling
from wordloom.operators.places import hotspots
from wordloom.operators.sampling import estimate_share, estimate_share_by_block, hash_sample, share_intervals, split_label
from wordloom.operators.sketches import daily_value_sketches, monthly_distinct, quantiles_by_group
from wordloom.plans.duckdb_text import uniform_sql
from wordloom.session import materialize
from wordloom.sources.tables import read_table

REPORT_COLUMNS = [
    "incident_id",
    "dates",
    "category",
    "descript",
    "day_of_week",
    "pd_district",
    "resolution",
    "address",
    "x",
    "y",
]


def crime_reports(spark: SparkSession, data_dir: str, spread_out: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "crime_reports", spread_out=spread_out).select(*REPORT_COLUMNS)


def crime_reports_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and distinct descriptions (null counted) per category."""
    out = profiling.distinct_per_group(crime_reports(spark, data_dir), "category", "descript", "n_descriptions")
    return out.select("category", F.col("n_rows").alias("n_reports"), "n_descriptions")


def reports_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.count_by(crime_reports(spark, data_dir), ["day_of_week"])


def weekday_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.count_by(crime_reports(spark, data_dir), ["day_of_week", "category"])


def top_10_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_groups(crime_reports(spark, data_dir), "category", 10)


def crime_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(crime_reports(spark, data_dir))


def crime_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_counts(crime_reports(spark, data_dir))


def crime_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(crime_reports(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(crime_reports(spark, data_dir))


def describe_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe(crime_reports(spark, data_dir), ["x", "y"])


def wednesday_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose recorded weekday is exactly ``Wednesday``."""
    return crime_reports(spark, data_dir).where(F.col("day_of_week") == F.lit("Wednesday"))


def wednesday_means_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.group_means(wednesday_reports(spark, data_dir), ["category"], ["x", "y"])


def reports_missing_descript(spark: SparkSession, data_dir: str) -> DataFrame:
    return crime_reports(spark, data_dir).where(F.col("descript").isNull())


_SPACE = r"[\p{Zs}\t\r\n]+"
_WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Coordinates that the export gives to reports without a place.
_NO_X, _NO_Y = -120.5, 90.0


def clean_reports(reports: DataFrame) -> DataFrame:
    """Reports without repeats and with uniform values, for analysis.

    ``descript`` is upper case with single spaces, null if nothing is left;
    ``day_of_week`` is a capitalised English weekday or null; ``x`` and ``y``
    are null where both are missing or the placeholder.  Cleaning twice changes
    nothing more.
    """
    trimmed = lambda c: F.trim(F.regexp_replace(c, _SPACE, " "))
    weekday = F.initcap(F.lower(trimmed("day_of_week")))
    placed = ~(F.coalesce(F.col("x") == _NO_X, F.lit(True)) & F.coalesce(F.col("y") == _NO_Y, F.lit(True)))
    return reports.dropDuplicates(["incident_id"]).withColumns(
        {
            "descript": F.nullif(F.upper(trimmed("descript")), F.lit("")),
            "day_of_week": F.when(weekday.isin(_WEEKDAYS), weekday),
            "x": F.when(placed, F.col("x")),
            "y": F.when(placed, F.col("y")),
        }
    )


def crime_reports_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per report, written as a table for later analyses."""
    return materialize(clean_reports(crime_reports(spark, data_dir)), "clean-reports")


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where cleaned reports pile up, with the category that leads in each."""
    return hotspots(clean_reports(crime_reports(spark, data_dir)), "category")


def category_description_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return crime_reports(spark, data_dir).select("category", "descript").distinct()


def report_uniforms(spark: SparkSession, data_dir: str, seed: int = 654, name: str = "split") -> DataFrame:
    """``(incident_id, u)`` per distinct report: a repeatable uniform draw."""
    ids = crime_reports(spark, data_dir).select("incident_id").distinct()
    return ids.select("incident_id", uniform(F.col("incident_id"), seed, name).alias("u"))


def crime_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its side: ``train`` when u < 0.75, else ``test``."""
    return crime_reports(spark, data_dir).select(
        "incident_id", "category", split_label("incident_id").alias("split")
    )


def sampled_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ``THEFT`` among a repeatable 10% sample of report keys."""
    sample = hash_sample(crime_reports(spark, data_dir), "incident_id", 0.1, 654, "sample")
    return estimate_share(sample, F.col("category") == F.lit("THEFT"))


def category_share_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of all reports, estimated from the 10% sample, with a 95% interval."""
    sample = hash_sample(crime_reports(spark, data_dir), "incident_id", 0.1, 654, "sample")
    return share_intervals(sample, "category", "incident_id")


def distinct_addresses_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses with reports in each month, in the year up to it, and again after the month before.

    A table of daily summaries is written first; the months come from it alone.
    """
    daily = daily_value_sketches(crime_reports(spark, data_dir), "dates", "address")
    return monthly_distinct(materialize(daily, "address-sketches"))


def coordinate_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of the coordinates of each category's reports, and of all."""
    return quantiles_by_group(crime_reports(spark, data_dir), "category", ["x", "y"], [0.05, 0.25, 0.5, 0.75, 0.95])


def sampled_share_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of arrests per block ``incident_id mod 3`` and pooled."""
    arrested = F.col("resolution").startswith("ARREST")
    return estimate_share_by_block(crime_reports(spark, data_dir), arrested, "incident_id", 3)


# ---------------------------------------------------------------- expected-result SQL

_COLS = ", ".join(REPORT_COLUMNS)

CRIME_REPORTS_PROFILE_SQL = """
SELECT category, count(*)::BIGINT AS n_reports,
       (count(DISTINCT descript) + max(CASE WHEN descript IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_descriptions
FROM crime_reports GROUP BY category
"""

REPORTS_BY_WEEKDAY_SQL = "SELECT day_of_week, count(*)::BIGINT AS n FROM crime_reports GROUP BY day_of_week"

WEEKDAY_CATEGORY_COUNTS_SQL = """
SELECT day_of_week, category, count(*)::BIGINT AS n FROM crime_reports GROUP BY day_of_week, category
"""

TOP_10_CATEGORIES_SQL = """
SELECT rank::INTEGER AS rank, category, n FROM (
  SELECT category, count(*)::BIGINT AS n, row_number() OVER (ORDER BY count(*) DESC, category) AS rank
  FROM crime_reports GROUP BY category) WHERE rank <= 10
"""

CRIME_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null FROM crime_reports"
    for c in REPORT_COLUMNS
)

CRIME_DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT"
    f" AS n_distinct FROM crime_reports"
    for c in REPORT_COLUMNS
)

_TYPES = {
    "incident_id": "BIGINT",
    "dates": "TIMESTAMP",
    "category": "STRING",
    "descript": "STRING",
    "day_of_week": "STRING",
    "pd_district": "STRING",
    "resolution": "STRING",
    "address": "STRING",
    "x": "DOUBLE",
    "y": "DOUBLE",
}

CRIME_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, '{_TYPES[c]}' AS data_type,"
    f" count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null,"
    f" (count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_distinct"
    f" FROM crime_reports"
    for i, c in enumerate(REPORT_COLUMNS)
)

DESCRIBE_COORDINATES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev,"
    f" min({c}) AS min, max({c}) AS max FROM crime_reports"
    for c in ("x", "y")
)

WEDNESDAY_REPORTS_SQL = f"SELECT {_COLS} FROM crime_reports WHERE day_of_week = 'Wednesday'"

WEDNESDAY_MEANS_BY_CATEGORY_SQL = """
SELECT category, avg(x) AS avg_x, avg(y) AS avg_y FROM crime_reports
WHERE day_of_week = 'Wednesday' GROUP BY category
"""

REPORTS_MISSING_DESCRIPT_SQL = f"SELECT {_COLS} FROM crime_reports WHERE descript IS NULL"

_TRIMMED = r"trim(regexp_replace({}, '[\p{{Zs}}\t\r\n]+', ' ', 'g'))"
_WEEKDAY = f"(upper({_TRIMMED.format('day_of_week')}[1]) || lower({_TRIMMED.format('day_of_week')}[2:]))"
_PLACED = "NOT (coalesce(x = -120.5, true) AND coalesce(y = 90.0, true))"

CRIME_REPORTS_CLEAN_SQL = f"""
SELECT DISTINCT incident_id, dates, category,
       nullif(replace(upper({_TRIMMED.format('descript')}), 'ß', 'SS'), '') AS descript,
       CASE WHEN {_WEEKDAY} IN ({', '.join(f"'{d}'" for d in _WEEKDAYS)}) THEN {_WEEKDAY} END AS day_of_week,
       pd_district, resolution, address,
       CASE WHEN {_PLACED} THEN x END AS x, CASE WHEN {_PLACED} THEN y END AS y
FROM crime_reports
"""

CATEGORY_DESCRIPTION_PAIRS_SQL = "SELECT DISTINCT category, descript FROM crime_reports"

REPORT_UNIFORMS_SQL = f"""
SELECT DISTINCT incident_id, {uniform_sql('incident_id', 654, 'split')} AS u FROM crime_reports
"""

CRIME_TRAIN_TEST_SPLIT_SQL = f"""
SELECT incident_id, category,
       CASE WHEN {uniform_sql('incident_id', 654, 'split')} < 0.75 THEN 'train' ELSE 'test' END AS split
FROM crime_reports
"""

SAMPLED_CATEGORY_SHARE_SQL = f"""
SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE category = 'THEFT')::BIGINT AS hits,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE category = 'THEFT'))::DOUBLE / count(*) END AS estimate
FROM crime_reports WHERE {uniform_sql('incident_id', 654, 'sample')} < 0.1
"""

SAMPLED_SHARE_BY_BLOCK_SQL = """
WITH b AS (SELECT (incident_id % 3)::INTEGER AS block, coalesce(starts_with(resolution, 'ARREST'), false) AS hit
           FROM crime_reports)
SELECT block, count(*)::BIGINT AS n, count(*) FILTER (WHERE hit)::BIGINT AS hits,
       (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS estimate FROM b GROUP BY block
UNION ALL
SELECT NULL, count(*)::BIGINT, count(*) FILTER (WHERE hit)::BIGINT,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE hit))::DOUBLE / count(*) END FROM b
"""
