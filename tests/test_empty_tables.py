"""Every batch query on empty tables: no error, and empty or zero/null results."""

from __future__ import annotations

import os

import pytest

from oracle import sf_dir
from wordloom.plans import QUERIES

TABLES = ["text_files", "stop_words", "stream_lines", "line_deliveries", "crime_reports", "crime_reports_unscored"]

STREAMS = {n for n in QUERIES if n.startswith("stream_") and n != "stream_source_top_words"}
ONE_ROW = {
    "corpus_stop_word_stats": (0, 0, 0),
    "approx_distinct_words": (0,),
    "approx_document_length_quantiles": (None, None, None),
    "sampled_category_share": (0, 0, None),
    "sampled_share_by_block": (None, 0, 0, None),
    "classifier_weighted_f1": (0, None, None),
}
REPORT_COLUMNS = 10


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty-tables"))
    for t in TABLES:
        src = spark.read.parquet(os.path.join(sf_dir("sf0.01"), f"{t}.parquet"))
        keep = src if t == "stop_words" else src.limit(0)
        keep.write.parquet(os.path.join(root, f"{t}.parquet"))
    return root


@pytest.mark.parametrize("name", sorted(set(QUERIES) - STREAMS))
def test_query_on_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    if name in ONE_ROW:
        assert [tuple(r) for r in rows] == [ONE_ROW[name]]
    elif name == "classifier_selection":
        names = ["logistic_regression", "naive_bayes", "random_forest"]
        assert sorted(map(tuple, rows)) == [(n, 0, None, None, False) for n in names]
    elif name == "category_classifier_tuning":
        assert sorted(map(tuple, rows)) == [(s, None, False) for s in (0.1, 0.5, 1.0, 5.0, 20.0)]
    elif name == "coordinate_quantiles_by_category":
        assert sorted(tuple(r) for r in rows) == [(None, c, 0, None, None, None, None, None) for c in "xy"]
    elif name in ("crime_null_counts", "crime_distinct_counts", "crime_column_profile", "approx_distinct_counts"):
        assert len(rows) == REPORT_COLUMNS
        assert all(v == 0 for r in rows for k, v in r.asDict().items() if k not in ("column_name", "position", "data_type"))
    elif name == "describe_coordinates":
        assert rows and all(v in (0, None) for r in rows for k, v in r.asDict().items() if k != "column_name")
    elif name == "normalized_stop_lists":
        assert rows
    else:
        assert rows == []


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_on_empty_table(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


SMALL_TABLE_QUERIES = [
    "crime_naive_bayes", "crime_logistic_regression", "crime_category_classifier", "score_unscored_reports",
    "score_unscored_naive_bayes",
]


@pytest.mark.parametrize("name", SMALL_TABLE_QUERIES)
def test_models_without_frequent_terms_predict_every_row(spark, tmp_path, name):
    """Nine reports hold no term ten times; each scored row still gets a category."""
    for t in ("crime_reports", "crime_reports_unscored"):
        spark.read.parquet(os.path.join(sf_dir("sf0.01"), f"{t}.parquet")).limit(9).write.parquet(str(tmp_path / f"{t}.parquet"))
    rows = QUERIES[name](spark, str(tmp_path)).collect()
    assert rows and all(r["predicted_category"] is not None for r in rows)
