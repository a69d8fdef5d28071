"""Named queries: each a function of ``(spark, data_dir)`` over the tables
stored as ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from wordloom.plans import classify, corpus, crime, stream

_MODULES = {
    corpus: [
        "top_10_words", "last_10_words", "corpus_word_frequency", "document_term_counts",
        "word_document_frequency", "word_counts_by_lang", "top_10_words_per_lang", "corpus_snapshot",
        "snapshot_word_frequency", "transliterated_text", "document_tokens_words", "document_tokens_hashtags", "document_token_counts",
        "document_word_positions", "corpus_stop_word_stats", "document_stop_word_stats",
        "normalized_stop_lists", "sampled_top_words", "approx_distinct_words",
        "approx_document_length_quantiles", "approx_word_counts", "document_keywords", "corpus_topics",
        "weighted_file_sample", "corpus_collocations",
    ],
    crime: [
        "crime_reports_profile", "reports_by_weekday", "weekday_category_counts", "top_10_categories",
        "crime_null_counts", "crime_distinct_counts", "crime_column_profile", "approx_distinct_counts",
        "describe_coordinates", "wednesday_reports", "wednesday_means_by_category",
        "reports_missing_descript", "category_description_pairs", "report_uniforms",
        "crime_train_test_split", "sampled_category_share", "sampled_share_by_block", "crime_reports_clean",
        "category_share_intervals", "distinct_addresses_by_month", "coordinate_quantiles_by_category",
        "incident_hotspots",
    ],
    classify: [
        "descript_tokens", "crime_vocabulary", "descript_term_counts", "category_label_index",
        "crime_naive_bayes", "crime_logistic_regression", "crime_category_classifier",
        "score_unscored_reports", "score_unscored_naive_bayes", "misclassified_reports",
        "confusion_counts", "per_category_f1", "classifier_weighted_f1", "text_file_language_classifier",
        "category_top_terms", "classifier_selection", "category_classifier_tuning",
    ],
    stream: [
        "top_hashtags", "accent_stripped_text", "stream_top_words", "stream_last_words",
        "stream_word_counts_per_batch", "stream_removed_counts", "stream_running_word_totals",
        "stream_event_minute_word_counts", "stream_clean_tokens", "stream_lines_ingest",
        "stream_dedup_lines", "stream_dedup_lines_within_delay", "stream_hourly_top_hashtags", "stream_window_top_words",
        "stream_source_top_words", "stream_day_top_words", "stream_trending_hashtags", "stream_host_sessions",
    ],
}

QUERIES = {name: getattr(module, name) for module, names in _MODULES.items() for name in names}
