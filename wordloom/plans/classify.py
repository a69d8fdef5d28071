"""Classification queries: incident category from description, file language.

The split, the vocabulary and the label index are fitted on training rows only
(``u < 0.75`` of the key's hash draw, so all copies of a report fall together)
and applied unchanged to held-out and new rows.  A held-out category unseen in
training can never be predicted, so it always counts as a miss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.hashing import uniform
from wordloom.functions.text import descript_tokens as descript_profile
from wordloom.operators import classify as C
from wordloom.operators.ranking import by_count, top_k_per_group
from wordloom.plans.crime import crime_reports
from wordloom.plans.duckdb_text import descript_tokens_sql, uniform_sql
from wordloom.session import local_frame, work_dir
from wordloom.sources.tables import read_table

SEED = 654
TRAIN_FRACTION = 0.75
MIN_DF = 10
VOCAB_SIZE = 20_000


def _split(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    u = uniform(F.col(key), SEED, "split")
    return df.where(u < F.lit(TRAIN_FRACTION)), df.where(u >= F.lit(TRAIN_FRACTION))


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = crime_reports(spark, data_dir, spread_out=True).select("incident_id", "category", "descript")
    return C.with_tokens(reports, "descript")


@dataclass
class Features:
    """Training and held-out rows with tokens, and what was fitted on training.

    The tokenised rows stay cached while models are fitted on them; call
    :meth:`release` once fitting is done.
    """

    train: DataFrame
    test: DataFrame
    vocab: DataFrame
    labels: DataFrame
    cached: DataFrame | None = None

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()
            self.cached = None


def fit_features(spark: SparkSession, rows: DataFrame, key: str, category_col: str = "category") -> Features:
    """Split ``rows`` on ``key`` and fit vocabulary and labels on the training side.

    The tokenised rows are cached once: fitting reads them several times (the
    vocabulary, the label counts, the class statistics or the model).
    """
    cached = rows.persist()
    train, test = _split(cached, key)
    terms = C.vocabulary_terms(C.fit_vocabulary(train, min_df=MIN_DF, size=VOCAB_SIZE))
    vocab = C.vocabulary_frame(spark, terms)
    labels = C.label_frame(spark, C.label_index(train, category_col))
    return Features(train, test, vocab, labels, cached)


def crime_features(spark: SparkSession, data_dir: str) -> Features:
    return fit_features(spark, _reports(spark, data_dir), "incident_id")


# ---------------------------------------------------------------- features


def descript_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report: description tokens and the tokens without ``from``."""
    reports = crime_reports(spark, data_dir).select("incident_id", "descript").distinct()
    tokens = descript_profile(F.col("descript"))
    return reports.select("incident_id", tokens.alias("tokens"), C.tokens_kept(tokens).alias("tokens_kept"))


def crime_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms in at least 10 reports, the 20,000 most frequent, with counts."""
    return C.fit_vocabulary(_reports(spark, data_dir), min_df=MIN_DF, size=VOCAB_SIZE).select(
        "term", "n", "n_docs", "idx"
    )


def descript_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary term counts of every report's description."""
    rows = _reports(spark, data_dir)
    vocab = C.vocabulary_frame(spark, C.vocabulary_terms(C.fit_vocabulary(rows, min_df=MIN_DF, size=VOCAB_SIZE)))
    reports = rows.select("incident_id", "tokens_kept").distinct()
    return C.term_counts(reports, "incident_id", vocab).select("incident_id", "term", "idx", "n")


def category_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric labels: 0.0 for the most frequent category."""
    return C.label_index(crime_reports(spark, data_dir))


# ---------------------------------------------------------------- models


def _naive_bayes(spark: SparkSession, data_dir: str) -> tuple[Features, C.FittedClassifier]:
    f = crime_features(spark, data_dir)
    model = C.fit_naive_bayes(f.train, f.vocab, f.labels)
    f.release()
    return f, model


def crime_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out reports with the naive Bayes prediction and its probability."""
    f, model = _naive_bayes(spark, data_dir)
    return model.predict(f.test, ["incident_id", "category"])


def crime_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out reports with the logistic-regression prediction."""
    f = crime_features(spark, data_dir)
    model = C.fit_logistic_regression(f.train, f.vocab, f.labels)
    f.release()
    return model.predict(f.test, ["incident_id", "category"])


def fit_category_forest(spark: SparkSession, data_dir: str) -> tuple[Features, C.FittedClassifier]:
    f = crime_features(spark, data_dir)
    model = C.fit_random_forest(f.train, f.vocab, f.labels, seed=SEED)
    f.release()
    return f, model


def crime_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out reports with the random-forest prediction."""
    f, model = fit_category_forest(spark, data_dir)
    return model.predict(f.test, ["incident_id", "category"]).drop("probability")


def score_unscored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """New reports scored by the random forest fitted on the labelled ones."""
    _, model = fit_category_forest(spark, data_dir)
    new = C.with_tokens(read_table(spark, data_dir, "crime_reports_unscored", spread_out=True).select("report_id", "descript"), "descript")
    return model.predict(new, ["report_id"]).drop("probability")


def score_unscored_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New reports scored by the naive Bayes model fitted on the labelled ones."""
    _, model = _naive_bayes(spark, data_dir)
    new = C.with_tokens(read_table(spark, data_dir, "crime_reports_unscored", spread_out=True).select("report_id", "descript"), "descript")
    return model.predict(new, ["report_id"])


def misclassified_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out reports whose naive Bayes prediction differs from the record."""
    f, model = _naive_bayes(spark, data_dir)
    preds = model.predict(f.test, ["incident_id", "descript", "category"])
    wrong = preds.where(~F.col("predicted_category").eqNullSafe(F.col("category")))
    return wrong.select("incident_id", "descript", "category", "predicted_category")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.confusion(crime_naive_bayes(spark, data_dir))


def per_category_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.per_class_metrics(confusion_counts(spark, data_dir))


def classifier_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.weighted_f1(confusion_counts(spark, data_dir))


def text_file_language_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out corpus files with the naive Bayes language prediction."""
    files = read_table(spark, data_dir, "text_files", spread_out=True).select("file_id", "lang", "body")
    docs = C.with_tokens(files.where(F.col("lang").isNotNull()).distinct(), "body")
    f = fit_features(spark, docs, "file_id", category_col="lang")
    model = C.fit_naive_bayes(f.train.withColumnRenamed("lang", "category"), f.vocab, f.labels)
    f.release()
    test = f.test.withColumnRenamed("lang", "category")
    preds = model.predict(test, ["file_id", "category"], prediction_col="predicted_lang")
    return preds.select("file_id", F.col("category").alias("lang"), "predicted_lang")


def classifier_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of the three classifiers, the best one marked.

    The selected model and its features are saved under the session's shared
    folder, where ``FittedClassifier.load`` finds them for scoring new reports.
    """
    f = crime_features(spark, data_dir)
    models = {
        "logistic_regression": C.fit_logistic_regression(f.train, f.vocab, f.labels),
        "naive_bayes": C.fit_naive_bayes(f.train, f.vocab, f.labels),
        "random_forest": C.fit_random_forest(f.train, f.vocab, f.labels, seed=SEED),
    }
    f.release()
    measured = [
        (name, *C.weighted_f1(C.confusion(model.predict(f.test, ["category"]))).first()) for name, model in models.items()
    ]
    best = max(measured, key=lambda m: -1.0 if m[2] is None else m[2])[0] if any(m[1] for m in measured) else None
    if best:
        models[best].save(work_dir(spark, "selected-classifier"), spark)
    rows = [(*m, m[0] == best) for m in measured]
    return local_frame(spark, rows, "model STRING, n_test BIGINT, weighted_f1 DOUBLE, accuracy DOUBLE, selected BOOLEAN")


SMOOTHINGS = (0.1, 0.5, 1.0, 5.0, 20.0)
FOLDS = 5


def category_classifier_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of naive Bayes for each smoothing by cross-validation, the best one marked.

    Held-out reports take no part.  The model refitted on all training reports
    with the best smoothing (the largest of equals to four decimals) is saved
    with its features under the session's shared folder.
    """
    train, _ = _split(_reports(spark, data_dir), "incident_id")
    fold = F.floor(FOLDS * uniform(F.col("incident_id"), SEED, "fold"))
    train = train.select("category", "tokens_kept", fold.alias("fold")).persist()
    terms, classes = C.fold_counts(train, F.col("fold"))
    means = C.cross_validate_smoothing(train, F.col("fold"), FOLDS, SMOOTHINGS, MIN_DF, VOCAB_SIZE, (terms, classes))
    best = max((s for s in SMOOTHINGS if means[s] is not None), key=lambda s: (round(means[s], 4), s), default=None)
    if best is not None:
        vocabulary = C.fit_vocabulary(train, min_df=MIN_DF, size=VOCAB_SIZE, totals=terms)
        vocab = C.vocabulary_frame(spark, C.vocabulary_terms(vocabulary))
        labels = C.label_frame(spark, C.label_index(classes, rows=F.col("n")))
        model = C.fit_naive_bayes(train, vocab, labels, smoothing=best)
        model.save(work_dir(spark, "tuned-classifier"), spark)
    train.unpersist()
    rows = [(s, means[s], s == best) for s in SMOOTHINGS]
    return local_frame(spark, rows, "smoothing DOUBLE, mean_f1 DOUBLE, selected BOOLEAN")


# ---------------------------------------------------------------- expected-result SQL


def _kept_sql(expr: str) -> str:
    return f"list_filter({descript_tokens_sql(expr)}, lambda t: lower(t) <> 'from')"


DESCRIPT_TOKENS_SQL = f"""
SELECT incident_id, {descript_tokens_sql('descript')} AS tokens, {_kept_sql('descript')} AS tokens_kept
FROM (SELECT DISTINCT incident_id, descript FROM crime_reports)
"""

_VOCAB_OVER = """
per_doc AS (SELECT rid, term, count(*) AS c FROM (SELECT rid, unnest(toks) AS term FROM {docs}) GROUP BY rid, term),
stats AS (SELECT term, sum(c)::BIGINT AS n, count(*)::BIGINT AS n_docs FROM per_doc GROUP BY term),
vocab AS (SELECT term, n, n_docs, (row_number() OVER (ORDER BY n DESC, term) - 1)::INTEGER AS idx
          FROM stats WHERE n_docs >= 10 ORDER BY n DESC, term LIMIT 20000)
"""

CRIME_VOCABULARY_SQL = f"""
WITH docs AS (SELECT row_number() OVER () AS rid, {_kept_sql('descript')} AS toks FROM crime_reports),
{_VOCAB_OVER.format(docs='docs')}
SELECT term, n, n_docs, idx FROM vocab
"""

DESCRIPT_TERM_COUNTS_SQL = f"""
WITH docs AS (SELECT row_number() OVER () AS rid, {_kept_sql('descript')} AS toks FROM crime_reports),
{_VOCAB_OVER.format(docs='docs')}
SELECT r.incident_id, v.term, v.idx, count(*)::BIGINT AS n
FROM (SELECT incident_id, unnest({_kept_sql('descript')}) AS term
      FROM (SELECT DISTINCT incident_id, descript FROM crime_reports)) r
JOIN vocab v USING (term)
GROUP BY r.incident_id, v.term, v.idx
"""

CATEGORY_LABEL_INDEX_SQL = """
SELECT category, count(*)::BIGINT AS n,
       (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::DOUBLE AS label
FROM crime_reports GROUP BY category
"""

_NB_SCORES = f"""
r AS (SELECT incident_id, category, descript, {_kept_sql('descript')} AS toks,
             {uniform_sql('incident_id', 654, 'split')} AS u FROM crime_reports),
train AS (SELECT row_number() OVER () AS rid, * FROM r WHERE u < 0.75),
test AS (SELECT row_number() OVER () AS rid, * FROM r WHERE u >= 0.75),
{_VOCAB_OVER.format(docs='train')},
v AS (SELECT count(*) AS v FROM vocab),
labels AS (SELECT category, count(*) AS d,
                  row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS label
           FROM train GROUP BY category),
ncw AS (SELECT category, term, count(*) AS n_cw
        FROM (SELECT category, unnest(toks) AS term FROM train) JOIN vocab USING (term) GROUP BY 1, 2),
nc AS (SELECT l.category, coalesce(sum(n_cw), 0) AS n_c FROM labels l LEFT JOIN ncw USING (category) GROUP BY 1),
tf AS (SELECT rid, term, count(*) AS tf
       FROM (SELECT rid, unnest(toks) AS term FROM test) JOIN vocab USING (term) GROUP BY 1, 2),
scores AS (
  SELECT t.rid, l.label, l.category AS cls,
         ln(l.d + 1) + coalesce(sum(tf.tf * ln((coalesce(ncw.n_cw, 0) + 1) / (nc.n_c + v.v))), 0) AS s
  FROM test t CROSS JOIN labels l JOIN nc ON nc.category = l.category CROSS JOIN v
  LEFT JOIN tf ON tf.rid = t.rid
  LEFT JOIN ncw ON ncw.category = l.category AND ncw.term = tf.term
  GROUP BY t.rid, l.label, l.category, l.d, nc.n_c, v.v),
best AS (SELECT *, max(s) OVER (PARTITION BY rid) AS s_max FROM scores),
ranked AS (SELECT rid, cls, s, row_number() OVER (PARTITION BY rid ORDER BY s DESC, label) AS k,
                  1.0 / sum(exp(s - s_max)) OVER (PARTITION BY rid) AS p
           FROM best),
preds AS (SELECT t.incident_id, t.descript, t.category, k.cls AS predicted_category, k.p AS probability
          FROM test t JOIN ranked k ON k.rid = t.rid AND k.k = 1)
"""

CRIME_NAIVE_BAYES_SQL = f"""
WITH {_NB_SCORES}
SELECT incident_id, category, predicted_category, probability FROM preds
"""

MISCLASSIFIED_REPORTS_SQL = f"""
WITH {_NB_SCORES}
SELECT incident_id, descript, category, predicted_category FROM preds
WHERE predicted_category IS DISTINCT FROM category
"""

CONFUSION_COUNTS_SQL = f"""
WITH {_NB_SCORES}
SELECT category, predicted_category, count(*)::BIGINT AS n FROM preds GROUP BY 1, 2
"""

_METRICS = """
conf AS (SELECT category, predicted_category, count(*) AS n FROM preds GROUP BY 1, 2),
cats AS (SELECT category FROM conf UNION SELECT predicted_category FROM conf),
m AS (SELECT c.category,
             coalesce((SELECT sum(n) FROM conf WHERE conf.category = c.category), 0)::BIGINT AS support,
             coalesce((SELECT sum(n) FROM conf WHERE conf.predicted_category = c.category), 0)::BIGINT AS predicted,
             coalesce((SELECT sum(n) FROM conf WHERE conf.category = c.category
                                                AND conf.predicted_category = c.category), 0)::BIGINT AS tp
      FROM cats c)
"""

PER_CATEGORY_F1_SQL = f"""
WITH {_NB_SCORES}, {_METRICS}
SELECT category, support, predicted, tp,
       CASE WHEN predicted = 0 THEN NULL ELSE tp::DOUBLE / predicted END AS precision,
       CASE WHEN support = 0 THEN NULL ELSE tp::DOUBLE / support END AS recall,
       CASE WHEN support + predicted = 0 THEN NULL ELSE 2.0 * tp / (support + predicted) END AS f1
FROM m
"""

CLASSIFIER_WEIGHTED_F1_SQL = f"""
WITH {_NB_SCORES}, {_METRICS}
SELECT coalesce(sum(support), 0)::BIGINT AS n_test,
       CASE WHEN coalesce(sum(support), 0) = 0 THEN NULL
            ELSE sum(support * 2.0 * tp / (support + predicted)) / sum(support) END AS weighted_f1,
       CASE WHEN coalesce(sum(support), 0) = 0 THEN NULL ELSE sum(tp)::DOUBLE / sum(support) END AS accuracy
FROM m WHERE support > 0
"""

SCORE_UNSCORED_NAIVE_BAYES_SQL = (
    "WITH "
    + _NB_SCORES.replace(
        "test AS (SELECT row_number() OVER () AS rid, * FROM r WHERE u >= 0.75),",
        f"test AS (SELECT row_number() OVER () AS rid, report_id AS incident_id, NULL AS category, descript,"
        f" {_kept_sql('descript')} AS toks FROM crime_reports_unscored),",
    )
    + "SELECT incident_id AS report_id, predicted_category, probability FROM preds"
)

TEXT_FILE_LANGUAGE_CLASSIFIER_SQL = (
    "WITH "
    + _NB_SCORES.replace(
        f"r AS (SELECT incident_id, category, descript, {_kept_sql('descript')} AS toks,\n"
        f"             {uniform_sql('incident_id', 654, 'split')} AS u FROM crime_reports),",
        f"r AS (SELECT file_id AS incident_id, lang AS category, body AS descript, {_kept_sql('body')} AS toks,"
        f" {uniform_sql('file_id', 654, 'split')} AS u"
        f" FROM (SELECT DISTINCT file_id, lang, body FROM text_files WHERE lang IS NOT NULL)),",
    )
    + "SELECT incident_id AS file_id, category AS lang, predicted_category AS predicted_lang FROM preds"
)


def category_top_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent description terms of every incident category.

    Terms are the classifier tokens (``from`` removed) over every report,
    repeats included; ties by term ascending.  A category with one huge share
    of the reports is cut to ``k`` rows per task before its final shuffle.
    """
    rows = _reports(spark, data_dir).select("category", F.explode("tokens_kept").alias("term"))
    counts = rows.groupBy("category", "term").agg(F.count(F.lit(1)).alias("n"))
    best = top_k_per_group(counts, k, ["category"], by_count("n", "term"))
    return best.select("category", F.col("rank").cast("int"), "term", "n")


CATEGORY_TOP_TERMS_SQL = f"""
SELECT category, rank::INTEGER AS rank, term, n FROM (
  SELECT category, term, count(*)::BIGINT AS n,
         row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, term) AS rank
  FROM (SELECT category, unnest({_kept_sql('descript')}) AS term FROM crime_reports)
  GROUP BY category, term) WHERE rank <= 10
"""
