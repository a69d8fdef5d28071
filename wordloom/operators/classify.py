"""Bag-of-words classification: vocabulary, term counts, labels, models, metrics.

Features are fitted on training rows only and then applied unchanged to
held-out or new rows.  The vocabulary and the label index are small by
construction (at most ``size`` terms and one entry per class), so they are the
only fitted objects that reach the driver.

Random forests, logistic regression and multinomial naive Bayes are Spark ML
models on sparse count vectors, so scoring a row needs no shuffle.
"""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.text import descript_tokens
from wordloom.operators.joins import bounded_broadcast, broadcast_if_within
from wordloom.operators.ranking import global_rank
from wordloom.session import local_frame, materialize

# A random forest keeps four bytes for every row and term, zeros included.  Training rows are dealt
# over enough tasks that each holds at most about this many bytes of them.
FOREST_TASK_BYTES = 64 * 1024 * 1024

# The classifier's one stop word: removed from description tokens regardless of case.
CLASSIFIER_STOP_WORDS = ("from",)


def tokens_kept(tokens: Column, stop_words=CLASSIFIER_STOP_WORDS) -> Column:
    """``tokens`` without any occurrence of the stop words, compared without case."""
    stops = [s.lower() for s in stop_words]
    return F.filter(tokens, lambda t: ~F.lower(t).isin(stops))


def with_tokens(df: DataFrame, text_col: str, out_col: str = "tokens_kept") -> DataFrame:
    """Add the classifier tokens of ``text_col`` (null text is empty)."""
    return df.withColumn(out_col, tokens_kept(descript_tokens(F.col(text_col))))


# ---------------------------------------------------------------- vocabulary


def fit_vocabulary(
    docs: DataFrame,
    tokens_col: str = "tokens_kept",
    min_df: int = 10,
    size: int = 20_000,
    totals: DataFrame | None = None,
) -> DataFrame:
    """``(term, n, n_docs, idx)``: terms in at least ``min_df`` documents.

    Every row of ``docs`` is a document.  Of the qualifying terms the ``size``
    most frequent by total count are kept, ties by term ascending, and numbered
    from 0 in that order.  ``totals``, the :func:`term_totals` of ``docs`` by any
    columns, saves counting the terms again.
    """
    if totals is None:
        return most_frequent_terms(term_totals(docs, tokens_col), min_df, size)
    stats = totals.groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    return most_frequent_terms(stats, min_df, size)


def term_totals(docs: DataFrame, tokens_col: str = "tokens_kept", by: Sequence[str] = ()) -> DataFrame:
    """``(*by, term, n, n_docs)``: occurrences of every term and the documents that hold it.

    With a document's tokens sorted, a term is new to it where it differs from
    the one before, so both counts come from a single aggregation by term.
    """
    in_order = docs.select(*by, F.array_sort(tokens_col).alias("_sorted"))
    before = F.concat(F.array(F.lit(None).cast("string")), "_sorted")
    pairs = in_order.select(
        *by, F.explode(F.arrays_zip(F.col("_sorted").alias("term"), before.alias("before"))).alias("_t")
    )
    known = pairs.where(F.col("_t.term").isNotNull())
    return known.groupBy(*by, F.col("_t.term").alias("term")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("_t.term").eqNullSafe(F.col("_t.before"))).alias("n_docs")
    )


def most_frequent_terms(stats: DataFrame, min_df: int, size: int) -> DataFrame:
    """The vocabulary of :func:`fit_vocabulary` from the totals of every term."""
    order = [F.col("n").desc(), F.col("term").asc()]
    kept = stats.where(F.col("n_docs") >= F.lit(min_df)).orderBy(*order).limit(size)
    return kept.withColumn("idx", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """The vocabulary as a list in ``idx`` order (bounded by its ``size``)."""
    return [r["term"] for r in vocab.orderBy("idx").select("term").collect()]


def vocabulary_frame(spark: SparkSession, terms: list[str]) -> DataFrame:
    """``(term, idx)`` rebuilt from a collected vocabulary, so later stages do
    not recompute the vocabulary aggregation."""
    return local_frame(spark, [(t, i) for i, t in enumerate(terms)], "term STRING, idx INT")


def label_frame(spark: SparkSession, labels: DataFrame) -> DataFrame:
    """``(category, n, label)`` collected, a row per class, and rebuilt."""
    rows = [(r["category"], r["n"], r["label"]) for r in labels.orderBy("label").collect()]
    return local_frame(spark, rows, "category STRING, n BIGINT, label DOUBLE")


def term_counts(docs: DataFrame, key: str, vocab: DataFrame, tokens_col: str = "tokens_kept") -> DataFrame:
    """``(key, term, idx, n)``: counts of vocabulary terms per document."""
    toks = docs.select(key, F.explode(F.col(tokens_col)).alias("term"))
    known = toks.join(bounded_broadcast(vocab.select("term", "idx")), "term")
    return known.groupBy(key, "term", "idx").agg(F.count(F.lit(1)).alias("n"))


def count_vectorizer(terms: list[str], tokens_col: str = "tokens_kept", out_col: str = "features"):
    """A fitted ``CountVectorizerModel`` over a given vocabulary."""
    return CountVectorizerModel.from_vocabulary(terms, inputCol=tokens_col, outputCol=out_col)


# ---------------------------------------------------------------- labels


def label_index(df: DataFrame, category_col: str = "category", rows: Column | None = None) -> DataFrame:
    """``(category, n, label)``: 0.0 for the most frequent class, ties by name.

    ``rows`` is how many rows of the class each row of ``df`` stands for (one by default).
    """
    counts = df.groupBy(category_col).agg((F.count(F.lit(1)) if rows is None else F.sum(rows)).alias("n"))
    ranked = global_rank(counts, [F.col("n").desc(), F.col(category_col).asc()])
    return ranked.select(F.col(category_col).alias("category"), "n", (F.col("rank") - 1).cast("double").alias("label"))


def label_names(labels: DataFrame) -> list[str]:
    """Class names in label order."""
    return [r["category"] for r in labels.orderBy("label").select("category").collect()]


# ---------------------------------------------------------------- Spark ML models


@dataclass
class FittedClassifier:
    """Vocabulary, class names and a Spark ML model, applied together.

    ``model`` is None when there were no training rows; it then predicts nothing.
    ``tokens_col`` is None for rows that bring their ``features`` from another
    model with the same terms.
    """

    terms: list[str]
    labels: list[str]
    model: RandomForestClassificationModel | LogisticRegressionModel | NaiveBayesModel | None
    tokens_col: str | None = "tokens_kept"

    def features(self, df: DataFrame) -> DataFrame:
        """``df`` with its term counts as ``features``."""
        if self.tokens_col is None:
            return df
        return count_vectorizer(self.terms, self.tokens_col).transform(df)

    def predict(self, df: DataFrame, keep: list[str], prediction_col: str = "predicted_category") -> DataFrame:
        """``keep`` columns with the predicted class and its probability, no rows without a model."""
        if self.model is None:
            nothing = F.lit(None).cast("string").alias(prediction_col), F.lit(None).cast("double").alias("probability")
            return df.select(*keep, *nothing).where(F.lit(False))
        names = local_frame(
            df.sparkSession, [(float(i), name) for i, name in enumerate(self.labels)], f"_label DOUBLE, `{prediction_col}` STRING"
        )
        scored = self.model.transform(self.features(df)).select(
            *keep, "prediction", F.array_max(vector_to_array("probability")).alias("probability")
        )
        named = scored.join(broadcast_if_within(names, len(self.labels)), F.col("prediction") == F.col("_label"))
        return named.select(*keep, prediction_col, "probability")

    def save(self, path: str, spark: SparkSession) -> None:
        if self.model is not None:
            self.model.write().overwrite().save(os.path.join(path, "model"))
        meta = {"terms": self.terms, "labels": self.labels, "kind": type(self.model).__name__}
        local_frame(spark, [(json.dumps(meta),)], "meta STRING").write.mode("overwrite").text(
            os.path.join(path, "meta")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedClassifier":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        kind = {
            "RandomForestClassificationModel": RandomForestClassificationModel,
            "LogisticRegressionModel": LogisticRegressionModel,
            "NaiveBayesModel": NaiveBayesModel,
        }.get(meta["kind"])
        return cls(meta["terms"], meta["labels"], kind and kind.load(os.path.join(path, "model")))


def forest_tasks(n_rows: int, n_terms: int) -> int:
    """How many tasks share the training rows of a random forest, by the size they take up in it."""
    return max(1, math.ceil(4 * n_rows * n_terms / FOREST_TASK_BYTES))


def _fit(
    estimator, train: DataFrame, vocab: DataFrame, labels: DataFrame, tokens_col: str, spread_by_size: bool = False
) -> FittedClassifier:
    """Fit a Spark ML estimator on term counts.

    ``spread_by_size`` is for estimators that keep their rows as dense vectors:
    the rows are then dealt over as many tasks as :func:`forest_tasks` says.

    Without any term in enough documents the vocabulary is the empty string,
    which no document holds, so a model learns the classes' frequencies alone.
    """
    terms, names = vocabulary_terms(vocab) or [""], label_names(labels)
    if not names:
        return FittedClassifier(terms, names, None, tokens_col)
    known = broadcast_if_within(labels.select("category", "label"), len(names))
    data = count_vectorizer(terms, tokens_col).transform(train.join(known, "category")).select("features", "label")
    if spread_by_size:
        tasks = forest_tasks(labels.agg(F.sum("n")).first()[0], len(terms))
        if tasks > 1:
            data = data.repartition(max(tasks, data.sparkSession.sparkContext.defaultParallelism))
    return FittedClassifier(terms, names, estimator.fit(data), tokens_col)


def fit_naive_bayes(
    train: DataFrame, vocab: DataFrame, labels: DataFrame, tokens_col: str = "tokens_kept", smoothing: float = 1.0
) -> FittedClassifier:
    """Multinomial naive Bayes; ``smoothing`` is added to the counts of terms and classes."""
    return _fit(NaiveBayes(smoothing=smoothing, modelType="multinomial"), train, vocab, labels, tokens_col)


def fit_naive_bayes_from_totals(
    totals: DataFrame, vocab: DataFrame, labels: DataFrame, smoothings: Sequence[float]
) -> list[FittedClassifier]:
    """The models of :func:`fit_naive_bayes`, one per smoothing, from ``(category, term, n)``.

    The model depends on its rows only through the number of rows and the
    summed term counts of each class.  So two rows stand for a class: one with
    the sums, and an empty one that weighs as much as all its other rows.
    """
    terms, names = vocabulary_terms(vocab) or [""], label_names(labels)
    if not names:
        return [FittedClassifier(terms, names, None) for _ in smoothings]
    vectorizer = count_vectorizer(terms, "_term")
    classes = broadcast_if_within(labels.where(F.col("category").isNotNull()), len(names))
    empty = classes.withColumn("_term", F.array().cast("array<string>"))
    counted = totals.select("category", F.array("term").alias("_term"), F.col("n").cast("double").alias("weight"))
    counted = counted.join(classes.select("category", "label"), "category").select("label", "_term", "weight")
    counted = counted.unionByName(empty.select("label", "_term", F.lit(1.0).alias("weight")))
    sums = vectorizer.transform(counted).groupBy("label").agg(Summarizer.sum(F.col("features"), F.col("weight")).alias("features"))
    others = vectorizer.transform(empty).select("label", "features", (F.col("n") - 1).cast("double").alias("weight"))
    data = sums.withColumn("weight", F.lit(1.0)).unionByName(others).coalesce(1).persist()
    models = [NaiveBayes(smoothing=s, modelType="multinomial", weightCol="weight").fit(data) for s in smoothings]
    data.unpersist()
    return [FittedClassifier(terms, names, model) for model in models]


def fit_random_forest(
    train: DataFrame,
    vocab: DataFrame,
    labels: DataFrame,
    tokens_col: str = "tokens_kept",
    num_trees: int = 20,
    max_depth: int = 5,
    max_bins: int = 40,
    seed: int = 654,
) -> FittedClassifier:
    """Random forest (Gini impurity) on term-count vectors."""
    rf = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=seed
    )
    return _fit(rf, train, vocab, labels, tokens_col, spread_by_size=True)


def fit_logistic_regression(
    train: DataFrame,
    vocab: DataFrame,
    labels: DataFrame,
    tokens_col: str = "tokens_kept",
    max_iter: int = 30,
) -> FittedClassifier:
    """Unregularised multinomial logistic regression with intercept."""
    lr = LogisticRegression(maxIter=max_iter, regParam=0.0, family="multinomial", fitIntercept=True)
    return _fit(lr, train, vocab, labels, tokens_col)


def fold_counts(train: DataFrame, fold: Column) -> tuple[DataFrame, DataFrame]:
    """``(_fold, category, term, n, n_docs)`` and ``(_fold, category, n)``, stored: all that is fitted on folds follows from them."""
    rows = train.withColumn("_fold", fold)
    totals = materialize(term_totals(rows, by=["_fold", "category"]), "fold-terms")
    return totals, materialize(rows.groupBy("_fold", "category").agg(F.count(F.lit(1)).alias("n")), "fold-classes")


def cross_validate_smoothing(
    train: DataFrame,
    fold: Column,
    folds: int,
    smoothings: Sequence[float],
    min_df: int = 10,
    size: int = 20_000,
    counts: tuple[DataFrame, DataFrame] | None = None,
) -> dict[float, float | None]:
    """Mean weighted F1 of naive Bayes for each smoothing, over the folds of ``train``.

    ``fold`` numbers the rows' folds from 0.  Vocabulary, labels and model are
    fitted on the other folds each time, from totals by fold, class and term
    that are counted once (``counts``, if :func:`fold_counts` has them already):
    however many folds and smoothings there are, each row is counted once and
    predicted once by every model of its fold.  A fold without rows, or without rows
    outside it, does not count; with none left, the means are None.  All models
    of a fold predict its rows in one pass and from the same term counts, and only
    their confusion tables, at most the square of the number of classes, reach the driver.
    """
    rows = train.withColumn("_fold", fold)
    totals, classes = counts or fold_counts(train, fold)

    def measure(number: int) -> list[float] | None:
        outside, held = F.col("_fold") != number, rows.where(F.col("_fold") == number)
        rest = totals.where(outside)
        labels = label_frame(train.sparkSession, label_index(classes.where(outside), rows=F.col("n")))
        terms = fit_vocabulary(rows.where(outside), min_df=min_df, size=size, totals=rest)
        vocab = vocabulary_frame(train.sparkSession, vocabulary_terms(terms))
        models = fit_naive_bayes_from_totals(rest, vocab, labels, smoothings)
        predicted = models[0].features(held.select("category", "tokens_kept")).drop("tokens_kept")
        for i, model in enumerate(models):
            counted = replace(model, tokens_col=None)
            predicted = counted.predict(predicted, predicted.columns, prediction_col=f"_{i}").drop("probability")
        outcomes = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"_{i}").alias("p")) for i in range(len(smoothings))]))
        counts = predicted.select("category", outcomes.alias("o")).groupBy("o.i", "category", "o.p").count().collect()
        return [_weighted_f1([(c, p, n) for k, c, p, n in counts if k == i]) for i in range(len(smoothings))] if counts else None

    # The jobs of a fold are short; those of different folds run side by side.
    with ThreadPoolExecutor(folds) as pool:
        measured = [f1 for f1 in pool.map(measure, range(folds)) if f1]
    return {s: sum(f1[i] for f1 in measured) / len(measured) if measured else None for i, s in enumerate(smoothings)}


def _weighted_f1(counts: list[tuple[str, str, int]]) -> float:
    """:func:`weighted_f1` of a confusion table that is at hand."""
    support, predicted = Counter(), Counter()
    for actual, found, n in counts:
        support[actual] += n
        predicted[found] += n
    right = {actual: n for actual, found, n in counts if actual == found}
    return sum(k * 2 * right.get(c, 0) / (k + predicted[c]) for c, k in support.items()) / support.total()


# ---------------------------------------------------------------- evaluation


def confusion(preds: DataFrame, actual: str = "category", predicted: str = "predicted_category") -> DataFrame:
    """``(category, predicted_category, n)`` for every pair that occurs."""
    return preds.groupBy(F.col(actual).alias("category"), F.col(predicted).alias("predicted_category")).agg(
        F.count(F.lit(1)).alias("n")
    )


def per_class_metrics(conf: DataFrame) -> DataFrame:
    """Support, predicted, tp, precision, recall and F1 per class.

    Computed from the confusion table, whose size is bounded by the square of
    the class count, so its joins are small.
    """
    support = conf.groupBy("category").agg(F.sum("n").alias("support"))
    predicted = conf.groupBy(F.col("predicted_category").alias("category")).agg(F.sum("n").alias("predicted"))
    tp = conf.where(F.col("category") == F.col("predicted_category")).groupBy("category").agg(
        F.sum("n").alias("tp")
    )
    m = support.join(predicted, "category", "full").join(tp, "category", "left")
    m = m.select(
        "category",
        F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        F.coalesce("predicted", F.lit(0)).cast("bigint").alias("predicted"),
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
    )
    return m.select(
        "*",
        F.try_divide(F.col("tp").cast("double"), F.col("predicted").cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")).alias("recall"),
        F.try_divide((2 * F.col("tp")).cast("double"), (F.col("support") + F.col("predicted")).cast("double")).alias(
            "f1"
        ),
    )


def weighted_f1(conf: DataFrame) -> DataFrame:
    """One row ``(n_test, weighted_f1, accuracy)``; metrics null without rows."""
    m = per_class_metrics(conf).where(F.col("support") > 0)
    agg = m.agg(
        F.sum("support").cast("bigint").alias("n_test"),
        F.sum(F.col("support") * F.coalesce(F.col("f1"), F.lit(0.0))).alias("_wf"),
        F.sum("tp").alias("_tp"),
    )
    n = F.coalesce(F.col("n_test"), F.lit(0)).cast("bigint")
    return agg.select(
        n.alias("n_test"),
        F.try_divide(F.col("_wf"), n.cast("double")).alias("weighted_f1"),
        F.try_divide(F.col("_tp").cast("double"), n.cast("double")).alias("accuracy"),
    )
