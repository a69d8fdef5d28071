"""Corpus word-frequency queries over ``text_files`` and ``stop_words``.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame.  Rows
of ``text_files`` that share a ``file_id`` are copies of one read; queries that
count the corpus count every row, while per-file queries first keep one copy of
each file.  The ``*_SQL`` constants state the same results in DuckDB SQL over
tables registered under their names.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.classify import count_vectorizer, fit_vocabulary, vocabulary_terms
from wordloom.operators.collocations import collocations
from wordloom.operators.joins import bounded_broadcast
from wordloom.operators.frequency import count_words, explode_tokens, kept_words, stop_word_stats
from wordloom.operators.ranking import by_count, global_rank, top_k, top_k_per_group
from wordloom.operators.stopwords import (
    normalize_stop_list,
    normalize_stop_lists,
    remove_stop_words_by_list,
)
from wordloom.operators.sampling import hash_sample, weighted_sample
from wordloom.operators.sketches import approx_distinct, approx_quantiles, count_min_estimates
from wordloom.operators.snapshot import latest_per_key
from wordloom.functions.text import hashtag_tokens, transliterate, word_tokens
from wordloom.plans.duckdb_text import hashtag_tokens_sql, stop_list_sql, translit_sql, uniform_sql, word_tokens_sql
from wordloom.session import local_frame, materialize
from wordloom.sources.tables import read_table

TOP_K = 10


def text_files(spark: SparkSession, data_dir: str, spread_out: bool = True) -> DataFrame:
    """The corpus table.  Queries that tokenise straight after the scan spread
    it over the cores; queries that first shuffle (de-duplicate files, pick
    the latest version) are parallel after that shuffle and read it as is."""
    return read_table(spark, data_dir, "text_files", spread_out=spread_out)


def spanish_stop_words(spark: SparkSession, data_dir: str, profile: str = "words") -> DataFrame:
    """The ``es`` list normalised with ``profile``: ``(word)``."""
    return normalize_stop_list(read_table(spark, data_dir, "stop_words"), profile, "es")


def distinct_files(df: DataFrame, *cols: str) -> DataFrame:
    """One row per ``file_id`` with ``cols``: copies of a read are identical."""
    return df.select("file_id", *cols).distinct()


# ---------------------------------------------------------------- counting


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n)`` over every row of the corpus, Spanish stop words removed."""
    files = text_files(spark, data_dir).select("body")
    return count_words(kept_words(files, "body", "words", spanish_stop_words(spark, data_dir)))


def corpus_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept word with its count and 1-based rank (n desc, word asc)."""
    ranked = global_rank(corpus_word_counts(spark, data_dir), by_count())
    return ranked.select("word", "n", "rank")


def top_10_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent kept words, ranked 1..10."""
    best = top_k(corpus_word_counts(spark, data_dir), TOP_K, by_count())
    return best.select(F.col("rank").cast("int"), "word", "n")


def last_10_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lexically last kept words (code-point order) with their counts."""
    return corpus_word_counts(spark, data_dir).orderBy(F.col("word").desc()).limit(TOP_K).select("word", "n")


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse document-term table ``(file_id, word, n)`` over distinct files.

    Copies of a file are identical, so counts over all rows are divided by the
    number of copies; no body is shuffled to drop them.
    """
    files = text_files(spark, data_dir).select("file_id", "body")
    counts = count_words(kept_words(files, "body", "words", spanish_stop_words(spark, data_dir), keep=["file_id"]), ["file_id"])
    rows = text_files(spark, data_dir, spread_out=False).groupBy("file_id").agg(F.count(F.lit(1)).alias("copies"))
    repeated = bounded_broadcast(rows.where("copies > 1"))
    return counts.join(repeated, "file_id", "left").select(
        "file_id", "word", F.expr("n div coalesce(copies, 1)").alias("n")
    )


def document_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that characterise each file: frequent in it, rare in the others.

    A word's score is its count in the file times ``ln((N + 1) / (n_files + 1))``,
    with ``N`` files in all and ``n_files`` holding the word; ties go to the
    lower word.  The counts are written once, as both factors need them.
    """
    counts = materialize(document_term_counts(spark, data_dir), "file-terms")
    n_files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    total = text_files(spark, data_dir, spread_out=False).agg(F.count_distinct("file_id")).first()[0]
    score = F.round(F.col("n") * F.log((F.lit(total) + 1) / (F.col("n_files") + 1)), 9)
    scored = counts.join(bounded_broadcast(n_files), "word").withColumn("score", score)
    best = top_k_per_group(scored, k, ["file_id"], [F.col("score").desc(), F.col("word")])
    return best.select("file_id", F.col("rank").cast("int"), "word", "n", "score")


def corpus_topics(spark: SparkSession, data_dir: str, topics: int = 10, seed: int = 654) -> DataFrame:
    """Each file's main topic, from the words that files share.

    Fits latent Dirichlet allocation on the kept words of the distinct files
    (the 20,000 most frequent found in at least ten files).  Returns
    ``(file_id, topic, share, topic_words)``: the topic with the largest share
    of the file, and the ten words that weigh most in that topic.  Files
    without such words have a null topic and a share of 0.
    """
    files = distinct_files(text_files(spark, data_dir, spread_out=False), "body")
    docs = materialize(files.select("file_id", word_tokens(F.col("body")).alias("tokens")), "file-tokens")
    stop = {r["word"] for r in spanish_stop_words(spark, data_dir).collect()}
    terms = [t for t in vocabulary_terms(fit_vocabulary(docs, "tokens")) if t not in stop]
    if not terms:
        return docs.selectExpr(
            "file_id", "cast(null AS int) AS topic", "cast(0 AS double) AS share", "cast(null AS array<string>) AS topic_words"
        )
    with_words = docs.withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>")))
    known = materialize(count_vectorizer(terms, "tokens").transform(with_words).select("file_id", "features"), "file-vectors")
    model = LDA(k=topics, seed=seed, maxIter=20, subsamplingRate=0.2).fit(known)
    words = local_frame(
        spark,
        [(r["topic"], [terms[i] for i in r["termIndices"]]) for r in model.describeTopics(10).collect()],
        "topic INT, topic_words ARRAY<STRING>",
    )
    shares = model.transform(known).select("file_id", vector_to_array("topicDistribution").alias("shares"))
    main = shares.withColumn("share", F.array_max("shares"))
    place = F.when(F.col("share") > 0, F.array_position("shares", F.col("share")) - 1)
    main = main.withColumn("topic", place.cast("int"))
    return main.join(F.broadcast(words), "topic", "left").select("file_id", "topic", "share", "topic_words")


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n, n_files)``: occurrences over all rows and files containing it.

    Counting per ``(file_id, word)`` first keeps the second aggregation small
    and avoids a distinct-count rewrite that would duplicate every token row.
    """
    files = text_files(spark, data_dir).select("file_id", "body")
    words = kept_words(files, "body", "words", spanish_stop_words(spark, data_dir), keep=["file_id"])
    per_file = count_words(words, ["file_id"])
    return per_file.groupBy("word").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_files")
    )


def lang_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list under the ``words`` profile: ``(list_name, word)``."""
    lists = normalize_stop_lists(read_table(spark, data_dir, "stop_words"), ["words"])
    return lists.select("list_name", "word")


def word_counts_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(lang, word, n)``, each language filtered by its own stop list."""
    files = text_files(spark, data_dir).select("lang", "body")
    words = explode_tokens(files, "body", "words", keep=["lang"])
    kept = remove_stop_words_by_list(words, lang_stop_lists(spark, data_dir), "lang")
    return count_words(kept, ["lang"])


def top_10_words_per_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words of each language (null lang is a group)."""
    best = top_k_per_group(word_counts_by_lang(spark, data_dir), TOP_K, ["lang"], by_count())
    return best.select("lang", F.col("rank").cast("int"), "word", "n")


def corpus_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of each path (ties: the largest ``file_id``)."""
    latest = latest_per_key(
        text_files(spark, data_dir, spread_out=False), ["path"], [F.col("modified_at").desc(), F.col("file_id").desc()]
    )
    return latest.select("path", "file_id", "lang", "modified_at", "body")


def snapshot_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked word frequencies over the current version of every path."""
    current = corpus_snapshot(spark, data_dir).select("body")
    counts = count_words(kept_words(current, "body", "words", spanish_stop_words(spark, data_dir)))
    return global_rank(counts, by_count()).select("word", "n", "rank")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed expressions of each language in the current version of the corpus."""
    files = corpus_snapshot(spark, data_dir).select("lang", word_tokens(F.col("body")).alias("tokens"))
    return collocations(files, lang_stop_lists(spark, data_dir))


# ---------------------------------------------------------------- per file


def transliterated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's body folded to ASCII letters and plain punctuation."""
    files = distinct_files(text_files(spark, data_dir, spread_out=False), "body")
    return files.select("file_id", transliterate(F.col("body")).alias("text"))


def document_tokens_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's tokens under the ``words`` profile, in text order."""
    files = distinct_files(text_files(spark, data_dir, spread_out=False), "body")
    return files.select("file_id", word_tokens(F.col("body")).alias("tokens"))


def document_tokens_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's tokens under the ``hashtags`` profile, in text order."""
    files = distinct_files(text_files(spark, data_dir, spread_out=False), "body")
    return files.select("file_id", hashtag_tokens(F.col("body")).alias("tokens"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's number of word tokens (null body gives null).

    The count is computed on every row and only ``(file_id, n_words)`` pairs
    are de-duplicated, so the shuffle moves two numbers per row, not bodies.
    """
    n_words = F.size(word_tokens(F.col("body")))
    per_row = text_files(spark, data_dir).select(
        "file_id", F.when(F.col("body").isNotNull(), n_words).cast("int").alias("n_words")
    )
    return per_row.distinct()


def document_word_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file_id, pos, word)`` for every kept token; pos counts all tokens."""
    files = distinct_files(text_files(spark, data_dir, spread_out=False), "body")
    words = kept_words(
        files, "body", "words", spanish_stop_words(spark, data_dir), keep=["file_id"], with_pos=True
    )
    return words.select("file_id", "pos", "word")


def corpus_stop_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: all word tokens of the corpus, stop words removed, words kept."""
    files = text_files(spark, data_dir).select("body")
    stats = stop_word_stats(files, "body", "words", spanish_stop_words(spark, data_dir))
    return stats.select("n_tokens", "n_removed", "n_kept")


def document_stop_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: tokens, stop words removed, words kept and the removed share.

    ``posexplode_outer`` keeps files without tokens as one null-word row, so they
    come out with zeros without a join back to the file list.  Copies of a file
    are identical: the sums are divided by how many first tokens the file has.
    """
    files = text_files(spark, data_dir).select("file_id", "body")
    tokens = files.select("file_id", F.posexplode_outer(word_tokens(F.col("body"))).alias("pos", "word"))
    stop = spanish_stop_words(spark, data_dir).withColumn("is_stop", F.lit(True))
    flagged = tokens.join(bounded_broadcast(stop), "word", "left")
    stats = flagged.groupBy("file_id").agg(
        F.count("word").alias("n_tokens"),
        F.count_if(F.col("is_stop").isNotNull()).alias("n_removed"),
        F.count_if(F.col("word").isNotNull() & F.col("is_stop").isNull()).alias("n_kept"),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("copies"),
    )
    one = stats.select("file_id", *[F.expr(f"{c} div copies").alias(c) for c in ("n_tokens", "n_removed", "n_kept")])
    return one.withColumn(
        "share_removed", F.try_divide(F.col("n_removed").cast("double"), F.col("n_tokens").cast("double"))
    )


def normalized_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean word sets ``(list_name, profile, word)`` for both text profiles."""
    return normalize_stop_lists(read_table(spark, data_dir, "stop_words"), ["words", "hashtags"])


# ---------------------------------------------------------------- expected-result SQL

_ES_WORDS = stop_list_sql("es", "words")

CORPUS_WORD_COUNTS_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({word_tokens_sql('body')}) AS word FROM text_files)
WHERE word NOT IN (SELECT word FROM {_ES_WORDS})
GROUP BY word
"""

CORPUS_WORD_FREQUENCY_SQL = f"""
SELECT word, n, row_number() OVER (ORDER BY n DESC, word ASC)::BIGINT AS rank
FROM ({CORPUS_WORD_COUNTS_SQL})
"""

TOP_10_WORDS_SQL = f"""
SELECT rank::INTEGER AS rank, word, n FROM ({CORPUS_WORD_FREQUENCY_SQL}) WHERE rank <= 10
"""

LAST_10_WORDS_SQL = f"""
SELECT word, n FROM ({CORPUS_WORD_COUNTS_SQL}) ORDER BY word DESC LIMIT 10
"""

DOCUMENT_TERM_COUNTS_SQL = f"""
SELECT file_id, word, count(*)::BIGINT AS n
FROM (SELECT file_id, unnest({word_tokens_sql('body')}) AS word
      FROM (SELECT DISTINCT file_id, body FROM text_files))
WHERE word NOT IN (SELECT word FROM {_ES_WORDS})
GROUP BY file_id, word
"""

DOCUMENT_KEYWORDS_SQL = f"""
WITH c AS ({DOCUMENT_TERM_COUNTS_SQL}),
     s AS (SELECT *, round(n * ln(((SELECT count(DISTINCT file_id) FROM text_files) + 1)
                                  / (count(*) OVER (PARTITION BY word) + 1)), 9) AS score FROM c)
SELECT file_id, rank::INTEGER AS rank, word, n, score FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY score DESC, word) AS rank FROM s) WHERE rank <= 10
"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(*)::BIGINT AS n, count(DISTINCT file_id)::BIGINT AS n_files
FROM (SELECT file_id, unnest({word_tokens_sql('body')}) AS word FROM text_files)
WHERE word NOT IN (SELECT word FROM {_ES_WORDS})
GROUP BY word
"""

_LANG_LISTS = f"""
(SELECT DISTINCT list_name, unnest({word_tokens_sql('word')}) AS word FROM stop_words)
"""

WORD_COUNTS_BY_LANG_SQL = f"""
SELECT t.lang, t.word, count(*)::BIGINT AS n
FROM (SELECT lang, unnest({word_tokens_sql('body')}) AS word FROM text_files) t
WHERE NOT EXISTS (SELECT 1 FROM {_LANG_LISTS} s WHERE s.list_name = t.lang AND s.word = t.word)
GROUP BY t.lang, t.word
"""

TOP_10_WORDS_PER_LANG_SQL = f"""
SELECT lang, rank::INTEGER AS rank, word, n FROM (
  SELECT lang, word, n, row_number() OVER (PARTITION BY lang ORDER BY n DESC, word ASC) AS rank
  FROM ({WORD_COUNTS_BY_LANG_SQL})) WHERE rank <= 10
"""

CORPUS_SNAPSHOT_SQL = """
SELECT path, file_id, lang, modified_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn
  FROM text_files) WHERE rn = 1
"""

SNAPSHOT_WORD_FREQUENCY_SQL = f"""
SELECT word, n, row_number() OVER (ORDER BY n DESC, word ASC)::BIGINT AS rank FROM (
  SELECT word, count(*)::BIGINT AS n
  FROM (SELECT unnest({word_tokens_sql('body')}) AS word FROM ({CORPUS_SNAPSHOT_SQL}))
  WHERE word NOT IN (SELECT word FROM {_ES_WORDS})
  GROUP BY word)
"""

TRANSLITERATED_TEXT_SQL = f"""
SELECT DISTINCT file_id, {translit_sql('body')} AS text FROM text_files
"""

DOCUMENT_TOKEN_COUNTS_SQL = f"""
SELECT DISTINCT file_id, CAST(len({word_tokens_sql('body')}) AS INTEGER) AS n_words FROM text_files
"""

DOCUMENT_WORD_POSITIONS_SQL = f"""
SELECT file_id, pos, word FROM (
  SELECT file_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word
  FROM (SELECT file_id, {word_tokens_sql('body')} AS toks FROM (SELECT DISTINCT file_id, body FROM text_files)))
WHERE word NOT IN (SELECT word FROM {_ES_WORDS})
"""

CORPUS_STOP_WORD_STATS_SQL = f"""
SELECT count(*)::BIGINT AS n_tokens,
       count(*) FILTER (WHERE word IN (SELECT word FROM {_ES_WORDS}))::BIGINT AS n_removed,
       count(*) FILTER (WHERE word NOT IN (SELECT word FROM {_ES_WORDS}))::BIGINT AS n_kept
FROM (SELECT unnest({word_tokens_sql('body')}) AS word FROM text_files)
"""

DOCUMENT_STOP_WORD_STATS_SQL = f"""
WITH f AS (SELECT DISTINCT file_id, body FROM text_files),
     t AS (SELECT file_id, unnest({word_tokens_sql('body')}) AS word FROM f),
     s AS (SELECT file_id,
                  count(*) AS n_tokens,
                  count(*) FILTER (WHERE word IN (SELECT word FROM {_ES_WORDS})) AS n_removed
           FROM t GROUP BY file_id)
SELECT f.file_id,
       coalesce(s.n_tokens, 0)::BIGINT AS n_tokens,
       coalesce(s.n_removed, 0)::BIGINT AS n_removed,
       (coalesce(s.n_tokens, 0) - coalesce(s.n_removed, 0))::BIGINT AS n_kept,
       CASE WHEN coalesce(s.n_tokens, 0) = 0 THEN NULL
            ELSE s.n_removed::DOUBLE / s.n_tokens END AS share_removed
FROM (SELECT DISTINCT file_id FROM f) f LEFT JOIN s USING (file_id)
"""

NORMALIZED_STOP_LISTS_SQL = f"""
SELECT DISTINCT list_name, 'words' AS profile, unnest({word_tokens_sql('word')}) AS word FROM stop_words
UNION
SELECT DISTINCT list_name, 'hashtags' AS profile, unnest({hashtag_tokens_sql('word')}) AS word FROM stop_words
"""


# ---------------------------------------------------------------- samples and estimates


def sampled_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 words of a repeatable 10% sample of files, with their share.

    ``share`` divides by the kept tokens of the sampled rows, computed as a
    scalar subquery over the same counts.
    """
    files = hash_sample(text_files(spark, data_dir).select("file_id", "body"), "file_id", 0.1, 654, "sample")
    counts = count_words(kept_words(files, "body", "words", spanish_stop_words(spark, data_dir)))
    total = counts.agg(F.sum("n")).scalar()
    best = top_k(counts, TOP_K, by_count())
    return best.select(
        F.col("rank").cast("int"), "word", "n", F.try_divide(F.col("n").cast("double"), total.cast("double")).alias("share")
    )


def weighted_file_sample(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """``k`` current corpus files, drawn in proportion to their number of words."""
    counted = text_files(spark, data_dir).select("path", "file_id", "modified_at", F.size(word_tokens(F.col("body"))).alias("n_words"))
    current = latest_per_key(counted, ["path"], [F.col("modified_at").desc(), F.col("file_id").desc()])
    drawn = weighted_sample(current, "file_id", "n_words", k)
    return drawn.select(F.col("rank").cast("int"), "file_id", "path", "n_words")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct kept words (HyperLogLog++, 1% standard error)."""
    files = text_files(spark, data_dir).select("body")
    words = kept_words(files, "body", "words", spanish_stop_words(spark, data_dir))
    return approx_distinct(words, "word", 0.01).select(F.col("n_estimate").cast("bigint").alias("n_words_estimate"))


def approx_document_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of words per file."""
    lengths = document_token_counts(spark, data_dir).where(F.col("n_words").isNotNull())
    q = approx_quantiles(lengths, "n_words", [0.5, 0.9, 0.99], accuracy=10_000)
    return q.select(*[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")])


def approx_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-min estimates of every kept word's count; never below the truth."""
    files = text_files(spark, data_dir).select("body")
    words = kept_words(files, "body", "words", spanish_stop_words(spark, data_dir))
    return count_min_estimates(words, "word", eps=0.001, confidence=0.999)


SAMPLED_TOP_WORDS_SQL = f"""
WITH w AS (SELECT unnest({word_tokens_sql('body')}) AS word FROM text_files
           WHERE {uniform_sql('file_id', 654, 'sample')} < 0.1),
     c AS (SELECT word, count(*)::BIGINT AS n FROM w WHERE word NOT IN (SELECT word FROM {_ES_WORDS}) GROUP BY word)
SELECT rank::INTEGER AS rank, word, n, n::DOUBLE / (SELECT sum(n) FROM c) AS share FROM (
  SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM c) WHERE rank <= 10
"""

WEIGHTED_FILE_SAMPLE_SQL = f"""
WITH w AS (SELECT path, file_id, len({word_tokens_sql('body')})::INTEGER AS n_words,
                  {uniform_sql('file_id', 654, 'weighted')} AS u FROM ({CORPUS_SNAPSHOT_SQL}))
SELECT rank::INTEGER AS rank, file_id, path, n_words FROM (
  SELECT *, row_number() OVER (ORDER BY CASE WHEN u > 0 THEN -ln(u) / n_words END NULLS LAST, file_id) AS rank
  FROM w WHERE n_words > 0) WHERE rank <= 100
"""

CORPUS_COLLOCATIONS_SQL = f"""
WITH t AS (SELECT lang, {word_tokens_sql('body')} AS toks FROM ({CORPUS_SNAPSHOT_SQL})),
     p AS (SELECT lang, toks[i] AS a, toks[i + 1] AS b FROM (SELECT lang, toks, unnest(range(1, len(toks))) AS i FROM t)),
     c AS (SELECT lang, a, b, count(*)::DOUBLE AS n FROM p GROUP BY ALL),
     m AS (SELECT *, sum(n) OVER (PARTITION BY lang, a) AS r, sum(n) OVER (PARTITION BY lang, b) AS s,
                  sum(n) OVER (PARTITION BY lang) AS total FROM c),
     o AS (SELECT *, [{{'o': n, 'e': r * s / total}}, {{'o': r - n, 'e': r * (total - s) / total}}, {{'o': s - n, 'e': (total - r) * s / total}},
                      {{'o': total - r - s + n, 'e': (total - r) * (total - s) / total}}] AS cells FROM m),
     g AS (SELECT *, 2 * list_sum([CASE WHEN x.o = 0 THEN 0 ELSE x.o * ln(x.o / x.e) END FOR x IN cells]) AS score FROM o)
SELECT lang, a AS first_word, b AS second_word, n::BIGINT AS n, score FROM g
WHERE n >= 2 AND n > r * s / total AND score >= 10.83
  AND NOT EXISTS (SELECT 1 FROM {_LANG_LISTS} l WHERE l.list_name = g.lang AND l.word IN (g.a, g.b))
"""
