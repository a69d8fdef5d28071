"""Fixed expressions: neighbouring words that meet more often than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.joins import bounded_broadcast
from wordloom.operators.stopwords import remove_stop_words_by_list
from wordloom.session import materialize

# The likelihood ratio that chance exceeds once in a thousand pairs.
MIN_SCORE = 10.83


def collocations(texts: DataFrame, stop_lists: DataFrame, group: str = "lang", min_score: float = MIN_SCORE) -> DataFrame:
    """Word pairs of each ``group`` with Dunning's log-likelihood ratio.

    ``texts`` has ``tokens``, the words of a text in order; every two neighbours
    are a pair.  Returns ``(group, first_word, second_word, n, score)`` for pairs
    found at least twice, more often than expected, and with ``min_score``,
    unless one word is in the group's stop list.  A null group is one of its own.

    Pairs are counted in the tasks that read the texts.  How often a word comes
    first or second follows from those counts, which are written once.
    """
    tokens = F.col("tokens")
    neighbours = F.arrays_zip(tokens.alias("first_word"), F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))).alias("second_word"))
    pairs = texts.where(F.size("tokens") > 1).select(group, F.explode(neighbours).alias("pair")).select(group, "pair.*")
    counts = pairs.where("second_word IS NOT NULL").groupBy(group, "first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts, "word-pairs")

    found = counts.where("n >= 2")
    for word in ("first_word", "second_word"):
        found = remove_stop_words_by_list(found, stop_lists, group, word)
    for name, keys in (("r", ["first_word"]), ("s", ["second_word"]), ("total", [])):
        sums = counts.groupBy(group, *keys).agg(F.sum("n").alias(name))
        sums = sums.select(F.col(group).alias("_group"), *[F.col(k).alias(f"_{k}") for k in keys], name)
        same = F.col(group).eqNullSafe(F.col("_group"))
        for k in keys:
            same &= F.col(k) == F.col(f"_{k}")
        found = found.join(bounded_broadcast(sums), same).drop("_group", *[f"_{k}" for k in keys])

    n, r, s, total = (F.col(c).cast("double") for c in ("n", "r", "s", "total"))
    cells = [(n, r * s), (r - n, r * (total - s)), (s - n, (total - r) * s), (total - r - s + n, (total - r) * (total - s))]
    # A cell without pairs adds nothing.
    parts = [F.when(o > 0, o * F.log(o / (e / total))).otherwise(0.0) for o, e in cells]
    scored = found.withColumn("score", 2 * (parts[0] + parts[1] + parts[2] + parts[3]))
    return scored.where((n * total > r * s) & (F.col("score") >= min_score)).select(group, "first_word", "second_word", "n", "score")
