"""Word frequency operators.

The counting pipeline is ``profile -> explode -> anti join -> groupBy().count()``.
It plans as a scan of the text column, a generator, a broadcast anti join and a
partial hash aggregate before the only shuffle, so a hot word is combined
inside each task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import profile_tokens
from wordloom.operators.stopwords import Profile, flag_stop_words, remove_stop_words


def tokenize(df: DataFrame, text_col: str, profile: Profile, out_col: str = "tokens") -> DataFrame:
    """Add ``out_col``, the array of tokens of ``text_col`` under ``profile``."""
    return df.withColumn(out_col, profile_tokens(F.col(text_col), profile))


def explode_tokens(
    df: DataFrame,
    text_col: str,
    profile: Profile,
    keep: Sequence[str] = (),
    with_pos: bool = False,
) -> DataFrame:
    """One row per token: ``keep`` columns, optional 0-based ``pos``, ``word``.

    Null text and empty token arrays give no rows.
    """
    tokens = profile_tokens(F.col(text_col), profile)
    if with_pos:
        return df.select(*keep, F.posexplode(tokens).alias("pos", "word")).withColumn(
            "pos", F.col("pos").cast("int")
        )
    return df.select(*keep, F.explode(tokens).alias("word"))


def kept_words(
    df: DataFrame,
    text_col: str,
    profile: Profile,
    stop: DataFrame | None,
    keep: Sequence[str] = (),
    with_pos: bool = False,
) -> DataFrame:
    """Token rows of ``df`` that are not stop words."""
    words = explode_tokens(df, text_col, profile, keep=keep, with_pos=with_pos)
    return words if stop is None else remove_stop_words(words, stop)


def count_words(words: DataFrame, keys: Sequence[str] = (), word_col: str = "word") -> DataFrame:
    """``(keys..., word, n)``: occurrences of each word within each key group."""
    return words.groupBy(*keys, word_col).agg(F.count(F.lit(1)).alias("n"))


def word_count(
    df: DataFrame,
    text_col: str,
    profile: Profile,
    stop: DataFrame | None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Normalise, tokenise, remove stop words and count: ``(keys..., word, n)``."""
    return count_words(kept_words(df, text_col, profile, stop, keep=keys), keys)


def stop_word_stats(
    df: DataFrame,
    text_col: str,
    profile: Profile,
    stop: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """``(keys..., n_tokens, n_removed, n_kept)``: tokens and stop-word removals.

    Empty pieces are never tokens; null text has none.  Grouping by ``keys``
    only covers rows with at least one token; callers that need every row
    (with zeros) join the result back to their key list.
    """
    flagged = flag_stop_words(explode_tokens(df, text_col, profile, keep=keys), stop)
    agg = [
        F.count(F.lit(1)).alias("n_tokens"),
        F.count_if(F.col("is_stop")).alias("n_removed"),
        F.count_if(~F.col("is_stop")).alias("n_kept"),
    ]
    return flagged.groupBy(*keys).agg(*agg)


def hashtags_only(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Keep tokens whose first character is ``#`` (``#`` alone included)."""
    return words.where(F.col(word_col).startswith("#"))


def share(n: Column, total: Column) -> Column:
    """``n / total`` as a double, null when ``total`` is 0."""
    return F.try_divide(n.cast("double"), total.cast("double"))
