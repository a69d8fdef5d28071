"""Stop lists: normalisation and removal.

Raw lists arrive as pasted: repeated, in mixed case, padded with spaces or
tabs, with and without accents, empty, null, or with two words on one line.
Putting every entry through the same profile as the text fixes all of that at
once: each resulting piece is a stop word, and ``distinct`` removes repeats.

Removal is an anti join against the normalised list.  The list is broadcast
after a size check (see :mod:`wordloom.operators.joins`), so the token side is
never shuffled for it, and the same join works stream-to-static.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import profile_tokens
from wordloom.operators.joins import bounded_broadcast
from wordloom.session import local_frame

Profile = str | Callable[[Column], Column]


def normalize_stop_list(
    stop_words: DataFrame,
    profile: Profile,
    list_name: str | None = None,
    word_col: str = "word",
) -> DataFrame:
    """Distinct stop words ``(word)`` of one list under one profile.

    ``list_name=None`` takes every row of ``stop_words``.  Null, empty and blank
    entries give no word; an entry holding two words gives both.
    """
    src = stop_words if list_name is None else stop_words.where(F.col("list_name") == F.lit(list_name))
    return src.select(F.explode(profile_tokens(F.col(word_col), profile)).alias("word")).distinct()


def normalize_stop_lists(
    stop_words: DataFrame,
    profiles: Sequence[str] = ("words", "hashtags"),
) -> DataFrame:
    """Every list under every profile: distinct ``(list_name, profile, word)``."""
    parts = [
        stop_words.select(
            "list_name",
            F.lit(p).alias("profile"),
            F.explode(profile_tokens(F.col("word"), p)).alias("word"),
        )
        for p in profiles
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def remove_stop_words(tokens: DataFrame, stop: DataFrame, word_col: str = "word") -> DataFrame:
    """Drop token rows whose word is in ``stop``; repeats of other words stay."""
    stop_side = bounded_broadcast(stop.select(F.col("word").alias(word_col)))
    return tokens.join(stop_side, on=word_col, how="left_anti")


def flag_stop_words(
    tokens: DataFrame, stop: DataFrame, word_col: str = "word", flag_col: str = "is_stop"
) -> DataFrame:
    """Add a boolean ``flag_col``: whether the token is a stop word.

    The list is made distinct first, so a word listed twice still flags each
    token once instead of repeating it.
    """
    words = stop.select(F.col("word").alias(word_col)).distinct()
    stop_side = bounded_broadcast(words.withColumn(flag_col, F.lit(True)))
    joined = tokens.join(stop_side, on=word_col, how="left")
    return joined.withColumn(flag_col, F.coalesce(F.col(flag_col), F.lit(False)))


def remove_stop_words_by_list(
    tokens: DataFrame,
    stop_lists: DataFrame,
    list_col: str,
    word_col: str = "word",
) -> DataFrame:
    """Drop tokens found in the stop list named by each row's ``list_col``.

    ``stop_lists`` holds ``(list_name, word)``.  Rows whose list column is null
    or names no list keep all their tokens.
    """
    stop_side = bounded_broadcast(
        stop_lists.select(F.col("list_name").alias(list_col), F.col("word").alias(word_col))
    )
    return tokens.join(stop_side, on=[list_col, word_col], how="left_anti")


def default_stop_words(spark, language: str = "spanish", profile: Profile = "words") -> DataFrame:
    """Spark ML's built-in stop list for ``language``, normalised with ``profile``.

    The list is a fixed resource of a few hundred words, so it is distributed
    from the driver.
    """
    from pyspark.ml.feature import StopWordsRemover

    words = StopWordsRemover.loadDefaultStopWords(language)
    raw = local_frame(spark, [(w,) for w in words], "word STRING")
    return normalize_stop_list(raw, profile)


def read_stop_words_file(spark, path: str, profile: Profile = "words") -> DataFrame:
    """A stop list kept as a text file (one entry per line), normalised with ``profile``."""
    raw = spark.read.text(path).select(F.col("value").alias("word"))
    return normalize_stop_list(raw, profile)
