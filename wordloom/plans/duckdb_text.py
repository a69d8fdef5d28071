"""The text profiles written as DuckDB SQL expressions.

The expected-result SQL of the queries (``*_SQL`` constants beside each query) uses
these to state in plain SQL what a query returns, so tests can compare the
Spark plans with an independent engine.  Each function takes a SQL expression
and returns a SQL expression.
"""

from __future__ import annotations

from wordloom.functions.text import (
    DESCRIPT_SPLIT,
    HASHTAG_SPLIT,
    TRANSLIT_EXPANSIONS,
    WORD_SPLIT,
    accent_strip_tables,
    transliteration_table,
)


def sql_str(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def translit_sql(expr: str) -> str:
    out = expr
    for src, dst in TRANSLIT_EXPANSIONS.items():
        out = f"replace({out}, {sql_str(src)}, {sql_str(dst)})"
    matching, replace = transliteration_table()
    return f"translate({out}, {sql_str(matching)}, {sql_str(replace)})"


def strip_accents_sql(expr: str) -> str:
    matching, replace, expansions = accent_strip_tables()
    out = expr
    for src, dst in expansions:
        out = f"replace({out}, {sql_str(src)}, {sql_str(dst)})"
    return f"translate({out}, {sql_str(matching)}, {sql_str(replace)})"


def split_sql(expr: str, pattern: str) -> str:
    return f"list_filter(regexp_split_to_array({expr}, {sql_str(pattern)}), lambda x: x <> '')"


def word_tokens_sql(expr: str) -> str:
    # RE2 spells the record separators and NEL as \x{..}; the class is otherwise the same.
    pattern = WORD_SPLIT.replace(r"\x1c-\x1f\x85", r"\x{1c}-\x{1f}\x{85}")
    return split_sql(f"upper({translit_sql(expr)})", pattern)


def hashtag_tokens_sql(expr: str) -> str:
    return split_sql(f"lower({strip_accents_sql(expr)})", HASHTAG_SPLIT)


def descript_tokens_sql(expr: str) -> str:
    return split_sql(f"lower(coalesce({expr}, ''))", DESCRIPT_SPLIT)


def stop_list_sql(list_name: str, profile: str) -> str:
    """A subquery of distinct normalised words of one list of ``stop_words``."""
    tok = {"words": word_tokens_sql, "hashtags": hashtag_tokens_sql}[profile]
    return (
        f"(SELECT DISTINCT unnest({tok('word')}) AS word FROM stop_words "
        f"WHERE list_name = {sql_str(list_name)})"
    )


def uniform_sql(key: str, seed: int = 654, name: str = "split") -> str:
    """DuckDB form of :func:`wordloom.functions.hashing.uniform`."""
    return (
        f"(('0x' || substr(md5('{seed}:{name}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT"
        f" / 4294967296.0::DOUBLE)"
    )
