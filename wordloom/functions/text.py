"""Text profiles as native Column expressions.

A *profile* turns a text column into an array of tokens.  Three profiles exist
because the three families of jobs define a word differently:

``words``
    batch word counting: transliterate to ASCII, upper-case, split at white
    space, ASCII digits and a fixed punctuation set.  Symbols such as ``+``,
    ``%``, ``€`` and ``«`` stay inside words.
``hashtags``
    stream jobs: strip diacritics, lower-case, split at every character other
    than ``#``, ASCII letters, ASCII digits and ``_``.  Hashtags survive as
    tokens, while ``ß`` and other non-ASCII letters split words.
``descript``
    classifier features: lower-case, split at every character other than ASCII
    letters, ASCII digits and ``_``.

Every step is a built-in Spark function (``translate``, ``replace``,
``upper``/``lower``, ``split``, ``array_remove``), so the profiles run inside
whole-stage code generation and never call Python per row.  Spark has no
Unicode normalisation function, so the folding tables are derived once, on the
driver, from the Unicode database that ships with Python and passed to
``translate`` as literals.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that transliteration maps to something other than a single
# decomposed ASCII letter: ligature and sharp-s expansions, typographic quotes
# and dashes, the no-break space, and the byte-order mark (removed).
TRANSLIT_EXPANSIONS = {"ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE"}
TRANSLIT_SINGLE = {"‘": "'", "’": "'", "“": '"', "”": '"', "–": "-", "—": "-", " ": " "}
TRANSLIT_REMOVED = "﻿"

# Split set of the ``words`` profile: white space (tab to CR, the file and
# record separators, NEL and every Unicode space or separator), ASCII digits,
# and the punctuation . , : ; _ { } ' " ¡ ! ¿ ? ( ) < > # & / [ ] -
WORD_SPLIT = r"[\t-\r\x1c-\x1f\x85\p{Z}0-9.,:;_{}'\"¡!¿?()<>#&/\[\]-]+"

# Split set of the ``hashtags`` profile: everything but #, ASCII letters,
# ASCII digits and the underscore.
HASHTAG_SPLIT = r"[^#A-Za-z0-9_]+"

# Split set of the ``descript`` profile: everything but ASCII letters, ASCII
# digits and the underscore (Java's ASCII ``\W``).
DESCRIPT_SPLIT = r"[^A-Za-z0-9_]+"


@lru_cache(maxsize=1)
def transliteration_table() -> tuple[str, str]:
    """``(matching, replace)`` strings for ``translate``.

    A letter whose canonical decomposition is an ASCII letter followed only by
    combining marks maps to that letter; the typographic characters of
    ``TRANSLIT_SINGLE`` map one to one; ``TRANSLIT_REMOVED`` has no counterpart,
    so ``translate`` deletes it.  Only the Basic Multilingual Plane holds such
    letters.
    """
    pairs = dict(TRANSLIT_SINGLE)
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        dec = unicodedata.normalize("NFD", ch)
        if (
            len(dec) > 1
            and dec[0].isascii()
            and dec[0].isalpha()
            and all(unicodedata.category(m).startswith("M") for m in dec[1:])
        ):
            pairs[ch] = dec[0]
    matching = "".join(pairs) + TRANSLIT_REMOVED
    replace = "".join(pairs.values())
    return matching, replace


@lru_cache(maxsize=1)
def accent_strip_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """``(matching, replace, expansions)`` that remove nonspacing marks.

    For every code point, decompose canonically, drop the characters of
    category Mn and compose again.  When that yields one character the pair
    goes to the ``translate`` table; a standalone mark yields nothing and is
    deleted; the rare results longer than one character are returned as
    ``expansions`` for ``replace``.
    """
    singles: dict[str, str] = {}
    deleted: list[str] = []
    expansions: list[tuple[str, str]] = []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        dec = unicodedata.normalize("NFD", ch)
        out = unicodedata.normalize("NFC", "".join(m for m in dec if unicodedata.category(m) != "Mn"))
        if out == ch:
            continue
        if out == "":
            deleted.append(ch)
        elif len(out) == 1:
            singles[ch] = out
        else:
            expansions.append((ch, out))
    matching = "".join(singles) + "".join(deleted)
    return matching, "".join(singles.values()), tuple(expansions)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def transliterate(text: Column | str) -> Column:
    """Fold text to ASCII letters and plain punctuation, keeping case.

    ``á→a``, ``Ñ→N``, ``ß→ss``, ``Œ→OE``, curly quotes to straight ones, en and
    em dashes to ``-``, no-break space to space, byte-order mark removed.  Other
    characters (``«``, ``¿``, ``€``, non-Latin scripts) are unchanged.  Null
    stays null.  Idempotent.
    """
    out = _col(text)
    for src, dst in TRANSLIT_EXPANSIONS.items():
        out = F.replace(out, F.lit(src), F.lit(dst))
    matching, replace = transliteration_table()
    return F.translate(out, matching, replace)


def strip_accents(text: Column | str) -> Column:
    """Remove diacritics (nonspacing marks), keeping every other character.

    Equivalent to canonical decomposition, removal of category Mn and canonical
    composition, for text in composed form: ``é→e``, ``Ñ→N``, while ``ß``,
    ``æ``, ``ø``, punctuation and case are kept.  Null stays null.
    """
    matching, replace, expansions = accent_strip_tables()
    out = _col(text)
    for src, dst in expansions:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return F.translate(out, matching, replace)


def fold_case(text: Column | str, case: str) -> Column:
    """Upper-case (``case='upper'``) or lower-case (``case='lower'``) text."""
    if case == "upper":
        return F.upper(_col(text))
    if case == "lower":
        return F.lower(_col(text))
    raise ValueError(f"case must be 'upper' or 'lower', not {case!r}")


def split_tokens(text: Column | str, pattern: str) -> Column:
    """Split at every run of the pattern and drop the empty pieces."""
    return F.array_remove(F.split(_col(text), pattern), "")


def word_tokens(text: Column | str) -> Column:
    """Tokens of the ``words`` profile (null text gives null)."""
    return split_tokens(fold_case(transliterate(text), "upper"), WORD_SPLIT)


def hashtag_tokens(text: Column | str) -> Column:
    """Tokens of the ``hashtags`` profile (null text gives null)."""
    return split_tokens(fold_case(strip_accents(text), "lower"), HASHTAG_SPLIT)


def descript_tokens(text: Column | str) -> Column:
    """Tokens of the ``descript`` profile; null text is treated as empty."""
    return split_tokens(F.lower(F.coalesce(_col(text), F.lit(""))), DESCRIPT_SPLIT)


PROFILES: dict[str, Callable[[Column | str], Column]] = {
    "words": word_tokens,
    "hashtags": hashtag_tokens,
    "descript": descript_tokens,
}


def profile_tokens(text: Column | str, profile: str | Callable[[Column], Column]) -> Column:
    """Tokens of ``text`` under a named profile or any ``Column -> Column``."""
    if callable(profile):
        return profile(_col(text))
    try:
        return PROFILES[profile](text)
    except KeyError:
        raise ValueError(f"unknown profile {profile!r}; known: {sorted(PROFILES)}") from None
