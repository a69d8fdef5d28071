"""Column-level building blocks: text profiles and hash-based uniforms."""

from wordloom.functions.text import (
    PROFILES,
    descript_tokens,
    fold_case,
    hashtag_tokens,
    profile_tokens,
    strip_accents,
    transliterate,
    word_tokens,
)
from wordloom.functions.hashing import uniform

__all__ = [
    "PROFILES",
    "descript_tokens",
    "fold_case",
    "hashtag_tokens",
    "profile_tokens",
    "strip_accents",
    "transliterate",
    "uniform",
    "word_tokens",
]
