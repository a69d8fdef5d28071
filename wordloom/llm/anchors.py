"""Content-defined anchor positions: equal stretches of text get equal anchors."""

from __future__ import annotations

import numpy as np

from wordloom.llm.shingles import mix

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_POSITION_BITS = np.uint64(30)


def gram_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """A hash for the ``size`` bytes from each position on; ``size`` is a power of two."""
    hashes, width, factor = _BYTE_VALUES[raw], 1, 0x9E3779B97F4A7C15
    while width < size:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    return hashes


def window_anchors(raw: np.ndarray, window: int, gram: int) -> np.ndarray:
    """For each ``window`` bytes, the position of the gram in them with the lowest hash, the first of equals.

    Equal windows have their anchor at the same place, whatever surrounds them.
    """
    if len(raw) < window:
        return np.zeros(0, np.int64)
    # The hash in the upper bits decides; the position below it breaks ties.
    values = mix(gram_hashes(raw, gram)) >> _POSITION_BITS << _POSITION_BITS
    values |= np.arange(len(values), dtype=np.uint64)
    width, need = 1, window - gram + 1
    while width < need:
        step = min(width, need - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return (values & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
