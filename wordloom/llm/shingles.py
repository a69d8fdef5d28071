"""Word shingles of whole texts as 64-bit hashes, computed on UTF-8 buffers.

Words are runs of bytes other than space and the controls tab to carriage
return, with A-Z lower-cased.  A word hashes as a polynomial over random
per-byte values, read off a running sum, so a buffer of many texts is hashed in
a few vector operations.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
# Bytes that end a word: white space alone, or all of ASCII but letters and digits.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Bytes, or shingles, that are hashed at once.
_BLOCK = 1 << 18


@lru_cache(maxsize=1)
def _power_table() -> tuple[np.ndarray, np.ndarray]:
    tables = np.full((2, _BLOCK), [[_BASE], [_INVERSE]], np.uint64)
    tables[:, 0] = 1
    return tuple(np.multiply.accumulate(tables, axis=1))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(
    raw: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a buffer, and the number of words of each text.

    The buffer is read in blocks, so a very long text needs little memory
    besides its result.  A word that goes on in the next block is put together
    from the hashes of its parts.
    """
    hashes, firsts, open_length = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for at in range(0, len(raw), _BLOCK):
        first, length, sums = _block_words(raw[at : at + _BLOCK], _text_starts(offsets, at), separators)
        first += at
        goes_on = open_length and len(first) and first[0] == at and at not in offsets
        if goes_on:
            shift = pow(int(_BASE), open_length, 1 << 64)
            hashes[-1][-1] = (int(hashes[-1][-1]) + shift * int(sums[0])) % (1 << 64)
            whole = open_length + int(length[0])
            first, length, sums = first[1:], length[1:], sums[1:]
        if len(first):
            hashes.append(sums)
            firsts.append(first)
            whole, last_end = int(length[-1]), int(first[-1] + length[-1])
        elif goes_on:
            last_end = at + whole - open_length
        else:
            last_end = -1
        open_length = whole if last_end == at + _BLOCK else 0
    return mix(np.concatenate(hashes)), np.diff(np.searchsorted(np.concatenate(firsts), offsets))


def _text_starts(offsets: np.ndarray, at: int) -> np.ndarray:
    """Where texts start within the block at ``at``."""
    low, high = np.searchsorted(offsets, [at, at + _BLOCK])
    return offsets[low:high] - at


def _block_words(
    raw: np.ndarray, text_starts: np.ndarray, separators: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and polynomial of each word in a block."""
    inside = ~separators[raw]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    text_starts = text_starts[text_starts < len(raw)]
    starts[text_starts] = inside[text_starts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | starts[1:]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    up, down = _power_table()
    total = np.cumsum(_BYTE_VALUES[raw] * up[: len(raw)])
    sums = total[last]
    before = first > 0
    sums[before] -= total[first[before] - 1]
    return first, last - first + 1, sums * down[first]


def shingle_hashes(raw: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles, and how many each text has.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, counts = word_hashes(raw, offsets)
    n_shingles = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    ends = np.cumsum(n_shingles)
    shift = np.cumsum(counts) - counts - (ends - n_shingles)
    out = np.empty(int(n_shingles.sum()), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for at in range(0, len(out), _BLOCK):
        number = np.arange(at, min(at + _BLOCK, len(out)))
        text = np.searchsorted(ends, number, side="right")
        position, length = number + shift[text], np.minimum(counts[text], size)
        hashed = length.astype(np.uint64)
        for k in range(size):
            part = padded[position + k]
            part[length <= k] = 0
            hashed = mix(hashed * _BASE + part)
        out[at : at + _BLOCK] = hashed
    return out, n_shingles


def distinct_sets(hashes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes."""
    ends = np.cumsum(counts)
    return [np.unique(hashes[end - n : end]) for end, n in zip(ends.tolist(), counts.tolist())]
