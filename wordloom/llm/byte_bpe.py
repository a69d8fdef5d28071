"""Byte-level BPE encoding and decoding of whole texts.

Pre-tokenisation runs without a regular expression.  Every code point gets a
symbol from a class table; each symbol stands for a function between the states
of a small automaton; and because composing functions is associative, a text is
cut into rows whose functions are composed side by side, one column at a time.
The state before each code point then tells whether a piece begins there.
Pieces are merged by rank once and looked up afterwards.

The pieces are those of the common byte-level pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordloom.llm.arrays import ranges
from wordloom.llm.arrow_text import SLICE_BYTES, text_slices
from wordloom.llm.shingles import SPACES as _ASCII_SPACE

# Distinct pieces that a task remembers before it starts afresh.
CACHED_PIECES = 500_000

# Classes of code points, then the symbols that depend on the next ones.
LETTER, NUMBER, OTHER, SPACE = range(4)
LAST_BLANK, LAST_SPACE, SHORT_SUFFIX, LONG_SUFFIX = range(4, 8)

# States: what the last code point left open.
CLOSED, LETTERS, NUMBERS, OTHERS, PREFIX, SUFFIX_1, SUFFIX_2, SPACES = range(8)

# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# First and last code points of the letters and numbers that came with Unicode 16, which Python may not know yet.
NEWER_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEWER_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA),
]

def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at this code point."""
    if symbol == LETTER:
        if state == SUFFIX_2:
            return SUFFIX_1, False
        if state == SUFFIX_1:
            return CLOSED, False
        return LETTERS, state not in (LETTERS, PREFIX)
    if symbol == NUMBER:
        return NUMBERS, state not in (NUMBERS, PREFIX)
    if symbol == SPACE:
        return SPACES, state != SPACES
    if symbol == LAST_BLANK:
        return CLOSED, True
    if symbol == LAST_SPACE:
        return PREFIX, True
    if state in (OTHERS, PREFIX):
        return OTHERS, False
    return {OTHER: OTHERS, SHORT_SUFFIX: SUFFIX_1, LONG_SUFFIX: SUFFIX_2}[symbol], True


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class of each code point; functions by number; their compositions; where pieces begin.

    Functions 0 to 7 belong to the symbols, 8 to 15 to the symbols at the start
    of a text, which forget the state.
    """
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    classes[WHITE_SPACE] = SPACE
    for newer, kind in ((NEWER_LETTERS, LETTER), (NEWER_NUMBERS, NUMBER)):
        for low, high in newer:
            classes[low : high + 1] = kind
    functions = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(8)]
    functions += [(f[CLOSED],) * 8 for f in functions]
    generators, number = list(functions), {}
    for f in functions:
        number.setdefault(f, len(number))
    found = list(number)
    for f in found:
        for g in generators:
            if (h := tuple(g[state] for state in f)) not in number:
                number[h] = len(found)
                found.append(h)
    composed = np.array([[number[tuple(g[state] for state in f)] for g in generators] for f in found], np.uint8)
    begins = np.array([[_step(state, symbol)[1] for symbol in range(8)] for state in range(8)])
    return classes, np.array(found, np.uint8), composed, begins


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each code point of several texts laid end to end."""
    classes, functions, composed, begins = _tables()
    n = len(points)
    symbols = classes[points]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    blank = symbols == SPACE
    last = blank.copy()
    last[:-1] &= ~blank[1:]
    last &= ~first[1:]
    symbols[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_BLANK)
    quotes = np.flatnonzero(points == ord("'"))
    follows = np.zeros((2, len(quotes)), np.uint32)
    for k in (1, 2):
        inside = quotes + k < n
        inside &= ~first[np.minimum(quotes + k, n)] & ((k == 1) | ~first[np.minimum(quotes + 1, n)])
        follows[k - 1, inside] = points[quotes[inside] + k]
    pairs = follows[0].astype(np.uint64) << np.uint64(32) | follows[1]
    symbols[quotes[np.isin(follows[0], [ord(c) for c in "stmd"])]] = SHORT_SUFFIX
    symbols[quotes[np.isin(pairs, np.array([ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")], np.uint64))]] = LONG_SUFFIX

    length = max(1, int(n**0.5))
    rows = -(-n // length)
    steps = np.zeros(rows * length, np.uint8)
    steps[:n] = symbols + np.uint8(8) * first[:n]
    columns = np.ascontiguousarray(steps.reshape(rows, length).T)
    # Composed functions of each row's code points so far; a row's total leads to the next row's first state.
    so_far = np.empty((length, rows), np.uint8)
    so_far[0] = _first_functions()[columns[0]]
    for k in range(1, length):
        so_far[k] = composed[so_far[k - 1], columns[k]]
    entry = np.zeros(rows, np.uint8)
    state, totals = CLOSED, functions[so_far[-1]]
    for row in range(rows):
        entry[row] = state
        state = totals[row, state]
    before = np.empty((length, rows), np.uint8)
    before[0] = entry
    before[1:] = functions[so_far[:-1], entry]
    starts = begins[before.T.ravel()[:n], symbols]
    return starts | first[:n]


@lru_cache(maxsize=1)
def _first_functions() -> np.ndarray:
    """The number of each symbol's own function."""
    _, functions, _, _ = _tables()
    number = {tuple(f): k for k, f in enumerate(functions.tolist())}
    plain = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(8)]
    return np.array([number[f] for f in plain + [(f[CLOSED],) * 8 for f in plain]], np.uint8)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: the adjacent pair of lowest rank merges first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    queue = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(queue)
    while queue:
        _, i, stop = heapq.heappop(queue)
        middle = end[i]
        if middle <= i or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, -1
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(queue, (rank, i, end[stop]))
        if i and (rank := ranks.get(piece[before[i] : stop])) is not None:
            heapq.heappush(queue, (rank, before[i], stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class _Pieces(dict):
    """Numbers of the pieces seen so far; a new one is merged on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.ids, self.ends = ranks, array("i"), array("q", [0])

    def __missing__(self, piece: bytes) -> int:
        self.ids.extend(merge_piece(piece, self.ranks))
        self.ends.append(len(self.ids))
        self[piece] = number = len(self.ends) - 2
        return number


def encode(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Returns ``key``, ``token_ids`` and ``piece_ends``, the byte offset where each
    pre-token ends.  A null text counts as empty and has no tokens.  Repeated
    rows and null keys pass through; other columns are ignored.  ``rank_file``
    is read on the driver and sent to the tasks: its size is the vocabulary's.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _Pieces(ranks.value)
        for batch in batches:
            for rows, raw, offsets in text_slices(batch, text):
                if len(pieces) > CACHED_PIECES:
                    pieces = _Pieces(ranks.value)
                ids, ends, piece_ends, last = _encode_parts(raw, offsets, pieces)
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                cuts = pa.ListArray.from_arrays(pa.array(last, pa.int32()), pa.array(piece_ends))
                yield pa.RecordBatch.from_arrays([rows.column(key), tokens, cuts], names=[key, "token_ids", "piece_ends"])

    schema = f"{key} {docs.schema[key].dataType.simpleString()}, token_ids array<int>, piece_ends array<int>"
    return docs.select(key, text).mapInArrow(tasks, schema)


def _encode_parts(
    raw: np.ndarray, offsets: np.ndarray, pieces: _Pieces
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`_encode_slice`, with a very long text encoded in parts.

    White space after another character always begins a piece, whatever comes
    before it, so a text can be cut there.
    """
    if len(offsets) > 2 or len(raw) <= SLICE_BYTES:
        return _encode_slice(raw, offsets, pieces)
    blank = _ASCII_SPACE[raw]
    cuts = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    # A byte that only ends a wider space would look like a character.
    cuts = cuts[raw[cuts - 1] < 0x80]
    cuts = np.unique(cuts[np.searchsorted(cuts, np.arange(SLICE_BYTES, cuts[-1], SLICE_BYTES))]) if len(cuts) else cuts
    edges = [0, *cuts.tolist(), len(raw)]
    parts = [_encode_slice(raw[a:b], np.array([0, b - a]), pieces) for a, b in zip(edges, edges[1:])]
    ids, piece_ends = np.concatenate([p[0] for p in parts]), np.concatenate([p[2] + a for p, a in zip(parts, edges)])
    return ids, np.array([0, len(ids)], np.int32), piece_ends.astype(np.int32), np.array([0, len(piece_ends)], np.int32)


def _encode_slice(
    raw: np.ndarray, offsets: np.ndarray, pieces: _Pieces
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = raw.tobytes()
    points = np.frombuffer(data.decode("utf-8").encode("utf-32-le"), np.uint32)
    if not len(points):
        nothing, none = np.zeros(0, np.int32), np.zeros(len(offsets), np.int32)
        return nothing, none, nothing, none
    at = np.flatnonzero((raw & 0xC0) != 0x80)
    text_starts = np.searchsorted(at, offsets[:-1][offsets[:-1] < offsets[1:]])
    cuts = np.append(at[piece_starts(points, text_starts)], len(raw))
    bounds = cuts.tolist()
    numbers = np.fromiter(map(pieces.__getitem__, [data[a:b] for a, b in zip(bounds, bounds[1:])]), np.int64, len(bounds) - 1)
    ends = np.array(pieces.ends)
    lengths = ends[numbers + 1] - ends[numbers]
    ids = np.array(pieces.ids)[ranges(ends[numbers], lengths)]
    last_piece = np.searchsorted(cuts, offsets)
    token_ends = np.concatenate([[0], np.cumsum(lengths)])[last_piece]
    own_start = np.repeat(offsets[:-1], np.diff(last_piece))
    return ids, token_ends.astype(np.int32), (cuts[1:] - own_start).astype(np.int32), last_piece.astype(np.int32)


def decode(encoded: DataFrame, rank_file: str, token_ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that ``token_ids`` stand for; null ids count as none."""
    ranks = read_ranks(rank_file)
    size = max(ranks.values(), default=-1) + 1
    words = [b""] * size
    for token, rank in ranks.items():
        words[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(words)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(b"".join(shared.value), np.uint8)
        lengths = np.array([len(w) for w in shared.value], np.int64)
        starts = np.cumsum(lengths) - lengths
        for batch in batches:
            lists = batch.column(token_ids)
            first = 0
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            while first < len(lists):
                rows = max(1, int(np.searchsorted(np.cumsum(sizes[first:]), 1_000_000, side="right")))
                part = batch.slice(first, rows)
                ids = part.column(token_ids).flatten().to_numpy()
                wide = lengths[ids]
                data = table[ranges(starts[ids], wide)]
                row_ends = np.concatenate([[0], np.cumsum(sizes[first : first + rows])])
                ends = np.concatenate([[0], np.cumsum(wide)])[row_ends]
                decoded = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), part.num_rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
                ).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*part.schema.names, output])
                first += rows

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(tasks, f"{fields}, {output} binary")
