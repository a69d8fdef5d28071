"""Texts rearranged for fill-in-the-middle training, and back.

A text is cut into prefix, middle and suffix, and its blocks change places so
that a model reads the middle last.  The blocks move inside one buffer: two
neighbours swap by reversing each and then both together.  The same rotation
undoes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.llm.arrow_text import text_slices
from wordloom.llm.shingles import SPACES

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARKS = (PREFIX, SUFFIX, MIDDLE)
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_DRAWS = ["first_cut", "second_cut", "moved", "order"]
_FORMED = "doc_id long, output string, form string, n_tokens long, prefix_chars long, middle_chars long"


def fill_in_middle(docs: DataFrame, seed: int = 42, moved_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Each document's text with its middle at the end, or as it was.

    Returns ``(doc_id, output, form, n_tokens, prefix_chars, middle_chars)``.
    Tokens are words with the white space before them, and white space at the
    end of the text; both cuts fall between tokens.  ``form`` is ``psm`` for
    ``<P>prefix<S>suffix<M>middle``, ``spm`` for ``<S>suffix<P>prefix<M>middle``
    and ``plain`` for an unchanged text, whose lengths are null.  Empty and null
    texts stay plain and empty, as do texts that contain one of the marks.

    The draws come from a hash of ``seed`` and ``doc_id``, so they are the same
    in every run; rows with the same id, or with none, share theirs.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(c) for i, c in enumerate(_DRAWS)]

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                drawn = [rows.column(c).to_pylist() for c in _DRAWS]
                cuts = _token_ends(raw, offsets)
                formed = []
                for text, ends, first, second, moved, order in zip(_texts(raw, offsets), cuts, *drawn):
                    form = SUFFIX_FIRST if order % 100 < suffix_first_percent else PREFIX_FIRST
                    if moved % 100 >= moved_percent or not text or any(m in text for m in _MARKS):
                        formed.append((text, PLAIN, len(ends) - 1, None, None))
                        continue
                    a, b = sorted((ends[first % len(ends)], ends[second % len(ends)]))
                    formed.append((arrange(text, a, b, form), form, len(ends) - 1, _n_chars(text[:a]), _n_chars(text[a:b])))
                output, *rest = zip(*formed)
                columns = [rows.column("doc_id").cast(pa.int64()), pa.array(output, pa.binary()).cast(pa.string())]
                columns += [pa.array(c, t) for c, t in zip(rest, (pa.string(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in _FORMED.split(", ")])

    return docs.select("doc_id", "text", *draws).mapInArrow(tasks, _FORMED)


def restore_text(formed: DataFrame, output: str = "output") -> DataFrame:
    """Add ``restored``, the text before :func:`fill_in_middle`, from ``output`` and ``form`` alone."""
    kept = formed.drop("restored")
    schema = T.StructType([*kept.schema.fields, T.StructField("restored", T.StringType())])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch, output):
                forms = rows.column("form").to_pylist()
                texts = [restore(t, f) for t, f in zip(_texts(raw, offsets), forms)]
                restored = pa.array(texts, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, restored], names=schema.names)

    return kept.mapInArrow(tasks, schema)


def arrange(text: bytes, a: int, b: int, form: str) -> bytes:
    """The text cut at ``a`` and ``b``, with its marked blocks in the order of ``form``."""
    buffer = bytearray(text)
    for place, mark in ((b, SUFFIX), (a, MIDDLE), (0, PREFIX)):
        buffer[place:place] = mark
    middle, suffix = a + len(PREFIX), b + len(PREFIX) + len(MIDDLE)
    _swap(buffer, 0 if form == SUFFIX_FIRST else middle, suffix)
    return bytes(buffer)


def restore(output: bytes, form: str | None) -> bytes:
    """The text that :func:`arrange` took."""
    if form not in (PREFIX_FIRST, SUFFIX_FIRST):
        return output
    buffer = bytearray(output)
    # The suffix block ends where the next block starts; it goes back to the end.
    start, next_block = buffer.find(SUFFIX), buffer.find(PREFIX if form == SUFFIX_FIRST else MIDDLE)
    _swap(buffer, start, next_block)
    suffix = len(buffer) - (next_block - start)
    for place, mark in ((suffix, SUFFIX), (buffer.find(MIDDLE), MIDDLE), (0, PREFIX)):
        del buffer[place : place + len(mark)]
    return bytes(buffer)


def _swap(buffer: bytearray, start: int, middle: int) -> None:
    """Exchange ``buffer[start:middle]`` and ``buffer[middle:]`` in place by three reversals."""
    view = np.frombuffer(buffer, np.uint8)
    for block in (view[start:middle], view[middle:], view[start:]):
        block[:] = block[::-1]


def _texts(raw: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
    for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
        yield raw[a:b].tobytes()


def _token_ends(raw: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
    """For each text 0 and the ends of its tokens, in bytes."""
    inside = ~SPACES[raw]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = offsets[1:][offsets[:-1] < offsets[1:]]
    # A text's last byte ends a token, whatever follows in the buffer.
    last[ends - 1] = True
    places = np.flatnonzero(last) + 1
    first = np.searchsorted(places, offsets, side="right")
    for start, a, b in zip(offsets.tolist(), first.tolist(), first[1:].tolist()):
        yield [0, *(places[a:b] - start).tolist()]


def _n_chars(text: bytes) -> int:
    """Code points of UTF-8 text."""
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))
