"""Text columns inside Arrow tasks, as raw UTF-8 buffers in bounded slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text handled at once inside a task.  A longer document forms a slice alone.
SLICE_BYTES = 250_000


def text_slices(
    batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into slices of about ``limit`` bytes of text.

    Yields the rows of the slice, their concatenated UTF-8 bytes and the
    ``n + 1`` offsets of the rows in them.  A null text counts as empty.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offset_buffer, data = texts.buffers()
    ends = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield batch.slice(first, last - first), raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last
