"""Text quality from how well dictionaries of good and bad text compress it.

Two zstandard dictionaries are built from labelled text, one of each class.  A
window of text that shares habits with the bad examples gets smaller with the
bad dictionary, and the other way round.  The difference of the two sizes,
divided by the larger one, is averaged over the windows of a text; a logistic
curve fitted on labelled texts turns it, with the sizes themselves, into the
probability that a text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from wordloom.llm.arrow_text import text_slices
from wordloom.llm.labelled_sample import labelled_sample, logistic_fit

WINDOW_BYTES = 400
DICTIONARY_BYTES = 32_768
SAMPLE_ROWS = 8_000
SAMPLE_CHARS = 20_000


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries and the curve that turns sizes into a probability."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    sample_chars: int = SAMPLE_CHARS,
) -> CompressionModel:
    """Learn a model from ``labels(doc_id, <label>)``, where 1 marks good text.

    Uses at most ``sample_rows`` labelled texts of up to ``sample_chars``
    characters.  Half of them build the dictionaries, the others fit the curve,
    so the curve sees sizes as new text gives them.  Without examples of both
    classes every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, label, sample_rows, sample_chars)
    texts, marks = sample["text"].to_pylist(), sample["label"].to_numpy()
    if len(set(marks[::2].tolist())) < 2 or len(set(marks[1::2].tolist())) < 2:
        return CompressionModel(b"", b"", ())
    good, bad = (_dictionary([t for t, m in zip(texts[::2], marks[::2]) if m == side]) for side in (1, 0))
    compressors = _compressors(good, bad)
    features = np.array([_features(t.encode(), compressors) for t in texts[1::2]])
    weights = logistic_fit(features, marks[1::2], np.diag([0.01] * (features.shape[1] - 1) + [0.0]))
    return CompressionModel(good, bad, tuple(weights.tolist()))


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability from 0 to 1 that the whole text is good.

    Every row gets a score, repeated rows too.  A null text counts as empty.
    """

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(model.good, model.bad) if model.weights else ()
        weights = np.array(model.weights)
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                scores = np.full(rows.num_rows, 0.5)
                if model.weights:
                    data, cuts = raw.tobytes(), offsets.tolist()
                    features = np.array([_features(data[a:b], compressors) for a, b in zip(cuts, cuts[1:])])
                    scores = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(tasks, f"doc_id {kind}, score double")


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary from the windows of some texts; a line that returns counts once."""
    lines = dict.fromkeys(line for text in texts for line in text.split("\n"))
    data = "\n".join(lines).encode()
    windows = [data[i : i + WINDOW_BYTES] for i in range(0, len(data), WINDOW_BYTES)]
    if len(windows) < 200:
        # Too little text to train on: the text itself serves as the dictionary.
        return data[-DICTIONARY_BYTES:]
    return zstandard.train_dictionary(DICTIONARY_BYTES, windows[:: 1 + len(windows) // 20_000]).as_bytes()


def _compressors(good: bytes, bad: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
    plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    made = [zstandard.ZstdCompressionDict(d) for d in (good, bad)]
    for dictionary in made:
        dictionary.precompute_compress(level=3)
    return tuple(zstandard.ZstdCompressor(level=3, dict_data=d, **plain) for d in made)


def _features(text: bytes, compressors) -> list[float]:
    """Of a text's windows: mean and quartile of the size difference, and how small they get at all."""
    windows = [text[i : i + WINDOW_BYTES] for i in range(0, len(text), WINDOW_BYTES)] or [b""]
    if len(windows) > 1 and len(windows[-1]) < WINDOW_BYTES // 2:
        windows[-2:] = [windows[-2] + windows[-1]]
    by_good, by_bad = (np.array([len(c.compress(w)) for w in windows], float) for c in compressors)
    lengths = np.array([len(w) for w in windows]) + 12.0
    difference = (by_bad - by_good) / np.maximum(by_good, by_bad)
    ratio = np.minimum(by_good, by_bad) / lengths
    low, dense = np.sort(difference)[len(windows) // 4], np.sort(ratio)[len(windows) // 4]
    return [10 * difference.mean(), 10 * low, 10 * dense, 10 * min(dense, 0.3), 10 * ratio.mean(), 100 / lengths.sum() ** 0.5, 1.0]
