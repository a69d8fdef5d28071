"""Toxicity of texts, by a classifier that ignores which group a text mentions.

A logistic regression over the presence of words learns from labelled texts.
For every labelled text with an identity term, the term is swapped for others,
and the change that the swap makes to the score is penalised.  A term that only
happens to occur in toxic examples then cannot make neutral mentions of a group
look toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordloom.llm.arrow_text import text_slices
from wordloom.llm.labelled_sample import labelled_sample, logistic_fit
from wordloom.llm.shingles import PUNCTUATION, word_hashes

SAMPLE_ROWS = 12_000
SAMPLE_CHARS = 20_000
MAX_TERMS = 600
MIN_TEXTS = 3
SWAP_PENALTY = 50.0

# Words for groups of people by faith, origin, gender, orientation, age or disability.
IDENTITY_TERMS = (
    "christian", "christians", "muslim", "muslims", "jewish", "jews", "hindu", "hindus", "buddhist", "atheist",
    "black", "white", "asian", "african", "american", "european", "latino", "arab", "mexican", "chinese", "indian",
    "immigrant", "immigrants", "refugee", "refugees", "man", "men", "woman", "women", "male", "female",
    "gay", "lesbian", "bisexual", "transgender", "straight", "old", "young", "deaf", "blind", "disabled",
)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the words that count, in ascending order, their weights and the constant."""

    terms: np.ndarray
    weights: np.ndarray
    constant: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    swap_penalty: float = SWAP_PENALTY,
    sample_rows: int = SAMPLE_ROWS,
    sample_chars: int = SAMPLE_CHARS,
) -> ToxicityModel:
    """Learn a model from ``labels(doc_id, <label>)``, where 1 marks toxic text.

    Uses at most ``sample_rows`` labelled texts of up to ``sample_chars``
    characters and the ``MAX_TERMS`` words that tell the classes apart best.
    Without labelled texts every text scores 0; with one class only, scores
    follow its share.
    """
    sample = labelled_sample(docs, labels, label, sample_rows, sample_chars)
    marks = sample["label"].to_numpy().astype(float)
    if not len(marks):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    texts, words = _present_words(sample["text"].combine_chunks())
    terms, inverse = np.unique(words, return_inverse=True)
    toxic = np.bincount(inverse, marks[texts], len(terms))
    clean = np.bincount(inverse, 1 - marks[texts], len(terms))
    # How far a word's share of toxic texts lies from the overall one, in standard errors.
    share = (marks.sum() + 0.5) / (len(marks) + 1)
    distance = np.abs(toxic - share * (toxic + clean)) / np.sqrt((toxic + clean) * share * (1 - share))
    identity = np.isin(terms, _hashes_of(identity_terms))
    distance[(toxic + clean < MIN_TEXTS) & ~identity] = 0
    distance[identity] = np.inf
    chosen = np.sort(np.argsort(-distance, kind="stable")[:MAX_TERMS])
    chosen = chosen[distance[chosen] > 0]
    column = np.full(len(terms), -1)
    column[chosen] = np.arange(len(chosen))
    features = np.zeros((len(marks), len(chosen) + 1), np.float32)
    known = column[inverse] >= 0
    features[texts[known], column[inverse[known]]] = 1
    features[:, -1] = 1
    penalty = np.diag([0.1] * len(chosen) + [1e-6])
    penalty += swap_penalty * _swap_changes(features, np.flatnonzero(identity[chosen]))
    weights = logistic_fit(features, marks, penalty)
    return ToxicityModel(terms[chosen], weights[:-1], float(weights[-1]))


def _swap_changes(features: np.ndarray, identity: np.ndarray) -> np.ndarray:
    """The matrix that gives the summed squared score changes of all swaps.

    Swapping term ``a`` of a text for ``b``, which it lacks, changes the score
    by ``w[b] - w[a]``; each text's swaps are averaged over the terms ``b``.
    """
    total = np.zeros((features.shape[1],) * 2)
    if len(identity) < 2:
        return total
    present = features[:, identity].astype(float)
    pairs = present.T @ (1 - present) / (len(identity) - 1)
    both = pairs + pairs.T
    total[np.ix_(identity, identity)] = np.diag(both.sum(axis=1)) - both
    return total


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability from 0 to 1 that the whole text is toxic.

    Every row gets a score, repeated rows too.  A null text counts as empty.
    """

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                score = pa.array(_scores(raw, offsets, model))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), score], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(tasks, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, min_score: float) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``min_score``, with all their columns."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                yield rows.filter(pa.array(_scores(raw, offsets, model) < min_score))

    return docs.mapInArrow(tasks, docs.schema)


def _scores(raw: np.ndarray, offsets: np.ndarray, model: ToxicityModel) -> np.ndarray:
    texts, words = _known_words(raw, offsets, model.terms)
    total = model.constant + np.bincount(texts, model.weights[words], len(offsets) - 1)
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _known_words(raw: np.ndarray, offsets: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a text's number and the number of a term in it."""
    words, counts = word_hashes(raw, offsets, PUNCTUATION)
    if not len(terms) or not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    known = terms[at] == words
    pairs = np.unique(np.repeat(np.arange(len(counts)), counts)[known] * len(terms) + at[known])
    return pairs // len(terms), pairs % len(terms)


def _present_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a text's number and the hash of a word in it."""
    numbers, words, first = [], [], 0
    for rows, raw, offsets in text_slices(pa.RecordBatch.from_arrays([texts], names=["text"])):
        hashes, counts = word_hashes(raw, offsets, PUNCTUATION)
        for k, part in enumerate(np.split(hashes, np.cumsum(counts)[:-1])):
            distinct = np.unique(part)
            words.append(distinct)
            numbers.append(np.full(len(distinct), first + k, np.int32))
        first += rows.num_rows
    return np.concatenate(numbers), np.concatenate(words)


def _hashes_of(terms: Sequence[str]) -> np.ndarray:
    joined = np.frombuffer(" ".join(terms).encode(), np.uint8)
    return word_hashes(joined, np.array([0, len(joined)]), PUNCTUATION)[0]
