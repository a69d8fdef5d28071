"""Near-duplicate documents by min-max hashing of word shingles.

Every hash function gives two values of a signature, the smallest and the
largest hash among a document's shingles.  Both agree between two documents
with a probability equal to the Jaccard similarity of their shingle sets, and
they err almost independently, so half the hash evaluations give a signature of
the same length.  Signatures are cut into bands; documents that share a band
are candidates, and only links confirmed on the full shingle sets count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.arrow_text import text_slices
from wordloom.llm.groups import block_pairs, spanning_labels
from wordloom.llm.shingles import distinct_sets, mix, shingle_hashes
from wordloom.operators.components import connected_components
from wordloom.operators.ranking import global_rank
from wordloom.session import materialize

# With 28 bands of 6 values a pair of similarity 0.8 shares no band with a
# probability of 2 in 10,000, one of 0.85 with 2 in a million.
BANDS = 28
BAND_VALUES = 6


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, bands: int = BANDS, band_values: int = BAND_VALUES
) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  Two documents are linked when the shared share of their distinct
    shingles is at least ``min_percent``.  Returns a row per input row:

    * ``doc_id``;
    * ``n_shingles``: distinct shingles of ``shingle_words`` words; a shorter
      text counts as one shingle, a null text or one without words has none;
    * ``component_id``: the smallest ``doc_id`` reachable by links, the
      document's own where it has no links or no words;
    * ``kept``: whether the document is that one.

    Repeated rows are repeated in the result.  A row without ``doc_id`` is
    linked to nothing and has null in the last two columns.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = texts.mapInArrow(
        lambda batches: _signatures(batches, shingle_words, bands, band_values),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>",
    )
    signed = materialize(signed, "signatures")
    # Documents with the same shingles have the same signature: one stands for all.
    same = (
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    )
    same = materialize(same, "shingle-sets")
    banded = same.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    candidates = banded.join(shared, "band").select(F.col("node").alias("a"), F.col("first").alias("b"))
    clusters = materialize(connected_components(candidates), "candidates")
    # A merge join at any size: the candidates grow with the corpus.
    sets = texts.join(clusters.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id").mapInArrow(
        lambda batches: _shingle_sets(batches, shingle_words), "doc_id long, component long, shingles binary"
    )
    links = (
        block_pairs(materialize(sets, "shingles"), "component", "doc_id")
        .groupBy("component", "left", "right")
        .applyInArrow(lambda group: _confirmed_links(group, min_percent), "a long, b long")
    )
    found = connected_components(links).withColumnRenamed("component", "found")
    nodes = same.select("set_a", "set_b", "node").join(found, "node", "left")
    rows = signed.drop("bands").join(nodes, ["set_a", "set_b"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "node", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that of the smallest ``doc_id``.

    Of rows that agree in ``doc_id`` and ``text`` one stays; rows without an id
    all stay.  Different texts under one id are judged each on its own.
    """
    rows = _numbered(docs)
    found = near_duplicates(rows.select(F.col("_number").alias("doc_id"), "text"), shingle_words, min_percent)
    dropped = found.where(~F.col("kept")).select(F.col("doc_id").alias("_dropped")).distinct()
    rest = rows.join(dropped, rows["_number"] == dropped["_dropped"], "left_anti")
    alone = F.when(F.col("_number").isNull(), F.monotonically_increasing_id())
    return rest.withColumn("_alone", alone).dropDuplicates(["_number", "_alone"]).select(docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_number`` for each text of each ``doc_id``, in the order of the ids.

    That is the id itself, unless some id stands for several texts.
    """
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    texts = hashed.where(F.col("doc_id").isNotNull()).select("doc_id", "_text_hash")
    several = texts.groupBy("doc_id").agg(F.min("_text_hash").alias("low"), F.max("_text_hash").alias("high"))
    if several.where("low < high").isEmpty():
        return docs.withColumn("_number", F.col("doc_id"))
    numbers = global_rank(texts.distinct(), [F.col("doc_id"), F.col("_text_hash")], "_number")
    # A merge join at any size: the numbers grow with the corpus.
    return materialize(hashed.join(numbers.hint("merge"), ["doc_id", "_text_hash"], "left"), "numbered-texts")


def _signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, bands: int, band_values: int
) -> Iterator[pa.RecordBatch]:
    functions = -(-bands * band_values // 2)
    factors = mix(np.arange(1, functions + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
    for batch in batches:
        for rows, raw, offsets in text_slices(batch):
            sets = distinct_sets(*shingle_hashes(raw, offsets, shingle_words))
            sizes = np.array([len(s) for s in sets], np.int64)
            filled = np.flatnonzero(sizes)
            signature = np.zeros((len(sets), 2 * functions), np.uint64)
            identity = np.zeros((len(sets), 2), np.uint64)
            if len(filled):
                shingles = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[filled]
                for k, factor in enumerate(factors):
                    hashed = shingles * factor
                    signature[filled, 2 * k] = np.minimum.reduceat(hashed, starts)
                    signature[filled, 2 * k + 1] = np.maximum.reduceat(hashed, starts)
                identity[filled, 0] = np.add.reduceat(mix(shingles), starts)
                identity[filled, 1] = np.add.reduceat(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), starts)
            keys = np.zeros((len(sets), bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
            for k in range(band_values):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, k * bands : (k + 1) * bands])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(sizes),
                    pa.array(identity[:, 0].astype(np.int64)),
                    pa.array(identity[:, 1].astype(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)), pa.array(keys.ravel().view(np.int64))
                    ),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, raw, offsets in text_slices(batch):
            sets = distinct_sets(*shingle_hashes(raw, offsets, shingle_words))
            packed = pa.array([s.tobytes() for s in sets], pa.binary())
            columns = [rows.column("doc_id"), rows.column("component"), packed]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "component", "shingles"])


def _confirmed_links(group: pa.Table, min_percent: int) -> pa.Table:
    """Links that join what is connected within one pair of blocks, from exact set sizes."""
    ids = group.column("doc_id").to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    _, column, repeats = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    # Only shingles of several members add to an intersection.
    several = repeats[column] > 1
    owner, column = owner[several], (np.cumsum(repeats > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = 8192
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [first, first + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owner[low:high], column[low:high] - first] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes[None, :] - common
    labels = spanning_labels(100 * common >= min_percent * union)
    joined = labels != np.arange(len(labels))
    return pa.table({"a": ids[joined], "b": ids[labels[joined]]})
