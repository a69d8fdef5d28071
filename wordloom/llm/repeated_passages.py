"""Exact removal of long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus would need all text in one place.  Anchors,
positions chosen by the text around them, divide the work instead: every window
of ``min_bytes`` bytes has one, and equal windows have it at the same offset.

1. Windows next to each other with the same anchor form a stretch.  A stretch
   whose anchor text occurs nowhere else repeats nothing and is dropped.
2. Equal stretches are counted; each that occurs twice is repeated throughout.
3. Different stretches around the same anchor text may still share windows.
   They are cut into blocks of neighbouring windows, which have a common core.
   Blocks with equal cores differ in the few bytes beside it at most, so the
   core becomes a single symbol, and a suffix array over the short strings that
   remain brings equal windows together.
4. A core with very many blocks, such as that of a licence text, would outgrow a
   task.  The windows of its blocks are counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.anchors import gram_hashes, window_anchors
from wordloom.llm.arrays import ranges
from wordloom.llm.arrow_text import text_slices
from wordloom.llm.shingles import mix
from wordloom.llm.suffix_groups import suffix_array
from wordloom.operators.joins import bounded_broadcast
from wordloom.session import materialize

MIN_BYTES = 400
# Bytes of an anchor's own text.
ANCHOR_BYTES = 128
# Neighbouring windows in a block.
BLOCK = 32
# Blocks that a task sorts at a time, on average.
TASK_BLOCKS = 4096
# Blocks of one core that are sorted together; the windows of larger cores are counted.
CORE_BLOCKS = 1024
# Rows with the same anchor or stretch that a shuffle may bring together.
KEY_ROWS = 1024

_STRETCH = "anchor long, stretch long, first int, windows int, lead int"


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``min_bytes`` bytes that also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Texts are
    compared as UTF-8 bytes, across documents and within each; a string never
    reaches over the end of a text.  What counts is the input, so all copies of
    a string go, the first one too.  Returns a row per input row: ``doc_id``,
    ``kept`` (the remaining bytes), ``n_bytes`` of the whole text, ``n_removed``
    and ``n_spans``, the number of removed runs.  A null text counts as empty.
    Repeated rows are copies of each other.  ``min_bytes`` is at least 160.
    """
    if min_bytes < ANCHOR_BYTES + BLOCK:
        raise ValueError(f"min_bytes must be at least {ANCHOR_BYTES + BLOCK}")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    row = f"doc_id {kind}, text_hash long"
    found = texts.mapInArrow(lambda b: _stretches(b, min_bytes), f"{row}, {_STRETCH}")
    found = materialize(found, "stretches")
    again = materialize(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchor-counts")
    found = materialize(_rows_with(found, again, ["anchor"], KEY_ROWS), "repeated-anchors")

    example = F.struct("doc_id", "text_hash", "first", "windows", "lead")
    distinct = found.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(example).alias("at"))
    distinct = materialize(distinct, "distinct-stretches")
    several = materialize(distinct.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "shared-anchors")
    wanted = (
        _rows_with(distinct, several, ["anchor"], KEY_ROWS)
        .groupBy("at.doc_id", "at.text_hash")
        .agg(F.collect_list(F.struct("anchor", "stretch", "at.first", "at.windows", "at.lead")).alias("stretches"))
    )
    blocks = _join_rows(texts, wanted, "inner").mapInArrow(
        lambda b: _blocks(b, min_bytes), "core long, anchor long, stretch long, first int, low int, high int, sides binary"
    )
    blocks = materialize(blocks, "blocks")
    shared = _shared_windows(blocks)
    key = ["anchor", "stretch"]
    whole = distinct.where("n > 1").select(*key, F.lit(0).alias("low"), F.col("at.windows").alias("high"), "n")
    # A frequent stretch is repeated throughout, so ranges within it add nothing.
    common = bounded_broadcast(whole.where(F.col("n") > KEY_ROWS).drop("n"))
    others = shared.unionByName(whole.where(F.col("n") <= KEY_ROWS).drop("n")).hint("merge")
    spans = (
        found.join(common, key)
        .unionByName(found.join(common, key, "left_anti").join(others, key))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct((F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high"))).alias("starts"))
    )
    return _join_rows(texts, spans, "left").mapInArrow(
        lambda b: _without_repeats(b, min_bytes), f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def _rows_with(rows: DataFrame, counts: DataFrame, key: list[str], most: int) -> DataFrame:
    """Rows whose key is in ``counts``, which has the number ``n`` of rows of each key.

    Keys that more than ``most`` rows share are few; their rows are found without
    a shuffle, which would bring them together in one task.
    """
    common = bounded_broadcast(counts.where(F.col("n") > most).select(key))
    others = counts.where(F.col("n") <= most).select(key).hint("merge")
    return rows.join(common, key, "left_semi").unionByName(
        rows.join(common, key, "left_anti").join(others, key, "left_semi")
    )


def _shared_windows(blocks: DataFrame) -> DataFrame:
    """Windows that occur in several blocks, as ranges within their stretches."""
    tasks = F.lit(blocks.count() // TASK_BLOCKS + 1)
    sizes = blocks.groupBy("core").agg(F.count("*").alias("n"))
    large = materialize(sizes.where(F.col("n") > CORE_BLOCKS).select("core"), "large-cores")
    any_large = not large.isEmpty()
    large = bounded_broadcast(large)
    small = blocks.join(large, "core", "left_anti") if any_large else blocks
    shared = (
        small.withColumn("task", F.pmod(F.xxhash64("core"), tasks))
        .groupBy("task")
        .applyInArrow(_repeated_windows, "anchor long, stretch long, low int, high int")
    )
    return shared.unionByName(_counted_windows(blocks.join(large, "core", "left_semi"))) if any_large else shared


def _counted_windows(blocks: DataFrame) -> DataFrame:
    """The same for cores of any size: no task needs all blocks of a core."""
    key = ["core", "window"]
    windows = blocks.mapInArrow(_windows, "core long, window long, anchor long, stretch long, first int, place long")
    counts = materialize(windows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1"), "repeated-windows")
    found = _rows_with(windows, counts, key, CORE_BLOCKS)
    places = found.groupBy("anchor", "stretch", "first").agg(F.bit_or("place").alias("places"))
    # Join neighbouring windows of a block to ranges.
    begins = F.col("places").bitwiseAND(F.bitwise_not(F.shiftleft("places", 1)))
    ends = F.col("places").bitwiseAND(F.bitwise_not(F.shiftright("places", 1)))
    offsets = F.sequence(F.lit(0), F.lit(BLOCK - 1))
    listed = lambda bits: F.filter(offsets, lambda k: F.getbit(bits, k) == 1)
    runs = F.arrays_zip(listed(begins).alias("low"), listed(ends).alias("last"))
    return places.select("anchor", "stretch", "first", F.explode(runs).alias("run")).select(
        "anchor",
        "stretch",
        (F.col("first") + F.col("run.low")).alias("low"),
        (F.col("first") + F.col("run.last") + 1).alias("high"),
    )


def _join_rows(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Bring results back to their texts; a merge join at any size, as both sides grow with the corpus."""
    found = found.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"}).hint("merge")
    same = (F.col("text_hash") == F.col("_text_hash")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    return texts.join(found, same, how).drop("_doc_id", "_text_hash")


def _stretches(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with the same anchor: where they start, how many, and how far on the anchor is."""
    for batch in batches:
        for rows, raw, offsets in text_slices(batch):
            anchors = window_anchors(raw, min_bytes, ANCHOR_BYTES)
            lengths = np.maximum(np.diff(offsets) - min_bytes + 1, 0)
            starts = ranges(offsets[:-1], lengths)
            if not len(starts):
                continue
            own = anchors[starts]
            first = np.flatnonzero(np.concatenate([[True], (np.diff(own) != 0) | (np.diff(starts) != 1)]))
            windows = np.diff(np.append(first, len(starts)))
            start, anchor = starts[first], own[first]
            document = np.searchsorted(offsets, start, side="right") - 1
            hashes = gram_hashes(raw, ANCHOR_BYTES)
            columns = [
                *(rows.column(c).take(pa.array(document)) for c in ("doc_id", "text_hash")),
                pa.array(mix(hashes[anchor]).view(np.int64)),
                pa.array(_digests(hashes, start, windows + min_bytes - 1, anchor - start).view(np.int64)),
                *(pa.array(x.astype(np.int32)) for x in (start - offsets[document], windows, anchor - start)),
            ]
            names = ["doc_id", "text_hash", "anchor", "stretch", "first", "windows", "lead"]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def _digests(hashes: np.ndarray, start: np.ndarray, length: np.ndarray, more: np.ndarray) -> np.ndarray:
    """A hash of ``length`` bytes from each start, from the hashes of the grams that cover them."""
    out = mix(length.astype(np.uint64) << np.uint64(32) | more.astype(np.uint64))
    last = start + length - ANCHOR_BYTES
    for step in range(0, int(length.max(initial=0)), ANCHOR_BYTES):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[np.minimum(start + step, last)])
    return out


def _blocks(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut stretches into blocks, and keep of each the hash of its core and the bytes on both sides.

    Block ``b`` has the windows that start ``b * BLOCK`` to ``b * BLOCK + BLOCK - 1``
    bytes before the anchor.  All of them hold the core, which starts with the last one.
    """
    side = BLOCK - 1
    for batch in batches:
        for rows, raw, offsets in text_slices(batch):
            if len(raw) < min_bytes:
                continue
            lists = rows.column("stretches")
            document = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy())
            entries = lists.flatten()
            anchor, stretch, first, windows, lead = (entries.field(k).to_numpy().astype(np.int64) for k in range(5))
            begin = offsets[document] + first
            at = begin + lead
            # Offsets of the stretch's windows before the anchor run from ``lead`` down.
            lowest = (lead - windows + 1) // BLOCK
            count = lead // BLOCK - lowest + 1
            k = np.repeat(np.arange(len(at)), count)
            block = ranges(lowest, count)
            core = at[k] - block * BLOCK
            low = np.maximum(core - side, begin[k])
            high = np.minimum(core + 1, begin[k] + windows[k])
            hashes = gram_hashes(raw, ANCHOR_BYTES)
            digest = _digests(hashes, core, np.full(len(core), min_bytes - side), block)
            digest = mix(digest ^ anchor[k].view(np.uint64))
            # Bytes outside the stretch may be missing; no window there is judged.
            padded = np.concatenate([np.zeros(side, np.uint8), raw, np.zeros(side, np.uint8)])
            left = padded[core[:, None] + np.arange(side)]
            right = padded[core[:, None] + side + min_bytes - side + np.arange(side)]
            sides = np.ascontiguousarray(np.concatenate([left, right], axis=1))
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * side), len(core), [None, pa.py_buffer(sides)])
            columns = [
                pa.array(digest.view(np.int64)),
                pa.array(anchor[k]),
                pa.array(stretch[k]),
                *(pa.array(x.astype(np.int32)) for x in (core - side - begin[k], low - core + side, high - core + side)),
                packed.cast(pa.binary()),
            ]
            names = ["core", "anchor", "stretch", "first", "low", "high", "sides"]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each window of the blocks: the hash of what it has beside the core, and its place as a bit."""
    side = BLOCK - 1
    for batch in batches:
        low, high = (batch.column(c).to_numpy().astype(np.int64) for c in ("low", "high"))
        if not len(low):
            continue
        sides = np.frombuffer(b"".join(batch.column("sides").to_pylist()), np.uint8).reshape(len(low), 2 * side)
        # One byte stands for the core, so that a window has BLOCK bytes.
        strings = np.insert(sides, side, 0, axis=1)
        row, offset = np.repeat(np.arange(len(low)), high - low), ranges(low, high - low)
        beside = gram_hashes(strings.ravel(), BLOCK)[row * strings.shape[1] + offset]
        window = mix(mix(beside) + offset.astype(np.uint64))
        taken = batch.select(["core", "anchor", "stretch", "first"]).take(pa.array(row))
        columns = [taken.column("core"), pa.array(window.view(np.int64)), *taken.columns[1:], pa.array(1 << offset)]
        yield pa.RecordBatch.from_arrays(columns, names=["core", "window", "anchor", "stretch", "first", "place"])


def _repeated_windows(group: pa.Table) -> pa.Table:
    """Windows that occur in several blocks with equal cores, as ranges within their stretches."""
    core, anchor, stretch, first, low, high = (
        group.column(c).to_numpy() for c in ("core", "anchor", "stretch", "first", "low", "high")
    )
    _, number, times = np.unique(core, return_inverse=True, return_counts=True)
    chosen = np.flatnonzero(times[number] > 1)
    none = np.zeros(0, np.int64)
    if not len(chosen):
        return pa.table({"anchor": none, "stretch": none, "low": none.astype(np.int32), "high": none.astype(np.int32)})
    side = BLOCK - 1
    sides = np.frombuffer(b"".join(group.column("sides").take(pa.array(chosen)).to_pylist()), np.uint8)
    sides = sides.reshape(len(chosen), 2 * side).astype(np.int64)
    # Left bytes, the core as one symbol, right bytes: a window is BLOCK symbols of that.
    strings = np.concatenate([sides[:, :side], 256 + number[chosen][:, None], sides[:, side:]], axis=1)
    text = strings.ravel()
    order = np.array(suffix_array(text))
    row, offset = np.divmod(order, strings.shape[1])
    valid = (offset >= low[chosen][row]) & (offset < high[chosen][row])
    order, row, offset = order[valid], row[valid], offset[valid]
    windows = text[order[:, None] + np.arange(BLOCK)]
    equal = (windows[1:] == windows[:-1]).all(axis=1)
    repeated = np.concatenate([[False], equal]) | np.concatenate([equal, [False]])
    row, offset = row[repeated], offset[repeated]
    # Join neighbouring windows of a block to ranges.
    position = np.sort(row * strings.shape[1] + offset)
    begins = np.flatnonzero(np.concatenate([[True], np.diff(position) != 1])) if len(position) else none
    stops = np.append(begins[1:], len(position)) - 1 if len(position) else none
    row, offset = np.divmod(position[begins], strings.shape[1])
    start = first[chosen][row] + offset
    length = position[stops] - position[begins] + 1
    return pa.table(
        {
            "anchor": anchor[chosen][row],
            "stretch": stretch[chosen][row],
            "low": start.astype(np.int32),
            "high": (start + length).astype(np.int32),
        }
    )


def _without_repeats(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, raw, offsets in text_slices(batch):
            lists = rows.column("starts")
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            entries = lists.flatten()
            base = np.repeat(offsets[:-1], sizes)
            change = np.zeros(len(raw) + 1, np.int32)
            np.add.at(change, base + entries.field(0).to_numpy(), 1)
            np.add.at(change, base + entries.field(1).to_numpy() + min_bytes - 1, -1)
            removed = np.cumsum(change[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(removed)])
            n_removed = np.diff(total[offsets])
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            inner = offsets[:-1][offsets[:-1] < len(raw)]
            begins[inner] = removed[inner]
            n_spans = np.diff(np.concatenate([[0], np.cumsum(begins)])[offsets])
            n_bytes = np.diff(offsets)
            data, ends = raw[~removed].tobytes(), np.concatenate([[0], np.cumsum(n_bytes - n_removed)]).tolist()
            columns = [
                rows.column("doc_id"),
                pa.array([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary()),
                *(pa.array(x.astype(np.int64)) for x in (n_bytes, n_removed, n_spans)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])
