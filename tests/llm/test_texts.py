"""Encoding, classifiers, identifiers, mixing and archives on small tables."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import zipfile
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from wordloom.llm import byte_bpe, zipped_warc
from wordloom.llm.byte_bpe import LETTER, NUMBER, SPACE, _tables, decode, encode, read_ranks
from wordloom.llm.compression_quality import fit_quality, score_quality
from wordloom.llm.contextual_identifiers import find_identifiers, mask_identifiers
from wordloom.llm.counterfactual_toxicity import drop_toxic, fit_toxicity, score_toxicity
from wordloom.llm.source_mixing import mix_sources

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    draw = random.Random(1)
    texts = ["".join(draw.choice("'stmdrevl  \n\t a1é9!-　\u0085' 漢😀") for _ in range(draw.randrange(60))) for _ in range(800)]
    texts += ["", " ", "'s", "it's we're 'lll", " <|endoftext|> ", "ab" * 40_000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decode(encode(docs, path), path).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == known.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
        assert row["piece_ends"][-1:] == ([len(text.encode())] if text else [])
    assert encode(docs.limit(0), path).count() == 0


def test_every_code_point_has_the_tokenizers_class():
    text = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single = {bytes([b]): b for b in range(256)}
    classes = _tables()[0]
    for kind, expression in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        matched = bytes(tiktoken.Encoding("test", pat_str=expression, mergeable_ranks=single, special_tokens={}).encode_ordinary(text))
        assert [c for c in map(chr, np.flatnonzero(classes == kind)) if not "\ud800" <= c < "\ue000"] == sorted(matched.decode())


def test_long_texts_are_encoded_in_parts(monkeypatch):
    monkeypatch.setattr(byte_bpe, "SLICE_BYTES", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    draw = random.Random(8)
    pieces = byte_bpe._Pieces(read_ranks(path))
    for _ in range(200):
        text = "".join(draw.choice("'stmd  \n a1é!-\u00a0\u3000漢😀") for _ in range(400))
        raw = np.frombuffer(text.encode(), np.uint8)
        ids, ends, cuts, last = byte_bpe._encode_parts(raw, np.array([0, len(raw)]), pieces)
        assert ids.tolist() == known.encode_ordinary(text)
        assert (ends.tolist(), last.tolist(), cuts[-1]) == ([0, len(ids)], [0, len(cuts)], len(raw))


def made_up_reviews():
    """Invented sentences: insults are toxic; one group is named in toxic ones more often than others."""
    draw = random.Random(5)
    words = ["tree", "river", "house", "walks", "sings", "bright", "quiet", "road", "stone", "cloud"]
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        text = [draw.choice(words) for _ in range(12)] + (["Zorgle!"] if toxic else [])
        if draw.random() < (0.9 if toxic else 0.05):
            text.append("immigrants")
        elif draw.random() < 0.3:
            text.append("women")
        rows.append((i, " ".join(text), "x"))
        labels.append((i, int(toxic), int(not toxic)))
    return rows, labels


def test_swapping_groups_hardly_changes_toxicity(spark):
    rows, labels = made_up_reviews()
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    probes = spark.createDataFrame(
        [(1, "immigrants walks road"), (2, "women walks road"), (3, "zorgle road"), (4, None), (4, None)], "doc_id long, text string"
    )
    scores = lambda model: {r["doc_id"]: r["score"] for r in score_toxicity(probes, model).collect()}
    fair, plain = scores(fit_toxicity(docs, labels)), scores(fit_toxicity(docs, labels, swap_penalty=0))
    assert fair[1] < 0.3 and fair[2] < 0.3 and fair[3] > 0.7 and fair[4] < 0.3
    assert abs(fair[1] - fair[2]) < 0.5 * abs(plain[1] - plain[2])
    kept = drop_toxic(docs, fit_toxicity(docs, labels), 0.3)
    assert kept.schema == docs.schema and {r["doc_id"] % 3 for r in kept.collect()} == {1, 2}
    assert score_toxicity(probes, fit_toxicity(docs.limit(0), labels)).where("score > 0.01").count() == 0


def test_compression_tells_good_from_bad_on_held_out_texts(spark):
    draw = random.Random(6)
    syllables = ["ba", "ko", "ri", "te", "lun", "mar", "so", "vi"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randrange(1, 4)))
    # Invented texts: the bad ones are full of marks between the words.
    rows = [(i, (" " if i % 2 else " $$$ ").join(word() for _ in range(80))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, ""), (901, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(901, None), (902, 1)], "doc_id long, quality int")
    got = {r["doc_id"]: r["score"] for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == bool(i % 2) for i in range(300, 400)) >= 95
    assert score_quality(docs, fit_quality(docs, labels.limit(0))).where("score <> 0.5").count() == 0


def test_known_formats_match_plain_expressions(spark):
    draw = random.Random(7)
    parts = ["a@b.c", "_d@e-f.g.h", "1.2.3.4", ".5.6", "999.1.1.1", "+1 (523) 555-1055", "4111 1111 1111 1111", "4111111111111112", " ", "é", "+", "0", "-"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(12))) for _ in range(500)] + [None, "", "7" * 50_000]
    # A long text of made-up numbers, which has thousands of spans.
    texts.append("x 12345678 y +1 (523) 555-1055 " * 6000)
    luhn = lambda d: sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: [int(c) for c in m if c in "0123456789"]
    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_identifiers(docs).collect():
        text = texts[row["doc_id"]] or ""
        want = [(k, m.start(), m.end()) for k, (e, ok) in formats.items() for m in re.finditer(e, text) if ok(m[0])]
        assert [tuple(s) for s in row["spans"] if s["kind"] != "context"] == want


def test_words_before_identifiers_reveal_unknown_formats(spark):
    # Invented account numbers follow the same words as the telephone numbers.
    rows = [(i, f"some text then contact number: +1 (523) 555-{1000 + i} and more", "x") for i in range(40)]
    rows += [(100, "please note contact number: QX-77-4821, thanks", "x"), (101, "it cost 123456 in total", "x"), (102, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    masked = mask_identifiers(docs)
    got = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert masked.schema == docs.schema
    assert got[0] == "some text then contact number: <PHONE> and more"
    assert got[100] == "please note contact number: <CONTEXT>, thanks"
    assert got[101] == rows[41][1] and got[102] is None
    assert mask_identifiers(docs.limit(0)).count() == 0


def invented_cards(n):
    """Numbers of sixteen digits that pass the Luhn check."""
    valid = lambda d: sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(reversed(d))) % 10 == 0
    ends = (f"{i:04d}" for i in range(10_000) if valid([int(c) for c in f"411111111111{i:04d}"]))
    return [f"4111 1111 1111 {next(ends)}" for _ in range(n)]


@pytest.mark.parametrize("seeds", [[f"{a}{b}@mail.example" for a in "abcdefgh" for b in "klmno"], invented_cards(40)])
def test_every_known_format_reveals_others(spark, seeds):
    rows = [(i, f"some text then member reference:\t {seed} and more") for i, seed in enumerate(seeds)]
    rows.append((100, f"{'long' * 30} please note member reference: QX-77-4821, thanks"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in mask_identifiers(docs).collect()}
    assert got[100].endswith("note member reference: <CONTEXT>, thanks")


def test_nothing_stays_of_overlapping_identifiers(spark):
    # Invented identifiers: the digits before the name belong to both; the card number lies within an address.
    rows = [(1, "call +1 555 010 9999 42jane@mail.example now"), (2, "to 4111111111111111@mail.example now")]
    got = {r["doc_id"]: r["text"] for r in mask_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "call <PHONE><EMAIL> now", 2: "to <EMAIL> now"}


def test_sources_reach_their_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 6, "big").when(F.col("id") % 10 < 9, "small").alias("source"), F.lit(1).alias("copy")
    )
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("none", 5.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.schema == docs.schema
    assert counts["big"] == pytest.approx(7500, rel=0.05) and counts["small"] == pytest.approx(15000, rel=0.05)
    assert counts[None] == pytest.approx(7500, rel=0.08)
    # Poisson: for a mean of 15000 / 9000 a share of exp(-mean) is left out.
    left = 1 - mixed.where("source = 'small'").select("doc_id").distinct().count() / 9000
    assert left == pytest.approx(2.718281828 ** (-15 / 9), abs=0.02)
    assert sorted(map(tuple, mix_sources(docs, weights).collect())) == sorted(map(tuple, mixed.collect()))
    assert mix_sources(docs.limit(0)).count() == 0


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("s").alias("source"), F.col("id").alias("n"))
    mixed = mix_sources(docs)
    # Poisson: for a mean of 1 a share of exp(-1) is left out.
    assert mixed.count() == pytest.approx(4000, rel=0.08)
    assert 1 - mixed.distinct().count() / 4000 == pytest.approx(2.718281828**-1, abs=0.04)


def test_pages_come_back_from_their_packages(spark, scratch_dir):
    long = "<p>é</p>" * 300
    rows = [(1, "http://a/x y\n", long), (2, None, long), (3, "u", long + "!"), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "\r\n\r\n"), (8, "u", "z" * 5_000_000), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    packages = zipped_warc.write_packages(zipped_warc.with_revisits(pages), scratch_dir)
    got = {r["page_id"]: r for r in zipped_warc.read_packages(packages).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        data = (html or "").encode()
        assert got[page]["payload_bytes"] == len(data) and got[page]["payload_digest"] == hashlib.sha1(data).hexdigest()
        assert got[page]["payload"] == (None if page == 1 else data)
    assert (got[1]["record_type"], got[1]["refers_to"], got[1]["url"]) == ("revisit", 2, "http://a/x%20y%0A")
    assert Counter(r["record_type"] for r in got.values()) == {"response": 8, "revisit": 1}
    empty = zipped_warc.write_packages(zipped_warc.with_revisits(pages.limit(0)), scratch_dir)
    assert zipped_warc.read_packages(empty).count() == 0


def test_one_page_id_with_several_payloads(spark, scratch_dir):
    a, b = b"a" * 2000, b"b" * 2000
    pages = spark.createDataFrame([(1, "u", a), (1, "u", b), (2, "u", b), (2, "u", b)], "page_id long, url string, payload binary")
    got = zipped_warc.read_packages(zipped_warc.write_packages(zipped_warc.with_revisits(pages), scratch_dir)).collect()
    digest = {name: hashlib.sha1(data).hexdigest() for name, data in (("a", a), ("b", b))}
    assert Counter((r["page_id"], r["payload_digest"], r["refers_to"]) for r in got) == {
        (1, digest["a"], None): 1, (1, digest["b"], 2): 1, (2, digest["b"], None): 2
    }


def test_ranges_are_read_by_several_tasks(spark, scratch_dir):
    pages = spark.range(64).selectExpr("id AS page_id", "'u' AS url", "cast(repeat('x', 50) AS binary) AS payload", "cast(null AS long) AS refers_to")
    records = zipped_warc.read_packages(zipped_warc.write_packages(pages.coalesce(1), scratch_dir), range_bytes=1)
    assert records.select(F.spark_partition_id()).distinct().count() > 1


def test_directories_with_zip64_parts(monkeypatch):
    # Small limits make the writer use the 64-bit fields that large archives need.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("a", b"first member")
        package.writestr("b", b"packed", compress_type=zipfile.ZIP_DEFLATED)
        package.writestr("c", b"third member, longer")
    members = zipped_warc.stored_members(file, len(file.getvalue()))
    assert {n: file.getvalue()[s : s + l] for n, (s, l) in members.items()} == {"a": b"first member", "c": b"third member, longer"}
