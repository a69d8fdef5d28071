"""Whole jobs over a small folder: expected rows stated in plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import corpus_pipeline
import pytest
import tiktoken

from wordloom.llm import queries
from wordloom.llm.byte_bpe import read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SHA = lambda data: hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents: every fifth is an insult and labelled so, some repeat, one is null."""
    root = str(tmp_path_factory.mktemp("corpus"))
    draw = random.Random(12)
    texts = [" ".join(f"word{draw.randrange(300)}" for _ in range(30)) + (" zorgle!" if i % 5 == 0 else "") for i in range(200)]
    texts[101:104], texts[104] = [texts[1]] * 3, None
    rows = [(i, t, "en", "big" if i % 3 else "small", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 5 != 0), int(i % 5 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, texts


def test_exact_duplicates_and_middle_filling(spark, folder):
    root, texts = folder
    same = {1, 101, 102, 103}
    for r in queries.document_exact_duplicates(spark, root).collect():
        keep, size = (103, 4) if r["doc_id"] in same else (r["doc_id"], 1)
        assert tuple(r)[1:] == (keep, size, r["doc_id"] == keep, SHA((texts[r["doc_id"]] or "").encode()))
    formed = queries.document_middle_filling(spark, root).collect()
    assert all(r["restored_sha256"] == SHA((texts[r["doc_id"]] or "").encode()) for r in formed)
    assert all((r["form"] == "plain") == (r["output_sha256"] == r["restored_sha256"]) for r in formed) and len(formed) == 200


def test_scores_are_held_out_by_the_checksum_of_the_id(spark, folder):
    root, _ = folder
    for query, buckets, bucket in ((queries.document_toxicity, 4, 2), (queries.document_quality, 5, 0)):
        rows = query(spark, root).collect()
        assert len(rows) == 200 and all(r["predicted"] == int(r["score"] >= 0.3) for r in rows)
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % buckets == bucket) for r in rows)
    toxic = {r["doc_id"] for r in queries.document_toxicity(spark, root).where("predicted = 1").collect()}
    # Some 30 examples teach the word; a held-out document or two may score just below the limit.
    assert toxic <= set(range(0, 200, 5)) and len(toxic) >= 38


def test_pipeline_drops_masks_mixes_and_encodes(spark, folder):
    root, texts = folder
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rows = corpus_pipeline.run(spark, root).collect()
    found = {r["doc_id"] for r in rows}
    assert not found & {101, 102, 103} and len(found & set(range(0, 200, 5))) <= 2 and len(found) > 60
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["token_ids"] == known.encode_ordinary(text) and (r["n_tokens"], r["n_bytes"]) == (len(r["token_ids"]), len(text.encode()))
