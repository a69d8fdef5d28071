"""Jobs over the shared tables: each reads whole tables from a folder and applies one operator."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.byte_bpe import decode, encode
from wordloom.llm.compression_quality import fit_quality, score_quality
from wordloom.llm.contextual_identifiers import FORMATS, LEARNED, find_identifiers
from wordloom.llm.counterfactual_toxicity import fit_toxicity, score_toxicity
from wordloom.llm.cross_polytope import similar_vectors
from wordloom.llm.digest_merge import exact_duplicates
from wordloom.llm.hamming_index import nearest_vectors
from wordloom.llm.middle_filling import fill_in_middle, restore_text
from wordloom.llm.minmax_duplicates import near_duplicates
from wordloom.llm.repeated_passages import remove_repeats
from wordloom.llm.source_mixing import mix_sources
from wordloom.llm.vector_codes import compress_vectors
from wordloom.llm.zipped_warc import read_packages, with_revisits, write_packages
from wordloom.operators.joins import bounded_broadcast
from wordloom.session import work_dir

# Score from which a text counts as good, or as toxic.
MIN_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _bucket(buckets: int) -> Column:
    """A repeatable part of the documents, from a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % buckets


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by three-word shingle sets that are at least 85 % alike."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, min_percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs, held_out = _table(spark, data_dir, "documents"), _bucket(5) == 0
    model = fit_quality(docs, _table(spark, data_dir, "labels").where(~held_out))
    return _with_decision(score_quality(docs, model), held_out)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ones."""
    docs, held_out = _table(spark, data_dir, "documents"), _bucket(4) == 2
    model = fit_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    return _with_decision(score_toxicity(docs, model), held_out)


def _with_decision(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    )


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode(encode(_table(spark, data_dir, "documents"), ranks).drop("piece_ends"), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with large sources thinned and small ones repeated, in shuffled order."""
    return mix_sources(_table(spark, data_dir, "documents"), copy_column="copy")


def document_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal identifiers of every document: counts per format, a digest of those, and all spans."""
    found = find_identifiers(_table(spark, data_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] != LEARNED)
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in FORMATS],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of at least 0.9, whatever their labels."""
    return similar_vectors(_table(spark, data_dir, "embeddings"), min_cosine=0.9)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC packages, repeated payloads as revisits, and read back."""
    pages = _table(spark, data_dir, "pages").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    packages = write_packages(with_revisits(pages), work_dir(spark, "web-archive"))
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 400-byte strings that occur more than once, as counts and a digest of the rest."""
    rest = remove_repeats(_table(spark, data_dir, "documents"), min_bytes=400)
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by equal texts; the largest id of each group stays."""
    found = exact_duplicates(_table(spark, data_dir, "documents"), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_middle_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents arranged for fill-in-the-middle training: their form, lengths, and digests of both directions."""
    formed = restore_text(fill_in_middle(_table(spark, data_dir, "documents")))
    return formed.select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings as 16-byte codes, with their errors, those of their label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(_table(spark, data_dir, "embeddings"), carry=["label"])
    components = ",".join(str(int(x)) for book in codebooks for x in book.ravel())
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(bounded_broadcast(totals), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("entry_numbers")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"),
    )
