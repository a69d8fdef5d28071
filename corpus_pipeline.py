"""From a raw corpus to token ids: the stages that prepare documents for training.

    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, "/data/corpus")

The folder holds ``documents.parquet`` and ``labels.parquet``.  Each stage reads
what the one before it kept, written as Parquet in the session's shared folder,
so a lost executor or a failed stage costs no earlier work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.byte_bpe import decode, encode
from wordloom.llm.contextual_identifiers import mask_identifiers
from wordloom.llm.counterfactual_toxicity import drop_toxic, fit_toxicity
from wordloom.llm.minmax_duplicates import drop_near_duplicates
from wordloom.llm.source_mixing import mix_sources
from wordloom.session import materialize

# Toxicity score from which a document is rejected.
MAX_TOXICITY = 0.3


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, does not reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return drop_toxic(docs, fit_toxicity(docs, labels), MAX_TOXICITY)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % alike."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal identifiers replaced by their kind."""
    return mask_identifiers(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that large sources do not crowd out small ones."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the number of bytes that decoding gives back."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = decode(encode(docs, ranks).drop("piece_ends"), ranks)
    return tokens.select(
        "doc_id", F.size("token_ids").alias("n_tokens"), F.octet_length("decoded").alias("n_bytes"), "token_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixture", balance_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns ``doc_id`` and token ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
