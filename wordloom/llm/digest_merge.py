"""Exact duplicates of whole texts, from a tree merge of sorted digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import materialize

# Runs that one level merges into one: four rounds of merging in pairs, done at once.
FAN_IN = 16

_SAME_TEXT = ["digest", "n_bytes"]


def exact_duplicates(docs: DataFrame, text: str = "text", keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """Every document with the id that stands for its text.

    Returns ``(doc_id, keep_id, group_size, kept, digest)``.  Texts are equal if
    their SHA-256 digest and their length agree; a null text is an empty one.
    ``keep`` says whether the ``smallest`` or the ``largest`` id of equal texts
    stays.  A missing id never stays unless no copy has one.  Rows that share an
    id and a text are all marked as kept, and each counts in ``group_size``.

    Each partition of the input becomes a run: its digests in order, written
    once to the shared folder, so no text is read twice or shuffled.  A level of
    the tree merges ``fan_in`` neighbouring runs and leaves one entry for each
    text in them, with the id that stays and the number of copies.  The entries
    of a run are dealt over all tasks by digest, and copies meet in their own
    task first, so neither a large run nor a text with very many copies ends up
    in one place.  The last level has one entry per text of the corpus.  Those
    with copies go back to the runs that hold them, and from there to the
    documents: a join by run and digest, where one key has no more rows than a
    partition of the input.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    best = F.min if keep == "smallest" else F.max
    whole = F.coalesce(F.col(text), F.lit(""))
    digests = docs.select(
        "doc_id",
        F.unhex(F.sha2(whole, 256)).alias("digest"),
        F.octet_length(whole).alias("n_bytes"),
        F.spark_partition_id().alias("run"),
    )
    leaves = materialize(digests.sortWithinPartitions("digest", "doc_id"), "digest-runs")

    held = leaves.groupBy("run", *_SAME_TEXT).agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    last_run = leaves.agg(F.max("run")).first()[0] or 0
    merged = held
    while last_run > 0:
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", *_SAME_TEXT)
            .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
        last_run //= fan_in

    repeated = merged.where("group_size > 1").drop("run")
    in_runs = held.select("run", *_SAME_TEXT).join(repeated, _SAME_TEXT)
    found = leaves.join(in_runs, ["run", *_SAME_TEXT], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "digest",
    )
