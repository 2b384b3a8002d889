"""Exact deduplication with a separate path for very frequent texts.

Texts are compared by SHA-256 digest.  A Misra-Gries summary over all digests
names every digest that can hold more than ``1 / MAX_FREQUENT`` of the rows.
Those few are counted exactly, and the confirmed ones are broadcast, so their
copies are marked where they are read.  Only the remaining digests, whose
groups are small by construction, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookingscope.llm.staging import staged

# Digests the summary may name; also the most rows that are ever broadcast.
MAX_FREQUENT = 1000


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text in UTF-8; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def frequent_groups(digests: DataFrame, max_frequent: int = MAX_FREQUENT) -> DataFrame:
    """Digests with more than ``1 / max_frequent`` of all rows, with winner and size.

    The summary may also name rarer digests, so each one is counted over all
    rows and kept only if it is as frequent as claimed.  At most
    ``max_frequent`` rows come back.
    """
    named = digests.stat.freqItems(["digest"], 1.0 / max_frequent).select(
        F.explode("digest_freqItems").alias("digest")
    )
    counted = (
        digests.join(F.broadcast(named), "digest")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return counted.where(F.col("group_size") * max_frequent > digests.count())


def group_copies(docs: DataFrame, max_frequent: int = MAX_FREQUENT) -> DataFrame:
    """One row per document: which copy of its text stays.

    Columns: ``doc_id``, ``keep_id`` (largest doc_id with the same text),
    ``group_size``, ``kept`` and ``text_sha256``.  Only ``doc_id`` and
    ``text`` are read.  Null text equals empty text.  If a doc_id occurs more
    than once with the kept text, each such row is marked kept.  An empty
    table gives no rows.
    """
    digests = staged(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "text-digests")
    frequent = staged(frequent_groups(digests, max_frequent), "frequent-digests")
    marked = digests.join(F.broadcast(frequent), "digest")
    same_text = Window.partitionBy("digest")
    rest = digests.join(F.broadcast(frequent), "digest", "left_anti").select(
        "digest",
        "doc_id",
        F.max("doc_id").over(same_text).alias("keep_id"),
        F.count(F.lit(1)).over(same_text).alias("group_size"),
    )
    return marked.unionByName(rest).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _copy_key(doc_id: str, digest: Column) -> Column:
    """Text digest and doc_id as one value that is never null, so rows without a doc_id match too."""
    return F.concat_ws(":", digest, F.col(doc_id).cast("string"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each text, with its columns unchanged.

    It is the one that :func:`group_copies` keeps.  Where several rows share
    its doc_id and text, any one of them stays.  A text that only rows without
    a doc_id hold stays once as well.
    """
    kept = group_copies(docs).where("kept").select(_copy_key("doc_id", F.col("text_sha256")).alias("_copy")).distinct()
    keyed = docs.withColumn("_copy", _copy_key("doc_id", text_digest(F.col("text"))))
    return keyed.join(kept, "_copy", "left_semi").dropDuplicates(["_copy"]).select(docs.columns)
