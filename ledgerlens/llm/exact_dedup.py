"""Exact deduplication of texts that differ in white space at most.

Texts are grouped by a 128-bit hash of their normalised bytes and, inside a
hash, by the bytes themselves, so texts whose hashes collide stay apart.  Each
task merges its own copies before anything is shuffled: of a text with very many
copies, only a few rows per task travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.rows import keep_one_each, materialised, text_key

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column | str) -> Column:
    """The text without ASCII white space; NULL reads as empty."""
    text = text if isinstance(text, Column) else F.col(text)
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def text_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_key, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most characters stays, then the smallest
    doc_id; a NULL id comes last.  Rows that repeat both id and text share one
    decision.  NULL and empty texts are equal to each other.
    """
    rows = docs.select("doc_id", text_key().alias("text_key"), F.coalesce(F.length("text"), F.lit(0)).alias("length"),
                       normalised("text").alias("bytes")).withColumn("hash", F.md5("bytes"))
    digest = F.sha2("bytes", 256).alias("text_sha256")
    same_length = rows.groupBy("hash", "bytes", "length").agg(
        F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("doc_id")).select("hash", digest, "length", "size", "doc_id")
    groups = same_length.groupBy("hash", "text_sha256").agg(
        F.sum("size").alias("group_size"), F.max("length").alias("keep_length"),
        F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id"))["doc_id"].alias("keep_id"))
    # Only texts with copies need a look-up.  It is materialised so that the join
    # below can split the rows of a text with very many copies over several tasks.
    shared = materialised(groups.where(F.col("group_size") > 1))
    joined = rows.select("doc_id", "text_key", "length", "hash", digest).join(shared, ["hash", "text_sha256"], "left")
    alone = F.col("group_size").isNull()
    return joined.select(
        "doc_id", "text_key", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("length") == F.col("keep_length")))).alias("kept"),
        "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns."""
    return keep_one_each(docs, text_groups(docs))
