"""Applying decisions about documents to the documents themselves.

Decisions are narrow tables, so texts are not shuffled along with them.  A row
is named by its id and the hash of its text, because ids may repeat or be NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import shared_dir


def text_key() -> Column:
    """A 64-bit hash of the text as written."""
    return F.xxhash64("text")


def materialised(df: DataFrame) -> DataFrame:
    """df written to the session's shared checkpoint folder and read from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _match(docs: DataFrame, named: DataFrame, how: str) -> DataFrame:
    named = materialised(
        named.select(F.col("doc_id").alias("_named_id"), F.col("text_key").alias("_named_text")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_named_id")) & (text_key() == F.col("_named_text"))
    return docs.join(broadcast_if_small(named), same, how)


def without_rows(docs: DataFrame, named: DataFrame) -> DataFrame:
    """The documents not named in ``named`` (doc_id, text_key), with all their columns."""
    return _match(docs, named, "left_anti")


def keep_one_each(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Documents whose decision (doc_id, text_key, kept) is to stay, repeated rows once."""
    decisions = materialised(decisions.select("doc_id", "text_key", "kept"))
    repeated = (decisions.where("kept").groupBy("doc_id", "text_key").count().where("count > 1"))
    once = _match(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    named = decisions.where(~F.col("kept")).select("doc_id", "text_key").unionByName(repeated.drop("count"))
    return without_rows(docs, named).unionByName(once)
