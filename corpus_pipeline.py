"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents its predecessor
kept and returns documents with the same columns; the last returns the packed
pieces.  Between stages the documents are written as Parquet to the session's
shared folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import queries
from ledgerlens.llm.decontamination import remove_contaminated
from ledgerlens.llm.exact_dedup import drop_exact_copies
from ledgerlens.llm.near_dedup import drop_near_copies
from ledgerlens.llm.packing import pack
from ledgerlens.llm.toxicity import fit_toxicity, toxicity_score
from ledgerlens.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted to all labels, does not reject."""
    labels = queries.table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return docs.where(toxicity_score(fit_toxicity(docs, labels), "text") < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that are equal apart from white space."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_copies(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return remove_contaminated(docs, queries.table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces with their places in the training sequences."""
    return pack(queries.document_pieces(docs, queries.tokenizer_file()))


STAGES = [
    ("toxicity filter", drop_toxic),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_similar),
    ("benchmark decontamination", drop_benchmark),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    folder = fresh_dir(spark, "corpus-pipeline")
    docs = queries.table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
