"""The corpus operators applied to whole tables of a data folder.

Each function takes (spark, data_dir) and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    chat, decontamination, exact_dedup, html_extraction, language, near_dedup, packing, personal_data, quality, rows,
    source_audit, substring_dedup, toxicity, vector_codes)
from ledgerlens.operators.joins import broadcast_if_small


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    filters = language.fit_language_filters(docs.where(~held_out(4, 2)).select("text", "lang"))
    found = docs.select("doc_id", held_out(4, 2).alias("held_out"), language.language(filters, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def _labels(spark: SparkSession, data_dir: str, column: str, folds: int, fold: int) -> DataFrame:
    return table(spark, data_dir, "labels").where(~held_out(folds, fold)).select("doc_id", F.col(column).alias("label"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, _labels(spark, data_dir, "quality", 3, 1))
    described = docs.select("doc_id", quality.text_statistics("text").alias("statistics"))
    return described.select("doc_id", held_out(3, 1).alias("held_out"),
                            quality.quality_score(model, F.col("statistics")).alias("score"), "statistics.*").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    hits = decontamination.benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal apart from white space."""
    return exact_dedup.text_groups(table(spark, data_dir, "documents")).drop("text_key")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _labels(spark, data_dir, "toxic", 5, 0))
    return docs.select("doc_id", held_out(5, 0).alias("held_out"),
                       toxicity.toxicity_score(model, "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold, and what was cut."""
    cut = substring_dedup.remove_repeated_passages(table(spark, data_dir, "documents"))
    removed = F.aggregate("removed_spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "text", "removed_spans", removed.alias("removed_bytes"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), words=4, percent=80).drop("text_key")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's token ids."""
    return docs.select("doc_id", F.explode(packing.text_pieces("text", tokenizer_path)).alias("p")).select("doc_id", "p.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 4096 tokens."""
    return packing.pack(document_pieces(table(spark, data_dir, "documents"), tokenizer_file()))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", html_extraction.extracted_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turn and loss digests of every conversation, read back from its formatted text."""
    written = chat.format_conversations(turns)
    return written.select("conv_id", chat.summary("formatted", "loss_spans").alias("s"),
                          F.length("formatted").cast("long").alias("formatted_chars")).select("conv_id", "s.*", "formatted_chars")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code, with its error and that of all embeddings of its label."""
    found = vector_codes.encode_vectors(table(spark, data_dir, "embeddings"), "embedding", ["vec_id", "label"])
    codes = rows.materialised(found.codes)
    per_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    return (codes.join(broadcast_if_small(per_label), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the word use of every source departs from other sources and from its language."""
    return source_audit.source_divergence(table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of what is written in full, and all spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = personal_data.personal_data(table(spark, data_dir, "documents"))
    kinds = F.transform("written", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("written")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("written", "revealed"))).alias("spans"))
