"""How far the word use of each source departs from that of its language.

Words are counted inside Arrow, batch by batch, and merged by Spark.  For every
word that a language keeps, all its sources' shares lie in one row; these columnar
shards yield what each pair of sources differs by in the words they share.  Words
that only one of a pair has, or neither, are settled from how many words have which
share, so that no list of all words times all sources is ever made.  All arithmetic
is on whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import materialised
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.ranking import top_k_per_group

# Everything but ASCII letters and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Shares of words are whole numbers of this fraction.
WHOLE = 1_000_000_000
# Text whose words are held at once; only a single longer text exceeds it.
TEXT_BYTES = 1 << 23


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch as runs of rows with about TEXT_BYTES of text each."""
    size = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))])
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(size, size[at] + TEXT_BYTES, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs): occurrences and documents of each word in a run of rows."""
    for batch in batches:
        for part in _slices(batch):
            words = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), SEPARATORS)
            flat = pc.list_flatten(words)
            found = pa.table({"doc": pc.list_parent_indices(words), "term": flat.dictionary_encode()}).filter(pc.not_equal(flat, ""))
            per_doc = found.group_by(["doc", "term"]).aggregate([([], "count_all")])
            grouped = pa.table({"lang": part.column("lang").take(per_doc["doc"].combine_chunks()),
                                "source": part.column("source").take(per_doc["doc"].combine_chunks()),
                                "term": per_doc["term"], "n": per_doc["count_all"]})
            counts = grouped.group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("n", "count")])
            counts = counts.set_column(2, "term", pc.cast(counts["term"], pa.string()))
            yield from counts.rename_columns(["lang", "source", "term", "n", "docs"]).combine_chunks().to_batches()


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and pair of sources, what the words that both have add to their divergence.

    Each row is a word with its ``shares``: source, p, and ``rest``, the share of a word that
    the source lacks.  The amounts counted for one source having the word alone are taken back.
    """
    for batch in batches:
        lists = batch.column("shares")
        source, p, rest = lists.flatten().flatten()
        names, lang = source.dictionary_encode(), batch.column("lang").dictionary_encode()
        p, rest, code = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (p, rest, names.indices))
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        row, width = np.repeat(np.arange(len(sizes)), sizes), len(names.dictionary)
        key = lang.indices.to_numpy(zero_copy_only=False).astype(np.int64)[row] * width + code
        keys, sums = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for step in range(1, int(sizes.max(initial=0))):
            left = np.flatnonzero(row[:-step] == row[step:])
            for a, b in ((left, left + step), (left + step, left)):
                extra = _departure(p[a], p[b]) - _departure(p[a], rest[b]) - _departure(rest[a], p[b]) + _departure(rest[a], rest[b])
                pair, at = np.unique(key[a] * width + code[b], return_inverse=True)
                total = np.zeros(len(pair), np.int64)
                np.add.at(total, at, extra)
                keys.append(pair)
                sums.append(total)
        pair = np.concatenate(keys)
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(pair // width ** 2)), names.dictionary.take(pa.array(pair // width % width)),
             names.dictionary.take(pa.array(pair % width)), pa.array(np.concatenate(sums))], names=["lang", "source", "item", "value"])


def _departure(p, q):
    """floor((p - q)^2 / q), for NumPy arrays or Spark columns."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), q)
    return (p - q) ** 2 // q


def _share(count: Column, total: str, terms: str) -> Column:
    """1 + floor(WHOLE * (count + 1) / (total + terms)); decimals keep it exact for any count."""
    part = (count + 1).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return 1 + F.call_function("div", part, (F.col(total) + F.col(terms)).cast("decimal(20,0)"))


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): where the words of sources depart from each other.

    A language keeps the words that at least ``min_docs`` of its documents have.  In
    part ``pair``, ``value`` is the divergence of a source from another one of its
    language over all kept words.  Part ``term`` has the ``top`` words that a source
    uses more than its language does.  NULL texts, languages and sources read as
    empty; a source without words still takes part, repeated rows count as documents
    of their own, and values are 0 in a language that keeps no word.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = texts.mapInArrow(_word_counts, "lang: string, source: string, term: string, n: long, docs: long")
    counts = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # A word has at most one count a source.
    kept = materialised(counts.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= min_docs).drop("docs"))
    langs = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    used = kept.select("lang", "term", "lang_n", F.inline("counts"))

    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("own"))
    groups = texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = materialised(groups.withColumn("rest", F.when(F.col("terms") > 0, _share(F.lit(0), "total", "terms"))))
    shares = used.join(broadcast_if_small(groups.drop("own")), ["lang", "source"]).select(
        "lang", "source", "term", "rest", _share(F.col("n"), "total", "terms").alias("p"),
        _share(F.col("lang_n"), "lang_total", "terms").alias("q"))

    rising = shares.where(F.col("p") > F.col("q")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _departure(F.col("p"), F.col("q")).alias("value"))
    order = (F.desc("value"), F.asc("item"))
    terms = top_k_per_group(rising, ["lang", "source"], order, top, spread=["item"])
    pairs = _pair_values(groups, shares).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
    return ranked.unionByName(terms)


def _pair_values(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, item, value) for all ordered pairs of sources of one language."""
    other = broadcast_if_small(groups.select("lang", *[F.col(c).alias(f"other_{c}") for c in ("source", "own", "rest")]))
    apart = F.col("source") != F.col("other_source")
    p, rest, other_rest = F.col("p"), F.col("rest"), F.col("other_rest")

    lacking = F.col("terms") - F.col("own") - F.col("other_own")  # words of neither; shared ones are settled by _together
    neither = groups.join(other, "lang").where(apart).select(
        "lang", "source", F.col("other_source").alias("item"), (lacking * _departure(rest, other_rest)).alias("value"))
    alike = shares.groupBy("lang", "source", "p").count().join(other, "lang").where(apart)
    one = alike.select("lang", F.inline(F.array(
        F.struct("source", F.col("other_source").alias("item"), (F.col("count") * _departure(p, other_rest)).alias("value")),
        F.struct(F.col("other_source").alias("source"), F.col("source").alias("item"),
                 (F.col("count") * _departure(other_rest, p)).alias("value")))))
    shards = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "rest")).alias("shares"))
    both = shards.select("lang", "shares").mapInArrow(_together, "lang: string, source: string, item: string, value: long")
    return neither.unionByName(one).unionByName(both).groupBy("lang", "source", "item").agg(
        F.coalesce(F.sum(F.col("value").cast("decimal(38,0)")), F.lit(0)).cast("long").alias("value"))
