"""Text quality from a sparse ensemble of readable rules.

Simple statistics describe each text.  Shallow trees fitted to labelled texts
propose rules: every path from a root to a node is a conjunction of thresholds
on the statistics.  Lasso logistic regression then weighs the rules and sets
most weights to zero.  The surviving rules are compiled to Spark column
expressions, so a model can be read, stored and applied as plain SQL.

Fitting uses at most ``max_rows`` labelled texts; scoring reads every text in
full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.textbytes import SpanHashes, byte_table, mix, rows_of, spans, text_blocks
from ledgerlens.llm.toxicity import sample_labelled

STATISTICS = ("words", "word_length", "upper_share", "symbol_share", "digit_share",
              "repeated_word_share", "distinct_word_share", "repeated_line_share")
_SPACE = byte_table(space=b" \t\n\v\f\r")
_UPPER = byte_table(upper=bytes(range(65, 91)))
_DIGIT = byte_table(digit=b"0123456789")
_SYMBOL = byte_table(symbol=bytes(b for b in range(33, 127) if not chr(b).isalnum()))
_LINE = ~byte_table(end=b"\n")


class Rule(NamedTuple):
    """A conjunction of (statistic, is_above, threshold) and its weight."""

    terms: tuple[tuple[str, bool, float], ...]
    weight: float


class QualityModel(NamedTuple):
    rules: list[Rule]
    intercept: float


def text_statistics(text: Column | str) -> Column:
    """A struct of the statistics of whole texts; all are 0 for NULL, empty and blank texts.

    Shares are of non-space bytes for upper case, symbols and digits, of words
    for repeated words (equal to the word before) and distinct words, and of
    non-empty lines for lines that occurred earlier in the text.
    """
    return F.arrow_udf(_statistics, "struct<" + ", ".join(f"{s}: double" for s in STATISTICS) + ">")(text)


def _statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = [np.zeros((0, len(STATISTICS)))]
        for block in text_blocks(texts):
            data, bounds, n = block.data, block.bounds, block.rows
            per_text = lambda member: np.diff(np.concatenate([[0], np.cumsum(member)])[bounds])
            solid = ~_SPACE[data]
            size = np.maximum(per_text(solid), 1)
            starts, ends = spans(solid, bounds)
            hashes = SpanHashes(data)
            word, row = hashes.of(starts, ends), rows_of(starts, bounds)
            words = np.bincount(row, minlength=n)
            again = np.flatnonzero((word[1:] == word[:-1]) & (row[1:] == row[:-1])) + 1
            line_starts, line_ends = spans(_LINE[data], bounds)
            line_row = rows_of(line_starts, bounds)
            lines = np.maximum(np.bincount(line_row, minlength=n), 1)
            parts.append(np.column_stack([
                words, size / np.maximum(words, 1), per_text(_UPPER[data]) / size,
                per_text(_SYMBOL[data]) / size, per_text(_DIGIT[data]) / size,
                np.bincount(row[again], minlength=n) / np.maximum(words, 1),
                _distinct_per_text(row, word, n) / np.maximum(words, 1),
                1 - _distinct_per_text(line_row, hashes.of(line_starts, line_ends), n) / lines]))
            parts[-1][words == 0] = 0
        table = np.concatenate(parts)
        yield pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in table.T], names=list(STATISTICS))


def _distinct_per_text(row: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    keys = np.unique(mix(value + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    return np.bincount(row[keys], minlength=n)


def _paths(node, path: tuple = ()) -> Iterator[tuple]:
    """The conditions that lead to each node below a tree's root."""
    if node.subtreeDepth() == 0:
        return
    split = node.split()
    name, threshold = STATISTICS[split.featureIndex()], float(split.threshold())
    for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
        here = (*path, (name, above, threshold))
        yield here
        yield from _paths(child, here)


def _holds(terms: tuple, statistics: Column) -> Column:
    tests = [statistics[name] > t if above else statistics[name] <= t for name, above, t in terms]
    return reduce(lambda a, b: a & b, tests)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, trees: int = 12,
                depth: int = 3, penalty: float = 0.002, seed: int = 7) -> QualityModel:
    """Fit rules on labelled texts; ``labels`` has columns doc_id and label (1: good).

    Without texts of both classes the model has no rules and always gives the
    class it has seen (0.5 without any).
    """
    sample = sample_labelled(docs, labels, max_rows).select("label", text_statistics("text").alias("s"))
    rows = sample.select("label", "s.*").toPandas()
    if rows["label"].nunique() < 2:
        return QualityModel([], 0.0 if rows.empty else 20.0 if rows["label"].iloc[0] == 1 else -20.0)
    stats = docs.sparkSession.createDataFrame(rows).coalesce(1)  # a bounded sample of numbers: one small task
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(stats)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird",
                                    subsamplingRate=0.7).fit(vectors)
    candidates = sorted({p for tree in forest._java_obj.trees() for p in _paths(tree.rootNode())})
    member = stats.select("label", F.struct(*STATISTICS).alias("s")).select(
        "label", *[_holds(terms, F.col("s")).cast("double").alias(f"r{i}") for i, terms in enumerate(candidates)])
    features = VectorAssembler(inputCols=member.columns[1:], outputCol="features").transform(member)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50, standardization=False).fit(features)
    rules = [Rule(terms, float(w)) for terms, w in zip(candidates, lasso.coefficients.toArray()) if w != 0]
    return QualityModel(rules, float(lasso.intercept))


def quality_score(model: QualityModel, statistics: Column) -> Column:
    """The probability that a text is good, from its statistics, as a column expression."""
    total = F.lit(model.intercept)
    for rule in model.rules:
        total += F.when(_holds(rule.terms, statistics), rule.weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))
