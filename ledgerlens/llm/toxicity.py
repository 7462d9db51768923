"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the distinct runs of four and five characters it
contains, lower-cased, with ASCII punctuation, digits and white space read as
one kind of gap.  Each feature is scaled by its naive Bayes log-count ratio, so
an n-gram's value says how much likelier toxic texts contain it; logistic
regression then weighs the scaled features.  Only n-grams whose frequency
differs clearly between the classes are kept, which bounds the model.

Fitting uses at most ``max_rows`` labelled texts, those with the smallest
hashed ids, so its cost does not grow with the corpus.  Scoring reads every
text in full.  NULL and empty texts have no features and score the intercept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.textbytes import Block, character_grams, text_blocks

GRAM_SIZES = (4, 5)
_GRAM_BITS = np.uint64(48)  # of an n-gram's hash; the rest of a sort key holds the text's place in its block
_FILTER_BITS = np.uint64(20)
_GAPS = np.arange(256, dtype=np.uint8)
_GAPS[[b for b in range(128) if not chr(b).isalpha()]] = 32


class ToxicityModel(NamedTuple):
    """Weights by n-gram hash, in ascending hash order, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def _grams(texts: pa.Array):
    """Per block: number of texts, and the (text, n-gram hash) pairs, repeats included."""
    for block in text_blocks(pc.utf8_lower(texts)):
        pairs = list(character_grams(Block(_GAPS[block.data], block.bounds), GRAM_SIZES))
        rows = np.concatenate([r for r, _ in pairs] or [np.zeros(0, np.int64)])
        grams = np.concatenate([g for _, g in pairs] or [np.zeros(0, np.uint64)]) >> (np.uint64(64) - _GRAM_BITS)
        yield block.rows, rows, grams


def _distinct(rows: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique((rows.astype(np.uint64) << _GRAM_BITS) | grams.astype(np.uint64))
    return (keys >> _GRAM_BITS).astype(np.int64), keys & ((np.uint64(1) << _GRAM_BITS) - np.uint64(1))


class _Lookup:
    """Finds the positions of known n-grams; a bitmap turns most others away first."""

    def __init__(self, grams: np.ndarray):
        self.grams = grams
        self.maybe = np.zeros(1 << int(_FILTER_BITS), dtype=bool)
        self.maybe[grams >> (_GRAM_BITS - _FILTER_BITS)] = True

    def hits(self, rows: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, position of the n-gram in the model)."""
        if len(self.grams) == 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        near = np.flatnonzero(self.maybe[grams >> (_GRAM_BITS - _FILTER_BITS)])
        rows, grams = rows[near], grams[near]
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[at] == grams
        rows, at = _distinct(rows[known], at[known])
        return rows, at.astype(np.int64)


def sample_labelled(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled ids, those with the smallest hashes.

    ``labels`` has columns doc_id and label; rows with a NULL in either are
    ignored, and an id labelled twice counts as 1 if any of its labels is 1.
    The chosen ids are few enough to broadcast.
    """
    chosen = (labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
              .agg(F.max(F.col("label").cast("int")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000,
                 max_features: int = 4_000, min_score: float = 5.0) -> ToxicityModel:
    """Fit on labelled texts; ``labels`` has columns doc_id and label (1: toxic).

    N-grams are kept when their document frequencies differ between the classes
    by at least ``min_score`` standard errors; of those, the ``max_features``
    strongest.  Without texts of both classes the model has no features.
    """
    sample = sample_labelled(docs, labels, max_rows)

    def count(batches):
        for batch in batches:
            label, done = batch.column("label").to_numpy(zero_copy_only=False), 0
            for n, rows, grams in _grams(batch.column("text")):
                rows, grams = _distinct(rows, grams)
                toxic = label[done:done + n][rows] == 1
                done += n
                for kind, members in ((1, grams[toxic]), (0, grams[~toxic])):
                    names, number = np.unique(members, return_counts=True)
                    yield pa.record_batch({"gram": names.view(np.int64), "toxic": number * kind, "total": number})

    classes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic_docs, clean_docs = classes.get(1, 0), classes.get(0, 0)
    if not toxic_docs or not clean_docs:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 20.0 if toxic_docs else -20.0)
    docs_all = toxic_docs + clean_docs
    counts = (sample.mapInArrow(count, "gram long, toxic long, total long")
              .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total")))
    share = F.col("total") / docs_all
    error = F.sqrt(share * (1 - share) * (1 / toxic_docs + 1 / clean_docs))
    counts = counts.withColumn("score", F.when(error > 0, F.abs(
        F.col("toxic") / toxic_docs - (F.col("total") - F.col("toxic")) / clean_docs) / error))
    top = (counts.where(F.col("score") >= min_score)
           .orderBy(F.desc("score"), "gram").limit(max_features).toPandas())
    grams = top["gram"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(grams)
    grams = grams[order]
    toxic = top["toxic"].to_numpy(dtype=float)[order]
    clean = top["total"].to_numpy(dtype=float)[order] - toxic
    ratios = np.log((toxic + 1) / (toxic_docs + 2)) - np.log((clean + 1) / (clean_docs + 2))

    def features(batches):
        lookup = _Lookup(grams)
        for batch in batches:
            label, done = batch.column("label").to_numpy(zero_copy_only=False), 0
            for n, rows, found in _grams(batch.column("text")):
                rows, at = lookup.hits(rows, found)
                bounds = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
                yield pa.record_batch({
                    "label": pa.array(label[done:done + n].astype(np.int32)),
                    "at": pa.ListArray.from_arrays(pa.array(bounds), pa.array(at.astype(np.int32)))})
                done += n

    rows = sample.mapInArrow(features, "label int, at array<int>").toPandas()
    weights, intercept = _fit_logistic(rows["at"].tolist(), rows["label"].to_numpy(dtype=float), ratios)
    return ToxicityModel(grams, weights * ratios, intercept)


def _fit_logistic(at: list[np.ndarray], label: np.ndarray, ratios: np.ndarray,
                  penalty: float = 1e-4, steps: int = 200) -> tuple[np.ndarray, float]:
    """L2-penalised logistic regression by accelerated gradient descent."""
    n = len(at)
    row = np.repeat(np.arange(n), [len(a) for a in at])
    col = np.concatenate([*at, np.zeros(0)]).astype(np.int64)
    value = ratios[col]

    def forward(w: np.ndarray, b: float) -> np.ndarray:
        return np.bincount(row, weights=value * w[col], minlength=n) + b

    def backward(z: np.ndarray) -> tuple[np.ndarray, float]:
        return np.bincount(col, weights=value * z[row], minlength=len(ratios)) / n, z.mean()

    direction, curvature = (np.ones(len(ratios)), 1.0), 1.0
    for _ in range(20):  # largest curvature of the loss, which sets the step length
        direction = backward(forward(*direction))
        curvature = np.sqrt((direction[0] ** 2).sum() + direction[1] ** 2)
        direction = (direction[0] / curvature, direction[1] / curvature)
    rate = 1 / (0.3 * curvature + penalty)
    now = ahead = (np.zeros(len(ratios)), 0.0)
    for step in range(steps):
        miss = 1 / (1 + np.exp(-np.clip(forward(*ahead), -50, 50))) - label
        slope_w, slope_b = backward(miss)
        new = (ahead[0] - rate * (slope_w + penalty * ahead[0]), ahead[1] - rate * slope_b)
        pull = step / (step + 3)
        ahead = (new[0] + pull * (new[0] - now[0]), new[1] + pull * (new[1] - now[1]))
        now = new
    return now[0], float(now[1])


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """The probability that a text is toxic, for whole texts of any length."""
    grams, weights, intercept = model

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = _Lookup(grams)
        for texts in batches:
            parts = []
            for n, rows, found in _grams(texts):
                rows, at = lookup.hits(rows, found)
                z = np.bincount(rows, weights=weights[at], minlength=n) + intercept
                parts.append(1 / (1 + np.exp(-np.clip(z, -50, 50))))
            yield pa.array(np.concatenate([*parts, np.zeros(0)]))

    return score(text)
