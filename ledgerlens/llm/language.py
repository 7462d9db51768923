"""Language identification with bit-sliced Bloom filters over character n-grams.

One table of 64-bit masks serves all languages: bit l of an entry belongs to
the Bloom filter of language l.  Looking an n-gram up ANDs a few entries and
returns, as one mask, every language whose filter holds it.  A text's language
is the one with the most n-grams found, after removing the hits expected from
false positives at that filter's fill.

Each language's filter holds its most frequent n-grams, counted over a bounded
sample of its labelled texts.  Identification reads every text in full.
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
from ledgerlens.operators.ranking import top_k_per_group

GRAM_SIZES = (3, 4)
UNDETERMINED = "und"
_PROBES = 3
_TABLE_BITS = 18
_GAPS = np.arange(256, dtype=np.uint8)
_GAPS[[b for b in range(128) if not chr(b).isalpha()]] = 32


class LanguageFilters(NamedTuple):
    """Language names by bit, the shared mask table, and each filter's false-positive rate."""

    languages: list[str]
    masks: np.ndarray
    false_rates: np.ndarray


def _grams(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, hash) of all n-grams of each size, with everything but letters read as gaps."""
    return character_grams(Block(_GAPS[block.data], block.bounds), GRAM_SIZES)


def _slots(grams: np.ndarray, probe: int) -> np.ndarray:
    return ((grams >> np.uint64(probe * _TABLE_BITS)) & np.uint64((1 << _TABLE_BITS) - 1)).view(np.int64)


def fit_language_filters(docs: DataFrame, max_texts: int = 2_000, max_grams: int = 8_000) -> LanguageFilters:
    """Learn the filters from ``docs`` (text, lang); NULL languages are ignored.

    About ``max_texts`` texts of each language are used, chosen by the hash of
    their text, and its ``max_grams`` most frequent n-grams are kept.  Up to 64
    languages fit the mask; more raise an error.
    """
    known = docs.select("text", "lang").dropna()
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if len(languages) > 64:
        raise ValueError("at most 64 languages are supported")
    if not languages:
        return LanguageFilters([], np.zeros(1 << _TABLE_BITS, np.uint64), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, max_texts / sizes[lang]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = known.where(draw < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {lang: i for i, lang in enumerate(languages)}
        for batch in batches:
            lang, done = np.array([number[x] for x in batch.column("lang").to_pylist()], np.uint64), 0
            for block in text_blocks(pc.utf8_lower(batch.column("text"))):
                here = lang[done:done + block.rows]
                for rows, grams in _grams(block):
                    for bit in np.unique(here).tolist():
                        names, n = np.unique(grams[here[rows] == bit], return_counts=True)
                        yield pa.record_batch({"bit": np.full(len(names), bit, np.int32),
                                               "gram": names.view(np.int64), "n": n})
                done += block.rows

    counts = sample.mapInArrow(count, "bit int, gram long, n long").groupBy("bit", "gram").agg(F.sum("n").alias("n"))
    frequent = top_k_per_group(counts, ["bit"], [F.desc("n"), F.col("gram")], max_grams, spread=["gram"],
                               buckets=8).select("bit", "gram").toPandas()
    masks = np.zeros(1 << _TABLE_BITS, dtype=np.uint64)
    grams = frequent["gram"].to_numpy(np.int64).view(np.uint64)
    bits = np.uint64(1) << frequent["bit"].to_numpy(np.uint64)
    for probe in range(_PROBES):
        np.bitwise_or.at(masks, _slots(grams, probe), bits)
    fill = np.array([((masks >> np.uint64(i)) & np.uint64(1)).mean() for i in range(len(languages))])
    return LanguageFilters(languages, masks, fill ** _PROBES)


def language(filters: LanguageFilters, text: Column | str) -> Column:
    """A struct of ``lang`` and ``score`` for each text.

    The score is the share of the text's n-grams that the chosen filter holds,
    corrected for false positives.  Ties go to the first language by name.
    NULL texts and texts without a letter are ``und`` with score 0.
    """
    languages, masks, false_rates = filters

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*languages, UNDETERMINED], dtype=object)
        for texts in batches:
            chosen, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            for block in text_blocks(pc.utf8_lower(texts)):
                total, hits = np.zeros((block.rows, 1)), np.zeros((block.rows, max(len(languages), 1)))
                for rows, grams in _grams(block):
                    found = masks[_slots(grams, 0)]
                    for probe in range(1, _PROBES):
                        found &= masks[_slots(grams, probe)]
                    bounds = np.searchsorted(rows, np.arange(block.rows + 1))
                    total[:, 0] += np.diff(bounds)
                    for bit in range(len(languages)):
                        has = np.cumsum((found >> np.uint64(bit)) & np.uint64(1))
                        hits[:, bit] += np.diff(np.concatenate([[0], has])[bounds])
                shares = np.clip((hits / np.maximum(total, 1) - false_rates) / (1 - false_rates), 0, 1) if languages else hits
                chosen.append(shares.argmax(axis=1))
                scores.append(shares.max(axis=1))
            best, score = np.concatenate(chosen), np.concatenate(scores)
            unknown = ~lettered if languages else np.ones(len(best), bool)
            best[unknown], score[unknown] = len(languages), 0.0
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(score)], names=["lang", "score"])

    return identify(text)
