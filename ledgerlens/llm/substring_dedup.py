"""Removing passages that repeat across documents, by content-defined chunking.

A gear rolling hash over the bytes decides where one chunk ends and the next begins:
wherever it is smaller than at all places nearby.  Chunks so vary in length, and equal
passages are chunked alike wherever they stand, whatever was inserted before them
and whether or not their words are spaced.  Chunks that an earlier document has are
anchors: each match is followed in that document's text to its true ends, and removed
if it is long enough.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import materialised, text_key
from ledgerlens.llm.textbytes import SpanHashes, mix, rows_of, text_blocks
from ledgerlens.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small

SPANS = "array<struct<start: int, end: int>>"
# Bytes that the rolling hash looks at.
GEAR_BYTES = 32
# Chunks are longer than this, about twice as long on average, and at most eight times.
SHORTEST_CHUNK = 24
LONGEST_CHUNK = 8 * SHORTEST_CHUNK
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_SPACE = b" \t\n\v\f\r"
# Bytes; unbroken strings beyond this are cut anywhere.
LONGEST_WORD = 64
# Bytes a word on average from which text has no spaced words to count.
UNSPACED = 20
# Runs, with the text around them, that may be copied to every executor.
BROADCAST_RUNS = 100_000


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the rolling hash ``h = (h << 1) + gear[byte]`` of the last 32 bytes."""
    h = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        h[width:] += h[:-width] << np.uint32(width)
    return h


def _cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The places inside texts whose hash is the smallest of all within ``SHORTEST_CHUNK`` bytes."""
    near = 2 * SHORTEST_CHUNK + 1
    if len(data) < near + GEAR_BYTES - 1:
        return np.zeros(0, np.int64)
    ahead = _gear_hashes(data)[GEAR_BYTES - 1:].astype(np.uint64)
    least = (ahead << np.uint64(32)) | np.arange(len(ahead), dtype=np.uint64)
    width = 1
    while width < near:
        step = min(width, near - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    middle = np.arange(len(least)) + SHORTEST_CHUNK
    left = (np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data)))[:len(least)]
    return middle[((least & np.uint64(0xFFFFFFFF)).astype(np.int64) == middle) & (left >= near + GEAR_BYTES - 1)]


def _chunk_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of all chunks but very short ones at the ends of texts."""
    starts = np.union1d(bounds[:-1][np.diff(bounds) > 0], _cuts(data, bounds)).astype(np.int64)
    ends = np.append(starts[1:], len(data))
    # Text that repeats after a few bytes has no cuts of its own.
    pieces = -(-(ends - starts) // LONGEST_CHUNK)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + piece * LONGEST_CHUNK
    ends = np.minimum(starts + LONGEST_CHUNK, np.repeat(ends, pieces))
    whole = ends - starts > SHORTEST_CHUNK
    return starts[whole], ends[whole]


def chunks(text: Column | str) -> Column:
    """The chunks of each text by byte position; ``again`` marks repeats inside the text."""
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _chunks(texts)
    return F.arrow_udf(found, "array<struct<at: int, length: int, digest: long, again: boolean>>")(text)


def _chunks(texts: pa.Array) -> pa.Array:
    columns, sizes = [[np.zeros(0, np.int64)] * 4], [np.zeros(1, np.int64)]
    for block in text_blocks(texts):
        starts, ends = _chunk_bounds(block.data, block.bounds)
        row = rows_of(starts, block.bounds)
        digest = SpanHashes(block.data).of(starts, ends)
        again = np.ones(len(starts), dtype=bool)
        again[np.unique(digest ^ mix(row + 1), return_index=True)[1]] = False
        columns.append([starts - block.bounds[row], ends - starts, digest.view(np.int64), again])
        sizes.append(np.bincount(row, minlength=block.rows))
    at, length, digest, again = (np.concatenate(c) for c in zip(*columns))
    rows = pa.StructArray.from_arrays(
        [pa.array(at.astype(np.int32)), pa.array(length.astype(np.int32)), pa.array(digest.astype(np.int64)),
         pa.array(again.astype(bool))], names=["at", "length", "digest", "again"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), rows)


def _joined(lists: pa.Array) -> pa.Array:
    """Joins chunks that follow each other, given by (at, length), to (start, length) runs."""
    out = []
    for places in lists:
        at, length = np.array(sorted((p["at"], p["length"]) for p in places.as_py()), dtype=np.int64).T
        gap = np.flatnonzero(at[1:] > (at + length)[:-1])
        starts, lasts = at[np.append(0, gap + 1)], np.append(gap, len(at) - 1)
        out.append([{"start": int(s), "length": int(e - s)} for s, e in zip(starts, (at + length)[lasts])])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))


def repeated_runs(docs: DataFrame, reach: int) -> DataFrame:
    """(doc_id, text_key, runs): parts of each text that other documents hold earlier.

    A passage belongs to the document with the smallest id; a NULL id owns nothing
    that another document has.  Repeats inside one document are left alone.  Each
    run comes with the owner's ``reach`` bytes before and after it.
    """
    found = docs.select("doc_id", text_key().alias("text_key"), F.explode(chunks("text")).alias("c")).select(
        "doc_id", "text_key", "c.*")
    # Each chunk is shuffled once, to where it meets all that are equal.
    first = F.min(F.when(F.col("doc_id").isNotNull() & ~F.col("again"), F.struct("doc_id", "text_key", "at")))
    owned = found.withColumn("first", first.over(Window.partitionBy("digest"))).select(
        "doc_id", "text_key", "at", "length", F.col("first.doc_id").alias("owner"), F.col("first.text_key").alias("owner_key"),
        F.col("first.at").alias("owner_at"))
    copied = owned.where(~F.col("doc_id").eqNullSafe(F.col("owner")))
    # No text has more repeated chunks than bytes, so their places fit a row as the text does.
    aligned = copied.groupBy("doc_id", "text_key", "owner", "owner_key", (F.col("owner_at") - F.col("at")).alias("shift")).agg(
        F.collect_set(F.struct("at", "length")).alias("places"))
    joined = F.arrow_udf(_joined, "array<struct<start: int, length: int>>")("places")
    runs = materialised(aligned.select("doc_id", "text_key", "owner", "owner_key", "shift", F.explode(joined).alias("r")).select(
        "doc_id", "text_key", "owner", "owner_key", (F.col("r.start") + F.col("shift")).alias("owner_start"), "r.*"))
    place = ["owner", "owner_key", "owner_start", "length"]
    around = materialised(_surroundings(docs, runs.select(place).distinct(), reach))
    return runs.join(broadcast_if_small(around, BROADCAST_RUNS), place).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "length", "before", "after")).alias("runs"))


def _surroundings(docs: DataFrame, places: DataFrame, reach: int) -> DataFrame:
    """``places`` with the ``reach`` bytes before and after each in its owner's text."""
    held = docs.select(F.col("doc_id").alias("owner"), text_key().alias("owner_key"), F.col("text").cast("binary").alias("raw"))
    begin, end = F.greatest(F.col("owner_start") - reach, F.lit(0)), F.col("owner_start") + F.col("length")
    return held.join(broadcast_if_small(materialised(places)), ["owner", "owner_key"]).select(
        *places.columns, F.substring("raw", begin + 1, F.col("owner_start") - begin).alias("before"),
        F.substring("raw", end + 1, F.lit(reach)).alias("after"))


def _common(a: bytes, b: bytes) -> int:
    """How many bytes a and b have in common from their beginning."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _in_word(raw: bytes, at: int) -> bool:
    """Whether a word goes on across ``at``; scripts from Thai onwards do not space their words."""
    around = raw[max(at - 4, 0):at].decode(errors="ignore")[-1:] + raw[at:at + 4].decode(errors="ignore")[:1]
    return len(around) == 2 and all(c < "\u0e00" and unicodedata.category(c)[0] in "LMN" for c in around)


def _edge(raw: bytes, at: int, step: int) -> int:
    """``at`` moved by ``step`` to the next whole character, and out of a word unless that is very long."""
    while at < len(raw) and raw[at] & 0xC0 == 0x80:
        at += step
    out = at
    while abs(out - at) <= LONGEST_WORD and (out < len(raw) and raw[out] & 0xC0 == 0x80 or _in_word(raw, out)):
        out += step
    return out if abs(out - at) <= LONGEST_WORD else at


def _whole_words(raw: bytes, start: int, end: int) -> tuple[int, int]:
    """The span without words that it holds only in part and without white space at its ends."""
    if start > 0:
        start = _edge(raw, start, 1)
        while start < end and raw[start] in _SPACE:
            start += 1
    if end < len(raw):
        end = _edge(raw, end, -1)
        while start < end and raw[end - 1] in _SPACE:
            end -= 1
    return start, end


def _long_enough(passage: bytes, min_words: int, min_bytes: int) -> bool:
    words = len(passage.split())
    return words >= min_words or len(passage) >= max(min_bytes, UNSPACED * words)


def _spans(raw: bytes, runs: list[dict], min_words: int, min_bytes: int) -> list[dict]:
    """The byte ranges of a text to remove: its runs followed to their ends, if long enough."""
    matches = []
    for run in runs:
        start, end = run["start"], run["start"] + run["length"]
        end += _common(raw[end:end + len(run["after"])], run["after"])
        start -= _common(raw[max(start - len(run["before"]), 0):start][::-1], run["before"][::-1])
        first, last = _whole_words(raw, start, end)
        if _long_enough(raw[first:last], min_words, min_bytes):
            matches.append((start, end))
    merged: list[list[int]] = []
    for start, end in sorted(matches):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    whole = [_whole_words(raw, start, end) for start, end in merged]
    return [{"start": start, "end": end} for start, end in whole if start < end]


def _without(min_words: int, min_bytes: int):
    """Cuts repeated passages out of texts; returns what is left and the ranges cut."""
    def without(texts: pa.Array, runs: pa.Array) -> pa.Array:
        left, gone = [], []
        for text, found in zip(texts, runs):
            if not found.is_valid:
                left.append(text.as_py())
                gone.append([])
                continue
            raw, kept, at = text.as_py().encode(), [], 0
            gone.append(_spans(raw, found.as_py(), min_words, min_bytes))
            for span in gone[-1]:
                kept.append(raw[at:span["start"]])
                at = span["end"]
            left.append(b"".join([*kept, raw[at:]]).decode())
        spans = pa.array(gone, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        return pa.StructArray.from_arrays([pa.array(left, pa.string()), spans], names=["text", "spans"])
    return without


def remove_repeated_passages(docs: DataFrame, min_words: int = 51, min_bytes: int = 160) -> DataFrame:
    """All documents and columns, with repeated passages cut out of ``text``.

    Adds ``removed_spans``, the byte ranges cut from the original text (empty for
    most).  A long enough text that repeats elsewhere as a whole becomes empty; NULL stays
    NULL.
    A passage is long enough with ``min_words`` words, or where words are not spaced,
    with ``min_bytes`` bytes.  An input column called ``removed_spans`` is replaced.
    """
    # Words and the spaces between them rarely take more than eight bytes each.
    runs = materialised(repeated_runs(docs, max(8 * min_words, min_bytes))).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("runs").alias("_runs"))
    docs, same = docs.drop("removed_spans"), F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key"))
    cut = F.arrow_udf(_without(min_words, min_bytes), f"struct<text: string, spans: {SPANS}>")("text", "_runs")

    def without_runs(some: DataFrame) -> DataFrame:
        return (some.join(runs, same, "left").drop("_id", "_key").withColumn("_cut", cut).withColumn("text", F.col("_cut.text"))
                .withColumn("removed_spans", F.col("_cut.spans")).drop("_runs", "_cut"))

    if runs.limit(BROADCAST_ROW_LIMIT + 1).count() > BROADCAST_ROW_LIMIT:
        return without_runs(docs)
    # Only texts with runs are shuffled to these; all others stay where they are.
    named = F.broadcast(runs.select("_id", "_key"))
    untouched = docs.join(named, same, "left_anti").withColumn("removed_spans", F.array().cast(SPANS))
    return without_runs(docs.join(named, same, "left_semi")).unionByName(untouched)
