"""Packing tokenised documents into training sequences of a fixed length.

Best-fit decreasing: the longest pieces come first, and each goes to the open
sequence with the least room that still fits it, found with a segment tree over
the possible amounts of room.  Which piece of a given length goes where does not
matter, so the driver packs the histogram of lengths, which has at most
``capacity`` entries however large the corpus is.  Its plan places whole runs of
equal pieces; every piece then looks up its own place.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import materialised
from ledgerlens.operators.joins import broadcast_if_small

END_OF_DOCUMENT = 1
_END = "\n"  # stands for the end of a document among its words
_CACHED_WORDS = 500_000
_TEXTS_AT_ONCE = 200
# Characters that may follow a word's letters; those of special tokens are left out.
_MARKS = ".,!?;:*%#&$)\"'"


def _is_letters(word: str) -> bool:
    """Whether the tokenizer, which lower-cases first, sees nothing but letters."""
    return word.lower().isalpha()


class _WordTokens:
    """Token ids by word.  Words repeat a lot, and this tokenizer never joins across white space.

    ``known`` numbers the words; word i has the ids ``ids[starts[i]:starts[i + 1]]``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])

    def _add_each(self, words: list[str]) -> None:
        """Encode words of any kind one by one."""
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self._add(words, np.fromiter(chain.from_iterable(lists), np.int32), np.cumsum([len(x) for x in lists], dtype=np.int64))

    def _add_letters(self, words: list[str]) -> None:
        """Encode runs of letters in one call: each ends with its only word-ending token."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.int32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(words):
            self._add(words, ids, ends)
        else:
            self._add_each(words)

    def _laid_out(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered words end to end, and the bounds of each word."""
        begins, sizes = self.starts[words], self.starts[words + 1] - self.starts[words]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.arange(bounds[-1]) + np.repeat(begins - bounds[:-1], sizes)], bounds

    def learn(self, words: set[str]) -> None:
        """Encode new words; marks after letters are looked up apart, as the tokenizer parts them too."""
        parts = {w: w.rstrip(_MARKS) for w in words if not _is_letters(w)}
        marked = {w: letters for w, letters in parts.items() if _is_letters(letters)}
        self._add_letters(list((words - parts.keys()).union(marked.values()).difference(self.known)))
        tails = {w[len(letters):] for w, letters in marked.items()}
        self._add_each(list(tails.union(parts.keys() - marked.keys()).difference(self.known)))
        pairs = [self.known[p] for w, letters in marked.items() for p in (letters, w[len(letters):])]
        ids, bounds = self._laid_out(np.array(pairs, np.int64))
        self._add(list(marked), ids, bounds[2::2])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds) of the texts laid end to end, each closed by the end-of-document id."""
        if len(self.known) > _CACHED_WORDS:
            self.forget()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self.learn(set().union(*split).difference(self.known))
        if _END not in self.known:
            self._add([_END], np.array([END_OF_DOCUMENT], np.int32), np.array([1]))
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable((*row, _END) for row in split)), np.int64)
        ids, bounds = self._laid_out(words)
        return ids, bounds[np.cumsum([0, *[len(row) + 1 for row in split]])]


@lru_cache(maxsize=2)
def _word_tokens(path: str) -> _WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _WordTokens(path)


def _encoded(batches: Iterator[pa.Array], tokenizer_path: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, bounds) of a few texts at a time; the words learnt are dropped with the task that met them."""
    encoder = _word_tokens(tokenizer_path)
    try:
        for texts in batches:
            for first in range(0, len(texts), _TEXTS_AT_ONCE):
                yield encoder.encode(texts[first:first + _TEXTS_AT_ONCE].fill_null("").to_pylist())
    finally:
        encoder.forget()
        pa.default_memory_pool().release_unused()


def token_ids(text: Column | str, tokenizer_path: str) -> Column:
    """The ids of each whole text, ended by the end-of-document id; NULL reads as empty."""
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found, bounds in _encoded(batches, tokenizer_path):
            yield pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found))
    return ids(text)


def text_pieces(text: Column | str, tokenizer_path: str, capacity: int = 4096) -> Column:
    """The pieces of each text's ids (see ``token_ids``) as structs: piece, start, length, ids_crc32.

    Only texts longer than ``capacity`` are cut; the last piece may be shorter.
    The checksum is over the ids as little-endian unsigned 32-bit numbers.
    """
    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, bounds in _encoded(batches, tokenizer_path):
            yield _pieces(ids.astype("<u4"), bounds, capacity)
    return cut(text)


def _pieces(values: np.ndarray, bounds: np.ndarray, capacity: int) -> pa.ListArray:
    rows, sizes = [], []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        starts = range(begin, end, capacity)
        sizes.append(len(starts))
        rows += [(i, at - begin, min(end, at + capacity) - at, zlib.crc32(values[at:min(end, at + capacity)].tobytes()))
                 for i, at in enumerate(starts)]
    table = np.array(rows, dtype=np.int64).reshape(-1, 4)
    flat = pa.StructArray.from_arrays([pa.array(table[:, 0].astype(np.int32)), *[pa.array(table[:, i].copy()) for i in (1, 2, 3)]],
                                      names=["piece", "start", "length", "ids_crc32"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype(np.int32)), flat)


class _OpenSequences:
    """Open sequences by remaining room, with a segment tree to find the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _mark(self, room: int, filled: bool) -> None:
        node = room + self.leaves
        self.filled[node] = filled
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room, True)

    def tightest(self, size: int) -> int | None:
        """The smallest room of at least ``size`` that an open sequence has."""
        node = size + self.leaves
        while not self.filled[node]:
            while node % 2:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        return node - self.leaves

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        if not self.runs[room]:
            self._mark(room, False)
        return run


class Placement(NamedTuple):
    """Pieces of ``length`` ranked from ``rank`` on: ``per_sequence`` go into each sequence from
    ``sequence`` on, side by side from ``offset`` on."""

    length: int
    rank: int
    per_sequence: int
    sequence: int
    offset: int


def plan_packing(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Best-fit decreasing over (length: count), placing equal pieces as runs."""
    plan, free, opened = [], _OpenSequences(capacity), 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = free.tightest(length)
            if room is None:
                room, per = capacity, capacity // length
                first, count = opened, -(-left // per)
                opened += count
            else:
                per = room // length
                first, count = free.take(room)
            full = min(count, left // per)
            if full:
                plan.append(Placement(length, rank, per, first, capacity - room))
                free.add(room - per * length, first, full)
                rank, left = rank + full * per, left - full * per
            used = full
            if left and full < count:
                plan.append(Placement(length, rank, left, first + full, capacity - room))
                free.add(room - left * length, first + full, 1)
                used, left = full + 1, 0
            free.add(room, first + used, count - used)
    return plan


def pack(pieces: DataFrame, capacity: int = 4096, spread: int = 64) -> DataFrame:
    """Give every row of ``pieces`` (a ``length`` from 1 to ``capacity``) its sequence_id and offset.

    Rows are numbered within their length to look up their places; ``spread``
    buckets a length, so rows of one frequent length are numbered by many tasks.
    """
    pieces = materialised(pieces.drop("sequence_id", "offset").withColumn(
        "_bucket", F.pmod(F.monotonically_increasing_id(), F.lit(spread))))
    counts = materialised(pieces.groupBy("length", "_bucket").count())
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    plan = np.array(sorted(plan_packing(histogram, capacity)), dtype=np.int64).reshape(-1, 5)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        starts = (plan[:, 0] << 48) + plan[:, 1]
        for length, rank in batches:
            length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
            _, first, per, sequence, offset = plan[np.searchsorted(starts, (length << 48) + rank, side="right") - 1].T
            yield pa.StructArray.from_arrays(
                [pa.array(sequence + (rank - first) // per), pa.array(offset + (rank - first) % per * length)],
                names=["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("_bucket")) - 1
    ranked = pieces.withColumn("_within", within).join(broadcast_if_small(before), ["length", "_bucket"])
    placed = ranked.withColumn("_place", place("length", (F.col("_before") + F.col("_within")).cast("long")))
    kept = [c for c in pieces.columns if c != "_bucket"]
    return placed.select(*kept, "_place.*")
