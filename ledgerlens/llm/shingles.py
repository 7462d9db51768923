"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerlens.llm.textbytes import (
    SpanHashes, byte_table, lower_ascii_table, mix, rows_of, spans, text_blocks)

_LOWER = lower_ascii_table()
_SPACE = byte_table(space=b" \t\n\v\f\r")


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    Words are separated by ASCII white space and compared with A-Z lower-cased.
    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for block in text_blocks(texts):
        data = _LOWER[block.data]
        starts, ends = spans(~_SPACE[data], block.bounds)
        words = SpanHashes(data).of(starts, ends)
        row = rows_of(starts, block.bounds)
        total = words * factors[0]
        for step in range(1, size):
            same = row[:-step] == row[step:]
            total[:-step] += np.where(same, words[step:] * factors[step], np.uint64(0))
        total = mix(total)
        first = np.searchsorted(row, np.arange(block.rows + 1))
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
            yield np.unique(total[begin:max(end - size + 1, min(begin + 1, end))])
