"""Short codes for embedding vectors.

Every vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in a codebook of its own.  The codebooks are fitted by Lloyd's
algorithm on whole numbers, so results do not depend on how rows are spread.

Each block of rows gets one cover tree per part.  A node covers a run of points
that lie within its radius of its centre; its children halve that radius.  Where
one codebook entry is nearer to a node's centre than any other by more than twice
the radius, it is the nearest for the whole run, and cumulative sums give the run's
contribution at once.  Only ambiguous nodes are opened, down to single points.
The trees are built once and serve every round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.rows import materialised

# Components are compared as whole numbers of this fraction.
STEPS = 256
# Runs of at most so many points are compared point by point.
LEAF_POINTS = 8
# Vector components in one tree; larger batches of rows get several trees.
BLOCK_VALUES = 1 << 20
# Points compared with a codebook at once.
POINTS_AT_ONCE = 1 << 14


def is_usable(vector: Column | str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def _whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors as rows of whole numbers; their exact distances must fit a double."""
    lengths = np.unique(np.diff(vectors.offsets.to_numpy()))
    if len(lengths) > 1 or lengths[0] % parts:
        raise ValueError(f"vectors must all have one length, a multiple of {parts}; found {lengths.tolist()}")
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
    if len(values) and 4 * (lengths[0] // parts) * np.abs(values).max() ** 2 >= 2.0 ** 53:
        raise ValueError("vector components are too large to compare exactly; scale the vectors first")
    return values.astype(np.int64).reshape(len(vectors), lengths[0])


class _Trees(NamedTuple):
    """The cover trees of all parts of one block, as runs of points in tree order.

    Point i of part p lies at ``p * rows + i`` before ordering; ``order`` leads
    from a place in tree order back to there.  A run's centre is its first point.
    Runs are listed level by level; those of one level ascend and do not overlap.
    """

    order: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray
    levels: np.ndarray


def _reach(points: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The largest squared distance in each run from its first point."""
    away = ((points - np.repeat(points[starts], sizes, axis=0)) ** 2).sum(axis=1)
    return np.maximum.reduceat(away, starts)


def _split(points: np.ndarray, starts: np.ndarray, sizes: np.ndarray, within: np.ndarray) -> np.ndarray:
    """The child that each point of the given runs joins, numbered within its run.

    The first point left in a run becomes a centre and takes all that are ``within`` its reach,
    until no point is left.  Centres of one run are thus further apart than that.
    """
    run, child = np.repeat(np.arange(len(starts)), sizes), np.zeros(len(points), np.int64)
    left, number = np.arange(len(points)), 0
    while len(left):
        held = run[left]
        first = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
        centres = np.repeat(left[first], np.diff(np.append(first, len(left))))
        near = ((points[left] - points[centres]) ** 2).sum(axis=1) <= within[held]
        child[left[near]] = number
        left, number = left[~near], number + 1
    return child


def _grown(vectors: np.ndarray, parts: int) -> _Trees:
    rows = len(vectors)
    points = np.concatenate(np.split(vectors, parts, axis=1))
    order = np.arange(len(points))
    starts, sizes = np.arange(parts) * rows, np.full(parts, rows)
    levels = []
    while len(starts):
        if levels:
            runs = np.concatenate([np.arange(s, s + n) for s, n in zip(starts.tolist(), sizes.tolist())])
            local = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            reach = _reach(points[runs], local, sizes)
        else:
            runs, local, reach = order.copy(), starts, _reach(points, starts, sizes)
        levels.append((starts, starts + sizes, np.sqrt(reach.astype(np.float64))))
        open_ = (sizes > LEAF_POINTS) & (reach > 0)
        runs = runs[np.repeat(open_, sizes)]
        starts, sizes, reach = starts[open_], sizes[open_], reach[open_]
        if not len(starts):
            break
        local = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        child = _split(points[runs], local, sizes, reach / 4)
        run = np.repeat(np.arange(len(starts)), sizes)
        by_child = np.lexsort((child, run))  # stable, so each child begins with its centre
        order[runs], points[runs] = order[runs[by_child]], points[runs[by_child]]
        run, child = run[by_child], child[by_child]
        begins = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (child[1:] != child[:-1])))
        starts, sizes = runs[begins], np.diff(np.append(begins, len(runs)))
    bounds = np.cumsum([0, *[len(level[0]) for level in levels]])
    return _Trees(order, points, *[np.concatenate(x) for x in zip(*levels)], bounds)


def _two_nearest(points: np.ndarray, part: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest codebook entry of each point, the smallest in a tie, and the two least distances."""
    nearest, least, second = np.zeros(len(points), np.int64), np.zeros(len(points)), np.full(len(points), np.inf)
    edges = np.searchsorted(part, np.arange(len(codebooks) + 1))
    for p, entries in enumerate(codebooks.astype(np.float64)):
        for at in range(edges[p], edges[p + 1], POINTS_AT_ONCE):
            here = slice(at, min(at + POINTS_AT_ONCE, edges[p + 1]))
            mine = points[here].astype(np.float64)
            # All terms are whole numbers below 2^53, so these doubles are exact.
            away = (mine ** 2).sum(axis=1)[:, None] - 2 * mine @ entries.T + (entries ** 2).sum(axis=1)
            nearest[here] = away.argmin(axis=1)
            two = np.partition(away, 1, axis=1) if len(entries) > 1 else np.pad(away, ((0, 0), (0, 1)), constant_values=np.inf)
            least[here], second[here] = np.sqrt(two[:, 0]), np.sqrt(two[:, 1])
    return nearest, least, second


def _assigned(trees: _Trees, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, entries): runs of points in tree order with their nearest entry."""
    rows = len(trees.order) // len(codebooks)
    found, nodes = [], np.arange(trees.levels[1])
    for level in range(1, len(trees.levels)):
        starts, ends, radii = trees.starts[nodes], trees.ends[nodes], trees.radii[nodes]
        entry, least, second = _two_nearest(trees.points[starts], starts // rows, codebooks)
        whole = (second - least > 2 * radii + 1e-9 * second) | (radii == 0)
        found.append((starts[whole], ends[whole], entry[whole]))
        starts, ends = starts[~whole], ends[~whole]
        children = np.arange(*trees.levels[level:level + 2]) if level + 1 < len(trees.levels) else np.zeros(0, np.int64)
        first, last = (np.searchsorted(trees.starts[children], edge) for edge in (starts, ends))
        inner = first < last
        nodes = children[_ranges(first[inner], last[inner])]
        single = _ranges(starts[~inner], ends[~inner])
        found.append((single, single + 1, _two_nearest(trees.points[single], single // rows, codebooks)[0]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start to before its end, one range after another."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)])[:-1], sizes)


def _plant(parts: int):
    """Turns rows (row, vector) into blocks: their rows and cover trees."""
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            step = max(1, BLOCK_VALUES // max(1, len(batch.column(1)[0])))
            for at in range(0, batch.num_rows, step):
                rows, vectors = (c.slice(at, step) for c in batch.columns)
                trees = _grown(_whole_numbers(vectors, parts), parts)
                numbers = [pa.array([x.ravel()], pa.list_(pa.float64() if x.dtype == np.float64 else pa.int32())) for x in trees]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), *numbers], names=["rows", *trees._fields])
    return plant


def _trees_of(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, _Trees]]:
    for i in range(batch.num_rows):
        rows, *numbers = (batch.column(c)[i].values for c in range(batch.num_columns))
        trees = _Trees(*[x.to_numpy(zero_copy_only=False) for x in numbers])
        yield rows, trees._replace(points=trees.points.astype(np.int64).reshape(len(trees.order), -1))


def _contributions(codebooks: np.ndarray):
    """Per codebook entry, the sums of its points' components and, at place -1, their number."""
    parts, entries, width = codebooks.shape

    def contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros((parts * entries, width + 1), np.int64)
            for _, trees in _trees_of(batch):
                starts, ends, entry = _assigned(trees, codebooks)
                so_far = np.concatenate([np.zeros((1, width), np.int64), trees.points.cumsum(axis=0)])
                cell = starts // (len(trees.order) // parts) * entries + entry
                np.add.at(total, cell, np.column_stack([ends - starts, so_far[ends] - so_far[starts]]))
            cell, place = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array((place - 1).astype(np.int32)),
                                              pa.array(total[cell, place])], names=["cell", "place", "total"])
    return contributions


def _coded(codebooks: np.ndarray):
    """The code and the squared error of every vector."""
    parts = len(codebooks)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in _trees_of(batch):
                starts, ends, entry = _assigned(trees, codebooks)
                entries, errors = np.zeros(len(trees.order), np.uint8), np.zeros(len(trees.order), np.int64)
                place, entry = _ranges(starts, ends), np.repeat(entry, ends - starts)
                at = trees.order[place]
                entries[at] = entry
                errors[at] = ((trees.points[place] - codebooks[at // len(rows), entry]) ** 2).sum(axis=1)
                codes = [row.tobytes().hex() for row in entries.reshape(parts, -1).T]
                yield pa.RecordBatch.from_arrays([rows, pa.array(codes, pa.string()), pa.array(errors.reshape(parts, -1).sum(axis=0))],
                                                 names=["row", "code", "error"])
    return coded


class VectorCodes(NamedTuple):
    """``codes`` has the carried columns, code and error of every usable vector.

    ``codebooks[p, e]`` is entry e of part p, in whole numbers of 1/256.
    """

    codes: DataFrame
    codebooks: np.ndarray


def encode_vectors(vectors: DataFrame, vector_column: str, carried: list[str], parts: int = 16, entries: int = 64,
                   rounds: int = 2) -> VectorCodes:
    """Fit a codebook per part and encode every usable vector.

    The vectors that come first by the ``carried`` columns start the codebooks; with
    fewer vectors than ``entries`` (at most 256) there are as many entries as vectors.
    An entry that no part is nearest to stays as it is, and ties go to the lower entry.
    Vectors that are NULL or hold NULL or non-finite components are left out; repeated
    rows are encoded each time.  Vectors of different lengths raise an error.  ``code``
    has two hexadecimal digits a part, and ``error`` is the squared distance, in
    1/65536, between a vector and the entries that stand for it.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    usable = vectors.where(is_usable(vector_column)).select(F.struct(*carried).alias("row"), F.col(vector_column).alias("vector"))
    first = [r["vector"] for r in usable.orderBy("row", "vector").limit(entries).select("vector").collect()]
    row = usable.schema["row"].dataType.simpleString()
    codebooks = np.zeros((parts, 0, 0), np.int64)
    if first:
        codebooks = np.stack(np.split(_whole_numbers(pa.array(first, pa.list_(pa.float64())), parts), parts, axis=1))

    lists = ", ".join(f"{name}: array<{'double' if name == 'radii' else 'int'}>" for name in _Trees._fields)
    trees = materialised(usable.mapInArrow(_plant(parts), f"rows: array<{row}>, {lists}"))
    for _ in range(rounds):
        sums = trees.mapInArrow(_contributions(codebooks), "cell: int, place: int, total: long").groupBy("cell", "place").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        # One row per entry and component at most, however many vectors there are.
        totals = {(r["cell"], r["place"]): int(r["total"]) for r in sums.collect()}
        for cell in {cell for cell, _ in totals}:
            part, entry = divmod(cell, codebooks.shape[1])
            codebooks[part, entry] = [totals.get((cell, i), 0) // totals[cell, -1] for i in range(codebooks.shape[2])]
    coded = trees.mapInArrow(_coded(codebooks), f"row: {row}, code: string, error: long")
    return VectorCodes(coded.select("row.*", "code", "error"), codebooks)
