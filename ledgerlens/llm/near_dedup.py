"""Near-duplicate documents by bottom-k MinHash sketches.

A document is its set of distinct word shingles.  One hash function orders all
shingles, and a document's sketch is the k smallest hashes of its set, with k growing
with the set: as many as a similar document may lack, and some more.  So two similar
documents always share that many hashes of their sketches, and no link is lost.

1. Documents with equal sets form a class; only classes are compared.
2. Inverted lists of the sketched hashes show which are shared at all.  A class
   that shares fewer hashes with anyone than similar ones must drops out, and the
   others are listed under their rarest shared hashes only.
3. Each class is first compared with one hub, the class in its lists that has the
   most shingles in common with others.  In a large group of edited copies most
   join the hub's component this way.  The others are compared with classes of
   other components, but only where the required similarity is still possible:
   two classes either share a shingle that the hub lacks, and meet through it, or
   differ from the hub by so little that their sizes decide.  Where they must share
   several shingles outside the hub, they are looked for by the rarest of these.
4. The sketch of a pair's union rules out most pairs that are not similar; the others
   are confirmed by exact Jaccard similarity of the full sets.

The work thus follows the number of links found, not the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import keep_one_each, materialised, text_key
from ledgerlens.llm.shingles import shingle_sets
from ledgerlens.llm.textbytes import mix
from ledgerlens.operators.graph import connected_components
from ledgerlens.operators.joins import broadcast_if_small

# Sketches hold this many hashes, or one for so many shingles if that is more, beyond those that a similar set may lack.
SHARED_HASHES = 16
SHINGLES_PER_SHARED = 8
# Sketches keep this many leading bits of a hash.  Hashes that differ only beyond them may suggest a pair, but never hide one.
SKETCH_BITS = 40


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    bounds = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))


def sketched(text: Column | str, words: int, percent: int) -> Column:
    """Struct of set_id (a hash of the whole set), n_shingles and sketch.

    A similar set lacks at most ``100 - percent`` percent of the shingles, so the smallest
    hashes that both have are in both sketches, as many as the smaller set's sketch has beyond that.
    """
    @F.arrow_udf("struct<set_id: long, n_shingles: long, sketch: array<long>>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids, sizes, lowest = [], [], []
            for found in shingle_sets(texts, words):
                ids.append(mix(found ^ np.uint64(len(found))).sum(dtype=np.uint64))
                sizes.append(len(found))
                beyond = max(SHARED_HASHES, -(-len(found) // SHINGLES_PER_SHARED))
                lowest.append(found[:len(found) * (100 - percent) // 100 + beyond] >> np.uint64(64 - SKETCH_BITS))
            yield pa.StructArray.from_arrays(
                [pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(sizes, pa.int64()), _lists(lowest)],
                names=["set_id", "n_shingles", "sketch"])
    return sketch(text)


def _full_set(text: Column | str, words: int) -> Column:
    @F.arrow_udf("array<long>")
    def full(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _lists(list(shingle_sets(texts, words)))
    return full(text)


def _intersection(left: Column | str, right: Column | str) -> Column:
    """The number of common elements of two sorted sets."""
    @F.arrow_udf("int")
    def common(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([len(np.intersect1d(x.values.to_numpy(), y.values.to_numpy(), assume_unique=True))
                         for x, y in zip(a, b)], pa.int32())
    return common(left, right)


def _without(left: Column | str, right: Column | str) -> Column:
    """What the first of two sorted sets has and the second lacks, sorted."""
    @F.arrow_udf("array<long>")
    def rest(a: pa.Array, b: pa.Array) -> pa.Array:
        return _lists([np.setdiff1d(*(s.values.to_numpy().view(np.uint64) for s in pair), assume_unique=True) for pair in zip(a, b)])
    return rest(left, right)


def _similar(left: Column, right: Column, percent: int) -> Column:
    """Whether two full sets reach the similarity; their lowest hashes rule out most that do not."""
    @F.arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in batches:
            out = np.zeros(len(a), dtype=bool)
            for i in range(len(a)):
                x, y = (s[i].values.to_numpy(zero_copy_only=False).view(np.uint64) for s in (a, b))
                # Similar sets differ by no more shingles than this, be it among the lowest or all.
                different = (100 - percent) * (len(x) + len(y)) // (100 + percent)
                lowest = different + SHARED_HASHES
                copies = np.unique(np.concatenate([x[:lowest], y[:lowest]]), return_counts=True)[1]
                if np.count_nonzero(copies[:lowest] == 1) <= different:
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    out[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield pa.array(out)
    return similar(left, right)


def _shared_hashes(sketches: DataFrame, percent: int) -> DataFrame:
    """(hash, set_id): each class under its rarest hashes that occur in other classes.

    ``sketches`` has them as column s and may hold a class several times.  Each hash is shuffled once, and only shared ones again.
    A class needs a number of sketched hashes in common with a partner.  So it drops
    out with fewer shared hashes than that, and otherwise at least one of its
    rarest ones, leaving out all but the needed number, is the partner's too.
    """
    holders = Window.partitionBy("hash")
    # Unpacked in a step before this one, every text would be sketched a second time, just to see whether its sketch is empty.
    values = sketches.select("s.set_id", "s.n_shingles", F.explode("s.sketch").alias("hash")).withColumns({
        "n": F.count(F.lit(1)).over(holders), "low": F.min("set_id").over(holders), "high": F.max("set_id").over(holders)})
    own = values.where("low < high").drop("low", "high").repartition("set_id").dropDuplicates(["set_id", "hash"])
    mine = Window.partitionBy("set_id")
    # A partner has at least ``percent`` percent as many shingles, and its sketch grows with them.
    least = F.col("n_shingles") * percent / 100
    needed = F.least(F.ceil(least), F.greatest(F.floor(least / SHINGLES_PER_SHARED), F.lit(SHARED_HASHES)))
    return (own.withColumn("total", F.count(F.lit(1)).over(mine))
            .withColumn("place", F.row_number().over(mine.orderBy("n", "hash")))
            .where(F.col("place") <= F.col("total") - needed + 1).select("hash", "set_id"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, component_id, kept.

    Documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their
    sets of ``words``-word shingles; ``component_id`` is the smallest doc_id that
    links lead to.  Documents without words (also NULL) are linked with nothing.
    """
    keyed = docs.select("doc_id", text_key().alias("text_key"), sketched("text", words, percent).alias("s"))
    rows = materialised(keyed.select("doc_id", "text_key", "s.set_id", "s.n_shingles"))
    worded = rows.where(F.col("n_shingles") > 0)
    classes = worded.groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.min("text_key").alias("text_key"))
    # Sketches take far more room than time, so they are made again and never stored.
    listed = materialised(_shared_hashes(docs.select(sketched("text", words, percent).alias("s")), percent))

    # The full sets of the classes that may have a partner.
    chosen = listed.select("set_id").distinct().join(classes, "set_id").select("set_id", F.col("text_key").alias("_key"))
    sets = materialised(docs.select("text", text_key().alias("_key")).join(broadcast_if_small(chosen), "_key")
                        .select("set_id", "text").dropDuplicates(["set_id"])
                        .select("set_id", _full_set("text", words).alias("members")))
    elements = sets.select("set_id", F.size("members").alias("size"), F.explode("members").alias("element"))
    common = elements.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("element"))).where("n > 1")
    facts = materialised(common.groupBy("set_id", "size").agg(F.count(F.lit(1)).alias("shared"))
                         .where(100 * F.col("shared") >= percent * F.col("size")))
    members = materialised(listed.join(facts, "set_id"))

    # Each class meets one hub, the most central class in any of its lists.
    centre = F.struct((F.col("shared") / F.col("size")).alias("closeness"), "size", "set_id")
    centres = materialised(members.groupBy("hash").agg(F.max(centre).alias("centre")))
    hubs = materialised(members.join(centres, "hash").groupBy("set_id").agg(F.max("centre")["set_id"].alias("hub")))
    # What a class lacks from its hub and adds to it is mostly much less than its set.
    met = materialised(_with_both(hubs, sets.select("set_id", "members"), "set_id", "hub").select(
        "set_id", "hub", F.size("x.members").alias("size"), F.size("y.members").alias("hub_size"),
        _without("y.members", "x.members").alias("lacks"), _without("x.members", "y.members").alias("adds")))
    met = met.withColumn("outside", F.size("adds")).withColumn("both", F.col("size") - F.col("outside"))
    nodes = met.select(F.col("set_id").alias("node"))
    linked = 100 * F.col("both") >= percent * (F.col("outside") + F.col("hub_size"))
    links = materialised(met.where(linked).select(F.col("set_id").alias("a"), F.col("hub").alias("b")))
    component = connected_components(links, nodes)

    # What the hubs left apart: classes of different components, whether linked to their hubs or not.
    placed = met.withColumn("apart", ~linked).join(component.withColumnRenamed("node", "set_id"), "set_id").join(
        facts.select("set_id", "shared"), "set_id").select("set_id", "hub", "size", "shared", "outside", "apart", "component")
    placed = materialised(placed)
    near_hub = _pairs_apart(_mixed_lists(members.select("hash", "set_id").join(placed, "set_id")), "hash",
                            _may_reach(percent) & ((F.col("x.hub") != F.col("y.hub")) | _may_meet_in_hub(percent)), F.col("minor"))
    unsettled = placed.join(broadcast_if_small(placed.where("apart").select("hub").distinct()), "hub", "left_semi")
    own = met.select("set_id", "adds").join(unsettled, "set_id").withColumn("element", F.explode("adds")).drop("adds")
    off_hub = _pairs_apart(_rarest_first(own, placed, percent), "element",
                           (F.col("x.hub") == F.col("y.hub")) & _may_reach(percent) & _may_meet_outside(percent), F.col("apart") & F.col("chosen"))
    rest = materialised(near_hub.unionByName(off_hub).distinct())
    # Classes of one hub are compared by their differences from it.
    close = _with_both(rest.where("same_hub"), met.select("set_id", "hub_size", "lacks", "adds"), "a", "b")
    lacking, adding = F.size("x.lacks") + F.size("y.lacks"), F.size("x.adds") + F.size("y.adds")
    both = F.col("x.hub_size") - lacking + F.col("shared")
    shared = _intersection("x.lacks", "y.lacks") + _intersection("x.adds", "y.adds")
    close = close.withColumn("shared", shared).where((100 + percent) * both >= percent * (2 * F.col("x.hub_size") - lacking + adding))
    far = _with_both(rest.where("NOT same_hub"), sets.select("set_id", "members"), "a", "b").where(
        _similar(F.col("x.members"), F.col("y.members"), percent))
    links = links.unionByName(materialised(close.select("a", "b").unionByName(far.select("a", "b"))))
    component = connected_components(links, nodes)

    smallest = (component.withColumnRenamed("node", "set_id").join(classes, "set_id")
                .groupBy("component").agg(F.min("doc_id").alias("component_id")))
    grouped_ids = component.join(smallest, "component").select(F.col("node").alias("set_id"), "component_id")
    copied = classes.where(F.col("copies") > 1).join(grouped_ids, "set_id", "left_anti").select(
        "set_id", F.col("doc_id").alias("component_id"))
    lookup = materialised(grouped_ids.unionByName(copied))
    found = rows.join(lookup, (rows["set_id"] == lookup["set_id"]) & (rows["n_shingles"] > 0), "left")
    component_id = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "text_key", "n_shingles", component_id.alias("component_id"),
                        component_id.eqNullSafe(F.col("doc_id")).alias("kept"))


def _rarest_first(own: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Shingles outside the hub that classes share, with those to look for partners by ``chosen``.

    A class and its partner share at most what it has in the hub.  What the similarity needs beyond that has to
    be shared outside, and of all ``others`` a class shares there, leaving out as many as
    needed but one still leaves one that the partner has.  So the most common are left out.
    """
    holders = Window.partitionBy("hub", "element")
    frequent = own.withColumns({"n": F.count(F.lit(1)).over(holders), "any": F.bool_or("apart").over(holders)}).where("n > 1 AND any")
    least = placed.groupBy("hub").agg(F.min("size").alias("least"))
    mine = Window.partitionBy("set_id")
    needed = F.ceil(percent * (F.col("size") + F.col("least")) / (100 + percent)) - (F.col("size") - F.col("outside"))
    return (frequent.join(broadcast_if_small(least), "hub")
            .withColumn("others", F.count(F.lit(1)).over(mine))
            .withColumn("place", F.row_number().over(mine.orderBy("n", "element")))
            .withColumn("chosen", F.col("place") <= F.col("others") - F.greatest(needed, F.lit(1)) + 1))


def _mixed_lists(listed: DataFrame) -> DataFrame:
    """The lists with classes of several components; ``minor`` marks all outside the one with most classes.

    Of two classes in different components at least one is marked, so a large
    component is never compared with itself.
    """
    parts = listed.groupBy("hash", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = parts.groupBy("hash").agg(F.max(F.struct("n", "component"))["component"].alias("major"), F.count(F.lit(1)).alias("parts"))
    return listed.join(mixed.where("parts > 1").drop("parts"), "hash").withColumn("minor", F.col("component") != F.col("major")).drop("major")


def _pairs_apart(rows: DataFrame, key: str, possible: Column, seeking: Column) -> DataFrame:
    """Pairs (a, b, same_hub) in different components that share a key, one of them ``seeking`` by it."""
    rows = materialised(rows)
    pairs = rows.where(seeking).alias("x").join(
        rows.alias("y"), (F.col(f"x.{key}") == F.col(f"y.{key}")) & (F.col("x.component") != F.col("y.component")) & possible)
    return pairs.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"),
                        (F.col("x.hub") == F.col("y.hub")).alias("same_hub"))


def _may_meet_outside(percent: int) -> Column:
    """Whether x and y can reach the similarity with all they may share in and outside their hub."""
    inside = F.least(F.col("x.size") - F.col("x.outside"), F.col("y.size") - F.col("y.outside"))
    return (100 + percent) * (inside + F.least("x.others", "y.others")) >= percent * (F.col("x.size") + F.col("y.size"))


def _may_reach(percent: int) -> Column:
    """Whether x and y can reach the similarity, given their sizes and shared shingles.

    Their intersection is at most the smaller number of shared shingles, and must be
    at least percent / (100 + percent) of both sizes together.
    """
    return (100 + percent) * F.least("x.shared", "y.shared") >= percent * (F.col("x.size") + F.col("y.size"))


def _may_meet_in_hub(percent: int) -> Column:
    """Whether x and y can reach the similarity with no common shingle outside their hub.

    Then neither may have more shingles outside the hub than outside the other.
    Pairs that do share such a shingle are found by it.
    """
    needed = percent * (F.col("x.size") + F.col("y.size"))
    return (((100 + percent) * (F.col("x.size") - F.col("x.outside")) >= needed)
            & ((100 + percent) * (F.col("y.size") - F.col("y.outside")) >= needed))


def _with_both(pairs: DataFrame, facts: DataFrame, a: str, b: str) -> DataFrame:
    """Pairs with what ``facts`` has of both classes, as structs x and y; only rows of paired classes are shuffled."""
    held = F.struct(*[c for c in facts.columns if c != "set_id"])
    second = broadcast_if_small(pairs.select(F.col(b).alias("set_id")).distinct())
    return (facts.select(F.col("set_id").alias(a), held.alias("x")).join(broadcast_if_small(pairs), a)
            .join(facts.join(second, "set_id", "left_semi").select(F.col("set_id").alias(b), held.alias("y")), b))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns."""
    return keep_one_each(docs, near_duplicates(docs, words, percent))
