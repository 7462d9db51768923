"""Finding benchmark passages inside training texts.

Benchmark items are cut into windows of consecutive words, whose hashes form a
broadcast lookup.  Training texts are scanned window by window against it, and
a match counts only after the words themselves compare equal.  Everything runs
as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.rows import text_key, without_rows
from ledgerlens.operators.joins import BROADCAST_ROW_LIMIT

# Everything but digits, ASCII letters and non-ASCII characters separates words.
WORD_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised_words(text: Column | str) -> Column:
    """The words of a text with A-Z lower-cased; none for NULL."""
    text = F.translate(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(text, WORD_SEPARATORS), "")


def _window_hash(words: Column, at: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(size)])


def _window_text(words: Column, at: Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, at + 1, size), " ")


def item_windows(items: DataFrame, window: int = 10) -> DataFrame:
    """(size, key, passage, item_ids) of every distinct window of the items.

    An item with fewer than ``window`` words is one window of its own length;
    an item without words has none.
    """
    words = items.select("item_id", normalised_words("text").alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window))
    starts = words.select("item_id", "words", size.alias("size"),
                          F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("at"))
    key = F.coalesce(*[F.when(F.col("size") == n, _window_hash(F.col("words"), F.col("at"), n))
                       for n in range(1, window + 1)])
    return (starts.select("item_id", "size", key.alias("key"),
                          _window_text(F.col("words"), F.col("at"), F.col("size")).alias("passage"))
            .groupBy("size", "key", "passage").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids")))


def _with_known_hash(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is among ``keys``, found without moving any words but those of such documents, once each."""
    places = (rows.select("doc_id", "text_key", "at", "key").join(keys.distinct(), "key", "left_semi")
              .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"))
              .agg(F.collect_set(F.struct("at", "key")).alias("places")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_text"))
    return rows.where(F.col("at") < 0).join(places, same).select(
        "doc_id", "text_key", "words", "n_words", F.inline("places"))


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10,
                   broadcast_windows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, item_ids.

    ``n_hit`` counts the words that lie in any occurrence of an item window and
    ``item_ids`` lists the items found, sorted as strings.  Rows that repeat both
    id and text are reported as often as they occur.  NULL and empty texts have
    no words and no hits.

    Up to ``broadcast_windows`` windows of a size are copied to every executor.  Of
    more, only hashes are joined, and words are compared where those are equal.
    """
    windows = item_windows(items, window)
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    words = docs.select("doc_id", text_key().alias("text_key"), normalised_words("text").alias("words"))
    # Position -1 stands for the document itself, so one without hits keeps a row.
    scanned = words.select("doc_id", "text_key", "words", F.size("words").alias("n_words"),
                           F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("at"))
    found = None
    for size in sizes or [window]:
        lookup = windows.where(F.col("size") == size).select("key", "passage", "item_ids")
        key = F.when((F.col("at") >= 0) & (F.col("at") + size <= F.col("n_words")),
                     _window_hash(F.col("words"), F.col("at"), size))
        there = _window_text(F.col("words"), F.col("at"), size)
        rows = scanned.withColumn("key", key)
        if lookup.limit(broadcast_windows + 1).count() <= broadcast_windows:
            rows = rows if found is None else rows.where(F.col("at") >= 0)
            hits = (rows.join(F.broadcast(lookup), "key", "left")
                    .where(F.col("passage").isNotNull() | (F.col("at") < 0))
                    .where((F.col("at") < 0) | (F.col("passage") == there)))
        else:
            hits = (_with_known_hash(rows, lookup.select("key")).withColumn("there", there).drop("words")
                    .join(lookup, "key").where(F.col("passage") == F.col("there")))
            if found is None:
                hits = hits.unionByName(scanned.where(F.col("at") < 0).drop("words"), allowMissingColumns=True)
        hits = hits.select("doc_id", "text_key", "n_words", "at", F.lit(size).alias("size"), "item_ids")
        found = hits if found is None else found.unionByName(hits)
    # A document's hits are never more than its words, so they fit one row as its text does.
    spans = F.array_sort(F.collect_set(F.when(F.col("at") >= 0, F.struct("at", "size"))))
    report = found.groupBy("doc_id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"), spans.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        F.count_if(F.col("at") < 0).cast("int").alias("copies"))
    return report.select("doc_id", "text_key", "n_words", _covered(F.col("spans")).alias("n_hit"), "item_ids",
                         F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")


def _covered(spans: Column) -> Column:
    """Words covered by the union of (at, size) spans sorted by position."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("end"))

    def add(state: Column, span: Column) -> Column:
        end = F.greatest(state["end"], span["at"] + span["size"])
        return F.struct((state["total"] + end - F.greatest(state["end"], span["at"])).alias("total"), end.alias("end"))

    return F.aggregate(spans, start, add, lambda state: state["total"])


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that contain no benchmark window, with all their columns."""
    return without_rows(docs, benchmark_hits(docs, items, window).where(F.col("n_hit") > 0))
