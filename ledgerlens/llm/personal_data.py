"""Finding personal data: e-mail and IP addresses, card and phone numbers, and what stands in their place.

Fixed patterns find the identifiers that are written in full.  These are seeds: the
words before them are lexical patterns ("call me on"), and each pattern is linked to
all identifier-like strings that follow it anywhere.  The links form a graph that is
scored in turns.  A pattern is as sure as the share of its strings that are known,
and a string is as sure as the best pattern before it.  Strings that follow a trusted
pattern are new identifiers, which may make further patterns trusted.  Everything
runs as built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.rows import materialised, text_key
from ledgerlens.operators.joins import broadcast_if_small

# Possessive quantifiers and the conditions in front change no match; they keep the time linear in the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
IP_PARTS = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"
# Up to four words with a digit or an at sign each, side by side.
_WORD = r"[^\s0-9@]*+[0-9@]\S*+"
IDENTIFIER_LIKE = rf"(?<!\S){_WORD}(?: {_WORD}){{0,3}}+"
# Identifiers beyond these lengths, or with fewer digits and no at sign, are not looked for.
LONGEST_IDENTIFIER, FEWEST_DIGITS = 64, 4
_PLACES = "array<struct<start: int, end: int, value: string, before: string>>"
_RUN = 256


def _with_value(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, however often ``result`` uses it."""
    return F.element_at(F.transform(F.array(value), result), 1)


def _sums(numbers: Column) -> Column:
    last = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))
    return F.aggregate(numbers, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(last(done) + x)))


def _running_sums(numbers: Column) -> Column:
    """Sums from the first number to each; made in runs, because arrays are copied as they grow."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(_RUN))
    within = F.transform(starts, lambda start: _sums(F.slice(numbers, start, _RUN)))

    def joined(runs: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), _sums(F.transform(runs, lambda run: F.try_element_at(run, F.lit(-1)))))
        return F.flatten(F.zip_with(runs, F.slice(before, 1, F.size(runs)), lambda run, start: F.transform(run, lambda x: x + start)))
    return _with_value(within, joined)


def _located(text: Column, pattern: str, found: Column) -> Column:
    """Matches with their places by character, and the text before each back to the last match."""
    def placed(gaps: Column) -> Column:
        sizes = F.zip_with(gaps, found, lambda gap, value: F.length(gap) + F.length(value))
        matches = F.zip_with(gaps, found, lambda gap, value: F.struct(gap.alias("before"), value.alias("value")))
        return F.zip_with(_with_value(sizes, _running_sums), matches, lambda end, m: F.struct(
            (end - F.length(m["value"])).alias("start"), end.alias("end"), m["value"].alias("value"), m["before"].alias("before")))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    return F.when(F.size(found) > 0, _with_value(gaps, placed)).otherwise(F.array().cast(_PLACES))


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts twice, by its digit sum."""
    def weight(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + weight(i)) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(IP_PARTS), "phone": F.length(digits).between(10, 15),
            "card": F.length(digits).between(14, 19) & _passes_luhn(digits)}[kind]


def with_identifiers(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: (start, rank, end, kind) of all fully written identifiers, in order."""
    whole = F.coalesce(F.col(text), F.lit(""))
    # Most texts have no at sign or plus, and are not searched for what needs one.
    needed = {"email": F.contains(whole, F.lit("@")), "phone": F.contains(whole, F.lit("+"))}
    for kind, pattern in PATTERNS.items():
        found = F.regexp_extract_all(whole, F.lit(pattern), F.lit(0))
        rows = rows.withColumn(f"_{kind}", F.when(needed.get(kind, F.lit(True)), found).otherwise(F.array().cast("array<string>")))

    def spans(rank: int, kind: str) -> Column:
        valid = F.filter(_located(whole, PATTERNS[kind], F.col(f"_{kind}")), lambda m: _is_valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
                                                     F.lit(kind).alias("kind")))
    return rows.withColumn(name, F.array_sort(F.concat(*[spans(i, kind) for i, kind in enumerate(KINDS)]))).drop(*[f"_{kind}" for kind in KINDS])


def _identifier_likes(texts: DataFrame) -> DataFrame:
    """Add ``likes``: the identifier-like strings of each text with the two words before them."""
    whole = F.coalesce("text", F.lit(""))
    likes = texts.withColumn("likes", F.regexp_extract_all(whole, F.lit(IDENTIFIER_LIKE), F.lit(0)))

    def shortened(m: Column) -> Column:
        words = F.filter(F.split(F.lower(F.right(m["before"], F.lit(80))), r"\s+"), lambda w: w != "")
        return m.withField("before", F.array_join(F.slice(words, F.greatest(F.size(words) - 1, F.lit(1)), 2), " "))
    return likes.withColumn("likes", F.transform(F.filter(_located(whole, IDENTIFIER_LIKE, F.col("likes")),
                                                          lambda m: F.length(m["value"]) <= LONGEST_IDENTIFIER), shortened))


def _mentions(scanned: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, end, value, before, kind): ``kind`` of what is fully written, else NULL."""
    likes = with_identifiers(scanned.select("doc_id", "text_key", F.inline("likes")), "value", "known")
    bare = F.regexp_replace("value", r"^[^\p{L}\p{N}+@(]+", "")
    start = F.col("end") - F.length(bare)
    bare = F.regexp_replace(bare, r"[^\p{L}\p{N})]+$", "")
    digits = F.length(F.regexp_replace("value", "[^0-9]", ""))
    return (likes.where((F.size("known") > 0) | (digits >= FEWEST_DIGITS) | F.contains("value", F.lit("@")))
            .select("doc_id", "text_key", start.alias("start"), (start + F.length(bare)).alias("end"), bare.alias("value"), "before",
                    F.get("known", F.lit(0))["kind"].alias("kind")).where(F.col("value") != ""))


def discovered(links: DataFrame, min_known: int, min_share: float) -> DataFrame:
    """(value, kind, score) of strings in ``links`` (before, value, kind) that trusted patterns reveal.

    A pattern is trusted for a kind if at least ``min_known`` of its strings are of that
    kind, weighted by their scores, and these are at least ``min_share`` of all its strings.
    """
    totals = links.groupBy("before").agg(F.count(F.lit(1)).alias("strings"))
    known = materialised(links.where(F.col("kind").isNotNull()).select("value", "kind", F.lit(1.0).alias("score")).distinct())
    unknown = links.where(F.col("kind").isNull()).select("before", "value")
    found = known.limit(0)
    while True:
        weights = links.drop("kind").join(known, "value").groupBy("before", "kind").agg(F.sum("score").alias("weight"))
        trusted = (weights.where(F.col("weight") >= min_known).join(totals, "before")
                   .withColumn("share", F.col("weight") / F.col("strings")).where(F.col("share") >= min_share))
        new = unknown.join(broadcast_if_small(materialised(trusted)), "before").groupBy("value").agg(
            F.max_by("kind", F.struct("share", "kind")).alias("kind"), F.max("share").alias("score"))
        new = materialised(new.join(broadcast_if_small(found.select("value")), "value", "left_anti"))
        if new.isEmpty():
            return found
        known, found = materialised(known.unionByName(new)), materialised(found.unionByName(new))


def personal_data(docs: DataFrame, min_known: int = 4, min_share: float = 0.8) -> DataFrame:
    """One row per document: doc_id, text_key, and the spans ``written`` and ``revealed``.

    Spans are structs of start, rank, end and kind by character position, end exclusive,
    in order.  ``written`` has what the fixed patterns find in the text, per kind without
    overlaps; ``revealed`` has what patterns of words disclose besides and overlaps none of
    them.  NULL and empty texts have no spans, and repeated rows are reported each time.
    """
    texts = with_identifiers(docs.select("doc_id", text_key().alias("text_key"), "text"), "text", "written")
    scanned = materialised(_identifier_likes(texts).drop("text"))
    mentions = materialised(_mentions(scanned))
    links = materialised(mentions.where(F.col("before") != "").select("before", "value", "kind").distinct())
    new = mentions.where(F.col("kind").isNull()).drop("kind").join(broadcast_if_small(discovered(links, min_known, min_share)), "value")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    revealed = materialised(new.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set(F.struct("start", rank.alias("rank"), "end", "kind")).alias("revealed")))
    joined = scanned.join(broadcast_if_small(revealed), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    apart = F.filter("revealed", lambda new: ~F.exists("written", lambda old: (old["start"] < new["end"]) & (new["start"] < old["end"])))
    return joined.select("doc_id", "text_key", "written", F.array_sort(F.coalesce(apart, F.array().cast(
        scanned.schema["written"].dataType))).alias("revealed"))
