"""Divergences of sources against plain Python that goes through all words of all pairs."""

import re
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm import source_audit
from ledgerlens.llm.source_audit import source_divergence
from conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"  # two columns clash with inner names


def plain_divergence(rows, min_docs=3, top=200):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (own, s), c in counts.items() if own == lang}

        def share(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in kept}
        p, q = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


def made_up_rows():
    rows = [("a b b c", "x", "one"), ("A b, c!", "x", "one"), ("a c ÄB äb", "x", "two"), ("b b b a", "x", "three"), (None, "x", "mute"),
            ("", "x", None), ("a a1a d", None, "one"), ("a", None, None), ("lone", "y", "only"), ("lone", "y", "other"), ("İ ß a'b", "x", "two")]
    return rows + rows[:3] + [("long " * 300_000 + "b", "x", "two")]


def test_small_tables_match_plain_python(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "TEXT_BYTES", 8)
    rows = made_up_rows()
    docs = spark.createDataFrame([(1, t, lang, s, "mine", 7) for t, lang, s in rows], SCHEMA).repartition(3)
    for top in (200, 1):
        found = [tuple(r) for r in source_divergence(docs, top=top).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_divergence(rows, top=top)
    assert source_divergence(docs.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_match_plain_python(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    expected = plain_divergence([tuple(r) for r in docs.select("text", "lang", "source").collect()])
    assert {tuple(r) for r in source_divergence(docs).collect()} == expected
