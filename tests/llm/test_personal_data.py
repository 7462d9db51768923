"""Personal data against plain Python patterns, and identifiers that only their surroundings reveal."""

import random
import re

from ledgerlens.llm.personal_data import KINDS, personal_data
from conftest import data_dir

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "phone": 10 <= len(digits) <= 15,
                    "card": 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0}[kind]:
                out.append((m.start(), KINDS.index(kind), m.end(), kind))
    return sorted(out)


def found_in(docs):
    return [(r["doc_id"], [tuple(s) for s in r["written"]], [tuple(s) for s in r["revealed"]]) for r in personal_data(docs).collect()]


def test_written_identifiers_match_plain_patterns(spark):
    rng = random.Random(8)
    # Made-up strings of the characters that matter, numbers with valid check digits among them.
    parts = ["a", "é", "𝒳", "_", "@", ".", ".", "-", " ", " ", "(", ")", "+", "+1", "0", "255", "256", "12", "x.y@b-c.d", "4539578763621486",
             "10.0.0.1", "+49 (30) 1234-5678", "\n", "%", "4539 5787 6362 1486"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    texts += [None, "", "a@b.c_d@e.f.", "1.2.3.4.5.6.7.8", "a" * 10_000, "a.b@" * 50_000, "é 10.0.0.1," * 20_000, "1 " * 100_000]
    docs = spark.createDataFrame([(i, t, 5, "mine") for i, t in enumerate(texts + texts[:5])], "doc_id long, text string, start int, likes string")
    found = {i: written for i, written, _ in found_in(docs)}
    assert len(found) == docs.count()
    for i, text in enumerate(texts + texts[:5]):
        assert found[i] == plain_spans(text), text and text[:200]


def test_documents_match_plain_patterns(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    assert sorted((i, written) for i, written, _ in found_in(docs)) == sorted(
        (r["doc_id"], plain_spans(r["text"])) for r in docs.collect())


def test_surroundings_reveal_unseen_identifiers(spark):
    # Made-up contact lines: full numbers teach "call me on", which reveals a short number; the short
    # number in turn stands behind other words.  Amounts and years follow words of their own.
    texts = [f"Please call me on +1 (20{i}) 555-010{i} any day" for i in range(9)]
    texts += ["Please call me on 555-0199, after noon.", "My old line was 555-0199 until May", "It cost about 120000 in 2019",
              "It cost about 130000 and call me late", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    revealed = {i: [(texts[i][start:end], kind) for start, _, end, kind in new] for i, _, new in found_in(docs) if new}
    assert revealed == {9: [("555-0199", "phone")], 10: [("555-0199", "phone")]}
    assert found_in(docs.limit(0)) == []
