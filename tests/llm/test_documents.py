"""Deduplication, decontamination, packing and passage removal against plain Python."""

import os
import random
import re
import zlib
from array import array
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, exact_dedup, near_dedup, packing, queries, substring_dedup
from ledgerlens.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, kept string, hash int"  # two columns clash with names used inside
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randrange(4000)) for _ in range(n)]


def sample_texts():
    """Made-up texts: near and exact copies, ties, short, empty, NULL and very long ones."""
    rng = random.Random(3)
    texts = [None, "", "  \n", "one", "one ", "ONE", "a b c", "a b c d", "A b c D"]
    for _ in range(4):
        base = words(rng, 150)
        texts += [" ".join(base)] * 3
        for edits in range(12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "x" + str(rng.randrange(10 ** 6))
            texts.append("  ".join(copy))
    texts.append(" ".join(words(rng, 60_000)))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "mine", 7) for i, t in enumerate(sample_texts())]
    return spark.createDataFrame(rows + [rows[9], rows[1]], SCHEMA).repartition(3)  # and two repeated rows


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, size):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def test_near_duplicates_match_all_pairs(docs):
    sets = [shingles(t, 4) for t in sample_texts()]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = near_dedup.near_duplicates(docs, words=4).collect()
    assert len(rows) == docs.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_similar_texts_are_linked_wherever_they_differ(spark):
    """Made-up texts at exactly 80%, whose lowest hashes are those of the words that only one has."""
    def by_hash(prefix):
        return sorted((f"{prefix}{i}" for i in range(200)), key=lambda w: int(next(shingle_sets(pa.array([w]), 1))[0]))

    one, other = by_hash("a"), by_hash("b")
    texts = [one[:20] + one[40:], one[20:], other, other[40:]]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_dedup.near_duplicates(rows, words=1).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {0: 0, 1: 0, 2: 2, 3: 2}


def stored_bytes(spark):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


def test_texts_without_similar_ones_are_not_stored(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(words(rng, 3000))) for i in range(200)]
    docs, before = spark.createDataFrame(rows, "doc_id long, text string"), stored_bytes(spark)
    assert near_dedup.near_duplicates(docs).where("kept").count() == len(rows)
    assert stored_bytes(spark) - before < sum(len(t) for _, t in rows) / 20


def test_no_step_sketches_texts_twice(docs, monkeypatch):
    plans, store = [], near_dedup.materialised

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    monkeypatch.setattr(near_dedup, "materialised", noted)
    near_dedup.near_duplicates(docs)
    assert max(plan.count("ArrowEvalPython [sketch(") for plan in plans) == 1


def test_exact_copies_match_grouping(docs):
    groups = defaultdict(list)
    for row in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", row["text"] or "")].append((-len(row["text"] or ""), row["doc_id"]))
    expected = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.text_groups(docs).collect()} == expected
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({k for k, _ in expected.values()})


def test_contamination_matches_scan(spark, docs):
    texts = sample_texts()
    long_item = " ".join(re.split(" +", texts[9])[20:45]).upper()
    items = spark.createDataFrame([(1, long_item), (2, "a, B! c"), (3, "never seen here"), (4, None), (5, "")],
                                  "item_id long, text string")
    split = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for row in items.collect():
        w = split.findall((row["text"] or "").lower())
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(row["item_id"]))
    expected = {}
    for i, text in enumerate(texts):
        w, hit, found = split.findall((text or "").lower()), set(), set()
        for size in {len(k) for k in windows}:
            for at in range(len(w) - size + 1):
                if tuple(w[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    found |= windows[tuple(w[at:at + size])]
        expected[i] = (len(w), len(hit), sorted(found))
    for broadcast_windows in (1_000, 1, 0):
        rows = decontamination.benchmark_hits(docs, items, broadcast_windows=broadcast_windows).collect()
        assert len(rows) == docs.count()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in rows} == expected
    clean = decontamination.remove_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, e in expected.items() if not e[1]}


def test_repeated_passages_are_cut_once(spark):
    rng = random.Random(9)
    passage = " ".join(words(rng, 80))
    rows = [(i, " ".join([*words(rng, 100 + i), passage, *words(rng, 50)])) for i in range(6)]
    rows += [(10, " ".join(words(rng, 300))), (11, None), (12, "")]
    cut = {r["doc_id"]: r["text"] for r in substring_dedup.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    middle = passage[150:-150]
    assert [i for i in range(6) if middle in cut[i]] == [0]
    assert all(cut[i] == t for i, t in rows if i in (0, 10, 11, 12))
    assert all(len(cut[i]) > len(t) - len(passage) - 1 for i, t in rows[1:6])


def test_only_texts_with_repeated_passages_are_joined_with_them(spark, capsys):
    rng = random.Random(10)
    passage = " ".join(words(rng, 80))
    rows = [(i, " ".join([*words(rng, 60), passage])) for i in range(3)] + [(10 + i, " ".join(words(rng, 90))) for i in range(40)]
    cut = substring_dedup.remove_repeated_passages(spark.createDataFrame([*rows, (99, None)], "doc_id long, text string"))
    found = {r["doc_id"]: (r["text"], len(r["removed_spans"])) for r in cut.collect()}
    assert [found[i][1] for i in range(3)] == [0, 1, 1]
    assert all(found[i] == (t, 0) for i, t in [*rows[3:], (99, None)])
    cut.explain(True)
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "LeftSemi" in plan


def test_short_repeated_passages_go_whole(spark):
    rng, rows, left = random.Random(5), [], {}
    for i in range(120):
        passage = words(rng, 51 + i % 10)
        before, after = words(rng, 40 + i), words(rng, 40)
        rows += [(i, " ".join([*words(rng, 70), *passage, *words(rng, 30)])), (1000 + i, " ".join([*before, *passage, *after]))]
        left[1000 + i] = before + after
    rows += [(2000, " ".join(w for i in range(3) for w in rows[2 * i][1].split()[70:90]))]  # three parts, each too short
    cut = {r["doc_id"]: r["text"] for r in substring_dedup.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: cut[i].split() for i in left} == left
    assert all(cut[i] == t for i, t in rows if i not in left)


def test_repeated_passages_without_spaces_are_found_at_any_offset(spark):
    # Made-up strings of Chinese characters, Thai letters and hexadecimal digits.
    rng, rows, left = random.Random(6), [], {}
    for i in range(60):
        letters = [[chr(c) for c in range(0x4E00, 0x5E00)], [chr(c) for c in range(0x0E01, 0x0E2F)], "abcdef56789"][i % 3]
        passage, first, before, after = ("".join(rng.choices(letters, k=n)) for n in (200 + 20 * i, 90, 101 + i, 80))
        rows += [(i, f"{first}1{passage}2"), (1000 + i, f"{before}3{passage}4{after}")]
        left[1000 + i] = f"{before}34{after}"
    cut = {r["doc_id"]: r["text"] for r in substring_dedup.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: cut[i] for i in left} == left
    assert all(cut[i] == t for i, t in rows if i < 1000)


def test_packing_fits_and_keeps_every_token(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack(queries.document_pieces(docs, TOKENIZER)).collect()
    lengths, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        lengths[r["doc_id"]][r["piece"]] = r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(sample_texts()):
        assert sum(lengths[i].values()) == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 4096


def test_pieces_describe_the_token_ids(spark):
    texts = [*sample_texts(), "mine"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = {r["doc_id"]: r["ids"] for r in docs.select("doc_id", packing.token_ids("text", TOKENIZER).alias("ids")).collect()}
    pieces = defaultdict(dict)
    for r in queries.document_pieces(docs, TOKENIZER).collect():
        pieces[r["doc_id"]][r["piece"]] = (r["start"], r["length"], r["ids_crc32"])
    for i in range(len(texts)):
        cut = [ids[i][at:at + 4096] for at in range(0, len(ids[i]), 4096)]
        assert pieces[i] == {n: (4096 * n, len(part), zlib.crc32(array("I", part).tobytes())) for n, part in enumerate(cut)}


def test_tokens_equal_direct_encoding():
    rng, encoder = random.Random(1), packing._WordTokens(TOKENIZER)
    # Made-up, deliberately odd strings: control characters, marks, special tokens, unusual letters.
    alphabet = list("ab'stSé .,\n\t12_<|>́ΣσİǅK中  \x1c\x85!") + ["<|endoftext|>", "'s", "..."]
    texts = ["", *["".join(rng.choices(alphabet, k=30)) for _ in range(1500)]]
    ids, bounds = encoder.encode(texts)
    for i, text in enumerate(texts):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert ids[bounds[i]:bounds[i + 1]].tolist() == expected, text


def test_plan_equals_best_fit_of_single_pieces():
    rng = random.Random(2)
    for _ in range(30):
        histogram = {rng.randint(1, 50): rng.randint(1, 9) for _ in range(12)}
        room = []
        for size in sorted((s for s, n in histogram.items() for _ in range(n)), reverse=True):
            fitting = [r for r in room if r >= size]
            if fitting:
                room.remove(min(fitting))
            room.append((min(fitting) if fitting else 50) - size)
        plan = packing.plan_packing(histogram, 50)
        used = {p.sequence for p in plan} | {0}
        ends = defaultdict(int)
        for i, p in enumerate(plan):
            following = [q.rank for q in plan[i + 1:] if q.length == p.length][:1] or [histogram[p.length]]
            for rank in range(p.rank, following[0]):
                ends[p.sequence + (rank - p.rank) // p.per_sequence] += p.length
        assert used and len(ends) == len(room) and sorted(50 - e for e in ends.values()) == sorted(room)


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_dedup.drop_near_copies(empty).count() == 0
    assert exact_dedup.drop_exact_copies(empty).count() == 0
    assert decontamination.remove_contaminated(empty, items).count() == 0
    assert substring_dedup.remove_repeated_passages(empty).count() == 0
    assert packing.pack(queries.document_pieces(empty, TOKENIZER)).count() == 0
