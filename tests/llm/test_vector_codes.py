"""Vector codes against a plain-Python fit, and their defined results for odd rows."""

import math
import random

import pytest

from ledgerlens.llm.vector_codes import encode_vectors

SCHEMA = "vec_id long, vector array<float>, label int, code string, error int"  # two columns clash with results


def made_up_rows():
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.2 + i % 3) for _ in range(32)], i % 5 or None, "mine", 7) for i in range(700)]
    rows += [(1000 + i, rows[3][1], 2, "mine", 7) for i in range(300)]  # one very common vector
    rows += [(2000, None, 1, "mine", 7), (2001, [0.5] * 31 + [None], 1, "mine", 7), (2002, [math.inf] * 32, 1, "mine", 7),
             (2003, [math.nan] + [0.0] * 31, None, "mine", 7), (2004, [-0.0] * 32, None, "mine", 7), rows[5]]
    return rows


def plain_codes(vectors, parts, entries, rounds):
    """Lloyd's algorithm on whole numbers, point by point."""
    whole = [[math.floor(256 * x) for x in v] for v in vectors]
    width = len(whole[0]) // parts
    cut = [[w[p * width:(p + 1) * width] for p in range(parts)] for w in whole]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for c in cut:
                groups.setdefault(nearest(p, c[p])[1], []).append(c[p])
            for i, group in groups.items():
                books[p][i] = [sum(column) // len(group) for column in zip(*group)]
    found = [[nearest(p, c[p]) for p in range(parts)] for c in cut]
    return ["".join(f"{i:02x}" for _, i in f) for f in found], [sum(d for d, _ in f) for f in found], books


@pytest.mark.parametrize("parts,entries", [(16, 64), (4, 3), (1, 64)])
def test_codes_match_plain_fit(spark, parts, entries):
    data = spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5)
    usable = sorted((r["vec_id"], list(r["vector"])) for r in data.collect()
                    if r["vector"] and all(x is not None and math.isfinite(x) for x in r["vector"]))
    codes, errors, books = plain_codes([v for _, v in usable], parts, entries, rounds=2)
    found = encode_vectors(data, "vector", ["vec_id", "label"], parts, entries)
    assert found.codes.columns == ["vec_id", "label", "code", "error"]
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in found.codes.collect()) == sorted(
        zip([i for i, _ in usable], codes, errors))
    assert found.codebooks.tolist() == books


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0] * 16), (2, [2.0] * 16), (3, None)], "vec_id long, vector array<double>")
    assert [tuple(r) for r in encode_vectors(few, "vector", ["vec_id"]).codes.orderBy("vec_id").collect()] == [
        (1, "00" * 16, 0), (2, "01" * 16, 0)]
    assert encode_vectors(few.where("vec_id = 3"), "vector", ["vec_id"]).codes.collect() == []
    uneven = few.union(spark.createDataFrame([(4, [1.0] * 15)], few.schema))
    with pytest.raises(Exception, match="one length"):
        encode_vectors(uneven, "vector", ["vec_id"]).codes.collect()
