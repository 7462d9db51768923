"""Graph jobs against brute-force versions on small inputs."""

from collections import defaultdict

import numpy as np
import pytest

from conftest import data_dir, lines_frame
from ledgerlens.operators import graph
from ledgerlens.sources.lines import LedgerTables


def union_find_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_on_handmade_lines(spark):
    # A chain a-b-c-d, a pair x-y, a self-transfer s, a zero-value edge p-q and a bad line.
    lines = ["1,0xd,0xc,1,1,1,1", "1,0xb,0xc,1,1,1,1", "1,0xa,0xb,0,1,1,1", "1,0xy,0xx,5,1,1,1",
             "1,0xs,0xs,5,1,1,1", "1,0xp,0xq,0,1,1,1", "1,0xa,0xz,1.5,1,1,1", "1,,0xe,5,1,1,1"]
    rows = {r["address"]: (r["component"], r["component_size"])
            for r in graph.transfer_graph_components(lines_frame(spark, lines)).collect()}
    assert rows == {"0xa": ("0xa", 4), "0xb": ("0xa", 4), "0xc": ("0xa", 4), "0xd": ("0xa", 4),
                    "0xx": ("0xx", 2), "0xy": ("0xx", 2), "0xs": ("0xs", 1),
                    "0xp": ("0xp", 2), "0xq": ("0xp", 2)}


def test_components_match_union_find(spark):
    tx = LedgerTables(spark, data_dir("sf0.001")).tx_lines()
    edges, nodes = graph.undirected_edges(tx)
    expected = union_find_components([(r["a"], r["b"]) for r in edges.collect()],
                                     [r["node"] for r in nodes.collect()])
    got = {r["address"]: (r["component"], r["component_size"])
           for r in graph.transfer_graph_components(tx).collect()}
    assert got == expected


def numpy_pagerank(edges, nodes, d=0.85, iters=500):
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(list)
    for s, t in edges:
        out[s].append(t)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.zeros(n)
        dangling = 0.0
        for node, i in index.items():
            targets = out.get(node)
            if targets:
                share = r[i] / len(targets)
                for t in targets:
                    new[index[t]] += share
            else:
                dangling += r[i]
        r = (1 - d) / n + d * (new + dangling / n)
    return {node: r[i] for node, i in index.items()}


def test_pagerank_matches_power_iteration(spark):
    tx = LedgerTables(spark, data_dir("sf0.001")).tx_lines()
    edges, nodes = graph.payment_graph(tx)
    expected = numpy_pagerank([(r["src"], r["dst"]) for r in edges.collect()],
                              [r["node"] for r in nodes.collect()])
    got = {r["address"]: r["rank"] for r in graph.pagerank(edges, nodes).collect()}
    assert set(got) == set(expected)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-4)


def test_exposure_hops_on_handmade_lines(spark):
    # Made-up lines: 0xs is listed; hops fan out through 0xa and 0xb.
    lines = ["1,0xs,0xa,5,1,1,1", "1,0xs,0xb,5,1,1,1", "1,0xa,0xc,5,1,1,1", "1,0xb,0xc,5,1,1,1",
             "1,0xc,0xd,5,1,1,1", "1,0xd,0xe,5,1,1,1", "1,0xa,0xs,5,1,1,1", "1,0xs,0xz,0,1,1,1"]
    registry = spark.createDataFrame([(1, "Phishing", ["0xs"])],
                                     "scam_id bigint, category string, addresses array<string>") \
        .selectExpr("*", "'Active' AS status", "'u' AS url")
    rows = {r["address"]: (r["hop"], r["sources"])
            for r in graph.scam_exposure_hops(lines_frame(spark, lines), registry).collect()}
    assert rows == {"0xa": (1, 1), "0xb": (1, 1), "0xc": (2, 2), "0xd": (3, 1)}


def test_pagerank_moves_no_edges_between_rounds(spark, monkeypatch):
    monkeypatch.setattr(graph, "SLICE_EDGES", 3)  # most senders have several slices
    edges = spark.range(900).selectExpr("concat('a', id % 7) AS src", "concat('b', id) AS dst", "0L AS slice", "1.0D AS w")
    table, name = graph._bucketed(edges, "src", "slice")
    ranks = spark.range(7).selectExpr("concat('a', id) AS node", "1L AS slices", "2.0D AS rank")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = graph._inflow(table, ranks)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert found.agg({"inflow": "sum"}).first()[0] == 1800
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql(f"DROP TABLE {name}")
    above_scan = plan[plan.index("SortMergeJoin"):plan.index("FileScan")]
    assert "Exchange" not in above_scan
    pairs, nodes = graph.payment_graph(LedgerTables(spark, data_dir("sf0.001")).tx_lines())
    assert sum(r["rank"] for r in graph.pagerank(pairs, nodes).collect()) == pytest.approx(1)


def test_pagerank_rounds_pass_on_numbers_instead_of_addresses(spark, monkeypatch):
    passed, inflow = [], graph._inflow

    def watched(weighted, ranks):
        passed.extend(weighted.dtypes + ranks.dtypes)
        return inflow(weighted, ranks)

    monkeypatch.setattr(graph, "_inflow", watched)
    edges = spark.createDataFrame([("0xa", "0xb"), ("0xb", "0xa")], "src string, dst string")
    nodes = spark.createDataFrame([("0xa",), ("0xb",)], "node string")
    assert {r["address"]: r["rank"] for r in graph.pagerank(edges, nodes, tol=1.0).collect()} == {
        "0xa": pytest.approx(0.5), "0xb": pytest.approx(0.5)}
    assert passed and "string" not in {kind for _, kind in passed}
