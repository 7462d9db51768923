"""The transfer graph: connected components, PageRank and scam exposure.

All three iterate joins of an edge table with a per-node table.  The edge
table is built once (distinct address pairs) and checkpointed, so iterations
never re-read the ledger; the per-node table is checkpointed as it changes,
so lineage stays short and a lost executor recomputes one step, not the
whole loop.  Hub addresses are handled by partial aggregation (every
per-node result is a min or a sum) and by adaptive skew-join splitting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import rules
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.scams import listed_addresses
from ledgerlens.session import fresh_dir, shared_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    """Materialize df in the session's checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Connected components.

def undirected_edges(tx_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct address pairs a < b, every address in an edge) of transfers.

    Transfers: exactly 7 fields, integer value and timestamp, sender and
    recipient both non-empty; direction and value are ignored.
    """
    t = rules.transfers(tx_lines, positive=False, timed=True).where(
        (F.col("sender") != "") & (F.col("recipient") != ""))
    pairs = _checkpoint(t.select(F.least("sender", "recipient").alias("a"),
                                 F.greatest("sender", "recipient").alias("b")).distinct())
    edges = pairs.where(F.col("a") != F.col("b"))
    nodes = pairs.select(F.col("a").alias("node")).unionByName(
        pairs.select(F.col("b").alias("node"))).distinct()
    return edges, nodes


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected group.

    Each round every node points to its smallest smaller neighbour, pointers
    are followed to their roots, and the edges are rewritten between roots.
    Groups merge by a constant factor a round, so the edge table shrinks
    quickly and the loop runs until no edge is left, whatever the shape of the
    graph.  The smallest node of a group never points away, hence it remains.
    ``edges`` has columns a and b, ``nodes`` has node.  Returns (node, component).
    """
    labels = nodes.select("node", F.col("node").alias("component"))
    links = _checkpoint(edges.where(F.col("a") != F.col("b")).select("a", "b"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = _follow_pointers(both.groupBy("a").agg(F.min("b").alias("root"))
                                 .where(F.col("root") < F.col("a")).withColumnRenamed("a", "moved"))
        for end in ("a", "b"):
            links = _move(links, end, roots)
        links = _checkpoint(links.where(F.col("a") != F.col("b")).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        labels = _checkpoint(_move(labels, "component", roots))
    return labels


def _move(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace a column's moved nodes by their roots."""
    joined = df.join(roots.select(F.col("moved").alias(column), "root"), column, "left")
    return joined.select(*[F.coalesce("root", c).alias(c) if c == column else c for c in df.columns])


def _follow_pointers(pointers: DataFrame) -> DataFrame:
    """(moved, root) with every chain of pointers replaced by its end.

    Pointers lead to ever smaller nodes, so chains end; each pass halves them.
    """
    while True:
        pointers = _checkpoint(pointers)
        onward = pointers.select(F.col("moved").alias("root"), F.col("root").alias("next"))
        step = pointers.join(onward, "root", "left")
        if step.where(F.col("next").isNotNull()).isEmpty():
            return pointers
        pointers = step.select("moved", F.coalesce("next", "root").alias("root"))


def transfer_graph_components(tx_lines: DataFrame) -> DataFrame:
    """Every address in a transfer edge with its group's smallest address and size."""
    edges, nodes = undirected_edges(tx_lines)
    comp = connected_components(edges, nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("address"), "component", "component_size")


# PageRank.

def payment_graph(tx_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct directed pairs without self-pairs, nodes) of positive transfers.

    The distinct (sender, recipient) pairs are checkpointed once and both
    outputs derive from them, so the lines are read a single time.
    """
    t = rules.transfers(tx_lines, positive=True, timed=True)
    pairs = _checkpoint(t.select(F.col("sender").alias("src"), F.col("recipient").alias("dst")).distinct())
    nodes = (pairs.select(F.col("src").alias("node")).unionByName(pairs.select(F.col("dst").alias("node")))
             .where(F.col("node").isNotNull() & (F.col("node") != "")).distinct())
    edges = pairs.where((F.col("src") != "") & (F.col("dst") != "") & (F.col("src") != F.col("dst")))
    return edges, nodes


# Edges of one sender that are joined with its rank in one task.
SLICE_EDGES = 100_000


def _bucketed(df: DataFrame, *keys: str) -> tuple[DataFrame, str]:
    """df as a table bucketed by ``keys``, which joins on them never shuffle, and the table's name."""
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(parts, *keys).write.format("parquet").bucketBy(parts, *keys).sortBy(*keys)
     .option("path", fresh_dir(spark, "bucketed")).saveAsTable(name))
    return spark.table(name), name


def _inflow(weighted: DataFrame, ranks: DataFrame) -> DataFrame:
    """(node, inflow): the rank that each node gets over its edges in one round."""
    sent = ranks.select(F.col("node").alias("src"), "rank", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    return (weighted.join(sent, ["src", "slice"]).groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow")))


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-6,
             max_iter: int = 500, check_every: int = 5) -> DataFrame:
    """Stationary PageRank (ranks sum to 1) by power iteration.

    Each node spreads its rank equally over its out-edges; nodes without
    out-edges spread theirs over all nodes.  That uniform spread only adds
    the same amount to every node, so the ranks are proportional to the
    solution of the leaky recursion r = (1 - d) / N + d * inflow(r), in
    which dangling rank is simply dropped; the loop iterates that recursion
    (one join and one aggregation per round, no global sum) and normalizes
    once at the end.  Every ``check_every`` rounds the ranks are checkpointed
    and the loop stops when the largest relative change over those rounds is
    below ``tol``; the remaining relative error is then of the order of
    ``tol`` (1e-6 by default), far inside what ranking needs.
    """
    # Rounds pass on numbers, which take a fraction of the room of addresses.
    named = _checkpoint(nodes.select(F.col("node").alias("address"), F.monotonically_increasing_id().alias("node")))
    n = named.count()
    if n == 0:
        return named.select("address", F.lit(None).cast("double").alias("rank"))
    edges = _checkpoint(edges.join(named.select(F.col("address").alias("src"), F.col("node").alias("_src")), "src")
                        .join(named.select(F.col("address").alias("dst"), F.col("node").alias("_dst")), "dst", "left")
                        .select(F.col("_src").alias("src"), F.col("_dst").alias("dst")))
    # Edges are dealt by sender once and stay where they are; the edges of a busy sender
    # are cut into slices, and its rank is sent to each of them.
    senders = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg")).withColumn("slices", F.ceil(F.col("deg") / SLICE_EDGES))
    weighted = edges.join(senders, "src").select("src", F.pmod(F.xxhash64("dst"), "slices").alias("slice"), "dst",
                                                 (F.lit(damping) / F.col("deg")).alias("w"))
    weighted, name = _bucketed(weighted, "src", "slice")
    nodes, nodes_name = _bucketed(named.select("node").join(senders.select(F.col("src").alias("node"), "slices"), "node", "left"), "node")
    base = F.lit((1.0 - damping) / n)
    ranks = _checkpoint(nodes.select("node", "slices", F.lit(1.0 / n).alias("rank")))
    checked = ranks
    for step in range(1, max_iter + 1):
        ranks = nodes.join(_inflow(weighted, ranks), "node", "left").select(
            "node", "slices", (base + F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"))
        if step % check_every == 0:
            ranks = _checkpoint(ranks)
            change = ranks.join(checked.select("node", F.col("rank").alias("old")), "node").agg(
                F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old"))).first()[0]
            checked = ranks
            if change is None or change < tol:
                break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iter} rounds")
    ranks = _checkpoint(ranks)
    for made in (name, nodes_name):  # made above; nothing reads them any more
        edges.sparkSession.sql(f"DROP TABLE {made}")
    total = ranks.agg(F.sum("rank")).scalar()
    return named.join(ranks, "node").select("address", (F.col("rank") / total).alias("rank"))


def address_pagerank(tx_lines: DataFrame) -> DataFrame:
    """PageRank of addresses in the graph of who paid whom."""
    edges, nodes = payment_graph(tx_lines)
    return pagerank(edges, nodes)


# Exposure to scam addresses.

def scam_exposure_hops(tx_lines: DataFrame, registry: DataFrame, hops: int = 3) -> DataFrame:
    """Addresses paid by listed scam addresses directly or through intermediaries.

    Hop 0 is the listed addresses; hop k holds the recipients of positive
    transfers sent from hop k-1 that are in no lower hop, with the number of
    distinct hop k-1 senders that paid them.
    """
    t = rules.transfers(tx_lines, positive=True, timed=True).where(F.col("recipient") != "")
    edges = _checkpoint(t.select("sender", "recipient").distinct())
    frontier = listed_addresses(registry).select("address")
    seen = _checkpoint(frontier)
    frontier = seen
    found = None
    for hop in range(1, hops + 1):
        senders = broadcast_if_small(frontier.withColumnRenamed("address", "sender"))
        reached = edges.join(senders, "sender").groupBy("recipient").agg(
            F.count(F.lit(1)).alias("sources"))
        new = reached.join(seen.withColumnRenamed("address", "recipient"), "recipient", "left_anti")
        new = _checkpoint(new.select(F.col("recipient").alias("address"), F.lit(hop).alias("hop"),
                                     "sources"))
        found = new if found is None else found.unionByName(new)
        frontier = new.select("address")
        seen = _checkpoint(seen.unionByName(frontier))
    return found
