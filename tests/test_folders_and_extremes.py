"""Tables stored as folders, texts kept as written, extreme numbers and long chains."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, lines_frame
from ledgerlens.functions import fields as fx
from ledgerlens.functions import rules
from ledgerlens.operators import  graph
from ledgerlens.sources.sinks import write_report


def test_zero_with_any_exponent(spark):
    texts = ["0e38", "0.0e40", "-0e38", "0", "1e38", "1e37"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(fx.as_rounded_wei(F.col("t")).alias("v"))
    assert [r["v"] for r in rows.collect()] == [0, 0, 0, 0, None, Decimal(10) ** 37]


def test_acceptance_does_not_depend_on_the_year(spark):
    lines = lines_frame(spark, ["1,0xa,0xb,5,1,1,1500000000000", "1,0xa,0xb,5,1,1,1500000000"])
    rows = {r["block_time"] is None for r in rules.strict_transactions(lines).collect()}
    assert rows == {True, False}
    assert rules.gas_rows(lines).count() == rules.activity_rows(lines).count() == 2


def test_reports_keep_text_as_written(spark, scratch):
    rows = [("", 1), (" m ", 2), (None, 3), ("a,b", 4)]
    saved = write_report(spark.createDataFrame(rows, "miner string, n int"), f"{scratch}/report")
    assert sorted(saved.collect(), key=lambda r: r["n"]) == rows


def test_long_random_chain_is_one_group(spark):
    order = list(range(1000))
    random.Random(5).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    nodes = spark.range(1001).withColumnRenamed("id", "node")
    sizes = graph.connected_components(edges, nodes).groupBy("component").count().collect()
    assert {(r["component"], r["count"]) for r in sizes} == {(0, 1000), (1000, 1)}
