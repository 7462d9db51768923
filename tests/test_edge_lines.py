"""Hand-written lines that exercise every acceptance rule and aggregate."""

import datetime as dt
from decimal import Decimal

import pytest

from conftest import lines_frame
from ledgerlens.operators import activity, contracts, scams, transactions

# Made-up lines for the test, malformed on purpose (header, cut, fractional, bad gas, extra field).
TX_LINES = [
    "n,from,to,value,gas,price,ts",
    "1,0xf,0xa,10000000000000000001,21000,10,1514764799",
    "2,0xf,0xa,10000000000000000001,63000,30,1514764800",
    "2,0xf,0xb,0,21000,20,1514764800",
    "2,0xf,,5,21000,10,1514764800",
    "2,0xf,0xa,1.5,21000,10,1514764800",
    "2,0xf,0xc,7,x,10,1514764800",
    "2,0xf,0xa,9,21000,10,1514764800,extra",
    "0xc,p,q,r,s",
    "",
]
CONTRACT_LINES = ["0xa,True,False,1,1", "0xa,True,False,1,1", "0xb,False,False,2,2"]


@pytest.fixture()
def tx(spark):
    return lines_frame(spark, TX_LINES)


@pytest.fixture()
def registry(spark):
    rows = [(1, "Phishing", ["0xa"]), (2, "Scamming", ["0xa", "0xa"]), (3, "Fake ICO", ["0xb"]),
            (4, "Scam", ["0xc"]), (5, "Phishing", []), (6, "Phishing", None)]
    return spark.createDataFrame(rows, "scam_id bigint, category string, addresses array<string>") \
        .selectExpr("scam_id", "category", "addresses", "'Active' AS status", "'u' AS url")


def test_monthly_counts(tx):
    rows = {r["month"]: r["tx_count"] for r in activity.monthly_activity(tx).collect()}
    assert rows == {dt.date(2017, 12, 1): 1, dt.date(2018, 1, 1): 5}


def test_rounded_fraction_counts_in_the_mean(tx):
    daily = {r["day"]: r for r in activity.daily_activity_totals(tx).collect()}
    assert daily[dt.date(2018, 1, 1)]["total_value_wei"] == Decimal("10000000000000000015")


def test_top_contracts_from_mixed_lines(spark, tx):
    mixed = tx.unionByName(lines_frame(spark, CONTRACT_LINES))
    rows = [(r["rank"], r["address"], r["total_wei"]) for r in contracts.top_contracts(mixed).collect()]
    assert rows == [(1, "0xa", Decimal("20000000000000000002")), (2, "0xc", Decimal("7"))]


def test_contract_receipts_do_not_multiply(spark, tx):
    rows = contracts.contract_receipts(tx, lines_frame(spark, CONTRACT_LINES)).collect()
    assert {r["address"]: r["total_wei"] for r in rows} == {"0xa": Decimal("20000000000000000002")}


def test_daily_gas(tx):
    rows = {r["day"]: r for r in activity.daily_gas(tx).collect()}
    day = rows[dt.date(2018, 1, 1)]
    assert day["mean_gas"] == 31500.0 and day["mean_gas_price_wei"] == 17.5


def test_scam_pivot_and_long_form(tx, registry):
    wide = {r["month"]: r for r in scams.monthly_scam_report(tx, registry).collect()}
    jan = wide[dt.date(2018, 1, 1)]
    assert jan["phishing_wei"] == Decimal("10000000000000000010")
    assert jan["fake_ico_wei"] == Decimal("0")
    assert jan["scamming_wei"] == Decimal("20000000000000000020")
    long = {(r["month"], r["category"]): r["value_wei"] for r in scams.monthly_scam_value(tx, registry).collect()}
    assert long[(dt.date(2018, 1, 1), "Scam")] == Decimal("7")


def test_scam_only_month_is_a_row_of_zeros(spark, registry):
    tx = lines_frame(spark, ["1,0xf,0xc,7,21000,10,1420070400"])
    rows = scams.monthly_scam_report(tx, registry).collect()
    assert [(r["phishing_wei"], r["fake_ico_wei"], r["scamming_wei"]) for r in rows] == [(0, 0, 0)]


def test_rejection_reasons(tx):
    reasons = sorted((r["raw_line"], r["reason"]) for r in transactions.rejected_transaction_lines(tx).collect())
    assert ("", "field_count") in reasons
    assert ("n,from,to,value,gas,price,ts", "block_number") in reasons
    assert ("2,0xf,0xa,1.5,21000,10,1514764800", "value") in reasons
    assert ("2,0xf,0xc,7,x,10,1514764800", "gas") in reasons
    accepted = transactions.scan_transactions(tx).count()
    assert accepted + len(reasons) == len(TX_LINES)


def test_line_quality_adds_up(tx):
    for row in transactions.transaction_line_quality(tx).collect():
        assert row["accepted"] + row["rejected"] == len(TX_LINES)
    q = {r["rule"]: r["accepted"] for r in transactions.transaction_line_quality(tx).collect()}
    assert q == {"activity": 6, "contracts": 4, "gas": 5, "scams": 6}


def test_empty_recipient_becomes_null(tx):
    rows = transactions.scan_transactions(tx).where("value_wei = 5").collect()
    assert rows[0]["to_address"] is None


def test_fewer_than_ten_and_ties(spark):
    lines = ["1,0xf,0xb,5,1,1,1", "1,0xf,0xa,5,1,1,1", "1,0xf,0xc,4,1,1,1"]
    cl = ["0xa,True,False,1,1", "0xb,True,False,1,1", "0xc,True,False,1,1"]
    top = contracts.top_contracts(lines_frame(spark, lines + cl)).collect()
    assert [(r["rank"], r["address"]) for r in top] == [(1, "0xa"), (2, "0xb"), (3, "0xc")]


def test_empty_input(spark):
    empty = lines_frame(spark, [])
    assert activity.daily_activity(empty).count() == 0
    assert contracts.top_contracts(empty).count() == 0
