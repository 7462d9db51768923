"""Jobs on cases and days that no SQL restates, on lines made up for the tests."""

import datetime as dt
import json

import pytest

from conftest import data_dir, lines_frame
from ledgerlens.functions import rules
from ledgerlens.operators import activity, flows, scam_lists
from ledgerlens.operators.local_days import local_day_report
from ledgerlens.operators.scam_cases import scam_campaigns
from ledgerlens.plans import investigations
from ledgerlens.sources.lines import LedgerTables
from ledgerlens.sources.registry import REGISTRY_SCHEMA
from ledgerlens.sources.sinks import CSV_OPTIONS


def registry(spark, scams):
    rows = [(i, None, None, None, category, None, addresses, None, None) for i, category, addresses in scams]
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)


def test_campaigns_link_scams_through_shared_addresses(spark):
    scams = registry(spark, [(5, "Scam", ["a", "b", "a"]), (3, None, ["b", "c", None]), (9, "Scam", ["c"]),
                             (1, "Scam", [None]), (2, "Scam", None), (4, "Scam", ["z"])])
    tx = lines_frame(spark, ["1,x,b,10,1,1,1", "1,x,b,10,1,1,1", "1,x,c,5,1,1,1,0xff", "1,x,z,no,1,1,1", "1,x,q,7,1,1,1"])
    found = {tuple(r) if not isinstance(r[1], list) else (r[0], tuple(r[1]), *r[2:]) for r in scam_campaigns(scams, tx).collect()}
    assert found == {(3, (3, 5, 9), 3, 3, 25), (1, (1,), 0, 0, 0), (2, (2,), 0, 0, 0), (4, (4,), 1, 0, 0)}


def test_days_follow_the_time_zone(spark):
    # 2016-10-11 03:59:59 UTC is still the tenth in New York; a second later it is the eleventh.
    tx = lines_frame(spark, ["1,x,a,5,10,100,1476158399", "1,x,b,5,30,300,1476158400", "1,x,a,7,bad,1,1476158400"])
    rows = {r["day"]: tuple(r)[1:] for r in local_day_report(tx, registry(spark, [(1, "S", ["a"]), (2, "T", ["a"])]),
                                                             "America/New_York").collect()}
    assert rows == {dt.date(2016, 10, 10): ("10/Oct/16", "Oct/16", 1, 10.0, 100.0, 10),
                    dt.date(2016, 10, 11): ("11/Oct/16", "Oct/16", 1, 30.0, 300.0, 14)}


def test_risk_scores_find_listed_addresses(spark):
    rows = investigations.scam_risk_scores(spark, data_dir("sf0.01")).toPandas()
    assert rows["address"].is_unique and rows["score"].between(0, 1).all()
    ranks, listed = rows["score"].rank(), rows["listed"]
    n, m = listed.sum(), (~listed).sum()
    assert (ranks[listed].sum() - n * (n + 1) / 2) / (n * m) >= 0.6


@pytest.fixture()
def exports(spark, scratch):
    """The small tables as exported files: lines as text, the registry as JSON, labels with a header."""
    tables = LedgerTables(spark, data_dir("sf0.001"))
    for i, name in enumerate(("tx_lines", "block_lines", "contract_lines", "internal_lines")):
        tables.read(name).repartition(3).write.text(f"{scratch}/{name}{['', '.txt'][i % 2]}")
    scams = {r["scam_id"]: {c: r[c] for c in ("addresses", "category", "status", "url")} for r in tables.scam_registry().collect()}
    with open(f"{scratch}/scam_registry.json", "w") as out:
        json.dump({"result": scams}, out, indent=1)
    tables.contract_labels().write.options(**CSV_OPTIONS, escape='"').csv(f"{scratch}/contract_labels.csv")
    return scratch


def test_investigations_from_files_equal_those_from_tables(spark, exports):
    from_files = investigations.run_investigations(spark, exports)
    from_tables = investigations.run_investigations(spark, data_dir("sf0.001"))
    assert {r["job"] for r in from_files.select("job").distinct().collect()} == set(investigations.INVESTIGATIONS)
    assert sorted(from_files.collect(), key=str) == sorted(from_tables.collect(), key=str)
    with pytest.raises(ValueError, match="unknown"):
        investigations.run_investigations(spark, exports, ["scam_campaign"])


def test_payments_are_summed_once_for_all_investigations(spark, exports, monkeypatch):
    jobs, summed, sums = ("scam_exposure_value", "scam_cash_outs"), [], flows.monthly_payments
    alone = [r for job in jobs for r in investigations.run_investigations(spark, exports, [job]).collect()]
    monkeypatch.setattr(flows, "monthly_payments", lambda lines: summed.append(lines) or sums(lines))
    together = investigations.run_investigations(spark, exports, jobs).collect()
    assert len(summed) == 1
    assert sorted(together, key=str) == sorted(alone, key=str)


def test_money_trail_follows_time(spark):
    # Made-up transfers: 0xbad is listed; 0xa pays it, and was paid by it before and after.
    lines = ["5,0xa,0xbad,10,1,1,1", "7,0xbad,0xb,3,1,1,1", "4,0xbad,0xearly,3,1,1,1", "7,0xb,0xc,2,1,1,1", "6,0xb,0xd,2,1,1,1",
             "9,0xc,0xb,1,1,1,1", "9,0xc,0xb,1,1,1,1", "20,0xc,0xbad,1,1,1,1", "8,0xb,0xzero,0,1,1,1", "8,0xb,,5,1,1,1", "no,0xb,0xe,5,1,1,1",
             f"9,0xc,0xhuge,{'9' * 38},1,1,1", f"10,0xc,0xhuge,{'9' * 38},1,1,x", "11,0xhuge,0xf,1,1,1,1"]
    rows = flows.scam_money_trail(lines_frame(spark, lines), registry(spark, [(1, "S", ["0xbad", None]), (2, "S", ["0xnone"])])).collect()
    assert {r["address"]: tuple(r)[1:] for r in rows} == {
        "0xbad": (True, 5, 2, 11), "0xb": (False, 7, 3, 5), "0xc": (False, 7, 1, 2), "0xhuge": (False, 9, 2, None), "0xf": (False, 11, 1, 1)}


def test_long_chains_of_payments_are_followed(spark):
    lines = lines_frame(spark, [f"{i},0x{i},0x{i + 1},1,1,1,1" for i in range(25)])
    rows = flows.scam_money_trail(lines, registry(spark, [(1, "S", ["0x1"])])).collect()
    assert {r["address"]: r["first_block"] for r in rows} == {f"0x{i + 1}": i for i in range(25)}


def test_block_list_ignores_how_addresses_are_written(spark):
    clean = "0x" + "ab" * 20
    scams = registry(spark, [(3, " Phishing ", [clean.upper().replace("X", "x") + "\t", "oops"]), (1, "phishing", ["\n" + clean]), (2, " ", [None, clean[:-1]])])
    listed, bad = scam_lists.clean_listings(scams)
    tx = lines_frame(spark, [f"1,0xs,{clean.upper()} ,5,1,1,1,extra", f"1,0xs,{clean},2,1,1,1", f"1,0xs,{clean},x,1,1,1"])
    assert [tuple(r) for r in scam_lists.scam_block_list(listed, tx).collect()] == [(clean, [1, 3], ["phishing"], False, 2, 7)]
    assert {tuple(r) for r in bad.collect()} == {(2, None), (2, clean[:-1]), (3, "oops")}


def test_cohorts_account_for_every_transaction(spark):
    month = 31 * 86400
    tx = lines_frame(spark, [f"1,0xa,0xb,5,1,1,{t}" for t in (1, 2, month, 3 * month)] + [f"1,0xb,0xb,5,1,1,{month}", "1,,0xb,5,1,1,1"])
    rows = {(r["cohort"].month, r["month"].month): tuple(r)[2:] for r in activity.sender_retention(tx).collect()}
    assert rows == {(1, 1): (1, 1, 1.0, 2), (1, 2): (1, 1, 1.0, 1), (1, 4): (1, 1, 1.0, 1), (2, 2): (1, 1, 1.0, 1)}
