"""Readers: text line folders, the JSON registry document and headed daily CSV."""

import json
import os

from ledgerlens.operators import activity, scams
from ledgerlens.sources.lines import read_lines, scan_transactions
from ledgerlens.sources.prices import read_daily_csv, type_price_quotes
from ledgerlens.sources.registry import read_registry_json


def test_text_lines_read_like_parquet(spark, scratch):
    folder = os.path.join(scratch, "tx")
    os.makedirs(folder)
    # Made-up export lines, one with a trailing carriage return.
    with open(os.path.join(folder, "part-0.txt"), "w", newline="") as fh:
        fh.write("block_number,from,to,value,gas,gas_price,ts\n")
        fh.write("1,0xa,0xb,5,21000,7,1514764800\r\n")
        fh.write("2,0xa,0xc,6,21000,9,1514851200\n")
    lines = read_lines(spark, folder)
    assert lines.count() == 3
    typed = scan_transactions(spark, folder)
    assert sorted(r["value_wei"] for r in typed.collect()) == [5, 6]
    assert activity.daily_activity(lines).count() == 2


def test_registry_json_document(spark, scratch):
    path = os.path.join(scratch, "scams.json")
    # A made-up registry document in the id-keyed form.
    doc = {"result": {
        "11": {"id": "11", "name": "x", "url": "https://x.example", "coin": "ETH", "category": "Phishing",
               "subcategory": None, "addresses": ["0xa", "0xa"], "status": "Active", "description": None},
        "12": {"id": "12", "name": "y", "url": "https://y.example", "coin": "ETH", "category": "Scam",
               "subcategory": "Fake", "addresses": [], "status": "Offline", "description": "d"}}}
    with open(path, "w") as fh:
        json.dump(doc, fh)
    registry = read_registry_json(spark, path)
    rows = {r["scam_id"]: r for r in registry.collect()}
    assert set(rows) == {11, 12} and rows[11]["category"] == "Phishing"
    flat = scams.scam_addresses(registry).collect()
    assert [(r["scam_id"], r["address"]) for r in flat] == [(11, "0xa"), (11, "0xa")]


def test_daily_csv_with_bom_crlf_and_spaced_header(spark, scratch):
    path = os.path.join(scratch, "prices.csv")
    # Made-up quotes written the way a spreadsheet export looks.
    with open(path, "wb") as fh:
        fh.write("\ufeffDate, Timestamp, Open, High, Low, Vol, Price\r\n".encode("utf-8"))
        fh.write(b"02/01/2018,1514851200,1.5,2,1,3.25,1.75\r\n")
        fh.write(b"01/01/2018,1514764800,-,2,1,3.5K,1,180.25")
    raw = read_daily_csv(spark, path)
    assert raw.columns == ["date", "timestamp", "open", "high", "low", "volume", "price"]
    quotes = raw.withColumnsRenamed({"date": "quote_date", "timestamp": "unix_ts"})
    typed = {r["day"].isoformat(): r for r in type_price_quotes(quotes).collect()}
    assert typed["2018-01-02"]["volume"] == 3.25 and typed["2018-01-02"]["price"] == 1.75
    assert typed["2018-01-01"]["open"] is None and typed["2018-01-01"]["volume"] is None
