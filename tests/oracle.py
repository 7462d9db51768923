"""Running a job and its reference SQL side by side and comparing rows."""

import decimal
import math
import os

import duckdb

TABLES = ("tx_lines", "internal_lines", "block_lines", "contract_lines", "scam_registry", "price_quotes",
          "market_quotes", "contract_labels")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records):
    out = [tuple(norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, con, sql):
    rel = con.sql(sql)
    assert df.columns == rel.columns
    assert rows_of(df.collect()) == rows_of(rel.fetchall())
