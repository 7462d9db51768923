"""Period labels, projections and casts."""

import datetime as dt

from conftest import lines_frame
from ledgerlens.functions.periods import period_labels
from ledgerlens.operators.projections import cast_columns, preview, project_fields


def test_period_labels_in_utc_and_a_zone(spark):
    df = spark.createDataFrame([(1514764799,)], "epoch long")
    utc = period_labels(df).first()
    assert utc["day"] == dt.date(2017, 12, 31) and utc["month"] == dt.date(2017, 12, 1)
    assert (utc["day_label"], utc["month_label"], utc["short_day_label"], utc["short_month_label"]) == \
        ("31/12/2017", "12/2017", "31/Dec/17", "Dec/17")
    tokyo = period_labels(df, tz="Asia/Tokyo").first()
    assert tokyo["day"] == dt.date(2018, 1, 1)


def test_projection_and_casts(spark):
    lines = lines_frame(spark, ["1,0xa,0xb,12,x", "2,0xc"])
    picked = project_fields(lines, {"block": 0, "value": 3, "gas": 4})
    typed = cast_columns(picked, {"block": "bigint", "value": "decimal(38,0)", "gas": "bigint"})
    rows = [tuple(r) for r in preview(typed, ["block"]).collect()]
    assert rows == [(1, 12, None), (2, None, None)]


def test_profiles_and_valid_rows(spark):
    from ledgerlens.functions.rules import typed_rows, valid_rows
    # Made-up lines: one good, one with a fractional value, one cut short.
    lines = lines_frame(spark, ["1,0xa,0xb,5,21000,7,100", "1,0xa,0xb,1.5,21000,7,100", "1,0xa"])
    assert valid_rows(lines, "strict").count() == 1
    assert valid_rows(lines, "activity").count() == 2
    assert typed_rows(lines, "gas").count() == 2
