"""Number recognisers against a Decimal-based brute-force version."""

import re
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions import fields as fx

SPACE = st.sampled_from(["", " ", "  ", "\t", "\r", " \r"])
DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=45)


@st.composite
def number_text(draw):
    sign = draw(st.sampled_from(["", "+", "-"]))
    whole = draw(DIGITS)
    frac = draw(st.one_of(st.just(""), st.builds(lambda d: "." + d, st.text(alphabet="0123456789", max_size=6))))
    exp = draw(st.one_of(st.just(""), st.builds(lambda e: f"e{e}", st.integers(-5, 45))))
    junk = draw(st.sampled_from(["", "", "", "x", ",", "NaN"]))
    return draw(SPACE) + sign + whole + frac + exp + junk + draw(SPACE)


def expect_long(text):
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2 ** 63 <= v < 2 ** 63 else None


def expect_wei(text):
    m = re.fullmatch(r"\s*([+-]?[0-9]{1,38})\s*", text)
    return Decimal(int(m.group(1))) if m else None


def expect_rounded(text):
    m = re.fullmatch(r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*", text)
    if not m:
        return None
    try:
        v = Decimal(m.group(1)).quantize(Decimal(1), rounding=ROUND_HALF_UP, context=Context(prec=200))
    except InvalidOperation:
        return None
    return v if len(v.as_tuple().digits) <= 38 else None


@settings(max_examples=8, deadline=None)
@given(st.lists(number_text(), min_size=50, max_size=150))
def test_recognisers_match_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", fx.as_long(F.col("t")).alias("l"), fx.as_wei(F.col("t")).alias("w"),
                     fx.as_rounded_wei(F.col("t")).alias("r")).collect()
    for row in rows:
        assert row["l"] == expect_long(row["t"]), row["t"]
        assert row["w"] == expect_wei(row["t"]), row["t"]
        assert row["r"] == expect_rounded(row["t"]), row["t"]
