"""Acceptance rules that turn raw transaction lines into typed rows.

Each ledger job historically kept its own notion of a good line, so the same
line can count in one result and not in another.  The rules are kept side by
side here, all derived from one parsed view of the line:

* ``strict``     exactly 7 fields; block number, value (at most 38 digits), gas,
                 gas price and timestamp integers.  The typed transaction table.
* ``activity``   exactly 7 fields; value and timestamp finite numbers in any
                 form, the value rounded half away from zero to whole Wei.
* ``contracts``  exactly 7 fields; value an integer above zero.
* ``gas``        exactly 7 fields; gas, gas price and timestamp integers.
* ``scams``      at least 7 fields; value and timestamp integers.

All of them are narrow (per-row) expressions, so they pipeline into the scan's
whole-stage code and Catalyst only evaluates the fields a job selects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import fields as fx

RULES = ("activity", "contracts", "gas", "scams")


# How each parsed column is read from the split fields of a transaction line.
TX_PARSERS = {
    "block_number": lambda f: fx.as_long(fx.field(f, 0)),
    "from_address": lambda f: fx.field(f, 1),
    "to_address": lambda f: fx.field(f, 2),
    "value_wei": lambda f: fx.as_wei(fx.field(f, 3)),
    "value_rounded_wei": lambda f: fx.as_rounded_wei(fx.field(f, 3)),
    "gas": lambda f: fx.as_long(fx.field(f, 4)),
    "gas_price_wei": lambda f: fx.as_long(fx.field(f, 5)),
    "epoch": lambda f: fx.as_epoch_seconds(fx.field(f, 6)),
    "epoch_number": lambda f: fx.as_finite_epoch(fx.field(f, 6)),
}
# Columns each rule's predicate reads.
RULE_COLUMNS = {
    "strict": ("block_number", "value_wei", "gas", "gas_price_wei", "epoch"),
    "activity": ("value_rounded_wei", "epoch_number"),
    "contracts": ("value_wei",),
    "gas": ("gas", "gas_price_wei", "epoch"),
    "scams": ("value_wei", "epoch"),
}


PARSED_COLUMNS = ("raw_line", "n_fields") + tuple(TX_PARSERS)


def is_parsed(lines: DataFrame) -> bool:
    """True for a table already holding the parsed columns (see ``parsed_lines``)."""
    return set(PARSED_COLUMNS) <= set(lines.columns)


def parse_transaction_lines(lines: DataFrame, columns=None) -> DataFrame:
    """One row per line with its field count and the parsed ``columns``.

    Unparseable fields are NULL; nothing is filtered here.  Each job asks for
    the columns it reads, so no other field is matched.  A table written by
    ``parsed_lines`` is used as it is: its columns are selected, not parsed
    again, and a columnar scan then reads only those columns.
    """
    names = list(TX_PARSERS) if columns is None else [c for c in TX_PARSERS if c in set(columns)]
    if is_parsed(lines):
        return lines.select("raw_line", "n_fields", *names)
    return fx.parse_lines(lines, {n: TX_PARSERS[n] for n in names})


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with all parsed fields: the table to write once and reuse.

    Every rule reads its fields from this table exactly as it would from the
    raw lines, so jobs over it give the same results without any parsing.
    """
    return parse_transaction_lines(lines).select(*PARSED_COLUMNS)


def with_lines(lines: DataFrame, others: DataFrame) -> DataFrame:
    """Two line sources as one, in parsed form if the first has it."""
    return lines.unionByName(parsed_lines(others) if is_parsed(lines) else others)


def _seven(parsed: DataFrame) -> Column:
    return parsed["n_fields"] == 7


def strict_predicate(p: DataFrame) -> Column:
    return (_seven(p) & p["block_number"].isNotNull() & p["value_wei"].isNotNull()
            & p["gas"].isNotNull() & p["gas_price_wei"].isNotNull() & p["epoch"].isNotNull())


def rule_predicate(p: DataFrame, rule: str) -> Column:
    """The acceptance predicate of a named rule over parsed lines."""
    if rule == "strict":
        return strict_predicate(p)
    if rule == "activity":
        return _seven(p) & p["value_rounded_wei"].isNotNull() & p["epoch_number"].isNotNull()
    if rule == "contracts":
        return _seven(p) & F.coalesce(p["value_wei"] > 0, F.lit(False))
    if rule == "gas":
        return (_seven(p) & p["gas"].isNotNull() & p["gas_price_wei"].isNotNull()
                & p["epoch"].isNotNull())
    if rule == "scams":
        return (p["n_fields"] >= 7) & p["value_wei"].isNotNull() & p["epoch"].isNotNull()
    raise ValueError(f"unknown rule {rule!r}")


STRICT_OUTPUT = ("block_number", "from_address", "to_address", "value_wei", "gas", "gas_price_wei", "epoch")


def strict_transactions(lines: DataFrame) -> DataFrame:
    """Typed transactions of lines whose seven fields all parse.

    An empty recipient (a contract creation) becomes NULL.
    """
    p = parse_transaction_lines(lines, STRICT_OUTPUT)
    return p.where(strict_predicate(p)).select(
        "block_number", "from_address",
        F.nullif(F.col("to_address"), F.lit("")).alias("to_address"),
        "value_wei", "gas", "gas_price_wei",
        fx.epoch_to_time(F.col("epoch")).alias("block_time"),
    )


def activity_rows(lines: DataFrame) -> DataFrame:
    """Lines kept by the activity rule: day, epoch and rounded value."""
    p = parse_transaction_lines(lines, RULE_COLUMNS["activity"])
    return p.where(rule_predicate(p, "activity")).select(
        fx.epoch_to_day(F.col("epoch_number")).alias("day"),
        F.col("epoch_number").alias("epoch"),
        F.col("value_rounded_wei").alias("value_wei"),
    )


def gas_rows(lines: DataFrame) -> DataFrame:
    """Lines kept by the gas rule: day, epoch, gas and gas price."""
    p = parse_transaction_lines(lines, RULE_COLUMNS["gas"])
    return p.where(rule_predicate(p, "gas")).select(
        fx.epoch_to_day(F.col("epoch")).alias("day"),
        "epoch", "gas", "gas_price_wei",
    )


def transfers(lines: DataFrame, *, at_least_seven: bool = False,
              positive: bool = False, timed: bool = True) -> DataFrame:
    """Value transfers: lines with an integer value of at most 38 digits.

    ``at_least_seven`` accepts lines with extra trailing fields (the scam
    rule); ``positive`` keeps values above zero only; ``timed`` also requires
    an integer timestamp.  Columns: sender, recipient (as written, '' kept),
    value_wei, epoch, block_time and day.
    """
    p = parse_transaction_lines(lines, ("from_address", "to_address", "value_wei", "epoch"))
    cond = (p["n_fields"] >= 7) if at_least_seven else _seven(p)
    cond = cond & p["value_wei"].isNotNull()
    if positive:
        cond = cond & (p["value_wei"] > 0)
    if timed:
        cond = cond & p["epoch"].isNotNull()
    out = p.where(cond).select(
        F.col("from_address").alias("sender"),
        F.col("to_address").alias("recipient"),
        "value_wei", "epoch",
    )
    return out.withColumns({
        "block_time": fx.epoch_to_time(F.col("epoch")),
        "day": fx.epoch_to_day(F.col("epoch")),
    })


def rejection_reason(p: DataFrame) -> Column:
    """First failing check of the strict rule, NULL for accepted lines."""
    return (F.when(p["n_fields"] != 7, F.lit("field_count"))
            .when(p["block_number"].isNull(), F.lit("block_number"))
            .when(p["value_wei"].isNull(), F.lit("value"))
            .when(p["gas"].isNull(), F.lit("gas"))
            .when(p["gas_price_wei"].isNull(), F.lit("gas_price"))
            .when(p["epoch"].isNull(), F.lit("block_timestamp")))


PROFILES = ("strict",) + RULES


def valid_rows(lines: DataFrame, profile: str) -> DataFrame:
    """The raw lines a profile accepts, unchanged (repeats kept)."""
    columns = RULE_COLUMNS[profile]
    p = parse_transaction_lines(lines, columns)
    return p.where(rule_predicate(p, profile)).select("raw_line")


def typed_rows(lines: DataFrame, profile: str) -> DataFrame:
    """Typed rows of the lines a profile accepts.

    ``strict`` gives the typed transaction table; ``activity`` and ``gas``
    give their per-day rows; ``contracts`` gives positive transfers without a
    time requirement; ``scams`` gives transfers of at least seven fields.
    """
    if profile == "strict":
        return strict_transactions(lines)
    if profile == "activity":
        return activity_rows(lines)
    if profile == "gas":
        return gas_rows(lines)
    if profile == "contracts":
        return transfers(lines, positive=True, timed=False)
    if profile == "scams":
        return transfers(lines, at_least_seven=True, timed=True)
    raise ValueError(f"unknown profile {profile!r}")
