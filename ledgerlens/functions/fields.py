"""Field-level parsing of comma-separated ledger lines.

Lines are split at every comma with no quoting, and fields are addressed by
position.  Numbers are recognised by pattern before they are cast, so a cast
never sees text it would silently reinterpret (``try_cast`` alone would round
``'1.5'`` or accept ``'1e3'`` where an integer is required).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An integer: optional sign and decimal digits, with surrounding white space
# (space, tab, carriage return, new line) ignored.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# An amount in Wei: an integer of at most 38 digits, the width of DECIMAL(38,0).
WEI_PATTERN = r"^\s*([+-]?[0-9]{1,38})\s*$"
# A plain decimal number: optional sign, digits, optional fraction; no exponent.
PLAIN_NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"
# A number in any decimal or exponent form.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
# A canonical address: 0x and 40 lower-case hex digits, nothing around it.
CANONICAL_ADDRESS_PATTERN = r"^0x[0-9a-f]{40}$"

WEI = "decimal(38,0)"
# A number whose digits before any exponent are all zero.
ZERO_PATTERN = r"^[+-]?[0.]+(?:[eE]|$)"
# Epoch seconds of the years 0001 to 9999, which every client can show as a date.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def split_fields(line: Column | str) -> Column:
    """All comma-separated fields of a line, trailing empty fields kept."""
    return F.split(_col(line), ",", -1)


def parse_lines(lines: DataFrame, parsers: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """raw_line, n_fields and one column per parser, each computed once per line.

    ``parsers`` map an output name to a function of the split fields.  The
    parsed values come out of a generator (``inline``), which Catalyst never
    pushes a filter through, so a later filter on a parsed column reads the
    value instead of repeating its pattern match.
    """
    split = lines.select("raw_line", split_fields("raw_line").alias("_f"))
    f = F.col("_f")
    parsed = F.struct(F.size(f).alias("n_fields"), *[p(f).alias(n) for n, p in parsers.items()])
    return split.select("raw_line", F.inline(F.array(parsed)))


def field(fields: Column | str, position: int) -> Column:
    """Field at a 0-based position, NULL past the end of the line."""
    return F.get(_col(fields), position)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _matched(text: Column, pattern: str) -> Column:
    """The pattern's first group, or '' when the text does not match.

    Every cast below turns '' into NULL, so each field is matched once.
    """
    return F.regexp_extract(text, pattern, 1)


def as_long(text: Column) -> Column:
    """The text as a 64-bit integer, or NULL when it is not one."""
    return _matched(text, INTEGER_PATTERN).try_cast("bigint")


def as_wei(text: Column) -> Column:
    """The text as an exact integer of at most 38 digits, or NULL."""
    return _matched(text, WEI_PATTERN).try_cast(WEI)


def as_rounded_wei(text: Column) -> Column:
    """Any decimal or exponent number rounded half away from zero to whole Wei.

    NULL when the text is no number or the rounded value needs more than 38
    digits.  NaN and infinities are not numbers here.  Zero is zero with any
    exponent, also where the cast would run out of digits (``0e38``).
    """
    number = _matched(text, NUMBER_PATTERN)
    return F.coalesce(number.try_cast(WEI), F.when(number.rlike(ZERO_PATTERN), F.lit(0).cast(WEI)))


def as_finite_double(text: Column) -> Column:
    """Any decimal or exponent number as a finite double, else NULL."""
    value = _matched(text, NUMBER_PATTERN).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def as_finite_epoch(text: Column) -> Column:
    """A finite number of epoch seconds, else NULL."""
    return as_finite_double(text)


def as_plain_double(text: Column) -> Column:
    """A plain decimal number (no thousands separator, suffix or exponent)."""
    return _matched(text, PLAIN_NUMBER_PATTERN).try_cast("double")


def as_epoch_seconds(text: Column) -> Column:
    """An integer timestamp of any year, else NULL."""
    return as_long(text)


def _in_calendar(seconds: Column) -> Column:
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)


def epoch_to_time(seconds: Column) -> Column:
    """Epoch seconds (whole or fractional) as a timestamp instant.

    NULL outside the years 1 to 9999: such a line counts, but has no time to show.
    """
    return F.timestamp_seconds(_in_calendar(seconds))


def epoch_to_day(seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds, independent of the session zone.

    NULL outside the years 1 to 9999, so those lines form a day of their own.
    """
    return F.date_from_unix_date(F.floor(_in_calendar(seconds) / F.lit(86400)).try_cast("int"))


def month_of(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def sum_of_sums(partial: str, when: Column | None = None) -> Column:
    """The sum of partial sums (of the rows for which ``when`` holds), NULL if any of them is.

    ``try_sum`` gives NULL for a total beyond 38 digits; summing such totals again
    would skip the NULL and give a number that is too small.
    """
    chosen = F.lit(True) if when is None else when
    return F.when(~F.coalesce(F.bool_or(chosen & F.col(partial).isNull()), F.lit(False)), F.try_sum(F.when(chosen, F.col(partial))))


def is_canonical_address(address: Column) -> Column:
    return F.coalesce(address.rlike(CANONICAL_ADDRESS_PATTERN), F.lit(False))
