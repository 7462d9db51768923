"""Periods of epoch-second instants: UTC or zoned days and months, and labels.

Days and months are dates, used as group and join keys; labels are text for
reports only, because two-digit years do not sort or parse back reliably.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.fields import epoch_to_day, epoch_to_time, month_of

# The four label styles of the reports: day, month, short day, short month.
LABEL_FORMATS = {"day": "dd/MM/yyyy", "month": "MM/yyyy", "short_day": "dd/MMM/yy",
                 "short_month": "MMM/yy"}


def local_day(epoch: Column, tz: str = "UTC") -> Column:
    """The calendar date of epoch seconds in time zone ``tz``."""
    if tz == "UTC":
        return epoch_to_day(epoch)
    return F.to_date(F.from_utc_timestamp(epoch_to_time(epoch), tz))


def period_labels(df: DataFrame, epoch: str = "epoch", tz: str = "UTC") -> DataFrame:
    """Add day, month and the four text labels of each row's instant."""
    day = local_day(F.col(epoch), tz)
    out = df.withColumns({"day": day, "month": month_of(day)})
    return out.withColumns({f"{name}_label": F.date_format(F.col("day"), fmt)
                            for name, fmt in LABEL_FORMATS.items()})
