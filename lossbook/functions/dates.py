"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossbook.rules import REPORT_YEARS

Clock = datetime | Column

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def to_clock_column(clock: Clock) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal. A column of per-row timestamps is returned unchanged."""
    if isinstance(clock, datetime):
        return F.lit(clock.isoformat(" ")).cast("timestamp_ntz")
    return clock


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return F.expr(f"INTERVAL {num_days:d} DAYS")


def parse_date(col_name: str) -> Column:
    """Parse a string column as ``yyyy-M-d``, returning null unless the entire value is a valid date."""
    text = F.col(col_name)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def default_thrudate(clock: Column) -> Column:
    """Return the latest quarter end at least one full calendar month before ``clock``."""
    return F.date_sub(F.trunc(F.add_months(clock.cast("date"), -1), "quarter"), 1)


def default_fromdate(thrudate: Column) -> Column:
    """Return January 1 of the first year of the standard reporting period ending on ``thrudate``."""
    return F.add_months(F.trunc(thrudate, "year"), -12 * (REPORT_YEARS - 1))


def format_batch_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyMMdd-HHmmss``."""
    return F.translate(F.substring(timestamp.cast("string"), 3, 17), " -:", "-")


def format_nanosecond_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``2025-03-04T05:06:07.123456000``, always with nine fractional digits."""
    text = F.translate(timestamp.cast("string"), " ", "T")
    fractional_seconds = F.split_part(text, F.lit("."), F.lit(2))
    return F.concat(
        F.substring_index(text, ".", 1), F.lit("."), F.rpad(fractional_seconds, 9, "0")
    )
