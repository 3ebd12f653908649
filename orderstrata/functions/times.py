"""Arithmetic and formatting for timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which shifts timestamps
that fall in a daylight saving gap. The expressions here avoid that conversion and give the same result in any session.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
EPOCH = datetime(1970, 1, 1)


def timestamp(moment: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'")


def processing_time(as_of: datetime | None) -> Column:
    """Return ``as_of`` if given (for reproducible runs), otherwise the current time truncated to milliseconds."""
    if as_of is None:
        return F.expr(
            "CAST(date_trunc('MILLISECOND', current_timestamp()) AS TIMESTAMP_NTZ)"
        )
    return timestamp(as_of)


def date_key(time_col: Column | str) -> Column:
    """Format the date as yyyy-MM-dd."""
    return F.to_date(time_col).cast("string")


def month_key(time_col: Column | str) -> Column:
    """Format the month as yyyy-MM."""
    return F.substring(date_key(time_col), 1, 7)


def lookback_date_key(reference_date: date, days: int) -> str:
    """Return the date key for ``days`` days before ``reference_date``."""
    return (reference_date - timedelta(days=days)).isoformat()


def in_date_range(
    time_col: str, start_date: date, end_date: date | None = None
) -> Column:
    """Build a filter for ``start_date`` to ``end_date``, inclusive, that supports predicate pushdown."""
    upper_bound = (
        f" AND {time_col} < TIMESTAMP_NTZ '{end_date + timedelta(days=1)}'"
        if end_date
        else ""
    )
    return F.expr(f"{time_col} >= TIMESTAMP_NTZ '{start_date}'{upper_bound}")


def format_timestamp(time_col: str) -> Column:
    """Format the timestamp as yyyy-MM-dd HH:mm:ss."""
    return F.substring(F.col(time_col).cast("string"), 1, 19)


def time_of_day(time_col: str) -> Column:
    """Format the timestamp as HH:mm:ss."""
    return F.substring(format_timestamp(time_col), 12, 8)


def hour_start(time_col: str) -> Column:
    return F.timestamp_add(
        "HOUR", F.hour(time_col), F.to_date(time_col).cast("timestamp_ntz")
    )


def is_weekend(time_col: str) -> Column:
    """Return true for Saturday and Sunday, and false for other days and null timestamps."""
    return F.expr(f"coalesce(weekday({time_col}) >= 5, false)")


def _units_between(start: Column | str, end: Column | str, unit: str) -> Column:
    return F.call_function(
        "div", F.try_subtract(end, start), F.expr(f"INTERVAL 1 {unit}")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return _units_between(start, end, "MICROSECOND")


def epoch_micros(time_col: Column | str) -> Column:
    return micros_between(timestamp(EPOCH), time_col)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count complete 24-hour periods, truncating toward zero. For example, 23:00 to 01:00 is 0 days."""
    return _units_between(start, end, "DAY").cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds as an exact decimal."""
    return F.try_subtract(end, start).cast("decimal(18,6)")
