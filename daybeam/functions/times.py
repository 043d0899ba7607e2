"""Date and time arithmetic on `timestamp_ntz` values.

These functions never convert through a timezone-aware timestamp (as `date_trunc` or
`lit(datetime)` would), so results do not depend on the session or system time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybeam.config import RULES, Rules

_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def ntz_literal(value: date | datetime | Column) -> Column:
    """Convert a value to a `timestamp_ntz` column. Dates are converted to midnight."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def hours_interval(count: int) -> Column:
    """Return an interval of `count` hours."""
    return F.expr(f"INTERVAL {count:d} HOURS")


def minutes_interval(count: int) -> Column:
    """Return an interval of `count` minutes."""
    return F.expr(f"INTERVAL {count:d} MINUTES")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from `start` to a later `end`."""
    return (end - start).cast("interval minute").cast("long")


def period_start(ts: Column, duration: str) -> Column:
    """Truncate `ts` to a duration such as `1 hour`, using integer rather than calendar arithmetic.

    This uses a tumbling window, and Spark allows only one per plan operator.
    """
    return F.window(ts, duration)["start"]


def previous_microsecond(ts: Column) -> Column:
    """Return the last representable timestamp before `ts`."""
    return ts - F.expr("INTERVAL 1 MICROSECOND")


def ceil_date(ts: Column) -> Column:
    """Return the date of the first midnight at or after `ts`."""
    return F.date_add(F.to_date(previous_microsecond(ts)), 1)


def month_start(ts: Column) -> Column:
    """Return the first day of the month containing `ts`."""
    return F.trunc(F.to_date(ts), "month")


def time_of_day(ts: Column) -> Column:
    """Return the interval elapsed since midnight."""
    return ts - ntz_literal(F.to_date(ts))


def lead_days(target_ts: Column, issued_ts: Column) -> Column:
    """Return the forecast lead time in calendar days, from `issued_ts` to `target_ts`."""
    return F.datediff(F.to_date(target_ts), F.to_date(issued_ts))


def local_timestamp(date_str: Column, time_str: Column) -> Column:
    """Parse `yyyy-MM-dd` and `HH:mm:ss` strings as a timestamp; null if either is null or invalid."""
    text = F.concat(date_str, F.lit(" "), time_str)
    return F.when(
        text.rlike(rf"\A{_ISO_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def to_market_time(
    ts: Column, tzoffset: Column, market_offset: float = RULES.market_offset
) -> Column:
    """Convert local time to market time. Supports fractional offsets; returns null on overflow."""
    return F.try_subtract(
        ts, F.try_multiply(hours_interval(1), tzoffset - market_offset)
    )


def calendar_features(ts: Column) -> dict[str, Column]:
    """Return the hour of day (0-23) and the month (1-12) as a mapping for `withColumns`."""
    return {"hour": F.hour(ts), "month": F.month(ts)}


def run_bounds(as_of: datetime | Column, rules: Rules = RULES) -> Column:
    """Return the time bounds of the run at `as_of` as a struct of inclusive midnight timestamps.

    For a literal `as_of` the fields are constant-folded, which enables predicate pushdown.
    """
    run_date = F.to_date(ntz_literal(as_of))
    offsets = {
        "history_start": -rules.history_days,
        "cap_start": -rules.cap_days,
        "horizon_start": rules.first_horizon_day,
        "horizon_end": rules.last_horizon_day,
    }
    dates = F.struct(*(F.date_add(run_date, days) for days in offsets.values()))
    return dates.cast(
        f"struct<{', '.join(f'{name} timestamp_ntz' for name in offsets)}>"
    )
