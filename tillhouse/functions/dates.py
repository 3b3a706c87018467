"""Date and time helpers. Run timestamps are in UTC; outlets and business dates use UTC+7."""

from datetime import date, datetime, time, timedelta

UTC_OFFSET_HOURS = 7


def business_date(utc_time: str) -> str:
    """Return the local business date for a timezone-naive UTC timestamp."""
    return f"CAST({utc_time} + INTERVAL {UTC_OFFSET_HOURS} HOURS AS date)"


def to_load_timestamp(utc_time: str) -> str:
    """Return midnight of the business date, used as the ``timestamp`` column of loaded rows."""
    return f"CAST({business_date(utc_time)} AS timestamp_ntz)"


def get_utc_bounds(day: date) -> tuple[datetime, datetime]:
    """Return the inclusive UTC start and end timestamps of a business date."""
    offset = timedelta(hours=UTC_OFFSET_HOURS)
    return (
        datetime.combine(day, time.min) - offset,
        datetime.combine(day, time.max) - offset,
    )


def date_range(start_date: str, end_date: str) -> str:
    """Return the dates in an inclusive range, or null if a bound is null or start is after end."""
    return f"IF({start_date} <= {end_date}, sequence({start_date}, {end_date}), NULL)"


def week_start(day: str) -> str:
    """Return the Monday on or before a date."""
    return f"date_sub({day}, weekday({day}))"


def hour_of_day(time_text: str) -> str:
    """Extract the hour from an ``HH:...`` string, or return null if it has no valid hour prefix."""
    return f"IF({time_text} RLIKE '^([01][0-9]|2[0-3]):', CAST(left({time_text}, 2) AS int), NULL)"
