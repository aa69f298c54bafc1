"""SQL expressions for dates and local timestamps, all independent of the session time zone."""

from __future__ import annotations

from tickerstar.functions.text import is_full_match

_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?"
)


def parse_timestamp(text: str) -> str:
    """Parse `YYYY-MM-DD hh:mm:ss[.ffffff]` as `timestamp_ntz`; return null for any other input."""
    return f"IF({is_full_match(text, _TIMESTAMP_PATTERN)}, try_cast({text} AS timestamp_ntz), NULL)"


def date_of(timestamp: str) -> str:
    """Return the calendar date of a local timestamp."""
    return f"CAST({timestamp} AS date)"


def month_start(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'MONTH')"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which uses the session time zone."""
    return f"(CAST({date_of(timestamp)} AS timestamp_ntz) + make_dt_interval(0, hour({timestamp})))"


def time_slot(timestamp: str, window_minutes: int) -> str:
    """Return the index of the tumbling window that contains the timestamp."""
    epoch_minutes = f"unix_date({date_of(timestamp)}) * 1440L + hour({timestamp}) * 60 + minute({timestamp})"
    return f"floor(({epoch_minutes}) / {window_minutes})"


def local_time_to_instant(time_zone: str, timestamp: str) -> str:
    """Convert a local timestamp in the given time zone to an instant (`timestamp_ltz`)."""
    return f"CAST(concat(CAST({timestamp} AS string), ' {time_zone}') AS timestamp_ltz)"


def instant_to_local_time(time_zone: str, instant: str) -> str:
    """Convert an instant to a local timestamp (`timestamp_ntz`) in the given time zone."""
    utc_timestamp = (
        f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({instant}) * INTERVAL 1 MICROSECOND"
    )
    return f"convert_timezone('UTC', '{time_zone}', {utc_timestamp})"


def calendar_attributes(date: str) -> dict[str, str]:
    """Return the date dimension's derived columns, with full English day and month names."""
    return {
        "day": f"dayofmonth({date})",
        "dayofweek": f"date_format({date}, 'EEEE')",
        "month": f"date_format({date}, 'MMMM')",
        "quarter": f"quarter({date})",
        "year": f"year({date})",
    }
