"""SQL expressions for transaction timestamps. All use UTC, regardless of the session time zone."""

HOUR = 3600
DAY = 86400

_STRICT_TIME_PATTERN = r"^\d{2}-\d{2}-(?!0000)\d{4} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_LENIENT_TIME_PATTERN = (
    r"^ *(\d{1,4})-(\d{1,4})-(\d{1,4}) +(\d{1,4}):(\d{1,4}):(\d{1,4})(?!\d)"
)


def parse_time(text: str) -> str:
    """Parse a timestamp strictly as ``dd-MM-yyyy HH:mm:ss``, returning null for other formats or invalid dates."""
    # Reordering the fields into ISO format and casting is much faster than parsing with a pattern.
    iso_text = f"concat(substr({text}, 7, 4), substr({text}, 3, 4), substr({text}, 1, 2), substr({text}, 11), 'Z')"
    return f"if({text} RLIKE r'{_STRICT_TIME_PATTERN}', try_cast({iso_text} AS TIMESTAMP_LTZ), NULL)"


def floor_seconds(ts: str, interval_seconds: int) -> str:
    """Return the epoch seconds of ``ts``, rounded down to a multiple of ``interval_seconds``."""
    return f"(unix_seconds({ts}) - pmod(unix_seconds({ts}), {interval_seconds}))"


def floor_time(ts: str, interval_seconds: int) -> str:
    return f"timestamp_seconds({floor_seconds(ts, interval_seconds)})"


def utc_date(ts: str) -> str:
    return f"date_from_unix_date(int({floor_seconds(ts, DAY)} DIV {DAY}))"


def utc_week(ts: str) -> str:
    """Return the Monday of the week containing ``ts``."""
    return f"trunc({utc_date(ts)}, 'week')"


def utc_month(ts: str) -> str:
    return f"trunc({utc_date(ts)}, 'month')"


def start_of_day(day: object) -> str:
    """Return a timestamp literal for midnight UTC on ``day``, given as a date or an ISO string."""
    return f"TIMESTAMP '{day} 00:00:00Z'"


def twelve_hour_clock(ts: str) -> str:
    """Emulate parsing ``ts`` with a 12-hour pattern and no AM/PM: hour 12 becomes 00, other hours are unchanged."""
    epoch_seconds = f"unix_seconds({ts})"
    return f"timestamp_seconds({epoch_seconds} - if(pmod({epoch_seconds}, {DAY}) DIV {HOUR} = 12, {12 * HOUR}, 0))"


def parse_time_leniently(text: str) -> str:
    """Parse a timestamp with the lenient legacy rules.

    Uses a 12-hour clock, allows unpadded fields and ignores trailing text. Out-of-range fields roll over, so
    31 February becomes a date in March.
    """
    day, month, year, hour, minute, second = (
        f"try_cast(regexp_extract({text}, r'{_LENIENT_TIME_PATTERN}', {group}) AS INT)"
        for group in range(1, 7)
    )
    epoch_days = f"bigint(unix_date(add_months(make_date({year}, 1, 1), {month} - 1))) + {day} - 1"
    adjusted_hour = f"decode({hour}, 12, 0, {hour})"
    return f"timestamp_seconds(({epoch_days}) * {DAY} + {adjusted_hour} * {HOUR} + {minute} * 60 + {second})"
