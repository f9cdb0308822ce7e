"""Posting date parsing and UTC date arithmetic."""

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_MONTH_DAY_YEAR_PATTERN = rf"^[A-Za-z]+ [0-9]{{1,2}}, {_YEAR_PATTERN}\z"
_ISO_DATE_PATTERN = rf"^{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z"


def _try_parse_date(text: str, regex: str, date_format: str) -> str:
    # Check the regex first: Spark's date formats alone would accept day 003 and the years 0000 and +20245.
    return f"try_to_date(regexp_substr({text}, r'{regex}'), '{date_format}')"


def parse_long_date(collapsed: str) -> str:
    """Parse a 'Month D, YYYY' date with a full, case-insensitive English month name; return null otherwise."""
    return _try_parse_date(collapsed, _MONTH_DAY_YEAR_PATTERN, "MMMM d, yyyy")


def parse_lenient_date(collapsed: str) -> str:
    """Like `parse_long_date`, but also accept 'Posted on ...', 'Jul 3, 2024', 'July 3,2024' and ISO dates."""
    normalized = (
        f"regexp_replace(regexp_replace({collapsed}, '^Posted on ', ''), ', ?', ', ')"
    )
    abbreviated_date = _try_parse_date(
        normalized, _MONTH_DAY_YEAR_PATTERN, "MMM d, yyyy"
    )
    return f"coalesce({parse_long_date(normalized)}, {abbreviated_date}, {_try_parse_date(normalized, _ISO_DATE_PATTERN, 'yyyy-MM-dd')})"


def date_shape(collapsed: str) -> str:
    """Return the format mask of a date string: 'Jul 3, 2024' becomes 'a 9, 9999'."""
    return (
        rf"regexp_replace(regexp_replace({collapsed}, r'\p{{L}}+', 'a'), '[0-9]', '9')"
    )


def micros_between(start: str, end: str) -> str:
    """Return the elapsed microseconds between two timestamps."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}))"


def week_start(day: str) -> str:
    """Return the Monday on or before the given date."""
    return f"date_sub({day}, weekday({day}))"
