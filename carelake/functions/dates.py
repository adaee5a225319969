"""Date and timestamp helpers. Days, months and years are always evaluated in UTC."""

from datetime import UTC, date, datetime, time

SECONDS_PER_DAY = 86_400


def start_of_day(day: date) -> datetime:
    """Convert a Python date to a datetime at midnight UTC."""
    return datetime.combine(day, time.min, UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a Python datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def date_literal(day: date) -> str:
    """Format a Python date as a SQL date literal."""
    return f"DATE '{day.isoformat()}'"


def time_literal(dt: datetime) -> str:
    """Format a Python datetime as a SQL timestamp literal."""
    return f"TIMESTAMP_LTZ '{as_utc(dt).isoformat()}'"


def utc_day(timestamp: str) -> str:
    """Extract the UTC date from a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY}) AS INT))"


def utc_month(timestamp: str) -> str:
    """Extract the UTC month from a timestamp, formatted as yyyy-MM."""
    return f"date_format({utc_day(timestamp)}, 'yyyy-MM')"


def utc_year(timestamp: str) -> str:
    """Extract the UTC year from a timestamp."""
    return f"year({utc_day(timestamp)})"


def in_years(timestamp: str, start_year: int, end_year: int) -> str:
    """Build a timestamp filter for an inclusive range of years, in a form that supports predicate pushdown."""
    start, end = (
        time_literal(datetime(year, 1, 1)) for year in (start_year, end_year + 1)
    )
    return f"({timestamp} >= {start} AND {timestamp} < {end})"


def utc_midnight(day: str) -> str:
    """Convert a date to a timestamp at midnight UTC."""
    return f"timestamp_seconds(unix_date({day}) * {SECONDS_PER_DAY}L)"


def days_between(start_ts: str, end_ts: str) -> str:
    """Count the calendar days between the UTC dates of two timestamps."""
    return f"datediff({utc_day(end_ts)}, {utc_day(start_ts)})"


def date_key(day: str) -> str:
    """Convert a date to an integer key in yyyyMMdd format."""
    return f"CAST(date_format({day}, 'yyyyMMdd') AS INT)"


def full_years_between(start_date: str, end_date: str) -> str:
    """Count the years between two dates, rounded down. In non-leap years, a 29 February anniversary is the 28th."""
    year_diff = f"(year({end_date}) - year({start_date}))"
    return f"({year_diff} - CAST(add_months({start_date}, 12 * {year_diff}) > {end_date} AS BIGINT))"
