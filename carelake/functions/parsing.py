"""Parsers for raw string columns. Invalid values become null, and leading and trailing spaces are ignored.

Each value is validated with a regex before casting, because Spark's casts also accept strings such as `NaN`,
`12d` or `2021`, and a single NaN would propagate to every sum that includes it.
"""

_AMOUNT_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^ *{pattern} *\z'"


def parse_amount(text: str) -> str:
    """Parse an optionally signed decimal number of any length as a double."""
    return f"CASE WHEN {_matches_pattern(text, _AMOUNT_PATTERN)} THEN CAST({text} AS DOUBLE) END"


def parse_date(text: str) -> str:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return f"CASE WHEN {_matches_pattern(text, _DATE_PATTERN)} THEN try_cast({text} AS DATE) END"


def parse_time(text: str) -> str:
    """Parse an ISO 8601 timestamp. The time zone defaults to UTC and the time to midnight."""
    return f"""try_cast(CASE WHEN {_matches_pattern(text, f"{_DATE_PATTERN}({_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?")} THEN trim({text}) ||
        CASE WHEN octet_length(trim({text})) = 10 THEN 'T00:00:00Z'
             WHEN endswith(rtrim({text}), 'Z') OR substr(rtrim({text}), -6, 1) IN ('+', '-') THEN ''
             ELSE 'Z' END
        END AS TIMESTAMP_LTZ)"""
