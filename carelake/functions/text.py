"""String literal, hashing and ID encoding expressions."""

from collections.abc import Iterable

_UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def text_literal(value: str) -> str:
    """Escape and quote a Python string as a SQL literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_in(column: str, values: Iterable[str]) -> str:
    """Build an IN predicate for a string column that evaluates to false for nulls."""
    in_list = ", ".join(map(text_literal, values))
    return f"({column} IS NOT NULL AND {column} IN ({in_list}))" if in_list else "false"


def fingerprint(columns: Iterable[str], separator: str) -> str:
    """Compute the SHA-256 hex digest of the columns concatenated with a separator, skipping nulls."""
    return f"sha2(concat_ws({text_literal(separator)}, {', '.join(columns)}), 256)"


def packed_id(column: str) -> str:
    """Encode an ID as collision-free binary: 16 bytes for a lowercase UUID, and more for any other string."""
    id_string = f"string({column})"
    return f"IF({id_string} RLIKE r'{_UUID_PATTERN}', unhex(replace({id_string}, '-', '')), binary({id_string} || space(17)))"
