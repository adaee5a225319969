"""Row-level validation and pseudonymization."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from carelake.functions.text import fingerprint


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of the columns is null."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def add_quality_flags(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add one boolean column per named rule and keep every row. A flag is null if its rule evaluates to null."""
    return df.selectExpr("*", *(f"{rule} AS {name}" for name, rule in rules.items()))


def pseudonymize(
    df: DataFrame, name_columns: Sequence[str], drop_columns: Sequence[str]
) -> DataFrame:
    """Replace the name columns with `name_hash` and drop other direct identifiers.

    The hash is unsalted so that equal names can still be matched. This is not anonymization.
    """
    hashed = df.selectExpr("*", f"{fingerprint(name_columns, ' ')} AS name_hash")
    return hashed.drop(*name_columns, *drop_columns)
