"""Test helpers for generating synthetic text and small document DataFrames."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df, get_physical_plan

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "id",
    "node",
    "block",
    "position",
    "range",
    "label",
    "part",
    "content",
    "bytes",
    "a.b",
)


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ka lo mi ter us en ba ri so dun fe ga",
) -> str:
    """Generate random words of one to three syllables, separated by spaces."""
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with new random tokens."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts, with sequential IDs starting at 0."""
    return create_df(
        spark, "doc_id long, text string", list(enumerate(texts))
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add string columns whose values equal their names, to test for column name collisions."""
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def reference_tokenize(text: str | None) -> list[str]:
    """Split the text into lowercase alphanumeric tokens."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Python execution, cross joins or nested loop joins."""
    assert not re.search(
        "Python|Arrow|Pandas|CartesianProduct|NestedLoopJoin", get_physical_plan(df)
    )


def connect_text_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each text table."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "labels", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection
