"""DataFrame utilities shared by the text operators."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carelake.session import MAX_SHUFFLE_PARTITIONS
from carelake.sources.scratch import materialize, materialized

ROWS_PER_FILE = 100_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_OVERHEAD_BYTES = 64


def store(df: DataFrame, rows: float | None = None) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and have Spark clean up its shuffle files.

    For narrow tables, pass an estimated maximum row count as `rows` to size the output files. Otherwise the
    table inherits the partition count needed for the text data and is written as many small files.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(
            (
                df
                if rows is None
                else df.repartition(_partition_count(rows, ROWS_PER_FILE))
            ),
            options={},
        )


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame like `store`, and release its storage when the context exits."""
    with ExitStack() as stack:
        with _shuffle_cleanup_enabled(df.sparkSession):
            materialized_df = stack.enter_context(materialized(df, options={}))
        yield materialized_df


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def partitions_for(
    spark: SparkSession, total_size: float, partition_size: float
) -> int:
    """Return the partition count for `total_size`, no lower than the session's shuffle partition count."""
    return max(
        _partition_count(total_size, partition_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _partition_count(total_size: float, partition_size: float) -> int:
    return min(int(total_size / partition_size) + 1, MAX_SHUFFLE_PARTITIONS)


def collect_in_batches(
    df: DataFrame, payload_column: str, max_bytes: int
) -> Iterator[list[Row]]:
    """Yield all rows in one or more batches, each a single row or at most `max_bytes` of binary `payload_column`.

    This size bound makes a batch safe to broadcast. Only one batch and one partition are in memory at a time.
    """
    batch, batch_bytes = [], 0
    for row in store(df).toLocalIterator():
        row_bytes = len(row[payload_column]) + _ROW_OVERHEAD_BYTES
        if batch and batch_bytes + row_bytes > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(row)
        batch_bytes += row_bytes
    yield batch


def wrap_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a `row` struct so that `extra_columns` can be added without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unwrap_row(df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Flatten the `row` struct and append `extra_columns`, which replace any fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in field_names), *extra_columns
    )


def fingerprint(*columns: str) -> Column:
    """Hash the columns as strings with SHA-256 and return the first 128 bits in hex. Nulls are treated as empty."""
    concatenated = F.concat_ws(
        "\0", *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns)
    )
    return F.substring(F.sha2(concatenated, 256), 1, 32)


def word_count(text_column: str = "text") -> Column:
    """Count the tokens separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")
