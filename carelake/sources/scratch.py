"""Working space that outlives any executor, under the folder named by `spark.checkpoint.dir`."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from carelake.sources import files


def _get_scratch_root(spark: SparkSession) -> str:
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    # In local mode, fall back to a temporary directory that is deleted when the process exits.
    temp_dir = tempfile.mkdtemp(prefix="carelake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark_context.setCheckpointDir(temp_dir)
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared scratch space. The directory isn't created until the first write."""
    return f"{_get_scratch_root(spark)}/carelake-{purpose}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, options: Mapping[str, str] = files.PARQUET_OPTIONS
) -> DataFrame:
    """Write `df` to shared scratch space as Parquet with the given writer `options`, and read it back.

    This truncates the lineage, survives executor loss, and gives Spark accurate sizes for planning later joins.
    """
    return _materialize_to_parquet(
        df, new_scratch_path(df.sparkSession, "rows"), options
    )


@contextmanager
def materialized(
    df: DataFrame, options: Mapping[str, str] = files.PARQUET_OPTIONS
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch directory on exit. The result must not be read after the block."""
    scratch_path = new_scratch_path(df.sparkSession, "rows")
    materialized_df = _materialize_to_parquet(df, scratch_path, options)
    try:
        yield materialized_df
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(
            df.sparkSession, scratch_path
        )
        file_system.delete(hadoop_path, True)


def _materialize_to_parquet(
    df: DataFrame, output_path: str, options: Mapping[str, str]
) -> DataFrame:
    df.write.options(**options).parquet(output_path)
    return df.sparkSession.read.schema(df.schema).parquet(output_path)
