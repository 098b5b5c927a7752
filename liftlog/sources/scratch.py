"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage, and has an on-disk size that
Spark can use to decide whether to broadcast it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from liftlog.functions import column_name
from liftlog.sources.filesystem import FileSystem, unique_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="liftlog-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint folder."""
    return unique_path(shared_folder(spark), prefix)


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Provide a scratch folder, deleted on exit, for tables read only inside the `with` block."""
    return FileSystem(spark).temporary_folder(shared_folder(spark), prefix)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet and read it back. The path must not already exist."""
    df.write.partitionBy(*partition_by).parquet(path)
    return read_with_schema_of(df, path)


def read_with_schema_of(source_df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at `path` using the schema and column order of `source_df`."""
    table_df = source_df.sparkSession.read.schema(source_df.schema).parquet(path)
    return table_df.select(*map(column_name, source_df.columns))


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to scratch space and read it back, so plans that reuse it compute it only once."""
    return write_table(df, new_folder(df.sparkSession, prefix), partition_by)
