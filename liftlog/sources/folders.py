"""Read tables from a store or from a folder of plain Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlog.schemas import INPUT_SCHEMAS, LOAD_METADATA_SCHEMAS, STORE_TABLES
from liftlog.sources.filesystem import FileSystem, join_path
from liftlog.sources.store import COMMITS, Store
from liftlog.sources.tables import Tables, conform_to_schema


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def is_store(spark: SparkSession, folder: str) -> bool:
    return FileSystem(spark).exists(join_path(folder, COMMITS))


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Return the tables in a folder, conformed to their declared schemas.

    For a store, the ten store tables and the load metadata tables are read from the latest commit.
    Any other table is expected at `<folder>/<name>.parquet`.
    """

    def read_parquet(name: str) -> DataFrame:
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(folder, name))

    def conform_tables(snapshot: Tables) -> Tables:
        def read_table(name: str) -> DataFrame:
            if name in LOAD_METADATA_SCHEMAS:
                return snapshot[name]
            in_store = name in STORE_TABLES
            return (
                conform_to_schema(snapshot[name], INPUT_SCHEMAS[name])
                if in_store
                else read_parquet(name)
            )

        return Tables(
            spark, read_table, lambda df: conform_tables(snapshot.for_users_in(df))
        )

    if is_store(spark, folder):
        return conform_tables(Store(spark, folder).tables())
    return Tables(spark, read_parquet)
