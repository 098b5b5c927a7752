"""Base classes for streaming jobs, providing checkpointing and exactly-once result updates."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from liftlog.functions import exprs
from liftlog.operators.keyed import lookup_join, top_per_key, union_all
from liftlog.schemas import INPUT_SCHEMAS, TableSpec
from liftlog.sources.filesystem import join_path
from liftlog.sources.scratch import temporary_folder, write_table
from liftlog.sources.store import Store
from liftlog.sources.tables import conform_to_schema

# Cap the micro-batch size so that a failure does not reprocess the entire backlog.
MAX_BATCH_BYTES = 2**40


def read_stream(
    spark: SparkSession, folder: str, table: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table])
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", max_batch_bytes)
        # By default, Spark skips files more than a week older than the newest one it has seen.
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )


class StreamingJob(ABC):
    """A streaming job that checkpoints to `folder` and resumes from there on restart."""

    OUTPUT_MODE: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at the interval `every`, e.g. "5 minutes"."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.OUTPUT_MODE)
            .option("checkpointLocation", join_path(self.folder, "progress"))
            .foreachBatch(self.process)
            .trigger(**trigger)
            .start()
        )

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that feeds `process`."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch from `prepare`. A batch may be replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""


class ResultTables:
    """Keyed tables to which each micro-batch appends its changed rows in a single commit.

    Reads return the latest row per key. The store's tiered compaction drops superseded rows, and
    large layers are sharded by user, so a batch only reads the shards for its own users.
    """

    def __init__(
        self, spark: SparkSession, folder: str, specs: Mapping[str, TableSpec]
    ) -> None:
        schemas = {
            name: f"{spec.columns}, commit_no bigint" for name, spec in specs.items()
        }
        self._store = Store(spark, join_path(folder, "results"), schemas)
        self._committed = self._store.tables()
        self._specs = specs

    def has_batch(self, batch_id: int) -> bool:
        return batch_id <= self._store.state.get("batch_id", -1)

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table as of the last commit, optionally semi-joined with `matching`.

        `matching` contains userid and optionally other key columns, and should be materialized.
        """
        if matching is None:
            df = self._committed[name]
        else:
            pruned = self._committed.for_users_in(matching)[name]
            df = lookup_join(pruned, matching, matching.columns, "semi")
        return self._current(name, df).drop("commit_no")

    def write(self, name: str, updates: DataFrame) -> DataFrame:
        """Upsert `updates` and return the written rows."""
        versioned = updates.selectExpr("*", f"{self._store.version + 1}L AS commit_no")
        return self._store.append(name, versioned, partial(self._current, name))

    def accumulate(
        self, name: str, partials: DataFrame, merge_exprs: Sequence[str]
    ) -> DataFrame:
        """Merge partial aggregates (one row per key) into the current rows using `merge_exprs`."""
        if not self._store.version:
            return self.write(name, partials)
        spec = self._specs[name]
        with temporary_folder(self._store.spark, "partials") as temp_dir:
            partials = write_table(conform_to_schema(partials, spec.columns), temp_dir)
            combined = union_all(
                [partials, self.read(name, matching=partials.select(*spec.key))]
            )
            return self.write(
                name, combined.groupBy(*spec.key).agg(*exprs(*merge_exprs))
            )

    def commit(self, batch_id: int) -> None:
        self._store.state["batch_id"] = batch_id
        self._store.commit()

    def _current(self, name: str, df: DataFrame) -> DataFrame:
        return top_per_key(df, self._specs[name].key, ["commit_no DESC"])


class IncrementalJob(StreamingJob):
    """A job that maintains `TABLES` incrementally, writing only the rows each batch changes."""

    TABLES: ClassVar[Mapping[str, TableSpec]]

    @abstractmethod
    def update(self, batch_df: DataFrame, results: ResultTables) -> None:
        """Apply a new micro-batch to the result tables."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        results = ResultTables(batch_df.sparkSession, self.folder, self.TABLES)
        if results.has_batch(batch_id):
            # Already committed, but a stateful query must still execute to update its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        self.update(batch_df, results)
        results.commit(batch_id)

    def table(self, name: str) -> DataFrame:
        return ResultTables(self.spark, self.folder, self.TABLES).read(name)
