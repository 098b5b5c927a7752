"""Streaming ingestion of export files into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlog.loader import Mode, apply_exports, publish
from liftlog.plans.store_checks import session_provenance
from liftlog.sources.store import Store
from liftlog.sources.tables import Tables
from liftlog.streaming.job import StreamingJob


class ExportInbox(StreamingJob):
    """Load each micro-batch of exports into the store in `folder`, using each file's load mode.

    The store's ledger makes reloading files and batches idempotent, and its merge gives the same
    result whether files arrive late or on time. The session's SQL views are refreshed after each
    batch commits. See `load_exports` for `rules`, `seed` and `shards`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: DataFrame | None = None,
        seed: Tables | None = None,
        shards: int = 1,
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        self.seed = seed
        self.shards = shards

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return deliveries

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, self.folder, shards=self.shards)
        apply_exports(batch_df, store, Mode.PER_FILE, self.rules, self.seed)
        # Publish in the main session: batches run in a cloned session whose views are isolated.
        publish(Store(self.spark, self.folder))

    def result(self) -> DataFrame:
        return session_provenance(Store(self.spark, self.folder).tables())
