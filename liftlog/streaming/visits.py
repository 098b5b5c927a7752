"""Sessionize a stream of logs into gym visits by timestamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from liftlog.functions import exprs
from liftlog.operators.keyed import lookup_join, union_all
from liftlog.schemas import TableSpec
from liftlog.sources.filesystem import join_path
from liftlog.sources.scratch import temporary_folder, write_table
from liftlog.streaming.job import IncrementalJob, ResultTables

MAX_GAP = dt.timedelta(minutes=60)
SLOTS_PER_STRETCH = 1024

_SPAN_AGGS = (
    "min(first_micros) AS first_micros",
    "max(last_micros) AS last_micros",
    "sum(n_logs) AS n_logs",
    "sum(n_unlinked) AS n_unlinked",
)
_ALL_EIDS = "array_distinct(flatten(collect_set(eids))) AS eids"
_VISIT_KEY = ["userid", "first_micros"]


class TrainingVisits(IncrementalJob):
    """Split each user's logs into visits at gaps over `max_gap`. A late log may merge two visits.

    Time is bucketed into slots of length `max_gap`, so a user's logs in one slot share a visit.
    Each batch is pre-aggregated by slot and merged with only the adjacent stored visits. `max_gap`
    must not change between runs that use the same job directory.
    """

    # A row with no logs is a tombstone for a visit that was merged into another.
    TABLES = {
        "visits": TableSpec(
            key=tuple(_VISIT_KEY),
            columns="""userid bigint, first_micros bigint, last_micros bigint, n_logs bigint,
                n_unlinked bigint, eids array<bigint>""",
        )
    }

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: dt.timedelta = MAX_GAP
    ) -> None:
        super().__init__(spark, folder)
        self._gap = max_gap // dt.timedelta(microseconds=1)

    def prepare(self, logs: DataFrame) -> DataFrame:
        return logs.filter("log_time IS NOT NULL").selectExpr(
            "userid",
            "eid",
            "unix_micros(log_time) AS first_micros",
            "unix_micros(log_time) AS last_micros",
            "1 AS n_logs",
            "int(session_id IS NULL) AS n_unlinked",
        )

    def update(self, batch_df: DataFrame, results: ResultTables) -> None:
        slots = batch_df.groupBy(
            *exprs("userid", f"{self._slot('first_micros')} AS slot")
        )
        slots = slots.agg(*exprs(*_SPAN_AGGS, "collect_set(eid) AS eids"))
        slot_range = f"sequence({self._slot('first_micros')} - 1, {self._slot('last_micros')} + 1)"
        with temporary_folder(self.spark, "visits") as temp_dir:
            slots = write_table(slots, join_path(temp_dir, "slots"))
            stored = results.read("visits", matching=slots.select("userid").distinct())
            exploded = stored.selectExpr("*", f"explode({slot_range}) AS slot")
            adjacent = lookup_join(exploded, slots, ["userid", "slot"], "semi").drop(
                "slot"
            )
            adjacent = write_table(adjacent.distinct(), join_path(temp_dir, "adjacent"))

            visits = self._visits(union_all([adjacent, slots.drop("slot")]), temp_dir)
            tombstones = adjacent.select(*_VISIT_KEY).subtract(
                visits.select(*_VISIT_KEY)
            )
            results.write("visits", union_all([visits, tombstones]))

    def result(self) -> DataFrame:
        visits = self.table("visits").filter("n_logs > 0")
        return visits.selectExpr(
            "userid",
            "timestamp_micros(first_micros) AS first_time",
            "timestamp_micros(last_micros) AS last_time",
            "n_logs",
            "bigint(size(eids)) AS n_exercises",
            "n_unlinked",
        )

    def _slot(self, micros: str, n_slots: int = 1) -> str:
        width = max(self._gap, 1) * n_slots
        return f"(({micros}) - pmod({micros}, {width})) div {width}"

    def _visits(self, intervals: DataFrame, temp_dir: str) -> DataFrame:
        """Merge intervals within each time bucket (`stretch`), then merge those near a boundary.

        Using two passes avoids sending all of a user's intervals to one task. An interval that
        extends into later buckets is replicated there with zero counts to avoid double counting.
        """
        first, last, padded_first, padded_last = (
            self._slot(micros, SLOTS_PER_STRETCH)
            for margin in (0, self._gap)
            for micros in (f"first_micros - {margin}", f"last_micros + {margin}")
        )
        counts = (
            f"if(repeat = 0, {column}, 0) AS {column}"
            for column in ("n_logs", "n_unlinked")
        )
        replicated = intervals.selectExpr(
            "*", f"posexplode(sequence({first}, {last})) AS (repeat, stretch)"
        ).selectExpr("* EXCEPT (n_logs, n_unlinked)", *counts)
        partials = self._merged(replicated, "userid", "stretch")
        partials = write_table(partials, join_path(temp_dir, "pieces"))
        boundary_visits = self._merged(
            partials.filter(f"{padded_first} != {padded_last}"), "userid"
        )
        return union_all(
            [boundary_visits, partials.filter(f"{padded_first} = {padded_last}")]
        )

    def _merged(self, intervals: DataFrame, *keys: str) -> DataFrame:
        window = f"PARTITION BY {', '.join(keys)} ORDER BY first_micros"
        preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        prev_max_end = f"max(last_micros) OVER ({preceding_window})"
        visit_start = (
            f"if(first_micros - {prev_max_end} <= {self._gap}, NULL, first_micros)"
        )
        return (
            intervals.selectExpr("*", f"{visit_start} AS opening")
            .selectExpr("*", f"max(opening) OVER ({window}) AS visit")
            .groupBy(*keys, "visit")
            .agg(*exprs(*_SPAN_AGGS, _ALL_EIDS))
            .drop("visit")
        )
