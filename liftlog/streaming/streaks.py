"""Compute weekly training streaks from a stream of sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from liftlog.functions import exprs
from liftlog.plans.consistency import SESSION_WEEK, current_streak_cutoff
from liftlog.schemas import TableSpec
from liftlog.streaming.job import IncrementalJob, ResultTables


class Streaks(IncrementalJob):
    """Track each user's runs of consecutive training weeks. A late session may merge two runs.

    Per-user state is the set of weeks trained, so it grows with weeks rather than session count.
    All runs are stored, so a streak can expire at read time without a new session arriving.
    """

    OUTPUT_MODE = "update"
    TABLES = {
        "streaks": TableSpec(
            key=("userid",),
            columns="""userid bigint, weeks_trained bigint,
                runs array<struct<last_week: date, n_weeks: bigint>>""",
        )
    }

    def __init__(
        self, spark: SparkSession, folder: str, today: dt.date | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.today = today

    def prepare(self, sessions: DataFrame) -> DataFrame:
        weeks = exprs(f"sort_array(collect_set({SESSION_WEEK})) AS weeks")
        return sessions.filter("starttime IS NOT NULL").groupBy("userid").agg(*weeks)

    def update(self, batch_df: DataFrame, results: ResultTables) -> None:
        run_starts, run_ends = (
            f"array_except(weeks, transform(weeks, _week -> date_add(_week, {days})))"
            for days in (7, -7)
        )
        runs = f"""zip_with({run_starts}, {run_ends}, (_first, _last) -> named_struct(
            'last_week', _last, 'n_weeks', datediff(_last, _first) div 7 + 1))"""
        updates = batch_df.selectExpr(
            "userid", "size(weeks) AS weeks_trained", f"{runs} AS runs"
        )
        results.write("streaks", updates)

    def result(self) -> DataFrame:
        active_runs = f"filter(runs, _run -> _run.last_week >= {current_streak_cutoff(self.today)})"
        return self.table("streaks").selectExpr(
            "userid",
            "weeks_trained",
            "array_max(runs.last_week) AS last_week",
            "array_max(runs.n_weeks) AS longest_streak",
            f"coalesce(array_max({active_runs}.n_weeks), 0) AS streak_weeks",
        )
