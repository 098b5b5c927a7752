"""Reconcile one-rep-max estimates across separate streams of logs and sets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.functions.lifting import EPLEY_NUMERATOR
from liftlog.operators.keyed import union_all
from liftlog.plans import gate
from liftlog.plans.facts import LOG_KEY
from liftlog.schemas import NUMBER, TableSpec
from liftlog.streaming.job import IncrementalJob, ResultTables

_LOG_AGGS = (
    "max(has_log) AS has_log",
    "max(est_1rm_reported) AS est_1rm_reported",
    "sum(sets) AS sets",
    "max(best_effort) AS best_effort",
)
# Each log's contribution to the per-user metrics.
_CONTRIBUTIONS = {
    "orphan_sets": "if(has_log, 0, sets)",
    "epley_checked": "int(sets > 0 AND est_1rm_reported IS NOT NULL)",
    "epley_within": f"int({gate.within_tolerance()})",
}


class LogReconciliation(IncrementalJob):
    """Track orphan sets, logs checked, logs within tolerance and an alert flag per user.

    A stream-stream join would need unbounded state, since either side may be arbitrarily late.
    Instead, each batch is aggregated into one row per log. Per-user metrics are then updated by
    the delta between those logs' contributions before and after the batch.
    """

    TABLES = {
        "logs": TableSpec(
            key=tuple(LOG_KEY),
            columns=f"""userid bigint, exercise_log_id bigint, has_log boolean,
                est_1rm_reported {NUMBER}, sets bigint, best_effort decimal(30,6)""",
        ),
        "users": TableSpec(
            key=("userid",),
            columns="userid bigint, orphan_sets bigint, epley_checked bigint, epley_within bigint",
        ),
    }

    def prepare(self, logs: DataFrame, sets: DataFrame) -> DataFrame:
        log_events = logs.selectExpr(
            "userid",
            "id AS exercise_log_id",
            "true AS has_log",
            "est_1rm_reported",
            "0L AS sets",
        )
        set_events = sets.selectExpr(
            *LOG_KEY,
            "false AS has_log",
            "1L AS sets",
            f"{EPLEY_NUMERATOR} AS best_effort",
        )
        return union_all([log_events, set_events])

    def update(self, batch_df: DataFrame, results: ResultTables) -> None:
        partials = batch_df.groupBy(*LOG_KEY).agg(*exprs(*_LOG_AGGS))
        after = results.accumulate("logs", partials, _LOG_AGGS)
        before = results.read("logs", matching=after.select(*LOG_KEY))
        signed = union_all(
            [after.selectExpr("*", "1 sign"), before.selectExpr("*", "-1 sign")]
        )
        delta_exprs = (
            f"sum(sign * {expr}) AS {name}" for name, expr in _CONTRIBUTIONS.items()
        )
        deltas = signed.groupBy("userid").agg(*exprs(*delta_exprs))
        results.accumulate(
            "users", deltas, [f"sum({name}) AS {name}" for name in _CONTRIBUTIONS]
        )

    def result(self) -> DataFrame:
        return self.table("users").selectExpr(
            "*", f"{gate.agreement_too_low()} AS alert"
        )
