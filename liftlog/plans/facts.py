"""Base DataFrames and aggregates shared by the views and reports.

Sets are by far the largest table, so they are pre-aggregated per log before any join. The totals
can be rolled up to any coarser grain, and Spark prunes those that a query does not use. Every step
either groups by more than just the user or exercise, or partially aggregates before the shuffle,
which avoids skew from very active users and popular exercises.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlog.functions import exprs, lifting
from liftlog.functions.dates import utc_midnight
from liftlog.functions.lifting import EPLEY_NUMERATOR, IS_WORKING_SET, VOLUME
from liftlog.operators.keyed import lookup_join
from liftlog.schemas import LABELS
from liftlog.sources.tables import Tables, shared_plan

LOG_KEY = ["userid", "exercise_log_id"]
EXERCISE_KEY = ["userid", "eid"]
DAY_KEY = ["userid", "workout_date"]

# Metric name -> (aggregate expression over sets, aggregate function used to roll it up).
_TOTAL_AGGS = {
    "sets": ("count(*)", "sum"),
    "reps": ("sum(reps)", "sum"),
    "volume": (f"sum({VOLUME})", "sum"),
    "best_effort": (f"max({EPLEY_NUMERATOR})", "max"),
    "best_single": ("max(if(reps = 1, weight_lbs, NULL))", "max"),
    "heaviest": ("max(weight_lbs)", "max"),
    "lightest": ("min(weight_lbs)", "min"),
    "weight_sum": ("sum(weight_lbs)", "sum"),
    "weighed_sets": ("count(weight_lbs)", "sum"),
    "rated_sets": ("count(weight_lbs, reps)", "sum"),
}

# Timestamp used for sets with a null set_time.
FALLBACK_TIME = f"coalesce(log_time, {utc_midnight('workout_date')})"
# Aggregates over a log's sets, and the last set timestamp derived from them.
SET_TIME_AGGS = ("max(set_time) AS last_timed", "max(set_time IS NULL) AS has_untimed")
LAST_SET_TIME = f"greatest(last_timed, if(has_untimed, {FALLBACK_TIME}, NULL))"


def total_agg_exprs(condition: str) -> list[str]:
    """Build SQL aggregate expressions over the sets that match `condition`."""
    return [
        f"{agg_expr} FILTER (WHERE {condition}) AS {name}"
        for name, (agg_expr, _) in _TOTAL_AGGS.items()
    ]


def aggregate_sets(
    sets: DataFrame,
    keys: Sequence[str],
    condition: str = "true",
    also: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the sets that match `condition` by key. Keys with no matches still get a row."""
    return sets.groupBy(*exprs(*keys)).agg(*exprs(*total_agg_exprs(condition), *also))


def roll_up(
    totals: DataFrame, keys: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Roll up totals to the coarser grain defined by the SQL expressions in `keys`."""
    agg_exprs = (
        f"{agg_func}({name}) AS {name}" for name, (_, agg_func) in _TOTAL_AGGS.items()
    )
    return totals.groupBy(*exprs(*keys)).agg(*exprs(*agg_exprs, *also))


@shared_plan
def logs(tables: Tables) -> DataFrame:
    """Return the logs, with `id` aliased to the join key used by the sets table."""
    return tables["exercise_logs"].selectExpr(
        "userid",
        "id AS exercise_log_id",
        "eid",
        "session_id",
        "workout_date",
        "log_time",
        "est_1rm_reported",
    )


@shared_plan
def sets(tables: Tables) -> DataFrame:
    """Return the sets without load metadata columns."""
    return tables["exercise_sets"].selectExpr(
        *LOG_KEY,
        "set_id",
        "set_index",
        "weight_lbs",
        "reps",
        "set_type",
        "set_time",
        "source",
    )


@shared_plan
def exercises(tables: Tables) -> DataFrame:
    """Return the exercises without labels, for queries that do not need the muscle map."""
    return tables["exercises"].selectExpr(*EXERCISE_KEY, "canonical_name", "is_system")


@shared_plan
def enrich_exercises(tables: Tables) -> DataFrame:
    """Return every exercise with its user's labels, exactly as stored, and its muscle area."""
    labels = tables["muscle_map"].selectExpr(*EXERCISE_KEY, *LABELS, "true AS mapped")
    return (
        exercises(tables)
        .join(labels, EXERCISE_KEY, "left")
        .selectExpr(
            *EXERCISE_KEY,
            "canonical_name",
            "is_system",
            *LABELS,
            f"{lifting.muscle_area('muscle_group')} AS muscle_area",
            "mapped IS NOT NULL AS mapped",
        )
    )


@shared_plan
def log_totals(tables: Tables) -> DataFrame:
    """Return working set totals and the last set timestamp for each log with at least one set."""
    return (
        aggregate_sets(sets(tables), LOG_KEY, IS_WORKING_SET, also=SET_TIME_AGGS)
        .join(logs(tables), LOG_KEY)
        .selectExpr("*", f"{LAST_SET_TIME} AS last_set_time")
    )


@shared_plan
def known_logs(tables: Tables) -> DataFrame:
    """Join `log_totals` to exercise names, dropping logs of unknown exercises."""
    return lookup_join(log_totals(tables), exercises(tables), EXERCISE_KEY)


@shared_plan
def labelled_logs(tables: Tables) -> DataFrame:
    """Join `log_totals` to exercise names and labels, dropping logs of unknown exercises."""
    return lookup_join(log_totals(tables), enrich_exercises(tables), EXERCISE_KEY)


def working_log_totals(tables: Tables) -> DataFrame:
    """Filter `log_totals` to logs with at least one working set."""
    return log_totals(tables).filter("sets > 0")


@shared_plan
def day_totals(tables: Tables) -> DataFrame:
    """Return totals per user, eid and day, including warm-up-only days and unknown eids."""
    keys = [*EXERCISE_KEY, "workout_date"]
    return roll_up(
        log_totals(tables), keys, also=["max(last_set_time) AS last_set_time"]
    )


@shared_plan
def day_block_totals(tables: Tables) -> DataFrame:
    """Return working set totals per user, eid and 64-day block, including unknown eids.

    `days` is a bitmap with one bit per training day. Merging bitmaps with `bit_or` gives exact
    distinct day counts at any grain without shuffling a row for every day.
    """
    return roll_up(
        working_log_totals(tables),
        [*EXERCISE_KEY, "shiftright(unix_date(workout_date), 6) AS day_block"],
        also=["bit_or(shiftleft(1L, unix_date(workout_date) & 63)) AS days"],
    )


@shared_plan
def lifetime_totals(tables: Tables) -> DataFrame:
    """Return totals per user and eid with at least one working set, including unknown eids."""
    return roll_up(working_log_totals(tables), EXERCISE_KEY)


@shared_plan
def daily_bests(tables: Tables) -> DataFrame:
    """Return `day_totals` for known exercises on days that have an estimated one-rep max."""
    return (
        day_totals(tables)
        .filter("best_effort IS NOT NULL")
        .join(exercises(tables), EXERCISE_KEY)
    )
