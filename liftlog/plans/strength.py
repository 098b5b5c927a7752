"""Absolute strength metrics per user: records, one-rep maxes (1RM), strength curves and plateaus.

Only working sets of known exercises are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.functions.dates import utc_date
from liftlog.functions.exact import rounded_ratio
from liftlog.functions.lifting import (
    EPLEY_DIVISOR,
    IS_WORKING_SET,
    DISPLAY_MUSCLE_GROUP,
    DISPLAY_MOVEMENT,
    one_rep_max,
)
from liftlog.operators.keyed import top_per_key
from liftlog.plans import facts
from liftlog.plans.facts import EXERCISE_KEY, LOG_KEY
from liftlog.sources.tables import Tables

MAX_CURVE_REPS = 20
STALLED_AFTER_DAYS = 6

_DAILY_WINDOW = "PARTITION BY userid, eid ORDER BY workout_date"

BEST_RECORD_ORDER = ("record DESC NULLS LAST", "record_reach_time NULLS LAST", "id")
BEST_DATE = """coalesce(
    min(workout_date) FILTER (WHERE rated_sets < sets),
    min_by(workout_date, struct(-best_effort, workout_date))) AS best_1rm_date"""
_EFFORT_OVER_RECORD = f"best_effort - record * {EPLEY_DIVISOR}"
RECORD_COLUMNS = (
    *EXERCISE_KEY,
    "canonical_name",
    f"{rounded_ratio('best_effort', EPLEY_DIVISOR, 2)} AS computed_best_1rm",
    "heaviest AS heaviest_set",
    "best_1rm_date",
    "record AS reported_best_1rm",
    f"{utc_date('record_reach_time')} AS reported_reach_date",
    f"{rounded_ratio(_EFFORT_OVER_RECORD, EPLEY_DIVISOR, 2)} AS delta_vs_reported",
)
MAX_COLUMNS = (
    "best_single",
    "heaviest AS heaviest_set",
    "coalesce(best_single, heaviest) AS actual_1rm",
    "best_single IS NOT NULL AS has_true_single",
    f"{rounded_ratio('best_effort', EPLEY_DIVISOR, 1)} AS est_1rm",
)


def best_reported_records(tables: Tables) -> DataFrame:
    """Return the highest app-reported record per exercise, breaking ties by earliest time."""
    return top_per_key(
        tables["exercise_records"], EXERCISE_KEY, BEST_RECORD_ORDER
    ).selectExpr(*EXERCISE_KEY, "record", "record_reach_time")


def v_prs(tables: Tables) -> DataFrame:
    """Return each exercise's computed personal record and its date, with the app-reported record.

    For best_1rm_date, a set with a null estimate ranks first. Ties resolve to the earliest date.
    """
    return (
        facts.roll_up(facts.working_log_totals(tables), EXERCISE_KEY, also=[BEST_DATE])
        .join(facts.exercises(tables), EXERCISE_KEY)
        .join(best_reported_records(tables), EXERCISE_KEY, "left")
        .selectExpr(*RECORD_COLUMNS)
    )


def max_weight_by_reps(tables: Tables) -> DataFrame:
    """Compute max_weight and times_done per user, eid and reps up to 20, including unknown eids."""
    return (
        facts.sets(tables)
        .filter(f"{IS_WORKING_SET} AND reps BETWEEN 1 AND {MAX_CURVE_REPS}")
        .join(facts.logs(tables), LOG_KEY)
        .groupBy(*EXERCISE_KEY, "reps")
        .agg(*exprs("max(weight_lbs) AS max_weight", "count(*) AS times_done"))
    )


def v_strength_curve(tables: Tables) -> DataFrame:
    """Return each exercise's heaviest weight at every logged rep count, for planning loads."""
    return (
        max_weight_by_reps(tables)
        .join(facts.enrich_exercises(tables), EXERCISE_KEY)
        .selectExpr(
            *EXERCISE_KEY,
            "canonical_name",
            f"{DISPLAY_MUSCLE_GROUP} AS muscle_group",
            "muscle_area",
            f"{DISPLAY_MOVEMENT} AS movement",
            "reps",
            "max_weight",
            "times_done",
        )
    )


def v_one_rep_max(tables: Tables) -> DataFrame:
    """Return the actual and estimated 1RM per user, exercise name and muscle area.

    The actual 1RM is the best single-rep set, even if another set was heavier. Without a single,
    it falls back to the heaviest set.
    """
    enriched = facts.lifetime_totals(tables).join(
        facts.enrich_exercises(tables), EXERCISE_KEY
    )
    group_keys = ["userid", "canonical_name", "muscle_area"]
    return facts.roll_up(enriched, group_keys).selectExpr(*group_keys, *MAX_COLUMNS)


def personal_record_timeline(tables: Tables) -> DataFrame:
    """Return each date a user set a new personal record for an exercise, excluding ties."""
    preceding_window = (
        f"{_DAILY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        facts.daily_bests(tables)
        .selectExpr("*", f"max(best_effort) OVER ({preceding_window}) AS to_beat")
        .filter("to_beat IS NULL OR best_effort > to_beat")
        .selectExpr(
            *EXERCISE_KEY,
            "workout_date",
            f"bigint(row_number() OVER ({_DAILY_WINDOW})) AS record_no",
            f"{one_rep_max('best_effort')} AS best_1rm",
            f"{one_rep_max('to_beat')} AS previous_best",
            f"datediff(workout_date, lag(workout_date) OVER ({_DAILY_WINDOW})) AS days_since_previous",
        )
    )


def goal_progress(tables: Tables) -> DataFrame:
    """For each exercise with a target 1RM, return its best 1RM and the date the target was met.

    If an exercise has multiple targets, the latest by date is used.
    """
    targets = top_per_key(
        tables["exercise_records"].filter("eid IS NOT NULL AND target_1rm > 0"),
        EXERCISE_KEY,
        ["mydate DESC NULLS LAST", "id DESC"],
    )
    is_target_met = f"best_effort >= target_1rm * {EPLEY_DIVISOR}"
    return (
        targets.join(facts.daily_bests(tables), EXERCISE_KEY, "left")
        .groupBy(*EXERCISE_KEY, "target_1rm")
        .agg(
            *exprs(
                f"{one_rep_max('max(best_effort)')} AS best_1rm",
                f"min(workout_date) FILTER (WHERE {is_target_met}) AS met_on",
            )
        )
        .selectExpr("*", "best_1rm / target_1rm AS share_of_target")
    )


def stalled_lifts(tables: Tables, after_days: int = STALLED_AFTER_DAYS) -> DataFrame:
    """Return best and latest 1RM per exercise, flagging no gain in `after_days` training days."""
    best_effort_window = (
        "PARTITION BY userid, eid ORDER BY best_effort DESC, workout_date"
    )
    return (
        facts.daily_bests(tables)
        .selectExpr(
            "*", f"first_value(workout_date) OVER ({best_effort_window}) AS best_date"
        )
        .groupBy(*EXERCISE_KEY, "best_date")
        .agg(
            *exprs(
                f"{one_rep_max('max(best_effort)')} AS best_1rm",
                "max(workout_date) AS last_date",
                f"{one_rep_max('max_by(best_effort, workout_date)')} AS last_1rm",
                "count_if(workout_date > best_date) AS days_trained_since",
            )
        )
        .selectExpr(
            *EXERCISE_KEY,
            "best_1rm",
            "best_date",
            "last_date",
            "last_1rm",
            "days_trained_since",
            f"days_trained_since >= {after_days:d} AND best_1rm > 0 AS stalled",
        )
    )
