"""Strength relative to bodyweight.

Weigh-ins are irregular, so each workout day is joined to the nearest one in either direction. Users
with no recorded bodyweight are excluded. There are two kinds of score: the strength score is the
estimated one-rep max divided by bodyweight, while the weekly scores use the actual weight lifted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.functions.dates import trunc_to_month, trunc_to_week
from liftlog.functions.exact import rounded_mean_ratio, rounded_ratio
from liftlog.functions.lifting import (
    EPLEY_DIVISOR,
    DISPLAY_MUSCLE_GROUP,
    DISPLAY_MOVEMENT,
    one_rep_max,
)
from liftlog.operators.keyed import lookup_join
from liftlog.operators.nearest import nearest_join, nearest_per_date
from liftlog.plans import facts
from liftlog.plans.facts import DAY_KEY, EXERCISE_KEY
from liftlog.plans.volume import enrich_sets
from liftlog.schemas import BODY_MEASURES
from liftlog.sources.tables import Tables, shared_plan

SCORE_PLACES = 3
GIRTHS = tuple(name for name in BODY_MEASURES if name != "height")

# Break ties between same-day weigh-ins by taking the latest entry.
_NEAREST_JOIN_ARGS = dict(
    by=["userid"], left_on="workout_date", right_on="mydate", tiebreak=["id DESC"]
)

_WEEK = f"{trunc_to_week('workout_date')} AS week"
# Negative bodyweights are not rejected upstream; for those, the lightest weight scores highest.
_TOP_WEIGHT = "if(bodyweight_lbs > 0, heaviest, lightest)"
_HEAVIEST_SCORE = f"max({rounded_ratio(_TOP_WEIGHT, 'bodyweight_lbs', SCORE_PLACES)})"
_AVERAGE_SCORE = rounded_mean_ratio(
    "weight_sum", "bodyweight_lbs", "weighed_sets", SCORE_PLACES
)
WEEKLY_SCORES = (
    f"{_HEAVIEST_SCORE} AS heaviest_score",
    f"{_AVERAGE_SCORE} AS avg_score",
)


def measurements(tables: Tables) -> DataFrame:
    """Return weigh-ins with a non-null weight, including their body measurements."""
    weigh_ins = tables["bodyweight"].filter("weight_lbs IS NOT NULL")
    return weigh_ins.selectExpr(
        "userid", "id", "mydate", "weight_lbs", "fat_pct", *GIRTHS
    )


def v_bodyweight(tables: Tables) -> DataFrame:
    """Return `measurements` sorted by user and date, with null dates last."""
    return measurements(tables).orderBy(
        *exprs("userid", "mydate IS NULL", "mydate", "id")
    )


@shared_plan
def v_date_bodyweight(tables: Tables) -> DataFrame:
    """Return the nearest bodyweight for each user and logged workout date."""
    daily_bodyweights = nearest_per_date(
        facts.logs(tables), _weigh_ins(tables), **_NEAREST_JOIN_ARGS
    )
    return daily_bodyweights.selectExpr(*DAY_KEY, "bodyweight_lbs")


def daily_strength_scores(tables: Tables) -> DataFrame:
    """Return the daily bests of known exercises, with bodyweight and strength score added."""
    score_expr = rounded_ratio(
        "best_effort", f"bodyweight_lbs * {EPLEY_DIVISOR}", SCORE_PLACES
    )
    return _with_bodyweight(facts.daily_bests(tables), tables).selectExpr(
        "*", f"{score_expr} AS strength_score"
    )


def v_strength_score(tables: Tables) -> DataFrame:
    """Return the best estimated one-rep max divided by the nearest bodyweight, per exercise and day."""
    return daily_strength_scores(tables).selectExpr(
        *EXERCISE_KEY,
        "canonical_name",
        "workout_date",
        f"{one_rep_max('best_effort')} AS best_1rm",
        "bodyweight_lbs",
        "strength_score",
    )


def v_sets_rel(tables: Tables) -> DataFrame:
    """Return all sets, including warm-ups, with the ratio of weight to the nearest bodyweight."""
    logs = nearest_join(facts.logs(tables), _weigh_ins(tables), **_NEAREST_JOIN_ARGS)
    return enrich_sets(tables, logs).selectExpr(
        "userid",
        "set_id",
        "eid",
        "canonical_name",
        "muscle_group",
        "muscle_area",
        "movement",
        "workout_date",
        "set_time",
        "weight_lbs",
        "reps",
        "set_type",
        "is_working",
        "volume",
        "est_1rm",
        "bodyweight_lbs",
        "try_divide(double(weight_lbs), double(bodyweight_lbs)) AS rel_weight",
    )


def weekly_exercise_scores(tables: Tables) -> DataFrame:
    """Compute heaviest_score and avg_score per user, eid and week, including unknown eids."""
    logs = _with_bodyweight(facts.log_totals(tables), tables)
    return logs.groupBy(*exprs(*EXERCISE_KEY, _WEEK)).agg(*exprs(*WEEKLY_SCORES))


def v_rel_strength_week(tables: Tables) -> DataFrame:
    """Return the max and average working set weight relative to bodyweight, per exercise and week.

    Weeks with only warm-up sets are retained with null scores.
    """
    return (
        weekly_exercise_scores(tables)
        .join(facts.enrich_exercises(tables), EXERCISE_KEY)
        .selectExpr(
            "userid",
            "week",
            "eid",
            "canonical_name",
            f"{DISPLAY_MUSCLE_GROUP} AS muscle_group",
            "muscle_area",
            f"{DISPLAY_MOVEMENT} AS movement",
            "heaviest_score",
            "avg_score",
        )
    )


def v_muscle_rel_strength_week(tables: Tables) -> DataFrame:
    """Compute both weekly scores per muscle group, averaging over sets rather than exercises."""
    return (
        _with_bodyweight(facts.labelled_logs(tables), tables)
        .groupBy(*exprs("userid", _WEEK, f"{DISPLAY_MUSCLE_GROUP} AS muscle_group"))
        .agg(*exprs(*WEEKLY_SCORES))
    )


def strength_vs_bodyweight(tables: Tables) -> DataFrame:
    """Compute month-over-month changes in top score and bodyweight for each exercise.

    Each month is compared with the latest earlier month that has a score, regardless of the gap.
    """
    logs = _with_bodyweight(facts.log_totals(tables).filter("weighed_sets > 0"), tables)
    month_window = "OVER (PARTITION BY userid, eid ORDER BY month)"
    latest_weight_expr = "max_by(bodyweight_lbs, workout_date)"
    improved_expr = "score_change > 0 AND bodyweight_change < 0"
    return (
        logs.filter("bodyweight_lbs > 0")
        .groupBy(*exprs(*EXERCISE_KEY, f"{trunc_to_month('workout_date')} AS month"))
        .agg(*exprs(f"{_HEAVIEST_SCORE} AS score", f"{latest_weight_expr} AS weight"))
        .join(facts.exercises(tables), EXERCISE_KEY)
        .selectExpr(
            *EXERCISE_KEY,
            "month",
            "score",
            "weight AS bodyweight_lbs",
            f"lag(month) {month_window} AS previous_month",
            f"round(score - lag(score) {month_window}, {SCORE_PLACES}) AS score_change",
            f"double(weight - lag(weight) {month_window}) AS bodyweight_change",
        )
        .selectExpr("*", f"coalesce({improved_expr}, false) AS stronger_and_lighter")
    )


def _weigh_ins(tables: Tables) -> DataFrame:
    weigh_ins = tables["bodyweight"].filter("weight_lbs IS NOT NULL")
    return weigh_ins.selectExpr(
        "userid", "id", "mydate", "weight_lbs AS bodyweight_lbs"
    )


def _with_bodyweight(df: DataFrame, tables: Tables) -> DataFrame:
    """Join the nearest bodyweight unless the column already exists, and drop rows without one."""
    if "bodyweight_lbs" in df.columns:
        return df.filter("bodyweight_lbs IS NOT NULL")
    return lookup_join(df, v_date_bodyweight(tables), DAY_KEY)
