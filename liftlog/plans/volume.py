"""Training volume per user: sets, reps and volume by day, session, week, muscle and lifetime.

A set is counted only if its log and that log's exercise exist for the same user. Unless a view
states otherwise, warm-up sets are excluded, and a sum or maximum over no values is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.functions.dates import trunc_to_week
from liftlog.functions.lifting import (
    IS_WORKING_SET,
    DISPLAY_MUSCLE_GROUP,
    DISPLAY_MOVEMENT,
    one_rep_max,
)
from liftlog.operators.cleanse import derive_measures
from liftlog.operators.keyed import lookup_join, top_per_key, union_all
from liftlog.plans import facts
from liftlog.plans.facts import EXERCISE_KEY, LOG_KEY
from liftlog.sources.tables import Tables

_WEEK = f"{trunc_to_week('workout_date')} AS week"
_VOLUME = "double(volume) AS volume"
_BEST_1RM = f"{one_rep_max('best_effort')} AS best_1rm"


def v_muscle_area(tables: Tables) -> DataFrame:
    """The muscle groups among each user's exercises, with their training area."""
    return (
        facts.enrich_exercises(tables)
        .filter("muscle_group IS NOT NULL")
        .selectExpr("userid", "muscle_group", "muscle_area")
        .distinct()
    )


def enrich_sets(tables: Tables, logs_df: DataFrame) -> DataFrame:
    """Return the sets of the given logs with derived measures and all log and exercise columns.

    Logs are joined to exercises first, so the much larger sets table is shuffled only once.
    """
    enriched_logs_df = lookup_join(
        logs_df, facts.enrich_exercises(tables), EXERCISE_KEY
    )
    return derive_measures(
        lookup_join(facts.sets(tables), enriched_logs_df, LOG_KEY)
    ).selectExpr(
        "* EXCEPT (set_time)",
        f"coalesce(set_time, {facts.FALLBACK_TIME}) AS set_time",
        f"{IS_WORKING_SET} AS is_working",
    )


def v_sets(tables: Tables) -> DataFrame:
    """Return all sets, including warm-ups, with log, exercise, labels, volume and estimated 1RM."""
    return enrich_sets(tables, facts.logs(tables)).selectExpr(
        "userid",
        "set_id",
        "exercise_log_id",
        "session_id",
        "eid",
        "canonical_name",
        "muscle_group",
        "muscle_area",
        "movement",
        "is_compound",
        "workout_date",
        "set_time",
        "set_index",
        "weight_lbs",
        "reps",
        "set_type",
        "is_working",
        "volume",
        "est_1rm",
        "source",
    )


def v_daily_exercise(tables: Tables) -> DataFrame:
    """Return daily totals per exercise. Days with only warm-ups are kept, with no working sets."""
    return (
        facts.day_totals(tables)
        .join(facts.enrich_exercises(tables), EXERCISE_KEY)
        .selectExpr(
            *EXERCISE_KEY,
            "canonical_name",
            "muscle_group",
            "movement",
            "workout_date",
            "last_set_time AS day_ts",
            _BEST_1RM,
            "heaviest AS heaviest_weight",
            "double(volume) AS working_volume",
            "sets AS working_sets",
            "reps AS working_reps",
        )
    )


def v_session_stats(tables: Tables) -> DataFrame:
    """Return each session's durations, rest-to-work ratio and totals (0 if it has no sets)."""
    session_key = ["userid", "session_id"]
    totals_df = facts.roll_up(
        _known_logs(tables).filter("session_id IS NOT NULL"), session_key
    )
    return (
        derive_measures(tables["workout_sessions"])
        .withColumnRenamed("id", "session_id")
        .join(totals_df, session_key, "left")
        .selectExpr(
            *session_key,
            "starttime",
            "endtime",
            "workout_time_s",
            "rest_time_s",
            "workout_minutes",
            "total_exercise",
            "coalesce(double(volume), 0) AS computed_volume",
            "coalesce(sets, 0) AS total_sets",
            "coalesce(reps, 0) AS total_reps",
            "if(workout_time_s > 0, rest_time_s / workout_time_s, NULL) AS rest_to_work_ratio",
        )
    )


def v_weekly_volume(tables: Tables) -> DataFrame:
    """Return each user's volume, reps and sets for every week with at least one working set."""
    return _weekly_totals(tables).selectExpr("userid", "week", _VOLUME, "reps", "sets")


def v_muscle_volume_week(tables: Tables) -> DataFrame:
    """Return weekly volume by muscle group. Unlabelled exercises are grouped under 'Other'."""
    weekly_df = weekly_totals_by(tables, f"{DISPLAY_MUSCLE_GROUP} AS muscle_group")
    return weekly_df.selectExpr("userid", "week", "muscle_group", _VOLUME)


def v_movement_volume(tables: Tables) -> DataFrame:
    """Return weekly volume by movement: push, pull, legs, core, or 'other' if unlabelled."""
    weekly_df = weekly_totals_by(tables, f"{DISPLAY_MOVEMENT} AS movement")
    return weekly_df.selectExpr("userid", "week", "movement", _VOLUME)


def v_exercise_totals(tables: Tables) -> DataFrame:
    """Return lifetime totals and personal bests for each exercise."""
    block_totals_df = facts.day_block_totals(tables)
    return (
        facts.roll_up(
            block_totals_df, EXERCISE_KEY, also=["sum(bit_count(days)) AS days_trained"]
        )
        .join(facts.enrich_exercises(tables), EXERCISE_KEY)
        .selectExpr(
            *EXERCISE_KEY,
            "canonical_name",
            "muscle_group",
            "movement",
            "double(volume) AS lifetime_volume",
            "sets AS total_sets",
            "reps AS total_reps",
            "days_trained",
            _BEST_1RM,
            "heaviest AS heaviest_weight",
        )
    )


def v_overview(tables: Tables) -> DataFrame:
    """Return summary metrics for every user with settings, sessions, logs or weigh-ins.

    Current bodyweight comes from the latest weigh-in. A null date is treated as the most recent.
    """
    latest_first = ["weight_lbs IS NULL", "mydate DESC NULLS FIRST", "id DESC"]
    totals_df = facts.lifetime_totals(tables).join(
        facts.exercises(tables), EXERCISE_KEY, "semi"
    )
    metric_dfs = [
        tables["user_settings"].selectExpr("userid"),
        tables["workout_sessions"].selectExpr(
            "userid", "true AS is_session", "workout_time_s"
        ),
        tables["exercise_logs"].selectExpr(*EXERCISE_KEY).distinct(),
        top_per_key(tables["bodyweight"], ["userid"], latest_first).select(
            "userid", "weight_lbs"
        ),
        totals_df.selectExpr("userid", "sets", "reps", "volume"),
    ]
    return (
        union_all(metric_dfs)
        .groupBy("userid")
        .agg(
            *exprs(
                "count(is_session) AS total_workouts",
                "coalesce(sum(sets), 0) AS total_sets",
                "coalesce(sum(reps), 0) AS total_reps",
                "coalesce(double(sum(volume)), 0) AS lifetime_volume",
                "coalesce(sum(workout_time_s), 0) / 3600 AS total_hours",
                "max(weight_lbs) AS current_bodyweight",
                "count(eid) AS distinct_exercises",
            )
        )
    )


def volume_drill_rollup(tables: Tables) -> DataFrame:
    """Roll up lifetime totals by user (level 0), area (1), muscle (2) and exercise name (3).

    All levels are computed in one pass. Dimension columns below a row's level are set to ''.
    """
    hierarchy = ["muscle_area", "muscle_group", "canonical_name"]
    levels = [
        ["userid", "day_block", *hierarchy[:depth]]
        for depth in range(len(hierarchy) + 1)
    ]
    return (
        facts.day_block_totals(tables)
        .join(facts.enrich_exercises(tables), EXERCISE_KEY)
        .selectExpr(
            "* EXCEPT (muscle_group)", f"{DISPLAY_MUSCLE_GROUP} AS muscle_group"
        )
        .groupingSets(levels, *levels[-1])
        .agg(
            *exprs(
                f"{len(hierarchy)} - bit_count(grouping_id()) AS level",
                "sum(sets) AS sets",
                "sum(volume) AS volume",
                "bit_or(days) AS days",
            )
        )
        .fillna("", hierarchy)
        .groupBy("userid", "level", *hierarchy)
        .agg(
            *exprs(
                "sum(sets) AS sets",
                "double(sum(volume)) AS volume",
                "sum(bit_count(days)) AS days_trained",
            )
        )
    )


def training_load_calendar(tables: Tables) -> DataFrame:
    """Return each user's weekly load, with gaps filled with 0 and a four-week rolling average."""
    week_window = "PARTITION BY userid ORDER BY week"
    days_to_next = f"coalesce(datediff(lead(week) OVER ({week_window}), week), 7)"
    over_4w = f"OVER ({week_window} ROWS 3 PRECEDING)"
    return (
        _weekly_totals(tables)
        .selectExpr("*", f"{days_to_next} AS days_to_next")
        .selectExpr("*", "explode(sequence(0, days_to_next - 7, 7)) AS days_later")
        .selectExpr(
            "userid",
            "date_add(week, days_later) AS week",
            "if(days_later = 0, sets, 0) AS sets",
            "if(days_later = 0, coalesce(volume, 0), 0) AS volume",
        )
        .selectExpr(
            "*", f"double(sum(volume) {over_4w}) / count(*) {over_4w} AS avg_volume_4w"
        )
        .selectExpr("userid", "week", "sets", _VOLUME, "avg_volume_4w")
    )


def weekly_totals_by(tables: Tables, label_expr: str) -> DataFrame:
    """Aggregate working sets by user, week and a SQL expression over the exercise labels."""
    labelled_df = facts.labelled_logs(tables).filter("sets > 0")
    return facts.roll_up(labelled_df, ["userid", _WEEK, label_expr])


def _weekly_totals(tables: Tables) -> DataFrame:
    return facts.roll_up(_known_logs(tables), ["userid", _WEEK])


def _known_logs(tables: Tables) -> DataFrame:
    return facts.known_logs(tables).filter("sets > 0")
