"""Training consistency metrics per user: sessions per period, weekly streaks and rest between sets.

Sessions are dated by their UTC start time, and weeks begin on Monday for every user. Sessions
without a start time are ignored, and future-dated sessions are included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.functions.dates import (
    date_literal,
    trunc_to_month,
    utc_date,
    trunc_to_week,
)
from liftlog.functions.lifting import SOURCE_SET_ROW
from liftlog.operators.gaps import time_gaps
from liftlog.operators.keyed import lookup_join, union_all
from liftlog.operators.median import summarize_values
from liftlog.operators.runs import consecutive_runs
from liftlog.plans import facts
from liftlog.plans.facts import EXERCISE_KEY, LOG_KEY
from liftlog.sources.tables import Tables

SESSION_WEEK = trunc_to_week(utc_date("starttime"))


def current_streak_cutoff(today: dt.date | None) -> str:
    """Return SQL for the earliest week in which an active streak can end.

    Uses the current UTC date if `today` is None.
    """
    date_expr = date_literal(today) if today else utc_date("current_timestamp()")
    return f"date_sub({trunc_to_week(date_expr)}, 7)"


def v_consistency_week(tables: Tables) -> DataFrame:
    """Count sessions per user and week."""
    return _count_sessions_by_period(tables, SESSION_WEEK)


def v_consistency_month(tables: Tables) -> DataFrame:
    """Count sessions per user and calendar month."""
    return _count_sessions_by_period(tables, trunc_to_month(utc_date("starttime")))


def v_current_streak(tables: Tables, today: dt.date | None = None) -> DataFrame:
    """Return each user's longest weekly streak ending last week or later, or 0 if there is none."""
    users = (
        tables[name].selectExpr("userid")
        for name in ("workout_sessions", "user_settings")
    )
    active_streaks = _get_weekly_streaks(tables).filter(
        f"last_period >= {current_streak_cutoff(today)}"
    )
    return (
        union_all([active_streaks, *users])
        .groupBy("userid")
        .agg(*exprs("coalesce(max(n_periods), 0) AS streak_weeks"))
    )


def streak_history(tables: Tables) -> DataFrame:
    """Return every weekly training streak, with the number of inactive weeks before it."""
    previous_end = "lag(last_period) OVER (PARTITION BY userid ORDER BY first_period)"
    return _get_weekly_streaks(tables).selectExpr(
        "userid",
        "first_period AS first_week",
        "last_period AS last_week",
        "n_periods AS n_weeks",
        "n_rows AS n_sessions",
        f"datediff(first_period, {previous_end}) div 7 - 1 AS break_weeks",
    )


def rest_between_sets(tables: Tables) -> DataFrame:
    """Summarize the seconds between consecutive sets within a log, per exercise.

    Only sets with their own timestamp are included, and duplicate sets are counted once.
    """
    gaps = time_gaps(
        facts.sets(tables).filter(f"source = '{SOURCE_SET_ROW}'"), LOG_KEY, "set_time"
    )
    rest_intervals = lookup_join(
        gaps, facts.logs(tables).filter("eid IS NOT NULL"), LOG_KEY
    )
    return summarize_values(rest_intervals, EXERCISE_KEY, "gap_micros").selectExpr(
        *EXERCISE_KEY,
        "n_values AS n_intervals",
        "mean / 1e6 AS mean_s",
        "median / 1e6 AS median_s",
        "greatest / 1e6 AS longest_s",
    )


def _count_sessions_by_period(tables: Tables, period_expr: str) -> DataFrame:
    return (
        tables["workout_sessions"]
        .filter("starttime IS NOT NULL")
        .groupBy(*exprs("userid", f"{period_expr} AS period"))
        .agg(*exprs("count(*) AS workouts"))
    )


def _get_weekly_streaks(tables: Tables) -> DataFrame:
    weeks = tables["workout_sessions"].selectExpr("userid", f"{SESSION_WEEK} AS week")
    return consecutive_runs(weeks, ["userid"], "week", step_days=7)
