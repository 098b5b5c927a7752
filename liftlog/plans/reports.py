"""Filterable reports with drill-down by area, muscle or exercise, set type and period."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    element_at,
    explode,
    lit,
    when,
)

from liftlog.functions import exprs
from liftlog.functions.dates import date_literal, utc_midnight, utc_today, trunc_to_week
from liftlog.functions.lifting import IS_WORKING_SET, one_rep_max
from liftlog.operators.keyed import lookup_join, union_all
from liftlog.plans import facts
from liftlog.plans.facts import DAY_KEY, EXERCISE_KEY, LOG_KEY
from liftlog.plans.relative_strength import WEEKLY_SCORES, v_date_bodyweight
from liftlog.sources.tables import Tables

SET_TYPE_FILTERS = {"working": "is_working", "warm-up": "NOT is_working", "all": "true"}
_SCORE_COLUMN_BY_BASIS = {"heaviest": "heaviest_score", "average": "avg_score"}
SCORE_BASES = tuple(_SCORE_COLUMN_BY_BASIS)

_WEEK = f"{trunc_to_week('workout_date')} AS week"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end`."""

    start: dt.date
    end: dt.date

    @classmethod
    def last_year(cls, today: dt.date | None = None) -> Period:
        end = today or utc_today()
        days_in_month = calendar.monthrange(end.year - 1, end.month)[1]
        return cls(dt.date(end.year - 1, end.month, min(end.day, days_in_month)), end)


ALL_TIME = Period(dt.date.min, dt.date.max)


@dataclass(frozen=True)
class Selection:
    """Report filter values. Only the most specific of exercise, muscle and area applies."""

    area: str | None = None
    muscle: str | None = None
    exercise: str | None = None
    set_type: str = "working"
    basis: str = "heaviest"

    def __post_init__(self) -> None:
        if self.set_type not in SET_TYPE_FILTERS:
            raise ValueError(f"set_type must be one of {', '.join(SET_TYPE_FILTERS)}")
        if self.basis not in SCORE_BASES:
            raise ValueError(f"basis must be one of {', '.join(SCORE_BASES)}")


def drill_down(
    df: DataFrame,
    area: str | None = None,
    muscle: str | None = None,
    exercise: str | None = None,
) -> DataFrame:
    """Return rows that exactly match the most specific filter, or no rows if none is set."""
    return df.filter(_matches_selection(Selection(area, muscle, exercise)))


def filter_set_type(df: DataFrame, set_type: str = "working") -> DataFrame:
    """Filter to 'working', 'warm-up' or 'all' sets using the is_working column."""
    return df.filter(SET_TYPE_FILTERS[set_type])


def time_range(df: DataFrame, column: str, period: Period | None = None) -> DataFrame:
    """Filter a date or timestamp column to the period. Timestamps are compared by UTC date.

    The period defaults to the last year.
    """
    if period == ALL_TIME:
        return df
    period = period or Period.last_year()
    start = date_literal(period.start)
    end_exclusive = f"date_add({date_literal(period.end)}, 1)"
    if dict(df.dtypes)[column] == "timestamp":
        start = utc_midnight(start)
        end_exclusive = utc_midnight(end_exclusive)
    return df.filter(f"{column} >= {start} AND {column} < {end_exclusive}")


def deep_dive(
    tables: Tables, selections: Sequence[Selection], period: Period | None = None
) -> DataFrame:
    """Compute weekly set totals for all selections in one pass. Selections are numbered from 1."""
    set_type_matches = array(
        *exprs(*(SET_TYPE_FILTERS[sel.set_type] for sel in selections))
    )
    selected = (
        _explode_selections(facts.enrich_exercises(tables), selections)
        .selectExpr("*", "explode(array(true, false)) AS is_working")
        .filter(element_at(set_type_matches, col("selection")))
    )
    logs = lookup_join(
        time_range(facts.logs(tables), "workout_date", period), selected, EXERCISE_KEY
    )
    totals = _totals_by_set_type(tables).join(logs, [*LOG_KEY, "is_working"])
    return _weekly_metrics(totals, "selection", "userid")


def all_deep_dives(tables: Tables) -> DataFrame:
    """Compute the `deep_dive` metrics for every exercise and set type over the full history."""
    logs = lookup_join(facts.logs(tables), facts.exercises(tables), EXERCISE_KEY)
    set_types = (
        "explode(array(if(is_working, 'working', 'warm-up'), 'all')) AS set_type"
    )
    # Aggregate only the few warm-up sets here; working set totals are shared with other reports.
    warm_ups = tables.replacing(
        exercise_sets=tables["exercise_sets"].filter(f"NOT {IS_WORKING_SET}")
    )
    working = (
        facts.known_logs(tables)
        .filter("sets > 0")
        .selectExpr("*", "true AS is_working")
    )
    totals = union_all([working, _totals_by_set_type(warm_ups).join(logs, LOG_KEY)])
    return _weekly_metrics(totals.selectExpr("*", set_types), *EXERCISE_KEY, "set_type")


def strength_trend(
    tables: Tables, selections: Sequence[Selection], period: Period | None = None
) -> DataFrame:
    """Compute weekly bodyweight-relative scores per selected exercise, using the selection's basis.

    A week is included in full if its Monday is in the period. Weigh-ins may fall outside it.
    """
    logs = tables["exercise_logs"].selectExpr(
        "*", f"{trunc_to_week('workout_date')} AS week"
    )
    period_tables = tables.replacing(exercise_logs=time_range(logs, "week", period))
    exercises = facts.enrich_exercises(tables).fillna({"muscle_group": "Other"})
    logs = lookup_join(
        facts.logs(period_tables),
        _explode_selections(exercises, selections),
        EXERCISE_KEY,
    )
    logs = lookup_join(logs, v_date_bodyweight(period_tables), DAY_KEY).selectExpr(
        "*", _WEEK
    )

    group_keys = ["selection", "userid", "week", "eid", "canonical_name"]
    sets = lookup_join(facts.sets(tables), logs, LOG_KEY)
    totals = facts.aggregate_sets(sets, [*group_keys, "bodyweight_lbs"], IS_WORKING_SET)
    score_cols = ", ".join(
        _SCORE_COLUMN_BY_BASIS[selection.basis] for selection in selections
    )
    return (
        totals.groupBy(*group_keys)
        .agg(*exprs(*WEEKLY_SCORES))
        .selectExpr(*group_keys, f"element_at(array({score_cols}), selection) AS score")
    )


def lift_progression(
    tables: Tables, names: Sequence[str], period: Period | None = None
) -> DataFrame:
    """Return daily bests for exact matches of `names`, merging exercises that share a name."""
    name_filter = col("canonical_name").isin(*names)
    group_keys = ["userid", "canonical_name", "workout_date"]
    if tables.is_pinned(facts.known_logs):
        logs = facts.known_logs(tables).filter(name_filter).filter("sets > 0")
        totals = facts.roll_up(time_range(logs, "workout_date", period), group_keys)
    else:
        lifts = facts.exercises(tables).filter(name_filter)
        logs = lookup_join(
            time_range(facts.logs(tables), "workout_date", period), lifts, EXERCISE_KEY
        )
        totals = facts.aggregate_sets(
            lookup_join(facts.sets(tables).filter(IS_WORKING_SET), logs, LOG_KEY),
            group_keys,
        )
    return totals.selectExpr(
        *group_keys,
        f"{one_rep_max('best_effort')} AS best_1rm",
        "heaviest AS heaviest_weight",
    )


def note_annotations(tables: Tables, period: Period | None = None) -> DataFrame:
    """Return notes as timeline annotations. A null log_time falls back to that day's UTC midnight."""
    notes = tables["workout_notes"].selectExpr(
        "userid",
        "id",
        f"coalesce(log_time, {utc_midnight('mydate')}) AS note_time",
        "eid",
        "title",
        "mynote AS note_text",
    )
    return time_range(notes.filter("note_time IS NOT NULL"), "note_time", period)


def filter_options(tables: Tables) -> DataFrame:
    """Return each user's distinct values for the area, muscle and exercise filters."""
    unpivot_expr = """stack(3, 'area', muscle_area, 'muscle', muscle_group, 'exercise', canonical_name)
        AS (filter_name, choice)"""
    options = facts.enrich_exercises(tables).selectExpr("userid", unpivot_expr)
    return options.filter("choice IS NOT NULL").distinct()


def _matches_selection(selection: Selection) -> Column:
    filters = {
        "canonical_name": selection.exercise,
        "muscle_group": selection.muscle,
        "muscle_area": selection.area,
    }
    predicates = (
        col(column) == value for column, value in filters.items() if value is not None
    )
    return next(predicates, lit(False))


def _explode_selections(
    exercises: DataFrame, selections: Sequence[Selection]
) -> DataFrame:
    """Return one row per exercise and matching `selection`, in a single pass."""
    indices = (
        when(_matches_selection(sel), index) for index, sel in enumerate(selections, 1)
    )
    return exercises.withColumn("selection", explode(array_compact(array(*indices))))


def _totals_by_set_type(tables: Tables) -> DataFrame:
    return facts.aggregate_sets(
        facts.sets(tables), [*LOG_KEY, f"{IS_WORKING_SET} AS is_working"]
    )


def _weekly_metrics(totals: DataFrame, *keys: str) -> DataFrame:
    return facts.roll_up(totals, [*keys, _WEEK]).selectExpr(
        *keys,
        "week",
        "sets",
        "reps",
        "double(volume) AS volume",
        "heaviest AS heaviest_weight",
        f"{one_rep_max('best_effort')} AS best_1rm",
    )
