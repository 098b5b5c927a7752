"""Chart data for the five report pages, as a single long-format table of data points."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, NumericType

from liftlog.concurrency import run_concurrently
from liftlog.functions.dates import utc_date
from liftlog.operators.keyed import lookup_join
from liftlog.plans import (
    consistency,
    facts,
    relative_strength,
    reports,
    strength,
    volume,
)
from liftlog.plans.reports import ALL_TIME, Period
from liftlog.sources.filesystem import join_path
from liftlog.sources.scratch import write_table
from liftlog.sources.tables import Tables, conform_to_schema

_POINT_COLUMNS = """page string, panel string, userid bigint, day date, eid bigint, series string,
    metric string, value double, note string"""


@dataclass(frozen=True)
class _Panel:
    """A chart's data, its optional date expression, and the columns that identify each series.

    All other numeric and boolean columns except userid and eid are metrics. If `texts` is set, those
    columns are shown instead. `lifetime` marks all-time aggregates, where `day` is not a time axis.
    """

    rows: DataFrame
    day: str | None = None
    series: Sequence[str] = ()
    texts: Sequence[str] = ()
    lifetime: bool = False


def with_shared_totals(tables: Tables, exercises: DataFrame, folder: str) -> Tables:
    """Materialize the log totals shared by most charts and return the tables for `build_all_panels`.

    `exercises` is the materialized output of `enrich_exercises`. Logs are joined to their exercise
    and bodyweight once for all charts, none of which shows unknown exercises. Logs are co-located
    by user and year, so map-side partial aggregation does most of the work before the shuffle.
    """
    bodyweights = relative_strength.v_date_bodyweight(tables)
    logs = lookup_join(facts.logs(tables), bodyweights, facts.DAY_KEY, "left")
    logs = lookup_join(
        logs, exercises.drop("is_system", "is_compound", "mapped"), facts.EXERCISE_KEY
    )
    totals = (
        facts.log_totals(tables.pinning({facts.logs: logs}))
        .drop(
            "exercise_log_id",
            "log_time",
            "est_1rm_reported",
            "last_timed",
            "has_untimed",
        )
        .selectExpr("*", "year(workout_date) AS _year")
        .hint("rebalance", "userid", "_year")
        .sortWithinPartitions(*facts.EXERCISE_KEY, "workout_date")
        .drop("_year")
    )
    plans = (facts.log_totals, facts.known_logs, facts.labelled_logs)
    materialized_plans = dict.fromkeys(plans, write_table(totals, folder))
    return tables.pinning({facts.enrich_exercises: exercises, **materialized_plans})


def build_all_panels(
    tables: Tables, big_lifts: Sequence[str], today: dt.date, period: Period = ALL_TIME
) -> dict[tuple[str, str], DataFrame]:
    """Build a DataFrame for each (page, panel), with one row per user and data point.

    Panels are named after their view or report. Each point has a series, metric and value, plus a
    day and eid where applicable. `note` holds the exercise name or the text of a timeline
    annotation. Time series are filtered to `period`. The deep dive is precomputed for every
    exercise and set type, so dashboard filters only need to select rows by eid and series.
    """
    pages = {
        "overview": _overview_panels(tables, big_lifts),
        "deep dive": _deep_dive_panels(tables),
        "muscle groups": _muscle_group_panels(tables),
        "consistency": _consistency_panels(tables, today),
        "bodyweight": {
            "v_bodyweight": _Panel(
                relative_strength.measurements(tables), "mydate", ["id"]
            )
        },
    }
    return {
        (page, name): _panel_to_points(panel, period)
        for page, panels in pages.items()
        for name, panel in panels.items()
    }


def write_points(
    spark: SparkSession, panel_dfs: Mapping[tuple[str, str], DataFrame], folder: str
) -> None:
    """Write the output of `build_all_panels` as one table, partitioned by page and panel.

    Each panel is written directly to its partition path to avoid the sort `partitionBy` would add.
    """

    def write_partition(page: str, panel: str) -> None:
        panel_dfs[page, panel].write.parquet(
            join_path(folder, f"page={page}", f"panel={panel}")
        )

    run_concurrently(
        spark, (partial(write_partition, *panel_key) for panel_key in panel_dfs)
    )


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by `write_points`."""
    return conform_to_schema(
        spark.read.schema(_POINT_COLUMNS).parquet(folder), _POINT_COLUMNS
    )


def _panel_to_points(panel: _Panel, period: Period) -> DataFrame:
    columns = panel.rows.columns
    note_expr = "canonical_name" if "canonical_name" in columns else "string(NULL)"
    metric_exprs = [
        f"'{text_col}', double(NULL), {text_col}" for text_col in panel.texts
    ] or [
        f"'{field.name}', double({field.name}), {note_expr}"
        for field in panel.rows.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
        and field.name not in ("userid", "eid", *panel.series)
    ]
    series_exprs = ", ".join(f"string({column})" for column in panel.series) or "''"
    points = panel.rows.selectExpr(
        "userid",
        f"{panel.day or 'date(NULL)'} AS day",
        "eid" if "eid" in columns else "bigint(NULL) AS eid",
        f"concat_ws('|', {series_exprs}) AS series",
        f"stack({len(metric_exprs)}, {', '.join(metric_exprs)}) AS (metric, value, note)",
    )
    if not panel.texts:
        points = points.filter("value IS NOT NULL")
    return (
        points
        if panel.lifetime or not panel.day
        else reports.time_range(points, "day", period)
    )


def _overview_panels(tables: Tables, big_lifts: Sequence[str]) -> dict[str, _Panel]:
    lifts = reports.lift_progression(tables, big_lifts, ALL_TIME)
    notes = reports.note_annotations(tables, ALL_TIME)
    return {
        "v_overview": _Panel(volume.v_overview(tables)),
        "v_weekly_volume": _Panel(volume.v_weekly_volume(tables), "week"),
        "v_exercise_totals": _Panel(volume.v_exercise_totals(tables)),
        "v_prs": _Panel(strength.v_prs(tables), "best_1rm_date", lifetime=True),
        "v_one_rep_max": _Panel(
            strength.v_one_rep_max(tables), series=["canonical_name", "muscle_area"]
        ),
        "report_big_lifts": _Panel(lifts, "workout_date", ["canonical_name"]),
        "report_note_annotations": _Panel(
            notes, utc_date("note_time"), ["id"], texts=["title", "note_text"]
        ),
    }


def _deep_dive_panels(tables: Tables) -> dict[str, _Panel]:
    return {
        "v_daily_exercise": _Panel(volume.v_daily_exercise(tables), "workout_date"),
        "v_strength_score": _Panel(
            relative_strength.v_strength_score(tables), "workout_date"
        ),
        "v_rel_strength_week": _Panel(
            relative_strength.v_rel_strength_week(tables), "week"
        ),
        "v_strength_curve": _Panel(strength.v_strength_curve(tables), series=["reps"]),
        "report_deep_dive": _Panel(
            reports.all_deep_dives(tables), "week", ["set_type"]
        ),
    }


def _muscle_group_panels(tables: Tables) -> dict[str, _Panel]:
    scores = relative_strength.v_muscle_rel_strength_week(tables)
    muscle_dimensions = ("week", ["muscle_group"])
    return {
        "v_muscle_volume_week": _Panel(
            volume.v_muscle_volume_week(tables), *muscle_dimensions
        ),
        "v_movement_volume": _Panel(
            volume.v_movement_volume(tables), "week", ["movement"]
        ),
        "v_muscle_rel_strength_week": _Panel(scores, *muscle_dimensions),
    }


def _consistency_panels(tables: Tables, today: dt.date) -> dict[str, _Panel]:
    sessions = volume.v_session_stats(tables)
    return {
        "v_consistency_week": _Panel(consistency.v_consistency_week(tables), "period"),
        "v_consistency_month": _Panel(
            consistency.v_consistency_month(tables), "period"
        ),
        "v_current_streak": _Panel(consistency.v_current_streak(tables, today)),
        "v_session_stats": _Panel(sessions, utc_date("starttime"), ["session_id"]),
    }
