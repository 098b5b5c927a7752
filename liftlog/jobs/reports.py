"""Report jobs for the dashboard pages, with default filter selections."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from liftlog.jobs.common import REPORTING_DATE
from liftlog.plans import panels, reports
from liftlog.plans.facts import enrich_exercises
from liftlog.plans.reports import ALL_TIME, Period, Selection
from liftlog.sources.filesystem import FileSystem, join_path
from liftlog.sources.folders import read_tables
from liftlog.sources.scratch import new_folder, temporary_folder, write_table

LAST_YEAR = Period.last_year(REPORTING_DATE)
BIG_LIFTS = ("Flat Bench", "Back Squat", "Floor Deadlift", "Standing Press")

# One selection per drill-down level, plus the empty selection used on initial page load.
DEEP_DIVE_SELECTIONS = (
    Selection(area="Legs"),
    Selection(area="Legs", muscle="chest", set_type="all"),
    Selection(area="Arms", muscle="quads", exercise="Flat Bench", set_type="warm-up"),
    Selection(),
)
TREND_SELECTIONS = (
    Selection(area="Back"),
    Selection(area="Back", muscle="quads", basis="average"),
    Selection(muscle="abs", exercise="Flat Bench"),
    Selection(basis="average"),
)


def report_deep_dive(
    spark: SparkSession,
    folder: str,
    selections: Sequence[Selection] = DEEP_DIVE_SELECTIONS,
    period: Period = LAST_YEAR,
) -> DataFrame:
    """Return weekly training metrics per selected area, muscle or exercise and set type."""
    return reports.deep_dive(read_tables(spark, folder), selections, period)


def report_strength_trend(
    spark: SparkSession,
    folder: str,
    selections: Sequence[Selection] = TREND_SELECTIONS,
    period: Period = LAST_YEAR,
) -> DataFrame:
    """Return weekly bodyweight-relative scores per selected area, muscle or exercise and basis."""
    return reports.strength_trend(read_tables(spark, folder), selections, period)


def report_big_lifts(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] = BIG_LIFTS,
    period: Period = LAST_YEAR,
) -> DataFrame:
    """Return each user's daily best estimated one-rep max for the main lifts."""
    return reports.lift_progression(read_tables(spark, folder), names, period)


def report_note_annotations(
    spark: SparkSession, folder: str, period: Period = LAST_YEAR
) -> DataFrame:
    """Return training notes as timeline annotations."""
    return reports.note_annotations(read_tables(spark, folder), period)


def report_filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's area, muscle and exercise filter options."""
    return reports.filter_options(read_tables(spark, folder))


def report_all_panels(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    today: dt.date = REPORTING_DATE,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Write and return the data points for every chart on the five dashboard pages.

    Writes two tables to `<out>/panels`: `points`, partitioned by chart, and `exercises`, which a
    viewer uses to look up eids. A rerun overwrites both together.
    """
    out = out or new_folder(spark, "output")
    with (
        temporary_folder(spark, "panels") as temp_dir,
        FileSystem(spark).new_version(out, "panels") as staging_dir,
    ):
        tables = read_tables(spark, folder)
        exercises = write_table(
            enrich_exercises(tables), join_path(staging_dir, "exercises")
        )
        tables = panels.with_shared_totals(tables, exercises, temp_dir)
        charts = panels.build_all_panels(tables, BIG_LIFTS, today, period or ALL_TIME)
        panels.write_points(spark, charts, join_path(staging_dir, "points"))
    return panels.read_points(spark, join_path(out, "panels", "points"))
