"""Jobs for the 21 analytics views and the catalog that exposes them in Spark SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from liftlog.jobs.common import REPORTING_DATE
from liftlog.plans import catalog, consistency, relative_strength, strength, volume
from liftlog.sources.folders import read_tables


def publish_view_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Register the ten tables and 21 views in Spark SQL and return row and user counts for each."""
    with catalog.CATALOG_LOCK:
        catalog.register_catalog(read_tables(spark, folder), REPORTING_DATE)
        return catalog.summarize_catalog(spark)


def v_muscle_area(spark: SparkSession, folder: str) -> DataFrame:
    """The muscle groups among each user's exercises, with their training area."""
    return volume.v_muscle_area(read_tables(spark, folder))


def v_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each set enriched with its log, exercise, labels, volume and estimated one-rep max."""
    return volume.v_sets(read_tables(spark, folder))


def v_daily_exercise(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exercise's daily best estimated one-rep max, max weight and working-set totals."""
    return volume.v_daily_exercise(read_tables(spark, folder))


def v_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's durations, working-set totals and rest-to-work ratio."""
    return volume.v_session_stats(read_tables(spark, folder))


def v_weekly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's working volume, reps and sets per week."""
    return volume.v_weekly_volume(read_tables(spark, folder))


def v_muscle_volume_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly working volume by muscle group."""
    return volume.v_muscle_volume_week(read_tables(spark, folder))


def v_movement_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly working volume by movement type (push, pull, legs, core or other)."""
    return volume.v_movement_volume(read_tables(spark, folder))


def v_exercise_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return lifetime working-set totals and all-time highs per user and exercise."""
    return volume.v_exercise_totals(read_tables(spark, folder))


def v_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's summary metrics, including sessions, volume and current bodyweight."""
    return volume.v_overview(read_tables(spark, folder))


def v_prs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the computed and app-reported personal records for each exercise."""
    return strength.v_prs(read_tables(spark, folder))


def v_strength_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exercise's heaviest working weight at every rep count from 1 to 20."""
    return strength.v_strength_curve(read_tables(spark, folder))


def v_one_rep_max(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and estimated one-rep max per lift, and whether a one-rep set confirms it."""
    return strength.v_one_rep_max(read_tables(spark, folder))


def v_bodyweight(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's weigh-ins and body measurements, ordered by date."""
    return relative_strength.v_bodyweight(read_tables(spark, folder))


def v_date_bodyweight(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nearest bodyweight measurement, earlier or later, per user and training day."""
    return relative_strength.v_date_bodyweight(read_tables(spark, folder))


def v_strength_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exercise's daily best estimated one-rep max divided by the nearest bodyweight."""
    return relative_strength.v_strength_score(read_tables(spark, folder))


def v_sets_rel(spark: SparkSession, folder: str) -> DataFrame:
    """Return each set with its weight relative to the user's nearest bodyweight measurement."""
    return relative_strength.v_sets_rel(read_tables(spark, folder))


def v_rel_strength_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return bodyweight-relative strength per exercise and week, by heaviest and average set."""
    return relative_strength.v_rel_strength_week(read_tables(spark, folder))


def v_muscle_rel_strength_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return bodyweight-relative strength per muscle group and week."""
    return relative_strength.v_muscle_rel_strength_week(read_tables(spark, folder))


def v_consistency_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's session count per week."""
    return consistency.v_consistency_week(read_tables(spark, folder))


def v_consistency_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's session count per calendar month."""
    return consistency.v_consistency_month(read_tables(spark, folder))


def v_current_streak(
    spark: SparkSession, folder: str, today: dt.date = REPORTING_DATE
) -> DataFrame:
    """Return each user's current streak of consecutive weeks with a session."""
    return consistency.v_current_streak(read_tables(spark, folder), today)
