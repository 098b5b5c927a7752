"""Analytics jobs not covered by the views: progress trends, cross-user comparisons and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlog.plans import (
    consistency,
    models,
    population,
    relative_strength,
    strength,
    volume,
)
from liftlog.sources.folders import read_tables


def volume_drill_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up lifetime training volume by user, area, muscle and exercise."""
    return volume.volume_drill_rollup(read_tables(spark, folder))


def training_load_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly volume per user, gap-filled for rest weeks, with a four-week moving average."""
    return volume.training_load_calendar(read_tables(spark, folder))


def streak_history(spark: SparkSession, folder: str) -> DataFrame:
    """List every streak of consecutive training weeks, with the gap preceding it."""
    return consistency.streak_history(read_tables(spark, folder))


def rest_between_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time between consecutive sets per user and exercise."""
    return consistency.rest_between_sets(read_tables(spark, folder))


def personal_record_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """List every date on which a user set a new personal record on an exercise."""
    return strength.personal_record_timeline(read_tables(spark, folder))


def goal_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's progress toward the one-rep-max targets they set in the app."""
    return strength.goal_progress(read_tables(spark, folder))


def stalled_lifts(
    spark: SparkSession, folder: str, after_days: int = strength.STALLED_AFTER_DAYS
) -> DataFrame:
    """Flag exercises that a user keeps training without setting a new personal record."""
    return strength.stalled_lifts(read_tables(spark, folder), after_days)


def strength_vs_bodyweight(spark: SparkSession, folder: str) -> DataFrame:
    """Identify months in which relative strength rises while bodyweight falls."""
    return relative_strength.strength_vs_bodyweight(read_tables(spark, folder))


def relative_strength_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten users by strength relative to bodyweight on each built-in exercise."""
    return population.relative_strength_leaderboard(read_tables(spark, folder))


def approx_strength_standards(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of users' best scores on each built-in exercise."""
    return population.strength_standards(read_tables(spark, folder))


def approx_active_lifters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of users and user-days per month and muscle area."""
    return population.active_lifters(read_tables(spark, folder))


def typical_exercise_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate an average lifter's load on each built-in exercise, adjusted for selection bias."""
    return population.typical_exercise_loads(read_tables(spark, folder))


def fit_strength_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a load-rep curve per user and exercise, and suggest weights for 1, 5 and 10 reps."""
    return models.fit_strength_curves(read_tables(spark, folder))


def forecast_next_best_1rm(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next training day's best 1RM, evaluated on each exercise's latest day."""
    return models.forecast_next_best(read_tables(spark, folder))


def cluster_training_styles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users by rep range into three training styles, from strength to endurance."""
    return models.cluster_training_styles(read_tables(spark, folder))
