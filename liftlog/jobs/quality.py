"""Jobs that audit the stored tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from liftlog.jobs.common import publish_report
from liftlog.plans import store_checks
from liftlog.sources.folders import read_tables


def store_validation_report(
    spark: SparkSession, folder: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the per-user validation report and flag users who fail validation."""
    report = store_checks.validation_report(read_tables(spark, folder))
    return publish_report(report, "store_validation_report", out, strict)


def epley_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each log's computed best one-rep max with the app-reported value."""
    return store_checks.epley_reconciliation(read_tables(spark, folder))


def epley_mismatch_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each user's one-rep-max mismatches by cause, such as values in kilograms."""
    return store_checks.epley_mismatch_causes(read_tables(spark, folder))


def store_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each table with a duplicate key or a missing required value."""
    return store_checks.key_violations(read_tables(spark, folder))


def repeated_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate sets, which the views count without deduplicating."""
    return store_checks.repeated_sets(read_tables(spark, folder))


def store_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored rows with a dangling foreign key or an invalid value."""
    return store_checks.constraint_violations(read_tables(spark, folder))


def packed_set_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each log's set rows match its packed set string."""
    return store_checks.packed_set_reconciliation(read_tables(spark, folder))


def relink_logs_to_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Propose a session for each orphaned log based on its timestamp."""
    return store_checks.relink_logs_to_sessions(read_tables(spark, folder))


def suspect_set_weights(
    spark: SparkSession,
    folder: str,
    factor: Decimal = store_checks.OUTLIER_FACTOR,
    min_sets: int = store_checks.OUTLIER_MIN_SETS,
) -> DataFrame:
    """Find sets with outlier weights: likely typos that would inflate personal records and volume."""
    return store_checks.suspect_set_weights(
        read_tables(spark, folder), factor, min_sets
    )
