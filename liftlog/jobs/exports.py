"""Jobs that parse the exports in the inbox, build typed tables from them, and audit them.

They process every file, whether or not a load would accept it. Duplicate deliveries of a file are
counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlog.functions.text import line_count
from liftlog.jobs.common import (
    read_inbox_files,
    read_inbox_records,
    validate_files,
    write_output,
)
from liftlog.operators import cleanse
from liftlog.plans import builders, export_checks, names
from liftlog.sources import exports
from liftlog.sources.folders import read_tables
from liftlog.sources.layouts import (
    CUSTOM,
    KEYED_LAYOUTS,
    LOGS,
    NOTES,
    PROFILE,
    RECORDS,
    SESSIONS,
    SET_ROWS,
    SETTINGS,
)
from liftlog.sources.scratch import materialize


def split_export_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file and section, with the non-blank lines of its last occurrence."""
    return exports.split_sections(read_inbox_files(spark, folder)).selectExpr(
        "file_id", "section", "occurrences", f"{line_count('body')} AS n_lines", "body"
    )


def parse_section_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return every section's cells as raw text with their header names, regardless of layout."""
    return exports.section_cells(
        exports.split_sections(read_inbox_files(spark, folder))
    )


def export_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List each section's observed column layouts to detect schema drift in the app's exports."""
    return export_checks.detect_header_drift(
        exports.split_sections(read_inbox_files(spark, folder))
    )


def profile_export_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Profile cleansing results per input column: blank, placeholder, invalid and valid cells."""
    return export_checks.profile_cells(read_inbox_records(spark, folder))


def normalize_set_types(spark: SparkSession, folder: str) -> DataFrame:
    """List each raw set type in the exports with its normalised value and frequency."""
    return export_checks.count_set_type_spellings(
        read_inbox_records(spark, folder, SET_ROWS)
    )


def explode_packed_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each exported log's packed string into one row per set."""
    logs_df = read_inbox_records(spark, folder, LOGS).filter(LOGS.has_record)
    packed_df = logs_df.selectExpr(
        "file_id", "row_no", f"{LOGS.cell('logs')} AS packed"
    )
    return cleanse.explode_packed_sets(packed_df, "packed")


def exercise_rename_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name history and latest name of each renamed exercise in a user's exports."""
    return names.rename_history(read_inbox_records(spark, folder, LOGS))


def exercise_name_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster names linked by renames across all users, as candidates for one canonical name."""
    return names.cluster_name_families(read_inbox_records(spark, folder, LOGS))


def skipped_export_rows(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Quarantine the records that a load skips, and list them with their skip reasons."""
    files_df = exports.repartition_files(read_tables(spark, folder)["export_files"])
    skipped_df = export_checks.skipped_records(exports.section_records(files_df))
    return write_output(skipped_df, "skipped_records", out).drop("userid", "record")


def rejected_export_files(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Quarantine files that would violate the store's key constraints, and list the violations."""
    validation_df = export_checks.file_verdicts(
        read_inbox_records(spark, folder, *KEYED_LAYOUTS)
    )
    rejected_df = materialize(export_checks.rejected_files(validation_df), "rejected")
    files_df = export_checks.get_quarantined_files(
        read_tables(spark, folder)["export_files"], rejected_df
    )
    quarantine_df = write_output(files_df, "quarantine", out)
    return quarantine_df.selectExpr("file_id", "inline(faults)")


def export_validation_report(
    spark: SparkSession, folder: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Write each file's validation report. Log quality gate failures, or raise if `strict`."""
    return validate_files(read_inbox_files(spark, folder), out, strict)


def build_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Build typed user settings, one row per record."""
    return _select_with_file_keys(
        builders.settings(read_inbox_records(spark, folder, SETTINGS)), "row_no"
    )


def build_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Build typed training sessions with parsed timestamps and workout minutes."""
    return _select_with_file_keys(
        builders.sessions(read_inbox_records(spark, folder, SESSIONS)), "row_no"
    )


def build_exercises(spark: SparkSession, folder: str) -> DataFrame:
    """Build each file's exercises with their latest names, including unlogged custom exercises."""
    exercises_df = builders.exercises(read_inbox_records(spark, folder, LOGS, CUSTOM))
    return _select_with_file_keys(exercises_df.drop("row_no"), "eid")


def build_exercise_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Build typed exercise logs, dropping undated logs and clearing dangling session references."""
    return _select_with_file_keys(
        builders.exercise_logs(read_inbox_records(spark, folder, LOGS, SESSIONS)),
        "row_no",
    )


def build_unified_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Build a single set table from each log's set rows, falling back to its packed string."""
    sets_df = builders.unified_sets(read_inbox_records(spark, folder, LOGS, SET_ROWS))
    return _select_with_file_keys(sets_df, "exercise_log_id", "set_no")


def build_records(spark: SparkSession, folder: str) -> DataFrame:
    """Build a typed table of the personal records reported by the app."""
    return _select_with_file_keys(
        builders.reported_records(read_inbox_records(spark, folder, RECORDS)), "row_no"
    )


def build_bodyweight(spark: SparkSession, folder: str) -> DataFrame:
    """Build weigh-ins and body measurements, replacing the app's zero placeholders with null."""
    return _select_with_file_keys(
        builders.bodyweight(read_inbox_records(spark, folder, PROFILE)), "row_no"
    )


def build_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Build training notes, preserving quotes, commas, line breaks and Unicode text."""
    return _select_with_file_keys(
        builders.notes(read_inbox_records(spark, folder, NOTES)), "row_no"
    )


def build_custom_exercises(spark: SparkSession, folder: str) -> DataFrame:
    """Build a typed table of user-defined exercises."""
    return _select_with_file_keys(
        builders.custom_exercises(read_inbox_records(spark, folder, CUSTOM)), "row_no"
    )


def _select_with_file_keys(df: DataFrame, *key: str) -> DataFrame:
    """Select `file_id`, the key columns and `userid` first, dropping other file metadata."""
    other_columns = [
        column for column in df.columns if column not in (*exports.FILE_COLUMNS, *key)
    ]
    return df.selectExpr("file_id", *key, "userid", *other_columns)
