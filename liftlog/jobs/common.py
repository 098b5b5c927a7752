"""Defaults and helpers shared across jobs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from liftlog.plans import export_checks
from liftlog.plans.default_rules import default_rules
from liftlog.plans.gate import GateError
from liftlog.schemas import STORE_TABLES
from liftlog.sources.exports import deduplicate_files, section_records
from liftlog.sources.filesystem import FileSystem, join_path
from liftlog.sources.folders import read_tables, table_path
from liftlog.sources.layouts import ALL_LAYOUTS, Layout
from liftlog.sources.scratch import (
    new_folder,
    read_with_schema_of,
    temporary_folder,
    write_table,
)
from liftlog.sources.store import shard_count

logger = logging.getLogger(__name__)

# Default as-of date for reports, fixed so that reruns are reproducible.
REPORTING_DATE = dt.date(2025, 12, 31)


def read_inbox_files(
    spark: SparkSession, folder: str, condition: str = "true"
) -> DataFrame:
    """Read and deduplicate the inbox files that match `condition`."""
    return deduplicate_files(
        read_tables(spark, folder)["export_files"].filter(condition)
    )


def read_inbox_records(spark: SparkSession, folder: str, *layouts: Layout) -> DataFrame:
    """Parse the records of all inbox files for the given section layouts (all by default)."""
    return section_records(read_inbox_files(spark, folder), layouts or ALL_LAYOUTS)


def load_rule_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labelling rules from `folder`, falling back to the built-in rules."""
    if FileSystem(spark).exists(table_path(folder, "muscle_rules")):
        return read_tables(spark, folder)["muscle_rules"]
    return default_rules(spark)


def estimate_shard_count(spark: SparkSession, folder: str) -> int:
    """Estimate a store's shard count from the size of the tables and inbox in `folder`."""
    fs = FileSystem(spark)
    paths = (table_path(folder, name) for name in (*STORE_TABLES, "export_files"))
    return shard_count(sum(fs.size(path) for path in paths if fs.exists(path)))


def write_output(df: DataFrame, name: str, out: str | None) -> DataFrame:
    """Write `df` as the table `name` in a job's output directory and return the written table.

    Any previous version of the table stays in place until the new one is complete.
    """
    out = out or new_folder(df.sparkSession, "output")
    logger.info("writing %s", join_path(out, name))
    with FileSystem(df.sparkSession).new_version(out, name) as staging_path:
        df.write.parquet(staging_path)
    return read_with_schema_of(df, join_path(out, name))


def publish_report(
    report_df: DataFrame, name: str, out: str | None, strict: bool
) -> DataFrame:
    """Write a quality gate report with each row's `problems`, and summarise failures by cause.

    Failures are logged as a warning, or raised as `GateError` if `strict`.
    """
    written_df = write_output(report_df, name, out)
    cause_counts = (
        written_df.selectExpr("explode(problems) AS cause")
        .groupBy("cause")
        .count()
        .collect()
    )
    if cause_counts:
        summary = f"{name}: " + ", ".join(
            f"{n} with {cause}" for cause, n in sorted(cause_counts)
        )
        if strict:
            raise GateError(summary)
        logger.warning("%s", summary)
    return written_df.drop("problems")


def validate_files(
    files_df: DataFrame, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse export files once, and publish their validation report."""
    with temporary_folder(files_df.sparkSession, "records") as temp_dir:
        records_df = write_table(section_records(files_df), temp_dir, ["section"])
        report_df = export_checks.validation_report(records_df.repartition("file_id"))
        return publish_report(report_df, "export_validation_report", out, strict)
