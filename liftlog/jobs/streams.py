"""Backfill each streaming job from the folder's tables and return its final result.

All rows are replayed out of order across several batches, with a job restart between batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from liftlog.jobs.common import REPORTING_DATE, estimate_shard_count, load_rule_table
from liftlog.sources.folders import read_tables
from liftlog.sources.scratch import new_folder
from liftlog.streaming.inbox import ExportInbox
from liftlog.streaming.reconciliation import LogReconciliation
from liftlog.streaming.replay import replay
from liftlog.streaming.sets import PersonalRecords, WeeklyVolume
from liftlog.streaming.streaks import Streaks
from liftlog.streaming.visits import MAX_GAP, TrainingVisits


def stream_export_inbox(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Stream the inbox into a copy of the store and return its sessions with their source files."""
    tables = read_tables(spark, folder)
    job = ExportInbox(
        spark,
        out or new_folder(spark, "store"),
        rules=load_rule_table(spark, folder),
        seed=tables,
        shards=estimate_shard_count(spark, folder),
    )
    return replay(job, tables, ["export_files"])


def stream_weekly_volume(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain weekly working-set totals per muscle area from a stream of sets."""
    tables = read_tables(spark, folder)
    job = WeeklyVolume(tables, out or new_folder(spark, "stream"))
    return replay(job, tables, ["exercise_sets"])


def stream_personal_records(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain each user's best set per exercise from a stream of sets."""
    tables = read_tables(spark, folder)
    job = PersonalRecords(tables, out or new_folder(spark, "stream"))
    return replay(job, tables, ["exercise_sets"])


def stream_current_streak(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    today: dt.date = REPORTING_DATE,
) -> DataFrame:
    """Maintain each user's longest and current weekly streaks from a stream of sessions."""
    job = Streaks(spark, out or new_folder(spark, "stream"), today)
    return replay(job, read_tables(spark, folder), ["workout_sessions"])


def stream_log_reconciliation(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run per-user one-rep-max validation over separate streams of logs and sets."""
    job = LogReconciliation(spark, out or new_folder(spark, "stream"))
    return replay(job, read_tables(spark, folder), ["exercise_logs", "exercise_sets"])


def stream_training_visits(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    max_gap: dt.timedelta = MAX_GAP,
) -> DataFrame:
    """Sessionize incoming logs into gym visits by timestamp, with or without a session timer."""
    job = TrainingVisits(spark, out or new_folder(spark, "stream"), max_gap)
    return replay(job, read_tables(spark, folder), ["exercise_logs"])
