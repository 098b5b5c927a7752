"""Test late-arriving data, crash recovery and multi-batch runs of the streaming jobs."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from liftlog.plain_sql import plain_sql
from liftlog.sources.folders import read_tables
from liftlog.streaming.inbox import ExportInbox
from liftlog.streaming.job import ResultTables, StreamingJob, read_stream
from liftlog.streaming.reconciliation import LogReconciliation
from liftlog.streaming.replay import replay
from liftlog.streaming.sets import WeeklyVolume
from liftlog.streaming.streaks import Streaks
from liftlog.streaming.visits import TrainingVisits
from tests.support.awkward import write_table
from tests.support.compare import (
    assert_same_rows,
    duckdb_rows,
    read_table_rows,
    collect_tuples,
)
from tests.support.slow_loader import inbox
from tests.support.small_export import SMALL_EXPORT

MONDAY = dt.datetime(2025, 12, 1, 10, tzinfo=dt.UTC)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes a new input file and runs a job on all available data."""
    landing_dir = tmp_path / "landing"

    def run_batch(job: StreamingJob, table: str, rows: list[dict]) -> None:
        batch_dir = landing_dir / str(len(list(landing_dir.glob("*"))))
        batch_dir.mkdir(parents=True)
        write_table(batch_dir, table, rows)
        job.start(read_stream(spark, str(landing_dir), table)).awaitTermination()

    return run_batch


def inject_commit_failure(patch: pytest.MonkeyPatch, after_it: bool) -> None:
    original_commit = ResultTables.commit

    def failing_commit(results: ResultTables, batch_id: int) -> None:
        if after_it:
            original_commit(results, batch_id)
        raise OSError("crash made up for the test")

    patch.setattr(ResultTables, "commit", failing_commit)


def build_weekly_sessions(*weeks: int) -> list[dict]:
    return [
        {"userid": 1, "id": n, "starttime": MONDAY + dt.timedelta(weeks=n)}
        for n in weeks
    ]


def test_late_session_merges_two_streaks_after_crash(
    spark, tmp_path, feed, monkeypatch
):
    job = Streaks(spark, str(tmp_path), today=dt.date(2025, 12, 31))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_commit_failure(patch, after_it=True)
        feed(job, "workout_sessions", build_weekly_sessions(0, 1, 3))
    assert collect_tuples(job.result(), "longest_streak", "streak_weeks") == [(2, 1)]

    feed(job, "workout_sessions", build_weekly_sessions(2))

    assert collect_tuples(job.result(), "longest_streak", "streak_weeks") == [(4, 4)]
    next_week_job = Streaks(spark, str(tmp_path), today=dt.date(2026, 1, 5))
    assert collect_tuples(next_week_job.result(), "longest_streak", "streak_weeks") == [
        (4, 0)
    ]


def test_late_log_merges_two_visits(spark, tmp_path, feed):
    def build_logs(*minutes: int) -> list[dict]:
        times = (MONDAY + dt.timedelta(minutes=minute) for minute in minutes)
        return [{"userid": 1, "eid": 5, "log_time": time} for time in times]

    job = TrainingVisits(spark, str(tmp_path))
    feed(job, "exercise_logs", build_logs(0, 120, 181))
    assert collect_tuples(job.result(), "n_logs") == [(1,), (1,), (1,)]
    feed(job, "exercise_logs", build_logs(60))
    assert collect_tuples(job.result(), "n_logs", "n_exercises", "n_unlinked") == [
        (1, 1, 1),
        (3, 1, 3),
    ]


@pytest.mark.parametrize("after_commit", [False, True])
def test_retried_batch_is_applied_exactly_once(
    spark, awkward_folder, tmp_path, feed, monkeypatch, after_commit
):
    sets = read_table_rows(awkward_folder, "exercise_sets")
    job = WeeklyVolume(read_tables(spark, awkward_folder), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_commit_failure(patch, after_commit)
        feed(job, "exercise_sets", sets[::2])

    feed(job, "exercise_sets", sets[1::2])

    assert_same_rows(
        job.result(), duckdb_rows(awkward_folder, plain_sql("stream_weekly_volume"))
    )


def test_compaction_preserves_results(spark, awkward_folder, tmp_path, monkeypatch):
    monkeypatch.setattr("liftlog.sources.store.LAYERS_PER_MERGE", 2)
    job = LogReconciliation(spark, str(tmp_path))
    tables = read_tables(spark, awkward_folder)
    result_df = replay(job, tables, ["exercise_logs", "exercise_sets"], batches=4)
    assert_same_rows(
        result_df, duckdb_rows(awkward_folder, plain_sql("stream_log_reconciliation"))
    )


def test_visits_merge_across_time_bucket_boundaries(
    spark, awkward_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr("liftlog.streaming.visits.SLOTS_PER_STRETCH", 4)
    job = TrainingVisits(spark, str(tmp_path))
    result_df = replay(job, read_tables(spark, awkward_folder), ["exercise_logs"])
    assert_same_rows(
        result_df, duckdb_rows(awkward_folder, plain_sql("stream_training_visits"))
    )


def test_small_batch_reads_only_matching_state_shard(
    spark, tmp_path, feed, monkeypatch
):
    monkeypatch.setattr("liftlog.sources.store.SHARD_BYTES", 4000)
    job = TrainingVisits(spark, str(tmp_path))
    feed(job, "exercise_logs", [{"userid": n, "log_time": MONDAY} for n in range(8000)])
    state_files = job.result().inputFiles()
    scanned_files = []
    original_read = ResultTables.read

    def spy_read(results: ResultTables, name: str, matching=None):
        df = original_read(results, name, matching)
        scanned_files.extend(set(df.inputFiles()) & set(state_files))
        return df

    with monkeypatch.context() as patch:
        patch.setattr(ResultTables, "read", spy_read)
        feed(job, "exercise_logs", [{"userid": 5, "log_time": MONDAY}])

    assert len(state_files) >= 8 and len(scanned_files) == 1
    assert collect_tuples(job.result().filter("n_logs > 1"), "userid", "n_logs") == [
        (5, 2)
    ]


def test_redelivered_export_is_deduplicated_across_batches(spark, tmp_path, feed):
    job = ExportInbox(spark, str(tmp_path / "store"))
    export_file = {
        "file_id": 1,
        "userid": 4321,
        "received_at": MONDAY,
        "content": SMALL_EXPORT,
    }
    for _ in range(2):
        feed(job, "export_files", [export_file])
        assert collect_tuples(spark.table("v_sets"), "userid") == [(4321,)] * 8
    assert spark.table("ledger").count() == 1
