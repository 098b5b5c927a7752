"""Test that loads limit shuffle volume and per-task input size, using synthetic exports."""

import pytest

from liftlog.jobs.registry import JOBS
from liftlog.plans import builders, export_checks
from liftlog.plans.load_report import load_report
from liftlog.plans.merges import Batch, BatchMerger
from liftlog.schemas import STORED_SCHEMAS
from liftlog.sources.exports import TEXT_LIMIT_SETTING, section_records
from liftlog.sources.tables import Tables, conform_to_schema
from tests.support.compare import collect_tuples
from tests.support.small_export import SMALL_EXPORT, create_inbox_df
from tests.test_hot_keys import get_shuffle_rows_by_stage

LOG_COUNT = 3_000
FILE_COUNT = 101


def build_log_export(log_ids, packed_sets: str) -> str:
    rows = (f'{log_id},1,2025-1-1,"{packed_sets}"' for log_id in log_ids)
    return "\n".join(["### EXERCISE LOGS #", "_id,eid,mydate,logs", *rows])


def create_stored_df(spark, table_name: str, row_count: int = LOG_COUNT):
    """Create a stored table for user 7 with `row_count` logs, or one single-rep set per log."""
    key_exprs = ("id", "id + 1 AS set_id", "id AS exercise_log_id", "7L AS userid")
    df = spark.range(row_count).selectExpr(
        *key_exprs, "1 AS reps", "DATE '2024-01-01' AS workout_date"
    )
    return conform_to_schema(df, STORED_SCHEMAS[table_name])


def create_merger(files_df, folder) -> BatchMerger:
    return BatchMerger(
        Batch.stage(files_df, str(folder)),
        create_stored_df(files_df.sparkSession, "ledger", 0),
    )


def count_shuffle_rows(spark, action) -> int:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return sum(map(sum, get_shuffle_rows_by_stage(spark, action)))


def test_batch_builds_sets_and_skipped_records_without_shuffle(spark, tmp_path):
    files_df = create_inbox_df(spark, SMALL_EXPORT)
    batch = Batch.stage(files_df, str(tmp_path))
    for build in (builders.unified_sets, export_checks.skipped_records):
        df = build(batch.records).drop("record")
        assert count_shuffle_rows(spark, df.collect) == 0
        assert (
            collect_tuples(df)
            == collect_tuples(build(section_records(files_df)).drop("record"))
            != []
        )


def test_upsert_shuffles_only_rows_near_upserted_ids(spark, tmp_path, with_settings):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    upsert_df = create_inbox_df(
        spark, build_log_export([10, 12], "5x5"), userid=7, load_mode="upsert"
    )
    merger = create_merger(upsert_df, tmp_path)
    logs_df = merger.table("exercise_logs", create_stored_df(spark, "exercise_logs"))
    sets_df = merger.sets(create_stored_df(spark, "exercise_sets"), LOG_COUNT + 1)
    for df, key in ((logs_df, "id"), (sets_df, "exercise_log_id")):
        assert count_shuffle_rows(spark, df.collect) < 100
        expected = [
            (log_id, 1 if log_id in (10, 12) else None) for log_id in range(LOG_COUNT)
        ]
        assert collect_tuples(df, key, "file_id") == expected


def test_assigns_unique_ids_without_shuffling_new_sets(spark, tmp_path):
    packed_export = build_log_export(range(LOG_COUNT), "5x5,6x6,7x7")
    files_df = create_inbox_df(spark, packed_export, SMALL_EXPORT, packed_export)
    merger = create_merger(files_df.withColumn("userid", files_df.file_id), tmp_path)
    sets_df = merger.sets(create_stored_df(spark, "exercise_sets", 0), 500)
    assert count_shuffle_rows(spark, sets_df.collect) < 100
    ids = [set_id for (set_id,) in collect_tuples(sets_df, "set_id")]
    assert len(ids) == len(set(ids)) == 6 * LOG_COUNT + 8
    assert min(ids) >= 500


def test_load_report_does_not_aggregate_sets_of_unaffected_users(spark, tmp_path):
    upsert_df = create_inbox_df(
        spark, build_log_export([1], "5x5"), userid=8, load_mode="upsert"
    )
    empty_tables = Tables(spark, lambda name: create_stored_df(spark, name, 0))
    unrelated_sets_df = create_stored_df(spark, "exercise_sets").selectExpr(
        "* EXCEPT (userid)", "100 + set_id % 5 AS userid"
    )
    stored_tables = empty_tables.replacing(exercise_sets=unrelated_sets_df)
    report_df = load_report(
        create_merger(upsert_df, tmp_path),
        stored_tables,
        empty_tables["skipped_records"],
    )
    assert count_shuffle_rows(spark, report_df.collect) < 100
    assert collect_tuples(report_df, "userid", "n_logs", "n_sets") == [(8, 1, 1)]


def get_max_files_per_task(
    spark, folder, with_settings, job_name: str, copies: int = 0
) -> int:
    """Run a job with a text limit of two files and return the maximum files read by a task.

    The input includes `copies` duplicates of the first file.
    """
    files_df = create_inbox_df(spark, *[SMALL_EXPORT] * FILE_COUNT)
    duplicates_df = (
        files_df.filter("file_id = 1").crossJoin(spark.range(copies)).drop("id")
    )
    files_df.union(duplicates_df).coalesce(1).write.parquet(
        str(folder / "export_files.parquet")
    )
    with_settings({TEXT_LIMIT_SETTING: str(2 * len(SMALL_EXPORT))})
    stages = get_shuffle_rows_by_stage(
        spark, lambda: JOBS[job_name](spark, str(folder), str(folder / "o"))
    )
    return min(max(counts) for counts in stages if sum(counts) == FILE_COUNT)


@pytest.mark.parametrize("copies", [0, 50])
def test_skipped_export_rows_limits_text_per_task(
    spark, tmp_path, with_settings, copies
):
    job_name = "skipped_export_rows"
    assert get_max_files_per_task(spark, tmp_path, with_settings, job_name, copies) <= 8
    skipped_per_file = export_checks.skipped_records(
        section_records(create_inbox_df(spark, SMALL_EXPORT))
    ).count()
    assert (
        spark.read.parquet(str(tmp_path / "o" / "skipped_records")).count()
        == FILE_COUNT * skipped_per_file
        > 0
    )


def test_load_limits_text_per_task(spark, tmp_path, with_settings):
    assert get_max_files_per_task(spark, tmp_path, with_settings, "load_first_run") <= 8
    assert spark.table("load_report").count() == FILE_COUNT
