"""Jobs that load the inbox into a copy of the folder's tables, or into a new, empty store."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from liftlog import loader
from liftlog.functions import exprs
from liftlog.jobs.common import (
    estimate_shard_count,
    read_inbox_files,
    load_rule_table,
    write_output,
)
from liftlog.loader import LoadResult, Mode, load_exports
from liftlog.operators.keyed import lookup_join, top_per_key
from liftlog.plans import merges
from liftlog.plans.export_checks import IS_ACCEPTED
from liftlog.plans.facts import EXERCISE_KEY
from liftlog.plans.labels import get_latest_edits
from liftlog.plans.merges import Batch
from liftlog.plans.volume import v_exercise_totals
from liftlog.schemas import LABELS
from liftlog.sources.exports import IS_UPSERT
from liftlog.sources.folders import read_tables
from liftlog.sources.layouts import KEYED_LAYOUTS
from liftlog.sources.scratch import materialize, new_folder, temporary_folder


class LoadInterruptedError(Exception):
    """Raised when a load is interrupted after writing its tables but before committing them."""


def load_first_run(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Create a store from the whole inbox and return its lifetime exercise totals view."""
    result = load_exports(
        read_tables(spark, folder)["export_files"],
        out or new_folder(spark, "store"),
        Mode.PER_FILE,
        rules=load_rule_table(spark, folder),
        shards=estimate_shard_count(spark, folder),
    )
    return v_exercise_totals(result.store.tables())


def load_full_refresh(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Overwrite users' data with their full exports and return the store's validation report."""
    full_exports = read_tables(spark, folder)["export_files"].filter(f"NOT {IS_UPSERT}")
    return _read_validation_report(
        _make_seeded_loader(spark, folder, out)(full_exports, mode=Mode.FULL_REFRESH)
    )


def load_incremental_upsert(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Merge the upsert exports and return the store's validation report."""
    upsert_exports = read_tables(spark, folder)["export_files"].filter(IS_UPSERT)
    return _read_validation_report(
        _make_seeded_loader(spark, folder, out)(upsert_exports, mode=Mode.UPSERT)
    )


def load_inbox_with_restart(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Simulate load recovery and return the validation report with each user's files_applied.

    The first run commits the older half of the inbox. The second writes the rest but is interrupted
    before committing. The third retries with the same arguments and resumes from the first commit.
    """
    inbox = read_tables(spark, folder)["export_files"]
    load = partial(_make_seeded_loader(spark, folder, out), mode=Mode.PER_FILE)
    received_micros = "unix_micros(received_at)"
    median_micros = inbox.selectExpr(
        f"coalesce(percentile_approx({received_micros}, 0.5), 0)"
    ).first()[0]

    load(inbox.filter(f"{received_micros} <= {median_micros}"))
    with suppress(LoadInterruptedError):
        load(inbox, before_commit=_interrupt_load)
    result = load(inbox)

    applied_files = result.store.read("ledger").filter(IS_ACCEPTED)
    file_counts = applied_files.groupBy("userid").agg(
        *exprs("count(*) AS files_applied")
    )
    return (
        _read_validation_report(result)
        .join(file_counts, "userid", "left")
        .fillna(0, ["files_applied"])
    )


def load_report_per_file(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load the whole inbox and report each file's contents and its owner's resulting data state."""
    inbox = read_tables(spark, folder)["export_files"]
    result = _make_seeded_loader(spark, folder, out)(inbox, mode=Mode.PER_FILE)
    return result.store.read("load_report").drop("problems", "load_no")


def reload_failed_files(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load the whole inbox, retry failed files as upserts, and compare both attempts per file.

    The retry covers rejected files and all files of users who fail validation. A file without an
    owner is assigned to a placeholder user whose id is the negated file_id.
    """
    inbox = read_tables(spark, folder)["export_files"]
    initial_result = _make_seeded_loader(spark, folder, out)(inbox, mode=Mode.PER_FILE)
    initial_validation = _read_validation_report(initial_result).selectExpr(
        "userid", "n_sets AS sets_before", "ok AS ok_before"
    )
    latest_attempts = top_per_key(
        initial_result.store.read("load_report"), ["file_id"], ["load_no"]
    ).selectExpr(
        "file_id",
        "coalesce(userid, try_subtract(0L, file_id)) AS userid",
        "status AS first_status",
    )
    file_statuses = lookup_join(latest_attempts, initial_validation, ["userid"], "left")
    retry_files = file_statuses.filter(
        "first_status = 'rejected' OR ok_before IS NOT TRUE"
    )
    # Materialize this small table so Spark can semi-join it without shuffling the inbox.
    retry_files = materialize(retry_files.select("file_id", "userid"), "requested")

    retry_result = loader.reload_exports(
        inbox.join(retry_files, "file_id", "semi"),
        initial_result.store.folder,
        Mode.UPSERT,
        owners=retry_files,
        rules=load_rule_table(spark, folder),
    )
    file_statuses = file_statuses.join(
        retry_result.report.select("file_id", "status"), "file_id", "left"
    )
    metric_cols = [
        "sets_before",
        "ok_before",
        "n_sessions",
        "n_logs",
        "n_sets",
        "total_volume",
        "ok",
    ]
    return (
        lookup_join(
            file_statuses, _read_validation_report(retry_result), ["userid"], "left"
        )
        .selectExpr(
            "file_id",
            "userid",
            "first_status",
            "coalesce(status, 'not_requested') AS second_status",
            *metric_cols,
        )
        .fillna(0, metric_cols)
        .fillna(False)
    )


def relabel_store(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Apply manual edits, then the full exports, and report both outcomes per muscle map row.

    `survived` is true if the row still has the edit's three labels. Only a fix rule overrides them.
    """
    tables = read_tables(spark, folder)
    out = out or new_folder(spark, "store")
    edited_store = loader.create_store(tables, out, estimate_shard_count(spark, folder))
    loader.relabel_store(edited_store, edits=tables["muscle_map_edits"])
    full_exports = tables["export_files"].filter(f"NOT {IS_UPSERT}")
    refreshed_store = load_exports(
        full_exports, out, rules=load_rule_table(spark, folder)
    ).store

    labels_struct = f"struct({', '.join(LABELS)})"
    edits = get_latest_edits(tables["muscle_map_edits"])
    detail_dfs = (
        edits.selectExpr(*EXERCISE_KEY, "edit_id", f"{labels_struct} AS wanted"),
        edited_store.read("exercises").selectExpr(
            *EXERCISE_KEY, "muscle_group AS group_before_refresh"
        ),
        refreshed_store.read("exercises").selectExpr(
            *EXERCISE_KEY, "canonical_name", "muscle_group AS group_after_refresh"
        ),
    )
    report = refreshed_store.read("muscle_map").select(*EXERCISE_KEY, *LABELS)
    for detail_df in detail_dfs:
        report = report.join(detail_df, EXERCISE_KEY, "left")
    return report.selectExpr(
        "* EXCEPT (wanted)", f"wanted = {labels_struct} AS survived"
    )


def upsert_exercise_logs(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the logs with accepted upserts applied, keeping the last received record per id."""
    with temporary_folder(spark, "upserts") as staging_dir:
        batch = Batch.stage(
            read_inbox_files(spark, folder, IS_UPSERT), staging_dir, KEYED_LAYOUTS
        )
        merged = merges.upsert_logs(read_tables(spark, folder)["exercise_logs"], batch)
        return write_output(merged, "exercise_logs", out)


def upsert_replace_sets(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the sets with accepted upserts applied, replacing all sets of each re-sent log.

    The written table also includes each set's unique set_id.
    """
    with temporary_folder(spark, "upserts") as staging_dir:
        batch = Batch.stage(read_inbox_files(spark, folder, IS_UPSERT), staging_dir)
        merged = merges.replace_sets(read_tables(spark, folder)["exercise_sets"], batch)
        return write_output(merged, "exercise_sets", out).drop("set_id")


def refresh_session_changes(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Preview which sessions the full refreshes would insert, update, delete or leave unchanged."""
    with temporary_folder(spark, "refreshes") as staging_dir:
        batch = Batch.stage(
            read_inbox_files(spark, folder, f"NOT {IS_UPSERT}"),
            staging_dir,
            KEYED_LAYOUTS,
        )
        changes = merges.session_changes(
            read_tables(spark, folder)["workout_sessions"], batch
        )
        return write_output(changes, "session_changes", out)


def _make_seeded_loader(
    spark: SparkSession, folder: str, out: str | None
) -> partial[LoadResult]:
    """Return `load_exports` bound to a store seeded with a copy of the folder's tables."""
    return partial(
        load_exports,
        folder=out or new_folder(spark, "store"),
        rules=load_rule_table(spark, folder),
        seed=read_tables(spark, folder),
        shards=estimate_shard_count(spark, folder),
    )


def _read_validation_report(result: LoadResult) -> DataFrame:
    return result.store.read("validation_report").drop("problems")


def _interrupt_load(result: LoadResult) -> None:
    raise LoadInterruptedError(
        f"stopped with {result.applied_files} files written but not committed"
    )
