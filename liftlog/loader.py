"""Load export files into a store: parse, check, merge, validate, report and commit."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, timestamp_micros

from liftlog.concurrency import run_concurrently
from liftlog.functions import exprs
from liftlog.operators.cleanse import derive_measures
from liftlog.operators.keyed import lookup_join, union_with_fallback
from liftlog.operators.numbering import first_free_id, number_rows
from liftlog.plans import export_checks, labels, store_checks
from liftlog.plans.catalog import register_catalog
from liftlog.plans.default_rules import default_rules
from liftlog.plans.export_checks import IS_ACCEPTED
from liftlog.plans.facts import EXERCISE_KEY
from liftlog.plans.gate import GateError
from liftlog.plans.load_report import load_report
from liftlog.plans.merges import KEYED_BUILDERS, Batch, BatchMerger
from liftlog.plans.rule_book import RuleBook
from liftlog.schemas import (
    ARRIVAL_ORDER,
    LABELS,
    LOAD_METADATA_SCHEMAS,
    STORE_TABLES,
    STORED_SCHEMAS,
)
from liftlog.sources.exports import IS_UPSERT, repartition_files
from liftlog.sources.filesystem import join_path
from liftlog.sources.scratch import temporary_folder, write_table
from liftlog.sources.store import USER_HASH_SLOT, Store
from liftlog.sources.tables import Tables, conform_to_schema

logger = logging.getLogger(__name__)

# Store state key for the digest of the fix rules that have been applied to all users' labels.
_APPLIED_FIXES_KEY = "fixes"


class Mode(Enum):
    """How the files of a load are applied."""

    FULL_REFRESH = "truncate"
    UPSERT = "upsert"
    PER_FILE = "per-file"


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a load.

    `report` has one row per file, `rejections` holds the quarantined files, and `failures` holds
    the validation rows of the file owners who fail the quality gate after the load.
    """

    store: Store
    applied_files: int
    rejected_files: int
    failed_users: int
    report: DataFrame
    rejections: DataFrame
    failures: DataFrame

    @property
    def ok(self) -> bool:
        return not (self.rejected_files or self.failed_users)

    @property
    def summary(self) -> str:
        file_summary = (
            f"{self.applied_files} files applied, {self.rejected_files} rejected"
        )
        return f"{file_summary}, {self.failed_users} users failed the quality gate"


def require_ok(result: LoadResult) -> None:
    """Raise on rejected files or quality gate failures. Pass as `before_commit` to abort the load."""
    if not result.ok:
        raise GateError(result.summary)


def load_exports(
    deliveries: DataFrame,
    folder: str,
    mode: Mode = Mode.FULL_REFRESH,
    *,
    rules: DataFrame | None = None,
    seed: Tables | None = None,
    shards: int = 1,
    before_commit: Callable[[LoadResult], None] | None = None,
) -> LoadResult:
    """Apply export files to the store in `folder`, and register its tables and views in Spark SQL.

    A file is skipped if it was already applied, or rejected for the same owner and mode. The call
    is therefore idempotent: a rerun resumes an interrupted load and is a no-op after a completed one.
    Quality gate failures are reported and do not roll back the load.

    Args:
        deliveries: rows with the export_files schema.
        folder: path of the store, which is created if it does not exist yet.
        mode: overwrite each owner's data, upsert into it, or use each file's load_mode.
        rules: labelling rules; the built-in ones by default. Their fixes apply to all users.
        seed: initial tables for a new store; empty by default.
        shards: shard count for a new store (see `shard_count`). Avoids writing large tables twice.
        before_commit: called with the result before changes are visible; may raise to abort.
    """
    store = Store(deliveries.sparkSession, folder, shards=shards)
    result = apply_exports(deliveries, store, mode, rules, seed, before_commit)
    publish(store)
    return result


def reload_exports(
    deliveries: DataFrame,
    folder: str,
    mode: Mode,
    *,
    owners: DataFrame | None = None,
    rules: DataFrame | None = None,
    before_commit: Callable[[LoadResult], None] | None = None,
) -> LoadResult:
    """Force a reload of files into an existing store, even if already applied or rejected.

    Each file is revalidated and treated as arriving after every file in the ledger. `owners`
    optionally maps a file_id to a userid that overrides the file's own. See `load_exports` for the
    other arguments.
    """
    store = open_existing_store(deliveries.sparkSession, folder)
    (latest_micros,) = (
        store.read("ledger").selectExpr("max(unix_micros(received_at))").first()
    )
    arrivals = deliveries.selectExpr(*ARRIVAL_ORDER, "0 AS queue").distinct()
    min_received_at = timestamp_micros(col("place") + latest_micros)
    with temporary_folder(store.spark, "reload") as temp_dir:
        overrides = number_rows(arrivals, ["queue"], ARRIVAL_ORDER, "place").select(
            "file_id", "place"
        )
        if owners is not None:
            overrides = overrides.join(
                owners.selectExpr("file_id", "userid AS owner"), "file_id", "left"
            )
        overrides = write_table(
            conform_to_schema(overrides, "file_id bigint, place bigint, owner bigint"),
            temp_dir,
        )
        files = deliveries.join(overrides, "file_id").withColumns(
            {
                "userid": coalesce("owner", "userid"),
                "received_at": greatest("received_at", min_received_at),
            }
        )
        result = _apply(_with_load_mode(files, mode), store, rules, None, before_commit)
    publish(store)
    return result


def apply_exports(
    deliveries: DataFrame,
    store: Store,
    mode: Mode,
    rules: DataFrame | None = None,
    seed: Tables | None = None,
    before_commit: Callable[[LoadResult], None] | None = None,
) -> LoadResult:
    """Apply pending files in one commit, like `load_exports` but without publishing the store."""
    files = _with_load_mode(deliveries, mode)
    with temporary_folder(store.spark, "due") as temp_dir:
        if store.version:
            pending_ids = write_table(
                _find_pending_files(files, store.read("ledger")), temp_dir
            )
            files = files.join(pending_ids, "file_id", "semi")
        return _apply(files, store, rules, seed, before_commit)


def create_store(seed: Tables, folder: str, shards: int = 1) -> Store:
    """Copy the ten seed tables into a new store as is. An existing store is left unchanged."""
    store, tables = Store(seed.spark, folder, shards=shards), _to_store_schema(seed)
    if not store.version:
        tables = tables.replacing(
            exercises=_join_labels(tables["exercises"], tables["muscle_map"])
        )
        run_concurrently(
            store.spark, (partial(store.replace, n, tables[n]) for n in STORE_TABLES)
        )
        _validate(store, store.tables(), None)
        store.commit()
    return store


def open_existing_store(spark: SparkSession, folder: str) -> Store:
    store = Store(spark, folder)
    if not store.version:
        raise FileNotFoundError(f"there is no store in {folder}")
    return store


def relabel_store(
    store: Store, rules: DataFrame | None = None, edits: DataFrame | None = None
) -> None:
    """Update labels without running a load, then commit and republish the store.

    `edits` are manual muscle map rows, in the format `labels.get_latest_edits` expects. They replace
    the stored rows and persist across later loads unless a fix overrides them. If `rules` is given,
    unmapped exercises are labelled and the fixes are applied immediately.
    """
    if not store.version:
        raise FileNotFoundError(f"there is no store in {store.folder}")
    stored = store.tables()
    if edits is not None and rules is None:
        stored = _filter_tables_by_users(
            stored.for_users_in(edits), edits.select("userid").distinct()
        )
    muscle_map = stored["muscle_map"]
    if edits is not None:
        muscle_map = union_with_fallback(
            labels.get_latest_edits(edits), muscle_map, EXERCISE_KEY
        )
        store.state.pop(_APPLIED_FIXES_KEY, None)
    if rules is not None:
        rule_book = RuleBook(rules)
        muscle_map = labels.muscle_map(
            stored.replacing(muscle_map=muscle_map), rule_book
        )
        store.state[_APPLIED_FIXES_KEY] = rule_book.fixes_digest

    with temporary_folder(store.spark, "labels") as temp_dir:
        muscle_map, users = _write_changed_labels(store, stored, muscle_map, temp_dir)
        if not users.isEmpty():
            exercises = _join_labels(
                _filter_rows_by_users(stored["exercises"], users), muscle_map
            )
            store.replace("exercises", exercises, users)
            report = store_checks.revalidate_labels(
                stored["validation_report"], _filter_rows_by_users(muscle_map, users)
            )
            store.replace("validation_report", report, users)
    store.commit()
    publish(store)


def publish(store: Store) -> None:
    """Register a store's tables, views and load metadata in Spark SQL."""
    register_catalog(store.tables(), also=LOAD_METADATA_SCHEMAS)


def _with_load_mode(deliveries: DataFrame, mode: Mode) -> DataFrame:
    if mode is Mode.PER_FILE:
        return deliveries
    return deliveries.withColumn("load_mode", lit(mode.value))


def _find_pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ids of files that still need processing, without reading their contents."""
    incoming = files.selectExpr("file_id", "userid", f"{IS_UPSERT} AS upsert")
    attempts = ledger.selectExpr(
        "file_id AS tried", "userid AS owner", f"{IS_UPSERT} AS upserted", "faults"
    )
    same_mode_and_owner = "upsert = upserted AND (userid IS NULL OR userid <=> owner)"
    is_processed = expr(f"file_id = tried AND ({IS_ACCEPTED} OR {same_mode_and_owner})")
    return incoming.join(attempts, is_processed, "anti").select("file_id")


def _apply(
    files: DataFrame,
    store: Store,
    rules: DataFrame | None,
    seed: Tables | None,
    before_commit: Callable[[LoadResult], None] | None,
) -> LoadResult:
    spark = store.spark
    with temporary_folder(spark, "load") as temp_dir:
        batch, rule_book = run_concurrently(
            spark,
            [
                partial(Batch.stage, repartition_files(files), temp_dir),
                partial(RuleBook, default_rules(spark) if rules is None else rules),
            ],
        )
        num_applied, num_rejected, slots = _summarize_batch(batch)
        if not (num_applied or num_rejected or _has_pending_fixes(store, rule_book)):
            table_names = ("load_report", "quarantine", "validation_report")
            return LoadResult(
                store, 0, 0, 0, *(store.read(name).limit(0) for name in table_names)
            )

        merger, owners = BatchMerger(batch, store.tables(slots)["ledger"]), None
        stored = (
            _to_store_schema(seed)
            if seed and not store.version
            else store.tables(slots)
        )
        if store.version:
            owners = batch.keep("owners", batch.owners)
            stored = _filter_tables_by_users(stored, owners)

        def write_and_validate() -> DataFrame:
            _write_tables(store, stored, merger, rule_book)
            return _validate(
                store, store.tables(slots if store.version else None), owners
            )

        write_history = partial(
            _append_load_history, store, stored, merger, files if num_rejected else None
        )
        validation, (report, rejections) = run_concurrently(
            spark, [write_and_validate, write_history]
        )

    owners = report.filter("status = 'applied'").select("userid").distinct()
    failures = store_checks.gate_failures(validation, owners)
    result = LoadResult(
        store, num_applied, num_rejected, failures.count(), report, rejections, failures
    )
    if before_commit:
        before_commit(result)
    store.state[_APPLIED_FIXES_KEY] = rule_book.fixes_digest
    store.commit()
    logger.log(
        logging.INFO if result.ok else logging.WARNING, "committed: %s", result.summary
    )
    return result


def _summarize_batch(batch: Batch) -> tuple[int, int, Collection[int]]:
    """Return the accepted and rejected file counts, and the hash slots of accepted files' owners."""
    counts = exprs(f"count_if({IS_ACCEPTED}) AS applied", "count(*) AS files")
    rows = (
        batch.verdicts.groupBy(expr(f"{USER_HASH_SLOT} AS slot")).agg(*counts).collect()
    )
    num_applied = sum(row.applied for row in rows)
    slots = {row.slot for row in rows if row.applied}
    return num_applied, sum(row.files for row in rows) - num_applied, slots


def _has_pending_fixes(store: Store, rule_book: RuleBook) -> bool:
    return store.state.get(_APPLIED_FIXES_KEY) != rule_book.fixes_digest


def _append_load_history(
    store: Store, stored: Tables, merger: BatchMerger, to_quarantine: DataFrame | None
) -> list[DataFrame]:
    """Append a batch to the store's load history, and return its report and quarantined files."""
    batch = merger.batch

    def append(name: str, df: DataFrame) -> DataFrame:
        return store.append(
            name, df.selectExpr("*", f"{store.version + 1}L AS load_no")
        )

    def write_report() -> DataFrame:
        skipped = append(
            "skipped_records", export_checks.skipped_records(batch.records)
        )
        return append("load_report", load_report(merger, stored, skipped))

    def write_ledger_and_quarantine() -> DataFrame:
        append("ledger", batch.verdicts)
        if to_quarantine is None:
            return store.read("quarantine").limit(0)
        rejected = batch.keep("rejected", export_checks.rejected_files(batch.verdicts))
        return append(
            "quarantine", export_checks.get_quarantined_files(to_quarantine, rejected)
        )

    return run_concurrently(store.spark, [write_report, write_ledger_and_quarantine])


def _write_tables(
    store: Store, stored: Tables, merger: BatchMerger, rule_book: RuleBook
) -> None:
    """Write all ten tables for a new store; otherwise rewrite only each table's changed users."""
    full_tables = store.tables() if store.version else stored
    temp_dir = merger.batch.folder
    tables_to_label = full_tables if _has_pending_fixes(store, rule_book) else stored
    changed_users = (
        merger.changed_users() if store.version else dict.fromkeys(STORE_TABLES)
    )

    def merge_and_write(name: str) -> None:
        users = changed_users[name]
        existing_df = _filter_rows_by_users(stored[name], users)
        if name in KEYED_BUILDERS:
            store.replace(name, merger.table(name, existing_df), users)
            return
        first_id = store.state.get("next_set_id") or first_free_id(
            full_tables[name], "set_id"
        )
        written_df = store.replace(name, merger.sets(existing_df, first_id), users)
        loaded_df = written_df.filter("file_id IS NOT NULL")
        (next_id,) = loaded_df.selectExpr(
            f"greatest(max(set_id) + 1, {first_id}L)"
        ).first()
        store.state["next_set_id"] = next_id

    def write_exercises() -> None:
        muscle_map = merger.muscle_map(tables_to_label["muscle_map"], rule_book)
        users = None
        if store.version:
            muscle_map, users = _write_changed_labels(
                store, tables_to_label, muscle_map, temp_dir
            )
            users = users.union(changed_users.get("exercises", users)).distinct()
        else:
            muscle_map = store.replace("muscle_map", muscle_map)
        if users is None or not users.isEmpty():
            exercises = merger.table(
                "exercises", _filter_rows_by_users(tables_to_label["exercises"], users)
            )
            store.replace("exercises", _join_labels(exercises, muscle_map), users)

    other_tables = (
        name for name in changed_users if name not in ("exercises", "muscle_map")
    )
    run_concurrently(
        store.spark,
        [write_exercises, *(partial(merge_and_write, name) for name in other_tables)],
    )


def _write_changed_labels(
    store: Store, stored: Tables, muscle_map: DataFrame, temp_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the new muscle map for users whose labels changed. Return the map and those users."""
    muscle_map = conform_to_schema(muscle_map, STORED_SCHEMAS["muscle_map"])
    muscle_map = write_table(muscle_map, join_path(temp_dir, "labels"))
    users = muscle_map.subtract(stored["muscle_map"]).select("userid").distinct()
    users = write_table(users, join_path(temp_dir, "relabelled"))
    if not users.isEmpty():
        store.replace("muscle_map", _filter_rows_by_users(muscle_map, users), users)
    return muscle_map, users


def _validate(
    store: Store, written_tables: Tables, users: DataFrame | None
) -> DataFrame:
    """Recompute the validation report from the written tables for `users`, or all users if None."""
    if users is not None and users.isEmpty():
        return store.read("validation_report").limit(0)
    tables = _filter_tables_by_users(written_tables, users)
    run_concurrently(
        store.spark, (partial(tables.__getitem__, name) for name in STORE_TABLES)
    )
    return store.replace(
        "validation_report", store_checks.validation_report(tables), users
    )


def _filter_rows_by_users(df: DataFrame, users: DataFrame | None) -> DataFrame:
    if users is None:
        return df
    return lookup_join(df, users, ["userid"], "semi").selectExpr(*df.columns)


def _filter_tables_by_users(tables: Tables, users: DataFrame | None) -> Tables:
    return Tables(tables.spark, lambda name: _filter_rows_by_users(tables[name], users))


def _to_store_schema(seed: Tables) -> Tables:
    def conform_table(name: str) -> DataFrame:
        return conform_to_schema(derive_measures(seed[name]), STORED_SCHEMAS[name])

    return Tables(seed.spark, conform_table)


def _join_labels(exercises: DataFrame, muscle_map: DataFrame) -> DataFrame:
    current_labels = muscle_map.selectExpr(*EXERCISE_KEY, *LABELS)
    return exercises.drop(*LABELS).join(current_labels, EXERCISE_KEY, "left")
