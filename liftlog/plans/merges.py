"""Merge a batch of export files into stored tables.

A batch may contain any number of upsert and full refresh files per user and is merged in one step.
One rule makes this equivalent to applying the files sequentially in arrival order: a row is
retained if it is the latest version of its key and is not older than its user's last full refresh.
Stored rows track their source file, so the rule also holds for late-arriving files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from liftlog.functions import exprs
from liftlog.operators import merge
from liftlog.operators.keyed import lookup_join, top_per_key, union_all
from liftlog.operators.numbering import (
    assign_ids,
    first_free_id,
    number_rows,
    reserve_ids,
)
from liftlog.plans import builders, labels
from liftlog.plans.builders import IS_LOG, IS_SET_ROW
from liftlog.plans.export_checks import IS_ACCEPTED, file_verdicts
from liftlog.plans.facts import EXERCISE_KEY, LOG_KEY
from liftlog.plans.rule_book import RuleBook
from liftlog.schemas import ARRIVAL_ORDER, STORE_TABLES
from liftlog.sources import layouts
from liftlog.sources.exports import IS_UPSERT, section_records
from liftlog.sources.filesystem import join_path
from liftlog.sources.layouts import ALL_LAYOUTS, OWNER_HEADER, SESSIONS, Layout
from liftlog.sources.scratch import write_table
from liftlog.sources.store import MAX_BROADCAST_USERS

# Maps each table that is merged by key to the builder for its incoming rows.
KEYED_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "user_settings": builders.settings,
    "workout_sessions": builders.sessions,
    "exercise_logs": builders.exercise_logs,
    "exercises": builders.exercises,
    "exercise_records": builders.reported_records,
    "bodyweight": builders.bodyweight,
    "workout_notes": builders.notes,
    "custom_exercises": builders.custom_exercises,
}

# Source sections for each table. An upsert with none of them leaves the table unchanged.
_TABLE_SECTIONS = {
    "user_settings": (layouts.SETTINGS,),
    "workout_sessions": (SESSIONS,),
    "exercise_logs": (layouts.LOGS,),
    "exercise_sets": (layouts.LOGS,),
    "exercises": (layouts.LOGS, layouts.CUSTOM),
    "exercise_records": (layouts.RECORDS,),
    "bodyweight": (layouts.PROFILE,),
    "workout_notes": (layouts.NOTES,),
    "custom_exercises": (layouts.CUSTOM,),
}

# Keyed tables large enough to benefit from skipping the merge outside the upserted key ranges.
_LARGE_TABLES = ("exercise_logs",)

_OWNER_KEY = ["userid"]

# Computes a set's ID within the block that `_allocate_id_blocks` reserves for its file.
_SET_ID = f"""block_start
    + if({IS_LOG}, set_rows + (row_no - 1) * ids_per_log + chunk, row_no - 1) AS set_id"""


@dataclass(frozen=True)
class Batch:
    """A staged batch of export files: the parsed records and one validation result per file."""

    folder: str
    records: DataFrame
    verdicts: DataFrame

    @classmethod
    def stage(
        cls, files: DataFrame, folder: str, wanted: Sequence[Layout] = ALL_LAYOUTS
    ) -> Batch:
        """Parse files once and stage them by section, so builders read only the partitions they need.

        Set rows are linked to their logs here, while each file's records are still co-located.
        """
        records = builders.with_log_links(section_records(files, wanted))
        records = write_table(records, join_path(folder, "records"), ["section"])
        validation_results = file_verdicts(records.repartition("file_id"))
        return cls(
            folder,
            records,
            write_table(validation_results, join_path(folder, "verdicts")),
        )

    @property
    def accepted(self) -> DataFrame:
        return self.verdicts.filter(IS_ACCEPTED)

    @property
    def owners(self) -> DataFrame:
        return self.accepted.select(*_OWNER_KEY).distinct()

    def records_of(self, files: DataFrame) -> DataFrame:
        return self.records.join(files, "file_id", "semi")

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result in the staging folder so that merges can reuse it."""
        return write_table(df, join_path(self.folder, name))


def get_latest_full_refreshes(validation_results: DataFrame) -> DataFrame:
    """Return the latest accepted full refresh file for each user who has one."""
    refreshes = validation_results.filter(
        f"{IS_ACCEPTED} AND NOT {IS_UPSERT}"
    ).selectExpr(*_OWNER_KEY, *ARRIVAL_ORDER)
    return top_per_key(
        refreshes, _OWNER_KEY, [f"{column} DESC" for column in ARRIVAL_ORDER]
    )


class BatchMerger:
    """Computes the tables that result from merging a batch into the store.

    `ledger` holds the validation results of previous loads. They are needed to apply late-arriving
    files in arrival order. `files` combines the relevant entries with the batch's accepted files.
    """

    def __init__(self, batch: Batch, ledger: DataFrame) -> None:
        min_received_at = batch.accepted.selectExpr("min(received_at)").scalar()
        self._is_recent = col("received_at") >= min_received_at
        recent_files = ledger.filter(IS_ACCEPTED).filter(self._is_recent)
        self.batch = batch
        self.files = union_all(
            [batch.accepted, lookup_join(recent_files, batch.owners, _OWNER_KEY)]
        )
        n_files, n_upserts = self.files.selectExpr(
            "count(*)", f"count_if({IS_UPSERT})"
        ).first()
        self._n_files = n_files

        # Without upserts there are no duplicate keys, so stored rows need no key lookup.
        self.has_upserts = n_upserts > 0
        # Without full refreshes, limit(0) lets Spark optimize away joins to this DataFrame.
        self._refreshes = get_latest_full_refreshes(self.files).limit(0)
        if n_upserts < n_files:
            self._refreshes = batch.keep(
                "refreshes", get_latest_full_refreshes(self.files)
            )
        active_files = batch.keep(
            "live", self._not_superseded(batch.accepted).select("file_id")
        )
        self._live_records = batch.records_of(active_files)

    def changed_users(self) -> dict[str, DataFrame]:
        """Map each changed data table to the users with a full refresh or incoming records for it."""
        flag_exprs = (
            f"bool_or(NOT {IS_UPSERT} OR {' OR '.join(s.has_record for s in sections)}) AS {name}"
            for name, sections in _TABLE_SECTIONS.items()
        )
        user_flags = self.batch.keep(
            "changes", self._live_records.groupBy(*_OWNER_KEY).agg(*exprs(*flag_exprs))
        )
        counts = user_flags.selectExpr(
            *(f"count_if({name}) AS {name}" for name in _TABLE_SECTIONS)
        ).first()
        return {
            name: user_flags.filter(name).select(*_OWNER_KEY)
            for name in _TABLE_SECTIONS
            if counts[name]
        }

    def attributed(self, target: DataFrame) -> DataFrame:
        """Null out file_id in the batch users' stored rows unless it refers to one of `files`."""
        return target.withColumn("file_id", when(self._is_recent, col("file_id")))

    def as_lookup(self, df: DataFrame) -> DataFrame:
        """Broadcast `df` if the file count is small enough. Expects at most one row per file."""
        return broadcast(df) if self._n_files <= MAX_BROADCAST_USERS else df

    def table(self, name: str, target: DataFrame) -> DataFrame:
        """Merge the batch into one of the tables in `KEYED_BUILDERS`."""
        source = KEYED_BUILDERS[name](self._live_records)
        if not self.has_upserts:
            return merge.full_refresh(
                target, source, self._refreshes, _OWNER_KEY, ARRIVAL_ORDER
            )
        source = self.batch.keep(name, source)
        key_cols = STORE_TABLES[name].key
        existing = self._not_superseded(target)
        version_cols = [*ARRIVAL_ORDER, "row_no"]
        if name not in _LARGE_TABLES:
            return merge.upsert(existing, source, key_cols, version_cols)
        split = self._splitter(name, key_cols[1], target, source)
        (existing, unchanged), (upserts, inserts) = split(existing), split(source)
        return union_all(
            [
                unchanged,
                inserts,
                merge.upsert(existing, upserts, key_cols, version_cols),
            ]
        )

    def sets(self, target: DataFrame, first_id: int) -> DataFrame:
        """Merge the batch's sets. Retained sets keep their IDs, and new IDs start at `first_id`."""
        id_blocks = self.batch.keep(
            "set-ids", _allocate_id_blocks(self._live_records, first_id)
        )
        records = self.batch.records.join(self.as_lookup(id_blocks), "file_id")
        build_sets = partial(builders.unified_sets, also=[_SET_ID])
        if not self.has_upserts:
            return merge.full_refresh(
                target, build_sets(records), self._refreshes, _OWNER_KEY, ARRIVAL_ORDER
            )
        split = self._splitter("sets", "exercise_log_id", target, self._live_records)
        (existing, unchanged), (upserts, inserts) = split(
            self._not_superseded(target)
        ), split(records)
        upserts = self.batch.keep("sets", build_sets(upserts))
        return union_all(
            [
                unchanged,
                build_sets(inserts),
                merge.replace_children(existing, upserts, LOG_KEY, ARRIVAL_ORDER),
            ]
        )

    def muscle_map(self, target: DataFrame, rules: RuleBook) -> DataFrame:
        """Add every accepted file's exercises to the muscle map and apply all label fixes.

        Exercises are never deleted. Unlike in other tables, the earliest row takes precedence, so
        an exercise keeps the labels derived from its first name. Manual edits have no source file
        and override all other rows. Only the rows that take precedence are classified.
        """
        exercises = builders.exercises(self.batch.records_of(self.batch.accepted))
        arrival_expr = f"struct({', '.join(ARRIVAL_ORDER)})"
        unmapped = (
            top_per_key(exercises, EXERCISE_KEY, ARRIVAL_ORDER)
            .join(
                target.selectExpr(*EXERCISE_KEY, f"{arrival_expr} AS mapped"),
                EXERCISE_KEY,
                "left",
            )
            .filter(f"mapped IS NULL OR {arrival_expr} < mapped")
            .select(*EXERCISE_KEY, *ARRIVAL_ORDER, "canonical_name")
        )
        unmapped = self.batch.keep("unmapped", unmapped)
        retained = target.join(unmapped, EXERCISE_KEY, "anti")
        return labels.apply_fixes(
            union_all([retained, labels.assign_initial_labels(unmapped, rules)]), rules
        )

    def _splitter(
        self, name: str, key_col: str, target: DataFrame, source: DataFrame
    ) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
        """Return a function that splits rows into those with possible key conflicts and the rest.

        If a key has two versions that no full refresh has superseded, the later comes from an
        upsert. That upsert is either in this batch or was loaded before a late-arriving refresh.
        """
        arrival_expr = f"struct({', '.join(ARRIVAL_ORDER)})"
        refreshes = self._refreshes.join(self.batch.accepted, "file_id", "semi")
        refreshes = refreshes.selectExpr(*_OWNER_KEY, f"{arrival_expr} AS refreshed")
        recent_rows = lookup_join(target.filter(self._is_recent), refreshes, _OWNER_KEY)
        upsert_dfs = (
            source.filter(IS_UPSERT),
            recent_rows.filter(f"{arrival_expr} >= refreshed"),
        )
        upsert_keys = union_all(df.select(*_OWNER_KEY, key_col) for df in upsert_dfs)
        key_ranges = self.batch.keep(
            f"{name}-spans", merge.get_key_ranges(upsert_keys, _OWNER_KEY, key_col)
        )
        return lambda df: merge.split_by_key_ranges(
            df, self.as_lookup(key_ranges), _OWNER_KEY, key_col
        )

    def _not_superseded(self, df: DataFrame) -> DataFrame:
        return merge.drop_superseded(df, self._refreshes, _OWNER_KEY, ARRIVAL_ORDER)


def upsert_logs(target: DataFrame, batch: Batch) -> DataFrame:
    """Upsert the batch's logs and tag each resulting row 'inserted', 'overwritten' or 'kept'."""
    key_cols = STORE_TABLES["exercise_logs"].key
    source = builders.exercise_logs(batch.records_of(batch.accepted))
    action_expr = """CASE WHEN row_no IS NULL THEN 'kept'
        WHEN was_stored THEN 'overwritten' ELSE 'inserted' END"""
    return (
        merge.upsert(target, source, key_cols, [*ARRIVAL_ORDER, "row_no"])
        .join(
            target.selectExpr(*key_cols, "true AS was_stored"), list(key_cols), "left"
        )
        .selectExpr(
            *key_cols,
            *(
                column
                for column in target.columns
                if column not in (*key_cols, *ARRIVAL_ORDER)
            ),
            f"{action_expr} AS action",
            "file_id",
        )
    )


def replace_sets(target: DataFrame, batch: Batch) -> DataFrame:
    """Apply a batch of upserts to the sets, returning each with its set_id and per-log set_no."""
    numbered_sets = number_rows(
        target, LOG_KEY, ["coalesce(set_index, 0)", "set_id"], "set_no"
    )
    source = _incoming_sets(
        batch.records_of(batch.accepted), first_free_id(target, "set_id")
    )
    return merge.replace_children(
        numbered_sets, batch.keep("sets", source), LOG_KEY, ARRIVAL_ORDER
    ).selectExpr(
        "set_id",
        *LOG_KEY,
        "set_no",
        "set_index",
        "weight_lbs",
        "reps",
        "set_type",
        "set_time",
        "source",
        "file_id",
    )


def session_changes(target: DataFrame, batch: Batch) -> DataFrame:
    """Diff each user's stored sessions against their latest full refresh in the batch."""
    refreshes = get_latest_full_refreshes(batch.verdicts).drop("received_at")
    value_cols = sorted(
        f.column for f in SESSIONS.fields if f.header not in ("_id", OWNER_HEADER)
    )
    key_cols = ["userid", "id", "file_id"]
    before = lookup_join(target.drop(*ARRIVAL_ORDER), refreshes, _OWNER_KEY)
    after = builders.sessions(batch.records_of(refreshes))
    diff_exprs = ", ".join(f"if(old.{c} <=> new.{c}, NULL, '{c}')" for c in value_cols)
    change_type_expr = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
        WHEN differing = '' THEN 'unchanged' ELSE 'updated' END"""
    return (
        before.selectExpr(*key_cols, f"struct({', '.join(value_cols)}) AS old")
        .join(
            after.selectExpr(*key_cols, f"struct({', '.join(value_cols)}) AS new"),
            key_cols,
            "full",
        )
        .selectExpr("*", f"concat_ws(',', {diff_exprs}) AS differing")
        .selectExpr("*", f"{change_type_expr} AS change")
        .selectExpr(
            *key_cols,
            "change",
            "if(change = 'updated', differing, '') AS changed_columns",
        )
    )


def _allocate_id_blocks(records: DataFrame, first_id: int) -> DataFrame:
    """Reserve an ID block per file: one ID per set row, then enough for each log's packed sets."""
    # Upper bound: each packed set takes at least three characters plus a comma delimiter.
    max_sets_expr = f"(octet_length({layouts.LOGS.cell('logs')}) + 1) div 4"
    size_aggs = exprs(
        f"max(if({IS_LOG}, 0, row_no)) AS set_rows",
        f"max(if({IS_LOG}, row_no, 0)) AS log_rows",
        f"max(if({IS_LOG} AND NOT has_set_rows, {max_sets_expr}, 0)) AS ids_per_log",
    )
    file_stats = (
        records.filter(f"{IS_LOG} OR {IS_SET_ROW}").groupBy("file_id").agg(*size_aggs)
    )
    block_size_expr = "set_rows + log_rows * ids_per_log"
    return reserve_ids(
        file_stats, "file_id", block_size_expr, "block_start", first_id
    ).drop("log_rows")


def _incoming_sets(records: DataFrame, first_id: int) -> DataFrame:
    key_cols = ["file_id", "exercise_log_id", "set_no"]
    return assign_ids(builders.unified_sets(records), key_cols, "set_id", first_id)
