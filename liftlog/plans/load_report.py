"""Load report with per-file metrics and each user's point-in-time totals after every file.

A batch is merged in one step, so the intermediate states between files are never materialized.
Instead, each row version gets a validity interval over its user's file sequence, and the metrics
as of a file are aggregated over the intervals that contain it. A full refresh starts a new
generation (`era`), which excludes all earlier rows. A late-arriving file is reported using only
the rows that remain from earlier files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.functions.lifting import EPLEY_NUMERATOR
from liftlog.operators.keyed import lookup_join, union_all
from liftlog.operators.numbering import running_totals
from liftlog.operators.spans import totals_at
from liftlog.plans import builders, export_checks, gate
from liftlog.plans.export_checks import COUNTED_SECTIONS, IS_ACCEPTED
from liftlog.plans.facts import LOG_KEY
from liftlog.plans.merges import BatchMerger
from liftlog.plans.store_checks import COUNTED_TABLES
from liftlog.schemas import ARRIVAL_ORDER, STORE_TABLES
from liftlog.sources.exports import IS_UPSERT
from liftlog.sources.tables import Tables

_FILE_KEY = ("userid", "file_id")
_ERA_KEY = ["userid", "era"]
_KEY_COUNT_METRICS = (*COUNTED_SECTIONS, "n_exercises")
_PER_FILE_METRICS = (
    "logs_from_setlogs",
    "logs_from_string",
    "parsed_sets",
    "orphan_setlog_rows",
    "renamed_eids",
    "skipped_records",
)

# Metric name -> (a current row's contribution to its user's metric, aggregate function).
_METRIC_CONTRIBUTIONS = {
    **{name: (f"int(kind = '{name}')", "sum") for name in _KEY_COUNT_METRICS},
    "n_logs": ("int(workout_date IS NOT NULL)", "sum"),
    "n_sets": ("sets", "sum"),
    "first_date": ("workout_date", "min"),
    "last_date": ("workout_date", "max"),
    "epley_checked": ("int(sets > 0 AND est_1rm_reported IS NOT NULL)", "sum"),
    "epley_within": (f"int({gate.within_tolerance()})", "sum"),
}
_METRIC_AGGS = {name: agg_func for name, (_, agg_func) in _METRIC_CONTRIBUTIONS.items()}
_LOG_VERSION = "struct(workout_date, est_1rm_reported) AS logged"
_SETS_VERSION = "if(sets > 0, struct(sets, best_effort), NULL) AS lifted"


def load_report(merger: BatchMerger, stored: Tables, skipped: DataFrame) -> DataFrame:
    """Return one row per file in a batch, with rejections and gate failures in `problems`.

    `stored` holds the tables before the merge, and `skipped` holds the batch's `skipped_records`.
    """
    batch = merger.batch
    records = batch.records_of(batch.accepted)
    log_totals = batch.keep("log-totals", export_checks.aggregate_log_totals(records))
    exercises = export_checks.summarize_exercise_names(records)

    versions = _incoming_versions(records, log_totals, exercises)
    if merger.has_upserts:
        file_sequence = batch.keep("steps", _sequence_files(merger.files))
        user_metrics = _cumulative_metrics(
            file_sequence,
            union_all(versions + _stored_versions(merger, stored, file_sequence)),
        )
    else:
        # After a full refresh, the user's data consists of exactly that file's rows.
        user_metrics = _metric_contributions(union_all(versions), "file_id")
    metric_dfs = [
        user_metrics,
        export_checks.set_provenance(log_totals).drop(*_METRIC_AGGS),
        exercises.selectExpr("file_id", "bigint(renamed) AS renamed_eids"),
        skipped.selectExpr("file_id", "1L AS skipped_records"),
    ]
    agg_funcs = dict.fromkeys(_PER_FILE_METRICS, "sum") | _METRIC_AGGS
    agg_exprs = exprs(
        *(f"{agg_func}({name}) AS {name}" for name, agg_func in agg_funcs.items())
    )
    file_metrics = union_all(metric_dfs).groupBy("file_id").agg(*agg_exprs)

    files = batch.verdicts.selectExpr(
        "*", f"if({IS_UPSERT}, 'upsert', 'refresh') AS mode"
    )
    applied = (
        files.filter(IS_ACCEPTED)
        .join(file_metrics, "file_id", "left")
        .fillna(0)
        .selectExpr("*", "'applied' AS status")
    )
    rejected = files.filter(f"NOT {IS_ACCEPTED}").selectExpr(
        "*", "'rejected' AS status", "array_distinct(faults.reason) AS problems"
    )
    return union_all([gate.apply_quality_gate(applied), rejected])


def _sequence_files(files: DataFrame) -> DataFrame:
    """Return each file's per-user sequence number (`step`), `era` and exclusive `end` step."""
    # Pack two counters into one running total: files in the low 32 bits, refreshes in the high.
    radix = 2**32
    running_counts = running_totals(
        files, ["userid"], ARRIVAL_ORDER, f"if({IS_UPSERT}, 1, {radix + 1})"
    )
    return running_counts.selectExpr(
        *_FILE_KEY,
        f"so_far % {radix} AS step",
        f"so_far div {radix} AS era",
        f"total % {radix} + 1 AS end",
    )


def _incoming_versions(
    records: DataFrame, log_totals: DataFrame, exercises: DataFrame
) -> list[DataFrame]:
    kind_cases = " ".join(
        f"WHEN {layout.has_record} THEN '{name}'"
        for name, layout in COUNTED_SECTIONS.items()
    )
    record_keys = records.selectExpr(
        *_FILE_KEY, f"CASE {kind_cases} END AS kind", f"{builders.RECORD_ID} AS id"
    )
    return [
        record_keys.filter("kind IS NOT NULL AND id IS NOT NULL"),
        exercises.selectExpr(*_FILE_KEY, "'n_exercises' AS kind", "eid AS id"),
        log_totals.filter("has_log").selectExpr(
            *_FILE_KEY,
            "'log' AS kind",
            "exercise_log_id AS id",
            _LOG_VERSION,
            _SETS_VERSION,
        ),
    ]


def _stored_versions(
    merger: BatchMerger, stored: Tables, file_sequence: DataFrame
) -> list[DataFrame]:
    def select_keys(metric: str) -> DataFrame:
        table_name = COUNTED_TABLES[metric]
        id_expr = f"{STORE_TABLES[table_name].key[1]} AS id"
        return merger.attributed(stored[table_name]).selectExpr(
            *_FILE_KEY, f"'{metric}' AS kind", id_expr
        )

    # Sets that predate all files only count for users whose first file is an upsert.
    upsert_first_users = file_sequence.filter("step = 1 AND era = 0").selectExpr(
        "userid", "true AS builds_on"
    )
    upsert_first_users = merger.as_lookup(
        merger.batch.keep("building-on", upsert_first_users)
    )
    set_totals = (
        lookup_join(
            merger.attributed(stored["exercise_sets"]),
            upsert_first_users,
            ["userid"],
            "left",
        )
        .filter("builds_on OR file_id IS NOT NULL")
        .groupBy(*LOG_KEY, "file_id")
        .agg(*exprs("count(*) AS sets", f"max({EPLEY_NUMERATOR}) AS best_effort"))
    )
    logs = merger.attributed(stored["exercise_logs"])
    return [
        *map(select_keys, _KEY_COUNT_METRICS),
        logs.selectExpr(*_FILE_KEY, "'log' AS kind", "id", _LOG_VERSION),
        set_totals.selectExpr(
            *_FILE_KEY, "'log' AS kind", "exercise_log_id AS id", _SETS_VERSION
        ),
    ]


def _cumulative_metrics(file_sequence: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute user metrics as of each file. Versions with a null file_id predate all files."""
    baseline = file_sequence.filter("step = 1 AND era = 0").selectExpr(
        *_ERA_KEY, "0L AS step", "end"
    )
    origin_exprs = ("* EXCEPT (file_id)", "struct(file_id) AS origin")
    window = "OVER (PARTITION BY userid, era, kind, id ORDER BY step)"
    sequenced_versions = lookup_join(
        versions.selectExpr(*origin_exprs),
        union_all([file_sequence, baseline]).selectExpr(*origin_exprs),
        ["userid", "origin"],
    )
    intervals = sequenced_versions.selectExpr(
        *_ERA_KEY,
        "kind",
        "greatest(step, 1) AS since",
        f"coalesce(lead(step) {window}, end) AS until",
        f"last(logged, true) {window} AS logged",
        f"last(lifted, true) {window} AS lifted",
    )
    contributions = _metric_contributions(intervals, *_ERA_KEY, "since", "until")
    return totals_at(file_sequence, contributions, _ERA_KEY, _METRIC_AGGS).select(
        "file_id", *_METRIC_AGGS
    )


def _metric_contributions(versions: DataFrame, *keys: str) -> DataFrame:
    contribution_exprs = (
        f"{expr} AS {name}" for name, (expr, _) in _METRIC_CONTRIBUTIONS.items()
    )
    return versions.select("*", "logged.*", "lifted.*").selectExpr(
        *keys, *contribution_exprs
    )
