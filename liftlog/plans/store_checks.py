"""Data quality checks for the store tables, which are plain files and enforce no constraints."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from liftlog.functions import exprs, lifting
from liftlog.functions.exact import rounded_ratio
from liftlog.functions.lifting import (
    EPLEY_DIVISOR,
    SOURCE_PACKED_STRING,
    SOURCE_SET_ROW,
)
from liftlog.operators.cleanse import explode_packed_sets
from liftlog.operators.intervals import covering_intervals
from liftlog.operators.keyed import lookup_join, null_orphans, split_orphans, union_all
from liftlog.operators.median import summarize_values
from liftlog.plans import facts, gate
from liftlog.plans.facts import EXERCISE_KEY, LOG_KEY
from liftlog.schemas import STORE_TABLES, TableSpec
from liftlog.sources.tables import Tables

OUTLIER_FACTOR = Decimal(3)
OUTLIER_MIN_SETS = 5

_KILOGRAMS_PER_POUND = Decimal("0.45359237")
_DATE_SPAN = ("min(workout_date) AS first_date", "max(workout_date) AS last_date")
_SESSION_KEY = ["userid", "session_id"]
COUNTED_TABLES = {
    "n_settings": "user_settings",
    "n_sessions": "workout_sessions",
    "n_logs": "exercise_logs",
    "n_sets": "exercise_sets",
    "n_exercises": "exercises",
    "n_records": "exercise_records",
    "n_bodyweight": "bodyweight",
    "n_notes": "workout_notes",
    "n_custom": "custom_exercises",
    "n_map": "muscle_map",
}


def table_counts(tables: Tables) -> DataFrame:
    """Return per-table row counts for every user present in any of the ten tables."""
    tagged = union_all(
        tables[name].selectExpr("userid", f"{index} AS table_no")
        for index, name in enumerate(COUNTED_TABLES.values())
    )
    counts = (
        f"count_if(table_no = {i}) AS {column}"
        for i, column in enumerate(COUNTED_TABLES)
    )
    return tagged.groupBy("userid").agg(*exprs(*counts))


def date_span(logs: DataFrame) -> DataFrame:
    """Return each user's first and last workout date."""
    return logs.groupBy("userid").agg(*exprs(*_DATE_SPAN))


def validation_report(tables: Tables) -> DataFrame:
    """Report row counts, date span, total volume, 1RM reconciliation and gate result per user.

    Includes warm-up sets and orphaned sets with no parent log.
    """
    set_metrics = (
        facts.aggregate_sets(facts.sets(tables), LOG_KEY)
        .join(facts.logs(tables), LOG_KEY, "left")
        .groupBy("userid")
        .agg(*exprs("double(sum(volume)) AS total_volume", *gate.agreement_counts()))
    )
    return gate.apply_quality_gate(
        table_counts(tables)
        .join(date_span(facts.logs(tables)), "userid", "left")
        .join(set_metrics, "userid", "left")
        .fillna(0, ["total_volume", "epley_checked", "epley_within"])
    )


def revalidate_labels(report: DataFrame, muscle_map: DataFrame) -> DataFrame:
    """Derive the `validation_report` for the users in a new muscle map from the previous report.

    Labels affect no metric except n_map. Users missing from the report have no other stored rows.
    """
    map_counts = muscle_map.groupBy("userid").agg(*exprs("count(*) AS n_map"))
    other_metrics = report.drop("n_map", "ok", "problems")
    return gate.apply_quality_gate(
        map_counts.join(other_metrics, "userid", "left").fillna(0)
    )


def gate_failures(report: DataFrame, users: DataFrame) -> DataFrame:
    """Return report rows for `users` who fail the quality gate. Users with no stored rows fail."""
    metrics = users.join(report.drop("ok", "problems"), "userid", "left").fillna(0)
    return gate.apply_quality_gate(metrics).filter("NOT ok")


def session_provenance(tables: Tables) -> DataFrame:
    """Return each session in a loaded store with its totals and the file that last wrote it."""
    session_totals = (
        facts.logs(tables)
        .join(facts.aggregate_sets(facts.sets(tables), LOG_KEY), LOG_KEY, "left")
        .groupBy(*exprs("userid", "session_id AS id"))
        .agg(
            *exprs(
                "count(*) AS n_logs",
                "sum(sets) AS n_sets",
                "double(sum(volume)) AS volume",
            )
        )
    )
    return (
        tables["workout_sessions"]
        .selectExpr(
            "userid", "id", "starttime", "workout_time_s", "rest_time_s", "file_id"
        )
        .join(session_totals, ["userid", "id"], "left")
        .fillna(0, ["n_logs", "n_sets", "volume"])
    )


def epley_reconciliation(
    tables: Tables, tolerance: Decimal = gate.TOLERANCE_LBS
) -> DataFrame:
    """Compare each log's best computed 1RM, including warm-ups, with the app-reported value."""
    return (
        facts.aggregate_sets(facts.sets(tables), LOG_KEY)
        .join(facts.logs(tables).filter("est_1rm_reported IS NOT NULL"), LOG_KEY)
        .selectExpr(
            *LOG_KEY,
            "sets AS n_sets",
            "est_1rm_reported",
            f"{lifting.one_rep_max('best_effort')} AS computed_1rm",
            f"{rounded_ratio(gate.effort_diff(), EPLEY_DIVISOR, 4)} AS gap",
            f"{gate.within_tolerance(tolerance)} AS within_tolerance",
        )
    )


def epley_mismatch_causes(tables: Tables) -> DataFrame:
    """Count logs that fail the 1RM reconciliation, by user and most likely cause.

    The reported value may be in 'kilograms', or exclude a 'heavy_warm_up' that is the log's best
    set. A log may have 'no_usable_set'. All other mismatches are 'unexplained'.
    """
    in_kilograms = gate.within_tolerance(
        effort=f"best_effort * {_KILOGRAMS_PER_POUND}BD"
    )
    cause = f"""CASE WHEN best_effort IS NULL THEN 'no_usable_set'
        WHEN {in_kilograms} THEN 'kilograms'
        WHEN {gate.within_tolerance(effort="working_effort")} THEN 'heavy_warm_up'
        ELSE 'unexplained' END"""
    working_effort = f"max({lifting.EPLEY_NUMERATOR}) FILTER (WHERE {lifting.IS_WORKING_SET}) AS working_effort"
    return (
        facts.aggregate_sets(facts.sets(tables), LOG_KEY, also=[working_effort])
        .join(facts.logs(tables).filter("est_1rm_reported IS NOT NULL"), LOG_KEY)
        .filter(f"NOT {gate.within_tolerance()}")
        .groupBy(*exprs("userid", f"{cause} AS cause"))
        .agg(*exprs("count(*) AS n_logs", *_DATE_SPAN))
    )


def key_violations(tables: Tables) -> DataFrame:
    """Count total, duplicate-key and incomplete rows per table, including empty tables."""

    def select_keys(name: str, spec: TableSpec) -> DataFrame:
        is_incomplete = " OR ".join(
            f"{column} IS NULL" for column in (*spec.key, *spec.required)
        )
        return tables[name].selectExpr(
            f"'{name}' AS table_name",
            "userid",
            f"{spec.key[1]} AS id",
            f"{is_incomplete} AS incomplete",
        )

    key_counts = (
        union_all(select_keys(name, spec) for name, spec in STORE_TABLES.items())
        .groupBy("table_name", "userid", "id")
        .agg(*exprs("count(*) AS copies", "count_if(incomplete) AS n_incomplete"))
    )
    table_name_expr = f"explode(array{tuple(STORE_TABLES)}) AS table_name"
    table_names = tables.spark.range(1, numPartitions=1).selectExpr(table_name_expr)
    return (
        union_all([key_counts, table_names])
        .groupBy("table_name")
        .agg(
            *exprs(
                "sum(copies) AS n_rows",
                "sum(copies - 1) AS n_repeated",
                "sum(n_incomplete) AS n_incomplete",
            )
        )
        .fillna(0)
    )


def constraint_violations(tables: Tables) -> DataFrame:
    """Return one row per stored row and violated foreign key or value constraint."""
    sets = facts.sets(tables)
    logs = facts.logs(tables)
    exercises = facts.exercises(tables)
    is_valid_type = lifting.is_one_of("set_type", lifting.SET_TYPES)
    is_valid_source = lifting.is_one_of(
        "source", [SOURCE_SET_ROW, SOURCE_PACKED_STRING]
    )
    source_counts = sets.groupBy(*LOG_KEY).agg(
        *exprs("count(DISTINCT source) AS n_sources")
    )

    def find_orphans(
        children: DataFrame, parents: DataFrame, keys: list[str]
    ) -> DataFrame:
        return split_orphans(children, parents, keys)[1]

    violations = {
        "set_without_log": (find_orphans(sets, logs, LOG_KEY), "set_id"),
        "bad_set_type": (sets.filter(f"NOT {is_valid_type}"), "set_id"),
        "bad_source": (sets.filter(f"NOT {is_valid_source}"), "set_id"),
        "log_without_exercise": (
            find_orphans(logs, exercises, EXERCISE_KEY),
            "exercise_log_id",
        ),
        "log_without_session": (
            find_orphans(logs, _sessions(tables), _SESSION_KEY),
            "exercise_log_id",
        ),
        "mixed_sources": (
            source_counts.filter("n_sources > 1").join(logs, LOG_KEY),
            "exercise_log_id",
        ),
        "exercise_without_labels": (
            find_orphans(exercises, tables["muscle_map"], EXERCISE_KEY),
            "eid",
        ),
    }
    return union_all(
        df.selectExpr(f"'{rule}' AS rule", "userid", f"{id_col} AS row_id")
        for rule, (df, id_col) in violations.items()
    )


def packed_set_reconciliation(tables: Tables) -> DataFrame:
    """Reconcile each log's set rows with its packed string, skipping logs without set rows.

    Compares counts per weight and reps, which avoids joining identical sets to each other.
    """
    match_cols = ["weight_lbs", "reps"]
    packed_strings = tables["exercise_logs"].selectExpr(
        "userid", "id AS exercise_log_id", "raw_logs", "true AS of_log"
    )
    set_rows = facts.sets(tables).filter(f"source = '{SOURCE_SET_ROW}'")
    source_dfs = [
        explode_packed_sets(packed_strings, "raw_logs", keep_empty=True),
        set_rows.selectExpr(*LOG_KEY, *match_cols, "false AS of_log"),
    ]
    return (
        union_all(source_dfs)
        .groupBy(*LOG_KEY, *match_cols)
        .agg(
            *exprs(
                "count_if(NOT of_log) AS in_rows",
                "count(set_index) AS in_string",
                "max(of_log) AS has_log",
            )
        )
        .groupBy(*LOG_KEY)
        .agg(
            *exprs(
                "sum(in_rows) AS n_rows",
                "sum(in_string) AS n_packed",
                "sum(least(in_rows, in_string)) AS n_common",
                "max(has_log) AS has_log",
            )
        )
        .filter("has_log AND n_rows > 0")
        .selectExpr(
            "* EXCEPT (has_log)", "n_rows = n_common AND n_packed = n_common AS agrees"
        )
    )


def relink_logs_to_sessions(tables: Tables) -> DataFrame:
    """Match each log without a valid session to the sessions whose interval contains its log_time.

    Proposes the candidate with the latest start time.
    """
    sessions = _sessions(tables)
    logs = null_orphans(facts.logs(tables), sessions, _SESSION_KEY, link="session_id")
    return covering_intervals(
        logs.filter("session_id IS NULL").selectExpr(*LOG_KEY, "log_time"),
        sessions,
        by=["userid"],
        at="log_time",
        start="starttime",
        end="endtime",
        rank="struct(starttime, session_id)",
    ).selectExpr(
        *LOG_KEY, "n_covering AS n_candidates", "best.session_id AS proposed_session_id"
    )


def suspect_set_weights(
    tables: Tables, factor: Decimal = OUTLIER_FACTOR, min_sets: int = OUTLIER_MIN_SETS
) -> DataFrame:
    """Return working sets heavier than `factor` times the user's median for that exercise."""
    weighted_sets = facts.sets(tables).filter(
        f"{lifting.IS_WORKING_SET} AND weight_lbs > 0"
    )
    sets = lookup_join(weighted_sets, facts.logs(tables), LOG_KEY)
    weight_stats = (
        summarize_values(sets, EXERCISE_KEY, "weight_lbs")
        .filter(f"n_values >= {min_sets:d} AND greatest > {factor:f}BD * median")
        .join(facts.exercises(tables), EXERCISE_KEY)
    )
    return (
        lookup_join(
            weighted_sets,
            lookup_join(facts.logs(tables), weight_stats, EXERCISE_KEY),
            LOG_KEY,
        )
        .filter(f"weight_lbs > {factor:f}BD * median")
        .selectExpr(
            "userid",
            "set_id",
            "eid",
            "workout_date",
            "weight_lbs",
            "double(median) AS median_weight",
            "n_values AS n_sets",
        )
    )


def repeated_sets(tables: Tables) -> DataFrame:
    """Return duplicated sets and the extra volume that the duplicates add.

    Duplicates differ only in set_id. Sets missing an index or a time are excluded, as they may be
    legitimate repeats.
    """
    dedup_keys = [*LOG_KEY, "set_index", "set_time", "weight_lbs", "reps", "set_type"]
    return (
        facts.sets(tables)
        .filter("set_index IS NOT NULL AND set_time IS NOT NULL")
        .groupBy(*dedup_keys, "source")
        .agg(*exprs("min(set_id) AS first_set_id", "count(*) - 1 AS extra_copies"))
        .filter("extra_copies > 0")
        .selectExpr(
            *dedup_keys,
            "first_set_id",
            "extra_copies",
            f"double({lifting.VOLUME}) * extra_copies AS extra_volume",
        )
    )


def _sessions(tables: Tables) -> DataFrame:
    return tables["workout_sessions"].selectExpr(
        "userid", "id AS session_id", "starttime", "endtime"
    )
