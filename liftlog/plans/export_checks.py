"""Data quality checks for incoming exports, run per file before anything is written."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlog.functions import cells, exprs, lifting
from liftlog.operators.cleanse import normalize_enum
from liftlog.operators.keyed import lookup_join
from liftlog.plans import builders, gate
from liftlog.plans.builders import IS_LOG, IS_SET_ROW, IS_UNDATED_LOG, RECORD_ID
from liftlog.sources import exports, layouts
from liftlog.sources.exports import FILE_COLUMNS, IS_UPSERT
from liftlog.sources.layouts import ID_SLOT, LOGS, SET_ROWS, SETTINGS, SLOTS, CellType

IS_ACCEPTED = "size(faults) = 0"

COUNTED_SECTIONS = {
    "n_sessions": layouts.SESSIONS,
    "n_records": layouts.RECORDS,
    "n_bodyweight": layouts.PROFILE,
    "n_notes": layouts.NOTES,
    "n_custom": layouts.CUSTOM,
}


def file_verdicts(records: DataFrame) -> DataFrame:
    """Return one row per file, with its key constraint violations in `faults`.

    A file without faults is accepted. Each fault has a reason, a section and a bad record count.
    The reasons are 'no_owner', 'null_key' (settings without a row_id) and 'repeated_key'
    (duplicate ids in a full refresh, which unlike an upsert has no deduplication rule).
    """
    faults = f"""array_compact(array(
        if(section IS NULL AND userid IS NULL, {_fault_struct("no_owner", "0L")}, NULL),
        if({SETTINGS.has_record} AND keyless > 0, {_fault_struct("null_key", "keyless")}, NULL),
        if(NOT {IS_UPSERT} AND repeats > 0, {_fault_struct("repeated_key", "repeats")}, NULL)))"""
    return (
        records.filter(f"section IS NULL OR NOT ({IS_SET_ROW} OR {IS_UNDATED_LOG})")
        .groupBy(*exprs(*FILE_COLUMNS, "section", f"{RECORD_ID} AS id"))
        .agg(*exprs("count(*) AS copies"))
        .groupBy(*FILE_COLUMNS, "section")
        .agg(
            *exprs(
                "sum(copies) FILTER (WHERE id IS NULL) AS keyless",
                "sum(copies - 1) FILTER (WHERE id IS NOT NULL) AS repeats",
            )
        )
        .groupBy(*FILE_COLUMNS)
        .agg(*exprs(f"sort_array(flatten(collect_list({faults}))) AS faults"))
    )


def _fault_struct(reason: str, count_expr: str) -> str:
    return f"struct('{reason}' AS reason, coalesce(section, '') AS section, {count_expr} AS bad_records)"


def rejected_files(verdicts: DataFrame) -> DataFrame:
    """Return the file_id and faults of each rejected file."""
    return verdicts.filter(f"NOT {IS_ACCEPTED}").select("file_id", "faults")


def get_quarantined_files(raw_files: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the raw files listed in `rejected_files`, deduplicated and with their faults.

    If `rejected` is a small materialized table, Spark selects them without shuffling other files.
    """
    return exports.deduplicate_files(lookup_join(raw_files, rejected, ["file_id"]))


def skipped_records(records: DataFrame) -> DataFrame:
    """Return each record that a load skips, with the reason, offending cell and full record."""
    reason = f"""CASE
        WHEN id IS NULL THEN if({IS_SET_ROW}, 'no_log_id', 'no_id')
        WHEN {IS_LOG} THEN 'no_date'
        WHEN {IS_SET_ROW} THEN 'orphan' END"""
    headers = exports.expected_headers()
    return (
        builders.with_log_links(records.filter(f"NOT {SETTINGS.has_record}"))
        .filter("exercise_log_id IS NULL OR last_log_row IS NULL")
        .selectExpr("*", f"{RECORD_ID} AS id")
        .selectExpr("*", f"{reason} AS reason")
        .filter("reason IS NOT NULL")
        .selectExpr(
            "file_id",
            "userid",
            "section",
            "row_no",
            "reason",
            f"if(reason = 'no_date', {LOGS.cell('mydate')}, {ID_SLOT}) AS cell",
            f"map_from_arrays({headers}, {_record_cells_expr(headers)}) AS record",
        )
    )


def _record_cells_expr(fields: str) -> str:
    """Build SQL for a record's cell array, given any array with one entry per section field."""
    return f"slice(array({', '.join(SLOTS)}), 1, size({fields}))"


def aggregate_log_totals(records: DataFrame) -> DataFrame:
    """Aggregate records per file and log id, including ids referenced only by set rows."""
    return (
        builders.get_logs_with_set_rows(records)
        .selectExpr(
            "*",
            f"if({IS_LOG}, {builders.LOG_DATE}, NULL) AS workout_date",
            f"if({IS_LOG}, {cells.number(LOGS.cell('record'))}, NULL) AS reported",
        )
        .selectExpr(
            "*", f"posexplode_outer({builders.CONTRIBUTED_SETS}) AS (chunk, lift)"
        )
        .selectExpr("*", "lift.weight_lbs", "lift.reps")
        .groupBy("file_id", "userid", "exercise_log_id", "has_log", "has_set_rows")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "count(chunk) AS sets",
                f"max({lifting.EPLEY_NUMERATOR}) AS best_effort",
                "max(reported) AS est_1rm_reported",
                "max(workout_date) AS workout_date",
            )
        )
    )


def set_provenance(log_totals: DataFrame) -> DataFrame:
    """Summarize `aggregate_log_totals` per file: counts, dates, set sources and 1RM agreement."""
    return log_totals.groupBy("file_id").agg(
        *exprs(
            "count_if(has_log) AS n_logs",
            "sum(sets) AS n_sets",
            "min(workout_date) AS first_date",
            "max(workout_date) AS last_date",
            "count_if(sets > 0 AND has_set_rows) AS logs_from_setlogs",
            "count_if(sets > 0 AND NOT has_set_rows) AS logs_from_string",
            "sum(if(has_set_rows, 0, sets)) AS parsed_sets",
            "sum(if(has_log, 0, n_rows)) AS orphan_setlog_rows",
            *gate.agreement_counts(has_sets="sets > 0"),
        )
    )


def summarize_exercise_names(records: DataFrame) -> DataFrame:
    """Return one row per file and exercise, flagged `renamed` if logged under multiple names."""
    logged_name = "if(logged, name, NULL)"
    return (
        builders.exercise_mentions(records)
        .groupBy("file_id", "userid", "eid")
        .agg(*exprs(f"min({logged_name}) != max({logged_name}) AS renamed"))
    )


def count_renamed_exercises(records: DataFrame) -> DataFrame:
    """Count the exercises in each file and how many were logged under multiple names."""
    count_exprs = exprs("count(*) AS n_exercises", "count_if(renamed) AS renamed_eids")
    return summarize_exercise_names(records).groupBy("file_id").agg(*count_exprs)


def validation_report(records: DataFrame) -> DataFrame:
    """Return load metrics and the quality gate result for each file, including empty files.

    The plan scans `records` three times, so it should be read from a materialized table.
    """
    count_exprs = (
        f"count(id) FILTER (WHERE {layout.has_record}) AS {name}"
        for name, layout in COUNTED_SECTIONS.items()
    )
    report = (
        records.filter(f"section IS NULL OR NOT ({IS_LOG} OR {IS_SET_ROW})")
        .selectExpr("file_id", "userid", "section", f"{RECORD_ID} AS id")
        .distinct()
        .groupBy("file_id")
        .agg(*exprs("max(userid) AS userid", *count_exprs))
        .join(set_provenance(aggregate_log_totals(records)), "file_id", "left")
        .join(count_renamed_exercises(records), "file_id", "left")
        .selectExpr(
            "file_id",
            "userid",
            "n_sessions",
            "n_logs",
            "n_sets",
            "n_exercises",
            "n_records",
            "n_bodyweight",
            "n_notes",
            "n_custom",
            "first_date",
            "last_date",
            "logs_from_setlogs",
            "logs_from_string",
            "parsed_sets",
            "orphan_setlog_rows",
            "renamed_eids",
            "epley_checked",
            "epley_within",
        )
    )
    return gate.apply_quality_gate(
        report.fillna(0, [c for c in report.columns if c != "userid"])
    )


def profile_cells(records: DataFrame) -> DataFrame:
    """Count blank, zero-placeholder, invalid and valid cells per section and column.

    Each record is encoded as one status character per cell. Most records share a pattern, so the
    patterns are pre-aggregated before being exploded to one row per column.
    """
    cell_types = exports.section_lookup_expr(
        lambda layout: [field.kind.value for field in layout.fields]
    )
    type_cases = " ".join(
        f"WHEN _kind = {kind.value} THEN {_cell_status_code(kind, '_cell')}"
        for kind in CellType
    )
    # Fast path: most cells hold a small positive integer, valid for all types but date strings.
    is_small_int = r"_cell RLIKE r'\A[1-9][0-9]{0,9}\z'"
    is_date = f"_kind IN ({CellType.DATE.value}, {CellType.DATE_TIME.value})"
    status_code = f"""CASE WHEN {is_small_int} AND NOT {is_date} THEN 'v'
        WHEN _cell = '' THEN 'b' {type_cases} END"""
    status_codes = f"""array_join(
        zip_with({cell_types}, {_record_cells_expr(cell_types)}, (_kind, _cell) -> {status_code}), '')"""
    count_exprs = (
        f"sum(if(substr(letters, place + 1, 1) = '{status[0]}', n, 0)) AS n_{status}"
        for status in ("blank", "placeholder", "junk", "valid")
    )
    return (
        records.groupBy(*exprs("section", f"{status_codes} AS letters"))
        .agg(*exprs("count(*) AS n"))
        .selectExpr(
            "*", f"posexplode({exports.expected_headers()}) AS (place, column_name)"
        )
        .groupBy("section", "column_name")
        .agg(*exprs("sum(n) AS n_records", *count_exprs))
    )


def _cell_status_code(kind: CellType, cell: str) -> str:
    """Build SQL for a cell's status: 'v' (valid), 'p' (zero placeholder) or 'j' (junk)."""
    as_integer = cells.integer(cell)
    as_decimal = cells.number(cell)
    parsed = {
        CellType.NUMBER: as_decimal,
        CellType.MEASURE: cells.recorded(as_decimal),
        CellType.EPOCH: f"transform(array({as_integer}), _seconds -> {cells.epoch_time('_seconds')})[0]",
        CellType.DATE: cells.date(cell),
        CellType.DATE_TIME: cells.date_time(cell),
        CellType.TEXT: cell,
    }.get(kind, as_integer)
    is_placeholder = {
        CellType.EPOCH: f"{as_integer} = 0",
        CellType.MEASURE: f"{as_decimal} = 0",
    }.get(kind, "false")
    return f"CASE WHEN {parsed} IS NOT NULL THEN 'v' WHEN {is_placeholder} THEN 'p' ELSE 'j' END"


def detect_header_drift(sections: DataFrame) -> DataFrame:
    """Return each distinct header per section, with its missing and unknown columns."""
    expected = exports.expected_headers()
    return (
        sections.filter("body != ''")
        .selectExpr("*", f"{exports.HEADER} AS names")
        .groupBy(*exprs("section", "array_join(names, ',') AS header"))
        .agg(
            *exprs(
                "count(*) AS n_files",
                f"sum(size({exports.RECORD_TEXTS})) AS n_records",
                "min(received_at) AS first_received",
                "max(received_at) AS last_received",
                "min(names) AS names",
            )
        )
        .selectExpr(
            "* EXCEPT (names)",
            f"array_join(sort_array(array_except({expected}, names)), ',') AS missing_columns",
            f"array_join(sort_array(array_except(names, {expected})), ',') AS unknown_columns",
        )
    )


def count_set_type_spellings(records: DataFrame) -> DataFrame:
    """Count occurrences of each raw set type spelling and map it to its normalized type."""
    spellings = (
        records.filter(IS_SET_ROW)
        .groupBy(*exprs("file_id", f"{SET_ROWS.cell('set_type')} AS raw_type"))
        .agg(*exprs("count(*) AS n_records"))
        .groupBy("raw_type")
        .agg(*exprs("sum(n_records) AS n_records", "count(*) AS n_files"))
        .selectExpr("*", "raw_type AS meaning")
    )
    normalized = normalize_enum(
        spellings, "meaning", lifting.SET_TYPES, lifting.SET_TYPE_ALIASES, None
    )
    return normalized.selectExpr(
        "raw_type",
        f"coalesce(meaning, '{lifting.DEFAULT_SET_TYPE}') AS set_type",
        "meaning IS NOT NULL AS recognized",
        "n_records",
        "n_files",
    )
