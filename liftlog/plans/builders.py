"""Build the nine data tables from parsed records, processing each file independently.

Every builder takes the output of `section_records` and preserves the file metadata columns.
Records from different sections are matched using a window within each file, so no builder parses
a file twice or reshuffles it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from liftlog.functions import cells, lifting
from liftlog.operators import cleanse
from liftlog.operators.keyed import top_per_key
from liftlog.sources import layouts
from liftlog.sources.exports import FILE_COLUMNS
from liftlog.sources.layouts import CUSTOM, LOGS, SESSIONS, SET_ROWS, CellType, Layout

IS_LOG = LOGS.has_record
IS_SET_ROW = SET_ROWS.has_record

# The id of a parsed record; for a set row, the id of its parent log.
RECORD_ID = cells.integer(layouts.ID_SLOT)
LOG_DATE = cells.date(LOGS.cell("mydate"))
IS_UNDATED_LOG = f"({IS_LOG} AND {LOG_DATE} IS NULL)"

# The (weight_lbs, reps) pairs that a row from `get_logs_with_set_rows` adds to the set table.
CONTRIBUTED_SETS = f"""CASE
    WHEN {IS_SET_ROW} AND has_log THEN array(named_struct(
        'weight_lbs', {cells.number(SET_ROWS.cell("weight_lbs"))},
        'reps', {cells.small_integer(SET_ROWS.cell("reps"))}))
    WHEN NOT has_set_rows THEN {cells.parse_packed_sets(LOGS.cell("logs"))}
END"""


def typed(records: DataFrame, layout: Layout) -> DataFrame:
    """Return all records of one section, with each cell parsed to its declared type."""
    fields = [field for field in layout.fields if field.header != layouts.OWNER_HEADER]

    def get_columns(*cell_types: CellType) -> list[str]:
        return [field.column for field in fields if field.kind in cell_types]

    df = records.filter(layout.has_record).selectExpr(
        *FILE_COLUMNS,
        "row_no",
        *(f"{layout.cell(f.header)} AS {f.column}" for f in fields),
    )
    df = cleanse.clean_numbers(
        df,
        get_columns(CellType.BIGINT),
        get_columns(CellType.INT),
        get_columns(CellType.NUMBER, CellType.MEASURE),
    )
    df = cleanse.null_sentinels(df, get_columns(CellType.MEASURE))
    df = cleanse.clean_epochs(df, get_columns(CellType.EPOCH))
    df = cleanse.clean_dates(
        df, get_columns(CellType.DATE), get_columns(CellType.DATE_TIME)
    )
    return cleanse.clean_text_flags(
        df, get_columns(CellType.TEXT), get_columns(CellType.FLAG)
    )


def _typed_records_with_id(records: DataFrame, layout: Layout) -> DataFrame:
    return typed(records, layout).filter("id IS NOT NULL")


def settings(records: DataFrame) -> DataFrame:
    """Return all settings records, including any with no row_id, which cause file rejection."""
    return typed(records, layouts.SETTINGS)


def sessions(records: DataFrame) -> DataFrame:
    """Return training sessions that have an id, with their workout time in minutes."""
    return cleanse.derive_measures(_typed_records_with_id(records, SESSIONS))


def reported_records(records: DataFrame) -> DataFrame:
    """Return the personal records reported by the app."""
    return _typed_records_with_id(records, layouts.RECORDS)


def bodyweight(records: DataFrame) -> DataFrame:
    """Return weigh-ins and body measurements, replacing the app's zero sentinels with nulls."""
    return _typed_records_with_id(records, layouts.PROFILE)


def notes(records: DataFrame) -> DataFrame:
    """Return free-text training notes."""
    return _typed_records_with_id(records, layouts.NOTES)


def custom_exercises(records: DataFrame) -> DataFrame:
    """Return user-defined exercises."""
    return _typed_records_with_id(records, CUSTOM)


def exercise_logs(records: DataFrame) -> DataFrame:
    """Return logs with an id and a date, nulling references to sessions not in the same file."""
    session_col = LOGS.cell("belongsession")
    session_id = cells.integer(f"if({IS_LOG}, {session_col}, {SESSIONS.cell('_id')})")
    session_in_file = (
        f"max({SESSIONS.has_record}) OVER (PARTITION BY file_id, {session_id})"
    )
    linked = records.filter(f"{IS_LOG} OR {SESSIONS.has_record}").withColumn(
        session_col, expr(f"if({session_in_file}, {session_col}, '')")
    )
    return (
        _typed_records_with_id(linked, LOGS)
        .filter("workout_date IS NOT NULL")
        .fillna({"raw_logs": ""})
        .drop("ename")
    )


def exercise_mentions(records: DataFrame) -> DataFrame:
    """Return all records that name an exercise: logs with an eid, and custom exercises.

    `stamp` is the log time as a raw integer, so that even millisecond epochs can be ranked.
    """
    eid = cells.integer(f"if({IS_LOG}, {LOGS.cell('eid')}, {CUSTOM.cell('_id')})")
    return (
        records.filter(f"{IS_LOG} OR {CUSTOM.has_record}")
        .selectExpr(
            *FILE_COLUMNS,
            "row_no",
            f"{IS_LOG} AS logged",
            f"{eid} AS eid",
            f"if({IS_LOG}, {LOGS.cell('ename')}, {CUSTOM.cell('name')}) AS name",
            f"{IS_LOG} AND {cells.flag(LOGS.cell('belongSys'))} AS is_system",
            f"if({IS_LOG}, {cells.integer(LOGS.cell('logTime'))}, NULL) AS stamp",
        )
        .filter("eid IS NOT NULL")
    )


def get_canonical_names(records: DataFrame) -> DataFrame:
    """Return the latest log per file and eid, falling back to the first custom exercise record."""
    order_by = ["logged DESC", "coalesce(stamp, 0) DESC", "if(logged, -row_no, row_no)"]
    return top_per_key(exercise_mentions(records), ["file_id", "eid"], order_by)


def exercises(records: DataFrame) -> DataFrame:
    """Return each file's exercises with their latest name, or a placeholder if it is blank."""
    name_expr = "if(name = '', concat('Exercise ', eid), name) AS canonical_name"
    return get_canonical_names(records).selectExpr(
        *FILE_COLUMNS, "row_no", "eid", name_expr, "is_system"
    )


def with_log_links(records: DataFrame) -> DataFrame:
    """Add columns that link dated logs and set rows sharing a log id within a file.

    The id is added as `exercise_log_id` and is null for all other records. Input that already has
    these columns is returned unchanged, so readers of a materialized table avoid another shuffle.
    """
    if "last_log_row" in records.columns:
        return records
    is_linked = f"({IS_LOG} OR {IS_SET_ROW}) AND NOT {IS_UNDATED_LOG}"
    set_index = cells.small_integer(SET_ROWS.cell("set_index"))
    ordered_window = (
        "PARTITION BY file_id, exercise_log_id ORDER BY _is_log, _index, row_no"
    )
    full_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        records.selectExpr(
            "*",
            f"if({is_linked}, {RECORD_ID}, NULL) AS exercise_log_id",
            f"if({IS_SET_ROW}, {set_index}, NULL) AS set_index",
        )
        .selectExpr("*", f"{IS_LOG} AS _is_log", "coalesce(set_index, 0) AS _index")
        .selectExpr(
            "* EXCEPT (_is_log, _index)",
            f"max(if(_is_log, row_no, NULL)) OVER ({full_window}) AS last_log_row",
            f"max(NOT _is_log) OVER ({full_window}) AS has_set_rows",
            f"row_number() OVER ({ordered_window}) AS set_no",
        )
    )


def get_logs_with_set_rows(records: DataFrame) -> DataFrame:
    """Return each file's logs, deduplicated to the last per id, and all set rows with a log id.

    `has_log` and `has_set_rows` flag which record types the file contains for a row's
    exercise_log_id, and `set_no` numbers the set rows within each log.
    """
    return (
        with_log_links(records.filter(f"{IS_LOG} OR {IS_SET_ROW}"))
        .filter(
            f"exercise_log_id IS NOT NULL AND ({IS_SET_ROW} OR row_no = last_log_row)"
        )
        .selectExpr("*", "last_log_row IS NOT NULL AS has_log")
    )


def unified_sets(records: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return each log's sets from its set rows, or from its packed string if it has no set rows.

    `also` lists extra column expressions. They can reference a set's source record and `chunk`,
    the set's index within that record.
    """
    sets = (
        get_logs_with_set_rows(records)
        .selectExpr("*", f"posexplode({CONTRIBUTED_SETS}) AS (chunk, lift)")
        .selectExpr(
            *FILE_COLUMNS,
            "exercise_log_id",
            f"bigint(if({IS_LOG}, chunk + 1, set_no)) AS set_no",
            f"if({IS_LOG}, chunk, set_index) AS set_index",
            "lift.weight_lbs",
            "lift.reps",
            f"if({IS_LOG}, NULL, {SET_ROWS.cell('set_type')}) AS set_type",
            f"if({IS_LOG}, {LOGS.cell('logTime')}, {SET_ROWS.cell('log_time')}) AS set_time",
            f"if({IS_LOG}, '{lifting.SOURCE_PACKED_STRING}', '{lifting.SOURCE_SET_ROW}') AS source",
            *also,
        )
    )
    sets = cleanse.normalize_enum(
        sets,
        "set_type",
        lifting.SET_TYPES,
        lifting.SET_TYPE_ALIASES,
        lifting.DEFAULT_SET_TYPE,
    )
    return cleanse.derive_measures(cleanse.clean_epochs(sets, ["set_time"]))
