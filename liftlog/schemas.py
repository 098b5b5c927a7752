"""Schema and key definitions for the inbox, the labelling rules and the ten store tables."""

from __future__ import annotations

from dataclasses import dataclass

NUMBER = "decimal(18,6)"

# Sort key that defines the arrival order of export files. Stored rows include both columns to
# identify their source file; they are null for rows that did not come from a file.
ARRIVAL_ORDER = ("received_at", "file_id")

BODY_MEASURES = (
    "chest",
    "arms",
    "waist",
    "calves",
    "height",
    "hips",
    "thighs",
    "shoulders",
    "neck",
    "forearms",
)
LABELS = ("muscle_group", "movement", "is_compound")
_LABEL_COLUMNS = "muscle_group string, movement string, is_compound boolean"


@dataclass(frozen=True)
class TableSpec:
    """A table's primary key, input columns, columns derived at load time and non-null columns."""

    key: tuple[str, ...]
    columns: str
    derived: str = ""
    required: tuple[str, ...] = ()

    @property
    def stored_columns(self) -> str:
        """The DDL schema written by a load, including derived and lineage columns."""
        parts = (self.columns, self.derived, "received_at timestamp, file_id bigint")
        return ", ".join(part for part in parts if part)


# The app's ids are only unique per user, so every key starts with userid.
STORE_TABLES = {
    "user_settings": TableSpec(
        key=("userid", "row_id"),
        columns="""row_id bigint, userid bigint, gender string, dob date, mass_unit string,
            length_unit string, week_start int, raw_timestamp timestamp""",
    ),
    "workout_sessions": TableSpec(
        key=("userid", "id"),
        columns=f"""id bigint, userid bigint, day_id bigint, total_time_s int, workout_time_s int,
            rest_time_s int, wasted_time_s int, total_exercise int, total_weight {NUMBER},
            recordbreak int, starttime timestamp, endtime timestamp, workout_mode int,
            calories {NUMBER}, avg_heart_rate {NUMBER}, edit_time timestamp""",
        derived="workout_minutes double",
    ),
    "exercise_logs": TableSpec(
        key=("userid", "id"),
        columns=f"""id bigint, userid bigint, eid bigint, session_id bigint, workout_date date,
            est_1rm_reported {NUMBER}, is_system boolean, log_time timestamp, raw_logs string""",
        required=("workout_date",),
    ),
    "exercise_sets": TableSpec(
        key=("userid", "set_id"),
        columns=f"""set_id bigint, userid bigint, exercise_log_id bigint, set_index int,
            weight_lbs {NUMBER}, reps int, set_type string, set_time timestamp, source string""",
        derived="volume double, est_1rm double",
        required=("exercise_log_id", "set_type", "source"),
    ),
    "exercises": TableSpec(
        key=("userid", "eid"),
        columns="eid bigint, userid bigint, canonical_name string, is_system boolean",
        derived=_LABEL_COLUMNS,
        required=("canonical_name",),
    ),
    "exercise_records": TableSpec(
        key=("userid", "id"),
        columns=f"""id bigint, userid bigint, eid bigint, is_system boolean, record {NUMBER},
            target_1rm {NUMBER}, mydate date, record_reach_time timestamp, sort_order int""",
    ),
    "bodyweight": TableSpec(
        key=("userid", "id"),
        columns=f"""id bigint, userid bigint, mydate date, weight_lbs {NUMBER}, fat_pct {NUMBER},
            {", ".join(f"{name} {NUMBER}" for name in BODY_MEASURES)}, log_time timestamp""",
    ),
    "workout_notes": TableSpec(
        key=("userid", "id"),
        columns="""id bigint, userid bigint, eid bigint, is_system boolean, mynote string,
            title string, mydate date, log_time timestamp, label int, type int""",
    ),
    "custom_exercises": TableSpec(
        key=("userid", "id"),
        columns="""id bigint, userid bigint, name string, description string, bodypart int,
            bodypart2 int, bodypart3 int, equip1 int, equip2 int, recordtype int, unilateral int""",
    ),
    "muscle_map": TableSpec(
        key=("userid", "eid"),
        columns=f"eid bigint, userid bigint, {_LABEL_COLUMNS}",
    ),
}

# Schemas of all tables that can be read from a plain Parquet folder.
INPUT_SCHEMAS = {
    **{name: spec.columns for name, spec in STORE_TABLES.items()},
    "export_files": """file_id bigint, userid bigint, file_name string, received_at timestamp,
        load_mode string, content string""",
    "muscle_rules": f"rule_id bigint, kind string, eid bigint, pattern string, {_LABEL_COLUMNS}",
    "muscle_map_edits": f"""edit_id bigint, userid bigint, eid bigint, {_LABEL_COLUMNS},
        edited_at timestamp""",
}

_FAULTS = "faults array<struct<reason: string, section: string, bad_records: bigint>>"

_GATE = "epley_checked bigint, epley_within bigint, ok boolean, problems array<string>"

# Schemas of the store's load metadata tables. `load_no` identifies the commit that added a row.
LOAD_METADATA_SCHEMAS = {
    "ledger": f"""file_id bigint, userid bigint, received_at timestamp, load_mode string, {_FAULTS},
        load_no bigint""",
    "quarantine": f"{INPUT_SCHEMAS['export_files']}, {_FAULTS}, load_no bigint",
    "skipped_records": """file_id bigint, userid bigint, section string, row_no bigint,
        reason string, cell string, record map<string, string>, load_no bigint""",
    "load_report": f"""file_id bigint, userid bigint, mode string, status string,
        logs_from_setlogs bigint, logs_from_string bigint, parsed_sets bigint,
        orphan_setlog_rows bigint, renamed_eids bigint, skipped_records bigint, n_sessions bigint,
        n_logs bigint, n_sets bigint, n_exercises bigint, n_records bigint, n_bodyweight bigint,
        n_notes bigint, n_custom bigint, first_date date, last_date date, {_GATE},
        load_no bigint""",
    "validation_report": f"""userid bigint, n_settings bigint, n_sessions bigint, n_logs bigint,
        n_sets bigint, n_exercises bigint, n_records bigint, n_bodyweight bigint, n_notes bigint,
        n_custom bigint, n_map bigint, first_date date, last_date date, total_volume double,
        {_GATE}""",
}

# Schemas of all tables committed by a load.
STORED_SCHEMAS = {
    name: spec.stored_columns for name, spec in STORE_TABLES.items()
} | LOAD_METADATA_SCHEMAS
