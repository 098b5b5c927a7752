"""Synthetic skewed tables: one user, exercise, log, session, day or file has a third of the rows."""

from __future__ import annotations

from pyspark.sql import SparkSession

from liftlog.schemas import INPUT_SCHEMAS
from liftlog.sources.folders import table_path
from liftlog.sources.tables import conform_to_schema


def write_skewed_tables(spark: SparkSession, folder: str, num_rows: int) -> None:
    """Write `num_rows` rows per table (except muscle_rules), assigning the first half to user 0."""

    def userid_expr(id_col: str) -> str:
        return f"if({id_col} < {num_rows // 2}, 0, {id_col} div 8) AS userid"

    def skewed_expr(default: str, hot_key: str = "0") -> str:
        return f"if(id < {num_rows // 3}, {hot_key}, {default})"

    def hash_expr(salt: int, modulus: int) -> str:
        return f"pmod(hash(id, {salt}), {modulus})"

    day = f"date_add(DATE '2025-06-01', {skewed_expr(hash_expr(1, 200))})"
    timestamp = f"timestamp_seconds(1750000000 + {hash_expr(2, 200 * 86_400)})"
    eid = f"{skewed_expr(f'if(id < {num_rows // 2}, id, id % 2)')} AS eid"
    unique_eid = f"if(id < {num_rows // 2}, id, id % 8) AS eid"
    name = skewed_expr(f"concat('Row ', {hash_expr(3, 5000)})", "'Flat Bench'")
    content = f"""concat_ws('\n', '### WORKOUT SESSIONS #', '_id', string(file_id),
        '### EXERCISE LOGS #', '_id,eid,mydate,logs,ename',
        concat('0,0,2025-06-01,5x5,Name ', file_id),
        concat(file_id + 1, ',1,2025-06-01,5x5,Row'))"""
    expressions_by_table = {
        "user_settings": [userid_expr("id"), "id AS row_id"],
        "workout_sessions": [
            "id",
            userid_expr("id"),
            f"{timestamp} AS starttime",
            f"{timestamp} + make_dt_interval({skewed_expr('0', hash_expr(4, 100))}, 1) AS endtime",
        ],
        "exercise_logs": [
            "id",
            userid_expr("id"),
            eid,
            f"{day} AS workout_date",
            f"{timestamp} AS log_time",
            f"{skewed_expr('id', '-1')} AS session_id",
            "100 AS est_1rm_reported",
            "'5x5' AS raw_logs",
        ],
        "exercise_sets": [
            "id AS set_id",
            userid_expr("id"),
            f"{skewed_expr('id')} AS exercise_log_id",
            "id AS set_index",
            f"exp({hash_expr(5, 10**6)} / 1e5) AS weight_lbs",
            f"{hash_expr(6, 20)} AS reps",
            "'default' AS set_type",
            f"{timestamp} AS set_time",
            "'set_log' AS source",
        ],
        "exercises": [
            userid_expr("id"),
            unique_eid,
            f"{name} AS canonical_name",
            "true AS is_system",
        ],
        "muscle_map": [
            userid_expr("id"),
            unique_eid,
            "'chest' AS muscle_group",
            "'push' AS movement",
        ],
        "exercise_records": [
            "id",
            userid_expr("id"),
            eid,
            "id AS record",
            "id AS target_1rm",
        ],
        "bodyweight": [
            "id",
            userid_expr("id"),
            f"{day} AS mydate",
            "150 + id % 50 AS weight_lbs",
        ],
        "workout_notes": ["id", userid_expr("id"), f"{day} AS mydate"],
        "custom_exercises": ["id", userid_expr("id")],
        "export_files": [
            f"if(id < {num_rows * 2 // 3}, id, 0) AS file_id",
            userid_expr("file_id"),
            "'export.csv' AS file_name",
            "timestamp_seconds(file_id) AS received_at",
            f"{content} AS content",
            "if(file_id = 1, 'truncate', 'upsert') AS load_mode",
        ],
        "muscle_rules": ["id AS rule_id", "'keyword' AS kind", "'bench' AS pattern"],
    }
    for table, expressions in expressions_by_table.items():
        base_df = spark.range(
            2 if table == "muscle_rules" else num_rows, numPartitions=16
        )
        conformed_df = conform_to_schema(
            base_df.selectExpr(*expressions), INPUT_SCHEMAS[table]
        )
        conformed_df.write.parquet(table_path(folder, table))
