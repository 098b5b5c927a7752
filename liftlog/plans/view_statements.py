"""Spark SQL definitions of the 21 analytics views, referencing the store tables by name.

A view created from a DataFrame is bound to the files it was built on, whereas a SQL view resolves
its tables on every query and stays current. These statements return the same rows as the functions
of the same names and use the same strategy: sets are pre-aggregated per log, and exercise joins
include a hash of the key so that Spark can split skewed partitions. Aggregate views join exercises
last. This keeps names and labels out of the large shuffles, so views queried together can reuse them.
"""

from __future__ import annotations

import datetime as dt

from liftlog.functions.dates import trunc_to_month, utc_date, trunc_to_week
from liftlog.functions.exact import rounded_ratio
from liftlog.functions.lifting import (
    EPLEY_NUMERATOR,
    EPLEY_DIVISOR,
    IS_WORKING_SET,
    DISPLAY_MUSCLE_GROUP,
    DISPLAY_MOVEMENT,
    VOLUME,
    muscle_area,
    one_rep_max,
)
from liftlog.plans import facts, relative_strength, strength
from liftlog.plans.consistency import SESSION_WEEK, current_streak_cutoff

_WEEK = f"{trunc_to_week('workout_date')} AS week"
_BEST_1RM = f"{one_rep_max('max(best_effort)')} AS best_1rm"
_SCORES = ", ".join(relative_strength.WEEKLY_SCORES)
_SHOWN_LABELS = f"{DISPLAY_MUSCLE_GROUP} AS muscle_group, muscle_area, {DISPLAY_MOVEMENT} AS movement"

_EXERCISES = f"""(
    SELECT hash(userid, eid) AS spread, userid, eid, canonical_name, labels.muscle_group,
        {muscle_area("labels.muscle_group")} AS muscle_area, labels.movement, labels.is_compound
    FROM exercises LEFT JOIN muscle_map AS labels USING (userid, eid))"""

_LOGS = """(
    SELECT userid, eid, id AS exercise_log_id, session_id, workout_date, log_time
    FROM exercise_logs)"""

_LOGS_WITH_BODYWEIGHT = (
    f"(SELECT * FROM {_LOGS} JOIN v_date_bodyweight USING (userid, workout_date))"
)

_SET_TOTALS = f"""(
    SELECT userid, exercise_log_id, {", ".join(facts.total_agg_exprs(IS_WORKING_SET))},
        {", ".join(facts.SET_TIME_AGGS)}
    FROM exercise_sets GROUP BY userid, exercise_log_id)"""


def _enriched_sets_sql(logs_sql: str) -> str:
    """Build SQL joining logs to exercises and then to sets, so the sets are shuffled only once."""
    return f"""exercise_sets JOIN (
        SELECT * FROM (SELECT hash(userid, eid) AS spread, * FROM {logs_sql})
        JOIN {_EXERCISES} USING (spread, userid, eid)) USING (userid, exercise_log_id)"""


def _join_context_sql(sets_sql: str, logs_sql: str) -> str:
    """Build SQL joining sets or set totals to their log and exercise, partitioned by exercise."""
    return f"""(
        SELECT hash(userid, eid) AS spread, *
        FROM {sets_sql} JOIN {logs_sql} USING (userid, exercise_log_id))
        JOIN {_EXERCISES} USING (spread, userid, eid)"""


def _exercise_totals_sql(columns: str, source_sql: str) -> str:
    """Build SQL aggregating `_join_context_sql` rows by exercise or finer, with no extra shuffle.

    Skewed partitions are split here only if spark.sql.adaptive.forceOptimizeSkewedJoin is enabled.
    """
    return f"SELECT * EXCEPT (spread) FROM (SELECT spread, {columns} FROM {source_sql} GROUP BY ALL)"


_LOG_TOTALS = _join_context_sql(_SET_TOTALS, _LOGS)
_TOTALS_WITH_BODYWEIGHT = _join_context_sql(_SET_TOTALS, _LOGS_WITH_BODYWEIGHT)

_DATE_BODYWEIGHT = """
    WITH days AS (
        SELECT userid, mydate AS day, max_by(struct(mydate, weight_lbs), id) AS weigh_in
        FROM bodyweight WHERE weight_lbs IS NOT NULL GROUP BY ALL
        UNION ALL SELECT DISTINCT userid, workout_date, NULL FROM exercise_logs),
    around AS (
        SELECT *, lag(weigh_in) IGNORE NULLS OVER in_time AS earlier,
            lead(weigh_in) IGNORE NULLS OVER in_time AS later
        FROM days WINDOW in_time AS (PARTITION BY userid ORDER BY day, weigh_in IS NULL))
    SELECT userid, day AS workout_date,
        if(later IS NULL OR day - earlier.mydate <= later.mydate - day, earlier, later).weight_lbs
            AS bodyweight_lbs
    FROM around WHERE weigh_in IS NULL AND coalesce(earlier, later) IS NOT NULL"""

_SET_TIME = f"coalesce(set_time, {facts.FALLBACK_TIME}) AS set_time"
_SET_MEASURES = f"""weight_lbs, reps, set_type, {IS_WORKING_SET} AS is_working,
    double({VOLUME}) AS volume, {one_rep_max(EPLEY_NUMERATOR)} AS est_1rm"""

_SETS = f"""
    SELECT userid, set_id, exercise_log_id, session_id, eid, canonical_name, muscle_group,
        muscle_area, movement, is_compound, workout_date, {_SET_TIME}, set_index, {_SET_MEASURES},
        source
    FROM {_enriched_sets_sql(_LOGS)}"""

# These views are created first because other views depend on them.
BASE_VIEWS = {"v_sets": _SETS, "v_date_bodyweight": _DATE_BODYWEIGHT}


def derived_views(today: dt.date | None) -> dict[str, str]:
    """Return the derived views' SQL by name. Without `today`, the streak uses the query date."""
    return (
        _volume_views()
        | _strength_views()
        | _bodyweight_views()
        | _consistency_views(today)
    )


def _volume_views() -> dict[str, str]:
    from_working_logs = f"FROM {_LOG_TOTALS} WHERE sets > 0 GROUP BY ALL"
    volume = "double(sum(volume))"
    exercise_cols = "userid, eid, canonical_name, muscle_group, movement"
    return {
        "v_muscle_area": f"""
            SELECT DISTINCT userid, muscle_group, muscle_area
            FROM {_EXERCISES} WHERE muscle_group IS NOT NULL""",
        "v_daily_exercise": _exercise_totals_sql(
            f"""{exercise_cols}, workout_date, max({facts.LAST_SET_TIME}) AS day_ts, {_BEST_1RM},
                max(heaviest) AS heaviest_weight, {volume} AS working_volume,
                sum(sets) AS working_sets, sum(reps) AS working_reps""",
            _LOG_TOTALS,
        ),
        "v_session_stats": f"""
            SELECT userid, id AS session_id, starttime, endtime, workout_time_s, rest_time_s,
                workout_time_s / 60 AS workout_minutes, total_exercise,
                coalesce(volume, 0) AS computed_volume, coalesce(sets, 0) AS total_sets,
                coalesce(reps, 0) AS total_reps,
                if(workout_time_s > 0, rest_time_s / workout_time_s, NULL) AS rest_to_work_ratio
            FROM workout_sessions LEFT JOIN (
                SELECT userid, session_id AS id, {volume} AS volume, sum(sets) AS sets,
                    sum(reps) AS reps
                {from_working_logs}) USING (userid, id)""",
        "v_weekly_volume": f"""
            SELECT userid, {_WEEK}, {volume} AS volume, sum(reps) AS reps, sum(sets) AS sets
            {from_working_logs}""",
        "v_muscle_volume_week": f"""
            SELECT userid, {_WEEK}, {DISPLAY_MUSCLE_GROUP} AS muscle_group, {volume} AS volume {from_working_logs}""",
        "v_movement_volume": f"""
            SELECT userid, {_WEEK}, {DISPLAY_MOVEMENT} AS movement, {volume} AS volume {from_working_logs}""",
        "v_exercise_totals": _exercise_totals_sql(
            f"""{exercise_cols}, {volume} AS lifetime_volume, sum(sets) AS total_sets,
                sum(reps) AS total_reps, count(DISTINCT workout_date) AS days_trained, {_BEST_1RM},
                max(heaviest) AS heaviest_weight""",
            f"{_LOG_TOTALS} WHERE sets > 0",
        ),
        "v_overview": f"""
            SELECT userid, coalesce(workouts, 0) AS total_workouts, coalesce(sets, 0) AS total_sets,
                coalesce(reps, 0) AS total_reps, coalesce(volume, 0) AS lifetime_volume,
                coalesce(seconds, 0) / 3600 AS total_hours, current_bodyweight,
                coalesce(eids, 0) AS distinct_exercises
            FROM (SELECT DISTINCT userid FROM user_settings)
            FULL JOIN (
                SELECT userid, count(*) AS workouts, sum(workout_time_s) AS seconds
                FROM workout_sessions GROUP BY ALL) USING (userid)
            FULL JOIN (
                SELECT userid, count(DISTINCT eid) AS eids
                FROM exercise_logs GROUP BY ALL) USING (userid)
            FULL JOIN (
                SELECT userid, max_by(weight_lbs,
                    struct(weight_lbs IS NOT NULL, mydate IS NULL, mydate, id)) current_bodyweight
                FROM bodyweight GROUP BY ALL) USING (userid)
            LEFT JOIN (
                SELECT userid, sum(sets) AS sets, sum(reps) AS reps, {volume} AS volume
                {from_working_logs}) USING (userid)""",
    }


def _strength_views() -> dict[str, str]:
    record_window = (
        f"PARTITION BY userid, eid ORDER BY {', '.join(strength.BEST_RECORD_ORDER)}"
    )
    exercise_bests_sql = _exercise_totals_sql(
        f"""userid, eid, canonical_name, max(best_effort) AS best_effort,
            max(heaviest) AS heaviest, {strength.BEST_DATE}""",
        f"{_LOG_TOTALS} WHERE sets > 0",
    )
    return {
        "v_prs": f"""
            SELECT {", ".join(strength.RECORD_COLUMNS)}
            FROM ({exercise_bests_sql})
            LEFT JOIN (
                SELECT * FROM (
                    SELECT *, row_number() OVER ({record_window}) AS place FROM exercise_records)
                WHERE place = 1) USING (userid, eid)""",
        "v_strength_curve": _exercise_totals_sql(
            f"""userid, eid, canonical_name, {_SHOWN_LABELS}, reps,
                max(weight_lbs) AS max_weight, count(*) AS times_done""",
            f"""{_join_context_sql("exercise_sets", _LOGS)}
                WHERE {IS_WORKING_SET} AND reps BETWEEN 1 AND {strength.MAX_CURVE_REPS}""",
        ),
        "v_one_rep_max": f"""
            SELECT userid, canonical_name, muscle_area, {", ".join(strength.MAX_COLUMNS)}
            FROM (
                SELECT userid, canonical_name, muscle_area, max(best_single) AS best_single,
                    max(heaviest) AS heaviest, max(best_effort) AS best_effort
                FROM {_LOG_TOTALS} WHERE sets > 0 GROUP BY ALL)""",
    }


def _bodyweight_views() -> dict[str, str]:
    decimal_places = relative_strength.SCORE_PLACES
    score = rounded_ratio(
        "best_effort", f"bodyweight_lbs * {EPLEY_DIVISOR}", decimal_places
    )
    daily_bests_sql = _exercise_totals_sql(
        """userid, eid, canonical_name, workout_date, bodyweight_lbs,
            max(best_effort) AS best_effort""",
        f"{_TOTALS_WITH_BODYWEIGHT} WHERE best_effort IS NOT NULL",
    )
    return {
        "v_bodyweight": f"""
            SELECT userid, id, mydate, weight_lbs, fat_pct, {", ".join(relative_strength.GIRTHS)}
            FROM bodyweight WHERE weight_lbs IS NOT NULL ORDER BY userid, mydate NULLS LAST, id""",
        "v_strength_score": f"""
            SELECT userid, eid, canonical_name, workout_date,
                {one_rep_max("best_effort")} AS best_1rm, bodyweight_lbs, {score} AS strength_score
            FROM ({daily_bests_sql})""",
        "v_sets_rel": f"""
            SELECT userid, set_id, eid, canonical_name, muscle_group, muscle_area, movement,
                workout_date, {_SET_TIME}, {_SET_MEASURES},
                bodyweight_lbs, try_divide(double(weight_lbs), double(bodyweight_lbs)) AS rel_weight
            FROM {_enriched_sets_sql(_LOGS_WITH_BODYWEIGHT)}""",
        "v_rel_strength_week": _exercise_totals_sql(
            f"userid, {_WEEK}, eid, canonical_name, {_SHOWN_LABELS}, {_SCORES}",
            _TOTALS_WITH_BODYWEIGHT,
        ),
        "v_muscle_rel_strength_week": f"""
            SELECT userid, {_WEEK}, {DISPLAY_MUSCLE_GROUP} AS muscle_group, {_SCORES}
            FROM {_TOTALS_WITH_BODYWEIGHT} GROUP BY ALL""",
    }


def _consistency_views(today: dt.date | None) -> dict[str, str]:
    def count_sessions_sql(period_expr: str) -> str:
        return f"""SELECT userid, {period_expr} AS period, count(*) AS workouts
            FROM workout_sessions WHERE starttime IS NOT NULL GROUP BY ALL"""

    streak_id = "unix_date(period) - 7 * row_number() OVER (PARTITION BY userid ORDER BY period)"
    return {
        "v_consistency_week": count_sessions_sql(SESSION_WEEK),
        "v_consistency_month": count_sessions_sql(
            trunc_to_month(utc_date("starttime"))
        ),
        "v_current_streak": f"""
            SELECT userid, max(weeks) AS streak_weeks
            FROM (
                SELECT userid, count(*) AS weeks
                FROM (SELECT *, {streak_id} AS run FROM ({count_sessions_sql(SESSION_WEEK)}))
                GROUP BY userid, run HAVING max(period) >= {current_streak_cutoff(today)}
                UNION ALL SELECT userid, 0 FROM workout_sessions
                UNION ALL SELECT userid, 0 FROM user_settings)
            GROUP BY userid""",
    }
