"""Test one export end to end, from raw text to SQL views, against hand-calculated results."""

import datetime as dt
from decimal import Decimal

import pytest

from liftlog.loader import load_exports
from liftlog.plans import consistency, export_checks, store_checks
from liftlog.sources.exports import section_records
from tests.support.compare import collect_tuples
from tests.support.small_export import SMALL_EXPORT, create_inbox_df

BENCH, SQUAT = 5001, 5002

EXPECTED_ROWS_BY_QUERY = {
    "SELECT eid, canonical_name, is_system, muscle_group, movement, is_compound FROM exercises": [
        (BENCH, "Paused Bench Press", True, "chest", "push", True),
        (SQUAT, "Box Squat", True, "quads", "legs", True),
        (5003, "Band Reverse Fly", True, "chest", "push", False),
        (5004, "Exercise 5004", False, "Other", "other", False),
    ],
    "SELECT id, session_id, raw_logs FROM exercise_logs": [
        (1, 100, "90x10,bad,,120X5,"),
        (2, 101, "999x9"),
        (3, None, "200x6,100x25"),
        (4, 102, ""),
    ],
    "SELECT mynote, title FROM workout_notes": [
        ('felt good, "fast"\nsecond line', None)
    ],
    "SELECT userid, gender, mass_unit, raw_timestamp FROM user_settings": [
        (7, None, "lbs", "12-20 08:00")
    ],
    "SELECT muscle_group, muscle_area FROM v_muscle_area": [
        ("Other", "Other"),
        ("chest", "Chest"),
        ("quads", "Legs"),
    ],
    "SELECT exercise_log_id, set_index, set_type, source, volume, est_1rm, set_time FROM v_sets": [
        (1, 0, "default", "parsed_string", 900, 120, "11-12 10:00"),
        (1, 1, "default", "parsed_string", 600, 140, "11-12 10:00"),
        (2, 0, "warm-up", "set_log", 450, 60, "12-02 10:01"),
        (2, 1, "default", "set_log", 150, 155, "12-02 10:05"),
        (2, 2, "failure", "set_log", 780, 156, "12-02 10:00"),
        (3, 0, "default", "parsed_string", 1200, 240, "12-08 00:00"),
        (3, 1, "default", "parsed_string", 2500, 183.3333, "12-08 00:00"),
        (4, 0, "warm-up", "set_log", 600, 80, "12-10 10:01"),
    ],
    "SELECT eid, workout_date, best_1rm, working_volume, working_sets FROM v_daily_exercise": [
        (BENCH, "11-12", 140, 1500, 2),
        (BENCH, "12-02", 156, 930, 2),
        (BENCH, "12-10", None, None, 0),
        (SQUAT, "12-08", 240, 3700, 2),
    ],
    """SELECT session_id, workout_minutes, computed_volume, rest_to_work_ratio
        FROM v_session_stats""": [
        (100, 60, 1500, 0.5),
        (101, 30, 930, 0.25),
        (102, 0, 0, None),
        (103, 30, 0, 0),
    ],
    "SELECT * FROM v_weekly_volume": [
        (7, "11-11", 1500, 15, 2),
        (7, "12-02", 4630, 38, 4),
    ],
    "SELECT * EXCEPT (userid) FROM v_muscle_volume_week": [
        ("11-11", "chest", 1500),
        ("12-02", "chest", 930),
        ("12-02", "quads", 3700),
    ],
    "SELECT * EXCEPT (userid) FROM v_movement_volume": [
        ("11-11", "push", 1500),
        ("12-02", "legs", 3700),
        ("12-02", "push", 930),
    ],
    "SELECT * EXCEPT (userid, canonical_name, muscle_group, movement) FROM v_exercise_totals": [
        (BENCH, 2430, 4, 22, 2, 156, 150),
        (SQUAT, 3700, 2, 31, 1, 240, 200),
    ],
    "SELECT period, workouts FROM v_consistency_week": [
        ("11-11", 1),
        ("12-02", 1),
        ("12-09", 1),
    ],
    "SELECT period, workouts FROM v_consistency_month": [("11-01", 1), ("12-01", 2)],
    "SELECT mydate, weight_lbs, fat_pct, waist FROM v_bodyweight": [
        ("11-30", 200, None, 34),
        ("12-04", 192, 18.5, None),
    ],
    "SELECT eid, workout_date, bodyweight_lbs, strength_score FROM v_strength_score": [
        (BENCH, "11-12", 200, 0.7),
        (BENCH, "12-02", 200, 0.78),
        (SQUAT, "12-08", 192, 1.25),
    ],
    "SELECT * EXCEPT (userid, canonical_name) FROM v_prs": [
        (BENCH, 156, 150, "12-02", 155.5, "12-02", 0.5),
        (SQUAT, 240, 200, "12-08", None, None, None),
    ],
    "SELECT * FROM v_overview": [(7, 4, 6, 53, 6130, 2, 192, 2)],
    "SELECT workout_date, bodyweight_lbs FROM v_date_bodyweight": [
        ("11-12", 200),
        ("12-02", 200),
        ("12-08", 192),
        ("12-10", 192),
    ],
    "SELECT rel_weight FROM v_sets_rel": [
        (ratio,) for ratio in (0.225, 0.3125, 0.45, 0.5208, 0.6, 0.65, 0.75, 1.0417)
    ],
    "SELECT week, eid, heaviest_score, avg_score FROM v_rel_strength_week": [
        ("11-11", BENCH, 0.6, 0.525),
        ("12-02", BENCH, 0.75, 0.7),
        ("12-02", SQUAT, 1.042, 0.781),
        ("12-09", BENCH, None, None),
    ],
    "SELECT * EXCEPT (userid) FROM v_muscle_rel_strength_week": [
        ("11-11", "chest", 0.6, 0.525),
        ("12-02", "chest", 0.75, 0.7),
        ("12-02", "quads", 1.042, 0.781),
        ("12-09", "chest", None, None),
    ],
    "SELECT eid, reps, max_weight, times_done FROM v_strength_curve": [
        (BENCH, 1, 150, 1),
        (BENCH, 5, 120, 1),
        (BENCH, 6, 130, 1),
        (BENCH, 10, 90, 1),
        (SQUAT, 6, 200, 1),
    ],
    "SELECT * EXCEPT (userid) FROM v_one_rep_max": [
        ("Box Squat", "Legs", None, 200, 200, False, 240),
        ("Paused Bench Press", "Chest", 150, 150, 150, True, 156),
    ],
}


def normalize_rows(df) -> list[tuple]:
    """Return sorted rows, rounding numbers to four places and formatting dates without the year."""

    def normalize_value(value):
        if isinstance(value, dt.date):
            return (
                f"{value:%m-%d %H:%M}"
                if isinstance(value, dt.datetime)
                else f"{value:%m-%d}"
            )
        return round(float(value), 4) if isinstance(value, float | Decimal) else value

    return [tuple(map(normalize_value, row)) for row in collect_tuples(df)]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    return load_exports(
        create_inbox_df(spark, SMALL_EXPORT), str(tmp_path_factory.mktemp("small"))
    )


@pytest.mark.parametrize(
    "statement", EXPECTED_ROWS_BY_QUERY, ids=lambda statement: statement.split()[-1]
)
def test_tables_and_views(spark, loaded, statement):
    assert normalize_rows(spark.sql(statement)) == EXPECTED_ROWS_BY_QUERY[statement]


def test_streak_resets_after_a_week_without_training(loaded):
    for day, expected_weeks in {18: 2, 22: 2, 23: 0}.items():
        streak_df = consistency.v_current_streak(
            loaded.store.tables(), dt.date(2024, 12, day)
        )
        assert collect_tuples(streak_df) == [(7, expected_weeks)]


def test_load_passes_all_validation_checks(spark, loaded):
    report_df = export_checks.validation_report(
        section_records(create_inbox_df(spark, SMALL_EXPORT))
    )
    counts = (4, 4, 8, 4, 3, 3, 1, 2)
    sources = (2, 2, 4, 1, 1)
    cross_check = (4, 4, True, [])
    assert normalize_rows(report_df) == [
        (1, 7, *counts, "11-12", "12-10", *sources, *cross_check)
    ]
    assert loaded.ok and loaded.applied_files == 1
    assert store_checks.constraint_violations(loaded.store.tables()).isEmpty()
