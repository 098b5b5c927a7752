"""Test jobs on small synthetic datasets against hand-calculated results."""

import datetime as dt
from decimal import Decimal
from functools import partial

import pytest

from liftlog.concurrency import run_concurrently
from liftlog.jobs.registry import JOBS
from tests.support.awkward import write_tables
from tests.support.compare import collect_tuples

BENCH, ROW, CURL = 1, 2, 3
# Boundary dates for the default period: the day before, first day, last day and the day after.
BEFORE = dt.date(2024, 12, 30)
FIRST = dt.date(2024, 12, 31)
LAST = dt.date(2025, 12, 31)
AFTER = dt.date(2026, 1, 1)
BASE_DATE = dt.date(2025, 3, 3)
BASE_TIMESTAMP = dt.datetime(2025, 3, 3, 12, tzinfo=dt.UTC)


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts, defaulting userid to 1 and converting floats to decimals."""
    converted = (
        [Decimal(str(v)) if isinstance(v, float) else v for v in row] for row in values
    )
    return [{"userid": 1} | dict(zip(columns.split(), row)) for row in converted]


def build_single_lifter_tables() -> dict[str, list[dict]]:
    """Build tables with estimated bench 1RMs of 120, 140, 140 and 160, and one Bench Row day."""
    sets = rows(
        "set_id exercise_log_id set_index weight_lbs reps set_type",
        (1, 1, 0, 100.0, 6, "default"),
        (2, 2, 0, 120.0, 5, "default"),
        (3, 2, 0, 120.0, 5, "default"),
        (4, 3, 0, 105.0, 10, "default"),
        (5, 3, 1, 150.0, 3, "warm-up"),
        (6, 4, 0, 120.0, 10, "failure"),
        (7, 5, 0, 160.0, 1, "default"),
        (8, 5, 1, 80.0, 2, "default"),
        (9, 5, 2, 40.0, 3, "default"),
    )
    return {
        "exercise_sets": [
            row | {"source": "set_log", "set_time": BASE_TIMESTAMP} for row in sets
        ],
        "exercise_logs": rows(
            "id eid workout_date est_1rm_reported raw_logs",
            (1, BENCH, BEFORE, 121.0, "100x6"),
            (2, BENCH, FIRST, 141.01, "120x5"),
            (3, BENCH, LAST, 140.0, "150x3,105x10"),
            (4, BENCH, AFTER, 72.6, "120x9"),
            (5, ROW, BASE_DATE, None, ""),
        ),
        "exercises": rows(
            "eid canonical_name is_system",
            (BENCH, "Flat Bench", True),
            (ROW, "Bench Row", True),
            (CURL, "Curl", False),
        ),
        "muscle_map": rows(
            "eid muscle_group movement is_compound",
            (BENCH, "chest", "push", True),
            (ROW, "back", "pull", True),
        ),
        "muscle_rules": rows(
            "rule_id kind eid pattern muscle_group movement is_compound",
            (1, "keyword", None, "bench", "chest", "push", True),
            (2, "keyword", None, "row|curl", "biceps", "pull", False),
            (3, "keyword", None, "squat", "quads", "legs", True),
            (4, "fix", ROW, None, "traps", "other", False),
        ),
        "bodyweight": rows("id mydate weight_lbs", (1, FIRST, 200.0), (2, LAST, 150.0)),
        "exercise_records": rows(
            "id eid target_1rm mydate",
            (1, BENCH, 999.0, BEFORE),
            (2, BENCH, 140.0, FIRST),
            (3, CURL, 50.0, FIRST),
        ),
        "workout_notes": rows(
            "id mydate log_time",
            *(
                (n, day, None)
                for n, day in enumerate((BEFORE, FIRST, LAST, AFTER, None))
            ),
            (5, AFTER, BASE_TIMESTAMP),
        ),
    }


def build_twelve_lifter_tables() -> dict[str, list[dict]]:
    """Build tables for 12 users, where users 10 and 11 tie and eight label the lift as chest."""
    users = range(1, 13)
    groups = ["chest"] * 8 + ["triceps"] * 4
    return {
        "exercise_sets": rows(
            "userid set_id exercise_log_id weight_lbs reps set_type",
            *((n, n, 1, 100.0 - n + (n == 11), 30, "default") for n in users),
        ),
        "exercise_logs": rows(
            "userid id eid workout_date", *((n, 1, BENCH, LAST) for n in users)
        ),
        "exercises": rows("userid eid is_system", *((n, BENCH, True) for n in users)),
        "bodyweight": rows("userid id weight_lbs", *((n, 1, 100.0) for n in users)),
        "muscle_map": rows(
            "userid eid muscle_group", *zip(users, [BENCH] * 12, groups)
        ),
    }


# Job name -> (columns to compare, expected rows).
SINGLE_LIFTER_EXPECTED = {
    "epley_reconciliation": (
        "exercise_log_id computed_1rm gap within_tolerance",
        [
            (1, 120, -1, True),
            (2, 140, -1.01, False),
            (3, 165, 25, False),
            (4, 160, 87.4, False),
        ],
    ),
    "epley_mismatch_causes": (
        "cause n_logs first_date",
        [
            ("heavy_warm_up", 1, LAST),
            ("kilograms", 1, AFTER),
            ("unexplained", 1, FIRST),
        ],
    ),
    "repeated_sets": ("first_set_id extra_copies extra_volume", [(2, 1, 600)]),
    "packed_set_reconciliation": (
        "exercise_log_id n_rows n_packed n_common agrees",
        [
            (1, 1, 1, 1, 1),
            (2, 2, 1, 1, 0),
            (3, 2, 2, 2, 1),
            (4, 1, 1, 0, 0),
            (5, 3, 0, 0, 0),
        ],
    ),
    "goal_progress": (
        "eid target_1rm best_1rm met_on",
        [(BENCH, 140, 160, FIRST), (CURL, 50, None, None)],
    ),
    "keyword_rule_coverage": (
        "rule_id n_matched n_won n_hidden n_disputed",
        [(1, 2, 2, 0, 1), (2, 2, 1, 1, 0), (3, 0, 0, 0, 0)],
    ),
    "maintain_muscle_map": (
        "eid muscle_group movement is_compound origin corrected",
        [
            (BENCH, "chest", "push", True, "stored", False),
            (ROW, "traps", "other", True, "stored", True),
            (CURL, "biceps", "pull", False, "keyword", False),
        ],
    ),
    "report_big_lifts": (
        "workout_date best_1rm heaviest_weight",
        [(FIRST, 140, 120), (LAST, 140, 105)],
    ),
    "report_strength_trend": (
        "selection eid week score",
        [(1, ROW, BASE_DATE, 0.8), (3, BENCH, dt.date(2025, 12, 29), 0.8)],
    ),
    "report_note_annotations": ("id", [(1,), (2,), (5,)]),
    "report_filter_options": (
        "filter_name choice",
        [
            *(("area", area) for area in ("Back", "Chest", "Other")),
            *(("exercise", name) for name in ("Bench Row", "Curl", "Flat Bench")),
            *(("muscle", group) for group in ("back", "chest")),
        ],
    ),
    "volume_drill_rollup": (
        "sets level volume days_trained",
        [
            *((3, level, 440, 1) for level in (1, 2, 3)),
            *((5, level, 4050, 4) for level in (1, 2, 3)),
            (8, 0, 4490, 5),
        ],
    ),
    "personal_record_timeline": (
        "eid record_no workout_date previous_best days_since_previous",
        [
            (BENCH, 1, BEFORE, None, None),
            (BENCH, 2, FIRST, 120, 1),
            (BENCH, 3, AFTER, 140, 366),
            (ROW, 1, BASE_DATE, None, None),
        ],
    ),
    "stalled_lifts": (
        "eid best_date days_trained_since stalled",
        [(BENCH, AFTER, 0, False), (ROW, BASE_DATE, 0, False)],
    ),
    "strength_vs_bodyweight": (
        "eid score score_change bodyweight_change stronger_and_lighter",
        [
            (BENCH, 0.6, None, None, False),
            (BENCH, 0.7, 0.1, -50, True),
            (BENCH, 0.8, 0.1, 0, False),
            (ROW, 0.8, None, None, False),
        ],
    ),
    "fit_strength_curves": (
        "eid n_points round(weight_at_1,6) round(weight_at_5,6) round(factor_per_rep,6)",
        [(ROW, 3, 160, 10, 0.5)],
    ),
    "stream_personal_records": (
        "eid set_id workout_date n_sets",
        [(BENCH, 6, AFTER, 5), (ROW, 7, BASE_DATE, 3)],
    ),
    "training_load_calendar": (
        "weekofyear(week) sets avg_volume_4w",
        [(1, 3, 1800), (2, 0, 900), (3, 0, 600), (4, 0, 450), (5, 0, 0)],
    ),
}
# Filters for jobs whose expected rows cover only a subset of the output.
RESULT_FILTERS = {
    "fit_strength_curves": f"eid = {ROW}",
    "training_load_calendar": "week < '2025-02-01'",
}

TWELVE_LIFTER_EXPECTED = {
    "relative_strength_leaderboard": (
        "userid place n_lifters",
        [(n, min(n, 10), 12) for n in range(1, 12)],
    ),
    "unusual_muscle_labels": (
        "userid usual_group n_agreeing n_labels",
        [(n, "chest", 8, 12) for n in (9, 10, 11, 12)],
    ),
}


@pytest.fixture(scope="module")
def lifter_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("one"), **build_single_lifter_tables())


@pytest.fixture(scope="module")
def results(spark, lifter_folder, tmp_path_factory) -> dict[str, list[tuple]]:
    twelve_lifter_folder = write_tables(
        tmp_path_factory.mktemp("twelve"), **build_twelve_lifter_tables()
    )

    def run_job(name: str, columns: str) -> list[tuple]:
        df = JOBS[name](
            spark,
            lifter_folder if name in SINGLE_LIFTER_EXPECTED else twelve_lifter_folder,
        )
        return collect_tuples(
            df.filter(RESULT_FILTERS.get(name, "true")), *columns.split()
        )

    jobs = SINGLE_LIFTER_EXPECTED | TWELVE_LIFTER_EXPECTED
    return dict(
        zip(
            jobs,
            run_concurrently(spark, (partial(run_job, n, jobs[n][0]) for n in jobs)),
        )
    )


@pytest.mark.parametrize("name", SINGLE_LIFTER_EXPECTED | TWELVE_LIFTER_EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert results[name] == (SINGLE_LIFTER_EXPECTED | TWELVE_LIFTER_EXPECTED)[name][1]


@pytest.mark.parametrize("days_after_best", [5, 6])
def test_lift_stalls_after_six_training_days_without_improvement(
    spark, tmp_path, days_after_best
):
    days = range(days_after_best + 1)
    folder = write_tables(
        tmp_path,
        exercises=rows("eid", (BENCH,)),
        exercise_logs=rows(
            "id eid workout_date", *((n, BENCH, FIRST + dt.timedelta(n)) for n in days)
        ),
        exercise_sets=rows(
            "exercise_log_id weight_lbs reps", *((n, 100.0, 6) for n in days)
        ),
    )
    actual = collect_tuples(
        JOBS["stalled_lifts"](spark, folder), "best_date", "stalled"
    )
    assert actual == [(FIRST, days_after_best == 6)]


def test_write_jobs_are_idempotent(spark, lifter_folder, tmp_path):
    def assert_idempotent(name: str) -> None:
        first_run, second_run = (
            collect_tuples(JOBS[name](spark, lifter_folder, out=str(tmp_path / name)))
            for _ in range(2)
        )
        assert first_run == second_run

    job_names = ("maintain_muscle_map", "enrich_exercises", "store_validation_report")
    job_names += (
        "rejected_export_files",
        "skipped_export_rows",
        "upsert_exercise_logs",
    )
    run_concurrently(spark, (partial(assert_idempotent, name) for name in job_names))

    output_df = spark.read.parquet(str(tmp_path / "maintain_muscle_map" / "exercises"))
    assert collect_tuples(output_df, "eid", "muscle_group", "muscle_area") == [
        (BENCH, "chest", "Chest"),
        (ROW, "traps", "Shoulders"),
        (CURL, "biceps", "Arms"),
    ]
