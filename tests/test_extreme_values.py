"""No job overflows on the largest and smallest values that the columns can hold."""

import datetime as dt
from decimal import Decimal
from functools import partial
from itertools import product

import pytest

from liftlog.concurrency import run_concurrently
from liftlog.jobs import insights, loads, quality, views
from liftlog.jobs.registry import JOBS
from tests.support.awkward import write_tables
from tests.support.compare import collect_tuples

HUGE = Decimal("999999999999.999999")
TINY = Decimal("0.000001")
BOUNDARY_IDS = (-(2**63), 2**63 - 1)
BOUNDARY_DATES = (
    dt.date.min,
    dt.date(1582, 10, 10),
    dt.date(1969, 12, 31),
    dt.date(2025, 1, 1),
    dt.date.max,
)


@pytest.fixture(scope="module")
def extreme_folder(tmp_path_factory) -> str:
    """Two users, one weighing next to nothing and one the most, who both lift every extreme."""
    exercises = [
        {"userid": user, "eid": eid, "canonical_name": "", "is_system": True}
        for user, eid in product(BOUNDARY_IDS, BOUNDARY_IDS)
    ]
    logs = [
        {**exercise, "id": n, "workout_date": day, "est_1rm_reported": -HUGE}
        | dict.fromkeys(
            ("log_time", "starttime"), dt.datetime.combine(day, dt.time.max, dt.UTC)
        )
        | {"endtime": dt.datetime.max, "workout_time_s": 2**31 - 1, "record": -HUGE}
        for n, (exercise, day) in enumerate(product(exercises, BOUNDARY_DATES))
    ]
    lifts = product(logs, (HUGE, TINY, -HUGE), (1, 2, 20, 2**31 - 1, -(2**31)))
    sets = [
        {
            "userid": log["userid"],
            "exercise_log_id": log["id"],
            "set_id": BOUNDARY_IDS[1] - n,
        }
        | {
            "weight_lbs": weight,
            "reps": reps,
            "set_type": "default",
            "source": "set_log",
        }
        | {"set_time": logs[n % len(logs)]["log_time"]}
        for n, (log, weight, reps) in enumerate(lifts)
    ]
    export = {
        "file_id": 1,
        "userid": 1,
        "file_name": "",
        "received_at": dt.datetime.max,
    }
    content = '### EXERCISE LOGS #\n_id,mydate,logs\n1,0001-1-1,"1x1,2x2"'
    return write_tables(
        tmp_path_factory.mktemp("extreme"),
        exercises=exercises,
        exercise_logs=logs,
        workout_sessions=logs,
        exercise_records=logs,
        exercise_sets=sets,
        bodyweight=[
            {"userid": u, "id": 1, "weight_lbs": w}
            for u, w in zip(BOUNDARY_IDS, (TINY, HUGE))
        ],
        export_files=[export | {"load_mode": "upsert", "content": content}],
    )


def test_jobs_run(spark, extreme_folder):
    modules = {module.__name__ for module in (views, quality, insights)}
    jobs = [job for job in JOBS.values() if job.__module__ in modules]

    def run(job) -> None:
        job(spark, extreme_folder).write.format("noop").mode("append").save()

    run_concurrently(
        spark, (partial(run, job) for job in [*jobs, loads.upsert_replace_sets])
    )


def test_scores_keep_their_size(spark, extreme_folder):
    weeks = views.v_rel_strength_week(spark, extreme_folder)
    scores = collect_tuples(
        weeks.select("userid", "heaviest_score", "avg_score").distinct()
    )
    assert scores == [(BOUNDARY_IDS[0], 1e18, 0.333), (BOUNDARY_IDS[1], 1.0, 0.0)]
