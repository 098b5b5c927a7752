"""Test report parameters, dashboard panels and the SQL catalog."""

import datetime as dt
import os
from functools import partial
from numbers import Number

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from liftlog.jobs import reports, views
from liftlog.plain_sql import plain_sql
from liftlog.plans.catalog import register_catalog
from liftlog.plans.reports import Period, Selection
from liftlog.sources.folders import read_tables
from tests.support.compare import duckdb_table, collect_rows

ALL_DEEP_DIVES_SQL = f"""
    SELECT userid, eid, chosen AS set_type, date_trunc('week', workout_date)::DATE AS week,
        count(*) AS sets, sum(reps) AS reps, sum(volume) AS volume,
        max(weight_lbs) AS heaviest_weight, max(est_1rm) AS best_1rm
    FROM (SELECT *, unnest([if(is_working, 'working', 'warm-up'), 'all']) AS chosen
          FROM ({plain_sql("v_sets")}))
    GROUP BY ALL"""

# Panels on each dashboard page, mapped to their series key columns.
PAGES = {
    "overview": {
        "v_overview": [],
        "v_weekly_volume": [],
        "v_exercise_totals": [],
        "v_prs": [],
        "v_one_rep_max": ["canonical_name", "muscle_area"],
        "report_big_lifts": ["canonical_name"],
        "report_note_annotations": ["id"],
    },
    "deep dive": {
        "v_daily_exercise": [],
        "v_strength_score": [],
        "v_rel_strength_week": [],
        "v_strength_curve": ["reps"],
        "report_deep_dive": ["set_type"],
    },
    "muscle groups": {
        "v_muscle_volume_week": ["muscle_group"],
        "v_movement_volume": ["movement"],
        "v_muscle_rel_strength_week": ["muscle_group"],
    },
    "consistency": {
        "v_consistency_week": [],
        "v_consistency_month": [],
        "v_current_streak": [],
        "v_session_stats": ["session_id"],
    },
    "bodyweight": {"v_bodyweight": ["id"]},
}


def query_panel_points(folder: str, page: str, panel: str):
    """Yield a panel's data points from its reference SQL, with an unbounded date range."""
    query = plain_sql(panel)
    if panel.startswith("report"):
        query = query.replace("2024-12-31", "0001-01-01").replace("2025-12", "9999-12")
    series_columns = PAGES[page][panel]
    table = duckdb_table(
        folder, ALL_DEEP_DIVES_SQL if panel == "report_deep_dive" else query
    )
    date_columns = [field.name for field in table.schema if field.type == pa.date32()]
    for row in collect_rows(table):
        timestamp = row.get("starttime") or row.get("note_time")
        dimensions = {
            "page": page,
            "panel": panel,
            "userid": row["userid"],
            "eid": row.get("eid"),
        }
        dimensions["day"] = (
            row[date_columns[0]] if date_columns else timestamp and timestamp.date()
        )
        dimensions["series"] = "|".join(str(row[column]) for column in series_columns)
        for metric, value in row.items():
            if metric in ("title", "note_text"):
                yield dimensions | {"metric": metric, "value": None, "note": value}
            elif isinstance(value, Number) and metric not in (
                "userid",
                "eid",
                *series_columns,
            ):
                name = row.get("canonical_name")
                yield dimensions | {
                    "metric": metric,
                    "value": float(value),
                    "note": name,
                }


def test_last_year_handles_leap_day():
    assert Period.last_year(dt.date(2024, 2, 29)).start == dt.date(2023, 2, 28)


@pytest.mark.parametrize("choice", [{"set_type": "warmup"}, {"basis": "mean"}])
def test_selection_rejects_invalid_options(choice):
    with pytest.raises(ValueError, match="must be one of"):
        Selection(**choice)


def test_exercise_name_is_safe_from_sql_injection(spark, awkward_folder):
    selection = Selection(exercise="x' OR '1' = '1")
    assert reports.report_deep_dive(spark, awkward_folder, [selection]).isEmpty()


def test_bodyweight_is_sorted_by_user_and_date_with_nulls_last(spark, folder):
    rows = collect_rows(views.v_bodyweight(spark, folder))
    sort_keys = [(row["userid"], row["mydate"] or dt.date.max) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_refresh_overwrites_panels_and_cleans_up_checkpoints(
    spark, sample_folder, tmp_path
):
    def get_min_year(points_df) -> int:
        return (
            points_df.filter("panel = 'v_weekly_volume'")
            .selectExpr("year(min(day))")
            .first()[0]
        )

    checkpoints_before = os.listdir(spark.conf.get("spark.checkpoint.dir"))
    refresh = partial(reports.report_all_panels, spark, sample_folder, str(tmp_path))
    assert get_min_year(refresh()) == 2023
    refresh(period=Period(dt.date(2025, 1, 1), dt.date(2025, 12, 31)))
    assert get_min_year(spark.read.parquet(str(tmp_path / "panels" / "points"))) == 2025
    assert (
        "muscle_area"
        in spark.read.parquet(str(tmp_path / "panels" / "exercises")).columns
    )
    assert os.listdir(spark.conf.get("spark.checkpoint.dir")) == checkpoints_before


def test_points_are_written_without_partitioning_by_panel(
    spark, awkward_folder, monkeypatch
):
    partition_columns = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        partition_columns.extend(columns)
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    points_df = reports.report_all_panels(spark, awkward_folder)
    assert partition_columns == []
    expected_panels = {
        (page, panel) for page, panels in PAGES.items() for panel in panels
    }
    assert (
        set(points_df.select("page", "panel").distinct().collect()) == expected_panels
    )
    assert points_df.columns[:3] == ["page", "panel", "userid"]


def test_published_views_reflect_replaced_source_tables(spark, awkward_folder):
    tables = read_tables(spark, awkward_folder)
    register_catalog(tables)
    assert not spark.table("v_consistency_week").isEmpty()
    for name in ("workout_sessions", "exercise_sets"):
        tables[name].limit(0).createOrReplaceTempView(name)
    for view in ("v_consistency_week", "v_sets", "v_sets_rel"):
        assert spark.table(view).isEmpty()
