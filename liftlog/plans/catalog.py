"""Make the store tables and the analytics views queryable by name in Spark SQL."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from liftlog.concurrency import run_concurrently
from liftlog.plans import consistency, relative_strength, strength, volume
from liftlog.plans.view_statements import BASE_VIEWS, derived_views
from liftlog.schemas import STORE_TABLES
from liftlog.sources.tables import Tables

# Temp views are shared across a session's threads. Hold this lock to block concurrent redefinition.
CATALOG_LOCK = RLock()

VIEWS: dict[str, Callable[[Tables], DataFrame]] = {
    view.__name__: view
    for view in (
        volume.v_muscle_area,
        volume.v_sets,
        volume.v_daily_exercise,
        volume.v_session_stats,
        volume.v_weekly_volume,
        volume.v_muscle_volume_week,
        volume.v_movement_volume,
        volume.v_exercise_totals,
        volume.v_overview,
        strength.v_prs,
        strength.v_strength_curve,
        strength.v_one_rep_max,
        relative_strength.v_bodyweight,
        relative_strength.v_date_bodyweight,
        relative_strength.v_strength_score,
        relative_strength.v_sets_rel,
        relative_strength.v_rel_strength_week,
        relative_strength.v_muscle_rel_strength_week,
        consistency.v_consistency_week,
        consistency.v_consistency_month,
        consistency.v_current_streak,
    )
}


def register_catalog(
    tables: Tables, today: dt.date | None = None, also: Iterable[str] = ()
) -> None:
    """Create or replace temp views for the ten tables, any tables in `also`, and the 21 views.

    The views are not materialized: each query resolves them against the currently registered
    tables. Register again after another process loads data into the store. If `today` is omitted,
    the current streak uses the date at query time.
    """
    spark = tables.spark

    def register_table(name: str) -> None:
        tables[name].createOrReplaceTempView(name)

    def register_view(name: str, statement: str) -> None:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {statement}")

    with CATALOG_LOCK:
        run_concurrently(
            spark, (partial(register_table, name) for name in (*STORE_TABLES, *also))
        )
        for views in (BASE_VIEWS, derived_views(today)):
            run_concurrently(
                spark, (partial(register_view, *view) for view in views.items())
            )


def summarize_catalog(spark: SparkSession) -> DataFrame:
    """Query each registered store table and view for its row count and distinct user count."""
    object_types = {
        **dict.fromkeys(STORE_TABLES, "table"),
        **dict.fromkeys(VIEWS, "view"),
    }
    count_queries = (
        f"""SELECT '{name}' AS name, '{object_type}' AS kind, coalesce(sum(n_rows), 0) AS row_count,
            count(userid) AS user_count
        FROM (SELECT userid, count(userid) AS n_rows FROM {name} GROUP BY userid)"""
        for name, object_type in object_types.items()
    )
    return spark.sql(" UNION ALL ".join(count_queries))
