"""Find runs of consecutive calendar periods (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlog.functions import exprs


def consecutive_runs(
    df: DataFrame, keys: Sequence[str], period_col: str, step_days: int
) -> DataFrame:
    """Return one row per key and maximal run of dates `step_days` apart, ignoring null dates.

    The result has first_period, last_period, n_periods and n_rows. Rows are pre-aggregated by
    period, so each window partition has one row per period regardless of skew.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {period_col})"
    )
    return (
        df.filter(f"{period_col} IS NOT NULL")
        .groupBy(*keys, period_col)
        .agg(*exprs("count(*) AS _rows"))
        .selectExpr("*", f"date_sub({period_col}, {step_days} * {row_number}) AS _run")
        .groupBy(*keys, "_run")
        .agg(
            *exprs(
                f"min({period_col}) AS first_period",
                f"max({period_col}) AS last_period",
                "count(*) AS n_periods",
                "sum(_rows) AS n_rows",
            )
        )
        .drop("_run")
    )
