"""An as-of join that matches the nearest date in either direction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlog.operators.keyed import lookup_join, top_per_key, union_all


def nearest_per_date(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    tiebreak: Sequence[str],
) -> DataFrame:
    """Return the `right` row with the nearest date for each distinct key and date in `left`.

    Ties go to the earlier date, then to the first row by the `tiebreak` sort expressions. A row
    with a null date is used only if its key has no dated rows. Keys missing from `right` are
    dropped.

    Both sides are deduplicated to one row per key and date before the window is applied. Partition
    size is therefore bounded by the number of dates regardless of skew, and no range join is needed.
    """
    partition_cols = ", ".join(by)
    value_cols = ", ".join(column for column in right.columns if column not in by)
    candidates = top_per_key(right, [*by, right_on], tiebreak).selectExpr(
        *by, f"{right_on} AS _date", f"struct({value_cols}) AS _row", "false AS _wanted"
    )
    left_dates = left.selectExpr(*by, f"{left_on} AS _date", "true AS _wanted")
    window = f"IGNORE NULLS OVER (PARTITION BY {partition_cols} ORDER BY _date NULLS FIRST, _wanted)"
    prefer_earlier = (
        f"datediff(_date, _before.{right_on}) <= datediff(_after.{right_on}, _date)"
    )
    return (
        union_all([candidates, left_dates.filter("_date IS NOT NULL").distinct()])
        .selectExpr(
            "*", f"lag(_row) {window} AS _before", f"lead(_row) {window} AS _after"
        )
        .selectExpr(
            "*", f"if(_after IS NULL OR {prefer_earlier}, _before, _after) AS _nearest"
        )
        .filter("_wanted AND _nearest IS NOT NULL")
        .selectExpr(*by, f"_date AS {left_on}", "_nearest.*")
    )


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    tiebreak: Sequence[str],
) -> DataFrame:
    """Inner join `left` to its `nearest_per_date` matches. Only `by` columns may be shared."""
    matches = nearest_per_date(left, right, by, left_on, right_on, tiebreak)
    return lookup_join(left, matches, [*by, left_on])
