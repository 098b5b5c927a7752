"""Exact medians from histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.operators.numbering import running_totals
from liftlog.sources.scratch import materialize


def summarize_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return `n_values`, `mean`, exact `median` and `greatest` per key, ignoring null values.

    Spark's built-in exact percentile holds each group in a single in-memory buffer. This instead
    counts equal values before the shuffle and derives the median from the cumulative counts.
    """
    counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(*exprs("count(*) AS _n"))
    )
    lower_median = f"min({value_col}) FILTER (WHERE 2 * so_far >= total)"
    upper_median = f"min({value_col}) FILTER (WHERE 2 * so_far > total)"
    return (
        running_totals(materialize(counts, "histogram"), keys, [value_col], "_n")
        .groupBy(*keys)
        .agg(
            *exprs(
                "sum(_n) AS n_values",
                f"double(sum({value_col} * cast(_n AS decimal(18,0)))) / sum(_n) AS mean",
                f"({lower_median} + {upper_median}) / 2 AS median",
                f"max({value_col}) AS greatest",
            )
        )
    )
