"""Aggregate the spans of a sequence that cover each point, without a range join.

Each span is split into aligned blocks whose lengths are powers of two, as in a segment tree. For
each length, a span has at most two blocks and a point falls in one, so an equi-join matches them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.operators.keyed import lookup_join


def totals_at(
    points: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, str],
) -> DataFrame:
    """Add to each point the aggregated measures of its key's spans where since <= step < until.

    Steps are 1-based. `aggregations` maps each measure to its aggregate function: sum, min or max.
    Points with no covering span get nulls.
    """
    agg_exprs = exprs(
        *(f"{func}({col}) AS {col}" for col, func in aggregations.items())
    )
    block_keys = [*keys, "level", "block"]
    span_blocks = (
        spans.filter("since < until")
        .groupBy(*keys, "since", "until")
        .agg(*agg_exprs)
        .selectExpr("*", f"explode({_levels('until - since')}) AS level")
        .selectExpr(
            "*", "-shiftright(-since, level) AS low", "shiftright(until, level) AS high"
        )
        .selectExpr(
            "*", "stack(2, low, low % 2, high - 1, high % 2) AS (block, unpaired)"
        )
        .filter("low < high AND unpaired = 1")
        .groupBy(*block_keys)
        .agg(*agg_exprs)
    )
    point_blocks = points.selectExpr(
        "*", f"explode({_levels('step')}) AS level"
    ).selectExpr("*", "shiftright(step, level) AS block")
    return (
        lookup_join(point_blocks, span_blocks, block_keys, "left")
        .groupBy(*points.columns)
        .agg(*agg_exprs)
    )


def _levels(length: str) -> str:
    return f"sequence(0, length(bin({length})) - 1)"
