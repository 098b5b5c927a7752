"""Find the time intervals that cover each point without a range join.

A range join produces one row per point and overlapping interval, which is quadratic for a hot key.
Instead, each interval is split at the value with the most trailing zero bits, as in a centred
interval tree. Each half runs from that centre to one endpoint, and covers a point if its endpoint
is at least as far from the centre as the point. Coverage is then a running total in sorted order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.operators.keyed import lookup_join, union_all

# Time is bucketed into blocks of about 19 hours, and each interval is split into a head, whole
# blocks and a tail. Heads and tails are scoped to their block and measured in microseconds. Whole
# blocks share one extra scope, indexed by block number. This limits a window partition to the
# timestamps in one block, or to one row per block.
_BLOCK_MICROS = 2**36
_WHOLE_BLOCKS = "-1L"


def covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    at: str,
    start: str,
    end: str,
    rank: str,
) -> DataFrame:
    """Aggregate the intervals that cover each point, matching on `by`. `points` must be unique.

    Adds `n_covering`, the number of covering intervals, and `best`, the maximum of the `rank`
    expression over them. Both `start` and `end` are inclusive. Null timestamps never match.
    """
    scope_keys = [*by, "_scope"]
    micros = _to_shifted_micros(at)
    join_keys = [*scope_keys, "_time"]
    scopes_expr = f"stack(2, {micros} div {_BLOCK_MICROS}, {micros}, {_WHOLE_BLOCKS}, {micros} div {_BLOCK_MICROS})"
    probes = points.selectExpr("*", f"{scopes_expr} AS (_scope, _time)")
    segments = _split_intervals(intervals, by, start, end, rank)
    coverage = _aggregate_coverage(
        probes.selectExpr(*join_keys).distinct(), segments, scope_keys
    )
    return (
        lookup_join(probes, coverage, join_keys, "left")
        .groupBy(*points.columns)
        .agg(*exprs("coalesce(sum(_covers), 0) AS n_covering", "max(_best) AS best"))
    )


def _split_intervals(
    intervals: DataFrame, by: Sequence[str], start: str, end: str, rank: str
) -> DataFrame:
    """Split each interval into head, whole-block and tail segments, dropping empty segments."""
    segments_expr = f"""stack(3,
        _first, _from, least(_to, (_first + 1) * {_BLOCK_MICROS} - 1),
        {_WHOLE_BLOCKS}, _first + 1, _last - 1,
        _last, greatest(_last, _first + 1) * {_BLOCK_MICROS}, _to) AS (_scope, _low, _high)"""
    return (
        intervals.filter(f"{start} <= {end}")
        .selectExpr(
            *by,
            f"{rank} AS _rank",
            f"{_to_shifted_micros(start)} AS _from",
            f"{_to_shifted_micros(end)} AS _to",
        )
        .selectExpr(
            "*",
            f"_from div {_BLOCK_MICROS} AS _first",
            f"_to div {_BLOCK_MICROS} AS _last",
        )
        .selectExpr(*by, "_rank", segments_expr)
        .filter("_low <= _high")
    )


def _aggregate_coverage(
    times: DataFrame, segments: DataFrame, scope_keys: Sequence[str]
) -> DataFrame:
    """Return the count and maximum rank of the covering segments for each time and level.

    The two halves of a level-n segment fall in adjacent buckets of 2**n time units.
    """
    with_level = segments.selectExpr("*", "length(bin(_low ^ _high)) - 1 AS _level")
    endpoints = (
        with_level.selectExpr(
            "*", "explode(array_distinct(array(_low, _high))) AS _time"
        )
        .groupBy(*scope_keys, "_level", "_time")
        .agg(*exprs("count(*) AS _n", "max(_rank) AS _rank"))
    )
    level_masks = with_level.groupBy(*scope_keys).agg(
        *exprs("bit_or(shiftleft(1L, _level)) AS _levels")
    )
    used_levels = "filter(sequence(0, length(bin(_levels)) - 1), _bit -> getbit(_levels, _bit) = 1)"
    probes = lookup_join(times, level_masks, scope_keys).selectExpr(
        "*", f"explode({used_levels}) AS _level"
    )

    # Sort towards the centre: even buckets precede it and odd buckets follow it.
    bucket = "shiftright(_time, _level)"
    window = f"""OVER (PARTITION BY {", ".join(scope_keys)}, _level, {bucket}
        ORDER BY if({bucket} % 2 = 0, _time, -_time))"""
    return (
        union_all([endpoints, probes])
        .selectExpr(
            "*", f"sum(_n) {window} AS _covers", f"max(_rank) {window} AS _best"
        )
        .filter("_n IS NULL AND _covers > 0")
        .selectExpr(*scope_keys, "_time", "_covers", "_best")
    )


def _to_shifted_micros(timestamp: str) -> str:
    """Return SQL for epoch microseconds, offset so that timestamps before 1970 are positive."""
    return f"(unix_micros({timestamp}) + {2**62})"
