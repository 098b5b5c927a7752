"""Running totals, row numbers and unique ids that avoid processing a hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.sources.scratch import materialize

# A group with more rows than this setting allows is split across tasks.
GROUP_LIMIT_SETTING = "spark.liftlog.maxRowsPerGroup"
_DEFAULT_GROUP_LIMIT = "250000"

_ID_BUCKETS = 65_536
_MIN_FREE_IDS = 2**40


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: str
) -> DataFrame:
    """Add the running sum (`so_far`) and overall sum (`total`) of `weight` for each key.

    Rows are summed in ascending `order_by` order, including the current row. A plain window is used
    if a count finds no key above the group limit. Otherwise the rows are range-partitioned and
    summed per partition, and keys that span partitions are offset by their other partitions' sums.
    """
    limit = int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, _DEFAULT_GROUP_LIMIT))
    if (
        df.groupBy(*keys)
        .agg(*exprs("count(*) AS _rows"))
        .filter(f"_rows > {limit}")
        .isEmpty()
    ):
        return _windowed_totals(df, keys, order_by, weight)

    # Range boundaries are sampled, so materialize to give both reads the same partitions.
    repartitioned = df.repartitionByRange(*exprs(*keys, *order_by))
    with_range_id = materialize(
        repartitioned.selectExpr("*", "spark_partition_id() AS _range"), "ranges"
    )
    range_keys = [*keys, "_range"]
    subtotals = with_range_id.groupBy(*range_keys).agg(*exprs(f"sum({weight}) AS _sum"))
    offsets = (
        _windowed_totals(subtotals, keys, ["_range"], "_sum")
        .selectExpr(
            *range_keys, "so_far - _sum AS _earlier", "total - _sum AS _elsewhere"
        )
        .filter("_earlier != 0 OR _elsewhere != 0")
    )
    return (
        _windowed_totals(with_range_id, range_keys, order_by, weight)
        .join(offsets, range_keys, "left")
        .selectExpr(
            *df.columns,
            "so_far + coalesce(_earlier, 0) AS so_far",
            "total + coalesce(_elsewhere, 0) AS total",
        )
    )


def _windowed_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: str
) -> DataFrame:
    window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} ROWS BETWEEN"
    )
    return df.selectExpr(
        "*",
        f"sum({weight}) OVER ({window} UNBOUNDED PRECEDING AND CURRENT ROW) AS so_far",
        f"sum({weight}) OVER ({window} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total",
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each key's rows from 1, in ascending order of the `order_by` expressions."""
    return running_totals(df, keys, order_by, "1L").selectExpr(
        *df.columns, f"so_far AS {output_col}"
    )


def first_free_id(df: DataFrame, id_col: str) -> int:
    """Return the start of the largest unused range of positive ids, usually the maximum id + 1.

    Gaps are found from the minimum and maximum id in each of 128 equal buckets of the id space.
    """
    buckets = df.filter(f"{id_col} > 0").groupBy(
        *exprs(f"shiftright({id_col}, 56) AS part")
    )
    used_ranges = sorted(
        buckets.agg(*exprs(f"min({id_col})", f"max({id_col})")).drop("part").collect()
    )
    range_pairs = pairwise([(0, 0), *used_ranges, (2**63, 2**63)])
    gap_size, gap_start = max(
        (upper[0] - lower[1], lower[1] + 1) for lower, upper in range_pairs
    )
    if gap_size < _MIN_FREE_IDS:
        raise ValueError(f"the values of {id_col} leave no room for new ones")
    return gap_start


def assign_ids(
    df: DataFrame, keys: Sequence[str], id_col: str, first_id: int
) -> DataFrame:
    """Assign unique ids, possibly with gaps, from `first_id` up to rows with distinct `keys`.

    Rows are hashed into n buckets, and each bucket allocates every n-th id. Ids depend only on the
    keys, so they are deterministic across task retries.
    """
    key_list = ", ".join(keys)
    row_index = f"row_number() OVER (PARTITION BY _lane ORDER BY {key_list}) - 1L"
    return (
        df.selectExpr("*", f"pmod(xxhash64({key_list}), {_ID_BUCKETS}) AS _lane")
        .selectExpr(
            "*", f"{first_id}L + ({row_index}) * {_ID_BUCKETS} + _lane AS {id_col}"
        )
        .drop("_lane")
    )


def reserve_ids(
    df: DataFrame, key: str, size: str, id_col: str, first_id: int
) -> DataFrame:
    """Reserve a block of `size` ids per row from `first_id` up, and add its start as `id_col`.

    Child records can then be numbered within their parent's block without a shuffle.
    """
    totals = running_totals(df.selectExpr("*", "0 AS _all"), ["_all"], [key], size)
    return totals.selectExpr(
        *df.columns, f"{first_id}L + (so_far - ({size})) AS {id_col}"
    )
