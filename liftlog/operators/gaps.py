"""Compute time gaps between consecutive events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# A block of 2**36 microseconds is about 19 hours.
_BLOCK_BITS = 36


def time_gaps(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return one row with gap_micros for each pair of consecutive distinct timestamps per key.

    No window partition spans all events of a key. Gaps are first computed within time blocks, so
    the gaps between blocks need only one row per block.
    """
    partition_keys = ", ".join(keys)
    block_window = f"PARTITION BY {partition_keys}, shiftright(_time, {_BLOCK_BITS}) ORDER BY _time"
    full_block_window = (
        f"{block_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    events = (
        df.filter(f"{time_col} IS NOT NULL")
        .selectExpr(*keys, f"unix_micros({time_col}) AS _time")
        .distinct()
        .selectExpr(
            "*",
            f"lag(_time) OVER ({block_window}) AS _previous",
            f"max(_time) OVER ({full_block_window}) AS _block_end",
        )
    )
    # Each block's first event has a null `_previous`, so these share one window partition per key.
    prev_block_end = f"lag(_block_end) OVER (PARTITION BY {partition_keys}, _previous ORDER BY _time)"
    return events.selectExpr(
        *keys, f"_time - coalesce(_previous, {prev_block_end}) AS gap_micros"
    ).filter("gap_micros IS NOT NULL")
