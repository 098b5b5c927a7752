"""Parse trimmed string columns into typed columns in place. Invalid values become null, never errors."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, create_map, expr, lit, try_element_at

from liftlog.functions import cells, lifting, text


def _convert_columns(
    df: DataFrame, columns: Sequence[str], build_expr: Callable[[str], str]
) -> DataFrame:
    return (
        df.withColumns({name: expr(build_expr(f"`{name}`")) for name in columns})
        if columns
        else df
    )


def clean_numbers(
    df: DataFrame,
    bigints: Sequence[str] = (),
    ints: Sequence[str] = (),
    decimals: Sequence[str] = (),
) -> DataFrame:
    """Parse integers (truncated toward zero) and decimals. Values that overflow become null."""
    df = _convert_columns(
        _convert_columns(df, bigints, cells.integer), ints, cells.small_integer
    )
    return _convert_columns(df, decimals, cells.number)


def null_sentinels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace sentinel zeros, meaning "not recorded", with null in numeric columns."""
    return _convert_columns(df, columns, cells.recorded)


def clean_epochs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse Unix epoch seconds as timestamps."""
    return _convert_columns(
        clean_numbers(df, bigints=columns), columns, cells.epoch_time
    )


def clean_dates(
    df: DataFrame, dates: Sequence[str] = (), date_times: Sequence[str] = ()
) -> DataFrame:
    """Parse date and timestamp strings, treating timestamps as UTC."""
    return _convert_columns(
        _convert_columns(df, dates, cells.date), date_times, cells.date_time
    )


def clean_text_flags(
    df: DataFrame, texts: Sequence[str] = (), flags: Sequence[str] = ()
) -> DataFrame:
    """Replace empty strings with null, and parse flags, which are true only for the integer 1."""
    return _convert_columns(_convert_columns(df, texts, cells.text), flags, cells.flag)


def normalize_enum(
    df: DataFrame,
    column: str,
    allowed: Sequence[str],
    aliases: Mapping[str, str],
    default: str | None,
) -> DataFrame:
    """Map a column to lowercase `allowed` values, ignoring case and surrounding whitespace."""
    mapping = {**{value: value for value in allowed}, **aliases}
    lookup_map = create_map(*(lit(value) for pair in mapping.items() for value in pair))
    exact_match = try_element_at(lookup_map, column)
    normalized_match = try_element_at(
        lookup_map, expr(f"lower({text.trim(f'`{column}`')})")
    )
    return df.withColumn(column, coalesce(exact_match, normalized_match, lit(default)))


def explode_packed_sets(
    df: DataFrame, column: str, keep_empty: bool = False
) -> DataFrame:
    """Explode a packed string into one row per set, with set_index, weight_lbs and reps.

    With `keep_empty`, a string with no sets produces one row with nulls in all three columns.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    return (
        df.selectExpr(
            "*",
            f"{explode_fn}({cells.parse_packed_sets(f'`{column}`')}) AS (set_index, _packed)",
        )
        .selectExpr("*", "_packed.weight_lbs", "_packed.reps")
        .drop(column, "_packed")
    )


def derive_measures(df: DataFrame) -> DataFrame:
    """Add volume and est_1rm to sets, and workout_minutes to sessions. Other tables are unchanged."""
    columns = set(df.columns)
    if {"weight_lbs", "reps"} <= columns:
        volume = f"double({lifting.VOLUME})"
        est_1rm = lifting.one_rep_max(lifting.EPLEY_NUMERATOR)
        return df.withColumns({"volume": expr(volume), "est_1rm": expr(est_1rm)})
    if "workout_time_s" in columns:
        return df.withColumn("workout_minutes", expr("workout_time_s / 60"))
    return df
