"""Parse trimmed string cells into typed values. Cells invalid for the target type become null.

Plain digits are by far the most common format, so they take a fast path that skips other checks.
"""

from __future__ import annotations

from liftlog.functions.text import trim
from liftlog.schemas import NUMBER

_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME_PATTERN = "[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"

# The first second of the year 1 and the last of the year 9999.
_FIRST_EPOCH = -62_135_596_800
_LAST_EPOCH = 253_402_300_799


def number(cell: str) -> str:
    """Parse a decimal, rounding half away from zero to six places."""
    return rf"""try_cast(
        if({cell} RLIKE r'\A(?>[0-9]+\.?[0-9]*)\z', {cell}, {_sanitize_numeric(cell)}) AS {NUMBER})"""


def integer(cell: str) -> str:
    """Parse a 64-bit integer, truncating toward zero: 8.9 gives 8 and 1e2 gives 100."""
    # Truncate long fractions in the string, because the cast would round 8.99...9 up.
    truncated = (
        rf"regexp_replace({_sanitize_numeric(cell)}, r'(?<=\.[0-9])[0-9]++\z', '')"
    )
    return rf"""if(
        {cell} RLIKE r'\A[0-9]+\z',
        try_cast({cell} AS bigint),
        try_cast(try_cast({truncated} AS decimal(38,19)) AS bigint))"""


def small_integer(cell: str) -> str:
    """Parse like `integer`, returning null if the value overflows 32 bits."""
    return f"try_cast({integer(cell)} AS int)"


def _sanitize_numeric(cell: str) -> str:
    """The cell if it spells a number, but 0 for the likes of 1e-999999999, which a cast expands."""
    return f"if({cell} RLIKE r'{_NUMBER_PATTERN}', if(abs(double({cell})) < 1e-9, '0', {cell}), NULL)"


def recorded(value: str) -> str:
    """Replace 0, the app's placeholder for a missing value, with null."""
    return f"if({value} = 0, NULL, {value})"


def epoch_time(seconds: str) -> str:
    """Convert epoch seconds to a timestamp.

    Return null for 0 and for values outside the years 1 to 9999, such as epoch milliseconds.
    """
    in_range = f"{seconds} >= {_FIRST_EPOCH} AND {seconds} <= {_LAST_EPOCH}"
    return f"if({in_range} AND {seconds} != 0, timestamp_seconds({seconds}), NULL)"


def date(cell: str) -> str:
    """Parse the first ten characters as a yyyy-m-d date, returning null if invalid."""
    prefix = f"substr({_strip_quotes(cell)}, 1, 10)"
    return rf"try_cast(regexp_extract({prefix}, r'{_DATE_PATTERN}\z', 0) AS date)"


def date_time(cell: str) -> str:
    """Parse yyyy-m-d H:M:S as a UTC timestamp, using midnight for date-only values."""
    unquoted = _strip_quotes(cell)
    return rf"""try_cast(
        CASE WHEN {unquoted} RLIKE r'{_DATE_PATTERN} {_TIME_PATTERN}\z' THEN {unquoted} || 'Z'
             WHEN {unquoted} RLIKE r'{_DATE_PATTERN}\z' THEN {unquoted} || ' 00:00:00Z'
        END AS timestamp_ltz)"""


def _strip_quotes(cell: str) -> str:
    return f"""btrim({cell}, '"')"""


def flag(cell: str) -> str:
    """Parse a boolean flag: true for the integer 1, otherwise false, and never null."""
    return f"({integer(cell)} <=> 1)"


def text(cell: str) -> str:
    return f"if({cell} = '', NULL, {cell})"


def parse_packed_sets(cell: str) -> str:
    """Parse a string such as 95x8,95x6 into (weight_lbs, reps) structs, skipping malformed sets."""
    weight, reps = (f"substring_index(_chunk, 'x', {index})" for index in (1, -1))
    set_struct = rf"""CASE
        WHEN _chunk RLIKE r'\A(?>[0-9]+\.?[0-9]*)x[0-9]+\z' THEN struct(
            try_cast({weight} AS {NUMBER}) AS weight_lbs, try_cast({reps} AS int) AS reps)
        WHEN size(split(_chunk, 'x')) = 2 THEN struct(
            {number(trim(weight))} AS weight_lbs, {small_integer(trim(reps))} AS reps)
    END"""
    return f"""filter(
        transform(split(replace({cell}, 'X', 'x'), ','), _chunk -> {set_struct}),
        _set -> _set.weight_lbs IS NOT NULL AND _set.reps IS NOT NULL)"""
