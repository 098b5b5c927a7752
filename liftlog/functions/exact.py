"""Decimal division with exact rounding.

Doubles cannot represent ties such as 1.0005 exactly, and Spark's decimal division rounds its result
before `round` is applied. Either would occasionally change the last digit of a score.
"""

from __future__ import annotations

# Spark's decimal division keeps at least six places, so quotients scaled by this keep eighteen.
_SCALE_DIGITS = 12


def rounded_ratio(numerator: str, denominator: str | int, places: int) -> str:
    """Return the quotient as a double, rounded half away from zero, or null on division by zero."""
    factor = 10**places
    # Fast path: doubles are accurate enough unless the quotient is huge or near a rounding tie.
    approx = f"try_divide(double({numerator}) * {factor}, double({denominator}))"
    use_fast_path = f"abs({approx} - rint({approx})) < 0.499D AND abs({approx}) < 1e9"
    # Exact path: rounding needs only one extra digit, so subtract the remainder to truncate there.
    scaled = f"({numerator}) * {10 * factor}BD"
    truncated = (
        f"try_divide({scaled} - try_mod({scaled}, {denominator}), {denominator})"
    )
    return f"(if({use_fast_path}, bigint(rint({approx})), double(round({truncated}, -1) / 10)) / {factor})"


def rounded_mean_ratio(
    numerator: str, denominator: str, count: str, places: int
) -> str:
    """Aggregate to sum(numerator / denominator) / sum(count), rounded half away from zero.

    Rows with a zero denominator are skipped. Quotients are summed at eighteen decimal places and
    the mean is first rounded to sixteen, so repeating decimals that sum to a tie round as a tie.
    """
    scale = f"{10**_SCALE_DIGITS}BD"
    quotient_sum = f"try_sum(try_divide({numerator} * {scale}, {denominator}))"
    mean = f"try_divide({quotient_sum}, sum({count}) FILTER (WHERE {denominator} != 0))"
    return f"double(round(round({mean}, 4), {places - _SCALE_DIGITS}) / {scale})"
