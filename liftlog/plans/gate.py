"""Pass/fail data quality gate applied to both exports and the store."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from liftlog.functions.lifting import EPLEY_DIVISOR

# The computed one-rep max must be within 1 lb of the app's value for at least 90% of checked logs.
TOLERANCE_LBS = Decimal(1)
MIN_AGREEMENT_PCT = 90


class GateError(RuntimeError):
    """Raised when data fails the quality gate in strict mode."""


def effort_diff(effort: str = "best_effort") -> str:
    """Build SQL for a log's computed minus reported one-rep max, scaled by `EPLEY_DIVISOR`."""
    return f"({effort} - est_1rm_reported * {EPLEY_DIVISOR})"


def within_tolerance(
    tolerance: Decimal = TOLERANCE_LBS, effort: str = "best_effort"
) -> str:
    """Build a predicate that computed and reported one-rep max agree; false if either is null."""
    return f"coalesce(abs({effort_diff(effort)}) <= {tolerance * EPLEY_DIVISOR:f}BD, false)"


def agreement_counts(has_sets: str = "true") -> tuple[str, str]:
    """Build SQL aggregates counting the logs that can be checked and those within tolerance."""
    return (
        f"count_if({has_sets} AND est_1rm_reported IS NOT NULL) AS epley_checked",
        f"count_if({within_tolerance()}) AS epley_within",
    )


def agreement_too_low(min_pct: int = MIN_AGREEMENT_PCT) -> str:
    """Build a predicate that `agreement_counts` fall below `min_pct`; false if none were checked."""
    return f"(100 * epley_within < {min_pct:d} * epley_checked)"


def apply_quality_gate(
    report: DataFrame, min_pct: int = MIN_AGREEMENT_PCT
) -> DataFrame:
    """Add an `ok` flag and a `problems` array of failure reasons to a validation report."""
    problems = f"""array_compact(array(
        if(n_sessions = 0, 'no sessions', NULL),
        if(n_logs = 0, 'no logs', NULL),
        if(n_sets = 0, 'no sets', NULL),
        if({agreement_too_low(min_pct)}, 'one-rep-max agreement below {min_pct:d}%', NULL)))"""
    return report.selectExpr(
        "*", f"size({problems}) = 0 AS ok", f"{problems} AS problems"
    )
