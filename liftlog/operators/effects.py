"""Estimate each item's effect on a measurement, controlling for user effects.

The model is value = mean + user effect + item effect, fitted by ridge regression with an L2 penalty
of 1 on every effect. User effects have a closed form given the item effects, which leaves a linear
system over items. The conjugate gradient method solves it with one join and two aggregations per
iteration, so the item-by-item matrix is never materialized and both vectors stay distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.operators.keyed import lookup_join
from liftlog.sources.filesystem import join_path
from liftlog.sources.scratch import materialize, temporary_folder, write_table

MAX_ITERATIONS = 500

_SQUARED_RESIDUAL_NORM = "sum(residual * residual / diagonal) AS progress"
# The system is diagonally dominant with margin `slack`, so this bounds the error of every effect.
_ERROR_BOUND = "coalesce(max(abs(residual) / slack), 0) AS error_bound"


def fit_item_effects(
    df: DataFrame, user_col: str, item_col: str, value_col: str, tolerance: float
) -> DataFrame:
    """Return n_values, plain_mean and fitted_mean (overall mean plus item effect) for each item.

    `df` must have at most one row per user and item. Every fitted_mean is within
    `tolerance` of the exact solution.
    """
    observations = df.selectExpr(
        f"{user_col} AS who", f"{item_col} AS item", f"{value_col} AS value"
    )
    with temporary_folder(df.sparkSession, "effects") as temp_dir:
        observations = write_table(observations, join_path(temp_dir, "observed"))
        mean = observations.selectExpr("coalesce(avg(value), 0)").first()[0]
        fitted = _solve(observations, mean, tolerance, temp_dir).selectExpr(
            f"item AS {item_col}",
            "n_values",
            "plain_mean",
            f"{mean}D + effect AS fitted_mean",
        )
        return materialize(fitted, "effects")


def _solve(
    observations: DataFrame, mean: float, tolerance: float, folder: str
) -> DataFrame:
    state = write_table(_initial_state(observations, mean), join_path(folder, "start"))
    prev_squared_norm = None
    for iteration in range(MAX_ITERATIONS):
        squared_norm, error_bound = state.agg(
            *exprs(_SQUARED_RESIDUAL_NORM, _ERROR_BOUND)
        ).first()
        if error_bound <= tolerance:
            return state
        beta = squared_norm / prev_squared_norm if prev_squared_norm else 0.0
        direction_expr = f"residual / diagonal + {beta}D * direction AS direction"
        state = state.selectExpr("* EXCEPT (direction)", direction_expr)
        state = write_table(
            _with_matrix_product(state, observations),
            join_path(folder, f"step-{iteration}"),
        )
        step_size = (
            squared_norm / state.selectExpr("sum(direction * product)").first()[0]
        )
        state = state.selectExpr(
            "* EXCEPT (effect, residual, product)",
            f"effect + {step_size}D * direction AS effect",
            f"residual - {step_size}D * product AS residual",
        )
        prev_squared_norm = squared_norm
    raise RuntimeError(f"item effects did not converge in {MAX_ITERATIONS} steps")


def _initial_state(observations: DataFrame, mean: float) -> DataFrame:
    user_stats = observations.groupBy("who").agg(
        *exprs("1 / (count(*) + 1) AS share", f"sum(value - ({mean}D)) AS total")
    )
    return (
        lookup_join(observations, user_stats, ["who"])
        .groupBy("item")
        .agg(
            *exprs(
                "count(*) AS n_values",
                "avg(value) AS plain_mean",
                "1 + count(*) - sum(share) AS diagonal",
                "1 + sum(share) AS slack",
                f"sum(value - ({mean}D) - share * total) AS residual",
            )
        )
        .selectExpr("*", "0D AS effect", "0D AS direction")
    )


def _with_matrix_product(state: DataFrame, observations: DataFrame) -> DataFrame:
    """Add a `product` column: the system matrix multiplied by the search direction."""
    user_corrections = (
        lookup_join(observations, state, ["item"])
        .groupBy("who")
        .agg(*exprs("sum(direction) / (count(*) + 1) AS absorbed"))
    )
    item_corrections = (
        lookup_join(observations, user_corrections, ["who"])
        .groupBy("item")
        .agg(*exprs("sum(absorbed) AS absorbed"))
    )
    return state.join(item_corrections, "item").selectExpr(
        "* EXCEPT (absorbed)", "(n_values + 1) * direction - absorbed AS product"
    )
