"""Models fitted to workout history: strength curves, forecasts and training style clusters."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.functions.lifting import IS_WORKING_SET, one_rep_max
from liftlog.operators.keyed import lookup_join
from liftlog.operators.kmeans import refine_clusters
from liftlog.plans import facts
from liftlog.plans.facts import EXERCISE_KEY, LOG_KEY
from liftlog.plans.strength import max_weight_by_reps
from liftlog.sources.scratch import materialize
from liftlog.sources.tables import Tables

MIN_CURVE_POINTS = 3
SUGGESTED_REPS = (1, 5, 10)

# The forecast lookback window covers up to five previous workout days and requires at least three.
_RECENT_DAYS = 5
_MIN_RECENT_DAYS = 3
# Clip deviations to about 10% so that outliers such as mistyped weights cannot skew the model.
_MAX_DEVIATION = 0.1

REP_RANGES = {"low": "reps <= 5", "mid": "reps BETWEEN 6 AND 12", "high": "reps > 12"}


def fit_strength_curves(tables: Tables) -> DataFrame:
    """Fit each exercise's max weight as a function of rep count and derive suggested weights.

    The curve is a least-squares regression of ln(weight) on reps.
    """
    return (
        max_weight_by_reps(tables)
        .filter("max_weight > 0")
        .groupBy(*EXERCISE_KEY)
        .agg(
            *exprs(
                "count(*) AS n_points",
                "regr_slope(ln(max_weight), reps) AS slope",
                "regr_intercept(ln(max_weight), reps) AS intercept",
            )
        )
        .filter(f"n_points >= {MIN_CURVE_POINTS}")
        .join(facts.exercises(tables), EXERCISE_KEY)
        .selectExpr(
            *EXERCISE_KEY,
            "n_points",
            *(
                f"exp(intercept + slope * {reps}) AS weight_at_{reps}"
                for reps in SUGGESTED_REPS
            ),
            "exp(slope) AS factor_per_rep",
        )
    )


def forecast_next_best(tables: Tables) -> DataFrame:
    """Forecast each exercise's best one-rep max on its latest day, using only earlier days.

    The forecast is the median of the recent daily bests, adjusted by a single linear model trained
    across all users. Each exercise's latest day is held out from the training data.
    """
    feature_exprs = {
        f"deviation_{n}": f"coalesce({_clip_deviation(f'get(recent, {n}) - level')}, 0)"
        for n in range(_RECENT_DAYS)
    }
    feature_exprs |= {"rest": "ln(days_off)", "novelty": "1 / day_no"}
    daily_features = materialize(
        _days_with_history(tables).selectExpr(
            "* EXCEPT (recent)",
            f"{_clip_deviation('ln(best_1rm) - level')} AS label",
            *(f"{expr} AS {name}" for name, expr in feature_exprs.items()),
        ),
        "forecast-days",
    )
    adjustment_expr = _fit_linear(
        daily_features.filter("NOT is_latest"), list(feature_exprs)
    )
    return daily_features.filter("is_latest").selectExpr(
        *EXERCISE_KEY,
        "workout_date AS target_date",
        "best_1rm AS actual_1rm",
        "previous_1rm",
        f"exp(level + {_clip_deviation(adjustment_expr)}) AS predicted_1rm",
    )


def _days_with_history(tables: Tables) -> DataFrame:
    """Return workout days with lagged ln(best_1rm) values (`recent`) and their median (`level`)."""
    day_window = "OVER (PARTITION BY userid, eid ORDER BY workout_date)"
    lag_exprs = ", ".join(
        f"ln(lag(best_1rm, {n + 1}) {day_window})" for n in range(_RECENT_DAYS)
    )
    median_terms = [f"sort_array(recent)[(size(recent) - {n}) div 2]" for n in (0, 1)]
    return (
        facts.daily_bests(tables)
        .filter("best_effort > 0")
        .selectExpr(
            *EXERCISE_KEY, "workout_date", f"{one_rep_max('best_effort')} AS best_1rm"
        )
        .selectExpr(
            "*",
            f"array_compact(array({lag_exprs})) AS recent",
            f"lag(best_1rm) {day_window} AS previous_1rm",
            f"datediff(workout_date, lag(workout_date) {day_window}) AS days_off",
            f"row_number() {day_window} AS day_no",
            f"lead(workout_date) {day_window} IS NULL AS is_latest",
        )
        .filter(f"day_no > {_MIN_RECENT_DAYS}")
        .selectExpr("*", f"({' + '.join(median_terms)}) / 2 AS level")
    )


def _clip_deviation(deviation_expr: str) -> str:
    return f"sign({deviation_expr}) * least(abs({deviation_expr}), {_MAX_DEVIATION}D)"


def _fit_linear(training_data: DataFrame, feature_cols: list[str]) -> str:
    """Fit a linear model of `label` and return it as a SQL expression, or 0 for empty input."""
    if training_data.isEmpty():
        return "0D"
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        training_data
    )
    model = LinearRegression(solver="normal", regParam=1e-6).fit(assembled)
    terms = (
        f"({coef}D) * {name}" for coef, name in zip(model.coefficients, feature_cols)
    )
    return f"({model.intercept}D + {' + '.join(terms)})"


def cluster_training_styles(tables: Tables) -> DataFrame:
    """Cluster users into three styles by their shares of low-, mid- and high-rep working sets.

    Style 0 has the highest share of low-rep sets and style 2 the lowest.
    """
    count_exprs = (
        f"count_if({predicate}) AS {name}" for name, predicate in REP_RANGES.items()
    )
    logs = (
        facts.sets(tables)
        .filter(f"{IS_WORKING_SET} AND reps >= 1")
        .groupBy(*LOG_KEY)
        .agg(*exprs("count(*) AS sets", *count_exprs))
        .join(facts.logs(tables), LOG_KEY)
    )
    share_exprs = {f"{name}_share": f"sum({name}) / sum(sets)" for name in REP_RANGES}
    user_features = materialize(
        lookup_join(logs, facts.exercises(tables), EXERCISE_KEY)
        .groupBy("userid")
        .agg(
            *exprs(
                "sum(sets) AS n_sets",
                *(f"{expr} AS {name}" for name, expr in share_exprs.items()),
            )
        ),
        "rep-ranges",
    )
    share_cols = ", ".join(share_exprs)
    initial_cluster_expr = (
        f"array_position(array({share_cols}), greatest({share_cols}))"
    )
    clusters = refine_clusters(
        user_features, list(share_exprs), start=initial_cluster_expr, k=len(REP_RANGES)
    )
    return clusters.withColumnRenamed("cluster", "style")
