"""Comparisons across users: leaderboards, strength standards, typical loads and activity.

Only built-in exercises are compared, because their eids are consistent across users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.functions.dates import trunc_to_month
from liftlog.functions.lifting import one_rep_max
from liftlog.operators.effects import fit_item_effects
from liftlog.operators.keyed import lookup_join
from liftlog.plans import facts
from liftlog.plans.facts import EXERCISE_KEY
from liftlog.plans.relative_strength import daily_strength_scores
from liftlog.sources.scratch import materialize
from liftlog.sources.tables import Tables

LEADERBOARD_PLACES = 10
MIN_CONSENSUS_LABELS = 5
PERCENTILES = (10, 50, 90, 99)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14
# Typical loads are fitted on a log scale, so this is a relative error of 0.2%.
_LOAD_TOLERANCE = 0.002


def relative_strength_leaderboard(
    tables: Tables, max_rank: int = LEADERBOARD_PLACES
) -> DataFrame:
    """Rank the top users on each exercise by strength relative to bodyweight. Ties share a rank.

    Ranks are derived from cumulative counts of the top scores, so no single task ranks all users.
    """
    best_date_expr = (
        "min_by(workout_date, struct(-strength_score, workout_date)) AS workout_date"
    )
    best_scores = materialize(_best_scores(tables, best_date_expr), "best-scores")
    rank_window = "OVER (PARTITION BY eid ORDER BY strength_score DESC)"
    top_scores = (
        best_scores.groupBy("eid", "strength_score")
        .agg(*exprs("count(*) AS tied"))
        .selectExpr("*", f"row_number() {rank_window} AS score_no")
        .filter(f"score_no <= {max_rank:d}")
        .selectExpr("*", f"sum(tied) {rank_window} - tied + 1 AS place")
        .filter(f"place <= {max_rank:d}")
        .join(best_scores.groupBy("eid").agg(*exprs("count(*) AS n_lifters")), "eid")
    )
    return lookup_join(best_scores, top_scores, ["eid", "strength_score"]).selectExpr(
        "eid", "userid", "place", "strength_score", "workout_date", "n_lifters"
    )


def strength_standards(tables: Tables) -> DataFrame:
    """Compute approximate percentiles of users' best strength scores for each exercise."""
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    percentiles_expr = (
        f"percentile_approx(strength_score, array({quantiles}), {_PERCENTILE_ACCURACY})"
    )
    percentile_cols = (
        f"scores[{n}] AS p{percentile}" for n, percentile in enumerate(PERCENTILES)
    )
    return (
        _best_scores(tables)
        .groupBy("eid")
        .agg(*exprs("count(*) AS n_lifters", f"{percentiles_expr} AS scores"))
        .selectExpr("eid", "n_lifters", *percentile_cols)
    )


def active_lifters(tables: Tables) -> DataFrame:
    """Count sets and approximate distinct users and user-days per month and muscle area.

    HLL sketches are built once per area and merged for an 'All' rollup, so only sketches are shuffled.
    """
    logs = lookup_join(
        facts.working_log_totals(tables), facts.enrich_exercises(tables), EXERCISE_KEY
    )
    return (
        logs.groupBy(
            *exprs(f"{trunc_to_month('workout_date')} AS month", "muscle_area AS area")
        )
        .agg(
            *exprs(
                "sum(sets) AS sets",
                f"hll_sketch_agg(userid, {_SKETCH_BITS}) AS users",
                f"hll_sketch_agg(xxhash64(userid, workout_date), {_SKETCH_BITS}) AS user_days",
            )
        )
        .selectExpr("*", "explode(array(area, 'All')) AS muscle_area")
        .groupBy("month", "muscle_area")
        .agg(
            *exprs(
                "sum(sets) AS sets",
                "hll_sketch_estimate(hll_union_agg(users)) AS lifters",
                "hll_sketch_estimate(hll_union_agg(user_days)) AS lifter_days",
            )
        )
    )


def typical_exercise_loads(tables: Tables) -> DataFrame:
    """Estimate an average lifter's one-rep max per exercise, alongside the observed geometric mean.

    Selection bias inflates plain_1rm if only strong users attempt an exercise; typical_1rm corrects it.
    """
    personal_bests = (
        facts.lifetime_totals(tables)
        .filter("best_effort > 0")
        .join(facts.exercises(tables).filter("is_system"), EXERCISE_KEY)
    )
    ln_1rm_expr = f"ln({one_rep_max('best_effort')})"
    return fit_item_effects(
        personal_bests, "userid", "eid", ln_1rm_expr, _LOAD_TOLERANCE
    ).selectExpr(
        "eid",
        "n_values AS n_lifters",
        "exp(plain_mean) AS plain_1rm",
        "exp(fitted_mean) AS typical_1rm",
    )


def unusual_muscle_labels(tables: Tables) -> DataFrame:
    """Find exercises whose muscle group is missing or differs from the consensus across users.

    These are candidates for manual correction. Consensus requires two thirds of at least five labels.
    """
    built_in_exercises = facts.enrich_exercises(tables).filter("is_system")
    consensus = (
        built_in_exercises.filter("muscle_group IS NOT NULL")
        .groupBy("eid", "muscle_group")
        .agg(*exprs("count(*) AS votes"))
        .groupBy("eid")
        .agg(
            *exprs(
                "max_by(muscle_group, votes) AS usual_group",
                "max(votes) AS n_agreeing",
                "sum(votes) AS n_labels",
            )
        )
        .filter(
            f"n_labels >= {MIN_CONSENSUS_LABELS} AND 3 * n_agreeing >= 2 * n_labels"
        )
    )
    return (
        lookup_join(built_in_exercises, consensus, ["eid"])
        .filter("muscle_group IS DISTINCT FROM usual_group")
        .selectExpr(
            *EXERCISE_KEY, "canonical_name", "muscle_group", *consensus.columns[1:]
        )
    )


def _best_scores(tables: Tables, *also: str) -> DataFrame:
    return (
        daily_strength_scores(tables)
        .filter("is_system AND best_effort > 0 AND bodyweight_lbs > 0")
        .groupBy(*EXERCISE_KEY)
        .agg(*exprs("max(strength_score) AS strength_score", *also))
    )
