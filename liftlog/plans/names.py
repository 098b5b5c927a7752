"""Exercise name history across all exports that have a user ID."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlog.functions import cells, exprs
from liftlog.operators.components import connected_components
from liftlog.operators.keyed import lookup_join
from liftlog.plans import builders
from liftlog.plans.facts import EXERCISE_KEY
from liftlog.sources.scratch import materialize


def rename_history(records: DataFrame) -> DataFrame:
    """Return the name history of each exercise logged under multiple names, flagging the latest."""
    logged_at_expr = cells.epoch_time("stamp")
    recency_expr = "struct(coalesce(stamp, 0) AS stamp, received_at, file_id, row_no)"
    name_stats = materialize(
        _logs_with_owner(records)
        .groupBy(*EXERCISE_KEY, "name")
        .agg(
            *exprs(
                "count(*) AS n_records",
                f"min({logged_at_expr}) AS first_time",
                f"max({logged_at_expr}) AS last_time",
                f"max({recency_expr}) AS last_use",
            )
        ),
        "exercise-names",
    )
    renamed_exercises = (
        name_stats.groupBy(*EXERCISE_KEY)
        .agg(*exprs("count(*) AS n_names", "max(last_use) AS latest_use"))
        .filter("n_names > 1")
    )
    return lookup_join(name_stats, renamed_exercises, EXERCISE_KEY).selectExpr(
        *EXERCISE_KEY,
        "name",
        "n_records",
        "first_time",
        "last_time",
        "last_use = latest_use AS is_latest",
    )


def cluster_name_families(records: DataFrame) -> DataFrame:
    """Find the connected components of the rename graph, labelling each with its minimum name.

    Two names share an edge if a user logged the same exercise under both. Linking each name only
    to that exercise's minimum name yields the same components without generating all pairs.
    """
    key_cols = [*EXERCISE_KEY, "is_system"]
    exercise_names = materialize(
        _logs_with_owner(records)
        .filter("name != ''")
        .selectExpr(*key_cols, "name")
        .distinct(),
        "exercise-names",
    )
    min_names = exercise_names.groupBy(*key_cols).agg(*exprs("min(name) AS least_name"))
    components = connected_components(
        lookup_join(exercise_names, min_names, key_cols), "name", "least_name"
    )
    component_sizes = components.groupBy(*exprs("root AS family")).agg(
        *exprs("count(*) + 1 AS linked_names")
    )
    members = (
        exercise_names.groupBy("name")
        .agg(*exprs("count(DISTINCT userid) AS n_users"))
        .join(components.withColumnRenamed("node", "name"), "name", "left")
        .selectExpr("name", "coalesce(root, name) AS family", "n_users")
    )
    return lookup_join(members, component_sizes, ["family"], "left").selectExpr(
        "name", "family", "coalesce(linked_names, 1) AS family_size", "n_users"
    )


def _logs_with_owner(records: DataFrame) -> DataFrame:
    return builders.exercise_mentions(records).filter("logged AND userid IS NOT NULL")
