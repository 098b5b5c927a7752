"""k-means initialized from a given grouping, so the result is never worse than that grouping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlog.functions import exprs

# Convergence tolerance: stop once an iteration reduces the cost by no more than this fraction.
MIN_GAIN = 0.005


def refine_clusters(
    points: DataFrame, features: Sequence[str], start: str, k: int
) -> DataFrame:
    """Add a `cluster` id below k using Lloyd's algorithm, seeded by the `start` grouping expression.

    Clusters are numbered in descending centroid order. Each iteration runs one aggregation that
    returns k rows, so `points` should be materialized.
    """
    centroids, cost = _compute_centroids(points, features, start)
    while len(centroids) < k and cost > 0:
        farthest_point = f"max_by(array({', '.join(features)}), array_min({_squared_distances(features, centroids)}))"
        centroids.append(points.selectExpr(farthest_point).first()[0])
    while True:
        previous_cost = cost
        centroids, cost = _compute_centroids(
            points, features, _nearest_centroid(features, centroids)
        )
        if previous_cost - cost <= MIN_GAIN * previous_cost:
            break
    return points.selectExpr(
        "*", f"{_nearest_centroid(features, centroids)} AS cluster"
    )


def _compute_centroids(
    points: DataFrame, features: Sequence[str], group_expr: str
) -> tuple[list[list[float]], float]:
    """Return the centroid of each group and the total within-cluster sum of squares."""
    centroid_expr = (
        f"array({', '.join(f'avg({feature})' for feature in features)}) AS centre"
    )
    cost_expr = f"count(*) * ({' + '.join(f'var_pop({feature})' for feature in features)}) AS cost"
    groups = points.selectExpr(*features, f"{group_expr} AS _group").groupBy("_group")
    rows = groups.agg(*exprs(centroid_expr, cost_expr)).collect()
    return sorted((row.centre for row in rows), reverse=True), sum(
        row.cost for row in rows
    )


def _squared_distances(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> str:
    distances = (
        " + ".join(f"pow({col} - ({x}D), 2)" for col, x in zip(features, c))
        for c in centroids
    )
    return f"cast(array({', '.join(distances)}) AS array<double>)"


def _nearest_centroid(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> str:
    distances = _squared_distances(features, centroids)
    return f"int(array_position({distances}, array_min({distances})) - 1)"
