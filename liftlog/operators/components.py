"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations is logarithmic in the length of the longest path. Each step is an
aggregation and a join, so no task holds a high-degree node's adjacency list in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.operators.keyed import lookup_join
from liftlog.sources.filesystem import unique_path
from liftlog.sources.scratch import materialize, temporary_folder, write_table


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, root) for every non-root node, where root is its component's smallest node."""
    directed_edges = edges.filter(f"{src_col} != {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        while True:
            directed_edges = write_table(
                directed_edges.distinct(), unique_path(temp_dir, "links")
            )
            if _is_star_forest(directed_edges):
                return materialize(directed_edges, "components")
            directed_edges = _small_star(_large_star(directed_edges))


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*exprs("min(root) AS least_root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum node in its smaller endpoint's neighbourhood."""
    next_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, next_roots, ["root"], "left").selectExpr(
        "node", "coalesce(least_root, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    return lookup_join(edges, _min_root_per_node(edges), ["node"]).selectExpr(
        "if(root = least_root, node, root) AS node", "least_root AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (member, has_root)")
        .groupBy("member")
        .agg(*exprs("max(has_root) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
