"""Key-based joins and filters that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup with few rows per key, allowing Spark to split a hot key across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from the
    join's own shuffle and the next step does not rely on their partitioning. A lookup that was
    just grouped by the same keys would prevent that. Adding a hash of the keys as an extra join
    key gives the join its own partitioning without changing the result.
    """
    dtypes = dict(lookup.dtypes)
    key_hash = f"hash({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)}) AS _key_hash"
    return (
        df.selectExpr("*", key_hash)
        .join(lookup.selectExpr("*", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, by SQL sort expressions such as "mydate DESC NULLS LAST".

    Spark reduces each task's output to one row per key before the shuffle.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def null_orphans(
    children: DataFrame, parents: DataFrame, keys: Sequence[str], link: str
) -> DataFrame:
    """Keep all child rows, nulling the foreign key `link` (one of `keys`) if no parent matches."""
    parent_keys_df = parents.selectExpr(*keys, "true AS _known").distinct()
    return lookup_join(children, parent_keys_df, keys, "left").selectExpr(
        *(
            f"if(_known, {c}, NULL) AS {c}" if c == link else f"`{c}`"
            for c in children.columns
        )
    )


def split_orphans(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split child rows into (matched, orphaned). Rows with a null key are excluded from both."""
    non_null_df = children.dropna(subset=list(keys))
    parent_keys_df = parents.selectExpr(*keys)
    return lookup_join(non_null_df, parent_keys_df, keys, "semi"), lookup_join(
        non_null_df, parent_keys_df, keys, "anti"
    )


def union_with_fallback(
    primary: DataFrame, fallback: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all `primary` rows, plus the `fallback` rows for keys missing from `primary`."""
    existing_keys_df = primary.selectExpr(*keys).distinct()
    return union_all([primary, lookup_join(fallback, existing_keys_df, keys, "anti")])
