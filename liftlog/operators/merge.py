"""Merge incoming rows into a table.

The `version` columns order rows by recency, most significant first. Rows without a version are
treated as oldest. Conflicts are resolved by version rather than by which side a row comes from,
so batches can be merged in any order with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from liftlog.operators.keyed import (
    lookup_join,
    union_with_fallback,
    top_per_key,
    union_all,
)


def drop_superseded(
    df: DataFrame, refreshes: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Drop rows older than their key's refresh. `refreshes` must have at most one row per key."""
    version_expr = f"struct({', '.join(version)})"
    return (
        lookup_join(
            df,
            refreshes.selectExpr(*keys, f"{version_expr} AS _refreshed"),
            keys,
            "left",
        )
        .filter(f"_refreshed IS NULL OR {version_expr} >= _refreshed")
        .drop("_refreshed")
    )


def full_refresh(
    old: DataFrame,
    new: DataFrame,
    refreshes: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
) -> DataFrame:
    """Replace all rows of each refreshed key. A refreshed key with no new rows is deleted."""
    return drop_superseded(union_all([old, new]), refreshes, keys, version)


def get_key_ranges(df: DataFrame, group_cols: Sequence[str], key: str) -> DataFrame:
    """Return the minimum and maximum key of each group, for `split_by_key_ranges`."""
    return df.groupBy(*group_cols).agg(
        F.min(key).alias("_low"), F.max(key).alias("_high")
    )


def split_by_key_ranges(
    df: DataFrame, key_ranges: DataFrame, group_cols: Sequence[str], key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those within their group's range from `get_key_ranges`, and the rest.

    Out-of-range rows cannot share a key with the source of the ranges, so they can skip the merge.
    """
    joined = lookup_join(df, key_ranges, group_cols, "left")
    in_range = expr(f"coalesce({key} >= _low AND {key} <= _high, false)")
    return tuple(
        joined.filter(cond).selectExpr(*df.columns) for cond in (in_range, ~in_range)
    )


def upsert(
    old: DataFrame, new: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Upsert `new` into `old`, keeping the latest row for each incoming key.

    Rows are replaced in full, including nulls, and keys are never deleted. Only existing rows that
    match an incoming key are ranked. `new` is read several times, so it should be materialized.
    """
    key_expr = f"struct({', '.join(keys)}) AS _key"
    existing = old.selectExpr("*", key_expr)
    new_keys = union_all([old.limit(0), new]).selectExpr(key_expr)
    unmatched, matched = (
        existing.join(new_keys.distinct(), "_key", how) for how in ("anti", "semi")
    )
    latest = top_per_key(
        union_all([matched, new]), keys, [f"{c} DESC NULLS LAST" for c in version]
    )
    return union_all([unmatched, latest]).drop("_key")


def replace_children(
    old: DataFrame, new: DataFrame, parent_keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Merge child rows that have no stable key, keeping all rows of each parent's latest version.

    `old` is only joined to the parent keys in `new`, so a small batch does not shuffle it.
    `new` is read several times, so it should be materialized.
    """
    version_expr = f"struct({', '.join(version)})"
    old = union_all([old, new.limit(0)])

    def get_latest_versions(df: DataFrame) -> DataFrame:
        return df.groupBy(*parent_keys).agg(expr(f"max({version_expr}) AS _latest"))

    existing = lookup_join(old, get_latest_versions(new), parent_keys, "left")
    # Existing rows can only supersede incoming rows when the batch arrives late.
    newer_existing = old.filter(
        expr(version_expr) > new.selectExpr(f"min({version_expr})").scalar()
    )
    incoming = lookup_join(
        new, get_latest_versions(union_all([new, newer_existing])), parent_keys
    )
    return union_all(
        [
            existing.filter(f"_latest IS NULL OR {version_expr} > _latest"),
            incoming.filter(f"{version_expr} >= _latest"),
        ]
    ).drop("_latest")


def insert_missing(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert rows whose key is not in `old`, leaving existing rows unchanged."""
    return union_with_fallback(old, new, keys)
