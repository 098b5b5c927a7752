"""A collection of named tables used as the input to query plans."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import wraps
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType


class Tables:
    """DataFrames by table name, opened lazily so a job only lists files for the tables it reads.

    Sources that support file pruning by user provide `narrow`, which `for_users_in` calls.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        narrow: Callable[[DataFrame], Tables] | None = None,
    ) -> None:
        self.spark = spark
        self._open_table = open_table
        self._narrow = narrow
        self._plans: dict[object, DataFrame] = {}
        self._building: dict[object, RLock] = {}
        self._pinned: frozenset[object] = frozenset()

    def __getitem__(self, name: str) -> DataFrame:
        return self.plan(name, lambda: self._open_table(name))

    def plan(self, key: object, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the memoized DataFrame for `key`, building it on first use. No data is cached.

        Locking is per key, so threads only block each other when they request the same key.
        """
        with self._building.setdefault(key, RLock()):
            if key not in self._plans:
                self._plans[key] = build()
            return self._plans[key]

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def for_users_in(self, df: DataFrame) -> Tables:
        """Return tables with all rows for the users in `df`. Other users' rows may be included."""
        return self._narrow(df) if self._narrow else self

    def of_user(self, userid: int) -> Tables:
        """Return the tables filtered to a single user."""
        pruned = self.for_users_in(
            self.spark.range(1).select(lit(userid).alias("userid"))
        )
        return Tables(
            self.spark, lambda name: pruned[name].filter(col("userid") == userid)
        )

    def pinning(
        self, results: Mapping[Callable[[Tables], DataFrame], DataFrame]
    ) -> Tables:
        """Return a copy that uses precomputed results for the given `shared_plan` functions."""
        pinned = self.replacing()
        pinned._plans.update(results)
        pinned._pinned = frozenset(results)
        return pinned

    def is_pinned(self, plan_fn: Callable[[Tables], DataFrame]) -> bool:
        """Return whether a `shared_plan` has a precomputed result and needs no recomputation."""
        return plan_fn in self._pinned


def shared_plan(build: Callable[[Tables], DataFrame]) -> Callable[[Tables], DataFrame]:
    """Memoize a plan shared by several views, so it is analysed once per `Tables` instance."""

    @wraps(build)
    def wrapper(tables: Tables) -> DataFrame:
        return tables.plan(wrapper, lambda: build(tables))

    return wrapper


def conform_to_schema(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Project `df` onto a DDL schema, matching columns by name and filling missing ones with null."""
    return df.to(StructType.fromDDL(schema_ddl))
