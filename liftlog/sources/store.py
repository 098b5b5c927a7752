"""A directory of Parquet tables with atomic multi-table commits.

Data files are append-only. A commit is a small JSON manifest that lists the layers of every table.
Readers use the latest commit, so they never see uncommitted files from an interrupted write.

    commits/000000002.json
    data/exercise_sets/000000002-<random>/shard=17/part-....parquet

Each write adds a layer containing the new rows for a set of users, plus tombstones (`_marker`) that
delete their rows from older layers. Write cost is therefore proportional to those users' data.
Size-tiered compaction keeps the number of layers logarithmic. Large layers are hash-partitioned
into shards by userid, so reads for a few users can prune the other shards.

The store assumes a single writer. A second writer is rejected if the first has already committed,
but simultaneous commits are only detected on file systems where rename never overwrites, like HDFS.
Old data listed by `unused_folders` may be deleted, but all commit files must be retained.
"""

from __future__ import annotations

import bisect
import json
import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from liftlog.operators.keyed import lookup_join, union_all
from liftlog.schemas import STORED_SCHEMAS
from liftlog.sources.filesystem import FileSystem, join_path, unique_path
from liftlog.sources.tables import Tables, conform_to_schema

COMMITS = "commits"
SHARD_BYTES = 2**30
LAYERS_PER_MERGE = 8
MAX_BROADCAST_USERS = 1_000_000

# Each userid hashes to one slot, and each shard covers a contiguous range of slots.
_HASH_SLOTS = 16_384
USER_HASH_SLOT = f"pmod(xxhash64(bigint(userid)), {_HASH_SLOTS})"

Combine = Callable[[DataFrame], DataFrame]


def shard_count(expected_bytes: int) -> int:
    """Return the number of shards to use for a table of the given estimated size."""
    return min(max(math.ceil(expected_bytes / SHARD_BYTES), 1), _HASH_SLOTS)


@dataclass(frozen=True)
class _Layer:
    """Metadata for one layer. `replaced_users` is an upper bound on its tombstone count."""

    number: int
    folder: str
    shards: int
    size: int
    replaced_users: int


class Store:
    """The latest committed snapshot of a directory, plus this instance's subsequent writes.

    `shards` is the shard count for tables in the first commit. A layer that is far too large for
    its shard count is resharded. `state` holds a few writer-defined JSON values, which are
    committed atomically with the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, str] = STORED_SCHEMAS,
        shards: int = 1,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._schemas = schemas
        self._first_shards = shards
        self._files = FileSystem(spark)
        self._last_plans: dict[str, tuple[object, DataFrame]] = {}
        # Versions are consecutive, so binary search finds the latest without listing all commits.
        self.version = bisect.bisect_left(
            range(1, 10**9),
            True,
            key=lambda n: not self._files.exists(self._commit_path(n)),
        )
        manifest = {"state": {}, "tables": {}}
        if self.version:
            manifest = json.loads(
                self._files.read_text(self._commit_path(self.version))
            )
        self.state: dict[str, int] = manifest["state"]
        self._layers = {
            name: tuple(_Layer(**layer) for layer in manifest["tables"].get(name, ()))
            for name in schemas
        }

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self._current(name, self._layers[name])

    def tables(self, slots: Collection[int] | None = None) -> Tables:
        """Return a snapshot of all tables, optionally pruned to the shards covering `slots`."""
        layers = dict(self._layers)

        def snapshot(selected: Collection[int] | None) -> Tables:
            return Tables(
                self.spark,
                lambda name: self._current(name, layers[name], selected),
                prune,
            )

        def prune(df: DataFrame) -> Tables:
            if all(layer.shards == 1 for table in layers.values() for layer in table):
                return snapshot(slots)
            return snapshot(
                {slot for (slot,) in df.selectExpr(USER_HASH_SLOT).distinct().collect()}
            )

        return snapshot(slots)

    def replace(
        self, name: str, df: DataFrame, users: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite the rows for `users`, or the whole table if None. Return the written rows.

        `users` must have one row per userid and should be cheap to evaluate twice.
        """
        if users is None:
            self._layers[name] = ()
            return self.append(name, df)
        return self._add(name, self._write(name, df, users, users.count()))

    def append(
        self, name: str, df: DataFrame, combine: Combine | None = None
    ) -> DataFrame:
        """Append `df` and return the written rows. `combine` reduces rows during compaction."""
        return self._add(name, self._write(name, df), combine)

    def compact(self) -> None:
        """Compact each table into a single layer, so reads avoid the tombstone join."""
        for name, layers in list(self._layers.items()):
            if len(layers) > 1:
                self._merge(name, 0)

    def commit(self) -> None:
        """Atomically make all pending writes visible to readers."""
        tables = {
            name: list(map(asdict, layers)) for name, layers in self._layers.items()
        }
        content = json.dumps({"state": self.state, "tables": tables})
        self._files.create_text(self._commit_path(self.version + 1), content)
        self.version += 1

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from old versions and interrupted writes, for cleanup.

        They are safe to delete once no job is writing and none is reading an older version.
        """
        all_folders = {
            join_path("data", table, name)
            for table in self._layers
            for name in self._files.names(join_path(self.folder, "data", table))
        }
        live_folders = {
            layer.folder for layers in self._layers.values() for layer in layers
        }
        return sorted(
            join_path(self.folder, folder) for folder in all_folders - live_folders
        )

    def _current(
        self, name: str, layers: Sequence[_Layer], slots: Collection[int] | None = None
    ) -> DataFrame:
        """Return the live rows in `layers`. Layers are immutable, so the last plan is memoized."""
        is_full_scan = slots is None or all(layer.shards == 1 for layer in layers)
        cache_key = (tuple(layers), None if is_full_scan else frozenset(slots))
        last_key, df = self._last_plans.get(name, (None, None))
        if last_key != cache_key:
            df = self._live_rows(name, *cache_key)
            self._last_plans[name] = (cache_key, df)
        return df

    def _live_rows(
        self, name: str, layers: Sequence[_Layer], slots: Collection[int] | None
    ) -> DataFrame:
        df = self._scan(name, layers, slots)
        if any(layer.replaced_users for layer in layers):
            df = df.filter("_marker IS NULL")
        if tombstone_layers := [layer for layer in layers[1:] if layer.replaced_users]:
            tombstones = self._scan(name, tombstone_layers, slots).filter("_marker")
            latest_tombstones = tombstones.groupBy("userid").agg(
                F.max("_layer").alias("_since")
            )
            if (
                sum(layer.replaced_users for layer in tombstone_layers)
                <= MAX_BROADCAST_USERS
            ):
                latest_tombstones = broadcast(latest_tombstones)
            df = lookup_join(df, latest_tombstones, ["userid"], "left")
            df = df.filter("_since IS NULL OR _layer >= _since")
        return conform_to_schema(df, self._schemas[name])

    def _scan(
        self, name: str, layers: Sequence[_Layer], slots: Collection[int] | None = None
    ) -> DataFrame:
        paths = []
        for layer in layers:
            folder = join_path(self.folder, layer.folder)
            shards = set(self._files.names(folder)) if layer.shards > 1 else {"shard=0"}
            if slots is not None:
                shards &= {
                    f"shard={slot * layer.shards // _HASH_SLOTS}" for slot in slots
                }
            paths += [join_path(folder, shard) for shard in sorted(shards)]
        schema = f"{self._schemas[name]}, _layer bigint, _marker boolean"
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self,
        name: str,
        df: DataFrame,
        users: DataFrame | None = None,
        n_users: int = 0,
        shards: int = 1,
    ) -> _Layer:
        layer_number = 1 + max(
            (layer.number for layer in self._layers[name]), default=0
        )
        shards = shards if self.version else max(shards, self._first_shards)
        df = conform_to_schema(df, self._schemas[name])
        if n_users:
            df = union_all([df, users.selectExpr("userid", "true AS _marker")])
        df = df.selectExpr("*", f"{layer_number}L AS _layer")

        folder = unique_path(f"data/{name}", f"{self.version + 1:09d}")
        path = join_path(self.folder, folder)
        if shards == 1:
            df.write.parquet(join_path(path, "shard=0"))
        else:
            # Rebalance to avoid small files while still splitting large shards across tasks.
            sharded = df.selectExpr(
                "*", f"{USER_HASH_SLOT} * {shards} div {_HASH_SLOTS} AS shard"
            )
            clustered = sharded.hint("rebalance", "shard").sortWithinPartitions(
                "shard", "userid"
            )
            clustered.write.partitionBy("shard").parquet(path)
        return _Layer(layer_number, folder, shards, self._files.size(path), n_users)

    def _add(
        self, name: str, layer: _Layer, combine: Combine | None = None
    ) -> DataFrame:
        self._layers[name] += (layer,)
        sizes = [layer.size for layer in self._layers[name]]
        # Compact a layer only once the newer layers add up to at least its size.
        start = next(
            (i for i, s in enumerate(sizes) if s <= sum(sizes[i + 1 :])), len(sizes)
        )
        if len(sizes) - start >= LAYERS_PER_MERGE:
            self._merge(name, start, combine)
        elif shard_count(layer.size) > 2 * layer.shards:
            self._merge(name, len(sizes) - 1)
        return self._current(name, [layer])

    def _merge(self, name: str, start: int, combine: Combine | None = None) -> None:
        """Compact the layers from index `start` onward into one, sharded according to its size."""
        older = self._layers[name][:start]
        to_merge = self._layers[name][start:]
        df = self._current(name, to_merge)
        layer = self._write(
            name,
            combine(df) if combine else df,
            users=self._scan(name, to_merge)
            .filter("_marker")
            .select("userid")
            .distinct(),
            n_users=sum(layer.replaced_users for layer in to_merge) if older else 0,
            shards=max(
                to_merge[0].shards, shard_count(sum(layer.size for layer in to_merge))
            ),
        )
        self._layers[name] = (*older, layer)

    def _commit_path(self, version: int) -> str:
        return join_path(self.folder, COMMITS, f"{version:09d}.json")
