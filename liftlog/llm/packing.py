"""Pack documents into training sequences by best fit, with duplicate and source constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Documents are hash-partitioned by id into shards, so every shard is small and has
the same mix of sources, regardless of source or cluster skew. Each shard is packed in one task,
longest chunk first, and the result is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.llm.token_counts import count_tokens, encode_tokens
from liftlog.sources.filesystem import unique_path
from liftlog.sources.scratch import materialize, temporary_folder, write_table

_PLACEMENT_COLUMNS = ("piece", "token_start", "n_tokens", "bin_id", "bin_offset")
_BIN_BITS = 32


def pack_documents(
    docs: DataFrame,
    capacity: int = 4096,
    max_per_source: int = 4,
    model_file: str | Path | None = None,
) -> DataFrame:
    """Count tokens and pack the documents, treating identical texts as a duplicate cluster.

    To also separate near-duplicates, pass the components of `near_duplicates` to `pack_best_fit`.
    """
    items = docs.selectExpr("doc_id", "source", "xxhash64(text) AS cluster", "text")
    return pack_best_fit(count_tokens(items, model_file), capacity, max_per_source)


def pack_best_fit(
    items: DataFrame,
    capacity: int = 4096,
    max_per_source: int = 4,
    shard_size: int = 2048,
) -> DataFrame:
    """Pack (doc_id, n_tokens, source, cluster) rows into bins of `capacity` tokens.

    A bin holds at most one chunk per duplicate cluster and `max_per_source` chunks per source.
    Each chunk goes to the fullest bin in its shard that has space and meets these constraints.
    Shards have about `shard_size` documents.

    Returns one row per chunk: doc_id, source, cluster, piece (0-based chunk index), token_start (in
    the document), n_tokens, bin_id and bin_offset. Every token is assigned to exactly one bin.

    A null source or cluster is unconstrained. A document with a zero or null token count gets one
    empty chunk with no bin. Rows are deduplicated by id, keeping the longest; rows with a null id
    and other columns are ignored. Empty input returns an empty result.
    """
    if min(capacity, max_per_source, shard_size) < 1:
        raise ValueError("capacity, max_per_source and shard_size must be positive")

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, max_per_source)

    with temporary_folder(items.sparkSession, "packing") as temp_dir:
        sizes = items.filter("doc_id IS NOT NULL").selectExpr(
            "doc_id",
            "source",
            "cluster",
            "CAST(greatest(n_tokens, 0) AS BIGINT) AS n_tokens",
        )
        sizes = write_table(sizes, unique_path(temp_dir, "sizes"))
        deduplicated = (
            sizes.groupBy("doc_id")
            .agg(*exprs("max(struct(n_tokens, source, cluster)) AS item"))
            .select("doc_id", "item.*")
        )
        n_shards = max(1, -(-sizes.count() // shard_size))
        schema = sizes.selectExpr(
            "doc_id",
            "source",
            "cluster",
            *(f"CAST(NULL AS BIGINT) AS {name}" for name in _PLACEMENT_COLUMNS),
        ).schema
        placements = (
            deduplicated.selectExpr("*", f"pmod(xxhash64(doc_id), {n_shards}) AS shard")
            .groupBy("shard")
            .applyInArrow(pack, schema)
        )
        return materialize(placements, "packed")


def token_sequences(
    docs: DataFrame, placements: DataFrame, model_file: str | Path | None = None
) -> DataFrame:
    """Build training sequences by filling the bins in `placements` with their documents' tokens.

    Returns one row per bin: bin_id, token_ids (not padded), and the doc_ids and starts of its
    chunks, from which attention masks and position ids can be derived. A task holds one document
    or one bin at a time. The job fails if a packed document is missing or its token count differs,
    for example after an edit or with a different tokenizer.

    Documents that have no tokens or are not in `placements` are omitted. Rows are deduplicated by
    id, keeping the longest; other columns are ignored. Empty `placements` returns no rows.
    """
    encoded = (
        encode_tokens(
            docs.select("doc_id", "text").filter("doc_id IS NOT NULL"), model_file
        )
        .groupBy("doc_id")
        .agg(*exprs("max(struct(size(token_ids), token_ids)).token_ids AS token_ids"))
    )
    placements_by_doc = (
        placements.filter("bin_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            *exprs(
                "sum(n_tokens) AS total",
                f"collect_list(({', '.join(_PLACEMENT_COLUMNS)})) AS pieces",
            )
        )
    )
    mismatch_error = (
        "raise_error('document ' || doc_id || ' does not match its packing')"
    )
    chunks_expr = """transform(pieces, p ->
        struct(p.bin_id, p.bin_offset, slice(token_ids, p.token_start + 1, p.n_tokens)))"""
    return (
        placements_by_doc.join(encoded, "doc_id", "left")
        .selectExpr(
            "doc_id",
            f"inline(if(size(token_ids) = total, {chunks_expr}, {mismatch_error})) AS (bin_id, start, ids)",
        )
        .groupBy("bin_id")
        .agg(*exprs("sort_array(collect_list(struct(start, doc_id, ids))) AS held"))
        .selectExpr(
            "bin_id",
            "flatten(held.ids) AS token_ids",
            "held.doc_id AS doc_ids",
            "held.start AS starts",
        )
    )


def _pack_shard(shard: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    shard = shard.sort_by("doc_id")
    base_bin_id = shard["shard"][0].as_py() << _BIN_BITS
    source_masks = _encode_bitmasks(shard["source"])
    cluster_masks = _encode_bitmasks(shard["cluster"])
    chunks = [
        (row, start, min(capacity, length - start))
        for row, length in enumerate(shard["n_tokens"].to_pylist())
        for start in range(0, max(length, 1), capacity)
    ]
    chunks.sort(key=lambda chunk: -chunk[2])

    bins = OpenBinIndex(capacity, max_per_source)
    placements = []
    for row, start, size in chunks:
        bin_id = offset = None
        if size:
            bin_number, offset = bins.place(size, source_masks[row], cluster_masks[row])
            bin_id = base_bin_id + bin_number
        placements.append((start // capacity, start, size, bin_id, offset))

    result = shard.select(["doc_id", "source", "cluster"]).take(
        [chunk[0] for chunk in chunks]
    )
    for name, values in zip(_PLACEMENT_COLUMNS, zip(*placements)):
        result = result.append_column(name, pa.array(values, pa.int64()))
    return result


def _encode_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Encode each distinct value in the shard as a single-bit mask, and null as 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]


class _Bin:
    """State of one bin. `sources[k]` is the bitmask of sources with more than k chunks in it."""

    def __init__(self, number: int, capacity: int) -> None:
        self.number = number
        self.room = capacity
        self.sources: list[int] = []
        self.barred_sources = 0
        self.clusters = 0

    def add(
        self, size: int, source_mask: int, cluster_mask: int, max_per_source: int
    ) -> None:
        self.room -= size
        self.clusters |= cluster_mask
        source_count = sum(1 for mask in self.sources if mask & source_mask)
        if source_count == len(self.sources):
            self.sources.append(0)
        self.sources[source_count] |= source_mask
        if source_count + 1 == max_per_source:
            self.barred_sources |= source_mask


class OpenBinIndex:
    """Open bins indexed by free space. Bit r of `_rooms` is set if a bin has r tokens free."""

    def __init__(self, capacity: int, max_per_source: int) -> None:
        self._capacity = capacity
        self._max_per_source = max_per_source
        self._by_room: dict[int, dict[int, _Bin]] = {}
        self._rooms = 0
        self._opened = 0

    def place(self, size: int, source_mask: int, cluster_mask: int) -> tuple[int, int]:
        """Add a chunk to the fullest compatible bin, or a new one. Return (bin number, offset)."""
        for target_bin in self._with_room(size):
            if not (
                target_bin.barred_sources & source_mask
                or target_bin.clusters & cluster_mask
            ):
                self._withdraw(target_bin)
                break
        else:
            target_bin = _Bin(self._opened, self._capacity)
            self._opened += 1
        offset = self._capacity - target_bin.room
        target_bin.add(size, source_mask, cluster_mask, self._max_per_source)
        self._by_room.setdefault(target_bin.room, {})[target_bin.number] = target_bin
        self._rooms |= 1 << target_bin.room
        return target_bin.number, offset

    def _with_room(self, free_space: int) -> Iterator[_Bin]:
        while mask := self._rooms >> free_space:
            free_space += (mask & -mask).bit_length() - 1
            yield from self._by_room[free_space].values()
            free_space += 1

    def _withdraw(self, target_bin: _Bin) -> None:
        bins = self._by_room[target_bin.room]
        del bins[target_bin.number]
        if not bins:
            self._rooms ^= 1 << target_bin.room
