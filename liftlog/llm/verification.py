"""Find connected components by exact Jaccard similarity within candidate groups of any size.

Candidate pairs are never materialized as rows. Each task compares one bounded tile of documents
and returns only a spanning forest of its similarity graph.

1. Split each group into blocks and replicate its hub document to each. This fully resolves small
   groups, and resolves large groups of near-duplicates in linear time.
2. A large group may still contain several components. Prune documents with too many shingles
   unique to their component to match another one, which handles shared boilerplate.
3. Compare the remaining documents outside the largest component with all others, block by block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.llm.batches import add_text_columns, iter_chunks
from liftlog.llm.documents import VALID_UTF8_TEXT, join_by_id
from liftlog.llm.words import Words, deduplicate_lists
from liftlog.operators.components import connected_components
from liftlog.operators.keyed import lookup_join

# Long documents count more towards the block size, so that blocks are also bounded in bytes.
_PLACES = "ceil(n_shingles / 4096)"
_MEMBER_KEYS = ["hub", "doc_id"]
_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class SimilarityCriterion:
    """The minimum Jaccard similarity of `width`-word shingle sets for two texts to match."""

    width: int
    similarity: Fraction

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        shingles, offsets = deduplicate_lists(*Words(texts).shingles(self.width))
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))


def verified_components(
    members: DataFrame,
    texts: DataFrame,
    criterion: SimilarityCriterion,
    block_size: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return (doc_id, root) for each document transitively connected to one with a smaller id.

    `members` has hub, doc_id and n_shingles, and `texts` has doc_id and text. Texts are shuffled
    because they are half the size of their shingle sets. `checkpoint` writes an intermediate table.
    """
    block_counts = members.groupBy("hub").agg(
        *exprs(f"ceil(sum({_PLACES}) / {block_size}) AS blocks")
    )
    members = checkpoint(lookup_join(members, block_counts, ["hub"]))
    candidates = checkpoint(join_by_id(texts, members, "inner"))
    block_ids = "if(doc_id = hub, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    roots = _find_components(
        _links(candidates.selectExpr("*", f"{block_ids} AS tiles"), criterion)
    )

    member_roots = (
        members.filter("blocks > 1")
        .join(roots, "doc_id", "left")
        .selectExpr("hub", "doc_id", "n_shingles", "coalesce(root, doc_id) AS root")
    )
    unresolved_hubs = (
        member_roots.groupBy("hub")
        .agg(*exprs("min(root) < max(root) AS mixed"))
        .filter("mixed")
    )
    unresolved = checkpoint(
        lookup_join(member_roots, unresolved_hubs.select("hub"), ["hub"])
    )
    if unresolved.isEmpty():
        return roots
    large_group_texts = candidates.filter("blocks > 1").select(*_MEMBER_KEYS, "text")
    tiles = checkpoint(
        _build_unmatched_tiles(
            _prune_candidates(unresolved, large_group_texts, criterion, checkpoint),
            block_size,
        )
    )
    if tiles.isEmpty():
        return roots
    return _find_components(
        roots.unionByName(
            _links(tiles.join(large_group_texts, _MEMBER_KEYS), criterion)
        )
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges, "doc_id", "root").withColumnRenamed(
        "node", "doc_id"
    )


def _prune_candidates(
    unresolved: DataFrame,
    texts: DataFrame,
    criterion: SimilarityCriterion,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the members that could share enough shingles with a document in another component.

    The upper bound on the overlap excludes shingles that occur in only one document, and those
    that occur in every document of one component and nowhere else.
    """
    docs = unresolved.groupBy("doc_id", "root").agg(*exprs("min(hub) AS hub"))
    shingle_sets = add_text_columns(
        docs.join(texts, _MEMBER_KEYS),
        lambda chunk: [criterion.shingle_sets(chunk)],
        "set ARRAY<BIGINT>",
    )
    exclusive_counts = checkpoint(
        shingle_sets.selectExpr("doc_id", "root", "explode(set) AS shingle")
        .groupBy("shingle")
        .agg(
            *exprs(
                "min(doc_id) AS doc_id", "min(root) AS root", "max(root) AS last_root"
            ),
            *exprs("count(*) AS holders"),
        )
        .filter("root = last_root")
        .groupBy("root", "doc_id", "holders")
        .count()
    )
    unique_counts = exclusive_counts.filter("holders = 1").selectExpr(
        "doc_id", "count AS own"
    )
    component_sizes = (
        docs.groupBy("root").agg(*exprs("count(*) AS holders")).filter("holders > 1")
    )
    common_counts = exclusive_counts.join(
        component_sizes, ["root", "holders"]
    ).selectExpr("root", "count AS common")
    numerator, denominator = criterion.similarity.as_integer_ratio()
    candidates = checkpoint(
        lookup_join(
            unresolved.join(unique_counts, "doc_id", "left"),
            common_counts,
            ["root"],
            "left",
        )
        .selectExpr(
            *unresolved.columns,
            "n_shingles - coalesce(own, 0) - coalesce(common, 0) AS overlap",
        )
        .filter(f"{denominator} * overlap >= {numerator} * n_shingles")
    )
    min_sizes = candidates.groupBy("hub").agg(*exprs("min(n_shingles) AS smallest"))
    can_match = (
        f"{denominator} * overlap >= {numerator} * (n_shingles + smallest - overlap)"
    )
    return checkpoint(
        lookup_join(candidates, min_sizes, ["hub"])
        .filter(can_match)
        .select(*unresolved.columns)
    )


def _build_unmatched_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build a tile grid per hub: all members by column, those outside the largest component by row."""
    grids = (
        members.groupBy("hub", "root")
        .agg(*exprs(f"sum({_PLACES}) AS places"))
        .groupBy("hub")
        .agg(
            *exprs(
                "max(struct(places, root)).root AS largest",
                f"ceil(sum(places) / {block_size}) AS width",
                f"ceil((sum(places) - max(places)) / {block_size}) AS height",
            )
        )
        .filter("height > 0")
    )
    column_tiles = "transform(sequence(0, height - 1), y -> y * width + pmod(xxhash64(doc_id), width))"
    row_tiles = "transform(sequence(0, width - 1), x -> pmod(xxhash64(doc_id), height) * width + x)"
    return lookup_join(members, grids, ["hub"]).selectExpr(
        "hub",
        "doc_id",
        f"if(root = largest, {column_tiles}, array_union({column_tiles}, {row_tiles})) AS tiles",
    )


def _links(placed: DataFrame, criterion: SimilarityCriterion) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile.sort_by("doc_id"), criterion)

    return (
        placed.selectExpr(
            "hub", "explode(tiles) AS tile", "doc_id", f"{VALID_UTF8_TEXT} AS text"
        )
        .groupBy("hub", "tile")
        .applyInArrow(
            find_tile_edges, placed.selectExpr("doc_id", "doc_id AS root").schema
        )
    )


def _find_spanning_edges(tile: pa.Table, criterion: SimilarityCriterion) -> pa.Table:
    """Return edges linking the documents in a tile to the first document of their component."""
    chunks = iter_chunks(tile["text"].combine_chunks())
    shingle_sets = pa.concat_arrays([criterion.shingle_sets(chunk) for chunk in chunks])
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    overlaps = _count_shared_shingles(shingle_sets.values.to_numpy(), sizes)
    numerator, denominator = criterion.similarity.as_integer_ratio()
    adjacency = denominator * overlaps >= numerator * (
        sizes[:, None] + sizes - overlaps
    )

    indices = roots = np.arange(len(sizes))
    while True:
        min_roots = np.minimum(
            roots, np.where(adjacency, roots, len(indices)).min(axis=1)
        )
        if np.array_equal(min_roots, roots):
            break
        roots = min_roots[min_roots]
    ids = tile["doc_id"].to_numpy()
    return pa.table(
        {"doc_id": ids[roots != indices], "root": ids[roots[roots != indices]]}
    )


def _count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets by multiplying incidence matrices."""
    order = np.argsort(shingles)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_duplicate = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    num_columns = columns.max(initial=-1) + 1
    chunk_size = _MAX_MATRIX_CELLS // len(sizes)
    for start in range(0, num_columns, chunk_size):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sizes), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[set_indices[cells], columns[cells] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
