"""Cluster near-duplicates using MinHash LSH with tensored banding.

A document gets m half keys of three minhashes each, and every pair of them is the key of one hash
table (Sundaram et al., VLDB 2013). So 3m minhashes serve m(m-1)/2 tables with six-hash keys: at a
threshold of 0.8, that is 72 minhashes instead of 1,656.

Documents with identical shingle sets are deduplicated first. One document per bucket is then
selected as its hub, and buckets with the same hub form a candidate group, so a pair that collides
in many tables is not compared once per table. `liftlog.llm.verification` verifies the pairs within
each candidate group.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.llm.batches import add_text_columns, reduce_lists
from liftlog.llm.documents import deduplicate_by_id, join_by_id
from liftlog.llm.verification import SimilarityCriterion, verified_components
from liftlog.llm.words import Words, deduplicate_lists, mix64, hash_multipliers
from liftlog.operators.keyed import lookup_join
from liftlog.sources.filesystem import unique_path
from liftlog.sources.scratch import materialize, temporary_folder, write_table

_HALF_KEY_HASHES = 3
_SKETCH_SCHEMA = (
    "n_shingles BIGINT, set_sum BIGINT, set_check BIGINT, halves ARRAY<BIGINT>"
)


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    miss_rate: float = 1e-6,
    block_size: int = 256,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (lowest id in the cluster) and kept per document.

    Two documents match if the Jaccard similarity of their sets of `width`-word shingles is at
    least `threshold`. Words are split on ASCII whitespace, A-Z is lower-cased, and shingles are
    compared as 64-bit fingerprints. Every match is verified on the full sets. The false negative
    rate is below `miss_rate` for pairs exactly at the threshold, and far lower for more similar
    pairs. `block_size` caps the documents a task compares at once; it does not limit the matches.

    A text shorter than `width` words is one shingle. A text that is null or has no words never
    matches. Rows are deduplicated by id, keeping the longest text; rows with a null id and other
    columns are ignored. Empty input returns an empty result.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    compute_sketch = partial(
        _compute_minhash_sketch,
        width=width,
        halves=half_keys_needed(threshold, miss_rate),
    )
    fingerprint_columns = ["n_shingles", "set_sum", "set_check"]

    with temporary_folder(docs.sparkSession, "near-duplicates") as temp_dir:

        def checkpoint(df: DataFrame) -> DataFrame:
            return write_table(df, unique_path(temp_dir, "table"))

        sketches = checkpoint(
            add_text_columns(texts, compute_sketch, _SKETCH_SCHEMA).drop("text")
        )
        unique_sketches = checkpoint(
            sketches.filter("n_shingles > 0")
            .groupBy(*fingerprint_columns)
            .agg(*exprs("min(doc_id) AS doc_id", "first(halves) AS halves"))
        )
        candidates = checkpoint(
            _build_candidate_groups(checkpoint(_find_shared_half_keys(unique_sketches)))
        )
        criterion = SimilarityCriterion(
            width, Fraction(threshold).limit_denominator(10_000)
        )
        roots = verified_components(
            candidates, texts, criterion, block_size, checkpoint
        )

        components = unique_sketches.join(roots, "doc_id", "left").selectExpr(
            *fingerprint_columns, "coalesce(root, doc_id) AS root"
        )
        result = (
            lookup_join(sketches, components, fingerprint_columns, "left")
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"
            )
            .selectExpr("*", "doc_id = component_id AS kept")
        )
        return materialize(result, "duplicate-classes")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document that `near_duplicates` selects per cluster, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        near_duplicates(docs, threshold, width).filter("NOT kept").select("doc_id")
    )
    return join_by_id(docs, duplicate_ids, "anti")


def half_keys_needed(threshold: float, miss_rate: float) -> int:
    """Return the fewest half keys for a pair at the threshold to share two, within `miss_rate`."""
    p_match = threshold**_HALF_KEY_HASHES
    return next(
        m
        for m in count(2)
        if (1 - p_match) ** (m - 1) * (1 - p_match + m * p_match) <= miss_rate
    )


def _compute_minhash_sketch(texts: pa.Array, width: int, halves: int) -> list:
    shingles, offsets = deduplicate_lists(*Words(texts).shingles(width))
    keys = np.zeros((halves, len(texts)), np.uint64)
    for key, multipliers in zip(
        keys, hash_multipliers(halves * _HALF_KEY_HASHES, 2).reshape(halves, -1)
    ):
        for multiplier in multipliers:
            key[:] = mix64(
                key + reduce_lists(np.minimum, shingles * multiplier, offsets)
            )
    return [
        np.diff(offsets),
        reduce_lists(np.add, shingles, offsets).view(np.int64),
        reduce_lists(np.add, mix64(shingles), offsets).view(np.int64),
        pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * halves, keys.T.ravel().view(np.int64)
        ),
    ]


def _find_shared_half_keys(sketches: DataFrame) -> DataFrame:
    """Return the half keys each document shares with others. Only these can cause a collision."""
    half_keys = sketches.selectExpr("doc_id", "n_shingles", "explode(halves) AS half")
    shared_keys = half_keys.groupBy("half").count().filter("count > 1").select("half")
    return (
        lookup_join(half_keys, shared_keys, ["half"])
        .groupBy("doc_id", "n_shingles")
        .agg(*exprs("sort_array(collect_list(half)) AS halves"))
        .filter("size(halves) > 1")
    )


def _build_candidate_groups(shared_keys: DataFrame) -> DataFrame:
    """Return (hub, doc_id, n_shingles) such that any two documents in a bucket share a hub.

    The hub is the member with the most shared half keys. It tends to be central to a duplicate
    cluster, and so to be the hub of most of that cluster's buckets.
    """
    bucket_keys = """flatten(transform(halves, (one, i) ->
        transform(slice(halves, i + 2, size(halves)), other -> xxhash64(one, other))))"""
    centrality = (
        "shiftleft(BIGINT(size(halves)), 48) | shiftrightunsigned(xxhash64(doc_id), 16)"
    )
    bucket_entries = shared_keys.selectExpr(
        "doc_id",
        "n_shingles",
        f"{centrality} AS centrality",
        f"explode({bucket_keys}) AS bucket",
    )
    hubs = (
        bucket_entries.groupBy("bucket")
        .agg(*exprs("max_by(doc_id, centrality) AS hub", "count(*) AS members"))
        .filter("members > 1")
    )
    return (
        lookup_join(bucket_entries, hubs, ["bucket"])
        .select("hub", "doc_id", "n_shingles")
        .distinct()
    )
