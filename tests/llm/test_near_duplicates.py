"""Test near-duplicate clustering against an all-pairs comparison. Texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from liftlog.llm import verification
from liftlog.llm.documents import BROADCAST_ROWS_SETTING
from liftlog.llm.jobs import duplicate_classes
from liftlog.llm.near_duplicates import (
    _compute_minhash_sketch,
    drop_near_duplicates,
    half_keys_needed,
    near_duplicates,
)
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import read_table_rows, collect_tuples


def brute_force_clusters(texts, threshold_pct):
    words = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {b" ".join(w[start : start + 5]) for start in range(max(len(w) - 4, bool(w)))}
        for w in words
    ]
    roots = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted([len(left), len(right)])
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and roots[i] != roots[j]
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_pct * (
                min_size + max_size - intersection_size
            ):
                min_root, max_root = sorted([roots[i], roots[j]])
                roots = [min_root if root == max_root else root for root in roots]
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)]


def make_near_duplicate_texts():
    """Generate near-threshold clusters, a transitive chain, shared boilerplate and short texts."""
    rng = random.Random(6)
    base = generate_text("base", 140)
    template = generate_text("template", 150)
    chain = generate_text("chain", 400).split()
    texts = [
        replace_words(base, *rng.sample(range(140), 1 + n % 3), mark=n)
        for n in range(150)
    ]
    texts += [
        replace_words(generate_text("gone", 140), *rng.sample(range(40), 2), mark=n)
        for n in range(90)
    ]
    texts += [
        f"{template} {generate_text(n // 2, 5 + n // 2)} end{n}" for n in range(100)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "One two",
        "one\tTWO ",
        "two one",
        "Émile",
        "émile",
        base.upper(),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "block_size"), [(85, 256), (85, 8), (80, 8)])
def test_clusters_match_brute_force(spark, percent, block_size):
    texts = make_near_duplicate_texts()
    actual = near_duplicates(
        make_documents(spark, texts), percent / 100, block_size=block_size
    )
    assert collect_tuples(actual) == brute_force_clusters(texts, percent)


def test_sample_document_clusters_match_brute_force(spark, sample_folder):
    docs = sorted(
        read_table_rows(sample_folder, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected = brute_force_clusters([doc["text"] for doc in docs], 85)
    assert collect_tuples(duplicate_classes(spark, sample_folder)) == expected


def test_similarity_threshold_is_inclusive(spark):
    texts = []
    for n in range(600):
        words = [f"w{n}x{k}" for k in range(104)]
        texts += [" ".join(words), " ".join(words[: 89 - n % 2])]
    duplicates = near_duplicates(make_documents(spark, texts), 0.85).filter("NOT kept")
    assert collect_tuples(duplicates, "doc_id") == [(n,) for n in range(1, 1200, 4)]


def test_half_key_collisions_match_binomial_mean_and_variance():
    assert (half_keys_needed(0.8, 1e-6), half_keys_needed(0.85, 1e-6)) == (24, 19)
    texts = [
        " ".join(f"w{n}x{k}" for k in range(size))
        for n in range(2000)
        for size in (104, 89)
    ]
    half_keys = np.array(
        _compute_minhash_sketch(pa.array(texts), 5, 18)[-1].to_pylist()
    )
    collisions = (half_keys[::2] == half_keys[1::2]).sum(axis=1)
    collision_prob = 0.85**3
    assert collisions.mean() == pytest.approx(18 * collision_prob, rel=0.02)
    assert collisions.var() == pytest.approx(
        18 * collision_prob * (1 - collision_prob), rel=0.1
    )


def test_large_duplicate_and_boilerplate_groups_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    tile_assignment_counts = []
    original_links = verification._links

    def spy_links(df, *args):
        tile_assignment_counts.append(df.selectExpr("sum(size(tiles))").first()[0])
        return original_links(df, *args)

    monkeypatch.setattr(verification, "_links", spy_links)
    base = generate_text("base", 300)
    template = generate_text("template", 100)
    texts = [replace_words(base, n % 300, mark=n) for n in range(1500)] + [base] * 500
    texts += [f"{template} own{n} {generate_text(n, 12 + n % 30)}" for n in range(1500)]
    actual = near_duplicates(make_documents(spark, texts), 0.85, block_size=16)
    assert actual.filter("kept").count() == 1501
    assert sum(tile_assignment_counts) < 12 * len(texts)


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_keeps_one_row_per_cluster_and_preserves_columns(
    spark, with_settings, broadcast_rows
):
    with_settings({BROADCAST_ROWS_SETTING: broadcast_rows})
    long_text = generate_text(1, 200_000)
    rows = [
        (-5, long_text),
        (-5, long_text),
        (2, replace_words(long_text, 9)),
        (3, None),
        (3, "text"),
        (None, "lost"),
    ]
    docs = table(spark, [(*row, None, None, None) for row in rows], DOCUMENTS)
    docs = with_conflicting_columns(docs, "kept", "halves", "component_id")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_tuples(deduplicated, "doc_id", "text", "kept") == [
        (-5, long_text, "mine"),
        (3, "text", "mine"),
    ]


def test_handles_empty_input(spark):
    assert near_duplicates(make_documents(spark, [])).isEmpty()
