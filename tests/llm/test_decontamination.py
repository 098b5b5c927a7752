"""Test contamination detection against a brute-force sliding-window search. Texts are synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from liftlog.llm import decontamination
from liftlog.llm.decontamination import drop_contaminated, find_contamination
from liftlog.llm.jobs import benchmark_overlap
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import read_table_rows, collect_tuples

BENCHMARK = "item_id BIGINT, text STRING"


def words_of(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def ngrams(words, length):
    return [words[start : start + length] for start in range(len(words) - length + 1)]


def meets_containment(span, window, containment):
    window_shingles, span_shingles = (
        ngrams(words, min(3, len(window))) for words in (window, span)
    )
    slack = len(window_shingles) - math.ceil(containment * len(window_shingles))
    matches = (
        shingle in span_shingles[max(0, k - slack) : k + slack + 1]
        for k, shingle in enumerate(window_shingles)
    )
    return sum(matches) >= len(window_shingles) - slack


@pytest.mark.parametrize(
    ("containment", "filter_words"), [(1.0, 2**21), (0.5, 2**21), (1.0, 1)]
)
def test_matches_brute_force_window_search(
    spark, monkeypatch, containment, filter_words
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", filter_words)
    rng = random.Random(7)
    parts = ["a ", "B, ", "b-", "é\n", "7_", "c ", "d "]
    items = ["".join(rng.choices(parts, k=size)) for size in (4, 5, 6, 7, 12, 20)]
    items += ["Rare", "c É", "?!", None]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(150)]
    texts += [
        f"{prefix}{item}{suffix}"
        for item in items
        for prefix in ("", "a ")
        for suffix in "x "
    ]
    texts += EDGE_CASE_TEXTS

    benchmark = table(spark, list(enumerate(items)) * 2, BENCHMARK)
    actual = collect_by_id(
        find_contamination(make_documents(spark, texts), benchmark, 6, containment)
    )
    for doc_id, words in enumerate(map(words_of, texts)):
        matches = [
            (item_id, range(start, start + len(window)))
            for item_id, item in enumerate(map(words_of, items))
            for window in (ngrams(item, min(6, len(item))) if item else [])
            for start, span in enumerate(ngrams(words, len(window)))
            if meets_containment(span, window, containment)
        ]
        matched_positions = sorted(
            {pos for _, positions in matches for pos in positions}
        )
        item_ids = sorted({item_id for item_id, _ in matches})
        assert actual[doc_id][1:] == (
            len(words),
            matched_positions,
            item_ids,
            bool(matches),
        ), texts[doc_id]


def test_whole_item_matching_tolerates_small_edits(spark):
    words = generate_text("item", 60).split()
    edited_item = " ".join([*words[:20], "new", *words[20:40], *words[41:]])
    texts = [
        f"{generate_text(n, 30)} {part}"
        for n, part in enumerate([edited_item, " ".join(words[:30])])
    ]
    benchmark = table(spark, [(1, " ".join(words))], BENCHMARK)
    actual = find_contamination(
        make_documents(spark, texts), benchmark, window=None, containment=0.8
    )
    assert collect_tuples(actual, "doc_id", "items") == [(0, [1]), (1, [])]


def test_sample_document_overlap_matches_reference(spark, sample_folder):
    item_ids_by_ngram = defaultdict(set)
    for item in read_table_rows(sample_folder, "benchmark"):
        for window in ngrams(words_of(item["text"]), 10):
            item_ids_by_ngram[window].add(str(item["item_id"]))
    actual = collect_by_id(benchmark_overlap(spark, sample_folder))
    assert any(row.contaminated for row in actual.values())
    for doc in read_table_rows(sample_folder, "documents"):
        words = words_of(doc["text"])
        matches = {
            start: item_ids_by_ngram[ngram]
            for start, ngram in enumerate(ngrams(words, 10))
            if ngram in item_ids_by_ngram
        }
        matched_positions = {start + k for start in matches for k in range(10)}
        item_ids = set().union(*matches.values())
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected = (
            len(words),
            len(matched_positions),
            len(item_ids),
            digest,
            bool(matches),
        )
        assert actual[doc["doc_id"]][1:] == expected


def test_handles_edge_case_rows_and_empty_tables(spark):
    item = generate_text("item", 12, "bb")
    rows = [
        (1, f"{generate_text(1, 300_000)} {item.title()}"),
        (2, "clean"),
        (2, "clean"),
        (None, item),
    ]
    docs = table(
        spark, [(*row, None, None, None) for row in [*rows, (3, None)]], DOCUMENTS
    )
    docs = with_conflicting_columns(docs, "contaminated", "n_words")
    benchmark = table(spark, [(None, item.title())], BENCHMARK)
    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.columns == docs.columns and collect_tuples(
        decontaminated, "doc_id"
    ) == [(2,), (3,)]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
