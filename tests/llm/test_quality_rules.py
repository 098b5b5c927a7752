"""Test quality metrics and per-host boilerplate removal. Texts are synthetic."""

import random
import re
from collections import Counter

from liftlog.llm.quality_rules import clean_documents, evaluate_quality
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(3)
    parts = ["a ", "b ", "A\t", "ab", "\n", "\n", "\r\n", "#|", "é😀 ", " ", "c d e "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 90))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(1, 49),
        generate_text(2, 50),
        generate_text(3, 120_000),
    ]
    actual = collect_by_id(evaluate_quality(make_documents(spark, texts)))
    assert [actual[n][1:7] for n in range(len(texts))] == [
        measures(text or "") for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in actual.values())


def test_removes_boilerplate_per_host_and_drops_documents_left_too_short(spark):
    banner = generate_text("banner", 60)
    texts = [f"{generate_text(n, 80)}\n\n Page {n}  of THE site" for n in range(41)]
    texts += [f"{banner}\n{generate_text(n, 10)}" for n in range(41, 52)]
    texts[0] = f"page 7 of the site\n{generate_text(0, 80)}\npage 8 of the site"
    docs = make_documents(spark, texts, source=lambda n: "other" if n == 40 else None)
    actual = collect_by_id(evaluate_quality(docs))
    assert [actual[n].removed_lines for n in (0, 1, 40, 41)] == [[0, 2], [2], [], [0]]
    assert {n for n, row in actual.items() if not row.kept} == set(range(41, 52))
    assert actual[41].depleted and actual[41].n_words_left == 10

    docs = with_conflicting_columns(docs, "kept", "removed_lines", "lines", "host")
    cleaned = clean_documents(docs)
    assert cleaned.columns == docs.columns
    rows = collect_by_id(cleaned)
    assert [rows[n].text for n in (0, 1, 40)] == [
        generate_text(0, 80),
        generate_text(1, 80) + "\n",
        texts[40],
    ]


def test_thresholds_are_exclusive_and_duplicates_count_once(spark):
    texts = [
        f"{generate_text(n, 80)}\n{'footer' if n < 10 or n >= 60 else ''}"
        for n in range(63)
    ]
    texts[30:60] = [generate_text("copy", 80)] * 30
    actual = collect_by_id(
        evaluate_quality(make_documents(spark, texts, source=lambda n: str(n >= 60)))
    )
    assert {n for n, row in actual.items() if row.removed_lines} == {60, 61, 62}
    assert all(row.kept for row in actual.values())


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    rows = [
        (1, "short"),
        (1, generate_text(1, 60)),
        (1, generate_text(1, 60)),
        (None, generate_text(2, 60)),
    ]
    docs = table(spark, [(*row, None, None, None) for row in rows], DOCUMENTS)
    (actual,) = evaluate_quality(docs).collect()
    assert (actual.doc_id, actual.n_words, actual.kept) == (1, 60, True)
    assert clean_documents(docs.limit(0)).isEmpty()
