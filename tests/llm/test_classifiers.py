"""Test the toxicity, quality and language classifiers on held-out documents. Texts are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from liftlog.llm import jobs
from liftlog.llm.bags import SparseFeatureMatrix, character_ngrams
from liftlog.llm.boosting import fit_boosted_trees, fit_isotonic
from liftlog.llm.language import (
    build_codewords,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from liftlog.llm.quality_model import fit_quality, score_quality
from liftlog.llm.toxicity import Lexicon, TokenizedTexts, fit_toxicity, score_toxicity
from liftlog.llm.training import collect_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
    write_tables,
)
from tests.support.compare import read_table_rows, collect_tuples

LABELS = "doc_id BIGINT, label INT"
LANGUAGES = list(SYLLABLES)
BINARY_CLASSIFIERS = [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
HOLDOUT_CASES = [
    (jobs.toxicity_scores, "labels", "toxic", "predicted", 0, 5, 0.94),
    (jobs.quality_scores, "labels", "quality", "predicted", 1, 3, 0.97),
    (jobs.languages, "documents", "lang", "lang_pred", 2, 4, 0.98),
]


@pytest.mark.parametrize(
    ("job", "source", "truth", "guess", "fold", "folds", "least"), HOLDOUT_CASES
)
def test_holdout_accuracy_without_label_leakage(
    spark, sample_folder, tmp_path, job, source, truth, guess, fold, folds, least
):
    predictions = collect_by_id(job(spark, sample_folder))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % folds == fold)
        for n, row in predictions.items()
    )
    holdout_rows = [
        row
        for row in read_table_rows(sample_folder, source)
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]][guess] == row[truth] for row in holdout_rows]
        )
        >= least
    )

    tables = {
        name: jobs.read_table(spark, sample_folder, name)
        for name in ("documents", "labels")
    }
    mask_expr = f"if(doc_id IN ({', '.join(str(row['doc_id']) for row in holdout_rows)}), NULL, {truth})"
    tables[source] = tables[source].selectExpr(
        f"* EXCEPT ({truth})", f"{mask_expr} AS {truth}"
    )
    masked_folder = write_tables(
        tmp_path, **{name: df.repartition(3) for name, df in tables.items()}
    )
    for doc_id, row in collect_by_id(job(spark, masked_folder)).items():
        assert row.score == pytest.approx(predictions[doc_id].score, abs=1e-9)


def test_training_sample_is_bounded_balanced_and_weighted(spark):
    docs = make_documents(spark, [f"text {n:05d}" for n in range(2000)])
    rows = [(n, int(n % 10 == 0)) for n in range(2000)] + [(None, 1), (5, None), (7, 0)]
    labels = table(spark, rows, LABELS)
    sample = collect_sample(docs, labels, 200, 10**6)
    assert len(sample.texts) == 200 and 70 < sample.labels.sum() < 130
    assert sample.weights @ sample.labels == pytest.approx(200)
    assert collect_sample(docs, labels, 200, 505).texts == sample.texts[:50]


@pytest.mark.parametrize(("fit", "score"), BINARY_CLASSIFIERS)
def test_handles_edge_case_rows_and_missing_classes(spark, fit, score):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 200_000),
        *(generate_text(n, 30) for n in range(40)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "score", "label", "fold", "rank"
    )
    docs = docs.union(docs)
    for labels, expected in [
        ([(n, 1) for n in range(60)], {1}),
        ([(9, 0), (10, 7)], {0}),
    ]:
        model = fit(docs, table(spark, labels, LABELS))
        rows = score(docs, model).select("score", "predicted", "label").collect()
        assert (
            len(rows) == 2 * len(texts) and {row.predicted for row in rows} == expected
        )
        assert all(0 <= row.score <= 1 and row.label == "mine" for row in rows)
    untrained_model = fit(docs.limit(0), table(spark, [], LABELS))
    assert len(set(collect_tuples(score(docs, untrained_model), "score"))) == 1
    assert score(make_documents(spark, [None]), model).count() == 1
    assert score(docs.limit(0), model).isEmpty()


def test_ngram_counts_are_independent_of_batching_and_slicing(monkeypatch):
    monkeypatch.setattr("liftlog.llm.bags._SLICE", 7)
    texts = ["", "banana bandana", "é😀é😀é", "a"]

    def featurize(batch):
        return SparseFeatureMatrix(
            character_ngrams(pa.array(batch), range(2, 4)), len(batch)
        ).rows()

    for text, (buckets, counts) in zip(texts, featurize(texts)):
        expected_counts = Counter(
            f" {text}  "[start : start + n]
            for start in range(len(text) + 1)
            for n in (2, 3)
        )
        assert sorted(counts) == sorted(expected_counts.values())
        assert np.array_equal(featurize([text])[0], (buckets, counts))


def test_quality_generalises_to_repetition_of_unseen_words(spark):
    def make_low_quality_text(n, language):
        words = generate_text(n, 60, language).split()
        return " ".join(words[:3] * 20) if n % 4 == 1 else "!! ".join(words).upper()

    def make_corpus(language):
        return [
            (
                make_low_quality_text(n, language)
                if n % 2
                else generate_text(n, 60, language)
            )
            for n in range(200)
        ]

    labels = table(spark, [(n, 1 - n % 2) for n in range(400)], LABELS)
    model = fit_quality(
        make_documents(spark, make_corpus("aa") + make_corpus("bb")), labels
    )
    scored = score_quality(make_documents(spark, make_corpus("cc")), model)
    assert scored.filter("predicted = 1 - doc_id % 2").count() >= 190


def test_toxicity_detects_unseen_inflections_and_obfuscated_words(spark):
    # "grobl" is a placeholder for an insult.
    rng = random.Random(8)
    suffixes = ["", "er", "ing", "ish", "s"]
    texts = [
        generate_text(n, 60) + (n % 5 == 0) * f" grobl{rng.choice(suffixes)}"
        for n in range(500)
    ]
    labels = table(spark, [(n, int(n % 5 == 0)) for n in range(500)], LABELS)
    model = fit_toxicity(make_documents(spark, texts), labels)
    test_words = ["Groblest!", "gr0bl", "GROBL", "", "you", "grow"]
    unseen_texts = [f"{generate_text(word, 40)} {word}" for word in test_words] + [
        f"{generate_text(1, 50_000)} grobl"
    ]
    scored = collect_by_id(score_toxicity(make_documents(spark, unseen_texts), model))
    assert [row.predicted for row in scored.values()] == [1, 1, 1, 0, 0, 0, 1]


def test_toxicity_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["grobl"]), np.array([0.9]), np.array([20.0]))
    features = TokenizedTexts(
        pa.array(["You utter gr0bl!", "grobl", "you", ""])
    ).measures(lexicon)
    assert features["density"].tolist() == [1 / 3, 1, 0, 0]
    assert features["second_person_proximity"].tolist() == [0.5, 0, 0, 0]
    assert features["obfuscation"].tolist() == [1 / 3, 0, 0, 0]
    assert features["capitals"][0] == features["punctuation"][0] == 1 / 16


def test_boosted_trees_learn_xor_and_isotonic_fit_pools_adjacent_violators():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = fit_boosted_trees(features[:2000], labels[:2000])
    assert np.mean((model.logits(features[2000:]) > 0) == labels[2000:]) > 0.97
    calibrator = fit_isotonic(
        np.arange(4.0), np.array([0, 1, 0, 1]), np.array([1.0, 1, 3, 1])
    )
    assert calibrator(np.array([-9, 1.75, 9])).tolist() == [0, 0.25, 1]


@pytest.mark.parametrize(("languages", "distance"), [(2, 1), (4, 4), (6, 16), (40, 15)])
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = build_codewords(languages)
    hamming_distances = (codewords.shape[1] - codewords @ codewords.T) / 2
    assert hamming_distances[np.triu_indices(languages, 1)].min() >= distance


def test_language_identification_handles_edge_cases_and_ambiguity(spark):
    def get_language(n):
        return LANGUAGES[n % 3]

    labeled_docs = make_documents(
        spark, [generate_text(n, 40, get_language(n)) for n in range(90)], get_language
    )
    model = fit_language_model(labeled_docs)
    texts = [
        generate_text("a", 2, "bb").upper(),
        generate_text("b", 200_000, "cc"),
        "日本語の文章です",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "score", "ambiguous")
    predictions = collect_by_id(identify_languages(docs, model))
    assert [(predictions[n].lang_pred, predictions[n].ambiguous) for n in (0, 1)] == [
        ("bb", 0),
        ("cc", 0),
    ]
    assert predictions[2].ambiguous and predictions[2].lang_pred in LANGUAGES
    undetermined_ids = [
        n for n, row in predictions.items() if (row.lang_pred, row.score) == ("und", 0)
    ]
    assert undetermined_ids == [3, 4, 5, 7]

    identified = drop_unidentified(docs.union(docs), model)
    unambiguous = [(n, "mine") for n, row in predictions.items() if not row.ambiguous]
    assert identified.columns == docs.columns and collect_tuples(
        identified, "doc_id", "score"
    ) == sorted(unambiguous * 2)
    assert identify_languages(docs.limit(0), model).isEmpty()
    for training_docs, expected in [
        (labeled_docs.filter("lang = 'aa'"), "aa"),
        (docs, "und"),
    ]:
        assert (
            identify_languages(docs, fit_language_model(training_docs))
            .first()
            .lang_pred
            == expected
        )
