"""Identify languages with error-correcting output codes.

Every language has a codeword, and a logistic classifier over character n-grams predicts each bit.
Loss-weighted decoding (Escalera et al., TPAMI 2010) picks the codeword with the lowest loss,
weighting each bit by its training accuracy for that language. If another codeword scores almost as
well, the text is flagged as ambiguous.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from liftlog.llm.bags import NUM_BUCKETS, SparseFeatureMatrix, character_ngrams
from liftlog.llm.batches import (
    add_text_columns,
    iter_chunks,
    filter_by_text,
    strings_from_offsets,
    utf8_bytes,
)
from liftlog.llm.training import collect_sample, sigmoid, softmax
from liftlog.llm.words import build_byte_table

UNDETERMINED = "und"

_NGRAM_ORDERS = range(1, 5)
_LETTER_BYTE_TABLE = build_byte_table("[a-z]")
_EXHAUSTIVE_UP_TO, _RANDOM_CODES = 6, 200
_EPOCHS, _MIN_STEPS, _RATE = 4, 20_000, 2.0
_EXCERPT_WORDS = 8


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `code` and `trust` are (languages, bits); `weights` has a row per bit."""

    languages: np.ndarray
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, texts: pa.Array, min_margin: float) -> list[np.ndarray]:
        """Return each text's predicted language, its probability, and an ambiguity flag."""
        n_rows = len(texts)
        if not len(self.languages):
            return [
                np.full(n_rows, UNDETERMINED),
                np.zeros(n_rows),
                np.ones(n_rows, bool),
            ]
        logits = _extract_features(texts).dot(self.weights)
        loss = np.logaddexp(0, -logits) @ (self.trust * (self.code > 0)).T
        loss += np.logaddexp(0, logits) @ (self.trust * (self.code < 0)).T
        # Two codewords differ in about half their bits, so twice the mean loss is a log-odds.
        probabilities = softmax(-2 * loss)
        second_best, best = np.sort(np.column_stack([np.zeros(n_rows), probabilities]))[
            :, -2:
        ].T
        has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        return [
            np.where(
                has_letters, self.languages[probabilities.argmax(axis=1)], UNDETERMINED
            ),
            np.where(has_letters, best, 0.0),
            ~has_letters | (best - second_best < min_margin),
        ]


def fit_language_model(
    docs: DataFrame, max_rows: int = 4000, max_bytes: int = 16 << 20
) -> LanguageModel:
    """Train on a sample of documents with a `lang` label, capped at `max_rows` and `max_bytes`.

    Each document is used both in full and as a short excerpt, so the model also handles short texts.
    """
    sample = collect_sample(
        docs, docs.selectExpr("doc_id", "lang AS label"), max_rows, max_bytes
    )
    languages, targets = np.unique(sample.labels.astype(str), return_inverse=True)
    rng = np.random.default_rng(0)
    code = build_codewords(len(languages))
    excerpts = pa.array(
        [_sample_excerpt(text.as_py(), rng) for text in sample.texts], pa.string()
    )
    examples = [
        row
        for texts in (*iter_chunks(sample.texts), *iter_chunks(excerpts))
        for row in _extract_features(texts).rows()
    ]
    targets = np.tile(targets, 2)
    weights = _fit_bit_classifiers(examples, code[targets], rng)

    n_correct = np.ones_like(code)
    for (buckets, values), target in zip(examples, targets):
        n_correct[target] += code[target] * (values @ weights[buckets]) > 0
    return LanguageModel(
        languages, code, weights.T.copy(), n_correct / n_correct.sum(1, keepdims=True)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Add lang_pred, score (its probability) and ambiguous (top-two margin below `min_margin`).

    A text that is null or has no letters is `und`, with score 0, and ambiguous; so is every text
    if the model was trained on no languages. Ties go to the first language by name. Each row is
    scored independently on its full text. Existing columns are preserved unless they share a name
    with an output column. Empty input returns an empty result.
    """
    schema = "lang_pred STRING, score DOUBLE, ambiguous BOOLEAN"
    return add_text_columns(
        docs, lambda texts: model.predict(texts, min_margin), schema
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Drop the rows that `identify_languages` flags as ambiguous, leaving columns unchanged."""
    return filter_by_text(docs, lambda texts: ~model.predict(texts, min_margin)[-1])


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix: exhaustive for a few languages, otherwise the best random code."""
    if n_languages < 2:
        return np.ones((n_languages, 1))
    if n_languages <= _EXHAUSTIVE_UP_TO:
        splits = np.arange(1, 1 << n_languages - 1)
        return 2.0 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    shape = (n_languages, math.ceil(10 * math.log2(n_languages)))
    candidates = (rng.choice([-1.0, 1.0], shape) for _ in range(_RANDOM_CODES))
    pairs = np.triu_indices(n_languages, 1)
    return min(candidates, key=lambda code: (code @ code.T)[pairs].max())


def _extract_features(texts: pa.Array) -> SparseFeatureMatrix:
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    letters = strings_from_offsets(
        data.tobytes().translate(_LETTER_BYTE_TABLE), offsets
    )
    features = SparseFeatureMatrix(character_ngrams(letters, _NGRAM_ORDERS), len(texts))
    features.values = np.sqrt(features.values)
    features.normalise(2)
    return features


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    start = rng.integers(max(len(words), 1))
    return " ".join(words[start : start + 1 + rng.integers(_EXCERPT_WORDS)])


def _fit_bit_classifiers(
    examples: list, bits: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fit one logistic regression per bit in a shared stochastic gradient descent loop."""
    weights = np.zeros((NUM_BUCKETS, bits.shape[1]), np.float32)
    n_steps = max(_EPOCHS * len(examples), _MIN_STEPS) if examples else 0
    for step, index in enumerate(rng.permutation(n_steps)):
        (buckets, values), targets = (
            examples[index % len(examples)],
            bits[index % len(examples)],
        )
        active_weights = weights.take(buckets, axis=0)
        update = (
            _RATE
            * (1 - step / n_steps)
            * targets
            * sigmoid(-targets * (values @ active_weights))
        )
        weights[buckets] = active_weights + np.outer(values, update.astype(np.float32))
    return weights
