"""Score quality with supervised subword embeddings (Joulin et al., EACL 2017).

Words and character n-grams are hashed to learned embeddings, which are mean-pooled per document
and passed through a softmax layer. Mean pooling loses text length and repetition, so two marker
features are embedded as well: one at the end of every text, and one for each repeated word
bigram.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftlog.llm.bags import NUM_BUCKETS, SparseFeatureMatrix, character_ngrams
from liftlog.llm.batches import add_text_columns, iter_chunks, list_parent_indices
from liftlog.llm.training import TrainingSample, collect_sample, softmax
from liftlog.llm.words import CASE_PRESERVING_TABLE, Words, deduplicate_lists

_NGRAM_ORDERS = range(2, 5)
_MIN_STEPS = 5000
_END_MARKER, _REPEAT_MARKER = 0, 1
# Gives a marker the same weight in the mean as a typical word with all its n-grams.
_MARKER_WEIGHT = 20


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, plus a softmax output layer for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    dimensions: int = 16,
    epochs: int = 4,
    rate: float = 0.5,
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
) -> QualityModel:
    """Train on `labels` (doc_id, label 0 or 1), sampling at most `max_rows` texts and `max_bytes`.

    Other labels are ignored. With only one class, all predictions favour it; with no labelled
    documents, every score is 0.5.
    """
    sample = collect_sample(docs, labels.filter("label IN (0, 1)"), max_rows, max_bytes)
    return _fit_sgd(sample, dimensions, epochs, rate)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if score >= 0.5).

    Null text is scored as an empty string. Rows are scored independently, without truncation.
    Existing `score` and `predicted` columns are overwritten; others are preserved. Empty input
    returns an empty DataFrame.
    """
    # The output layer is linear, so apply it before pooling to reduce the data sent to tasks.
    projected = (model.embeddings @ model.output).T.copy()
    bias = model.bias

    def predict(texts: pa.Array) -> list[np.ndarray]:
        scores = softmax(_extract_features(texts).dot(projected) + bias)[:, 1]
        return [scores, (scores >= 0.5).astype(np.int32)]

    return add_text_columns(docs, predict, "score DOUBLE, predicted INT")


def _extract_features(texts: pa.Array) -> SparseFeatureMatrix:
    words = Words(texts, CASE_PRESERVING_TABLE)
    row_indices = np.arange(len(texts))
    bigrams, offsets = words.shingles(2)
    repeat_counts = np.diff(offsets) - np.diff(deduplicate_lists(bigrams, offsets)[1])
    features = [
        (
            list_parent_indices(words.offsets),
            (words.fingerprints() % NUM_BUCKETS).astype(np.int64),
        ),
        (np.repeat(row_indices, repeat_counts), _REPEAT_MARKER),
        (row_indices, _END_MARKER),
    ]
    matrix = SparseFeatureMatrix(
        chain(features, character_ngrams(texts, _NGRAM_ORDERS)), len(texts)
    )
    matrix.values[matrix.buckets <= _REPEAT_MARKER] *= _MARKER_WEIGHT
    matrix.normalise(1)
    return matrix


def _fit_sgd(
    sample: TrainingSample, dimensions: int, epochs: int, rate: float
) -> QualityModel:
    """Minimise cross-entropy loss with stochastic gradient descent, one document per step.

    Each embedding has its own learning rate, as in AdaGrad. Otherwise n-grams common to all texts
    would dominate the updates, and the discriminative ones would barely change.
    """
    rng = np.random.default_rng(0)
    feature_rows = (
        row
        for texts in iter_chunks(sample.texts)
        for row in _extract_features(texts).rows()
    )
    examples = list(zip(feature_rows, np.eye(2)[sample.labels.astype(int)]))
    embeddings = np.zeros((NUM_BUCKETS, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2)
    grad_sq_sums = np.full(NUM_BUCKETS, 1e-6, np.float32)
    layer_grad_sq_sum = 1.0

    for index in rng.permutation(
        max(epochs * len(examples), _MIN_STEPS) if examples else 0
    ):
        (buckets, weights), target = examples[index % len(examples)]
        vectors = embeddings.take(buckets, axis=0)
        mean = weights @ vectors
        error = (softmax(mean @ output + bias) - target).astype(np.float32)
        gradient = output @ error

        grad_sq_sums[buckets] = updated_sums = grad_sq_sums[buckets] + weights**2 * (
            gradient @ gradient
        )
        embeddings[buckets] = vectors - np.outer(
            rate * weights / np.sqrt(updated_sums), gradient
        )
        layer_grad_sq_sum += (1 + mean @ mean) * (error @ error)
        output -= rate / np.sqrt(layer_grad_sq_sum) * np.outer(mean, error)
        bias -= rate / np.sqrt(layer_grad_sq_sum) * error

    # Sampling balances the classes, so adjust the bias to restore the original class priors.
    for label in np.unique(sample.labels):
        bias[int(label)] += np.log(sample.weights[sample.labels == label][0])
    return QualityModel(embeddings, output, bias)
