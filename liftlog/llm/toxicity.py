"""Score toxicity with gradient-boosted trees over a few dense features and isotonic calibration.

The features are lexicon term densities, the proximity of those terms to a second-person pronoun,
and the rates of uppercase letters, punctuation and obfuscated words. The lexicon is also learned:
it contains the words and stems that occur mostly in toxic documents, in any language.

Scoring a document with a lexicon built from it causes target leakage. The training documents are
therefore split into folds, with near-duplicates in the same fold, and each fold's features use a
lexicon built from the other folds. Calibration likewise uses only out-of-fold predictions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from liftlog.functions import exprs
from liftlog.llm.batches import (
    add_text_columns,
    reduce_lists,
    strings_from_offsets,
    utf8_bytes,
)
from liftlog.llm.boosting import (
    Calibration,
    GradientBoostedTrees,
    fit_boosted_trees,
    fit_isotonic,
)
from liftlog.llm.training import class_weights, sample_documents
from liftlog.llm.words import Words, deduplicate_lists
from liftlog.operators.keyed import top_per_key
from liftlog.sources.filesystem import unique_path
from liftlog.sources.scratch import temporary_folder, write_table

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves you're u ur "
    "du dich dir dein deine ihr euch euer "
    "tu toi ton tes vous votre "
    "tú tus usted ustedes vosotros"
).split()

# Maps leetspeak digits and symbols to the letters they stand for.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*._]+\pL"
_STEM_LENGTHS = (4, 5, 6, 7)
_NUM_FOLDS = 5
_MIN_PRECISION = 0.5
_WEAK_EVIDENCE, _STRONG_EVIDENCE = 4.0, 10.0
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class Lexicon:
    """Words and stems (`stem*`), with their toxic-class precision and log-likelihood ratio."""

    terms: pa.Array
    precision: np.ndarray
    evidence: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    forest: GradientBoostedTrees
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 16_000, max_terms: int = 50_000
) -> ToxicityModel:
    """Train on `labels` (doc_id, label 0 or 1), sampling at most `max_rows` documents.

    The texts stay on the executors. Only up to `max_terms` lexicon entries and the sample's
    features are collected to the driver. Other labels are ignored. With only one class, the model
    always predicts it; with no labelled documents, it predicts 0.
    """
    with temporary_folder(docs.sparkSession, "toxicity") as temp_dir:
        sample_df = sample_documents(docs, labels.filter("label IN (0, 1)"), max_rows)
        # Near-duplicates usually share a MinHash key. Keep one per key and label to avoid overcounting.
        sample_df = add_text_columns(sample_df, _compute_minhash_keys, "family BIGINT")
        sample_df = top_per_key(sample_df, ["family", "label"], ["doc_id"])
        sample_df = sample_df.selectExpr("*", f"pmod(family, {_NUM_FOLDS}) AS fold")
        sample_df = write_table(sample_df, unique_path(temp_dir, "sample"))
        *fold_lexicons, lexicon = _mine_lexicons(sample_df, max_terms)
        extract_features = partial(_features_by_fold, lexicons=fold_lexicons)
        feature_table = (
            add_text_columns(
                sample_df,
                extract_features,
                "by_fold ARRAY<ARRAY<DOUBLE>>",
                _CHUNK_BYTES,
            )
            .selectExpr(
                "doc_id", "label", "class_size", "fold", "by_fold[fold] AS features"
            )
            .toArrow()
            .sort_by("doc_id")
        )

    features = np.array(feature_table["features"].to_pylist())
    targets = feature_table["label"].to_numpy()
    folds = feature_table["fold"].to_numpy()
    oof_logits = np.zeros(len(features))
    for fold in np.unique(folds):
        holdout = folds == fold
        oof_logits[holdout] = fit_boosted_trees(
            features[~holdout], targets[~holdout]
        ).logits(features[holdout])
    calibration = fit_isotonic(oof_logits, targets, class_weights(feature_table))
    return ToxicityModel(lexicon, fit_boosted_trees(features, targets), calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if score >= 0.5).

    Null text is scored as an empty string. Rows are scored independently, without truncation.
    Existing `score` and `predicted` columns are overwritten; others are preserved. Empty input
    returns an empty DataFrame.
    """

    def predict(texts: pa.Array) -> list[np.ndarray]:
        scores = model.calibration(
            model.forest.logits(TokenizedTexts(texts).features(model.lexicon))
        )
        return [scores, (scores >= 0.5).astype(np.int32)]

    return add_text_columns(docs, predict, "score DOUBLE, predicted INT", _CHUNK_BYTES)


class TokenizedTexts:
    """A batch of texts as dictionary-encoded words, so each distinct word is processed once."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts)
        tokens = strings_from_offsets(
            words.data, np.append(words.starts, len(words.data))
        )
        tokens = pc.ascii_trim(tokens, string.punctuation + " ").dictionary_encode()
        self._offsets = words.offsets
        self._words = tokens.indices.to_numpy()
        self._lengths = np.maximum(words.counts, 1)

        data, offsets = utf8_bytes(pc.utf8_lower(tokens.dictionary))
        normalised = strings_from_offsets(
            data.tobytes().translate(_LEETSPEAK_TABLE), offsets
        )
        stems = (
            pc.utf8_slice_codeunits(normalised, 0, length) for length in _STEM_LENGTHS
        )
        self._terms = [
            normalised,
            *(pc.binary_join_element_wise(stem, "*", "") for stem in stems),
        ]
        self._pronouns = self._where(pc.is_in(normalised, pa.array(SECOND_PERSON)))
        self._obfuscated = self._where(
            pc.match_substring_regex(tokens.dictionary, _OBFUSCATION_PATTERN)
        )
        self._style = {
            "words": words.counts,
            "second_person": self._total(self._pronouns) / self._lengths,
            "obfuscation": self._total(self._obfuscated) / self._lengths,
            "capitals": _byte_rate(texts, string.ascii_uppercase),
            "punctuation": _byte_rate(texts, string.punctuation),
            "exclamation": _byte_rate(texts, "!?"),
        }

    def measures(self, lexicon: Lexicon) -> dict[str, np.ndarray]:
        """Return the dense features keyed by name, with one value per text."""
        term_indices = pc.index_in(
            pa.chunked_array(self._terms), lexicon.terms
        ).fill_null(-1)
        term_indices = term_indices.to_numpy().reshape(len(self._terms), -1)
        hits = self._where(term_indices.max(axis=0) >= 0)
        term_indices = term_indices[:, self._words[hits]]
        precision = np.append(lexicon.precision, 0)[term_indices].max(axis=0)
        evidence = np.append(lexicon.evidence, 0)[term_indices].max(axis=0)
        strong_hits = hits[evidence >= _STRONG_EVIDENCE]
        return {
            "top_precision": self._largest(hits, precision),
            "top_evidence": self._largest(hits, evidence),
            "strong_hits": self._total(strong_hits),
            "strong_density": self._total(strong_hits) / self._lengths,
            "density": self._total(hits) / self._lengths,
            "obfuscated_hits": self._total(np.intersect1d(hits, self._obfuscated)),
            "second_person_proximity": self._largest(
                hits, self._nearness_to_pronoun(hits)
            ),
            **self._style,
        }

    def features(self, lexicon: Lexicon) -> np.ndarray:
        return np.column_stack(list(self.measures(lexicon).values()))

    def distinct_terms(self) -> pa.Array:
        """Return the distinct words and stems of each text."""
        terms = pa.concat_arrays(self._terms).dictionary_encode()
        term_ids = (
            terms.indices.to_numpy()
            .reshape(len(self._terms), -1)
            .T[self._words]
            .ravel()
        )
        distinct_ids, offsets = deduplicate_lists(
            term_ids, self._offsets * len(self._terms)
        )
        return pa.ListArray.from_arrays(offsets, terms.dictionary.take(distinct_ids))

    def _where(self, vocab_mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(vocab_mask)[self._words])

    def _rows(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, "right") - 1

    def _total(self, positions: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows(positions), minlength=len(self._lengths))

    def _largest(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(self._lengths))
        np.maximum.at(result, self._rows(positions), values)
        return result

    def _nearness_to_pronoun(self, positions: np.ndarray) -> np.ndarray:
        """Return the inverse word distance to the nearest pronoun in the same text, or 0 if none."""
        pronouns = np.concatenate([[-1], self._pronouns, [len(self._words)]])
        next_indices = np.searchsorted(pronouns, positions)
        neighbours = np.array([pronouns[next_indices - 1], pronouns[next_indices]])
        in_same_text = self._rows(neighbours) == self._rows(positions)
        return (in_same_text / np.maximum(np.abs(neighbours - positions), 1)).max(
            axis=0
        )


def _byte_rate(texts: pa.Array, characters: str) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    mask = data.tobytes().translate(
        bytes(chr(byte) in characters for byte in range(256))
    )
    counts = np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets)
    )
    return counts / np.maximum(np.diff(offsets), 1)


def _compute_minhash_keys(texts: pa.Array) -> list[np.ndarray]:
    return [reduce_lists(np.minimum, *Words(texts).shingles(5)).view(np.int64)]


def _features_by_fold(texts: pa.Array, lexicons: Sequence[Lexicon]) -> list:
    tokenized = TokenizedTexts(texts)
    return [
        np.stack([tokenized.features(lexicon) for lexicon in lexicons], axis=1).tolist()
    ]


def _mine_lexicons(sample_df: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon for the full sample."""
    count_exprs = (
        f"count_if(label = {label} AND fold = {n})"
        for label in (0, 1)
        for n in range(_NUM_FOLDS)
    )
    agg_expr = f"array({', '.join(count_exprs)}) AS tally"
    totals = np.reshape(sample_df.selectExpr(agg_expr).first().tally, (2, _NUM_FOLDS))
    toxic_prior = (totals[1].sum() + 1) / (totals.sum() + 2)

    terms_df = add_text_columns(
        sample_df,
        lambda batch: [TokenizedTexts(batch).distinct_terms()],
        "terms ARRAY<STRING>",
    )
    term_stats = (
        terms_df.selectExpr("label", "fold", "explode(terms) AS term")
        .groupBy("term")
        .agg(*exprs(agg_expr, "count_if(label = 1) AS toxic", "count(*) AS uses"))
        .filter(f"toxic > 1 AND toxic > {toxic_prior} * uses")
        .orderBy(expr(f"(toxic - {toxic_prior} * uses) / sqrt(uses)").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = term_stats["term"].combine_chunks().cast(pa.string())
    counts = pc.list_flatten(term_stats["tally"]).to_numpy().reshape(-1, 2, _NUM_FOLDS)
    return [
        _build_lexicon(terms, counts @ fold_mask, totals @ fold_mask)
        for fold_mask in 1 - np.eye(_NUM_FOLDS + 1, _NUM_FOLDS)
    ]


def _build_lexicon(terms: pa.Array, counts: np.ndarray, totals: np.ndarray) -> Lexicon:
    """Select terms strongly associated with toxic documents, using a likelihood-ratio test."""
    prior = (totals + 1) / (totals.sum() + 2)
    doc_freq = counts.sum(axis=1, keepdims=True)
    evidence = (
        counts * np.log(np.maximum(counts, 1) / (np.maximum(doc_freq, 1) * prior))
    ).sum(axis=1)
    precision = ((counts + prior) / (doc_freq + 1))[:, 1]
    mask = (precision >= prior[1] + _MIN_PRECISION * prior[0]) & (
        evidence >= _WEAK_EVIDENCE
    )
    return Lexicon(terms.filter(mask), precision[mask], evidence[mask])
