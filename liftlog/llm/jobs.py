"""Jobs that run each operator with its production settings on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) and
`benchmark` (item_id, text). The classifiers exclude one fold from training and mark its rows as
`held_out`, so their accuracy can be evaluated from the result.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from liftlog.llm.decontamination import find_contamination
from liftlog.llm.language import fit_language_model, identify_languages
from liftlog.llm.near_duplicates import near_duplicates
from liftlog.llm.packing import pack_documents
from liftlog.llm.pii import DETECTORS, find_pii, format_spans
from liftlog.llm.quality_model import fit_quality, score_quality
from liftlog.llm.quality_rules import evaluate_quality
from liftlog.llm.token_counts import count_tokens
from liftlog.llm.toxicity import fit_toxicity, score_toxicity
from liftlog.llm.training import in_fold
from liftlog.sources.folders import table_path

CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(read_table(spark, folder, "documents"), CONTEXT_TOKENS)


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates at a similarity of 0.85 and flag the lowest id in each cluster."""
    return near_duplicates(read_table(spark, folder, "documents"), threshold=0.85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being toxic, holding out a fifth of the labels."""
    docs, labels = _split(spark, folder, "toxic", in_fold(0, 5))
    return score_toxicity(docs, fit_toxicity(docs, labels)).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of good quality, holding out a third of the labels."""
    docs, labels = _split(spark, folder, "quality", in_fold(1, 3))
    return score_quality(docs, fit_quality(docs, labels)).drop("text")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents."""
    docs = read_table(spark, folder, "documents").selectExpr(
        "doc_id", f"{in_fold(2, 4)} AS held_out", "text", "lang"
    )
    return identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    ).drop("text", "lang")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""
    detections = find_pii(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    count_exprs = (
        f"BIGINT(size(filter(base, s -> s.kind = '{detector.kind}'))) AS n_{detector.kind}"
        for detector in DETECTORS
        if detector.base
    )
    return detections.selectExpr(
        "doc_id", "pii", "filter(pii, s -> s.base) AS base"
    ).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('pii')} AS spans",
    )


def token_counts(
    spark: SparkSession, folder: str, model_file: str | Path | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    docs = read_table(spark, folder, "documents").selectExpr(
        "doc_id", "BIGINT(coalesce(octet_length(text), 0)) AS n_bytes", "text"
    )
    return count_tokens(docs, model_file).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the words and items matched by ten-word benchmark windows for each document."""
    contamination = find_contamination(
        *(read_table(spark, folder, name) for name in ("documents", "benchmark"))
    )
    item_ids_expr = "array_join(sort_array(CAST(items AS ARRAY<STRING>)), ',')"
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "BIGINT(size(hit_words)) AS n_hit",
        "BIGINT(size(items)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, boilerplate lines, and whether it passes the rules."""
    results = evaluate_quality(read_table(spark, folder, "documents"))
    detail_columns = ("removed_lines", "n_words_left", "depleted")
    return results.selectExpr(
        *results.drop(*detail_columns).columns,
        "array_join(removed_lines, ',') AS removed_lines",
        "n_words_left",
        "depleted",
    )


def _split(
    spark: SparkSession, folder: str, label_column: str, holdout_expr: str
) -> tuple[DataFrame, ...]:
    """Return all documents with a `held_out` flag, and the training labels."""
    docs = read_table(spark, folder, "documents")
    train_labels = read_table(spark, folder, "labels").filter(f"NOT ({holdout_expr})")
    return (
        docs.selectExpr("doc_id", f"{holdout_expr} AS held_out", "text"),
        train_labels.selectExpr("doc_id", f"INT({label_column}) AS label"),
    )
