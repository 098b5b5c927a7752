"""Draw a bounded, deterministic sample for training a classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, octet_length

from liftlog.functions import exprs
from liftlog.llm.documents import VALID_UTF8_TEXT, deduplicate_by_id
from liftlog.sources.scratch import temporary_folder, write_table


@dataclass(frozen=True)
class TrainingSample:
    """Labelled texts in a deterministic order, weighted by their class's inverse sampling rate."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def in_fold(fold_index: int, num_folds: int) -> str:
    """Return a SQL predicate that selects one fold, based only on a hash of doc_id."""
    return f"crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % {num_folds} = {fold_index}"


def sample_documents(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` class-balanced rows of doc_id, text, label, class_size and rank.

    `labels` has doc_id and label. Documents are selected by a hash of their id, so the sample does
    not depend on partitioning. Those with no id, text or label, or conflicting labels, are excluded.
    """
    labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(*exprs("min(label) AS label", "max(label) AS last_label"))
        .filter("label = last_label")
    )
    class_sizes = (
        labels.groupBy("label").count().orderBy(desc("count"), "label").limit(max_rows)
    )
    # A uniform hash scaled by the class size approximates the document's rank within its class.
    rank_expr = "(xxhash64(doc_id) / pow(2, 64) + 0.5) * count"
    sampled_labels = (
        labels.join(broadcast(class_sizes), "label")
        .selectExpr("doc_id", "label", "count AS class_size", f"{rank_expr} AS rank")
        .orderBy("rank", "doc_id")
        .limit(max_rows)
    )
    return (
        deduplicate_by_id(docs.select("doc_id", "text"))
        .join(broadcast(sampled_labels), "doc_id")
        .filter("text != ''")
        .withColumn("text", expr(VALID_UTF8_TEXT))
    )


def collect_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> TrainingSample:
    """Collect untruncated texts from `sample_documents` in rank order, up to `max_bytes` in total."""
    sort_keys = [("rank", "ascending"), ("doc_id", "ascending")]
    with temporary_folder(docs.sparkSession, "sample") as temp_dir:
        sample_df = sample_documents(docs, labels, max_rows).withColumn(
            "size", octet_length("text")
        )
        sample_df = write_table(sample_df, temp_dir).filter(f"size <= {max_bytes}")
        ranks = sample_df.select("rank", "doc_id", "size").toArrow().sort_by(sort_keys)
        excluded_ranks = ranks["rank"].to_numpy()[
            np.cumsum(ranks["size"].to_numpy()) > max_bytes
        ]
        sample = sample_df.filter(
            col("rank") < float(excluded_ranks.min(initial=np.inf))
        ).toArrow()
    sample = sample.sort_by(sort_keys)
    return TrainingSample(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        class_weights(sample),
    )


def class_weights(sample: pa.Table) -> np.ndarray:
    """Return each row's weight: its class size divided by the rows sampled from that class."""
    labels = sample["label"].to_numpy()
    _, class_indices, sample_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    return sample["class_size"].to_numpy() / sample_counts[class_indices]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
