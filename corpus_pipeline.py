"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last return documents with their
original columns; the last returns their token positions in the packed sequences. Every result is
checkpointed to Parquet, so losing an executor recomputes at most part of one stage.

The first stage drops rows whose text is null or has no letters. The second drops rows with a null
id and deduplicates by id. Other columns pass through regardless of their names, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from liftlog.llm.decontamination import drop_contaminated
from liftlog.llm.jobs import CONTEXT_TOKENS, read_table
from liftlog.llm.language import drop_unidentified, fit_language_model
from liftlog.llm.near_duplicates import drop_near_duplicates
from liftlog.llm.packing import pack_documents
from liftlog.llm.pii import redact_pii
from liftlog.sources.filesystem import join_path
from liftlog.sources.scratch import new_folder, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents of unidentified language, using a model fit on the documents in `sf_dir`."""
    return drop_unidentified(
        docs, fit_language_model(read_table(spark, sf_dir, "documents"))
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholder tags, and recompute `n_chars` if present."""
    redacted_df = redact_pii(docs)
    if "n_chars" not in redacted_df.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the redacted documents' tokens into sequences of the model's context length."""
    return pack_documents(docs, CONTEXT_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packing table.

    Each stage's output is written under the stage name in the new directory `out`, which defaults
    to one in the shared checkpoint directory. The packing table refers to the texts in `pii`.
    """
    out = out or new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), join_path(out, name))
    return docs
