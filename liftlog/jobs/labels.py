"""Jobs that assign muscle labels to exercises and audit the labelling rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlog.jobs.common import load_rule_table, write_output
from liftlog.plans import facts, label_model, labels, population
from liftlog.plans.facts import EXERCISE_KEY
from liftlog.plans.rule_book import RuleBook
from liftlog.schemas import LABELS
from liftlog.sources.folders import read_tables
from liftlog.sources.scratch import new_folder


def classify_exercise_names(spark: SparkSession, folder: str) -> DataFrame:
    """Label every exercise from its name alone, using keyword rules and exact-name overrides."""
    rules = RuleBook(load_rule_table(spark, folder))
    return labels.classify_exercise_names(read_tables(spark, folder), rules)


def keyword_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each keyword rule matches, is shadowed, or conflicts with user labels."""
    rules = RuleBook(load_rule_table(spark, folder))
    return labels.keyword_rule_coverage(read_tables(spark, folder), rules)


def maintain_muscle_map(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write a complete muscle map, preserving manual edits, and the exercises enriched with it."""
    tables = read_tables(spark, folder)
    out = out or new_folder(spark, "output")
    muscle_map_df = labels.muscle_map(tables, RuleBook(load_rule_table(spark, folder)))
    written_df = write_output(
        muscle_map_df.selectExpr(*EXERCISE_KEY, *LABELS, "origin", "corrected"),
        "muscle_map",
        out,
    )
    write_output(
        facts.enrich_exercises(tables.replacing(muscle_map=written_df)),
        "exercises",
        out,
    )
    return written_df


def enrich_exercises(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the exercises with each user's current labels, so manual edits propagate to reports."""
    return write_output(
        facts.enrich_exercises(read_tables(spark, folder)), "exercises", out
    )


def unusual_muscle_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Find built-in exercises where a user's label is missing or differs from the majority."""
    return population.unusual_muscle_labels(read_tables(spark, folder))


def learn_muscle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a muscle group for every exercise, using a model trained on the labelled names."""
    return label_model.predict_muscle_groups(read_tables(spark, folder))
