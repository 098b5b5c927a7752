"""Label exercises with a muscle group, a movement and a compound flag.

Precedence, highest first: stored label, preset, exact-name rule, keyword rule. A fix overrides
all of these, but only for the muscle group and the movement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from liftlog.functions import exprs
from liftlog.operators.keyed import lookup_join, top_per_key, union_all
from liftlog.operators.merge import insert_missing
from liftlog.plans import facts
from liftlog.plans.facts import EXERCISE_KEY
from liftlog.plans.rule_book import RuleBook
from liftlog.schemas import LABELS
from liftlog.sources.tables import Tables

_DEFAULT_LABELS = """struct(bigint(NULL) AS rule_id, 'Other' AS muscle_group, 'other' AS movement,
    false AS is_compound, 'default' AS origin)"""


def classify_by_rules(df: DataFrame, name_col: str, rule_book: RuleBook) -> DataFrame:
    """Add `by_keyword`: the first keyword rule that matches the name, or the default labels.

    Patterns are evaluated once per distinct name.
    """
    lowercased = df.selectExpr("*", f"lower({name_col}) AS _lowered")
    name_matches = rule_book.match_keywords(
        lowercased.select("_lowered").distinct(), "_lowered"
    )
    first_matches = name_matches.selectExpr("_lowered", "get(rule_ids, 0) AS _match")
    joined = lookup_join(lowercased, first_matches, ["_lowered"], "left")
    return rule_book.attach(joined, "_match", "keyword", "rule_id").selectExpr(
        *df.columns, f"coalesce(rule, {_DEFAULT_LABELS}) AS by_keyword"
    )


def classify_with_overrides(
    df: DataFrame, name_col: str, rule_book: RuleBook
) -> DataFrame:
    """Add `by_keyword` and `by_name` (the exact-name rule, falling back to `by_keyword`)."""
    return rule_book.attach(
        classify_by_rules(df, name_col, rule_book), name_col, "name", "pattern"
    ).selectExpr(*df.columns, "by_keyword", "coalesce(rule, by_keyword) AS by_name")


def assign_initial_labels(exercises: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Add initial labels and their origin to new exercises."""
    classified = classify_with_overrides(exercises, "canonical_name", rule_book)
    return rule_book.attach(classified, "eid", "preset", "eid").selectExpr(
        *exercises.columns,
        *(f"coalesce(rule, by_name).{c} AS {c}" for c in (*LABELS, "origin")),
    )


def apply_fixes(labels: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Override the muscle group and movement of eids with a fix rule and flag them `corrected`."""
    overrides = {
        c: expr(f"if(corrected, rule.{c}, {c})") for c in ("muscle_group", "movement")
    }
    return (
        rule_book.attach(labels, "eid", "fix", "eid")
        .selectExpr("*", "rule IS NOT NULL AS corrected")
        .withColumns(overrides)
        .drop("rule")
    )


def muscle_map(tables: Tables, rule_book: RuleBook) -> DataFrame:
    """Return the stored muscle map with unmapped exercises added and fixes applied."""
    stored = tables["muscle_map"].selectExpr("*", "'stored' AS origin")
    all_exercises = insert_missing(stored, facts.exercises(tables), EXERCISE_KEY)
    unmapped = all_exercises.filter("origin IS NULL").select(
        *EXERCISE_KEY, "canonical_name"
    )
    all_labels = union_all([stored, assign_initial_labels(unmapped, rule_book)])
    return apply_fixes(all_labels.drop("canonical_name"), rule_book)


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest manual edit per exercise, by edited_at then edit_id, as muscle map rows.

    Without these two columns, edits must be unique per exercise. Omitted labels are null.
    """
    order_by = [
        f"{column} DESC"
        for column in ("edited_at", "edit_id")
        if column in edits.columns
    ]
    if order_by:
        edits = top_per_key(edits, EXERCISE_KEY, order_by)
    key_counts = edits.groupBy(*EXERCISE_KEY).count()
    if not key_counts.filter("count > 1 OR userid IS NULL OR eid IS NULL").isEmpty():
        raise ValueError(
            "every edit needs a userid and eid, and a time if it has rivals"
        )
    return edits


def classify_exercise_names(tables: Tables, rule_book: RuleBook) -> DataFrame:
    """Classify every exercise by name only, returning its labels and the matching rule ids."""
    return classify_with_overrides(
        facts.exercises(tables), "canonical_name", rule_book
    ).selectExpr(
        *EXERCISE_KEY,
        "canonical_name",
        "by_keyword.rule_id AS keyword_rule_id",
        "by_keyword.muscle_group AS keyword_group",
        *(f"by_name.{column}" for column in ("rule_id", *LABELS)),
    )


def keyword_rule_coverage(tables: Tables, rule_book: RuleBook) -> DataFrame:
    """Count how often each keyword rule matches, wins, is shadowed and contradicts a user label."""
    name_counts = (
        facts.enrich_exercises(tables)
        .groupBy(*exprs("lower(canonical_name) AS lowered", "muscle_group AS label"))
        .agg(*exprs("count(*) AS n"))
    )
    matches = rule_book.match_keywords(name_counts, "lowered").selectExpr(
        "label", "n", "posexplode_outer(rule_ids) AS (precedence, rule_id)"
    )
    matches = matches.filter("rule_id IS NOT NULL")
    keyword_rules = rule_book.rules.filter("kind = 'keyword'").selectExpr(
        "rule_id", "0L AS n"
    )
    is_conflict = (
        "precedence = 0 AND label IS NOT NULL AND label IS DISTINCT FROM muscle_group"
    )
    return (
        rule_book.attach(
            union_all([matches, keyword_rules]), "rule_id", "keyword", "rule_id"
        )
        .selectExpr("*", "rule.muscle_group")
        .groupBy("rule_id", "muscle_group")
        .agg(
            *exprs(
                "sum(n) AS n_matched",
                "sum(if(precedence = 0, n, 0)) AS n_won",
                "sum(if(precedence > 0, n, 0)) AS n_hidden",
                f"sum(if({is_conflict}, n, 0)) AS n_disputed",
            )
        )
    )
