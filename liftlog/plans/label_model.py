"""Learn muscle groups from the exercise names that users have already labelled.

A name that was seen in training gets its commonest label. A new one is judged by naive Bayes over
its words and letter sequences, which sees through typing slips, case and added remarks. The
model is a table of counts per feature, so it is as distributed as the names themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.functions.lifting import MUSCLE_GROUPS, is_one_of
from liftlog.operators.keyed import lookup_join
from liftlog.plans import facts
from liftlog.plans.facts import EXERCISE_KEY
from liftlog.sources.scratch import materialize
from liftlog.sources.tables import Tables

# Every fifth user is held out, so that the suggestions can be scored against real labels.
TEST_USER_STRIDE = 5

_NGRAM_SIZE = 4
_SMOOTHING = 0.1
_GROUP_INDICES = range(len(MUSCLE_GROUPS))


def predict_muscle_groups(tables: Tables) -> DataFrame:
    """Every exercise with its label, its train, test or unlabelled split, and a suggestion."""
    split = f"""CASE WHEN label IS NULL THEN 'unlabelled'
        WHEN userid % {TEST_USER_STRIDE} = 0 THEN 'test' ELSE 'train' END"""
    exercises = (
        facts.enrich_exercises(tables)
        .selectExpr(
            *EXERCISE_KEY,
            "canonical_name",
            f"if({is_one_of('muscle_group', MUSCLE_GROUPS)}, muscle_group, NULL) AS label",
        )
        .selectExpr("*", f"{split} AS split")
    )
    votes = ", ".join(
        f"count_if(split = 'train' AND label = '{g}')" for g in MUSCLE_GROUPS
    )
    names = materialize(
        exercises.groupBy("canonical_name")
        .agg(*exprs(f"array({votes}) AS votes"))
        .selectExpr(
            "canonical_name",
            f"if(array_max(votes) > 0, {_argmax('votes')}, NULL) AS voted",
        ),
        "labelled-names",
    )
    seen = names.filter("voted IS NOT NULL")
    guessed = _predict_naive_bayes(seen, names.filter("voted IS NULL"))
    groups = f"array({', '.join(map(repr, MUSCLE_GROUPS))})"
    suggestions = seen.unionByName(guessed).selectExpr(
        "canonical_name", f"get({groups}, voted) AS predicted_group"
    )
    return lookup_join(exercises, suggestions, ["canonical_name"], "left").selectExpr(
        *exercises.columns, "predicted_group"
    )


def _predict_naive_bayes(seen: DataFrame, unseen: DataFrame) -> DataFrame:
    """The likeliest group number of each unseen name; no rows if no name was seen."""
    per_group = ", ".join(f"count_if(voted = {n})" for n in _GROUP_INDICES)
    counts = (
        _extract_features(seen)
        .groupBy("feature")
        .agg(*exprs(f"array({per_group}) AS counts"))
    )
    sums = ", ".join(f"sum(counts[{n}])" for n in _GROUP_INDICES)
    vocabulary, totals = counts.selectExpr("count(*)", f"array({sums})").first()
    if not vocabulary:
        return unseen.limit(0)

    def log_likelihood(n: int) -> str:
        chance = (
            f"(counts[{n}] + {_SMOOTHING}D) / {totals[n] + _SMOOTHING * vocabulary}D"
        )
        # The logarithm of 0 is null, which rules out a group that was never seen.
        return f"ln({totals[n]}) + coalesce(sum(ln({chance})), 0)"

    return (
        lookup_join(_extract_features(unseen), counts, ["feature"], "left")
        .groupBy("canonical_name")
        .agg(
            *exprs(f"array({', '.join(map(log_likelihood, _GROUP_INDICES))}) AS scores")
        )
        .selectExpr("canonical_name", f"{_argmax('scores')} AS voted")
    )


def _extract_features(names: DataFrame) -> DataFrame:
    words = r"concat(' ', trim(regexp_replace(lower(canonical_name), r'\P{L}++', ' ')), ' ')"
    features = rf"""array_union(
        regexp_extract_all(words, r'(?=( \S++ ))', 1),
        regexp_extract_all(words, r'(?=(.{{{_NGRAM_SIZE}}}))', 1))"""
    return names.selectExpr("*", f"{words} AS words").selectExpr(
        "canonical_name", "voted", f"explode_outer({features}) AS feature"
    )


def _argmax(scores: str) -> str:
    """The number of the group with the highest score. Groups are sorted, so ties go by alphabet."""
    return f"int(array_position({scores}, array_max({scores})) - 1)"
