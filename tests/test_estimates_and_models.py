"""Test that approximations and models meet their error bounds and outperform simple baselines."""

import math

import numpy as np
import pandas as pd
import pytest

from liftlog.functions.lifting import MUSCLE_GROUPS
from liftlog.jobs import insights, labels
from liftlog.plain_sql import plain_sql
from liftlog.plans import label_model, models
from liftlog.sources.folders import read_tables
from tests.support.compare import (
    assert_same_rows,
    duckdb_rows,
    collect_rows,
    collect_tuples,
)


def run_reference_query(folder: str, query_name: str) -> pd.DataFrame:
    return pd.DataFrame(duckdb_rows(folder, plain_sql(query_name)))


def test_percentile_rank_error_is_within_half_percent(spark, folder):
    scores = (
        run_reference_query(folder, "best_scores")
        .groupby("eid")["strength_score"]
        .apply(sorted)
    )
    standards = collect_rows(insights.approx_strength_standards(spark, folder))
    assert sorted(row["eid"] for row in standards) == list(scores.index)
    for row in standards:
        values = scores[row["eid"]]
        assert row["n_lifters"] == len(values)
        for percentile in (10, 50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(values)), 1)
            max_rank = min(
                math.ceil((percentile + 0.5) / 100 * len(values)) + 1, len(values)
            )
            assert values[min_rank - 1] <= row[f"p{percentile}"] <= values[max_rank - 1]


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    sets = run_reference_query(folder, "working_sets")
    groups = pd.concat([sets, sets.assign(muscle_area="All")]).groupby(
        ["month", "muscle_area"]
    )
    estimates = collect_rows(insights.approx_active_lifters(spark, folder))
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups.get_group((row["month"], row["muscle_area"]))
        lifter_days = len(group[["userid", "workout_date"]].drop_duplicates())
        assert row["sets"] == len(group)
        assert row["lifters"] == pytest.approx(
            group["userid"].nunique(), rel=0.05, abs=2
        )
        assert row["lifter_days"] == pytest.approx(lifter_days, rel=0.05, abs=2)


def test_typical_loads_match_closed_form_ridge_solution(spark, folder):
    built_in = run_reference_query(folder, "enrich_exercises").query(
        "is_system == True"
    )[["userid", "eid"]]
    bests = (
        run_reference_query(folder, "v_exercise_totals")
        .query("best_1rm > 0")
        .merge(built_in)
    )
    y = np.log(bests["best_1rm"])
    exercise_dummies = pd.get_dummies(bests["eid"], dtype=float)
    design_matrix = np.hstack(
        [exercise_dummies, pd.get_dummies(bests["userid"], dtype=float)]
    )
    regularized_gram = design_matrix.T @ design_matrix + np.eye(design_matrix.shape[1])
    effects = np.linalg.solve(regularized_gram, design_matrix.T @ (y - y.mean()))
    expected_1rm = dict(zip(exercise_dummies.columns, np.exp(y.mean() + effects)))

    loads = collect_rows(insights.typical_exercise_loads(spark, folder))

    assert sorted(row["eid"] for row in loads) == list(expected_1rm)
    for row in loads:
        exercise_log_1rm = y[bests["eid"] == row["eid"]]
        assert row["n_lifters"] == len(exercise_log_1rm)
        assert row["plain_1rm"] == pytest.approx(math.exp(exercise_log_1rm.mean()))
        assert row["typical_1rm"] == pytest.approx(expected_1rm[row["eid"]], rel=0.0025)


def test_muscle_group_classifier_beats_name_lookup_baseline(spark, sample_folder):
    predictions = pd.DataFrame(
        collect_rows(labels.learn_muscle_groups(spark, sample_folder))
    )
    train, test = (
        predictions[predictions["split"] == split] for split in ("train", "test")
    )
    label_by_name = train.groupby("canonical_name")["label"].agg(
        lambda group: group.mode().min()
    )
    baseline = (
        test["canonical_name"].map(label_by_name).fillna(train["label"].mode().min())
    )

    assert len(test) >= 100
    assert (test["predicted_group"] == test["label"]).mean() > (
        baseline == test["label"]
    ).mean()


def test_every_exercise_has_split_and_prediction_from_training_labels(spark, folder):
    def build_expected_row(row: dict) -> dict:
        label = row["muscle_group"] if row["muscle_group"] in MUSCLE_GROUPS else None
        split = (
            "unlabelled" if label is None else "train" if row["userid"] % 5 else "test"
        )
        identifiers = {
            column: row[column] for column in ("userid", "eid", "canonical_name")
        }
        return identifiers | {"label": label, "split": split}

    result_df = labels.learn_muscle_groups(spark, folder)

    exercises = duckdb_rows(folder, plain_sql("enrich_exercises"))
    assert_same_rows(
        result_df.drop("predicted_group"), map(build_expected_row, exercises)
    )
    predictions = pd.DataFrame(collect_rows(result_df))
    assert set(predictions["predicted_group"]) <= set(
        predictions.query("split == 'train'")["label"]
    )
    assert predictions.groupby("canonical_name")["predicted_group"].nunique().max() == 1


def test_held_out_labels_do_not_leak_into_model(spark, awkward_folder):
    tables = read_tables(spark, awkward_folder)
    relabelled_df = tables["muscle_map"].selectExpr(
        "* EXCEPT (muscle_group)",
        "if(userid % 5 = 0, 'traps', muscle_group) AS muscle_group",
    )
    before, after = (
        collect_tuples(
            label_model.predict_muscle_groups(inputs),
            "userid",
            "eid",
            "predicted_group",
        )
        for inputs in (tables, tables.replacing(muscle_map=relabelled_df))
    )
    assert before == after


def test_forecast_targets_latest_day_per_user_and_exercise(spark, folder):
    daily_bests = (
        run_reference_query(folder, "daily_bests")
        .query("best_1rm > 0")
        .sort_values("workout_date")
    )
    expected = [
        (
            int(user),
            int(eid),
            group["workout_date"].iloc[-1],
            *group["best_1rm"].tolist()[:-3:-1],
        )
        for (user, eid), group in daily_bests.groupby(["userid", "eid"])
        if len(group) >= 4
    ]
    forecast_df = insights.forecast_next_best_1rm(spark, folder)
    observed_df = forecast_df.drop("predicted_1rm")
    assert_same_rows(
        observed_df, (dict(zip(observed_df.columns, row)) for row in expected)
    )
    assert all(0 < row["predicted_1rm"] < math.inf for row in collect_rows(forecast_df))


def test_forecast_beats_last_value_baseline(spark, sample_folder):
    rows = pd.DataFrame(
        collect_rows(insights.forecast_next_best_1rm(spark, sample_folder))
    )
    model_error, baseline_error = (
        (rows[column] / rows["actual_1rm"] - 1).abs().clip(upper=1).mean()
        for column in ("predicted_1rm", "previous_1rm")
    )
    assert len(rows) >= 200
    assert model_error < baseline_error


def test_forecast_has_no_target_leakage(spark, sample_folder):
    tables = read_tables(spark, sample_folder)
    forecast_df = models.forecast_next_best(tables)
    target_logs_df = tables["exercise_logs"].join(
        forecast_df.selectExpr(
            "userid", "eid", "target_date AS workout_date", "2 AS factor"
        ),
        ["userid", "eid", "workout_date"],
    )
    doubled_sets_df = (
        tables["exercise_sets"]
        .join(
            target_logs_df.selectExpr("userid", "id AS exercise_log_id", "factor"),
            ["userid", "exercise_log_id"],
            "left",
        )
        .selectExpr(
            "* EXCEPT (weight_lbs)", "weight_lbs * coalesce(factor, 1) AS weight_lbs"
        )
        .to(tables["exercise_sets"].schema)
    )
    result_df = models.forecast_next_best(
        tables.replacing(exercise_sets=doubled_sets_df)
    )
    expected = (
        row | {"actual_1rm": 2 * row["actual_1rm"]} for row in collect_rows(forecast_df)
    )
    assert_same_rows(result_df, expected)


def test_style_clustering_cost_does_not_exceed_largest_share_baseline(spark, folder):
    share_columns = ["low_share", "mid_share", "high_share"]
    sets = run_reference_query(folder, "working_sets").query("reps >= 1")
    rep_ranges = pd.cut(sets["reps"], [0, 5, 12, math.inf], labels=share_columns)
    features = pd.crosstab(sets["userid"], rep_ranges, normalize="index")

    def compute_inertia(assignments: pd.Series) -> float:
        centroids = features.groupby(np.asarray(assignments)).transform("mean")
        return ((features - centroids) ** 2).values.sum()

    styles = pd.DataFrame(collect_rows(insights.cluster_training_styles(spark, folder)))

    styles = styles.set_index("userid").sort_index()
    assert styles["n_sets"].to_dict() == sets["userid"].value_counts().to_dict()
    assert np.allclose(styles[share_columns], features)
    assert set(styles["style"]) == {0, 1, 2}
    assert compute_inertia(styles["style"]) <= compute_inertia(features.idxmax(axis=1))
