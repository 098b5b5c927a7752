"""Test the loader's guarantees: idempotency, the quality gate and muscle map preservation."""

import shutil
from pathlib import Path

import pytest

from liftlog.loader import (
    Mode,
    create_store,
    load_exports,
    relabel_store,
    reload_exports,
    require_ok,
)
from liftlog.operators.keyed import union_all
from liftlog.plans import labels, store_checks
from liftlog.plans.default_rules import default_rules
from liftlog.plans.gate import GateError, apply_quality_gate
from liftlog.plans.rule_book import RuleBook
from liftlog.schemas import INPUT_SCHEMAS, STORE_TABLES
from liftlog.sources.folders import read_tables
from liftlog.sources.store import Store
from tests.support.compare import collect_tuples
from tests.support.small_export import SMALL_EXPORT, create_inbox_df


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("first")
    load_exports(create_inbox_df(spark, SMALL_EXPORT), str(folder))
    return folder


@pytest.fixture
def store_folder(first_load, tmp_path) -> str:
    """Return the path to a per-test copy of the store loaded with SMALL_EXPORT."""
    return str(shutil.copytree(first_load, tmp_path / "store"))


def test_load_is_idempotent(spark, store_folder):
    result = load_exports(create_inbox_df(spark, SMALL_EXPORT), store_folder)
    assert (result.applied_files, result.store.version, result.ok) == (0, 1, True)
    assert spark.table("v_sets").count() == 8


def test_quality_gate_failure_is_reported_and_blocks_commit_only_when_strict(
    spark, store_folder
):
    empty_export_df = create_inbox_df(spark, "", first_id=2, userid=7)
    with pytest.raises(GateError, match="1 users failed"):
        load_exports(empty_export_df, store_folder, before_commit=require_ok)
    assert Store(spark, store_folder).read("exercise_sets").count() == 8

    result = load_exports(empty_export_df, store_folder)

    assert collect_tuples(result.failures, "userid", "problems", "n_map") == [
        (7, ["no sessions", "no logs", "no sets"], 4)
    ]
    assert spark.table("v_sets").isEmpty()


def test_upserting_log_without_sets_preserves_existing_sets(spark, store_folder):
    export = "### EXERCISE LOGS #\n_id,eid,mydate,logs\n1,5001,2025-1-1,\n2,5001,2025-1-1,5x5"
    load_exports(
        create_inbox_df(spark, export, first_id=2, userid=7), store_folder, Mode.UPSERT
    )
    sets_df = spark.table("exercise_sets").filter("exercise_log_id <= 2")
    assert collect_tuples(sets_df, "exercise_log_id", "reps") == [
        (1, 5),
        (1, 10),
        (2, 5),
    ]


def test_manual_edits_update_validation_without_recomputing_sets(
    spark, store_folder, monkeypatch
):
    edits = [(7, 9001, "chest"), (8, 1, "back")]
    store = Store(spark, store_folder)
    with monkeypatch.context() as patch:
        patch.delattr("liftlog.plans.facts.sets")
        relabel_store(
            store, edits=spark.createDataFrame(edits, ["userid", "eid", "muscle_group"])
        )
    report_df = store.read("validation_report")
    assert collect_tuples(report_df, "userid", "n_map", "n_sets") == [
        (7, 5, 8),
        (8, 1, 0),
    ]
    recomputed_df = store_checks.validation_report(store.tables())
    assert collect_tuples(report_df) == collect_tuples(
        recomputed_df, *report_df.columns
    )


def test_manual_edits_propagate_to_exercises_and_persist_after_full_refresh(
    spark, store_folder
):
    edit_df = spark.createDataFrame(
        [(7, 5003, "rear delts")], ["userid", "eid", "muscle_group"]
    )
    relabel_store(Store(spark, store_folder), default_rules(spark), edit_df)
    edited_store = Store(spark, store_folder)
    assert ("rear delts",) in collect_tuples(
        spark.table("v_muscle_area"), "muscle_group"
    )
    reloaded_store = load_exports(
        create_inbox_df(spark, SMALL_EXPORT, first_id=2), store_folder
    ).store
    for store in (edited_store, reloaded_store):
        muscle_groups = dict(
            collect_tuples(store.read("exercises"), "eid", "muscle_group")
        )
        assert muscle_groups == {
            5001: "chest",
            5002: "quads",
            5003: "rear delts",
            5004: "Other",
        }


def test_load_reports_orphans_renames_and_skipped_records(spark, first_load):
    store = Store(spark, str(first_load))
    metric_columns = (
        "orphan_setlog_rows",
        "renamed_eids",
        "skipped_records",
        "parsed_sets",
        "n_sets",
    )
    assert collect_tuples(store.read("load_report"), *metric_columns, "ok") == [
        (1, 1, 4, 4, 8, True)
    ]
    reasons = [("no_date",), ("no_id",), ("no_log_id",), ("orphan",)]
    assert collect_tuples(store.read("skipped_records"), "reason") == reasons


def test_rejected_file_is_revalidated_when_owner_or_mode_changes(spark, store_folder):
    def attempt_load(mode: Mode, **inbox_kwargs: int) -> tuple[int, int]:
        export_df = create_inbox_df(
            spark, "### NOTES #\n_id\n5\n5", first_id=2, **inbox_kwargs
        )
        result = load_exports(export_df, store_folder, mode)
        return result.applied_files, result.rejected_files

    assert attempt_load(Mode.FULL_REFRESH) == (0, 1)
    assert attempt_load(Mode.FULL_REFRESH) == (0, 0)
    assert attempt_load(Mode.FULL_REFRESH, userid=7) == (0, 1)
    assert attempt_load(Mode.UPSERT, userid=7) == (1, 0)
    assert collect_tuples(spark.table("workout_notes"), "id") == [(1,), (5,)]
    assert collect_tuples(
        spark.table("load_report"), "load_no", "userid", "mode", "problems"
    ) == [
        (1, 7, "refresh", []),
        (2, None, "refresh", ["no_owner", "repeated_key"]),
        (3, 7, "refresh", ["repeated_key"]),
        (4, 7, "upsert", []),
    ]


def test_explicit_reload_overwrites_later_file(spark, store_folder):
    load_exports(create_inbox_df(spark, "", first_id=2, userid=7), store_folder)
    result = reload_exports(
        create_inbox_df(spark, SMALL_EXPORT), store_folder, Mode.FULL_REFRESH
    )
    assert result.ok and spark.table("v_sets").count() == 8


@pytest.mark.parametrize("shards", [1, 8])
def test_load_writes_only_owner_rows_unless_fix_rule_is_new(
    spark, sample_folder, tmp_path, shards
):
    def run_upsert(file_id: int, rules: list[tuple]) -> dict[str, set[int]]:
        """Upsert one set for user 1 and return the user IDs written to each table."""
        export_df = create_inbox_df(
            spark, single_set_export, first_id=file_id, userid=1
        )
        rules_df = spark.createDataFrame(rules, INPUT_SCHEMAS["muscle_rules"])
        version = load_exports(
            export_df, str(tmp_path), Mode.UPSERT, rules=rules_df
        ).store.version
        return {
            name: {
                userid
                for (userid,) in collect_tuples(
                    spark.read.parquet(str(layer)), "userid"
                )
            }
            for name in STORE_TABLES
            for layer in Path(tmp_path, "data", name).glob(f"{version:09d}-*")
        }

    seed = read_tables(spark, sample_folder)
    create_store(seed, str(tmp_path), shards)
    eid, user_count = max(
        collect_tuples(seed["muscle_map"].groupBy("eid").count()),
        key=lambda row: row[1],
    )
    single_set_export = (
        "### EXERCISE LOGS #\n_id,eid,mydate,logs\n987654,987654,2025-1-1,5x5"
    )

    expected_users = {"exercise_logs": {1}, "exercise_sets": {1}, "exercises": {1}}
    fix_rules = [(1, "fix", eid, None, "made up", "pull", None)]
    assert len(run_upsert(1, fix_rules)["muscle_map"]) >= user_count
    assert run_upsert(2, fix_rules) == expected_users

    fixed_df = spark.table("muscle_map").filter("muscle_group = 'made up'")
    assert fixed_df.count() == user_count
    relabelled_df = spark.table("exercises").join(fixed_df, ["userid", "eid"], "semi")
    assert set(collect_tuples(relabelled_df, "muscle_group")) == {("made up",)}
    assert spark.table("exercise_sets").count() == seed["exercise_sets"].count() + 1


def test_large_keyword_rule_set_applies_in_order(spark):
    rules_df = spark.range(1, 5002, 1, 1).selectExpr(
        "id AS rule_id",
        "'keyword' AS kind",
        "bigint(NULL) AS eid",
        "concat('<', id, '>') AS pattern",
        "string(id) AS muscle_group",
        "'push' AS movement",
        "true AS is_compound",
    )
    expected_groups = {
        "<5001>": "5001",
        "<4000> <501>": "501",
        "<500>": "500",
        "<0>": "Other",
    }
    names_df = spark.createDataFrame(
        [(name,) for name in expected_groups], "name string"
    )
    classified_df = labels.classify_by_rules(names_df, "name", RuleBook(rules_df))
    assert (
        dict(collect_tuples(classified_df, "name", "by_keyword.muscle_group"))
        == expected_groups
    )


def test_quality_gate_passes_at_exactly_90_percent_or_with_no_checks(spark):
    counts = [(0, 0), (10, 9), (1000, 899)]
    report_df = spark.createDataFrame(counts, ["epley_checked", "epley_within"])
    result_df = apply_quality_gate(
        report_df.selectExpr("*", "1 AS n_sessions", "1 AS n_logs", "1 AS n_sets")
    )
    assert collect_tuples(result_df, "epley_checked", "ok") == [
        (0, True),
        (10, True),
        (1000, False),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_default_rules_classify_exercise_names(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr("liftlog.plans.rule_book.MAX_BROADCAST_RULES", broadcast_limit)
    expected_groups = {
        "Barbell Deadlift": "back",
        "barbell deadlift": "hamstrings",
        "Calf Press On Leg Press": "calves",
        "Band Reverse Fly": "chest",
        "Curl (Reverse Grip)": "forearms",
        "Dip": "chest",
        "Dips": "Other",
        None: "Other",
    }
    names_df = spark.createDataFrame(
        [(name,) for name in expected_groups], "name string"
    )
    classified_df = labels.classify_with_overrides(
        names_df, "name", RuleBook(default_rules(spark))
    )
    assert (
        dict(collect_tuples(classified_df, "name", "by_name.muscle_group"))
        == expected_groups
    )


def test_key_audit_detects_duplicate_and_incomplete_rows(spark, first_load):
    tables = Store(spark, str(first_load)).tables()
    undated_duplicates_df = (
        tables["exercise_logs"].filter("id <= 3").drop("workout_date")
    )
    corrupted_tables = tables.replacing(
        exercise_logs=union_all([tables["exercise_logs"], undated_duplicates_df])
    )
    audit_df = store_checks.key_violations(corrupted_tables)
    assert audit_df.count() == 10
    assert collect_tuples(audit_df.filter("n_repeated + n_incomplete > 0")) == [
        ("exercise_logs", 7, 3, 3)
    ]
