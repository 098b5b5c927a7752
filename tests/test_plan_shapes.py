"""Test the query plan properties that affect performance."""

import re

import pytest

from liftlog.jobs.registry import JOBS
from liftlog.plans.catalog import VIEWS
from liftlog.plans.labels import muscle_map
from liftlog.plans.rule_book import RuleBook
from liftlog.sources.folders import read_tables
from tests.support.compare import collect_tuples


@pytest.fixture
def plan_of(spark, awkward_folder, with_settings, capsys):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(job: str) -> str:
        JOBS[job](spark, awkward_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operator_names(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("job", [name for name in JOBS if name.startswith("build_")])
def test_builder_scans_and_shuffles_inbox_once(plan_of, job):
    operators = extract_operator_names(plan_of(job))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)


@pytest.mark.parametrize("view", VIEWS)
def test_view_stays_distributed_and_scans_sets_at_most_once(plan_of, view):
    plan = plan_of(view)
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan)
    assert plan.count("exercise_sets.parquet") <= 1


def test_scans_prune_unused_columns(plan_of):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of("v_weekly_volume"))
    assert [re.findall(r"(\w+):", schema) for schema in read_schemas] == [
        ["userid", "exercise_log_id", "weight_lbs", "reps", "set_type"],
        ["id", "userid", "eid", "workout_date"],
        ["eid", "userid"],
    ]


def test_report_filters_are_pushed_down(plan_of):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: .*", plan_of("report_big_lifts"))
    )
    assert "GreaterThanOrEqual(workout_date,2024-12-31)" in pushed_filters
    assert "In(canonical_name" in pushed_filters


@pytest.mark.parametrize(
    "job", ["report_big_lifts", "report_strength_trend", "report_deep_dive"]
)
def test_report_scans_exercises_and_sets_once_for_all_selections(plan_of, job):
    plan = plan_of(job)
    assert plan.count("/exercises.parquet") == plan.count("exercise_sets.parquet") == 1


def test_published_views_exclude_names_and_labels_from_log_shuffles(plan_of):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)", plan_of("publish_view_catalog")
    )
    log_inputs = " ".join(
        columns for columns in shuffle_inputs if "exercise_log_id" in columns
    )
    assert log_inputs and not re.search(
        "canonical_name|muscle_group|movement", log_inputs
    )


def iter_subplans(plan):
    yield plan
    for index in range(plan.children().size()):
        yield from iter_subplans(plan.children().apply(index))


@pytest.mark.parametrize("job", ["report_big_lifts", "report_strength_trend"])
def test_sets_are_joined_to_selected_logs_before_aggregation(
    spark, awkward_folder, job
):
    nodes = iter_subplans(
        JOBS[job](spark, awkward_folder)._jdf.queryExecution().optimizedPlan()
    )
    subplans = [
        node.toString() for node in nodes if node.nodeName() in ("Join", "Aggregate")
    ]
    set_subplans = [
        subplan for subplan in subplans if re.search(r"Relation \[set_id", subplan)
    ]
    assert set_subplans and all("canonical_name" in subplan for subplan in set_subplans)


def test_keyword_matching_runs_only_on_distinct_unmapped_names(
    spark, awkward_folder, monkeypatch
):
    tables = read_tables(spark, awkward_folder)
    checked_names = []
    original_match = RuleBook.match_keywords

    def spy_match_keywords(rule_book: RuleBook, names_df, column: str):
        checked_names.extend(collect_tuples(names_df))
        return original_match(rule_book, names_df, column)

    monkeypatch.setattr(RuleBook, "match_keywords", spy_match_keywords)
    muscle_map(tables, RuleBook(tables["muscle_rules"]))
    unmapped_df = tables["exercises"].join(
        tables["muscle_map"], ["userid", "eid"], "anti"
    )
    assert checked_names and checked_names == sorted(
        set(collect_tuples(unmapped_df, "lower(canonical_name)"))
    )
