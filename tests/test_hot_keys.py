"""Test that a hot key with a third of all rows is never shuffled to a single task."""

import json
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

import pytest

from liftlog.jobs.registry import JOBS
from liftlog.operators.numbering import GROUP_LIMIT_SETTING
from tests.support.skewed import write_skewed_tables

ROW_COUNT = 24_000

# Simulate large tables: disable auto-broadcast and lower the skew thresholds so any table can qualify.
LARGE_TABLE_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    GROUP_LIMIT_SETTING: "1000",
}


@pytest.fixture(scope="module")
def skewed_folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("skewed"))
    write_skewed_tables(spark, folder, ROW_COUNT)
    return folder


def get_shuffle_rows_by_stage(spark, action: Callable[[], None]) -> list[list[int]]:
    """Run an action and return the shuffle-read row count of each task, grouped by stage."""
    (event_log,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    counts_by_stage = defaultdict(list)
    with event_log.open(encoding="utf-8") as events:
        events.seek(0, 2)
        action()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        for line in events:
            if line.startswith('{"Event":"SparkListenerTaskEnd"') and line.endswith(
                "\n"
            ):
                task = json.loads(line)
                read_metrics = task.get("Task Metrics", {}).get(
                    "Shuffle Read Metrics", {}
                )
                counts_by_stage[task["Stage ID"]].append(
                    read_metrics.get("Total Records Read", 0)
                )
    return list(counts_by_stage.values())


def find_skewed_stages(stages: list[list[int]]) -> list[tuple[int, int]]:
    """Return (max task rows, total rows) for each skewed stage.

    A stage is skewed if a task reads over a quarter of ROW_COUNT and either is the
    only task or reads more than three times the stage mean.
    """
    return [
        (max(counts), sum(counts))
        for counts in stages
        if max(counts) > ROW_COUNT / 4
        and (len(counts) == 1 or max(counts) > 3 * sum(counts) / len(counts))
    ]


def test_detects_skew_in_window_partitioned_by_user(
    spark, skewed_folder, with_settings
):
    with_settings(LARGE_TABLE_CONF)
    logs_df = spark.read.parquet(f"{skewed_folder}/exercise_logs.parquet")
    ranked_df = logs_df.selectExpr(
        "rank() OVER (PARTITION BY userid ORDER BY log_time)"
    )
    assert find_skewed_stages(get_shuffle_rows_by_stage(spark, ranked_df.collect))


@pytest.mark.parametrize(
    "name",
    [
        "exercise_name_families",
        "load_incremental_upsert",
        "maintain_muscle_map",
        "relative_strength_leaderboard",
        "relink_logs_to_sessions",
        "rest_between_sets",
        "store_constraint_audit",
        "stream_training_visits",
        "suspect_set_weights",
        "upsert_replace_sets",
        "v_muscle_rel_strength_week",
        "v_overview",
        "v_prs",
        "v_sets_rel",
    ],
)
def test_job_has_no_skewed_stages(spark, skewed_folder, with_settings, name):
    with_settings(LARGE_TABLE_CONF)

    def run_job() -> None:
        JOBS[name](spark, skewed_folder).write.format("noop").mode("append").save()

    assert find_skewed_stages(get_shuffle_rows_by_stage(spark, run_job)) == []
