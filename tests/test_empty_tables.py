"""Test that every job succeeds on empty input tables."""

from functools import partial

from liftlog.concurrency import run_concurrently
from liftlog.jobs.registry import JOBS
from tests.support.awkward import write_tables


def test_only_catalog_and_audit_jobs_return_rows(spark, tmp_path):
    folder, results = write_tables(tmp_path), {}

    def run_job(name: str) -> None:
        results[name] = JOBS[name](spark, folder).collect()

    run_concurrently(spark, (partial(run_job, name) for name in JOBS))

    catalog_rows = results.pop("publish_view_catalog")
    assert [(row.row_count, row.user_count) for row in catalog_rows] == [(0, 0)] * 31
    assert [row[1:] for row in results.pop("store_key_audit")] == [(0, 0, 0)] * 10
    assert results == dict.fromkeys(
        JOBS.keys() - {"publish_view_catalog", "store_key_audit"}, []
    )
