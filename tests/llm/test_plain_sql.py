"""Test that jobs with an equivalent SQL query match DuckDB's results for that query."""

import duckdb
import pytest

from liftlog.llm import jobs, plain_sql
from tests.support.compare import assert_same_rows, collect_rows

STATEMENTS = {
    jobs.duplicate_classes: plain_sql.DUPLICATE_CLASSES_SQL,
    jobs.benchmark_overlap: plain_sql.BENCHMARK_OVERLAP_SQL,
    jobs.quality_verdicts: plain_sql.QUALITY_VERDICTS_SQL,
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, sample_folder, job):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_folder}/{name}.parquet").create_view(name)
        expected = collect_rows(conn.sql(STATEMENTS[job]).to_arrow_table())
    assert_same_rows(job(spark, sample_folder), expected)
