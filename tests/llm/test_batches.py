"""Test that texts are passed to Python intact, in size-limited batches."""

import pyarrow.compute as pc
import pytest

from liftlog.llm.batches import BATCH_BYTES_SETTING, add_text_columns


@pytest.mark.parametrize(("chosen", "rows_at_once"), [(None, 4), ("64m", 12)])
def test_batch_size_uses_default_or_session_override(spark, chosen, rows_at_once):
    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_BYTES_SETTING, chosen)

    def get_sizes(texts):
        return [[len(texts)] * len(texts), pc.binary_length(texts)]

    docs = session.range(0, 12, 1, 1).selectExpr(
        "repeat(string(id % 10), 1100000) AS text"
    )
    result = add_text_columns(
        docs, get_sizes, "n_rows INT, n_bytes INT", chunk_bytes=1 << 30
    ).drop("text")
    assert list(map(tuple, result.collect())) == [(rows_at_once, 1_100_000)] * 12
