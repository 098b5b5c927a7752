"""Join and deduplicate documents by `doc_id` while shuffling as little text as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from liftlog.functions import column_name

# Row limit for broadcasting a table of ids and a few numeric columns (a few tens of megabytes).
BROADCAST_ROWS_SETTING = "spark.liftlog.llm.maxBroadcastRows"
_DEFAULT_BROADCAST_ROWS = "500000"

VALID_UTF8_TEXT = "make_valid_utf8(coalesce(text, ''))"


def temp_column_name(docs: DataFrame, prefix: str) -> str:
    """Return a temporary column name longer than any existing one, to avoid collisions."""
    return prefix + "_" * max(map(len, docs.columns))


def join_by_id(
    docs: DataFrame, lookup_df: DataFrame, how: str, key: str = "doc_id"
) -> DataFrame:
    """Join documents to a lookup table that has fixed-width columns and is cheap to count.

    The lookup table is broadcast if it is within the row limit, which avoids shuffling the texts.
    Otherwise both sides are shuffled by id, which partitions them evenly.
    """
    max_broadcast_rows = int(
        docs.sparkSession.conf.get(BROADCAST_ROWS_SETTING, _DEFAULT_BROADCAST_ROWS)
    )
    right_df = (
        broadcast(lookup_df) if lookup_df.count() <= max_broadcast_rows else lookup_df
    )
    added_columns = [] if how in ("semi", "anti") else lookup_df.drop(key).columns
    return docs.join(right_df, key, how).select(
        *map(column_name, docs.columns + added_columns)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the longest text for each `doc_id`, and drop rows with a null id.

    Duplicates are detected from the ids alone, and only their rows are shuffled.
    """
    valid_docs = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    longest_row = expr("max_by(row, struct(length(row.text), to_json(row))) AS row")
    deduplicated = (
        join_by_id(valid_docs, duplicate_ids, "semi")
        .selectExpr("doc_id", "struct(*) AS row")
        .groupBy("doc_id")
        .agg(longest_row)
    )
    return join_by_id(valid_docs, duplicate_ids, "anti").union(
        deduplicated.select("row.*")
    )
