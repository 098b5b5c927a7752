"""Read exports from a drop folder, one text file per export.

Spark's built-in file sources list files on the driver and skip empty files and names starting with
`_` or `.`. Any of those may be an export, so files are listed and read on executors using Arrow.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from liftlog.functions import exprs, text
from liftlog.operators.keyed import lookup_join, union_all
from liftlog.sources.filesystem import FileSystem, unique_path
from liftlog.sources.scratch import materialize, new_folder, write_table

# Tool-generated files: Hadoop success markers and checksums, and macOS Finder metadata.
_IGNORED_FILES_PATTERN = r"_SUCCESS|\..+\.crc|\.DS_Store"
_TASK_BYTES = 2**27
_BATCH_BYTES = 2**24


def read_exports(
    spark: SparkSession, *paths: str, scratch: str | None = None
) -> DataFrame:
    """Recursively read `paths` into one row per file: URI, modified_at, raw bytes and content.

    The content is the whole file decoded as UTF-8, with invalid bytes replaced. A missing path
    raises an error. Only tool-generated files such as `_SUCCESS` are ignored. The file listing is
    written to `scratch`, and a file is opened only by queries that need its content.
    """
    hadoop_fs = FileSystem(spark)
    for path in paths:
        if not hadoop_fs.exists(path):
            raise AnalysisException(f"[PATH_NOT_FOUND] Path does not exist: {path}")
    uris = [
        quote(unquote(re.sub("^s3[an]:", "s3:", hadoop_fs.uri(path))), ":/@")
        for path in paths
    ]
    pending_df = spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())}))

    scratch = scratch or new_folder(spark, "listing")
    listing_dfs = []
    while not listing_dfs or not pending_df.isEmpty():
        listing_dfs.append(
            write_table(_list_entries(pending_df), unique_path(scratch, "entries"))
        )
        pending_df = listing_dfs[-1].filter("is_folder")
    files_df = union_all(listing_dfs).filter("NOT is_folder")
    (size,) = files_df.selectExpr("coalesce(sum(size), 0)").first()
    return (
        files_df.repartition(
            spark.sparkContext.defaultParallelism + size // _TASK_BYTES, "uri"
        )
        .groupBy("uri")
        .agg(*exprs("timestamp_micros(max(micros)) AS modified_at"))
        .withColumn("raw", _read_bytes("uri"))
        .selectExpr("*", "make_valid_utf8(string(raw)) AS content")
    )


def _list_entries(paths_df: DataFrame) -> DataFrame:
    """List the direct children of each folder. A file path yields the file's own entry."""

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            arrow_fs, path = fs.FileSystem.from_uri(uri)
            entries = {uri: arrow_fs.get_file_info(path)}
            if not entries[uri].is_file:
                entries = {
                    f"{uri.rstrip('/')}/{quote(entry.base_name, ':@')}": entry
                    for entry in arrow_fs.get_file_info(fs.FileSelector(path))
                    if not re.fullmatch(_IGNORED_FILES_PATTERN, entry.base_name)
                }
            rows = [
                {
                    "uri": entry_uri,
                    "is_folder": not entry.is_file,
                    "size": entry.size or 0,
                }
                | {"micros": (entry.mtime_ns or 0) // 1000}
                for entry_uri, entry in entries.items()
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    df = paths_df.select("uri").repartition(
        paths_df.sparkSession.sparkContext.defaultParallelism
    )
    return df.mapInArrow(
        list_partition, "uri string, is_folder boolean, size bigint, micros bigint"
    )


def _read_bytes(uri_col: str) -> Column:
    @arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs_cache = {}
        for uris in batches:
            contents, batch_bytes = [], 0
            for folder, _, name in (uri.rpartition("/") for uri in uris.to_pylist()):
                if batch_bytes > _BATCH_BYTES:
                    yield pa.array(contents, pa.binary())
                    contents, batch_bytes = [], 0
                if folder not in fs_cache:
                    fs_cache = {folder: fs.FileSystem.from_uri(f"{folder}/")}
                arrow_fs, path = fs_cache[folder]
                with arrow_fs.open_input_stream(
                    f"{path.rstrip('/')}/{unquote(name)}", None
                ) as f:
                    contents.append(f.read())
                batch_bytes += len(contents[-1])
            yield pa.array(contents, pa.binary())

    return read_files(uri_col)


def as_deliveries(exports_df: DataFrame, userid: int | None = None) -> DataFrame:
    """Convert the output of `read_exports` to the inbox schema for loading.

    received_at is the file's modification time. The file_id is stable until the file is modified
    again, so a load skips files that have already been applied.
    """
    return exports_df.withColumn("userid", lit(userid).cast("bigint")).selectExpr(
        "xxhash64(uri, modified_at) AS file_id",
        "userid",
        "url_decode(substring_index(uri, '/', -1)) AS file_name",
        "modified_at AS received_at",
        "string(NULL) AS load_mode",
        "content",
    )


def describe_exports(exports_df: DataFrame) -> DataFrame:
    """Return each file's size, line count and checksum, and the id of its earliest identical copy.

    `exports_df` is the output of `read_exports` with file_id and received_at columns added.
    """
    file_stats_df = materialize(
        exports_df.selectExpr(
            "file_id",
            "received_at",
            "bigint(length(raw)) AS n_bytes",
            f"{text.has_byte_order_mark('content')} AS has_bom",
            f"bigint(size({text.non_blank_lines('content')})) AS n_lines",
            "sha2(raw, 256) AS sha256",
        ),
        "checksums",
    )
    first_copies_df = file_stats_df.groupBy("sha256").agg(
        *exprs("min(struct(received_at, file_id)).file_id AS first_copy")
    )
    return lookup_join(file_stats_df, first_copies_df, ["sha256"]).selectExpr(
        "file_id", "n_bytes", "has_bom", "n_lines", "sha256", "first_copy"
    )
