"""Backfill a streaming job from static tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlog.sources.filesystem import FileSystem, join_path
from liftlog.sources.tables import Tables
from liftlog.streaming.job import StreamingJob, read_stream

BATCHES = 3


def replay(
    job: StreamingJob,
    tables: Tables,
    table_names: Sequence[str],
    batches: int = BATCHES,
) -> DataFrame:
    """Replay the named tables through a job, one stream per table, and return its result.

    Rows are spread pseudo-randomly across batches, so they arrive out of order and duplicates can
    land in different batches. The job restarts from its checkpoint after each batch, as it would
    under a scheduler. Calling this again resumes an interrupted replay. Files are moved to
    `<job folder>/landing/<table>`, where new files can be added after the backfill.
    """
    fs = FileSystem(job.spark)
    staging_dir, landing_dir = (
        join_path(job.folder, stage) for stage in ("waiting", "landing")
    )
    batch_expr = f"pmod(xxhash64(monotonically_increasing_id()), {batches:d}) AS batch"
    for name in table_names:
        fs.make_folder(join_path(landing_dir, name))
        if not fs.exists(join_path(staging_dir, name)):
            with fs.new_version(staging_dir, name) as path:
                tables[name].selectExpr("*", batch_expr).write.partitionBy(
                    "batch"
                ).parquet(path)

    streams = [
        read_stream(job.spark, join_path(landing_dir, name), name)
        for name in table_names
    ]
    queues = {name: fs.names(join_path(staging_dir, name)) for name in table_names}
    while True:
        for name, queue in queues.items():
            if queue:
                partition = queue.pop(0)
                target = join_path(
                    landing_dir, name, partition.replace("batch=", "replay-")
                )
                fs.rename(join_path(staging_dir, name, partition), target)
        job.start(*streams).awaitTermination()
        if not any(queues.values()):
            return job.result()
