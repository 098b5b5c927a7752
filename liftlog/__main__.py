"""Check and load exports, correct the muscle map, query the store, or run one of the jobs."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from liftlog.functions.dates import utc_today
from liftlog.jobs.registry import JOBS
from liftlog.loader import (
    LoadResult,
    Mode,
    open_existing_store,
    load_exports,
    relabel_store,
    reload_exports,
    require_ok,
)
from liftlog.plans.catalog import register_catalog
from liftlog.plans.default_rules import default_rules
from liftlog.plans.export_checks import IS_ACCEPTED, validation_report
from liftlog.plans.gate import GateError
from liftlog.plans.merges import Batch
from liftlog.plans.reports import (
    ALL_TIME,
    SCORE_BASES,
    SET_TYPE_FILTERS,
    Period,
    Selection,
)
from liftlog.schemas import INPUT_SCHEMAS, LOAD_METADATA_SCHEMAS
from liftlog.session import build_session
from liftlog.sources.drop_folder import as_deliveries, read_exports
from liftlog.sources.folders import is_store, read_tables
from liftlog.sources.scratch import temporary_folder
from liftlog.sources.store import Store

logger = logging.getLogger("liftlog")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a file was rejected or a quality gate failed."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except GateError as failure:
        logger.error("%s", failure)
        return 1
    return 0


def check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report on export files without loading them, with all that a load would reject them for."""
    with temporary_folder(spark, "check") as scratch:
        files = _read_deliveries(spark, options, scratch)
        batch = Batch.stage(
            files.withColumn("load_mode", lit(_get_load_mode(options).value)), scratch
        )
        figures = validation_report(batch.records.repartition("file_id"))
        report = (
            files.select("file_id", "file_name")
            .join(figures, "file_id")
            .join(batch.verdicts.select("file_id", "faults"), "file_id")
            .withColumn("ok", expr(f"ok AND {IS_ACCEPTED}"))
        )
        report = batch.keep("report", report.drop("file_id"))
        _write_or_show(report, options.output)
        _print_rows(report.selectExpr("file_name", "inline(faults)"))
        _print_rows(report.selectExpr("file_name", "explode(problems) AS problem"))
        if not report.filter("NOT ok").isEmpty():
            raise GateError("some files would be rejected, or fail the quality gate")


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply export files to a store, which the first load creates."""
    apply = (
        reload_exports
        if options.again
        else partial(load_exports, shards=options.shards)
    )
    with temporary_folder(spark, "listing") as scratch:
        result = apply(
            _read_deliveries(spark, options, scratch),
            options.store,
            _get_load_mode(options),
            rules=_load_rules(spark, options.rules),
            before_commit=partial(_report_load, options=options),
        )
    require_ok(result)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite each table of a store in one piece, which makes reading it cheaper."""
    store = open_existing_store(spark, options.store)
    store.compact()
    store.commit()


def relabel(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply hand edits and the labelling rules to a store's muscle map."""
    edits = _read_curated(spark, options.edits, "muscle_map") if options.edits else None
    relabel_store(Store(spark, options.store), _load_rules(spark, options.rules), edits)


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Query the tables and views, and the records of a store's loads."""
    tables = read_tables(spark, options.folder)
    records = LOAD_METADATA_SCHEMAS if is_store(spark, options.folder) else ()
    register_catalog(
        tables if options.user is None else tables.of_user(options.user), also=records
    )
    _write_or_show(spark.sql(options.statement), options.output)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job, with those of the options that it takes."""
    job = JOBS[options.job]
    parameters = inspect.signature(job).parameters
    picks = (
        options.area,
        options.muscle,
        options.exercise,
        options.set_type,
        options.basis,
    )
    offered = {
        "today": options.today,
        "period": Period(
            options.since or Period.last_year(options.today).start, options.today
        ),
        "selections": [Selection(*picks)],
        "strict": options.strict,
        "out": options.into,
    }
    if (
        not options.since
        and "period" in parameters
        and parameters["period"].default == ALL_TIME
    ):
        del offered["period"]
    accepted = offered.keys() & parameters.keys()
    rows = job(spark, options.folder, **{name: offered[name] for name in accepted})
    _write_or_show(rows, options.output)


def _read_deliveries(
    spark: SparkSession, options: argparse.Namespace, scratch: str
) -> DataFrame:
    return as_deliveries(
        read_exports(spark, *options.exports, scratch=scratch), options.user
    )


def _get_load_mode(options: argparse.Namespace) -> Mode:
    return Mode.UPSERT if options.upsert else Mode.FULL_REFRESH


def _report_load(result: LoadResult, options: argparse.Namespace) -> None:
    _write_or_show(result.report, options.output)
    _print_rows(result.rejections.selectExpr("file_name", "inline(faults)"))
    _print_rows(result.failures.selectExpr("userid", "explode(problems) AS problem"))
    if options.strict:
        require_ok(result)


def _print_rows(rows: DataFrame) -> None:
    """Print every row under a header, holding one partition at a time."""
    for number, row in enumerate(rows.toLocalIterator()):
        if not number:
            print(*rows.columns, sep="|")
        print(*row, sep="|")


def _load_rules(spark: SparkSession, path: str | None) -> DataFrame:
    return _read_curated(spark, path, "muscle_rules") if path else default_rules(spark)


def _read_curated(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A hand-kept table: Parquet, or CSV with the declared header. Any slip in it is an error."""
    reader = spark.read.schema(INPUT_SCHEMAS[table])
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, mode="FAILFAST", escape='"'
        )
    return reader.parquet(path)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=40)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="liftlog", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for command in (check, load, compact, relabel, sql, run):
        parsers[command] = subparsers.add_parser(command.__name__, help=command.__doc__)
        parsers[command].set_defaults(command=command)

    def add(name: str, commands: Sequence[Callable], meaning: str, **details) -> None:
        for command in commands:
            parsers[command].add_argument(name, help=meaning, **details)

    day = dt.date.fromisoformat
    add("store", [load, compact, relabel], "the store's folder")
    add("exports", [check, load], "export files, or folders of them", nargs="+")
    add("statement", [sql], "a Spark SQL query")
    add("job", [run], ", ".join(JOBS), choices=JOBS, metavar="job")
    add("folder", [sql, run], "a store, or a folder of Parquet tables")
    add(
        "--user",
        [check, load],
        "the owner; by default each file names its own",
        type=int,
    )
    add("--user", [sql], "see only this user, and read only their shard", type=int)
    add("--upsert", [check, load], "merge instead of replacing", action="store_true")
    add(
        "--again",
        [load],
        "load even the files that were applied before",
        action="store_true",
    )
    add("--shards", [load], "for a new store; about one per GiB", type=int, default=1)
    add(
        "--strict", [load], "commit nothing unless all checks pass", action="store_true"
    )
    add("--strict", [run], "fail if a validation report does", action="store_true")
    add(
        "--rules",
        [load, relabel],
        "labelling rules to use instead of the built-in ones",
    )
    add("--edits", [relabel], "rows of the muscle map that replace the stored ones")
    add("--today", [run], "the last day of a report", type=day, default=utc_today())
    add(
        "--since",
        [run],
        "its first day; by default a year earlier, or none for panels",
        type=day,
    )
    add("--area", [run], "a training area, such as Legs")
    add("--muscle", [run], "a muscle group, which wins over the area")
    add("--exercise", [run], "an exercise name, which wins over both")
    add(
        "--set-type",
        [run],
        "the sets that count",
        choices=SET_TYPE_FILTERS,
        default="working",
    )
    add(
        "--basis",
        [run],
        "the set that is scored",
        choices=SCORE_BASES,
        default="heaviest",
    )
    add(
        "--into",
        [run],
        "the folder for what a job itself writes, such as panels or a store",
    )
    add(
        "--output",
        [check, load, sql, run],
        "write all rows here instead of showing the first few",
    )
    return parser


if __name__ == "__main__":
    sys.exit(main())
