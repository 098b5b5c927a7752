"""Loading a whole inbox at once leaves the same store as loading its files one by one."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from liftlog.jobs import exports as export_jobs
from liftlog.jobs import loads, streams
from liftlog.loader import Mode, load_exports
from liftlog.plain_sql import plain_sql
from liftlog.schemas import LABELS, STORE_TABLES
from liftlog.sources.folders import read_tables
from liftlog.sources.store import Store
from tests.support.awkward import write_tables
from tests.support.compare import (
    assert_same_rows,
    duckdb_rows,
    collect_rows,
    read_table_rows,
    collect_tuples,
)
from tests.support.slow_loader import Export, inbox, load_sequentially


def project_to_result_columns(rows, result):
    return ({column: row[column] for column in result.columns} for row in rows)


def assert_set_ids_unique_and_stable(sets, expected):
    """Every set has its own id, and the sets that no file wrote still have theirs."""
    ids = collect_tuples(sets, "set_id", "file_id IS NULL")
    assert len(dict(ids)) == len(ids)
    kept = sorted(row["set_id"] for row in expected if row["file_id"] is None)
    assert [set_id for set_id, is_kept in ids if is_kept] == kept


def assert_store_matches(store: Store, expected: dict, exports: list) -> None:
    for name in STORE_TABLES:
        table = store.read(name).drop("received_at", "set_id")
        assert_same_rows(table, project_to_result_columns(expected[name], table))
    assert_set_ids_unique_and_stable(
        store.read("exercise_sets"), expected["exercise_sets"]
    )
    verdicts = sorted((export.file_id, len(export.faults)) for export in exports)
    assert collect_tuples(store.read("ledger"), "file_id", "size(faults)") == verdicts
    rejected = sorted((e.file_id, e.delivery["content"]) for e in exports if e.faults)
    assert collect_tuples(store.read("quarantine"), "file_id", "content") == rejected


@pytest.fixture(scope="module")
def loaded(spark, folder, tmp_path_factory):
    """Gives the result and the store of a job that loads one. The jobs run side by side."""
    jobs = (
        loads.load_full_refresh,
        loads.load_incremental_upsert,
        loads.load_first_run,
        loads.load_inbox_with_restart,
        loads.load_report_per_file,
        loads.reload_failed_files,
        loads.relabel_store,
        streams.stream_export_inbox,
    )

    def run(job, out: str) -> tuple[DataFrame, Store]:
        return job(spark, folder, out), Store(spark, out)

    with ThreadPoolExecutor(len(jobs)) as pool:
        stores = tmp_path_factory.mktemp("stores")
        running = {
            job: pool.submit(run, job, str(stores / job.__name__)) for job in jobs
        }
        yield lambda job: running[job].result()


@pytest.mark.parametrize(
    ("job", "upserts"),
    [(loads.load_full_refresh, False), (loads.load_incremental_upsert, True)],
)
def test_load_in_one_mode(loaded, folder, tmp_path, job, upserts):
    exports = [export for export in inbox(folder) if export.is_upsert == upserts]
    expected = load_sequentially(folder, exports, seeded=True)

    report, store = loaded(job)

    assert_store_matches(store, expected, exports)
    model = write_tables(tmp_path, **expected)
    assert_same_rows(report, duckdb_rows(model, plain_sql("store_validation_report")))


def test_first_run(loaded, folder, tmp_path):
    expected = load_sequentially(folder, inbox(folder), seeded=False)

    totals, store = loaded(loads.load_first_run)

    assert_store_matches(store, expected, inbox(folder))
    model = write_tables(tmp_path, **expected)
    assert_same_rows(totals, duckdb_rows(model, plain_sql("v_exercise_totals")))


def test_restart_neither_loses_nor_doubles_a_file(loaded, folder, tmp_path):
    expected = load_sequentially(folder, inbox(folder), seeded=True)

    report, store = loaded(loads.load_inbox_with_restart)

    assert_store_matches(store, expected, inbox(folder))
    written = list(Path(store.folder, "data", "exercise_sets").iterdir())
    assert (store.version, len(written)) == (2, 3)
    applied = Counter(export.owner for export in inbox(folder) if not export.faults)
    rows = duckdb_rows(
        write_tables(tmp_path, **expected), plain_sql("store_validation_report")
    )
    assert_same_rows(
        report, (row | {"files_applied": applied[row["userid"]]} for row in rows)
    )


def get_validation_by_user(folder: Path, tables: dict) -> dict[int, dict]:
    """The validation report of some tables, with zeros and a failed gate for unknown users."""
    rows = duckdb_rows(
        write_tables(folder, **tables), plain_sql("store_validation_report")
    )
    nothing = dict.fromkeys(rows[0], 0) | dict.fromkeys(("first_date", "last_date"))
    nothing |= {"total_volume": 0.0, "ok": False}
    return defaultdict(lambda: nothing, {row["userid"]: row for row in rows})


def test_each_file_is_reported_with_the_store_right_after_it(
    spark, loaded, folder, tmp_path
):
    moments = defaultdict(list)

    def remember(export: Export, tables: dict) -> None:
        for name, rows in tables.items():
            moments[name] += [row | {"userid": export.file_id} for row in rows]

    load_sequentially(folder, inbox(folder), seeded=True, after_each=remember)
    standing = get_validation_by_user(tmp_path, moments)
    own = {
        r["file_id"]: r
        for r in collect_rows(export_jobs.export_validation_report(spark, folder))
    }
    skipped = Counter(
        r["file_id"]
        for r in collect_rows(export_jobs.skipped_export_rows(spark, folder))
    )

    report, store = loaded(loads.load_report_per_file)

    def expected(export: Export) -> dict:
        number = export.file_id
        figures = own[number] | standing[number] | {"skipped_records": skipped[number]}
        return (dict.fromkeys(report.columns) if export.faults else figures) | {
            "file_id": number,
            "userid": export.owner,
            "mode": "upsert" if export.is_upsert else "refresh",
            "status": "rejected" if export.faults else "applied",
        }

    assert_same_rows(
        report, project_to_result_columns(map(expected, inbox(folder)), report)
    )
    assert store.read("skipped_records").count() == skipped.total()
    in_two_loads = loaded(loads.load_inbox_with_restart)[1].read("load_report")
    assert_same_rows(in_two_loads.select(*report.columns), collect_rows(report))
    refreshes = loaded(loads.load_full_refresh)[1].read("load_report")
    assert_same_rows(
        refreshes.select(*report.columns),
        collect_rows(report.filter("mode = 'refresh'")),
    )


def test_failed_files_loaded_again_as_upserts(loaded, folder, tmp_path):
    def owner(export: Export) -> int:
        return -export.file_id if export.owner is None else export.owner

    def status(export: Export | None) -> str:
        return (
            "not_requested"
            if not export
            else "rejected" if export.faults else "applied"
        )

    first = inbox(folder)
    before = get_validation_by_user(
        tmp_path / "before", load_sequentially(folder, first, seeded=True)
    )
    again = {
        export.file_id: Export(
            export.delivery | {"userid": owner(export), "load_mode": "upsert"}
        )
        for export in first
        if export.faults or not before[export.owner]["ok"]
    }
    final = load_sequentially(folder, [*first, *again.values()], seeded=True)
    after = get_validation_by_user(tmp_path / "after", final)

    result, store = loaded(loads.reload_failed_files)

    expected = (
        after[owner(export)]
        | {
            "file_id": export.file_id,
            "userid": owner(export),
            "first_status": status(export),
        }
        | {"second_status": status(again.get(export.file_id))}
        | {
            "sets_before": before[owner(export)]["n_sets"],
            "ok_before": before[owner(export)]["ok"],
        }
        for export in first
    )
    assert_same_rows(result, project_to_result_columns(expected, result))
    assert store.read("ledger").count() == len(first) + len(again)
    logs = store.read("exercise_logs").drop("received_at")
    assert_same_rows(logs, project_to_result_columns(final["exercise_logs"], logs))


def test_hand_edits_then_a_full_refresh(loaded, folder, tmp_path):
    def keyed(rows) -> dict:
        return {(row["userid"], row["eid"]): row for row in rows}

    tables = {
        name: read_table_rows(folder, name) for name in (*STORE_TABLES, "muscle_rules")
    }
    edits = read_table_rows(folder, "muscle_map_edits")
    edits = keyed(sorted(edits, key=lambda edit: (edit["edited_at"], edit["edit_id"])))
    edited = keyed(tables["muscle_map"]) | edits
    known = keyed(tables["exercises"])
    start = write_tables(tmp_path, **tables | {"muscle_map": list(edited.values())})
    final = load_sequentially(
        start, [e for e in inbox(folder) if not e.is_upsert], seeded=True
    )
    exercises = keyed(final["exercises"])

    result, _ = loaded(loads.relabel_store)

    def expected(key: tuple, row: dict) -> dict:
        edit = edits.get(key)
        exercise = exercises.get(key, {})
        return row | {
            "edit_id": edit and edit["edit_id"],
            "group_before_refresh": known.get(key)
            and edited.get(key, {}).get("muscle_group"),
            "canonical_name": exercise.get("canonical_name"),
            "group_after_refresh": exercise.get("muscle_group"),
            "survived": edit and all(edit[label] == row[label] for label in LABELS),
        }

    rows = (expected(key, row) for key, row in keyed(final["muscle_map"]).items())
    assert_same_rows(result, project_to_result_columns(rows, result))


def test_streamed_inbox(loaded, folder):
    expected = load_sequentially(folder, inbox(folder), seeded=True)

    sessions, store = loaded(streams.stream_export_inbox)

    assert store.version == 3
    assert_store_matches(store, expected, inbox(folder))
    empty = {"n_logs": 0, "n_sets": 0, "volume": 0.0}
    by_id = {
        (row["userid"], row["id"]): row | empty for row in expected["workout_sessions"]
    }
    by_log = {}
    for log in expected["exercise_logs"]:
        if session := by_id.get((log["userid"], log["session_id"])):
            by_log[log["userid"], log["id"]] = session
            session["n_logs"] += 1
    for one in expected["exercise_sets"]:
        if session := by_log.get((one["userid"], one["exercise_log_id"])):
            session["n_sets"] += 1
            session["volume"] += one["volume"] or 0
    assert_same_rows(sessions, project_to_result_columns(by_id.values(), sessions))


def test_sharded_store_loaded_newest_files_first(spark, awkward_folder, tmp_path):
    tables = read_tables(spark, awkward_folder)
    exports = inbox(awkward_folder)
    deliveries = tables["export_files"]
    for batch in (exports[40:], exports[38:40], exports):
        result = load_exports(
            deliveries.filter(
                deliveries.file_id.isin([export.file_id for export in batch])
            ),
            str(tmp_path),
            Mode.PER_FILE,
            rules=tables["muscle_rules"],
            seed=tables,
            shards=5,
        )
    expected = load_sequentially(awkward_folder, exports, seeded=True)
    assert_store_matches(result.store, expected, exports)
    model = write_tables(tmp_path / "model", **expected)
    report = result.store.read("validation_report").drop("problems")
    assert_same_rows(report, duckdb_rows(model, plain_sql("store_validation_report")))


def get_expected_rows_after_upserts(folder: str, table: str) -> list[dict]:
    return load_sequentially(
        folder, [e for e in inbox(folder) if e.is_upsert], seeded=True
    )[table]


def test_upserted_logs(spark, folder):
    stored = {
        (row["userid"], row["id"]) for row in read_table_rows(folder, "exercise_logs")
    }

    def action(log: dict) -> str:
        if log["file_id"] is None:
            return "kept"
        return "overwritten" if (log["userid"], log["id"]) in stored else "inserted"

    merged = loads.upsert_exercise_logs(spark, folder)
    expected = (
        log | {"action": action(log)}
        for log in get_expected_rows_after_upserts(folder, "exercise_logs")
    )
    assert_same_rows(merged, project_to_result_columns(expected, merged))


def test_replaced_sets(spark, folder, tmp_path):
    expected = get_expected_rows_after_upserts(folder, "exercise_sets")
    so_far = Counter()
    kept = (one for one in expected if one["file_id"] is None)
    for one in sorted(kept, key=lambda one: (one["set_index"] or 0, one["set_id"])):
        so_far[one["userid"], one["exercise_log_id"]] += 1
        one["set_no"] = so_far[one["userid"], one["exercise_log_id"]]

    merged = loads.upsert_replace_sets(spark, folder, str(tmp_path))

    assert_same_rows(merged, project_to_result_columns(expected, merged))
    assert_set_ids_unique_and_stable(
        spark.read.parquet(str(tmp_path / "exercise_sets")), expected
    )


def test_refresh_preview(spark, folder):
    last_refresh = {
        e.owner: e for e in inbox(folder) if not e.is_upsert and not e.faults
    }
    stored = read_table_rows(folder, "workout_sessions")
    expected = []
    for user, export in last_refresh.items():
        old = {row["id"]: row for row in stored if row["userid"] == user}
        new = export.latest("workout_sessions")
        changes = dict.fromkeys(old, ("deleted", "")) | dict.fromkeys(
            new, ("inserted", "")
        )
        for key in old.keys() & new.keys():
            differing = ",".join(
                sorted(c for c in old[key] if old[key][c] != new[key][c])
            )
            changes[key] = ("updated" if differing else "unchanged", differing)
        expected += [
            (user, key, export.file_id, *change) for key, change in changes.items()
        ]
    assert collect_tuples(loads.refresh_session_changes(spark, folder)) == sorted(
        expected
    )
