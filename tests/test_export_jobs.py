"""Test the export jobs against a row-by-row reference parser."""

from collections import Counter, defaultdict

import pytest

from liftlog.jobs import exports as jobs
from liftlog.plans.gate import GateError
from liftlog.sources.layouts import ALL_LAYOUTS, LOGS, SET_ROWS, SETTINGS, CellType
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.slow_loader import (
    Export,
    effort,
    inbox,
    known_set_type,
    read_cell,
    unpack,
)


def assert_same_tuples(result, expected):
    assert_same_rows(
        result, (dict(zip(result.columns, row, strict=True)) for row in expected)
    )


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.build_settings, "user_settings"),
        (jobs.build_sessions, "workout_sessions"),
        (jobs.build_exercises, "exercises"),
        (jobs.build_exercise_logs, "exercise_logs"),
        (jobs.build_unified_sets, "exercise_sets"),
        (jobs.build_records, "exercise_records"),
        (jobs.build_bodyweight, "bodyweight"),
        (jobs.build_notes, "workout_notes"),
        (jobs.build_custom_exercises, "custom_exercises"),
    ],
)
def test_builder_matches_reference(spark, folder, job, table):
    rows = (row for export in inbox(folder) for row in export.rows(table))
    assert_same_rows(job(spark, folder), rows)


def test_split_export_sections(spark, folder):
    expected = (
        (export.file_id, name, export.occurrences[name], len(lines), "\n".join(lines))
        for export in inbox(folder)
        for name, lines in export.bodies.items()
    )
    assert_same_tuples(jobs.split_export_sections(spark, folder), expected)


def test_parse_section_cells(spark, folder):
    expected = (
        (export.file_id, section, row_no, name, cell)
        for export in inbox(folder)
        for section in export.bodies
        for row_no, record in enumerate(export.records(section), 1)
        for name, cell in record.items()
    )
    assert_same_tuples(jobs.parse_section_cells(spark, folder), expected)


def test_header_drift(spark, folder):
    known_headers = defaultdict(
        set, {layout.section: set(layout.headers) for layout in ALL_LAYOUTS}
    )
    files_by_layout = group_by_key(
        ((section, *export.header(section)), export)
        for export in inbox(folder)
        for section, lines in export.bodies.items()
        if lines
    )
    expected = (
        (
            section,
            ",".join(header),
            len(files),
            sum(len(export.records(section)) for export in files),
            files[0].arrival[0],
            files[-1].arrival[0],
            ",".join(sorted(known_headers[section] - set(header))),
            ",".join(sorted(set(header) - known_headers[section])),
        )
        for (section, *header), files in files_by_layout.items()
    )
    assert_same_tuples(jobs.export_header_drift(spark, folder), expected)


def test_profile_export_cells(spark, folder):
    def classify_cell(cell_type: CellType, cell: str) -> str:
        base_type = {
            CellType.EPOCH: CellType.BIGINT,
            CellType.MEASURE: CellType.NUMBER,
        }.get(cell_type)
        if not cell:
            return "blank"
        if base_type and read_cell(base_type, cell) == 0:
            return "placeholder"
        cell_type = (
            CellType.BIGINT if cell_type in (CellType.INT, CellType.FLAG) else cell_type
        )
        return "junk" if read_cell(cell_type, cell) is None else "valid"

    statuses_by_column = group_by_key(
        (
            (layout.section, field.header),
            classify_cell(field.kind, record.get(field.header, "")),
        )
        for export in inbox(folder)
        for layout in ALL_LAYOUTS
        for record in export.records(layout.section)
        for field in layout.fields
    )
    expected = (
        (
            *column,
            len(statuses),
            *map(statuses.count, ("blank", "placeholder", "junk", "valid")),
        )
        for column, statuses in statuses_by_column.items()
    )
    assert_same_tuples(jobs.profile_export_cells(spark, folder), expected)


def test_normalize_set_types(spark, folder):
    file_ids_by_type = group_by_key(
        (record.get("set_type", ""), export.file_id)
        for export in inbox(folder)
        for record in export.records(SET_ROWS.section)
    )
    expected = (
        (
            raw,
            known_set_type(raw) or "default",
            bool(known_set_type(raw)),
            len(ids),
            len(set(ids)),
        )
        for raw, ids in file_ids_by_type.items()
    )
    assert_same_tuples(jobs.normalize_set_types(spark, folder), expected)


def test_explode_packed_sets(spark, folder):
    expected = (
        (export.file_id, log["row_no"], index, *parsed_set)
        for export in inbox(folder)
        for log in export.typed(LOGS)
        for index, parsed_set in enumerate(unpack(log["raw_logs"] or ""))
    )
    assert_same_tuples(jobs.explode_packed_sets(spark, folder), expected)


def get_logs_with_owner(folder: str) -> list[tuple[Export, dict]]:
    logs = ((export, log) for export in inbox(folder) for log in export.typed(LOGS))
    return [
        (export, log) for export, log in logs if None not in (export.owner, log["eid"])
    ]


def test_exercise_rename_history(spark, folder):
    sorted_logs = sorted(
        get_logs_with_owner(folder), key=lambda pair: pair[0].stamp(pair[1])
    )
    logs_by_exercise = group_by_key(
        ((log["userid"], log["eid"]), log) for _, log in sorted_logs
    )
    expected = []
    for exercise, logs in logs_by_exercise.items():
        times_by_name = group_by_key((log["ename"], log["log_time"]) for log in logs)
        for name, times in times_by_name.items() if len(times_by_name) > 1 else ():
            time_range = (agg(filter(None, times), default=None) for agg in (min, max))
            expected.append(
                (
                    *exercise,
                    name or "",
                    len(times),
                    *time_range,
                    name == logs[-1]["ename"],
                )
            )
    assert_same_tuples(jobs.exercise_rename_history(spark, folder), expected)


def test_exercise_name_families(spark, folder):
    logs = [log for _, log in get_logs_with_owner(folder) if log["ename"]]
    users_by_name = group_by_key((log["ename"], log["userid"]) for log in logs)
    aliases = group_by_key(
        ((log["userid"], log["eid"], log["is_system"]), log["ename"]) for log in logs
    )
    components = {name: {name} for name in users_by_name}
    for names in aliases.values():
        merged = set().union(*(components[name] for name in names))
        components |= dict.fromkeys(merged, merged)
    expected = (
        (name, min(members), len(members), len(set(users_by_name[name])))
        for name, members in components.items()
    )
    assert_same_tuples(jobs.exercise_name_families(spark, folder), expected)


def test_skipped_rows_are_quarantined_with_raw_values(spark, folder, tmp_path):
    def get_skip_reason(export: Export, layout, row: dict) -> tuple[str, str] | None:
        if layout is SET_ROWS and row["exercise_log_id"] not in export.latest(
            "exercise_logs"
        ):
            return (
                "no_log_id" if row["exercise_log_id"] is None else "orphan"
            ), "exercise_log_id"
        if layout not in (SET_ROWS, SETTINGS) and row["id"] is None:
            return "no_id", "_id"
        return (
            ("no_date", "mydate")
            if layout is LOGS and not row["workout_date"]
            else None
        )

    expected = [
        (
            export.file_id,
            layout.section,
            row["row_no"],
            reason[0],
            record.get(reason[1], ""),
        )
        for export in inbox(folder)
        for layout in ALL_LAYOUTS
        for row, record in zip(export.typed(layout), export.records(layout.section))
        if (reason := get_skip_reason(export, layout, row))
    ]
    assert_same_tuples(jobs.skipped_export_rows(spark, folder, str(tmp_path)), expected)
    missing_date_df = spark.read.parquet(str(tmp_path / "skipped_records")).filter(
        "reason = 'no_date'"
    )
    assert {row.record["mydate"] == row.cell for row in missing_date_df.collect()} == {
        True
    }


def test_rejected_files_are_quarantined_unchanged(spark, folder, tmp_path):
    rejected = [export for export in inbox(folder) if export.faults]
    expected = (
        (export.file_id, *fault) for export in rejected for fault in export.faults
    )
    assert_same_tuples(
        jobs.rejected_export_files(spark, folder, str(tmp_path)), expected
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(
        quarantine_df.drop("faults"), (export.delivery for export in rejected)
    )


def report_of(export: Export) -> tuple:
    logs = export.latest("exercise_logs")
    sets = export.rows("exercise_sets")
    sets_by_log = group_by_key(
        (set_row["exercise_log_id"], set_row) for set_row in sets
    )
    source_counts = Counter(log_sets[0]["source"] for log_sets in sets_by_log.values())
    names_by_eid = group_by_key(
        (log["eid"], log["ename"]) for log in export.typed(LOGS)
    )
    epley_checks = [
        any(
            abs(best - 30 * reported) <= 30
            for best in sorted({*map(effort, log_sets)} - {None})[-1:]
        )
        for log_id, log_sets in sets_by_log.items()
        if (reported := logs[log_id]["est_1rm_reported"]) is not None
    ]
    other_tables = (
        "exercises",
        "exercise_records",
        "bodyweight",
        "workout_notes",
        "custom_exercises",
    )
    core_counts = (len(export.latest("workout_sessions")), len(logs), len(sets))
    return (
        export.file_id,
        export.owner,
        *core_counts,
        *(len(export.latest(table)) for table in other_tables),
        *(
            agg((log["workout_date"] for log in logs.values()), default=None)
            for agg in (min, max)
        ),
        source_counts["set_log"],
        source_counts["parsed_string"],
        sum(set_row["source"] == "parsed_string" for set_row in sets),
        sum(
            len(rows)
            for log_id, rows in export.set_rows.items()
            if log_id not in {None, *logs}
        ),
        sum(
            len(set(names)) > 1
            for eid, names in names_by_eid.items()
            if eid is not None
        ),
        len(epley_checks),
        sum(epley_checks),
        all(core_counts) and 10 * sum(epley_checks) >= 9 * len(epley_checks),
    )


def test_validation_report_includes_failure_reasons(spark, folder, tmp_path, caplog):
    report_df = jobs.export_validation_report(spark, folder, str(tmp_path))
    assert_same_tuples(report_df, map(report_of, inbox(folder)))
    for row in collect_rows(
        spark.read.parquet(str(tmp_path / "export_validation_report"))
    ):
        assert bool(row["problems"]) != row["ok"]
        assert ("no sets" in row["problems"]) == (row["n_sets"] == 0)
    assert "with no sets" in caplog.text


def test_strict_validation_raises(spark, awkward_folder):
    with pytest.raises(GateError, match="agreement below 90%"):
        jobs.export_validation_report(spark, awkward_folder, strict=True)
