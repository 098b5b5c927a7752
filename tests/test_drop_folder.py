"""Tests for ingesting exports from a drop folder, from raw file reads through to the CLI."""

import hashlib
import os

import pytest
from pyspark.errors import AnalysisException

from liftlog.__main__ import main
from liftlog.sources.drop_folder import as_deliveries, describe_exports, read_exports
from liftlog.sources.store import Store
from tests.support.compare import collect_tuples
from tests.support.small_export import SMALL_EXPORT

# Synthetic test data. The third file is deliberately not valid UTF-8.
SAMPLE_FILES = {
    "1 with mark.csv": b"\xef\xbb\xbf\r\na\r\n \t\nb\x0bc",
    "2+empty%.csv": b"",
    "3-damaged.csv": b"a\xffb",
    "4-empty-again.csv": b"",
}


@pytest.fixture
def drop_folder(tmp_path) -> str:
    for name, raw in SAMPLE_FILES.items():
        (tmp_path / name).write_bytes(raw)
        os.utime(tmp_path / name, (0, len(name)))
    return str(tmp_path)


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr("liftlog.__main__.build_session", lambda: spark)
    return lambda *args: main([str(arg) for arg in args])


def test_reads_all_files_in_full_including_empty_and_corrupt(spark, drop_folder):
    deliveries_df = as_deliveries(read_exports(spark, drop_folder))
    expected = [
        (name, raw.decode(errors="replace"), len(name))
        for name, raw in SAMPLE_FILES.items()
    ]
    assert (
        collect_tuples(
            deliveries_df, "file_name", "content", "unix_seconds(received_at)"
        )
        == expected
    )


def test_describe_exports_maps_duplicates_to_earliest_copy(spark, drop_folder):
    files_df = read_exports(spark, drop_folder).selectExpr(
        "*",
        "bigint(left(substring_index(uri, '/', -1), 1)) AS file_id",
        "timestamp_seconds(-file_id) AS received_at",
    )
    digests = [hashlib.sha256(raw).hexdigest() for raw in SAMPLE_FILES.values()]
    assert collect_tuples(describe_exports(files_df)) == [
        (1, 14, True, 3, digests[0], 1),
        (2, 0, False, 0, digests[1], 4),
        (3, 3, False, 1, digests[2], 3),
        (4, 0, False, 0, digests[3], 4),
    ]


def test_reads_exports_with_hidden_or_special_names_exactly_once(spark, tmp_path):
    (tmp_path / "_ä b" / ".c").mkdir(parents=True)
    for name in ("_x.csv", ".y.csv", "_ä b/.c/z[1]*.gz", "_SUCCESS", "._x.csv.crc"):
        (tmp_path / name).write_text("text")
    paths = (tmp_path, tmp_path / "_x.csv", tmp_path / "_ä b/.c/z[1]*.gz")
    deliveries_df = as_deliveries(read_exports(spark, *map(str, paths)))
    assert collect_tuples(deliveries_df, "file_name") == [
        (".y.csv",),
        ("_x.csv",),
        ("z[1]*.gz",),
    ]
    assert collect_tuples(deliveries_df, "content") == [("text",)] * 3


def test_missing_path_raises(spark, drop_folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_exports(spark, drop_folder, f"{drop_folder}/missing.csv")


def test_cli_end_to_end(spark, tmp_path, capsys, command_line):
    export = tmp_path / "export.csv"
    edits = tmp_path / "edits.csv"
    store = tmp_path / "store"
    output_dir = tmp_path / "weeks"
    export.write_text(SMALL_EXPORT)
    edits.write_text(
        "eid,userid,muscle_group,movement,is_compound\n5001,7,triceps,push,true\n"
    )
    filters = ("--today", "2024-12-31", "--since", "2024-12-01", "--muscle", "triceps")

    assert command_line("check", export) == 0
    assert command_line("load", store, export) == 0
    assert command_line("relabel", store, "--edits", edits) == 0
    assert (
        command_line(
            "sql", "SELECT lifetime_volume FROM v_overview", store, "--user", 7
        )
        == 0
    )
    assert (
        command_line("run", "report_deep_dive", store, *filters, "--output", output_dir)
        == 0
    )

    assert "6130.0" in capsys.readouterr().out
    assert collect_tuples(spark.read.parquet(str(output_dir)), "sets", "volume") == [
        (2, 930.0)
    ]


def test_cli_reports_all_rejected_files_and_failed_users(
    tmp_path, capsys, command_line
):
    exports = [tmp_path / "empty.csv", *(tmp_path / f"twice{n}.csv" for n in range(25))]
    exports[0].touch()
    for export in exports[1:]:
        export.write_text("### NOTES #\n_id\n1\n1")
    assert command_line("load", tmp_path / "store", *exports, "--user", 7) == 1
    stdout = capsys.readouterr().out
    assert all(f"twice{n}.csv|repeated_key|NOTES" in stdout for n in range(25))
    assert "7|no sessions" in stdout

    assert (
        command_line(
            "sql", "SELECT count(*) * 1001 FROM quarantine", tmp_path / "store"
        )
        == 0
    )
    assert "25025" in capsys.readouterr().out


def test_newer_export_supersedes_older_empty_file(spark, tmp_path, command_line):
    empty_file = tmp_path / "empty.csv"
    export = tmp_path / "export.csv"
    empty_file.touch()
    export.write_text(SMALL_EXPORT)
    os.utime(empty_file, (0, 1_600_000_000))
    os.utime(export, (0, 1_700_000_000))
    checkpoints_before = os.listdir(spark.conf.get("spark.checkpoint.dir"))

    assert (
        command_line("load", tmp_path / "store", empty_file, export, "--user", 7) == 0
    )

    assert Store(spark, str(tmp_path / "store")).read("exercise_sets").count() == 8
    assert os.listdir(spark.conf.get("spark.checkpoint.dir")) == checkpoints_before


def test_check_rejects_duplicate_keys_unless_upsert(tmp_path, capsys, command_line):
    export = tmp_path / "export.csv"
    export.write_text(SMALL_EXPORT + "### NOTES #\n_id\n1\n1")
    assert command_line("check", export) == 1
    assert "export.csv|repeated_key|NOTES" in capsys.readouterr().out
    assert command_line("check", export, "--upsert") == 0
