"""Row-by-row reference implementation of parsing and loading, used to verify the Spark plans.

It shares only the header mappings with the Spark code, parses CSV with Python's csv module, and
applies files strictly sequentially.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from contextlib import suppress
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property

from liftlog.schemas import LABELS, STORE_TABLES
from liftlog.sources import layouts
from liftlog.sources.layouts import CellType, Layout
from tests.support.compare import read_table_rows

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
KEYED_SECTIONS = {
    "user_settings": layouts.SETTINGS,
    "workout_sessions": layouts.SESSIONS,
    "exercise_logs": layouts.LOGS,
    "exercise_records": layouts.RECORDS,
    "bodyweight": layouts.PROFILE,
    "workout_notes": layouts.NOTES,
    "custom_exercises": layouts.CUSTOM,
}


def read_cell(cell_type: CellType, cell: str):
    """Parse a trimmed cell as the given type, returning None if it has no valid value."""
    if cell_type is CellType.TEXT:
        return cell or None
    if cell_type is CellType.FLAG:
        return read_cell(CellType.BIGINT, cell) == 1
    with suppress(ValueError, ArithmeticError):
        if cell_type in (CellType.DATE, CellType.DATE_TIME):
            return _parse_date_or_time(cell_type, cell.strip('"'))
        if re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", cell, re.ASCII | re.IGNORECASE
        ):
            return _parse_number(cell_type, Decimal(cell))
    return None


def _parse_date_or_time(cell_type: CellType, text: str):
    date_pattern = r"(\d{4})-(\d\d?)-(\d\d?)"
    if cell_type is CellType.DATE:
        match = re.fullmatch(date_pattern, text[:10], re.ASCII)
        return match and dt.date(*map(int, match.groups()))
    match = re.fullmatch(
        rf"{date_pattern}(?: (\d\d?):(\d\d?):(\d\d?))?", text, re.ASCII
    )
    return match and dt.datetime(*map(int, match.groups("0")), tzinfo=dt.UTC)


def _parse_number(cell_type: CellType, value: Decimal):
    if not -(10**20) < value < 10**20:
        return None
    if cell_type in (CellType.NUMBER, CellType.MEASURE):
        value = value.quantize(Decimal("1e-6"), ROUND_HALF_UP)
        return (
            value
            if abs(value) < 10**12 and (value or cell_type is CellType.NUMBER)
            else None
        )
    int_value = int(value)
    limit = 2**31 if cell_type is CellType.INT else 2**63
    if cell_type is CellType.EPOCH:
        return EPOCH + dt.timedelta(seconds=int_value) if int_value else None
    return int_value if -limit <= int_value < limit else None


def unpack(packed: str) -> list[tuple[Decimal, int]]:
    matches = (
        re.fullmatch("([^xX]*)[xX]([^xX]*)", chunk) for chunk in packed.split(",")
    )
    pairs = (
        (
            read_cell(CellType.NUMBER, match[1].strip()),
            read_cell(CellType.INT, match[2].strip()),
        )
        for match in matches
        if match
    )
    return [pair for pair in pairs if None not in pair]


def known_set_type(cell: str) -> str | None:
    if re.fullmatch("warm[- ]?up", cell.lower()):
        return "warm-up"
    return cell.lower() if re.fullmatch("default|failure|drop", cell.lower()) else None


def parse_csv_rows(lines: list[str]) -> list[list[str]]:
    """Parse CSV lines into rows of trimmed cells, keeping blank rows."""
    return [
        [cell.strip() for cell in row]
        for row in csv.reader(f"{line}\n" for line in lines)
    ]


class Export:
    """A parsed export file and the rows it would load."""

    def __init__(self, delivery: dict) -> None:
        self.delivery = delivery
        self.file_id = delivery["file_id"]
        self.arrival = (delivery["received_at"], self.file_id)
        self.is_upsert = delivery["load_mode"] == "upsert"

        text = delivery["content"].removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        lines = [line for line in text.splitlines() if line.strip()]
        markers = [
            re.fullmatch(r"###\s(.+)\s#+|######+", line.rstrip()) for line in lines
        ]
        boundaries = [index for index, marker in enumerate(markers) if marker]
        sections = [
            (markers[start][1].strip().upper(), lines[start + 1 : stop])
            for start, stop in zip(boundaries, [*boundaries[1:], None])
            if markers[start][1]
        ]
        self.occurrences = Counter(name for name, _ in sections)
        last_index_by_name = {name: index for index, (name, _) in enumerate(sections)}
        self.bodies = dict(
            sections[index] for index in sorted(last_index_by_name.values())
        )

    def header(self, section: str) -> list[str]:
        return next(iter(parse_csv_rows(self.bodies.get(section, [])[:1])), [])

    @cache
    def records(self, section: str) -> list[dict[str, str]]:
        header = self.header(section)
        rows = filter(any, parse_csv_rows(self.bodies.get(section, [])[1:]))
        return [dict(zip(header, row + [""] * len(header))) for row in rows]

    @cached_property
    def owner(self) -> int | None:
        user_ids = (
            read_cell(CellType.BIGINT, record.get("USERID", ""))
            for section in self.bodies
            for record in self.records(section)
        )
        return next(
            (uid for uid in (self.delivery["userid"], *user_ids) if uid is not None),
            None,
        )

    @cache
    def typed(self, layout: Layout) -> list[dict]:
        fields = [field for field in layout.fields if field.header != "USERID"]
        return [
            {"file_id": self.file_id, "row_no": row_no, "userid": self.owner}
            | {f.column: read_cell(f.kind, record.get(f.header, "")) for f in fields}
            for row_no, record in enumerate(self.records(layout.section), 1)
        ]

    @cache
    def rows(self, table: str) -> list[dict]:
        if table == "exercises":
            return self._exercises()
        if table == "exercise_sets":
            return [
                row
                for log in self.latest("exercise_logs").values()
                for row in self._sets(log)
            ]
        rows = [
            row
            for row in self.typed(KEYED_SECTIONS[table])
            if row.get("id", 0) is not None
        ]
        if table == "exercise_logs":
            sessions = self.latest("workout_sessions")
            return [
                _to_stored_log(row, sessions) for row in rows if row["workout_date"]
            ]
        return [add_derived_measures(table, row) for row in rows]

    def latest(self, table: str) -> dict[int, dict]:
        return {row[STORE_TABLES[table].key[1]]: row for row in self.rows(table)}

    def stamp(self, log: dict) -> int:
        cell = self.records("EXERCISE LOGS")[log["row_no"] - 1].get("logTime", "")
        return read_cell(CellType.BIGINT, cell) or 0

    def _exercises(self) -> list[dict]:
        custom_exercises = reversed(self.rows("custom_exercises"))
        logs = sorted(self.typed(layouts.LOGS), key=self.stamp)
        exercises_by_id = {row["id"]: (row["name"], False) for row in custom_exercises}
        exercises_by_id |= {
            log["eid"]: (log["ename"], log["is_system"]) for log in logs
        }
        return [
            {
                "file_id": self.file_id,
                "userid": self.owner,
                "eid": eid,
                "is_system": is_system,
            }
            | {"canonical_name": name or f"Exercise {eid}"}
            for eid, (name, is_system) in exercises_by_id.items()
            if eid is not None
        ]

    @cached_property
    def set_rows(self) -> dict[int | None, list[dict]]:
        sets_by_log = defaultdict(list)
        for row in sorted(
            self.typed(layouts.SET_ROWS), key=lambda row: row["set_index"] or 0
        ):
            sets_by_log[row["exercise_log_id"]].append(row)
        return dict(sets_by_log)

    def _sets(self, log: dict) -> list[dict]:
        logged_sets = [
            {
                column: row[column]
                for column in ("set_index", "weight_lbs", "reps", "set_time")
            }
            | {
                "set_type": known_set_type(row["set_type"] or "") or "default",
                "source": "set_log",
            }
            for row in self.set_rows.get(log["id"], [])
        ]
        parsed_sets = [
            {
                "set_index": index,
                "weight_lbs": weight,
                "reps": reps,
                "set_time": log["log_time"],
            }
            | {"set_type": "default", "source": "parsed_string"}
            for index, (weight, reps) in enumerate(unpack(log["raw_logs"]))
        ]
        parent_keys = {
            "file_id": self.file_id,
            "userid": self.owner,
            "exercise_log_id": log["id"],
        }
        return [
            add_derived_measures(
                "exercise_sets", {**parent_keys, "set_no": set_no, **row}
            )
            for set_no, row in enumerate(logged_sets or parsed_sets, 1)
        ]

    @cached_property
    def faults(self) -> list[tuple[str, str, int]]:
        null_key_count = sum(
            row["row_id"] is None for row in self.rows("user_settings")
        )
        violations = [("null_key", "SETTING", null_key_count)]
        for table, layout in {} if self.is_upsert else KEYED_SECTIONS.items():
            key_counts = Counter(
                row[STORE_TABLES[table].key[1]] for row in self.rows(table)
            )
            duplicate_count = sum(
                count - 1 for key, count in key_counts.items() if key is not None
            )
            violations.append(("repeated_key", layout.section, duplicate_count))
        return [("no_owner", "", 0)] * (self.owner is None) + [
            v for v in violations if v[2]
        ]


def _to_stored_log(record: dict, sessions: dict) -> dict:
    log = {column: value for column, value in record.items() if column != "ename"}
    if log["session_id"] not in sessions:
        log["session_id"] = None
    return log | {"raw_logs": log["raw_logs"] or ""}


def add_derived_measures(table: str, row: dict) -> dict:
    if table == "workout_sessions":
        seconds = row["workout_time_s"]
        return row | {"workout_minutes": None if seconds is None else seconds / 60}
    if table != "exercise_sets":
        return row
    if effort(row) is None:
        return row | {"volume": None, "est_1rm": None}
    volume = row["weight_lbs"] * row["reps"]
    return row | {"volume": float(volume), "est_1rm": float(effort(row) / 30)}


def effort(one_set: dict) -> Decimal | None:
    weight = one_set["weight_lbs"]
    reps = one_set["reps"]
    return None if None in (weight, reps) else weight * (30 + reps)


@cache
def inbox(folder: str) -> list[Export]:
    """Return a folder's export files in arrival order, deduplicated by file_id."""
    deliveries = {
        row["file_id"]: row for row in read_table_rows(folder, "export_files")
    }
    return sorted(map(Export, deliveries.values()), key=lambda export: export.arrival)


def load_sequentially(
    folder: str, exports: list[Export], seeded: bool, after_each: Callable | None = None
) -> dict[str, list[dict]]:
    """Load the exports in order and return the ten tables, with each row's source file_id.

    `after_each` is called after each applied file with that file and its owner's current tables.
    """
    rules = sorted(
        read_table_rows(folder, "muscle_rules"), key=lambda rule: rule["rule_id"]
    )
    keys = {table: spec.key[1] for table, spec in STORE_TABLES.items()}
    keys["exercise_sets"] = "exercise_log_id"
    store = {table: defaultdict(list) for table in keys}
    for table in keys if seeded else ():
        for row in read_table_rows(folder, table):
            store[table][row["userid"]].append(
                add_derived_measures(table, row) | {"file_id": None}
            )

    for export in (export for export in exports if not export.faults):
        for table in keys.keys() - {"muscle_map"}:
            new = (
                export.rows(table)
                if table == "exercise_sets"
                else export.latest(table).values()
            )
            new_keys = {row[keys[table]] for row in new}
            old = store[table][export.owner] if export.is_upsert else []
            store[table][export.owner] = [
                *(r for r in old if r[keys[table]] not in new_keys),
                *new,
            ]
        muscle_map = store["muscle_map"][export.owner]
        mapped_eids = {row["eid"] for row in muscle_map}
        unmapped = (
            row for row in export.rows("exercises") if row["eid"] not in mapped_eids
        )
        muscle_map += [row | _classify_exercise(row, rules) for row in unmapped]
        if after_each:
            after_each(export, {table: store[table][export.owner] for table in keys})

    tables = {
        table: [row for rows in store[table].values() for row in rows] for table in keys
    }
    for row in tables["muscle_map"]:
        for fix in [r for r in rules if r["kind"] == "fix" and r["eid"] == row["eid"]][
            :1
        ]:
            row.update(muscle_group=fix["muscle_group"], movement=fix["movement"])
    lookup = {(row["userid"], row["eid"]): row for row in tables["muscle_map"]}
    tables["exercises"] = [
        row
        | {
            label: lookup.get((row["userid"], row["eid"]), {}).get(label)
            for label in LABELS
        }
        for row in tables["exercises"]
    ]
    return tables


def _classify_exercise(exercise: dict, rules: list[dict]) -> dict:
    def matches_keyword(rule: dict) -> bool:
        with suppress(re.error, TypeError):
            return bool(re.search(rule["pattern"], exercise["canonical_name"].lower()))
        return False

    matching_rules = [
        *(r for r in rules if r["kind"] == "preset" and r["eid"] == exercise["eid"]),
        *(
            r
            for r in rules
            if r["kind"] == "name" and r["pattern"] == exercise["canonical_name"]
        ),
        *(r for r in rules if r["kind"] == "keyword" and matches_keyword(r)),
        dict(zip(LABELS, ("Other", "other", False))),
    ]
    return {label: matching_rules[0][label] for label in LABELS}
