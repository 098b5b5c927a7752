"""Generate small, low-cardinality tables with frequent nulls, ties, orphan rows and invalid values.

All data is synthetic, including the deliberately corrupted export files.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from liftlog.schemas import INPUT_SCHEMAS
from liftlog.sources.layouts import ALL_LAYOUTS, SET_ROWS, Field, CellType, Layout

USERS = range(1, 16)
NAMES = [
    "Flat Bench",
    "Back Squat",
    "back squat",
    "Curl",
    "Hammer CURL",
    " Row",
    "Épaulé 💪",
    "a,b",
]
GROUPS = ["chest", "quads", "back", "abs", "biceps", "Chest", "quads ", "Other", None]
MOVEMENTS = ["push", "pull", "legs", "other", "Push", None]
WEIGHTS = [
    "100",
    "100",
    "110",
    "120",
    "22.5",
    "0",
    "-20",
    "1000",
    "0.000001",
    "100.05",
    None,
]
REPS = [0, 1, 1, 3, 5, 6, 6, 10, 13, 20, 21, -1, -31, None]
PACKED_SETS = [
    "100x5,100x5,110X6",
    "",
    "x",
    " 22.5 x 6.9 ,bad,,0x1,1x2x3",
    "-20x1e1,1e2x.5",
    "1x3e10",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal": pa.decimal128(18, 6),
}
_NUMERALS = [
    "1",
    "2",
    "7",
    "0",
    "-0.0",
    "8.9",
    "-8.9",
    "1e2",
    ".5",
    "+3",
    "0.0000005",
    "3e9",
]
_CELLS = {
    CellType.EPOCH: [
        "1733133600",
        "1733133600",
        "1733220000.7",
        "0",
        "-1",
        "1700000000000",
        "0.4",
    ],
    CellType.DATE: [
        "2025-12-01",
        "2025-1-5",
        "2025-12-22T09:00",
        '"2025-03-04"',
        "2025-02-30",
        "2025",
    ],
    CellType.DATE_TIME: [
        "2025-12-01 8:5:9",
        "2025-12-01",
        "2025-12-01T08:00:00",
        "2025-1-1 24:00:00",
    ],
    CellType.FLAG: ["1", "1", "0", "1.0", "2", "true"],
    CellType.TEXT: [
        'say "hi", twice',
        "two\n\nlines",
        '5" box',
        "\N{NO-BREAK SPACE}padded\t",
        "c:\\d",
    ],
    "ename": NAMES,
    "name": NAMES,
    "logs": PACKED_SETS,
    "record": ["132", "116.67", "27", "0"],
    "set_type": [
        "default",
        "Warm Up",
        "warmup",
        "warm-up",
        "FAILURE",
        " drop",
        "warm  up",
    ],
    "eid": ["1", "2", "3", "3.0", "4", "9"],
}
_INVALID_CELLS = [
    "",
    "",
    " ",
    "n/a",
    "NaN",
    "22,5",
    "1e30",
    "1_000",
    "\N{ARABIC-INDIC DIGIT THREE}",
]
_LINE_ENDS = [
    "\n",
    "\n",
    "\r\n",
    "\r",
    "\f",
    "\x1e",
    "\x85",
    "\N{LINE SEPARATOR}",
    "\n \t\n",
]


def write_table(folder: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's declared schema. Missing columns are null."""
    columns = re.findall(r"(\w+) ([a-z]+)", INPUT_SCHEMAS[name])
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in columns]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        write_table(folder, name, tables.get(name, []))
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    generator = _RandomDataGenerator(seed)
    tables = {
        **generator.store(),
        "muscle_rules": generator.rules(),
        "export_files": generator.inbox(),
    }
    write_tables(folder, **tables, muscle_map_edits=_generate_edits(tables))


def _generate_edits(tables: dict[str, list[dict]]) -> list[dict]:
    """Generate manual edits, including conflicts with tied timestamps and unknown users."""
    rng = random.Random(0)
    start = dt.datetime(2025, 10, 1, tzinfo=dt.UTC)
    return [
        rng.choice(tables["muscle_map"])
        | {
            "edit_id": edit_id,
            "userid": row["userid"] + 100 * (edit_id % 9 == 0),
            "eid": row["eid"],
        }
        | {"edited_at": start + dt.timedelta(seconds=rng.randrange(3))}
        for edit_id, row in enumerate(rng.choices(tables["exercises"], k=80))
    ]


class _RandomDataGenerator(random.Random):
    def decimal(self, pool: list[str | None]) -> Decimal | None:
        value = self.choice(pool)
        return None if value is None else Decimal(value)

    def maybe(self, value, probability: float = 0.85):
        return value if self.random() < probability else None

    def day(self) -> dt.date:
        base_date = self.choice(
            [dt.date(2024, 12, 31), dt.date(2025, 12, 22), dt.date(2025, 12, 22)]
        )
        return base_date + dt.timedelta(days=self.randint(-16, 12))

    def time(self) -> dt.datetime:
        day = self.choice([(2025, 12, 21)] * 5 + [(1969, 12, 31)])
        offset = dt.timedelta(
            minutes=30 * self.randint(0, 30), microseconds=self.randint(0, 1)
        )
        return dt.datetime(*day, 20, tzinfo=dt.UTC) + offset

    def per_user(self, max_rows: int, key_column: str, row_factory) -> list[dict]:
        """Generate 0 to `max_rows` rows per user, except the first, who gets `3 * max_rows`."""
        counts = [
            3 * max_rows,
            *(
                self.choice([0, 1, max_rows // 2, max_rows, max_rows])
                for _ in USERS[1:]
            ),
        ]
        return [
            {"userid": user, key_column: row_id, **row_factory()}
            for user, count in zip(USERS, counts)
            for row_id in self.sample(range(1, count + 2), count)
        ]

    def session(self) -> dict:
        midnight = dt.datetime.combine(self.day(), dt.time(), dt.UTC)
        start = self.choice(
            [self.time(), midnight, midnight - dt.timedelta(microseconds=1)]
        )
        hours = self.choice([0, 0.5, 1, 3, 10, -1, 24 * 400, 24 * 365 * 60])
        return {
            "starttime": self.maybe(start),
            "endtime": self.maybe(start + dt.timedelta(hours=hours)),
            "workout_time_s": self.choice([0, 7, 3600, -5, None, 2**31 - 1]),
            "rest_time_s": self.choice([0, 1, 900, None]),
        }

    def log(self) -> dict:
        return {
            "eid": self.maybe(self.randint(1, 4), 0.95),
            "session_id": self.maybe(self.randint(1, 20), 0.6),
            "workout_date": self.day(),
            "est_1rm_reported": self.decimal(
                ["121", "119", "120", "133.000001", "1200", None]
            ),
            "log_time": self.maybe(self.time()),
            "raw_logs": self.maybe(self.choice(PACKED_SETS)),
        }

    def lifted_set(self) -> dict:
        return {
            "exercise_log_id": self.randint(1, 42),
            "set_index": self.maybe(self.randint(-1, 2)),
            "weight_lbs": self.decimal(WEIGHTS),
            "reps": self.choice(REPS),
            "set_type": self.choice(
                ["default"] * 4 + ["warm-up", "warm-up", "drop", "Warm-up"]
            ),
            "set_time": self.maybe(self.time()),
            "source": self.choice(["set_log"] * 8 + ["parsed_string", "manual"]),
        }

    def labels(self) -> dict:
        return {
            "muscle_group": self.choice(GROUPS),
            "movement": self.choice(MOVEMENTS),
            "is_compound": self.choice([True, False, None]),
        }

    def exercise(self) -> dict:
        return {
            "canonical_name": self.choice(NAMES),
            "is_system": self.maybe(self.random() < 0.9),
        }

    def record(self) -> dict:
        return {
            "eid": self.maybe(self.randint(1, 4)),
            "record": self.decimal(["120", "120", "130.005", "-1", None]),
            "target_1rm": self.decimal(["125", "2000", "0", None]),
            "record_reach_time": self.maybe(self.time(), 0.7),
        }

    def weigh_in(self) -> dict:
        weights = ["200", "200", "160", "150", "300", "199.4", "-180", "0", None]
        return {
            "mydate": self.maybe(self.day(), 0.75),
            "weight_lbs": self.decimal(weights),
        }

    def note(self) -> dict:
        return {
            "mynote": self.maybe(self.choice(_CELLS[CellType.TEXT])),
            "mydate": self.maybe(self.day()),
            "log_time": self.maybe(self.session()["starttime"], 0.5),
        }

    def store(self) -> dict[str, list[dict]]:
        sets = self.per_user(120, "set_id", self.lifted_set)
        self.shuffle(sets)
        sets += sets[:20] + sets[:5]
        plank = {"eid": 50, "canonical_name": "Plank", "is_system": True}
        user_labels = enumerate(["abs", "abs", "abs", "abs", "Abs", "back", None], 1)
        plank_rows = [
            plank | {"userid": user, "muscle_group": group}
            for user, group in user_labels
        ]
        return {
            "user_settings": self.per_user(2, "row_id", dict),
            "workout_sessions": self.per_user(14, "id", self.session),
            "exercise_logs": self.per_user(40, "id", self.log),
            "exercise_sets": [
                {**row, "set_id": set_id} for set_id, row in enumerate(sets, -5)
            ],
            "exercises": self.per_user(6, "eid", self.exercise) + plank_rows,
            "muscle_map": self.per_user(6, "eid", self.labels) + plank_rows,
            "exercise_records": self.per_user(8, "id", self.record),
            "bodyweight": self.per_user(10, "id", self.weigh_in),
            "workout_notes": self.per_user(6, "id", self.note),
            "custom_exercises": self.per_user(2, "id", dict),
        }

    def rules(self) -> list[dict]:
        patterns = [
            "(unclosed",
            "squat",
            "back",
            "(^| )curls?$",
            "[ée]paul.*",
            None,
            "never",
            "cu",
        ]
        rules = [{"kind": "keyword", "pattern": pattern} for pattern in patterns]
        rules += [
            {"kind": "name", "pattern": name}
            for name in ("Back Squat", "Back Squat", "Row")
        ]
        rules += [{"kind": "preset", "eid": eid} for eid in (2, 2, 9, None)]
        rules += [{"kind": "fix", "eid": eid} for eid in (3, 3, None)]
        rules += [{"kind": "Keyword", "pattern": "bench"}]
        rule_ids = self.sample(range(100), len(rules))
        return [
            {"rule_id": rule_id, **rule, **self.labels()}
            for rule_id, rule in zip(rule_ids, rules)
        ]

    def cell(self, field: Field) -> str:
        if self.random() < 0.12:
            return self.choice(_INVALID_CELLS)
        return self.choice(
            _CELLS.get(field.header) or _CELLS.get(field.kind) or _NUMERALS
        )

    def csv_line(self, cells: list[str]) -> str:
        def format_cell(cell: str) -> str:
            must_quote = "," in cell or "\n" in cell or cell.startswith('"')
            if must_quote or self.random() < 0.1:
                return '"' + cell.replace('"', '""') + self.choice(['"'] * 9 + ['" '])
            return self.choice([""] * 9 + [" "]) + cell

        return ",".join(map(format_cell, cells))

    def section(self, layout: Layout, use_valid_ids: bool) -> list[str]:
        fields = [
            layout.fields[0],
            *(f for f in layout.fields[1:] if self.random() < 0.93),
        ]
        fields += self.choice(
            [[], [], [Field("extra", CellType.TEXT)], [layout.fields[-1]]]
        )
        if not use_valid_ids:
            self.shuffle(fields)
        name = self.choice(
            [layout.section, layout.section.title(), f" {layout.section}\t"]
        )
        section_header = f"### {name} {'#' * self.randint(1, 9)}"
        lines = [section_header, self.csv_line([field.header for field in fields])]
        for row_id in self.sample(range(1, 9), self.randint(0, 7)):
            cells = [self.cell(field) for field in fields]
            if use_valid_ids and layout is not SET_ROWS:
                cells[0] = str(row_id)
            lines.append(
                self.csv_line(self.choice([cells] * 8 + [cells[:-2], [*cells, "more"]]))
            )
        trailers = [
            [],
            ["######"],
            ["####### ", "stray,text"],
            [', ,""'],
            ['99,"never closed', "x,y"],
        ]
        return lines + self.choice(trailers)

    def export(self) -> str:
        unknown_layout = Layout(
            "ROUTINES", (Field("USERID", CellType.INT), Field("name", CellType.TEXT))
        )
        layouts = self.sample([*ALL_LAYOUTS, unknown_layout], 8) + self.sample(
            ALL_LAYOUTS, 1
        )
        use_valid_ids = self.random() < 0.8
        lines = [
            line for layout in layouts for line in self.section(layout, use_valid_ids)
        ]
        lines += self.choice([[], [], ["### NOTES #"], ["#### NOTES ####", "#####"]])
        text = "".join(line + self.choice(_LINE_ENDS) for line in lines)
        text = (
            self.choice(["", "", "\N{ZERO WIDTH NO-BREAK SPACE}", "preamble\n"]) + text
        )
        corrupted_texts = [text[: len(text) // 2], text.rstrip(), "", "not an export"]
        return self.choice([text] * 12 + corrupted_texts)

    def inbox(self) -> list[dict]:
        files = [
            {
                "file_id": file_id,
                "userid": self.maybe(
                    self.choice([1, 1, 2, 3, 4, 5, 7, 8, 9, 10, 20, 21]), 0.75
                ),
                "file_name": "export.csv",
                "received_at": self.time(),
                "load_mode": self.choice(["upsert"] * 5 + ["truncate", "UPSERT", None]),
                "content": self.export(),
            }
            for file_id in self.sample(range(-5, 200), 70)
        ]
        null_user_file = {**files[0], "file_id": 200, "userid": None, "content": ""}
        return [*files, null_user_file, *self.sample(files, 6)]
