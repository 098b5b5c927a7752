"""Layouts of the eight loaded export sections: header names, cell types and target columns."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto

from liftlog.schemas import BODY_MEASURES

OWNER_HEADER = "USERID"


class CellType(Enum):
    """The data type used to parse a cell's text."""

    BIGINT = auto()
    INT = auto()
    NUMBER = auto()
    MEASURE = auto()
    EPOCH = auto()
    DATE = auto()
    DATE_TIME = auto()
    FLAG = auto()
    TEXT = auto()


@dataclass(frozen=True)
class Field:
    """A column in a section. Its target name is `stored_as`, defaulting to the header name."""

    header: str
    kind: CellType
    stored_as: str | None = None

    @property
    def column(self) -> str:
        return self.stored_as or self.header


@dataclass(frozen=True)
class Layout:
    """The schema of a section. The first field is the id of the record or of its parent log.

    Parsed records from all sections share one table. The n-th field of each layout maps to the
    n-th column in `SLOTS`, regardless of the column order in the source file.
    """

    section: str
    fields: tuple[Field, ...]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def has_record(self) -> str:
        """A SQL predicate that matches parsed records from this section."""
        return f"(section = '{self.section}')"

    def cell(self, header: str) -> str:
        """Return the slot column for `header`, which holds trimmed text ('' if blank or missing)."""
        return SLOTS[self.headers.index(header)]


_ID = Field("_id", CellType.BIGINT, "id")
_OWNER = Field(OWNER_HEADER, CellType.BIGINT)
_EID = Field("eid", CellType.BIGINT)
_IS_SYSTEM = Field("belongSys", CellType.FLAG, "is_system")
_LOG_TIME = Field("logTime", CellType.EPOCH, "log_time")

SETTINGS = Layout(
    "SETTING",
    (
        Field("row_id", CellType.BIGINT),
        _OWNER,
        Field("gender", CellType.TEXT),
        Field("DOB", CellType.DATE, "dob"),
        Field("mass", CellType.TEXT, "mass_unit"),
        Field("length", CellType.TEXT, "length_unit"),
        Field("week_start", CellType.INT),
        Field("TIMESTAMP", CellType.DATE_TIME, "raw_timestamp"),
    ),
)
SESSIONS = Layout(
    "WORKOUT SESSIONS",
    (
        _ID,
        _OWNER,
        Field("day_id", CellType.BIGINT),
        Field("total_time", CellType.INT, "total_time_s"),
        Field("workout_time", CellType.INT, "workout_time_s"),
        Field("rest_time", CellType.INT, "rest_time_s"),
        Field("wasted_time", CellType.INT, "wasted_time_s"),
        Field("total_exercise", CellType.INT),
        Field("total_weight", CellType.NUMBER),
        Field("recordbreak", CellType.INT),
        Field("starttime", CellType.EPOCH),
        Field("endtime", CellType.EPOCH),
        Field("workout_mode", CellType.INT),
        Field("calories", CellType.NUMBER),
        Field("avg_heart_rate", CellType.NUMBER),
        Field("edit_time", CellType.EPOCH),
    ),
)
LOGS = Layout(
    "EXERCISE LOGS",
    (
        _ID,
        _OWNER,
        _EID,
        Field("belongsession", CellType.BIGINT, "session_id"),
        Field("mydate", CellType.DATE, "workout_date"),
        Field("record", CellType.NUMBER, "est_1rm_reported"),
        _IS_SYSTEM,
        _LOG_TIME,
        Field("logs", CellType.TEXT, "raw_logs"),
        Field("ename", CellType.TEXT),
    ),
)
SET_ROWS = Layout(
    "EXERCISE SET LOGS",
    (
        Field("exercise_log_id", CellType.BIGINT),
        Field("set_index", CellType.INT),
        Field("weight_lbs", CellType.NUMBER),
        Field("reps", CellType.INT),
        Field("set_type", CellType.TEXT),
        Field("log_time", CellType.EPOCH, "set_time"),
    ),
)
RECORDS = Layout(
    "EXERCISE RECORDS",
    (
        _ID,
        _OWNER,
        _EID,
        _IS_SYSTEM,
        Field("record", CellType.NUMBER),
        Field("target1RM", CellType.NUMBER, "target_1rm"),
        Field("mydate", CellType.DATE),
        Field("recordReachTime", CellType.EPOCH, "record_reach_time"),
        Field("sort_order", CellType.INT),
    ),
)
PROFILE = Layout(
    "PROFILE",
    (
        _ID,
        _OWNER,
        Field("mydate", CellType.DATE),
        Field("weight", CellType.MEASURE, "weight_lbs"),
        Field("fatpercent", CellType.MEASURE, "fat_pct"),
        *(Field(name, CellType.MEASURE) for name in BODY_MEASURES),
        _LOG_TIME,
    ),
)
NOTES = Layout(
    "NOTES",
    (
        _ID,
        _OWNER,
        _EID,
        _IS_SYSTEM,
        Field("mynote", CellType.TEXT),
        Field("title", CellType.TEXT),
        Field("mydate", CellType.DATE),
        _LOG_TIME,
        Field("label", CellType.INT),
        Field("type", CellType.INT),
    ),
)
CUSTOM = Layout(
    "CUSTOM EXERCISES",
    (
        _ID,
        _OWNER,
        Field("name", CellType.TEXT),
        Field("description", CellType.TEXT),
        Field("bodypart", CellType.INT),
        Field("bodypart2", CellType.INT),
        Field("bodypart3", CellType.INT),
        Field("equip1", CellType.INT),
        Field("equip2", CellType.INT),
        Field("recordtype", CellType.INT),
        Field("unilateral", CellType.INT),
    ),
)

ALL_LAYOUTS = (SETTINGS, SESSIONS, LOGS, SET_ROWS, RECORDS, PROFILE, NOTES, CUSTOM)
KEYED_LAYOUTS = tuple(layout for layout in ALL_LAYOUTS if layout is not SET_ROWS)
SLOTS = tuple(
    f"cell_{n}" for n in range(max(len(layout.fields) for layout in ALL_LAYOUTS))
)
ID_SLOT = SLOTS[0]
