"""Strength-training constants and SQL expressions over the store tables' columns."""

from __future__ import annotations

from collections.abc import Iterable

# Canonical set types, and the aliases that appear in the app's exports.
DEFAULT_SET_TYPE = "default"
SET_TYPES = (DEFAULT_SET_TYPE, "warm-up", "failure", "drop")
SET_TYPE_ALIASES = {"warmup": "warm-up", "warm up": "warm-up"}

# The source of a set: its own export record, or the packed string of its log.
SOURCE_SET_ROW = "set_log"
SOURCE_PACKED_STRING = "parsed_string"

# The known muscle groups by training area.
MUSCLE_AREAS = {
    "Legs": ("quads", "hamstrings", "calves", "glutes"),
    "Chest": ("chest",),
    "Back": ("back", "rear delts"),
    "Shoulders": ("shoulders", "traps"),
    "Arms": ("biceps", "triceps", "forearms"),
    "Core": ("abs",),
}
MUSCLE_GROUPS = tuple(
    sorted(group for groups in MUSCLE_AREAS.values() for group in groups)
)

# Display labels for charts. Nulls fall back to the catch-all category.
DISPLAY_MUSCLE_GROUP = "coalesce(muscle_group, 'Other')"
DISPLAY_MOVEMENT = "coalesce(movement, 'other')"

IS_WORKING_SET = "(set_type IS DISTINCT FROM 'warm-up')"
VOLUME = "(weight_lbs * reps)"

# Epley's formula estimates the one-rep max as weight * (reps + 30) / 30. The numerator is kept
# as an exact decimal so that equivalent lifts compare as equal.
EPLEY_DIVISOR = 30
EPLEY_NUMERATOR = f"(weight_lbs * (reps + {EPLEY_DIVISOR}BD))"


def one_rep_max(epley_numerator: str) -> str:
    """Convert an Epley numerator to an estimated one-rep max."""
    return f"(double({epley_numerator}) / {EPLEY_DIVISOR})"


def is_one_of(value: str, terms: Iterable[str]) -> str:
    """Build an IN predicate that matches a value exactly against the given domain constants."""
    in_list = ", ".join(f"'{term}'" for term in terms)
    return f"({value} IN ({in_list}))"


def muscle_area(group: str) -> str:
    """Map a muscle group to its training area, or to 'Other' if it is null or unrecognised."""
    when_clauses = " ".join(
        f"WHEN {is_one_of(group, groups)} THEN '{area}'"
        for area, groups in MUSCLE_AREAS.items()
    )
    return f"CASE {when_clauses} ELSE 'Other' END"
