"""Tests for cell and CSV parsing. The malformed inputs are synthetic."""

import datetime as dt
import random
import time
from decimal import Decimal

import pytest

from liftlog.functions import cells, text
from liftlog.operators import cleanse
from liftlog.sources import exports
from liftlog.sources.layouts import CellType
from tests.support.compare import collect_rows, collect_tuples
from tests.support.slow_loader import parse_csv_rows, read_cell, unpack

CELL_PARSERS = {
    CellType.BIGINT: cells.integer("cell"),
    CellType.INT: cells.small_integer("cell"),
    CellType.NUMBER: cells.number("cell"),
    CellType.MEASURE: cells.recorded(cells.number("cell")),
    CellType.EPOCH: cells.epoch_time(cells.integer("cell")),
    CellType.DATE: cells.date("cell"),
    CellType.DATE_TIME: cells.date_time("cell"),
    CellType.FLAG: cells.flag("cell"),
    CellType.TEXT: cells.text("cell"),
}


def evaluate_expression(spark, expression: str, inputs) -> list:
    df = spark.createDataFrame([(cell,) for cell in inputs], "cell string").coalesce(1)
    return [
        row["value"] for row in collect_rows(df.selectExpr(f"{expression} AS value"))
    ]


def generate_random_strings(
    tokens: list[str], count: int, max_tokens: int
) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def utc_datetime(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=dt.UTC)


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            CellType.BIGINT,
            {
                "8.9": 8,
                "-8.9": -8,
                "1e2": 100,
                "+7.": 7,
                "abc": None,
                "": None,
                "0e99": 0,
            }
            | {
                "8." + "9" * 30: 8,
                "1e-999999999": 0,
                "1e999999999": None,
                "1e99999999999": None,
            }
            | {str(2**63 - 1): 2**63 - 1, str(2**63): None, f"{-(2**63)}.5": -(2**63)},
        ),
        (
            CellType.INT,
            {"2147483647.9": 2**31 - 1, "2147483648": None, "0" * 50 + "7": 7},
        ),
        (
            CellType.NUMBER,
            {
                "0.0000005": Decimal("1e-6"),
                "-0.0000005": Decimal("-1e-6"),
                ".5": Decimal("0.5"),
            }
            | {
                "999999999999.9999995": None,
                "NaN": None,
                "inf": None,
                "22,5": None,
                "1d": None,
            }
            | {"9" * 400: None, "1." + "3" * 400: Decimal("1.333333")},
        ),
        (CellType.MEASURE, {"0": None, "-0.00": None, "1e-7": None, "-3": Decimal(-3)}),
        (
            CellType.EPOCH,
            {
                "0": None,
                "-1": utc_datetime(1969, 12, 31, 23, 59, 59),
                "1700000000000": None,
            }
            | {
                "253402300799": utc_datetime(9999, 12, 31, 23, 59, 59),
                "253402300800": None,
            },
        ),
        (
            CellType.DATE,
            {"2024-1-5": dt.date(2024, 1, 5), '"2024-01-05T09:00"': dt.date(2024, 1, 5)}
            | {
                "2024-02-30": None,
                "2024": None,
                "0000-01-01": None,
                "2024-1-5 9:00": None,
            },
        ),
        (
            CellType.DATE_TIME,
            {
                "2024-1-5 9:8:7": utc_datetime(2024, 1, 5, 9, 8, 7),
                "2024-01-05": utc_datetime(2024, 1, 5),
            }
            | {
                "2024-01-05T09:08:07": None,
                "2024-01-05 24:00:00": None,
                "2024-01-05 9:08": None,
            },
        ),
        (CellType.FLAG, {"1": True, "1.9": True, "2": False, "true": False, "": False}),
    ],
)
def test_edge_cases(spark, kind, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, CELL_PARSERS[kind], cases))) == cases
    )


@pytest.mark.parametrize("kind", CellType)
def test_random_cells_match_reference_parser(spark, kind):
    tokens = [
        *"0123456789",
        *'..-+eE :"',
        "99999",
        "2024-",
        "02-",
        "2024-1-31",
        " 1:2:",
    ]
    inputs = [cell.strip() for cell in generate_random_strings(tokens, 4000, 6)]
    assert evaluate_expression(spark, CELL_PARSERS[kind], inputs) == [
        read_cell(kind, cell) for cell in inputs
    ]


def test_random_packed_sets_match_reference_parser(spark):
    inputs = generate_random_strings(
        [*"159.-exxX,, \t", "22.5", "\N{MULTIPLICATION SIGN}"], 4000, 12
    )
    actual = evaluate_expression(spark, cells.parse_packed_sets("cell"), inputs)
    assert [[tuple(row.values()) for row in sets] for sets in actual] == list(
        map(unpack, inputs)
    )


def test_random_csv_matches_csv_module(spark):
    inputs = generate_random_strings(
        [*'ab,,""" \n\\', "\N{NO-BREAK SPACE}", "💪"], 6000, 14
    )
    bodies = [
        [line for line in content.split("\n") if line.strip()] for content in inputs
    ]
    parse_expr = (
        f"transform({text.csv_records('cell')}, row -> {text.csv_cells('row')})"
    )
    actual = evaluate_expression(spark, parse_expr, map("\n".join, bodies))
    assert actual == [list(filter(any, parse_csv_rows(lines))) for lines in bodies]


def test_long_runs_of_repeated_characters_parse_quickly(spark):
    runs = [
        token * 200_000
        for token in ('"', '""', ",", " ", "#", " #", "\n ", '","', "9", "1x")
    ]
    files_df = spark.createDataFrame(
        [
            (n, f"### {run}\n### EXERCISE LOGS #\n_id,logs\n1,{run}x")
            for n, run in enumerate(runs)
        ],
        "file_id bigint, content string",
    ).selectExpr(
        "*", "bigint(NULL) AS userid", "now() AS received_at", "'' AS load_mode"
    )
    start_time = time.monotonic()
    records_df = exports.section_records(files_df).filter("row_no = 1")
    assert collect_tuples(records_df, "file_id", "userid", "cell_0") == [
        (n, None, "1") for n in range(10)
    ]
    assert time.monotonic() - start_time < 60


def test_explode_packed_sets_indexes_only_valid_entries(spark):
    logs_df = spark.createDataFrame(
        [(1, "0x12,1x2x3,x5,22.5 X 8.9"), (2, "BWx12")], ["id", "s"]
    )
    expected = [(1, 0, Decimal(0), 12), (1, 1, Decimal("22.5"), 8)]
    assert collect_tuples(cleanse.explode_packed_sets(logs_df, "s")) == expected
    with_empty_df = cleanse.explode_packed_sets(logs_df, "s", keep_empty=True)
    assert collect_tuples(with_empty_df) == [*expected, (2, None, None, None)]


def test_normalize_enum_ignores_case_and_padding_but_not_inner_spaces(spark):
    spellings = ["On", "\N{NO-BREAK SPACE}o'clock\t", "o n", None]
    df = spark.createDataFrame(list(enumerate(spellings)), "id int, word string")
    normalized_df = cleanse.normalize_enum(
        df, "word", ["on", "off"], {"o'clock": "on"}, "off"
    )
    assert collect_tuples(normalized_df) == [
        (0, "on"),
        (1, "on"),
        (2, "off"),
        (3, "off"),
    ]
