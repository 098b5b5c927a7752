"""Test the generic operators against brute-force results on random data with ties and nulls."""

import datetime as dt
import math
import random
import statistics
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise, permutations

import numpy as np
import pytest

from liftlog.functions import exprs
from liftlog.functions.exact import rounded_mean_ratio, rounded_ratio
from liftlog.operators import keyed, merge
from liftlog.operators.components import connected_components
from liftlog.operators.effects import fit_item_effects
from liftlog.operators.gaps import time_gaps
from liftlog.operators.intervals import covering_intervals
from liftlog.operators.kmeans import refine_clusters
from liftlog.operators.median import summarize_values
from liftlog.operators.nearest import nearest_join
from liftlog.operators.numbering import (
    GROUP_LIMIT_SETTING,
    assign_ids,
    first_free_id,
    number_rows,
)
from liftlog.operators.runs import consecutive_runs
from liftlog.operators.spans import totals_at
from tests.support.compare import collect_tuples

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)


@pytest.fixture
def draw() -> random.Random:
    return random.Random(11)


def day(offset: int | None) -> dt.date | None:
    return None if offset is None else dt.date(2025, 1, 6) + dt.timedelta(days=offset)


def random_boundary_timestamp(rng: random.Random) -> dt.datetime:
    """Return a random timestamp at or next to a multiple of 2**n microseconds from the epoch."""
    micros = rng.randint(-3, 3) * 2 ** rng.choice([0, 2, 20, 31, 32, 33, 36, 37, 50])
    return EPOCH + dt.timedelta(microseconds=micros + rng.randint(-1, 1))


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10**places + Fraction(1, 2)), value)
        / 10**places
    )


def test_rounded_ratio_is_exact(spark, draw):
    pairs = [
        ("2.001", "2"),
        ("-2.001", "2"),
        ("2.000999", "2"),
        ("1", "-3"),
        ("0", "5"),
    ]
    pairs += [
        ("500250000.000499", "500000000.000499"),
        ("999999999999.999999", "0.000003"),
    ]
    pairs += [
        (f"{draw.randint(-9999, 9999)}e-2", draw.choice(["160", "200"]))
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        [(n, Decimal(a), Decimal(b)) for n, (a, b) in enumerate([*pairs, ("1", "0")])],
        "n int, a decimal(18,6), b decimal(18,6)",
    )
    expected = [
        round_half_away_from_zero(Fraction(a) / Fraction(b), 3) for a, b in pairs
    ]
    actual = [ratio for _, ratio in collect_tuples(df, "n", rounded_ratio("a", "b", 3))]
    assert actual == [*(pytest.approx(ratio, rel=1e-15) for ratio in expected), None]


def test_rounded_mean_ratio_rounds_half_up_with_repeating_decimals(spark):
    terms = [("1", "3", 1), ("2", "6", 1), ("3.018", "9", 2), ("5", "0", 7)]
    df = spark.createDataFrame(
        [(Decimal(a), Decimal(b), n) for a, b, n in terms],
        "a decimal(28,6), b decimal(18,6), n long",
    )
    assert df.agg(*exprs(rounded_mean_ratio("a", "b", "n", 3))).first()[0] == 0.251


def test_nearest_join(spark, draw):
    left = [(draw.randint(0, 30), day(draw.randint(0, 12)), n) for n in range(400)]
    right_dates = [day(offset) for offset in (0, 4, 6, 12, None, None)]
    right = [(draw.randint(0, 30), draw.choice(right_dates), n) for n in range(60)]

    def distance_key(candidate: tuple, target: dt.date) -> tuple:
        _, date, row_id = candidate
        return (
            (abs((date - target).days), date, -row_id)
            if date
            else (math.inf, target, -row_id)
        )

    expected = [
        (n, min(candidates, key=lambda candidate: distance_key(candidate, date))[2])
        for key, date, n in left
        if (candidates := [candidate for candidate in right if candidate[0] == key])
    ]
    joined_df = nearest_join(
        spark.createDataFrame(left, "k int, wanted date, n int"),
        spark.createDataFrame(right, "k bigint, offered date, id int"),
        by=["k"],
        left_on="wanted",
        right_on="offered",
        tiebreak=["id DESC"],
    )
    assert collect_tuples(joined_df, "n", "id") == expected


def test_covering_intervals(spark, draw):
    points = [
        (draw.randint(0, 4), n, random_boundary_timestamp(draw) if n else None)
        for n in range(600)
    ]
    intervals = [
        (
            draw.randint(1, 5),
            n,
            random_boundary_timestamp(draw),
            random_boundary_timestamp(draw) if n else None,
        )
        for n in range(300)
    ]
    expected = []
    for key, n, time in points:
        ids = [
            i for k, i, a, b in intervals if k == key and time and b and a <= time <= b
        ]
        expected.append((n, len(ids), max(ids, default=None)))
    result_df = covering_intervals(
        spark.createDataFrame(points, "k int, n int, t timestamp"),
        spark.createDataFrame(intervals, "k int, id int, a timestamp, b timestamp"),
        by=["k"],
        at="t",
        start="a",
        end="b",
        rank="id",
    )
    assert collect_tuples(result_df, "n", "n_covering", "best") == expected


def test_time_gaps_across_block_boundaries(spark, draw):
    events = [(draw.randint(0, 9), random_boundary_timestamp(draw)) for _ in range(300)]
    expected = [
        (key, (later - earlier) // dt.timedelta(microseconds=1))
        for (key, earlier), (next_key, later) in pairwise(sorted(set(events)))
        if key == next_key
    ]
    df = spark.createDataFrame([*events, (1, None)], "k int, t timestamp")
    assert collect_tuples(time_gaps(df, ["k"], "t")) == sorted(expected)


def test_consecutive_runs(spark):
    weeks = [(1, 0), (1, 7), (1, 7), (1, 21), (1, None), (2, 14), (3, None)]
    df = spark.createDataFrame([(key, day(n)) for key, n in weeks], "k int, week date")
    assert collect_tuples(consecutive_runs(df, ["k"], "week", 7)) == [
        (1, day(0), day(7), 2, 3),
        (1, day(21), day(21), 1, 1),
        (2, day(14), day(14), 1, 1),
    ]


def test_exact_median(spark, draw):
    pool = [-(2**40), -3, 0, 0, 1, 2, 2, 1000, 1001, 2**40, 2**40 + 1]
    groups = {key: draw.choices(pool, k=draw.randint(1, 9)) for key in range(200)}
    pairs = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    summary_df = summarize_values(
        spark.createDataFrame(pairs, "k int, v bigint"), ["k"], "v"
    )
    assert collect_tuples(
        summary_df, "k", "n_values", "mean", "median", "greatest"
    ) == [
        (key, len(v), pytest.approx(statistics.fmean(v)), statistics.median(v), max(v))
        for key, v in groups.items()
    ]


@pytest.mark.parametrize("limit", ["10", "10000"])
def test_row_numbers_are_independent_of_key_splitting(spark, with_settings, limit):
    with_settings({GROUP_LIMIT_SETTING: limit, "spark.sql.adaptive.enabled": "false"})
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, id % 7, 3) AS k", "hash(id) % 5 AS v"
    )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY k ORDER BY v, id) AS n"
    )
    assert collect_tuples(number_rows(df, ["k"], ["v", "id"], "n")) == collect_tuples(
        expected_df
    )


def test_ids_are_unique_and_independent_of_partitioning(spark):
    single_partition_rows, multi_partition_rows = (
        collect_tuples(
            assign_ids(spark.range(100_000, numPartitions=n), ["id"], "new_id", 2**40)
        )
        for n in (1, 7)
    )
    ids = {new_id for _, new_id in single_partition_rows}
    assert single_partition_rows == multi_partition_rows
    assert len(ids) == 100_000 and min(ids) >= 2**40


@pytest.mark.parametrize(
    ("used", "first"),
    [([], 1), ([-5, 3, 9], 10), ([7, 2**63 - 1], 8), ([2**63 - 9], 1)],
)
def test_first_free_id_returns_start_of_largest_unused_range(spark, used, first):
    assert (
        first_free_id(spark.createDataFrame([(n,) for n in used], "id bigint"), "id")
        == first
    )


def test_connected_components_with_chain_star_and_self_loop(spark, draw):
    chain = draw.sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((500, n) for n in range(200, 260)),
        (300, 300),
        (201, 500),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    expected = [
        *((n, 0) for n in range(1, 100)),
        *((n, 200) for n in [*range(201, 260), 500]),
    ]
    assert collect_tuples(roots_df) == expected


def test_item_effects_converge_on_sparsely_connected_communities(spark, draw):
    pairs = [
        (user, item)
        for user in range(60)
        for item in range(30)
        if user // 20 == item // 10
    ]
    pairs += [(0, 10), (20, 20)]
    values = np.array(
        [user // 20 * 3 + item % 3 + draw.random() for user, item in pairs]
    )
    design = np.zeros((len(pairs), 90))
    for row, (user, item) in enumerate(pairs):
        design[row, [item, 30 + user]] = 1
    exact = np.linalg.solve(
        design.T @ design + np.eye(90), design.T @ (values - values.mean())
    )
    df = spark.createDataFrame(
        [(*p, float(v)) for p, v in zip(pairs, values)], ["u", "i", "v"]
    )
    fitted = collect_tuples(
        fit_item_effects(df, "u", "i", "v", tolerance=1e-3), "i", "fitted_mean"
    )
    assert [mean for _, mean in fitted] == pytest.approx(
        values.mean() + exact[:30], abs=1e-3
    )


def test_missing_initial_clusters_are_seeded_from_distant_points(spark):
    points_df = spark.createDataFrame(
        [(x,) for x in (0.0, 0.1, 5.0, 5.1, 20.0, 20.0)], "x double"
    )
    clustered_df = refine_clusters(points_df, ["x"], start="'all'", k=3)
    assert [cluster for _, cluster in collect_tuples(clustered_df)] == [
        2,
        2,
        1,
        1,
        0,
        0,
    ]


def test_split_orphans_and_null_orphans(spark):
    child_df = spark.createDataFrame(
        [(1, 1, 7), (2, 2, 7), (3, 1, None)], "id int, u int, p int"
    )
    parent_df = spark.createDataFrame([(1, 7), (1, 7)], "u bigint, p bigint")
    matched_df, orphans_df = keyed.split_orphans(child_df, parent_df, ["u", "p"])
    assert (collect_tuples(matched_df, "id"), collect_tuples(orphans_df, "id")) == (
        [(1,)],
        [(2,)],
    )
    nulled_df = keyed.null_orphans(child_df, parent_df, ["u", "p"], link="p")
    assert collect_tuples(nulled_df) == [(1, 1, 7), (2, 2, None), (3, 1, None)]


def test_union_with_fallback_uses_one_source_per_key(spark):
    primary_df = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    fallback_df = spark.createDataFrame(
        [(1, "b"), (2, "c"), (2, "d")], "k int, v string"
    )
    result_df = keyed.union_with_fallback(primary_df, fallback_df, ["k"])
    assert collect_tuples(result_df) == [(1, "a"), (1, "a"), (2, "c"), (2, "d")]


def test_full_refresh_deletes_refreshed_keys_without_new_rows(spark):
    old_df = spark.createDataFrame(
        [(1, "old"), (2, "old"), (3, "old")], "k int, v string"
    )
    new_df = spark.createDataFrame(
        [(1, "stale", 4), (1, "new", 5)], "k int, v string, version int"
    )
    refreshes_df = spark.createDataFrame([(1, 5), (2, 5)], "k int, version int")
    result_df = merge.full_refresh(old_df, new_df, refreshes_df, ["k"], ["version"])
    assert collect_tuples(result_df, "k", "v") == [(1, "new"), (3, "old")]


@pytest.mark.parametrize(
    ("combine", "second", "expected"),
    [
        (merge.upsert, [(1, None, 2)], [(1, None), (2, "c"), (3, "d")]),
        (
            merge.replace_children,
            [(1, "e", 2)] * 2,
            [(1, "e"), (1, "e"), (2, "c"), (3, "d")],
        ),
    ],
)
def test_merges_are_order_independent(spark, combine, second, expected):
    batches = [[(1, "a", None), (3, "d", None)], [(1, "b", 1), (2, "c", 1)], second]
    batch_dfs = [
        spark.createDataFrame(rows, "k int, v string, version int") for rows in batches
    ]
    for a, b, c in permutations(batch_dfs):
        merged_df = combine(combine(a, b, ["k"], ["version"]), c, ["k"], ["version"])
        assert collect_tuples(merged_df, "k", "v") == expected


def test_totals_at_aggregates_spans_covering_each_step(spark):
    spans = [
        (1, a, b, 2 ** (a % 5) + b, 100 * a + b)
        for a in range(1, 20)
        for b in range(a, 22)
    ]
    spans_df = spark.createDataFrame(
        spans, "k int, since long, until long, total long, top long"
    )
    points_df = spark.range(1, 24).selectExpr("1 AS k", "id AS step")
    actual = collect_tuples(
        totals_at(points_df, spans_df, ["k"], {"total": "sum", "top": "max"})
    )
    assert len(actual) == 23
    for _, step, total, top in actual:
        covering = [span for span in spans if span[1] <= step < span[2]]
        assert (total or 0) == sum(span[3] for span in covering)
        assert top == max((span[4] for span in covering), default=None)
