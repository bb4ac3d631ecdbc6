"""Test sliced windows, ranks and medians against pure Python reference implementations."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate
from unittest.mock import Mock

import pytest

from callsheet.functions.frames import project
from callsheet.operators import medians, windows
from callsheet.operators.medians import compute_exact_medians
from callsheet.operators.ranking import (
    ntile_expr,
    proportional_tile_expr,
    add_global_rank,
    select_top_fraction,
)
from callsheet.operators.windows import (
    GROUP_SIZE,
    POSITION,
    OrderedGroups,
    TrailingMeans,
    repartition_for_aggregation,
)
from callsheet.scratch import materialize
from tests.support import assert_same_rows, frame, records, settings

SCHEMA = "owner bigint, day double, note string, amount double"
MEANS = TrailingMeans("amount", {"mean_1": 1, "mean_3": 3, "mean_12": 12})


def generate_random_rows(owners, seed=0):
    rng = random.Random(seed)
    days = [None, -0.0, math.inf, -math.inf, *(float(day) for day in range(1, 30))]
    notes = [None, "", "a", "B", 'quo"te\\', "é", "😀"]
    return [
        (owner, rng.choice(days), rng.choice(notes), float(rng.randrange(100)))
        for owner in owners
    ]


def compute_expected_windows(rows):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row[1:]]
    ):
        groups[row[0]].append(row)
    for group_rows in groups.values():
        amounts = [row[-1] for row in group_rows]
        for position, (row, running_total) in enumerate(
            zip(group_rows, accumulate(amounts)), start=1
        ):
            prefix = amounts[:position]
            means = {
                name: statistics.fmean(prefix[-span:])
                for name, span in MEANS.spans.items()
            }
            yield {
                **dict(zip(("owner", "day", "note", "amount"), row)),
                **{POSITION: position, GROUP_SIZE: len(group_rows)},
                **{"paid": running_total, "paid_total": sum(amounts), **means},
            }


ROWS_BY_DISTRIBUTION = {
    "one large group": generate_random_rows([1] * 200 + list(range(2, 100)) * 2),
    "large neighbours and a large null group": generate_random_rows(
        [None, 0, 1] * 120 + [2, 3]
    ),
    "slices shorter than the longest mean": generate_random_rows([5] * 50),
    "a flood of identical rows": [(1, 3.0, "a", 7.0)] * 200
    + generate_random_rows([1] * 60 + [2] * 9),
}


@pytest.mark.parametrize("shape", ROWS_BY_DISTRIBUTION)
def test_sliced_windows_match_unsliced_reference(spark, tiny_slices, shape):
    rows = ROWS_BY_DISTRIBUTION[shape]
    groups = OrderedGroups.of(
        frame(spark, SCHEMA, rows), ["owner"], ["day", "note", "amount"]
    )
    assert groups.is_sliced
    assert_same_rows(
        records(groups.accumulate({"paid": "amount"}, MEANS)),
        list(compute_expected_windows(rows)),
    )


def test_small_groups_are_not_sliced(spark, tiny_slices):
    rows = generate_random_rows(list(range(300)) * 2)
    groups = OrderedGroups.of(
        frame(spark, SCHEMA, rows), ["owner"], ["day", "note", "amount"]
    )
    assert not groups.is_sliced
    assert_same_rows(
        records(groups.accumulate({"paid": "amount"}, MEANS)),
        list(compute_expected_windows(rows)),
    )


@pytest.mark.parametrize("day", ["id", "0"], ids=["distinct rows", "identical rows"])
def test_skewed_group_is_split_into_bounded_slices(spark, day):
    df = project(spark.range(300_000), owner="if(id % 3 = 0, -1, id % 5000)", day=day)
    slice_counts_df = (
        OrderedGroups.of(df, ["owner"], ["day"]).rows.groupBy("owner", "_slice").count()
    )
    assert max(row["count"] for row in slice_counts_df.collect()) < 45_000


def test_tied_sort_keys_materialize_only_skewed_group(spark, monkeypatch):
    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr(windows, "materialize", materialize_spy)
    df = project(spark.range(300_000), owner="if(id % 3 = 0, -1, id % 5000)", day="0")
    assert OrderedGroups.of(df, ["owner"], ["day"]).rows.count() == 300_000
    assert [call.args[0].count() for call in materialize_spy.call_args_list] == [
        100_000
    ]


def test_long_sort_keys_produce_fewer_range_bounds(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(windows, "MAX_CUT_BYTES", 20_000)
    df = project(
        spark.range(500), "id", owner="0", note="repeat('x', 5000) || lpad(id, 3, '0')"
    )
    bounds = windows._find_range_bounds(df, ["owner"], ["note"])
    assert bounds.size > 1 and len(bounds.points) <= 20_000
    numbered_df = OrderedGroups.of(df, ["owner"], ["note"]).accumulate()
    assert numbered_df.filter(f"{POSITION} = id + 1").count() == 500


def test_repartitions_only_when_keys_are_not_skewed(spark):
    uniform_df = project(spark.range(100_000), owner="id % 5000")
    skewed_df = project(spark.range(100_000), owner="if(id % 3 = 0, -1, id)")
    assert repartition_for_aggregation(uniform_df, "owner") is not uniform_df
    assert repartition_for_aggregation(skewed_df, "owner") is skewed_df


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_global_ranks_are_consecutive_from_one_with_tied_scores(
    spark, tiny_slices, partitions
):
    rows = [(id_, float(max(id_ % 9, 6))) for id_ in range(150)] + [(7, 7.0)] * 80
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        result = records(
            add_global_rank(
                frame(spark, "id bigint, score double", rows), ["-score", "id"]
            )
        )
    result.sort(key=lambda row: row[POSITION])
    assert [row[POSITION] for row in result] == list(range(1, len(rows) + 1))
    expected_order = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert [(row["id"], row["score"]) for row in result] == expected_order


def test_tile_expressions_for_group_sizes_up_to_sixty(spark):
    positions_df = project(
        spark.range(1, 61), **{GROUP_SIZE: "id", POSITION: "explode(sequence(1, id))"}
    )
    native_ntile = f"ntile(10) over (partition by {GROUP_SIZE} order by {POSITION})"
    tile_exprs = {
        "even": ntile_expr(),
        "proportional": proportional_tile_expr(),
        "native": native_ntile,
    }
    rows = records(project(positions_df, GROUP_SIZE, **tile_exprs))
    assert all(row["even"] == row["native"] for row in rows)
    assert sorted(row["proportional"] for row in rows if row[GROUP_SIZE] == 3) == [
        1,
        4,
        7,
    ]
    tile_counts = Counter(row["proportional"] for row in rows if row[GROUP_SIZE] == 50)
    assert tile_counts == dict.fromkeys(range(1, 11), 5)


@pytest.mark.parametrize(
    ("size", "fraction", "top"), [(0, 0.1, 0), (6, 0.1, 1), (100, 0.29, 29)]
)
def test_top_fraction_rounds_down_but_keeps_at_least_one_row(
    spark, size, fraction, top
):
    top_df = select_top_fraction(spark.range(size), ["-id"], fraction)
    assert sorted(row.id for row in top_df.collect()) == list(range(size - top, size))


@pytest.mark.parametrize("size", [4, 7, 6_000, 6_001])
def test_exact_medians_ignore_null_and_non_finite_values(spark, tiny_slices, size):
    rng = random.Random(size)
    columns = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(size)],
        "two_halves": [float(index % 2 * 10) for index in range(size)],
        "constant": [0.42] * size,
        "gappy": [
            1.0,
            2.0,
            3.0,
            10.0,
            *rng.choices([None, math.nan, -math.inf], k=size - 4),
        ],
        "void": [None] * size,
    }
    df = frame(
        spark, ", ".join(f"{name} double" for name in columns), zip(*columns.values())
    )
    expected = {name: statistics.median(columns[name]) for name in list(columns)[:3]}
    assert compute_exact_medians(df, list(columns)) == {**expected, "gappy": 2.5}


@pytest.mark.parametrize("bracket", [(0.0, 3.0), (7.0, 9.0), (4.0, 4.0), (4.2, 4.8)])
def test_median_is_exact_when_outside_approximate_bounds(spark, monkeypatch, bracket):
    monkeypatch.setattr(medians, "_brackets", lambda _: {0: bracket})
    assert compute_exact_medians(spark.range(10), ["id"]) == {"id": 4.5}
