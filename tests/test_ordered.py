"""Check ordered operators against a Python reference, with a hot key and many tied timestamps."""

import random
import statistics
from datetime import timedelta

import pytest

from fraudmart.operators.ordered import (
    RunningAggregate,
    TrailingSum,
    compute_median_bounds,
    with_previous,
    with_running,
    with_trailing_sums,
)
from fraudmart.operators.slices import MAX_OVERLAP, SLICE_COLUMN, slice_groups
from tests.support.tables import timestamp_at, as_multiset, make_df

SCHEMA = "key string, time timestamp_ntz, id bigint, value bigint"
ORDER = ["time", "id"]


def make_rows(count):
    rng = random.Random(count)
    return sorted(
        (
            rng.choice(["hot", f"cold {rng.randrange(300)}"]),
            timestamp_at("01:30", 3)
            + timedelta(seconds=rng.choice([1800, rng.randrange(0, 7200, 60)])),
            row_id,
            rng.randrange(-500, 500),
        )
        for row_id in range(count)
    )


ROWS = make_rows(4000)
GROUPS = [[row for row in ROWS if row[0] == key] for key in {row[0] for row in ROWS}]


@pytest.fixture(scope="module")
def rows(spark):
    return make_df(spark, SCHEMA, random.Random(0).sample(ROWS, len(ROWS)))


def test_only_hot_key_is_sliced_and_slices_are_balanced_despite_ties(rows):
    sliced_df, is_sliced = slice_groups(rows, ["key"], ORDER)
    slice_sizes = sliced_df.groupBy("key", SLICE_COLUMN).count().collect()
    assert is_sliced
    assert {key for key, slice_no, _ in slice_sizes if slice_no is not None} == {"hot"}
    assert sum(size for *_, size in slice_sizes) == len(ROWS)
    assert max(size for *_, size in slice_sizes) < len(ROWS) / 16


def test_previous_rows_are_found_across_slice_boundaries(rows):
    result_df = with_previous(rows, ["key"], ORDER, ["id"], depth=3)
    assert as_multiset(
        result_df.select("id", "previous_1.id", "previous_3.id")
    ) == as_multiset(
        (row[2], *(group[index - lag][2] if index >= lag else None for lag in (1, 3)))
        for group in GROUPS
        for index, row in enumerate(group)
    )


def test_running_aggregates_support_both_directions_and_ignore_nulls(rows):
    result_df = with_running(
        rows,
        ["key"],
        ORDER,
        rare_sum=RunningAggregate("sum", "if(value > 490, value, NULL)"),
        lowest_ahead=RunningAggregate("min", "value", backwards=True),
    )
    assert as_multiset(
        result_df.select("id", "rare_sum", "lowest_ahead")
    ) == as_multiset(
        (
            row[2],
            sum(value for *_, value in group[: index + 1] if value > 490) or None,
            min(value for *_, value in group[index:]),
        )
        for group in GROUPS
        for index, row in enumerate(group)
    )


def test_trailing_sums_include_both_bounds_and_all_ties(rows):
    result_df = with_trailing_sums(
        rows,
        ["key"],
        "time",
        "id",
        ties=TrailingSum("1", 0),
        recent=TrailingSum("value", 600),
    )
    assert as_multiset(result_df.select("id", "ties", "recent")) == as_multiset(
        (
            row_id,
            sum(other[1] == time for other in group),
            sum(
                other[3]
                for other in group
                if 0 <= (time - other[1]).total_seconds() <= 600
            ),
        )
        for group in GROUPS
        for _, time, row_id, _ in group
    )


def test_median_bounds_are_exact(rows):
    values_by_key = {group[0][0]: [row[3] for row in group] for group in GROUPS}
    assert as_multiset(compute_median_bounds(rows, ["key"], "value")) == as_multiset(
        (key, statistics.median_low(values), statistics.median_high(values))
        for key, values in values_by_key.items()
    )


def test_small_and_empty_inputs_are_not_sliced(spark):
    for count in (0, 10):
        sliced_df, is_sliced = slice_groups(
            make_df(spark, SCHEMA, make_rows(count)), ["key"], ORDER
        )
        assert (sliced_df.count(), is_sliced) == (count, False)


def test_lag_depth_exceeding_slice_overlap_raises(rows):
    with pytest.raises(ValueError, match="overlap"):
        with_previous(rows, ["key"], ORDER, ["id"], depth=MAX_OVERLAP + 1)
