"""Exact window functions that scale to skewed groups.

A standard window sorts each group in one task. These operators split oversized groups into slices,
evaluate the window per slice, and share only the state needed across slices: a few overlapping
rows or partial aggregates. If no group is oversized, they reduce to a standard window.

``order`` must be unique within a group. The input is counted and sampled before it is sorted, so
it should come from a stored table; ``materialize`` any input that is expensive to compute.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from fraudmart.functions.clock import MICROS_PER_SECOND, epoch_micros
from fraudmart.operators.slices import OVERLAP_COLUMN, SLICE_COLUMN, slice_groups
from fraudmart.scratch import materialize

# SQL templates that merge a slice's running aggregate with the aggregate of the preceding slices.
_COMBINE_SQL = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of a SQL expression, in reverse order if ``backwards`` is set."""

    function: Literal["sum", "min", "max"]
    value: str
    backwards: bool = False


@dataclass(frozen=True)
class TrailingSum:
    """A rolling sum of a non-null SQL expression over the last ``seconds``, bounds inclusive."""

    value: str
    seconds: int


def _over_clause(
    keys: Sequence[str], order: Sequence[str], frame: str = "", descending=False
) -> str:
    order_by = ", ".join(
        f"{column} {'DESC' if descending else 'ASC'}" for column in order
    )
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} {frame})"


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    depth: int = 1,
) -> DataFrame:
    """Add lagged structs of ``columns``, named ``previous_1`` through ``previous_<depth>``."""
    sliced_df, has_split_groups = slice_groups(df, keys, order, overlap=depth)
    if has_split_groups:
        # Repartition before building the struct to avoid shuffling its columns twice.
        sliced_df = sliced_df.repartition(*keys, SLICE_COLUMN)
    window = _over_clause([*keys, SLICE_COLUMN], order)
    lag_exprs = [
        f"lag(_row, {offset}) {window} AS previous_{offset}"
        for offset in range(1, depth + 1)
    ]
    return (
        sliced_df.selectExpr("*", f"struct({', '.join(columns)}) AS _row")
        .selectExpr("*", *lag_exprs)
        .filter(f"NOT {OVERLAP_COLUMN}")
        .drop(SLICE_COLUMN, OVERLAP_COLUMN, "_row")
    )


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, named after its keyword argument."""
    sliced_df, has_split_groups = slice_groups(df, keys, order)
    cumulative_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    windowed_df = sliced_df.selectExpr(
        "*",
        *(
            f"{agg.function}({agg.value}) "
            f"{_over_clause([*keys, SLICE_COLUMN], order, cumulative_frame, agg.backwards)} AS {name}"
            for name, agg in aggregates.items()
        ),
    )
    if not has_split_groups:
        return windowed_df.drop(SLICE_COLUMN, OVERLAP_COLUMN)

    # One row per slice of a split group, so the boundary limit also bounds the broadcast size.
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carry_df = (
        sliced_df.filter(f"{SLICE_COLUMN} IS NOT NULL")
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            *(
                expr(f"{agg.function}({agg.value}) AS {name}")
                for name, agg in aggregates.items()
            )
        )
        .selectExpr(
            *keys,
            SLICE_COLUMN,
            *(
                f"{agg.function}({name}) {_over_clause(keys, [SLICE_COLUMN], preceding_frame, agg.backwards)} AS _carry_{name}"
                for name, agg in aggregates.items()
            ),
        )
    )
    return windowed_df.join(
        broadcast(carry_df), [*keys, SLICE_COLUMN], "left"
    ).selectExpr(
        *df.columns,
        *(
            f"{_COMBINE_SQL[agg.function].format(name, f'_carry_{name}')} AS {name}"
            for name, agg in aggregates.items()
        ),
    )


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    row_key: str,
    **sums: TrailingSum,
) -> DataFrame:
    """Add rolling sums over trailing time windows. Rows with equal timestamps get the same sums.

    Spark re-aggregates a sliding frame for every row, which is quadratic for a hot key. This
    implementation costs one sort regardless of frame size.
    """
    timestamped_df = df.withColumn("_micros", epoch_micros(time_column))
    sliced_df, has_split_groups = slice_groups(
        timestamped_df, keys, ["_micros", row_key]
    )
    non_skewed_df = sliced_df.filter(f"{SLICE_COLUMN} IS NULL").drop(
        SLICE_COLUMN, OVERLAP_COLUMN
    )
    result_df = _trailing_by_difference(non_skewed_df, keys, sums)
    if has_split_groups:
        skewed_df = sliced_df.filter(f"{SLICE_COLUMN} IS NOT NULL").drop(
            SLICE_COLUMN, OVERLAP_COLUMN
        )
        result_df = result_df.unionByName(
            _trailing_by_sweep(skewed_df, keys, row_key, sums)
        )
    return result_df.drop("_micros")


def _trailing_by_difference(
    df: DataFrame, keys: Sequence[str], sums: dict[str, TrailingSum]
) -> DataFrame:
    """Compute trailing sums as differences of prefix sums, for groups that fit in one task."""

    def prefix_sum_sql(value_expr: str, frame_end: str) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return (
            f"coalesce(sum({value_expr}) {_over_clause(keys, ['_micros'], frame)}, 0)"
        )

    return df.selectExpr(
        "*",
        *(
            f"{prefix_sum_sql(spec.value, 'CURRENT ROW')} - "
            f"{prefix_sum_sql(spec.value, f'{spec.seconds * MICROS_PER_SECOND + 1} PRECEDING')} AS {name}"
            for name, spec in sums.items()
        ),
    )


def _trailing_by_sweep(
    df: DataFrame, keys: Sequence[str], row_key: str, sums: dict[str, TrailingSum]
) -> DataFrame:
    """Compute trailing sums for skewed groups by sweeping over frame entry and exit events."""
    enter_phase, read_phase, exit_phase = range(3)

    def event_sql(offset_seconds: int, phase: int, signs: dict[str, int]) -> str:
        deltas = ", ".join(
            f"{signs.get(name, 0)} * ({spec.value}) AS _d_{name}"
            for name, spec in sums.items()
        )
        event_time = f"_micros + {offset_seconds * MICROS_PER_SECOND} AS _moment"
        return f"struct({event_time}, {phase} AS _phase, {offset_seconds} AS _span, {deltas})"

    events = [
        event_sql(0, enter_phase, dict.fromkeys(sums, 1)),
        event_sql(0, read_phase, {}),
    ]
    for span in sorted({spec.seconds for spec in sums.values()}):
        events.append(
            event_sql(
                span,
                exit_phase,
                {name: -1 for name, spec in sums.items() if spec.seconds == span},
            )
        )
    running_sums_df = with_running(
        df.selectExpr("*", f"inline(array({', '.join(events)}))"),
        keys,
        ["_moment", "_phase", "_span", row_key],
        **{name: RunningAggregate("sum", f"_d_{name}") for name in sums},
    )
    return running_sums_df.filter(f"_phase = {read_phase}").select(*df.columns, *sums)


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's exact ``lower_middle`` and ``upper_middle``, equal for an odd count.

    Unlike Spark's ``median``, this does not hold a group's distinct values in one task's memory.
    """
    counts_df = materialize(
        df.groupBy(*keys, value_column).agg(expr("count(*) AS _weight"))
    )
    cumulative_df = with_running(
        counts_df,
        keys,
        [value_column],
        _at_most=RunningAggregate("sum", "_weight"),
        _at_least=RunningAggregate("sum", "_weight", backwards=True),
    )
    return (
        cumulative_df.filter("abs(_at_most - _at_least) <= _weight")
        .groupBy(*keys)
        .agg(
            F.min(value_column).alias("lower_middle"),
            F.max(value_column).alias("upper_middle"),
        )
    )
