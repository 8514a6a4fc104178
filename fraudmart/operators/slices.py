"""Range-partition oversized groups into consecutive slices that each fit in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

SLICE_COLUMN = "_slice"
OVERLAP_COLUMN = "_lent"
MAX_OVERLAP = 16
MIN_SLICE_ROWS_SETTING = "spark.fraudmart.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 50_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 64
_MAX_BOUNDARIES = 65_535


def slice_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], overlap: int = 0
) -> tuple[DataFrame, bool]:
    """Add ``SLICE_COLUMN`` and ``OVERLAP_COLUMN``, and also return whether any group was split.

    The slice index is null for unsplit groups. Groups with more than one task's share of the rows
    get slices numbered from 0 along ``order``, which must be unique within the group. Boundaries
    are based on row counts rather than time intervals, so bursts and tied timestamps split as
    evenly as steady traffic. They are estimated from a sample, which only affects load balancing:
    no rows are dropped, and any choice of boundaries gives the same results.

    At least the last ``overlap`` rows of each slice are copied into the next slice and flagged in
    ``OVERLAP_COLUMN``.
    """
    if not 0 <= overlap <= MAX_OVERLAP:
        raise ValueError(
            f"Slices can overlap by up to {MAX_OVERLAP} rows, not by {overlap}"
        )
    positioned_df = df.withColumn("_position", expr(f"struct({', '.join(order)})"))
    boundaries_df, boundary_count = _choose_slice_boundaries(
        positioned_df, keys, overlap
    )
    if not boundary_count:
        return (
            df.selectExpr(
                "*",
                f"CAST(NULL AS INT) AS {SLICE_COLUMN}",
                f"false AS {OVERLAP_COLUMN}",
            ),
            False,
        )

    group_boundaries_df = boundaries_df.groupBy(*keys).agg(
        expr("sort_array(collect_list(struct(last, lend_from))) AS _cuts")
    )
    sliced_df = positioned_df.join(
        broadcast(group_boundaries_df), list(keys), "left"
    ).withColumn("_n", lit(0))
    # Unroll the binary search so it uses codegen and reads the broadcast boundaries in place.
    for power in reversed(range(boundary_count.bit_length())):
        is_past_boundary = f"get(_cuts, _n + {2**power - 1}).last < _position"
        sliced_df = sliced_df.withColumn(
            "_n", expr(f"if({is_past_boundary}, _n + {2**power}, _n)")
        )
    is_overlap = f"{overlap} > 0 AND get(_cuts, _n).lend_from <= _position"
    slice_ids = f"CASE WHEN {is_overlap} THEN array(_n, _n + 1) WHEN _cuts IS NOT NULL THEN array(_n) END"
    exploded_df = sliced_df.selectExpr(
        *df.columns, f"posexplode_outer({slice_ids}) AS (_copy, {SLICE_COLUMN})"
    )
    return (
        exploded_df.selectExpr(
            *df.columns, SLICE_COLUMN, f"_copy <=> 1 AS {OVERLAP_COLUMN}"
        ),
        True,
    )


def _choose_slice_boundaries(
    df: DataFrame, keys: Sequence[str], overlap: int
) -> tuple[DataFrame | None, int]:
    """Return the slice boundaries and their count, capped at ``_MAX_BOUNDARIES``.

    Each boundary holds the position where a full slice ends and where its overlap starts.
    """
    conf = df.sparkSession.conf
    row_count = df.count()
    shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = max(
        row_count
        // min(_SLICES_PER_PARTITION * shuffle_partitions, _MAX_BOUNDARIES // 2),
        int(conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))),
        MAX_OVERLAP,
    )
    if row_count <= rows_per_slice:
        return None, 0
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY _position)"
    boundaries_df = (
        df.select(*keys, "_position")
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .selectExpr(
            *keys,
            "_position AS last",
            f"lag(_position, {max(overlap - 1, 0)}) {window} AS lend_from",
            f"row_number() {window} AS nth",
        )
        .filter(f"nth % {samples_per_slice} = 0")
        .limit(_MAX_BOUNDARIES)
    )
    arrow_table = boundaries_df.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, boundaries_df.schema),
        arrow_table.num_rows,
    )
