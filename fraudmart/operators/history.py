"""Type 2 slowly changing dimensions (SCD2), maintained from full snapshots.

A history table has the key and tracked columns, then ``deleted_flg``, ``effective_from`` and
``effective_to``. Both bounds are inclusive and come from the snapshot dates rather than the system
clock, so replays are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_position, col, expr, get, lag, struct, when

from fraudmart.functions.clock import date_array, format_timestamp

OPEN_DAY = date(2999, 12, 31)
OPEN_END = f"TIMESTAMP_NTZ '{OPEN_DAY} 23:59:59'"
IS_OPEN = f"effective_to = {OPEN_END}"
OPENED_ON = "CAST(effective_from AS DATE)"
CLOSED_ON = f"if({IS_OPEN}, NULL, CAST(effective_to AS DATE) + 1)"


@dataclass(frozen=True)
class Dimension:
    """A dimension's business key and the tracked columns whose changes open a new version.

    Unless ``null_safe`` is set, a change only to or from null is ignored and current values remain.
    """

    key: str
    tracked: tuple[str, ...]
    null_safe: bool = False

    def differs(self, current: str, incoming: str) -> str:
        operator = "IS DISTINCT FROM" if self.null_safe else "<>"
        return " OR ".join(
            f"{current}.{column} {operator} {incoming}.{column}"
            for column in self.tracked
        )


def apply_snapshots(
    dimension: Dimension,
    snapshots: DataFrame,
    dates: Sequence[date],
    history: DataFrame | None = None,
) -> DataFrame:
    """Apply the snapshots for ``dates`` in a single shuffle and return the updated history.

    ``snapshots`` has at most one row per key and ``batch_date``, all later than ``history``. A date
    with no rows is an empty snapshot and deletes every member. Closed versions are left unchanged.
    """
    if not dates and history is not None:
        return history
    columns = [dimension.key, *dimension.tracked]
    snapshot_dates = date_array(sorted(dates))
    records = snapshots.select(
        *columns,
        array_position(snapshot_dates, col("batch_date")).cast("int").alias("step"),
        expr("CAST(batch_date AS TIMESTAMP_NTZ) AS effective_from"),
    )
    if history is not None:
        open_versions = history.where(IS_OPEN).selectExpr(
            *columns, "0 AS step", "effective_from"
        )
        records = records.unionByName(open_versions)

    versions = (
        _build_versions(dimension, records)
        .withColumn("closed_on", get(snapshot_dates, "last_step"))
        .selectExpr(
            *columns,
            "CAST(closed_on IS NOT NULL AND NOT next_step <=> last_step + 1 AS INT) AS deleted_flg",
            "effective_from",
            f"""coalesce(CAST(closed_on AS TIMESTAMP_NTZ) - INTERVAL 1 SECOND, {OPEN_END})
                AS effective_to""",
        )
    )
    return (
        versions
        if history is None
        else versions.unionByName(history.where(f"NOT {IS_OPEN}"))
    )


def _build_versions(dimension: Dimension, records: DataFrame) -> DataFrame:
    """Return one row per version, with its last observed step and the next version's first step.

    Whether a row opens a version depends on the version current at the time, not on the previous
    row, so this is a fold rather than a window. Each key's array has at most one entry per snapshot
    date.
    """
    fields = ", ".join(["step", "effective_from", *dimension.tracked])
    opens_version = f"""
        NOT seen.step_before <=> seen.row.step - 1
        OR {dimension.differs('try_element_at(held, -1).row', 'seen.row')}
    """
    return (
        records.groupBy(dimension.key)
        .agg(expr(f"sort_array(collect_list(struct({fields}))) AS timeline"))
        .selectExpr(
            dimension.key,
            """transform(timeline, (r, i) ->
                   named_struct('row', r, 'step_before', get(timeline, i - 1).step)) AS timeline""",
        )
        .selectExpr(
            dimension.key,
            "element_at(timeline, -1).row.step AS final_step",
            f"""aggregate(timeline, slice(timeline, 1, 0), (held, seen) ->
                    if({opens_version}, concat(held, array(seen)), held)) AS openings""",
        )
        .selectExpr(
            dimension.key,
            """inline(transform(openings, (opening, i) -> named_struct(
                   'version', opening.row,
                   'last_step', coalesce(get(openings, i + 1).step_before, final_step),
                   'next_step', get(openings, i + 1).row.step)))""",
        )
        .select(dimension.key, "version.*", "last_step", "next_step")
    )


def rewind_history(history: DataFrame, day: date) -> DataFrame:
    """Roll back the snapshot of ``day`` and all later ones from the history."""
    stays_closed = f"{CLOSED_ON} < DATE '{day}'"
    return history.where(f"{OPENED_ON} < DATE '{day}'").withColumns(
        {
            "deleted_flg": expr(f"if({stays_closed}, deleted_flg, 0)"),
            "effective_to": expr(f"if({stays_closed}, effective_to, {OPEN_END})"),
        }
    )


def build_change_log(dimension: Dimension, history: DataFrame) -> DataFrame:
    """Return one row per ``batch_date`` and key that was new, changed or deleted on that date.

    ``before`` and ``after`` are structs of the tracked columns. ``before`` is null for new keys and
    ``after`` is null for deleted ones.
    """
    version_window = Window.partitionBy(dimension.key).orderBy("effective_from")
    values = struct(*dimension.tracked)
    previous_values = lag(when(col("deleted_flg") == 0, values)).over(version_window)
    return (
        history.withColumns({"held": values, "replaced": previous_values})
        .selectExpr(
            dimension.key,
            f"""stack(2,
                    {OPENED_ON}, if(replaced IS NULL, 'new', 'changed'), replaced, held,
                    {CLOSED_ON}, if(deleted_flg = 1, 'deleted', NULL), held, NULL
                ) AS (batch_date, change_type, before, after)""",
        )
        .where("change_type IS NOT NULL")
    )


def get_changed_versions(
    dimension: Dimension, history: DataFrame, day: date
) -> DataFrame:
    """Return the versions opened or closed by the snapshot of ``day``, each with its ``action``."""
    opened_on_day = f"{OPENED_ON} = DATE '{day}'"
    return history.where(f"{opened_on_day} OR {CLOSED_ON} = DATE '{day}'").selectExpr(
        "*",
        f"""CASE
                WHEN NOT {opened_on_day} THEN if(deleted_flg = 1, 'closed_deleted', 'closed_changed')
                WHEN count(*) OVER (PARTITION BY {dimension.key}) > 1 THEN 'opened_changed'
                ELSE 'opened_new'
            END AS action""",
    )


def get_versions_as_of(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the versions effective at each timestamp, which is added as ``as_of``."""
    literals = ", ".join(f"TIMESTAMP_NTZ '{timestamp}'" for timestamp in timestamps)
    return history.selectExpr(
        f"explode(CAST(array({literals}) AS ARRAY<TIMESTAMP_NTZ>)) AS as_of", "*"
    ).where("as_of BETWEEN effective_from AND effective_to")


def with_text_bounds(history: DataFrame) -> DataFrame:
    """Format the bounds as strings, since ``OPEN_END`` overflows in readers such as pandas."""
    return history.withColumns(
        {
            column: format_timestamp(column)
            for column in ("effective_from", "effective_to")
        }
    )
