"""Source-to-target reconciliation of delivered feeds against the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fraudmart import schemas
from fraudmart.functions.measures import total
from fraudmart.operators.joins import skew_join
from fraudmart.scratch import materialize
from fraudmart.sources.feeds import Deliveries
from fraudmart.warehouse import tables
from fraudmart.warehouse.store import State, Warehouse

EXCEPTIONS = tables.Table(
    "rep_reconciliation_exceptions",
    "feed string, batch_date date, row_id bigint, key_value string, status string",
)


def reconcile(
    state: State, deliveries: Deliveries, audit_warehouse: Warehouse
) -> DataFrame:
    """Count each batch's rows by status: ``matched``, ``missing``, ``differs`` or ``null_key``.

    Compares against the stored rows rather than trusting load metadata. Missing and mismatched
    rows overwrite the exceptions table in ``audit_warehouse``; nothing else is written.
    """
    blacklist = state.read(tables.BLACKLIST).selectExpr(
        "passport_num AS passport", "entry_dt AS entry_date"
    )
    is_effective = "batch_date BETWEEN stored.effective_from AND stored.effective_to"
    transactions = _classify_delivered_rows(
        "transaction_feed",
        deliveries.transactions.rows,
        state.read(tables.TRANSACTIONS).drop("row_id", "batch_date", "transaction_day"),
        schemas.column_names(schemas.TRANSACTION),
    )
    terminals = _classify_delivered_rows(
        "terminal_snapshots",
        deliveries.terminals.rows,
        state.read(tables.TERMINAL_HISTORY),
        schemas.column_names(schemas.TERMINAL),
        is_effective,
    )
    passports = _classify_delivered_rows(
        "blacklist_feed", deliveries.blacklist.rows, blacklist, blacklist.columns
    )

    classified = materialize(transactions.unionByName(terminals).unionByName(passports))
    audit_warehouse.replace(
        {EXCEPTIONS: classified.filter("status IN ('missing', 'differs')")}
    )
    return classified.groupBy("feed", "batch_date", "status").agg(
        expr("count(*) AS row_count"),
        expr("min(row_id) AS first_row_id"),
        total().alias("total_amount"),
    )


def _classify_delivered_rows(
    feed_name: str,
    source_df: DataFrame,
    target_df: DataFrame,
    columns: list[str],
    condition: str = "true",
) -> DataFrame:
    """Assign a ``status`` to each delivered row. The first of ``columns`` is the join key."""
    key, *value_columns = columns
    target_records = target_df.selectExpr(key, f"struct(* EXCEPT ({key})) AS stored")
    is_equal = " AND ".join(f"{column} <=> stored.{column}" for column in value_columns)
    return skew_join(source_df, target_records, key, "left", condition).selectExpr(
        f"'{feed_name}' AS feed",
        "batch_date",
        "row_id",
        f"{key} AS key_value",
        f"""CASE
                WHEN {key} IS NULL THEN 'null_key'
                WHEN stored IS NULL THEN 'missing'
                WHEN {is_equal} THEN 'matched'
                ELSE 'differs'
            END AS status""",
        "amount" if "amount" in columns else "NULL AS amount",
    )
