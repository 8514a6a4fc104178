"""The client dimension (SCD Type 1): one current row per client, with no history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fraudmart.warehouse import tables
from fraudmart.warehouse.store import Update

_ATTRIBUTES = (
    "last_name",
    "first_name",
    "patronymic",
    "date_of_birth",
    "passport_num",
    "passport_valid_to",
    "phone",
)


def get_latest_clients(df: DataFrame) -> DataFrame:
    """Return the latest record for each client, with that client's earliest ``create_dt``.

    Ties are broken by the greatest attribute values, so the result is independent of row order.
    """
    latest_expr = f"max(struct(coalesce(update_dt, create_dt) AS changed_on, {', '.join(_ATTRIBUTES)}))"
    return (
        df.filter("client_id IS NOT NULL")
        .groupBy("client_id")
        .agg(expr(f"{latest_expr} AS winner"), expr("min(create_dt) AS create_dt"))
        .selectExpr(
            "client_id",
            *(f"winner.{attribute}" for attribute in _ATTRIBUTES),
            "create_dt",
            "nullif(winner.changed_on, create_dt) AS update_dt",
        )
    )


def upsert_clients(update: Update, clients: DataFrame) -> None:
    """Insert new clients and overwrite changed ones. The upsert is idempotent."""
    existing_df = update.read(tables.CLIENT_DIMENSION)
    update.replace(
        tables.CLIENT_DIMENSION, get_latest_clients(existing_df.unionByName(clients))
    )
