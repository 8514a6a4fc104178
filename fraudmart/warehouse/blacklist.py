"""The passport blacklist: one row per passport ever listed. Rows are never deleted.

The feed is month-to-date and resets monthly, so a missing passport does not imply removal.
``entry_dt`` comes from the latest delivered row, but a passport is blocked from ``first_seen_dt``,
the day the bank first received it, so that reports for past days are reproducible.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fraudmart.operators.joins import skew_join
from fraudmart.warehouse import tables
from fraudmart.warehouse.store import Update


def upsert_blacklist_rows(
    feed: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the blacklist with the feed upserted. Idempotent and independent of row order."""
    entries_df = feed.filter("passport IS NOT NULL").selectExpr(
        "passport AS passport_num",
        "entry_date AS entry_dt",
        "batch_date AS first_seen_dt",
        "batch_date AS last_seen_dt",
        "row_id AS last_row_id",
    )
    if existing_df is not None:
        entries_df = entries_df.unionByName(existing_df)
    return (
        entries_df.groupBy("passport_num")
        .agg(
            expr("min(first_seen_dt) AS first_seen_dt"),
            expr("max(struct(last_seen_dt, last_row_id, entry_dt)) AS latest"),
        )
        .select("passport_num", "first_seen_dt", "latest.*")
        .select(*tables.BLACKLIST.columns)
    )


def upsert_blacklist(update: Update, feed: DataFrame) -> None:
    update.replace(
        tables.BLACKLIST, upsert_blacklist_rows(feed, update.read(tables.BLACKLIST))
    )


def roll_back_entries(
    update: Update, withdrawn_df: DataFrame, remaining_df: DataFrame
) -> None:
    """Roll back withdrawn feed rows by rebuilding their passports from the remaining merged rows."""
    passports_df = withdrawn_df.select("passport").distinct()
    unaffected_df = update.read(tables.BLACKLIST).join(
        passports_df.toDF("passport_num"), "passport_num", "anti"
    )
    rebuilt_df = upsert_blacklist_rows(
        skew_join(remaining_df, passports_df, "passport", "semi")
    )
    update.replace(tables.BLACKLIST, unaffected_df.unionByName(rebuilt_df))
