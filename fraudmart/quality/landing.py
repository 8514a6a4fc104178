"""Completeness checks for office deliveries, based on file names only."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from fraudmart.scratch import materialize
from fraudmart.sources.landing import EXTENSIONS, parse_feed_paths


def build_delivery_matrix(files: DataFrame) -> DataFrame:
    """Build one row per office, day and feed from a listing of ``file_path`` and ``size_bytes``.

    ``day_complete`` is true if all offices delivered all feeds that day. ``in_sequence`` is true
    if that day and all earlier days are complete, so the day can be loaded.
    """
    landed_files = materialize(
        parse_feed_paths(files).select("folder", "batch_date", "feed", "size_bytes")
    )
    calendar = landed_files.selectExpr(
        "sequence(min(batch_date), max(batch_date))"
    ).scalar()
    matrix = materialize(
        landed_files.select("folder")
        .distinct()
        .withColumn("days", calendar)
        .selectExpr("folder", "explode(days) AS batch_date")
        .withColumn("feed", explode(lit(list(EXTENSIONS))))
        .join(landed_files, ["folder", "batch_date", "feed"], "left")
        .withColumn("delivered", expr("size_bytes IS NOT NULL"))
    )
    daily_status = matrix.groupBy("batch_date").agg(
        expr("bool_and(delivered) AS day_complete")
    )
    first_gap = matrix.filter("NOT delivered").selectExpr("min(batch_date)").scalar()
    return (
        matrix.join(daily_status, "batch_date")
        .withColumn("first_gap", first_gap)
        .selectExpr(
            "folder",
            "batch_date",
            "feed",
            "delivered",
            "size_bytes",
            "day_complete",
            "coalesce(batch_date < first_gap, true) AS in_sequence",
        )
    )
