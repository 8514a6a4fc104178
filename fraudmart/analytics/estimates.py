"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, xxhash64

from fraudmart.operators import bloom
from fraudmart.warehouse.tables import Table
from fraudmart.warehouse.terminals import with_terminal_version

CARD_SKETCHES = Table(
    "agg_city_card_sketches",
    "terminal_city string, transaction_day date, sketch binary",
)
BLACKLIST_SCREEN = Table("rep_blacklist_screen", bloom.SCHEMA)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}

# A relative standard error of 0.8% on distinct counts, in at most 16 KB.
_HLL_LG_K = 14
# A rank error of about 0.0002.
_KLL_K = 16_384
# A count error of at most 0.05% of the total row count.
_MAX_ITEMS_TRACKED = 4096
# Merge sketches in two stages so that no single task receives one from every partition.
_MERGE_GROUP = "spark_partition_id() % 128 AS merge_group"


def build_daily_card_sketches(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the cards used per city and day."""
    return (
        with_terminal_version(transactions.filter("card_num IS NOT NULL"), history)
        .filter("terminal_city IS NOT NULL")
        .groupBy("terminal_city", "transaction_day")
        .agg(hll_sketch_agg(xxhash64("card_num"), _HLL_LG_K).alias("sketch"))
    )


def estimate_active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct cards per city, using only the sketches."""
    estimate_template = "hll_sketch_estimate(hll_union_agg(sketch){})"
    return (
        sketches.selectExpr(
            "terminal_city",
            "sketch",
            "posexplode(sequence(transaction_day, transaction_day + 6)) AS (age, transaction_day)",
        )
        .groupBy("terminal_city", "transaction_day")
        .agg(
            expr(estimate_template.format(" FILTER (WHERE age = 0)")).alias(
                "cards_day"
            ),
            expr(estimate_template.format("")).alias("cards_week"),
        )
        .filter("cards_day > 0")
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the amount ``QUANTILES`` per operation type and result.

    The sketch stores integer kopecks, so each estimate is an observed amount, however large.
    """
    group_keys = ["oper_type", "oper_result"]
    return (
        transactions.filter("amount IS NOT NULL")
        .selectExpr(*group_keys, "bigint(amount * 100) AS kopecks", _MERGE_GROUP)
        .groupBy(*group_keys, "merge_group")
        .agg(expr(f"kll_sketch_agg_bigint(kopecks, {_KLL_K}) AS sketch"))
        .groupBy(*group_keys)
        .agg(expr(f"kll_merge_agg_bigint(sketch, {_KLL_K}) AS sketch"))
        .selectExpr(
            *group_keys,
            "kll_sketch_get_n_bigint(sketch) AS amount_count",
            *(
                f"CAST(kll_sketch_get_quantile_bigint(sketch, {q}D) * 0.01 AS DECIMAL(18,2)) {name}"
                for name, q in QUANTILES.items()
            ),
        )
    )


def find_heavy_hitters(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find terminals and cards that appear in at least ``min_share`` of a batch's rows.

    The result may include less frequent keys, but none below half of ``min_share``.
    """
    threshold = 0.75 * min_share
    top_k = int(1 / threshold) + 1
    max_tracked = max(_MAX_ITEMS_TRACKED, 20 * top_k)
    key_columns = {"terminal": "terminal", "card": "card_num"}
    return (
        feed.selectExpr("batch_date", *key_columns.values(), _MERGE_GROUP)
        .groupBy("batch_date", "merge_group")
        .agg(
            expr("count(*) AS batch_rows"),
            *(
                expr(f"approx_top_k_accumulate({c}, {max_tracked}) AS {k}")
                for k, c in key_columns.items()
            ),
        )
        .groupBy("batch_date")
        .agg(
            expr("sum(batch_rows) AS batch_rows"),
            *(
                expr(f"approx_top_k_combine({kind}, {max_tracked}) AS {kind}")
                for kind in key_columns
            ),
        )
        .unpivot(["batch_date", "batch_rows"], list(key_columns), "kind", "sketch")
        .selectExpr(
            "batch_date",
            "kind",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_value, estimated_rows)",
            "batch_rows",
        )
        .filter(f"key_value IS NOT NULL AND estimated_rows >= {threshold} * batch_rows")
    )
