"""Detect and remove documents contaminated with benchmark items."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from fraudmart.llm.batches import MEGABYTE, apply_to_texts
from fraudmart.llm.edit_matching import MATCHES_SCHEMA, ItemIndex
from fraudmart.llm.expressions import unique_column_name
from fraudmart.scratch import materialize


@dataclass(frozen=True)
class LeakRule:
    """Configuration for detecting benchmark leakage.

    A passage matches an item if their word-level edit distance is at most ``error_percent`` of the
    item's word count, ignoring case, punctuation and whitespace. An item shorter than ``min_words``
    words could occur by chance, so it must match the entire document.

    Each task holds about ``block_bytes`` of the benchmark at a time. A larger benchmark is searched
    in one pass per block, with the same result.
    """

    error_percent: int = 25
    min_words: int = 6
    block_bytes: int = 32 * MEGABYTE

    def __post_init__(self):
        if not 0 <= self.error_percent < 100:
            raise ValueError(
                "The share of wrong words must be at least 0 and below 100 percent"
            )


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    column: str = "leaks",
) -> DataFrame:
    """Add a column of the benchmark items found anywhere in each ``text``, sorted by item ID.

    Each match is a struct of the ``item_id``, the word-level edit ``distance`` of the closest
    passage, the item's word count and the word offset at which that passage ends. Ties resolve to
    the first passage. Texts and items that are null or have no words never match.

    Benchmark items are deduplicated. Duplicate documents and other columns are preserved, but an
    existing column named ``column`` is overwritten. The documents are not shuffled.
    """
    df = documents.withColumn(column, array().cast(MATCHES_SCHEMA))
    for block_id, item_index in enumerate(_build_item_indexes(benchmark, rule)):
        matches = apply_to_texts(item_index.matches, "text", MATCHES_SCHEMA)
        df = materialize(df) if block_id else df
        df = df.withColumn(column, sort_array(concat(column, matches)))
    return df


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged. An empty benchmark drops nothing."""
    leaks_col = unique_column_name(documents, "leaks")
    return (
        with_leaks(documents, benchmark, rule, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _build_item_indexes(benchmark: DataFrame, rule: LeakRule) -> Iterator[ItemIndex]:
    items_df = benchmark.filter("text <> ''").select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    total_bytes = items_df.select(F.sum(octet_length("text"))).first()[0] or 0
    num_blocks = -(-total_bytes // rule.block_bytes)
    for block_id in range(num_blocks):
        in_block = pmod(xxhash64("item_id", "text"), num_blocks) == block_id
        block_items = items_df.filter(in_block).distinct().toArrow()
        ids = block_items["item_id"].to_pylist()
        texts = block_items["text"].combine_chunks()
        yield ItemIndex(ids, texts, rule.error_percent, rule.min_words)
