"""Sample a training mix in which each source contributes its target word count.

Each source's documents are taken in hash order, repeating over epochs until its word budget is
reached. The cutoff is computed from prefix sums of word counts alone, so the document text is
never sorted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fraudmart.llm.expressions import null_to_empty, unique_column_name, split_words
from fraudmart.operators.joins import skew_join
from fraudmart.operators.ordered import RunningAggregate, with_running
from fraudmart.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_RANGES_PER_PARTITION = 3
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The None key matches documents with a null source."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        cases = (when(col("source").eqNullSafe(name), w) for name, w in weights.items())
        return sources_df.withColumn("weight", coalesce(*cases, lit(default)))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources in code-point order, with the null source last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        keyed_df = sources_df.selectExpr(
            "*", "0 AS everything", "source IS NULL AS is_unnamed"
        )
        ranked_df = with_running(
            keyed_df,
            ["everything"],
            ["is_unnamed", "source"],
            rank=RunningAggregate("sum", "1"),
        )
        weight = lit([float(w) for w in weights])[
            ((col("rank") - 1) % len(weights)).cast("int")
        ]
        return ranked_df.select(*sources_df.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating ``volume`` times the corpus word count across sources by weight.

    Each source is capped at ``max_epochs`` times its own word count. Any excess is redistributed
    by weight among sources still below their cap. A source without a positive weight contributes
    nothing.
    """

    weighting: Weighting
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def allocate_document_words(documents_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate each source's word budget to its documents.

    Returns each row's ``doc_id``, ``size``, ``source_size``, source ``target`` and allocated word
    count (``taken``). A source's allocations sum exactly to its rounded target. A null source is
    treated as its own source, and null or blank text has size 0. Duplicate rows each count; if the
    cutoff falls on them, they split the remaining budget equally, rounded down. The result is
    independent of partitioning and row order. Other columns are ignored.
    """
    sizes_df = materialize(documents_df.select("doc_id", *_allocation_columns(config)))
    joined_df = skew_join(sizes_df, _compute_epoch_cutoffs(sizes_df, config), "group")
    allocated = _allocated_words(struct("key", "size"), col("cut"))
    return joined_df.select(
        "doc_id", "size", "cut.source_size", "cut.target", allocated.alias("taken")
    )


def mix_sources(documents_df: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix defined by ``allocate_document_words``, one row per sampled document and epoch.

    Epochs are zero-based. The document at a source's cutoff is truncated after its last allocated
    word. Documents with no words are dropped. Other columns are preserved, except that an existing
    ``epoch`` column is overwritten.
    """
    group_col, stats_col, cutoff_col = (
        unique_column_name(documents_df, name) for name in ("group", "own", "cut")
    )
    cutoffs_df = _compute_epoch_cutoffs(
        materialize(documents_df.select(*_allocation_columns(config))), config
    ).toDF(group_col, cutoff_col)
    with_stats_df = documents_df.withColumn(
        stats_col, struct(*_allocation_columns(config))
    )
    joined_df = skew_join(
        with_stats_df.withColumn(group_col, col(stats_col)["group"]),
        cutoffs_df,
        group_col,
    )

    size = col(stats_col)["size"]
    allocated = _allocated_words(col(stats_col), col(cutoff_col))
    epochs = when(
        allocated > 0, sequence(lit(0), floor((allocated - 1) / size).cast("int"))
    )
    remaining_words = (allocated - col("epoch") * size).cast("int")
    truncated = array_join(
        F.slice(split("text", _WORD_END_PATTERN), 1, remaining_words), ""
    )
    text = when(remaining_words < size, truncated).otherwise(col("text"))
    exploded_df = joined_df.withColumn("epoch", explode(epochs))
    return exploded_df.withColumn("text", text).drop(group_col, stats_col, cutoff_col)


def with_source_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to a DataFrame of ``source`` and ``source_size``.

    Uses water-filling: words per unit of weight increase until no further source reaches its cap.
    """
    weighted_df = materialize(config.weighting(sources_df))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(config.max_epochs)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        remaining = F.sum("source_size") * float(config.volume) - F.sum(
            cap * is_capped.cast("int")
        )
        next_level = weighted_df.select(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return weighted_df.withColumn("target", least(cap, weight * level))
        level = next_level


def _allocation_columns(config: MixConfig) -> list[Column]:
    """Return the columns needed for allocation. ``group`` is a non-null join key for the source."""
    return [
        col("source"),
        null_to_empty(concat(lit("="), col("source").cast("string"))).alias("group"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("key"),
        F.size(split_words("text")).cast("long").alias("size"),
    ]


def _allocated_words(row: Column, cutoff: Column) -> Column:
    last_epoch_words = (
        when(row["key"] < cutoff["key"], row["size"])
        .when(
            row["key"] == cutoff["key"], floor(cutoff["words_left"] / cutoff["copies"])
        )
        .otherwise(0)
    )
    return cutoff["epochs"] * row["size"] + least(last_epoch_words, row["size"])


def _compute_epoch_cutoffs(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full ``epochs`` and the cutoff ``key`` of its final, partial epoch."""
    sources_df = materialize(
        sizes_df.groupBy("group", "source").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
    )
    # Hash keys are uniformly distributed, so equal-width ranges split a source's documents evenly.
    num_partitions = int(sizes_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs_per_range = sizes_df.count() // (_RANGES_PER_PARTITION * num_partitions) + 1
    budgets_df = with_source_targets(sources_df, config).selectExpr(
        "group",
        "source_size",
        "target",
        "CAST(round(target) AS BIGINT) DIV greatest(source_size, 1) AS epochs",
        "CAST(round(target) AS BIGINT) % greatest(source_size, 1) AS words_left",
        f"ceil(documents / {docs_per_range}) AS ranges",
    )
    bucketed_df = skew_join(
        sizes_df, budgets_df.select("group", "ranges", "words_left"), "group"
    ).withColumn("range", expr("shiftright(shiftright(key, 32) * ranges, 32)"))
    cutoff_range_df = _find_budget_cutoff(bucketed_df, "range").drop("copies")
    cutoff_key_df = _find_budget_cutoff(
        skew_join(bucketed_df.drop("words_left"), cutoff_range_df, ["group", "range"]),
        "key",
    )
    cutoff = struct("source_size", "target", "epochs", "key", "words_left", "copies")
    return materialize(
        budgets_df.drop("words_left")
        .join(cutoff_key_df, "group", "left")
        .select("group", cutoff.alias("cut"))
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value in each group where the prefix sum first exceeds ``words_left``.

    In the result, ``words_left`` is the budget remaining on reaching that value.
    """
    totals_df = df.groupBy("group", "words_left", order_col).agg(
        F.sum("size").alias("size"), count("*").alias("copies")
    )
    preceding_words = F.sum("size").over(
        Window.partitionBy("group").orderBy(order_col)
    ) - col("size")
    return (
        totals_df.withColumn("words_left", col("words_left") - preceding_words)
        .filter("words_left >= 0 AND words_left < size")
        .drop("size")
    )
