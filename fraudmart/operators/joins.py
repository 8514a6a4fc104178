"""Joins on keys that may be heavily skewed."""

import zlib
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from fraudmart.scratch import materialize

_KEYS_PER_WORD = 2
_BITS_PER_KEY = 5
_MAX_FILTER_WORDS = 1 << 22
# A side with fewer rows is broadcast directly, so a Bloom filter would save nothing.
_MIN_FILTER_KEYS = 200


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides were shuffled for that specific join and no
    later step relies on its partitioning. An aggregation or another join on the same key, just
    before or after, silently disables the split. Also matching on a hash of the key, seeded by the
    join's columns, leaves the result unchanged but gives the join its own partitioning.

    No broadcast is forced: Spark picks one only when a side's size is under its threshold.

    ``where`` is an additional SQL join condition. The key columns appear once, from ``left``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_right_{key}" for key in keys}
    seed = zlib.crc32(" ".join(left.columns + right.columns).encode())
    conditions = [
        *(f"{key} = {right_key}" for key, right_key in key_aliases.items()),
        f"hash({seed}, {', '.join(key_aliases)}) = hash({seed}, {', '.join(key_aliases.values())})",
        f"({where})",
    ]
    joined = left.join(
        right.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def sparse_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: Literal["inner", "semi"] = "inner",
    where: str = "true",
) -> DataFrame:
    """Run a ``skew_join`` where few ``left`` rows match, prefiltering to avoid shuffling the rest.

    ``right`` is materialized eagerly. The join keys must have the same types on both sides.
    """
    materialized = materialize(right)
    if (count := materialized.count()) >= _MIN_FILTER_KEYS:
        left = bloom_prefilter(
            left, materialized, on if isinstance(on, str) else ", ".join(on), count
        )
    return skew_join(left, materialized, on, how, where)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Keep the rows whose key might be in ``keys_df``, without shuffling ``df``.

    Builds and broadcasts a Bloom filter of the keys, where ``key_count`` is an upper bound on their
    number. The false positive rate is about 0.1%. The filter's size is capped, so the rate rises
    beyond eight million keys, but there are never false negatives.
    """
    return split_by_keys(df, keys_df, key, key_count)[0]


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass ``bloom_prefilter`` and the rest. Null counts as a key."""
    word_count = min(key_count // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = expr(f"pmod(xxhash64({key}), {word_count})")
    # shiftleft uses only the lowest six bits of the shift amount.
    bitmask = " | ".join(
        f"shiftleft(1L, hash({key}) >> {6 * n})" for n in range(_BITS_PER_KEY)
    )
    bloom = keys_df.groupBy(word_index.alias("_word_no")).agg(
        expr(f"bit_or({bitmask}) AS _word")
    )
    might_match = (word_index == col("_word_no")) & expr(f"(({bitmask}) & ~_word) = 0")
    return tuple(
        df.join(broadcast(bloom), might_match, how) for how in ("semi", "anti")
    )
