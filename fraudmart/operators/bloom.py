"""A Bloom filter stored as a table, so that both building and probing it are distributed.

The filter is blocked: all bits of a value lie in one 64-bit word, which makes a probe one
equi-join. Positions come from the SHA-256 of the value's UTF-8 bytes, so any system can read it.
The first 15 hex digits, modulo ``word_count``, select the word. Bytes 8 to 14, each modulo 64,
select its bits. With three values per word, the false positive rate is about 1 in 500.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

SCHEMA = "word_count bigint, first_word bigint, words array<bigint>"

_VALUES_PER_WORD = 3
_BITS_PER_VALUE = 7
_WORDS_PER_ROW = 256


def _with_bit_positions(df: DataFrame, column: str, word_count: int) -> DataFrame:
    bitmask = " | ".join(
        f"shiftleft(1L, CAST(conv(substr(_digest, {17 + 2 * bit}, 2), 16, 10) AS INT) % 64)"
        for bit in range(_BITS_PER_VALUE)
    )
    return df.selectExpr("*", f"sha2({column}, 256) AS _digest").selectExpr(
        *df.columns,
        f"CAST(conv(left(_digest, 15), 16, 10) AS BIGINT) % {word_count} AS _word_no",
        f"{bitmask} AS _bits",
    )


def build_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a filter from a column of distinct non-null strings, at under three bytes per value."""
    word_count = df.count() // _VALUES_PER_WORD + 1
    zero_words = df.sparkSession.range(word_count).selectExpr(
        "id AS _word_no", "0L AS _bits"
    )
    return (
        _with_bit_positions(df, column, word_count)
        .select("_word_no", "_bits")
        .unionByName(zero_words)
        .groupBy("_word_no")
        .agg(expr("bit_or(_bits) AS word"))
        .groupBy(expr(f"_word_no - _word_no % {_WORDS_PER_ROW} AS first_word"))
        .agg(expr("sort_array(collect_list(struct(_word_no, word))).word AS words"))
        .selectExpr(f"{word_count}L AS word_count", "first_word", "words")
    )


def might_contain(
    bloom: DataFrame, df: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Add the boolean column ``output_col``, a membership test with no false negatives."""
    word_count = bloom.select("word_count").first()[0]
    words = bloom.selectExpr(
        "first_word", "posexplode(words) AS (place, _word)"
    ).selectExpr("first_word + place AS _word_no", "_word")
    return (
        _with_bit_positions(df, column, word_count)
        .join(words, "_word_no", "left")
        .selectExpr(
            *df.columns, f"coalesce((_word & _bits) = _bits, false) AS {output_col}"
        )
    )
