"""Bottom-k sketches of a text's word shingles (Broder 1997; Beyer et al. 2007).

A sketch is a sorted array of the k smallest distinct shingle hashes. Sketches can be merged to get
the sketch of a union, or compared to estimate set overlap. With fewer than k shingles, the sketch
holds the entire set and the estimates are exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    collect_list,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fraudmart.llm.expressions import bind_once, unique_column_name, split_words
from fraudmart.operators.ranking import top_per_key

_HEX_DIGITS = 15
_HASH_BITS = 4 * _HEX_DIGITS


@dataclass(frozen=True)
class BottomK:
    """Column functions for sketches of ``k`` hashes. The estimation error is about 1 / sqrt(k).

    They operate row by row, so duplicates, empty tables and other columns need no special handling.
    """

    k: int = 128
    shingle_words: int = 5
    shingles_per_part: int = 2048

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of an entire text, ignoring differences in case and whitespace.

        Long texts are sketched in chunks, which are then merged. A text shorter than a shingle
        counts as one shingle. A text that is null or has no words gives an empty sketch.
        """

        def build_sketch(words: Column) -> Column:
            last_start = greatest(size(words) - self.shingle_words, lit(0))

            def hash_shingle(start: Column) -> Column:
                hashed = xxhash64(
                    *(get(words, start + i) for i in range(self.shingle_words))
                )
                return shiftrightunsigned(hashed, 64 - _HASH_BITS)

            def merge_chunk(acc: Column, offset: Column) -> Column:
                starts = sequence(
                    offset, least(offset + (self.shingles_per_part - 1), last_start)
                )
                return self.merge(acc, transform(starts, hash_shingle))

            empty = array().cast("array<bigint>")
            chunk_offsets = sequence(lit(0), last_start, lit(self.shingles_per_part))
            return when(
                size(words) > 0, aggregate(chunk_offsets, empty, merge_chunk)
            ).otherwise(empty)

        return bind_once(split_words(lower(text)), build_sketch)

    def merge(self, sketch: Column, other: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        return F.slice(sort_array(array_union(sketch, other)), 1, self.k)

    def merge_by(
        self, df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge the sketches in each group, for example per source. Null keys form a group too.

        Each task emits only the k smallest hashes per group, so large groups are not a bottleneck.
        """
        rank_col = unique_column_name(df, "place")
        hashes_df = df.select(
            *keys, explode_outer(sketch_col).alias(sketch_col)
        ).distinct()
        bottom_k_df = top_per_key(
            hashes_df, keys, [asc_nulls_last(sketch_col)], self.k, rank_col
        )
        return bottom_k_df.groupBy(*keys).agg(
            sort_array(collect_list(sketch_col)).alias(sketch_col)
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash."""
        estimate = (self.k - 1) * 2.0**_HASH_BITS / (get(sketch, self.k - 1) + 1)
        return coalesce(estimate, size(sketch).cast("double"))

    def resemblance(self, sketch: Column, other: Column) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1. Two empty sets have a similarity of 1."""

        def estimate_jaccard(union: Column) -> Column:
            return _size_ratio(
                array_intersect(array_intersect(sketch, other), union), union
            )

        return bind_once(self.merge(sketch, other), estimate_jaccard)

    def containment(self, sketch: Column, other: Column) -> Column:
        """Estimate the fraction of the first set contained in the other; 1 if the first is empty.

        If ``other`` is full, only hashes up to its maximum can be tested for membership. If the
        other set is so much larger that no hash qualifies, the result is null.
        """
        threshold = coalesce(get(other, self.k - 1), lit(1 << _HASH_BITS))
        comparable = F.filter(sketch, lambda value: value <= threshold)
        can_estimate = (size(comparable) > 0) | (size(sketch) == 0)
        return when(
            can_estimate, _size_ratio(array_intersect(comparable, other), comparable)
        )


def to_fingerprint(sketch: Column | str) -> Column:
    """Serialize a sketch to a string with 15 hexadecimal digits per hash."""
    hex_hashes = transform(sketch, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0"))
    return array_join(hex_hashes, "")


def from_fingerprint(fingerprint: Column | str) -> Column:
    hex_hashes = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))


def _size_ratio(subset: Column, superset: Column) -> Column:
    return coalesce(try_divide(size(subset), size(superset)), lit(1.0))
