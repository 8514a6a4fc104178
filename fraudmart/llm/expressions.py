"""Column expressions shared by the text operators. All of them run in the JVM."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression referenced inside a lambda is otherwise re-evaluated for every array element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an inclusive prefix scan of an array, by default a cumulative sum.

    The stride doubles on each pass, for O(n log n) work. Appending to an accumulator would copy it
    for every element, which takes quadratic time on a text with many matches.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")

        def combine_at_stride(value: Column, index: Column) -> Column:
            return when(index >= stride, combine(acc[index - stride], value)).otherwise(
                value
            )

        return transform(acc, combine_at_stride)

    def scan(values: Column) -> Column:
        last_step = log2(greatest(size(values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), values, scan_step)

    return bind_once(values, scan)


def find_match_spans(
    text: Column, pattern: Column, length_func: Callable[[Column], Column] = length
) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``match``, ``start`` and ``end``.

    Offsets are zero-based and end-exclusive, measured in code points or by any additive
    ``length_func``. The pattern must not match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(
                gaps, matches, lambda gap, match: length_func(gap) + length_func(match)
            )
        )
        spans = zip_with(
            matches,
            ends,
            lambda match, end: record(
                match=match, start=end - length_func(match), end=end
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind_once(regexp_extract_all(text, pattern, 0), build_spans)


def record(**fields: Column | str | int | bool) -> Column:
    """Build a struct with the given fields, in order. Python values are converted to literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that collides with none of the lowercased names in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
