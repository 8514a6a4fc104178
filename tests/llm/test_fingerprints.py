"""Tests for bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import array, col

from fraudmart.llm.fingerprints import BottomK, from_fingerprint, to_fingerprint
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    generate_words,
    prose,
    shingles_in,
    evaluate_column,
)
from tests.support.tables import make_df

BOTTOM_K = BottomK()


def compare_sketches(spark, pairs):
    df = make_df(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    a, b = col("a"), col("b")
    similarities = [BOTTOM_K.resemblance(a, b), BOTTOM_K.containment(a, b)]
    metrics = [*similarities, BOTTOM_K.distinct_shingles(a)]
    sketched = df.withColumns({"a": BOTTOM_K.sketch(a), "b": BOTTOM_K.sketch(b)})
    return [tuple(row) for row in sketched.orderBy("n").select(*metrics).collect()]


@pytest.mark.parametrize(("size", "error"), [(60, 1e-9), (5000, 0.15)])
def test_estimates_are_exact_for_small_sets_and_close_for_large_ones(
    spark, size, error
):
    words = generate_words(2 * size, size)
    pairs = [
        (" ".join(words[:size]), " ".join(words[shift : shift + size]))
        for shift in range(0, size + 1, size // 5)
    ]
    for pair, (resemblance, containment, count) in zip(
        pairs, compare_sketches(spark, pairs)
    ):
        a, b = map(shingles_in, pair)
        assert resemblance == pytest.approx(len(a & b) / len(a | b), abs=error)
        assert containment == pytest.approx(len(a & b) / len(a), abs=error)
        assert count == pytest.approx(len(a), rel=2 * error)


def test_handles_null_empty_short_and_repetitive_texts(spark):
    pairs = [
        (None, " \n"),
        ("", "a"),
        ("A  b", "a b"),
        ("a b", "ab"),
        ("x " * 9999, "x " * 5),
    ]
    assert compare_sketches(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (1, 1, 1),
        (0, 0, 1),
        (1, 1, 1),
    ]
    assert compare_sketches(spark, [("too small", prose(50_000, 0))]) == [(0, None, 1)]


def test_sketch_is_independent_of_chunk_size_and_fingerprint_round_trips(spark):
    sketches = [
        BottomK(shingles_per_part=size).sketch("text") for size in (1, 7, 100_000)
    ]
    variants = array(*sketches, from_fingerprint(to_fingerprint(sketches[-1])))
    texts = [prose(n, n) for n in (0, 4, 5, 11, 12, 900)]
    for first, *others in evaluate_column(spark, texts, variants):
        assert others == [first] * 3


def test_merge_by_group_equals_sketch_of_union(spark):
    rows = [(n, prose(100, n % 9), [None, "a"][n % 2]) for n in range(30)] + [
        (30, None, "blank")
    ]
    sketched = make_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {"sketch": BOTTOM_K.sketch("text"), "place": col("source")}
    )
    expected = {}
    for row in sketched.collect():
        expected[row.place] = sorted({*expected.get(row.place, []), *row.sketch})[
            : BOTTOM_K.k
        ]
    assert dict(BOTTOM_K.merge_by(sketched, ["place"]).collect()) == expected
    assert BOTTOM_K.merge_by(sketched.limit(0), ["place"]).isEmpty()
