"""Tests for weighted source mixing against hand-computed targets and a sequential reference."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from fraudmart.llm.mixing import (
    MixConfig,
    allocate_document_words,
    mix_sources,
    named_weights,
    round_robin_weights,
)
from fraudmart.session import overriding
from tests.llm.support import DOCUMENT_SCHEMA, prose, split_words
from tests.support.tables import as_multiset, make_df

RECIPE = MixConfig(round_robin_weights([5, 2, 1]), volume=1.5)
# In code point order, the sources are B, a, c and null, with 100, 400, 3,000 and 500 words.
ROWS = [
    (1000 * source_index + n, prose(5 + 10 * (n % 2), f"{source}{n}"), source)
    for source_index, (source, count) in enumerate(
        [("a", 40), ("B", 10), (None, 50), ("c", 300)]
    )
    for n in range(count)
]


def test_redistributes_excess_and_truncates_each_source_at_its_word_budget(spark):
    documents = make_df(spark, DOCUMENT_SCHEMA, ROWS)
    sort_key = xxhash64(lit(RECIPE.seed), "doc_id", "text")
    rows = (
        allocate_document_words(documents, RECIPE)
        .join(documents, "doc_id")
        .orderBy(sort_key)
        .collect()
    )
    for source, target in {"B": 200, "a": 800, None: 1000, "c": 4000}.items():
        allocations = [row for row in rows if row.source == source]
        expected = [0] * len(allocations)
        remaining = target
        for n, allocation in 2 * list(enumerate(allocations)):
            expected[n] += min(allocation.size, remaining)
            remaining -= min(allocation.size, remaining)
        assert [row.taken for row in allocations] == expected
        assert [row.target for row in allocations] == pytest.approx(
            [target] * len(allocations)
        )


def test_mix_meets_targets_regardless_of_partitioning(spark):
    documents = make_df(spark, DOCUMENT_SCHEMA, ROWS)
    config = MixConfig(named_weights({"a": 1, None: 1, "c": 3}), volume=0.50375)
    mix = mix_sources(documents, config).collect()
    word_counts = Counter()
    originals = {doc_id: text for doc_id, text, _ in ROWS}
    for row in mix:
        word_counts[row.source] += len(split_words(row.text))
        assert originals[row.doc_id].startswith(row.text)
    assert word_counts == {"a": 403, None: 403, "c": 1209}
    assert {(row.source, row.epoch) for row in mix} == {
        ("a", 0),
        ("a", 1),
        (None, 0),
        ("c", 0),
    }
    with overriding(spark, "spark.sql.shuffle.partitions", 3):
        assert as_multiset(
            mix_sources(documents.repartition(5), config)
        ) == as_multiset(mix)


def test_handles_nulls_duplicates_long_text_and_column_name_collisions(spark):
    rows = [(1, None, "blank"), (2, " \t", "blank"), (None, "w " * 100_000, "long")]
    documents = make_df(
        spark, DOCUMENT_SCHEMA, rows + [(3, "w " * 25_000, "twins")] * 4
    ).withColumns(
        {name: lit("own") for name in ("cut", "group", "size", "key", "epoch")}
    )
    mix = mix_sources(
        documents, MixConfig(round_robin_weights([1]), volume=0.5)
    ).collect()
    assert as_multiset(
        (row.doc_id, len(split_words(row.text)), row.epoch) for row in mix
    ) == as_multiset([(None, 50_000, 0), *[(3, 12_500, 0)] * 4])
    assert {(row.cut, row.group, row.size, row.key) for row in mix} == {("own",) * 4}


def test_caps_excessive_volume_and_handles_empty_input(spark):
    config = MixConfig(round_robin_weights([5, 1]), volume=9)
    allocations = allocate_document_words(
        make_df(spark, DOCUMENT_SCHEMA, ROWS[:45]), config
    ).collect()
    assert all(row.taken == 2 * row.size for row in allocations)
    assert mix_sources(make_df(spark, DOCUMENT_SCHEMA, []), RECIPE).isEmpty()
