"""Tests for benchmark matching against a reference edit distance, using synthetic items."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fraudmart.llm.decontamination import LeakRule, drop_contaminated, with_leaks
from fraudmart.llm.edit_matching import ItemIndex, find_closest_passage
from fraudmart.llm.queries import benchmark_leaks
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    DETERMINISTIC_SETTINGS,
    make_documents,
    generate_words,
    prose,
)
from tests.support.tables import as_multiset, make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        prev, column = column, [0]
        for n, expected in enumerate(pattern):
            column.append(
                min(prev[n] + (expected != symbol), prev[n + 1] + 1, column[n] + 1)
            )
        best = min(best, (column[-1], end))
    return best


@settings(DETERMINISTIC_SETTINGS)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_closest_passage(pattern, text) == reference_edit_distance(pattern, text)


def test_item_index_has_no_false_negatives():
    rng = random.Random(0)
    items = [rng.choices("abc", k=rng.randint(6, 24)) for _ in range(30)]
    texts = [rng.choices("abc", k=rng.randint(0, 70)) for _ in range(80)]
    index = ItemIndex(range(30), pa.array(map(" ".join, items)), 25, 6)
    for text, matches in zip(
        texts, index.matches(pa.array(map(" ".join, texts))).to_pylist()
    ):
        closest = (
            (n, *reference_edit_distance(item, text)) for n, item in enumerate(items)
        )
        assert sorted(
            (m["item_id"], m["distance"], m["end_word"]) for m in matches
        ) == [match for match in closest if match[1] <= len(items[match[0]]) // 4]


def test_detects_leaks_within_max_edit_distance_for_any_block_size(spark):
    words = generate_words(20, "item")

    def replace_words(count):
        return " ".join(
            "zzz" if n % 3 == 1 and n < 3 * count else w for n, w in enumerate(words)
        )

    items = [
        (1, " ".join(words)),
        (2, "yes or no"),
        (3, "天地玄黄宇宙洪荒"),
        (4, None),
        (5, "?!"),
    ]
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [*items, items[0]])
    cases = {
        f"{prose(60_000, 0)} {replace_words(0)}": [(1, 0)],
        ",\n“".join(words).upper(): [(1, 0)],
        replace_words(5): [(1, 5)],
        replace_words(6): [],
        " ".join(words[:8] + ["extra"] + words[8:17]): [(1, 4)],
        "Yes, or no?": [(2, 0)],
        "say yes or no": [],
        f"前天地玄黄宇宙洪荒后 {replace_words(1)}": [(1, 1), (3, 0)],
        "": [],
        None: [],
    }
    for rule in (LeakRule(), LeakRule(block_bytes=120)):
        rows = with_leaks(make_documents(spark, cases), benchmark, rule).collect()
        assert {row.text: [leak[:2] for leak in row.leaks] for row in rows} == cases


def test_drop_handles_nulls_duplicates_empty_input_and_column_name_collisions(spark):
    item = prose(12, 0)
    rows = [(1, "clean", None), (1, "clean", None), (2, None, "a"), (None, item, "a")]
    documents = make_df(spark, DOCUMENT_SCHEMA, rows).withColumn("leaks", lit("own"))
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(None, item)])
    assert as_multiset(drop_contaminated(documents, benchmark)) == as_multiset(
        (*row, "own") for row in rows[:3]
    )
    assert drop_contaminated(documents, benchmark.limit(0)).count() == 4
    assert drop_contaminated(documents.limit(0), benchmark).isEmpty()


def test_flags_verbatim_leaks_in_sample_corpus(spark, sample_tables):
    documents, items = (
        spark.read.parquet(str(sample_tables / f"{name}.parquet")).collect()
        for name in ("documents", "benchmark")
    )
    verbatim_ids = {
        row.doc_id for row in documents if any(item.text in row.text for item in items)
    }
    leaks = benchmark_leaks(spark, str(sample_tables)).filter("contaminated").collect()
    assert verbatim_ids and verbatim_ids <= {row.doc_id for row in leaks}
    assert len(leaks) <= 1.2 * len(verbatim_ids)
