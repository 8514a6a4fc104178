"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fraudmart.llm import near_duplicates as grouping
from fraudmart.llm.minhash import MinHash
from fraudmart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from fraudmart.llm.queries import near_duplicates
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents,
    generate_words,
    prose,
    run_statement,
    shingles_in,
    evaluate_column,
)
from tests.support.tables import as_multiset, make_df


def brute_force_groups(texts):
    shingle_sets, groups = list(map(shingles_in, texts)), list(range(len(texts)))
    for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2):
        if a and groups[m] != groups[n] and 100 * len(a & b) >= 75 * len(a | b):
            low, high = sorted((groups[m], groups[n]))
            groups = [low if group == high else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, n == group) for n, group in enumerate(groups)
    ]


def test_clusters_chains_and_borderline_pairs_match_brute_force_across_tiles(spark):
    rng = random.Random(0)
    base = generate_words(150, "base")
    chain = generate_words(500, "chain")
    variants = [
        " ".join(word + str(n) * (rng.random() < rate) for word in base)
        for n, rate in enumerate([0, 0.01, 0.02, 0.04, 0.08] * 60)
    ]
    shifted = [
        " ".join(chain[start : start + 74]) for start in (*range(0, 200, 10), 201, 300)
    ]
    edge_cases = [None, "", " \n", "a b", "A\tB", "a b c", "É", "é", "x " * 7, "x " * 9]
    long_text = prose(30_000, "long")
    texts = [
        *variants,
        *shifted,
        *edge_cases,
        long_text,
        f"{long_text} tail",
        long_text[: len(long_text) // 2],
    ]
    rng.shuffle(texts)
    actual = find_near_duplicate_groups(make_documents(spark, texts), tile_side=32)
    assert as_multiset(actual) == as_multiset(brute_force_groups(texts))


def test_documents_that_share_only_a_passage_are_not_compared(spark, monkeypatch):
    passage = prose(100, "passage")
    unrelated = [f"{passage} {prose(36, n)}" for n in range(400)]
    # Near-duplicates that only the tiled comparison finds, and a pair exactly at the threshold.
    copies = [f"{text} {prose(30, text)}" for text in unrelated[200:210]]
    texts = [*unrelated, *copies, f"{passage} {prose(32, 'edge')}", passage]
    max_bucket_sizes = []
    original_tiles = grouping._tiles

    def tiles_spy(members, tile_side):
        max_bucket_sizes.append(
            members.groupBy("bucket").count().agg(F.max("count")).first()[0]
        )
        return original_tiles(members, tile_side)

    monkeypatch.setattr(grouping, "_tiles", tiles_spy)
    actual = find_near_duplicate_groups(make_documents(spark, texts), tile_side=32)
    assert as_multiset(actual) == as_multiset(brute_force_groups(texts))
    assert max_bucket_sizes[0] < 40


def test_sample_corpus_matches_reference_sql(spark, sample_tables):
    columns, rows = run_statement("near_duplicates", sample_tables)
    actual = near_duplicates(spark, str(sample_tables))
    assert (actual.columns, as_multiset(actual)) == (columns, as_multiset(rows))


def test_minhash_estimates_jaccard_similarity_in_spark_and_numpy(spark):
    minhash = MinHash()
    words = generate_words(2000, 1)
    texts = [" ".join(words[shift : shift + 1000]) for shift in (0, 50, 150, 400, 1000)]
    signatures = evaluate_column(spark, texts, minhash.sketch("text")["signature"])
    first = lit(signatures[0]).cast("array<bigint>")
    estimates = evaluate_column(
        spark, texts, minhash.estimate(first, minhash.sketch("text")["signature"])
    )
    shingle_sets = list(map(shingles_in, texts))
    assert estimates == pytest.approx(
        [len(shingle_sets[0] & s) / len(shingle_sets[0] | s) for s in shingle_sets],
        abs=0.12,
    )
    assert estimates == pytest.approx(minhash.estimates(*[np.array(signatures)] * 2)[0])
    assert minhash.miss_chance(0.75) < 1.1e-6 and 0.5 < minhash.least_estimate() < 0.6


def test_drop_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    text = prose(80, 0)
    rows = [
        (4, text, None),
        (4, text, None),
        (9, f"{text} more", "b"),
        (None, text, "c"),
    ]
    documents = make_df(
        spark, DOCUMENT_SCHEMA, [*rows, (5, None, "d"), (6, None, "d")]
    ).withColumns({name: lit(0) for name in ("kept", "place", "digest")})
    deduped = drop_near_duplicates(documents)
    assert deduped.columns == documents.columns
    assert as_multiset(deduped.select("doc_id", "place")) == as_multiset(
        [(4, 0), (None, 0), (5, 0), (6, 0)]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
