"""Tests for the toxicity model, using synthetic text with injected insults."""

from collections import Counter
from itertools import combinations
from math import hypot

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fraudmart.llm.queries import toxicity_scores
from fraudmart.llm.string_kernel import Landmarks, SubsequenceKernel
from fraudmart.llm.toxicity import (
    THRESHOLD,
    TrainingLimits,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    DETERMINISTIC_SETTINGS,
    make_documents,
    prose,
    evaluate_column,
)
from tests.support.tables import as_multiset, make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blockhead", "nincompoop", "halfwit"]


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        f"{prose(6, n)} {INSULTS[n % 3] * (n % 2)} {prose(4, -n)}." for n in range(240)
    ]
    labels = [*((n, n % 2) for n in range(243)), (0, 0), (2, None), (None, 1)]
    return make_documents(spark, [*texts, None, ""]), make_df(
        spark, LABEL_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def model(labelled):
    documents, labels = labelled
    return fit_toxicity(documents.withColumn("toxic", lit(1)), labels, landmarks=32)


def test_kernel_and_nystrom_features_match_brute_force_subsequences():
    kernel = SubsequenceKernel()
    words = ["banana", "bananas", "baxnana", "ananas", "añaña", "ab"]

    def build_unit_vector(word):
        counts = Counter()
        for indices in combinations(range(len(word) + 2), kernel.order):
            gap = indices[-1] - indices[0] + 1 - kernel.order
            if gap <= kernel.max_gap:
                weight = kernel.decay**gap * kernel.lead_decay ** min(indices[0], 7)
                counts["".join(f" {word} "[n] for n in indices)] += weight
        return Counter(
            {key: value / hypot(*counts.values()) for key, value in counts.items()}
        )

    vectors = list(map(build_unit_vector, words))
    gram = np.array(
        [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    )
    landmarks = Landmarks(kernel, pa.array(words))
    features = landmarks.project(landmarks.words, landmarks.whitening())
    assert features @ features.T == pytest.approx(gram**kernel.degree, abs=1e-5)


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.text("abñ", max_size=4), unique=True),
    st.lists(st.text("abñ", max_size=5)),
)
def test_landmark_lookup_matches_brute_force_character_deletion(landmark_words, words):
    expected = {}
    for word_index, word in enumerate(words):
        for candidate in (word[:n] + word[n + 1 :] for n in range(1, len(word) - 1)):
            if candidate in landmark_words and word not in landmark_words:
                expected.setdefault(word_index, landmark_words.index(candidate))
    landmarks = Landmarks(SubsequenceKernel(), pa.array(landmark_words, pa.string()))
    assert dict(zip(*landmarks.hidden_in(pa.array(words, pa.string())))) == expected


def test_detects_insult_with_character_inserted_at_any_position(model):
    obfuscated = [
        f"{w[:n]}{c}{w[n:]}" for w in INSULTS for n in range(1, len(w)) for c in "x7é"
    ]
    scores = model.scores(
        pa.array([f"{prose(5, word)} {word}." for word in obfuscated])
    )
    assert min(scores.to_pylist()) >= THRESHOLD


def test_detects_insult_with_unseen_suffix(model):
    scores = model.scores(pa.array(["blockheaded", "nincompoopery", "halfwits"]))
    assert min(scores.to_pylist()) >= THRESHOLD


def test_words_sharing_a_prefix_with_an_insult_are_not_toxic(model):
    scores = model.scores(pa.array(["half", "halfway", "blocks", "blockade", "nine"]))
    assert max(scores.to_pylist()) < THRESHOLD


def test_repeating_a_harmless_word_does_not_make_it_toxic(model):
    single_score, repeated_score = model.scores(
        pa.array(["blond", "blond " * 500])
    ).to_pylist()
    assert single_score == repeated_score < THRESHOLD


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    toxic = [
        "you BLOCKHEAD",
        "you h.a.l.f.w.i.t",
        "you b l o c k h e a d",
        "you blockxhead and ninncompoop",
        "you n*ncompoop, you halfwiit, you bl0ckhead",
        f"{prose(50_000, 'padding')} nincompoop",
    ]
    clean = [
        None,
        "",
        "?!",
        "a",
        "la" * 500_000,
        "the head of the block",
        prose(50_000, "padding"),
    ]
    scores = evaluate_column(spark, toxic + clean, toxicity_score("text", model))
    assert [score >= THRESHOLD for score in scores] == [True] * len(toxic) + [
        False
    ] * len(clean)
    assert min(scores) == scores[len(toxic)] >= 0 and max(scores) <= 1


def test_scores_are_independent_of_batching(model):
    texts = [f"{prose(n, n)} {'blockheadish'[: n % 13]} x" for n in range(200)]
    unbatched_scores = [model.scores(pa.array([text]))[0].as_py() for text in texts]
    assert model.scores(pa.array(texts)).to_pylist() == unbatched_scores


def test_drop_toxic_handles_nulls_duplicates_empty_input_and_column_collisions(
    spark, model
):
    rows = [
        (1, "fine", None),
        (1, "fine", None),
        (None, None, "a"),
        (None, "halfwit", "a"),
    ]
    documents = make_df(spark, DOCUMENT_SCHEMA, rows).withColumn("score", lit(1.0))
    assert as_multiset(drop_toxic(documents, model)) == as_multiset(
        (*row, 1.0) for row in rows[:3]
    )
    assert drop_toxic(documents.limit(0), model).isEmpty()


def test_scores_are_zero_when_training_data_lacks_a_class(spark, labelled):
    documents, labels = labelled
    for null_model in (
        fit_toxicity(documents, labels.limit(0)),
        fit_toxicity(documents, labels, TrainingLimits(toxic_characters=5)),
    ):
        assert evaluate_column(
            spark, ["halfwit", None], toxicity_score("text", null_model)
        ) == [0, 0]


def test_held_out_accuracy_on_sample_corpus(spark, sample_tables):
    labels = spark.read.parquet(str(sample_tables / "labels.parquet"))
    scored_df = (
        toxicity_scores(spark, str(sample_tables))
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored_df.collect()
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.7 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]
