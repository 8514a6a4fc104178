"""Toxicity scoring with a string-kernel classifier trained on labelled documents."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    length,
    lit,
    make_valid_utf8,
    xxhash64,
)

from fraudmart.llm import toxicity_model
from fraudmart.llm.batches import apply_to_texts
from fraudmart.llm.string_kernel import SubsequenceKernel
from fraudmart.llm.toxicity_model import ToxicityModel
from fraudmart.operators.ranking import first_per_key
from fraudmart.scratch import materialize

THRESHOLD = 0.7


@dataclass(frozen=True)
class TrainingLimits:
    """Per-class limits on the number of texts and total characters in the training sample."""

    texts_per_class: int = 5000
    clean_characters: int = 6_000_000
    toxic_characters: int = 2_000_000


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    limits: TrainingLimits = TrainingLimits(),
    kernel: SubsequenceKernel = SubsequenceKernel(),
    landmarks: int = 512,
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``labels.toxic`` is 0 or 1, joined on ``doc_id``.

    Sampling uses a hash of the id, so training is deterministic. Texts are never truncated. Null
    ids, texts and labels are ignored, and an id with conflicting labels is treated as toxic.
    If either class has no examples, the model scores every text as 0.
    """
    texts = documents.filter("text <> ''").select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    doc_labels = materialize(
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", xxhash64("doc_id"))
    )
    clean, toxic = (
        doc_labels.filter(col("toxic") == label)
        .orderBy("draw")
        .limit(limits.texts_per_class)
        for label in (0, 1)
    )
    candidates = texts.join(broadcast(clean.unionByName(toxic)), "doc_id")
    candidates = materialize(first_per_key(candidates, ["doc_id"], [xxhash64("text")]))

    sizes = candidates.select("draw", "toxic", length("text")).toArrow().sort_by("draw")
    id_hashes, classes, lengths = (column.to_numpy() for column in sizes.columns)
    in_budget = lit(False)
    for label, budget in enumerate([limits.clean_characters, limits.toxic_characters]):
        is_eligible = (classes == label) & (lengths <= budget)
        for cutoff in id_hashes[is_eligible][np.cumsum(lengths[is_eligible]) <= budget][
            -1:
        ]:
            in_budget |= expr(
                f"toxic = {label} AND length(text) <= {budget} AND draw <= {cutoff}"
            )

    sample = candidates.filter(in_budget).toArrow().sort_by("draw")
    is_toxic = sample["toxic"].to_numpy() == 1
    return toxicity_model.fit(
        sample["text"].combine_chunks(), is_toxic, kernel, landmarks
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score a text from 0 to 1 by its most toxic passage, without truncating it.

    The score depends only on the text, so identical texts get identical scores. Null or empty text
    gets the model's minimum score.
    """
    return apply_to_texts(model.scores, text, "double")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and including duplicates."""
    return documents.filter(toxicity_score("text", model) < threshold)
