"""Named queries that run the text operators on a directory of corpus tables."""

from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    col,
    concat,
    concat_ws,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from fraudmart.llm import corpus, toxicity
from fraudmart.llm.corpus import read_table
from fraudmart.llm.decontamination import with_leaks
from fraudmart.llm.expressions import record
from fraudmart.llm.html_extraction import extract_main_text
from fraudmart.llm.license_rules import RULES
from fraudmart.llm.licenses import scan_licenses
from fraudmart.llm.mixing import allocate_document_words
from fraudmart.llm.near_duplicates import find_near_duplicate_groups
from fraudmart.llm.secret_scan import DETECTORS, EXAMPLE, LIVE, with_secrets
from fraudmart.llm.token_counts import PieceCounter, count_tokens, read_pieces

# Baseline rules that every scan reports in full, so metrics stay comparable as rules are added.
_BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
_BASE_KINDS = ("assign", "access", "hex")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mix, including repeats."""
    return allocate_document_words(
        read_table(spark, sf_dir, "documents"), corpus.TRAINING_MIX
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def token_counts(
    spark: SparkSession, sf_dir: str, vocabulary_path: str | PathLike | None = None
) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    counter = PieceCounter(
        read_pieces(vocabulary_path or corpus.default_vocabulary_path())
    )
    documents = read_table(spark, sf_dir, "documents")
    counts = documents.select("doc_id", count_tokens("text", counter).alias("counts"))
    return counts.select("doc_id", "counts.*")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum distance."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return with_leaks(documents, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "CAST(size(leaks) AS BIGINT) AS n_items",
        "array_join(CAST(leaks.item_id AS ARRAY<STRING>), ',') AS items",
        "array_min(leaks.distance) AS distance",
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels and baseline match positions, even if suppressed."""
    base_rules = [
        index for index, rule in enumerate(RULES) if rule.pattern in _BASE_PHRASES
    ]
    base_matches = F.filter(
        "detections", lambda detection: detection["priority"].isin(base_rules)
    )
    return (
        read_table(spark, sf_dir, "documents")
        .select("doc_id", inline(array(scan_licenses("text"))))
        .select(
            "doc_id",
            col("n_words").cast("long"),
            size(base_matches).cast("long").alias("n_base"),
            array_min(base_matches["start"]).cast("long").alias("first_word"),
            array_max(base_matches["start"]).cast("long").alias("last_word"),
            _join_distinct_labels(base_matches["label"]).alias("base_labels"),
            _join_distinct_labels(concat(base_matches["label"], "labels")).alias(
                "labels"
            ),
            "score",
        )
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the held-out labels."""
    score = toxicity.toxicity_score("text", corpus.train_toxicity_model(spark, sf_dir))
    return (
        read_table(spark, sf_dir, "documents")
        .select("doc_id", corpus.is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= toxicity.THRESHOLD).cast("int"))
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's credential spans and which look live, without exposing the values.

    Spans for baseline kinds cover the full match, so an assignment's span starts at the key name.
    """
    kinds = lit([detector.kind for detector in DETECTORS])

    def filter_by(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def to_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = when(kind.isin(*_BASE_KINDS), secret["match_start"]).otherwise(
            secret["start"]
        )
        return record(
            start=start, rank=array_position(kinds, kind), end=secret["end"], kind=kind
        )

    def format_spans(secrets: Column | str) -> Column:
        spans = sort_array(transform(secrets, to_span))
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return with_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_KINDS
        ),
        sha2(format_spans(filter_by("kind", *_BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        format_spans(filter_by("verdict", LIVE)).alias("live_spans"),
        format_spans(filter_by("verdict", EXAMPLE)).alias("example_spans"),
        array_max("secrets.n_owners").alias("most_owners"),
    )


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
