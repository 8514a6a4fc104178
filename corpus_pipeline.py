"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the session, the output of the previous stage, and the directory of corpus tables,
from which it reads only training or reference data. Other columns pass through unchanged. Each
stage documents how it handles nulls, duplicates and empty texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from fraudmart.llm.corpus import TRAINING_MIX, read_table, train_toxicity_model
from fraudmart.llm.decontamination import drop_contaminated
from fraudmart.llm.mixing import mix_sources
from fraudmart.llm.near_duplicates import drop_near_duplicates
from fraudmart.llm.secret_scan import redact_secrets
from fraudmart.llm.toxicity import drop_toxic
from fraudmart.scratch import scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one lowest-id row per near-duplicate cluster. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely real credentials, ignoring widely copied examples. No rows are dropped."""
    return _with_updated_length(redact_secrets(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and ``epoch``. Documents with no words are excluded."""
    return _with_updated_length(mix_sources(docs, TRAINING_MIX))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the result.

    Each stage's output is written to the shared checkpoint directory and its scratch data is freed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(str(output_path))
        docs = spark.read.parquet(output_path.pattern)
    return docs


def _with_updated_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))
