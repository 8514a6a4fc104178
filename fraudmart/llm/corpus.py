"""Access to a directory of corpus tables, and the configuration used by the named jobs."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fraudmart.llm.mixing import MixConfig, round_robin_weights
from fraudmart.llm.toxicity import fit_toxicity
from fraudmart.llm.toxicity_model import ToxicityModel
from fraudmart.paths import Location, SharedPath

TRAINING_MIX = MixConfig(round_robin_weights([5, 2, 1]), volume=1.5, max_epochs=2)
_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: Location, table_name: str) -> DataFrame:
    """Read one of ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(
        (SharedPath(spark, folder) / f"{table_name}.parquet").pattern
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout set reserved for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(spark: SparkSession, folder: Location) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the holdout set."""
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, folder, "documents"), train_labels)


def default_vocabulary_path() -> Path:
    """Return the path to the multilingual vocabulary file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Give a vocabulary, or set TOKENIZER_DIR to find {_VOCABULARY_FILE}"
        )
    return Path(os.environ["TOKENIZER_DIR"]) / _VOCABULARY_FILE
