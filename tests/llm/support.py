"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
import re
from pathlib import Path

import duckdb
from hypothesis import HealthCheck, settings

import fraudmart.llm
from tests.support.tables import make_df

# Generate the same examples on every run, regardless of machine load.
DETERMINISTIC_SETTINGS = settings(
    deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow]
)
DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
_SYLLABLES = [onset + vowel for onset in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_words(count: int, seed) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(count: int, seed) -> str:
    return " ".join(generate_words(count, seed))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_in(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential ids from 0 and a single source."""
    return make_df(
        spark, DOCUMENT_SCHEMA, [(n, text, "web") for n, text in enumerate(texts)]
    )


def evaluate_column(spark, texts, column) -> list:
    """Evaluate a column expression over ``text`` and return the values in input order."""
    rows = make_documents(spark, texts).select("doc_id", column).collect()
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def run_statement(name: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    """Run one of the package's SQL statements in DuckDB and return its column names and rows."""
    statement = (
        Path(fraudmart.llm.__file__).parent / "sql" / f"{name}.sql"
    ).read_text()
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()
