"""End-to-end pipeline tests on the sample corpus with synthetic test cases added."""

import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import prose, split_words


def write_corpus(output_dir, sample_tables, documents: pa.Table) -> str:
    for name in ("labels.parquet", "benchmark.parquet"):
        shutil.copy(sample_tables / name, output_dir / name)
    pq.write_table(documents, output_dir / "documents.parquet")
    return str(output_dir)


def test_applies_every_stage_and_handles_edge_case_rows(spark, sample_tables, tmp_path):
    item = pq.read_table(sample_tables / "benchmark.parquet")["text"][0].as_py()
    cases = {
        -1: f"{prose(60, 1)} you stupid idiot, you worthless moron.",
        -2: f"{prose(200, 2)} changed",
        -3: prose(200, 2),
        -4: f"{prose(60, 4)} {item.upper()}",
        -5: f"{prose(60, 5)} password=madeUp4711",
        -6: None,
        -7: "",
        -8: prose(9000, 8),
        None: prose(60, 9),
    }
    sample = pq.read_table(sample_tables / "documents.parquet")
    # The source that sorts first has the highest weight, so its retained rows are sampled twice.
    rows = [
        {"doc_id": doc_id, "text": text, "source": "a"}
        for doc_id, text in cases.items()
    ]
    documents = pa.concat_tables(
        [sample, pa.Table.from_pylist([*rows, rows[2]], sample.schema)]
    )
    for name in ("score", "kept", "leaks", "secrets", "share"):
        documents = documents.append_column(name, pa.array(["own"] * len(documents)))

    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, sample_tables, documents)
    )
    assert result.columns == [*documents.column_names, "epoch"]
    mix = result.collect()
    case_rows = [row for row in mix if row.source == "a"]
    assert Counter(row.doc_id for row in case_rows) == {-3: 2, -5: 2, -8: 2, None: 2}
    assert all(
        row.text.endswith("password=<SECRET>") for row in case_rows if row.doc_id == -5
    )
    assert all(
        row.n_chars == len(row.text) and row.share == row.kept == "own" for row in mix
    )
    input_words = sum(len(split_words(text)) for text in documents["text"].to_pylist())
    assert sum(len(split_words(row.text)) for row in mix) == pytest.approx(
        1.25 * input_words, rel=0.15
    )


def test_handles_empty_corpus(spark, sample_tables, tmp_path):
    empty = pq.read_schema(sample_tables / "documents.parquet").empty_table()
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, sample_tables, empty)
    ).isEmpty()
