"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import col, inline, lit

from fraudmart.llm.queries import secret_scan
from fraudmart.llm.secret_scan import (
    SecretPolicy,
    find_secret_candidates,
    redact_secrets,
    with_secrets,
)
from tests.llm.support import DOCUMENT_SCHEMA, make_documents, evaluate_column
from tests.support.tables import make_arrow_table, as_multiset, make_df

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HEX = "0123456789abcdef" * 2


def base_spans(text):
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return ",".join(span for *_, span in spans)


def test_report_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_KEY",
        "ſecret",
        "passwd=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
        "AKIA",
    ]
    fragments += [ACCESS_KEY, ACCESS_KEY[:-1], HEX[:23], HEX[:24]]
    texts = [None, "token: token: abcdefg"]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(400)]
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, enumerate(texts)),
        tmp_path / "documents.parquet",
    )
    rows = secret_scan(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, spans in zip(rows, map(base_spans, texts), strict=True):
        assert (row.spans, row.base_sha256) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        assert row[1:4] == tuple(map(spans.count, ("assign", "access", "hex")))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        f"😀 token = {HEX}": "assign:2:42,hex:10:42",
        f"{HEX}api_key=abcdef": "hex:0:33,assign:32:46",
        "Bearer token=abcdef": "assign:7:19",
    }
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, enumerate(cases)),
        tmp_path / "documents.parquet",
    )
    rows = secret_scan(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in rows] == list(cases.values())


def test_detects_additional_secret_types(spark):
    cases = {
        "-----BEGIN PRIVATE KEY-----\nTWFkZSB1cA==\n-----END PRIVATE KEY-----": "private_key",
        "use ghp_" + "MadeUp" * 6: "vendor",
        "eyJ" + ".".join(["MadeUp_123"] * 3): "jwt",
        "Authorization: Bearer " + "MadeUp" * 4: "bearer",
        "db://user:madeup@host.test/x": "url_password",
    }
    actual = evaluate_column(spark, cases, find_secret_candidates("text")["kind"])
    assert actual == [[kind] for kind in cases.values()]


def test_example_verdict_requires_multiple_owners_not_just_repositories(spark):
    rows = [(n, f"page {n} token=copied123", f"owner{n}") for n in range(3)]
    rows += [
        (n, f"page {n} token=leaked123", "one" if n % 2 else None)
        for n in range(10, 20)
    ]
    rows += [(30, "password: changeme", "one")] * 5
    policy = SecretPolicy(example_repositories=3, example_owners=3)
    actual = with_secrets(make_df(spark, DOCUMENT_SCHEMA, rows), policy).select(
        inline("secrets")
    )
    assert as_multiset(actual.select("verdict", "n_repositories", "n_owners")) == {
        ("example", 3, 3): 3,
        ("live", 10, 1): 10,
        ("placeholder", 1, 1): 5,
    }


def test_redaction_handles_overlaps_long_text_nulls_and_column_name_collisions(spark):
    cases = {
        f'é😀 token = "{HEX}" and {ACCESS_KEY}': 'é😀 token = "<SECRET>" and <SECRET>',
        f"{HEX} secret=x{HEX}y\n": "<SECRET> secret=<SECRET>\n",
        f"😀 {HEX} " * 5000 + "z" * 3000: "😀 <SECRET> " * 5000 + "z" * 3000,
        "api_key=YOUR_KEY_HERE, token: short": "api_key=YOUR_KEY_HERE, token: short",
        "": "",
        None: None,
    }
    documents = make_df(
        spark, DOCUMENT_SCHEMA, [(None, text, None) for text in cases] * 2
    ).withColumns({"secrets": col("text"), "digest": lit(1)})
    redacted = redact_secrets(documents)
    assert redacted.columns == documents.columns
    assert as_multiset(redacted.select("secrets", "text")) == as_multiset(
        [*cases.items()] * 2
    )
    assert redact_secrets(make_documents(spark, [])).isEmpty()
