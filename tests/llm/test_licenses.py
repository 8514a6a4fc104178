"""Tests for license detection. The license statements are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudmart.llm.license_rules import RULES, LicenseRule
from fraudmart.llm.licenses import scan_licenses
from fraudmart.llm.queries import license_scan
from tests.llm.support import DETERMINISTIC_SETTINGS, run_statement, evaluate_column
from tests.support.tables import as_multiset

STATEMENTS = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public Licence v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "Copyright (c) 2020 Nobody. ALL\nRIGHTS_RESERVED": ["copyright", "reserved"],
    "TOUS DROITS RÉSERVÉS": ["reserved"],
    "acc by, cc bye, all rights reservedé, mit dem Zug, a driving license": [],
    "": [],
    None: [],
}


def test_keeps_most_specific_label(spark):
    scans = evaluate_column(spark, STATEMENTS, scan_licenses("text"))
    assert dict(zip(STATEMENTS, (scan.labels for scan in scans))) == STATEMENTS
    assert all((0 < scan.score <= 1) == bool(scan.labels) for scan in scans)


def test_keyword_prefiltered_scan_matches_brute_force(spark):
    text = " 😀 ".join(filter(None, STATEMENTS)) * 2
    normalized = (
        " "
        + " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()))
        + " "
    )
    expected = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            priority,
        )
        for priority, rule in enumerate(RULES)
        for match in re.finditer(f" {rule.pattern}(?= )", normalized)
    ]
    (scan,) = evaluate_column(spark, [text], scan_licenses("text"))
    assert as_multiset(
        (d.start, d.end, d.priority) for d in scan.detections
    ) == as_multiset(expected)


@pytest.mark.parametrize("first", range(0, len(RULES), 20))
@settings(DETERMINISTIC_SETTINGS, max_examples=8)
@given(st.data())
def test_every_rule_match_contains_its_keywords(first, data):
    for rule in RULES[first : first + 20]:
        match = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert set(rule.keywords) <= set(match.split(" "))


def test_resolves_overlaps_by_containment_then_priority(spark):
    patterns = {"inner": "b", "strong": "c d", "outer": "a b c", "twin": "a b c"}
    rules = [LicenseRule(label, pattern, 0.5) for label, pattern in patterns.items()]
    scans = evaluate_column(
        spark, ["a b c", "a b c d", "b a b c"], scan_licenses("text", rules)
    )
    assert [scan.labels for scan in scans] == [
        ["outer"],
        ["strong"],
        ["inner", "outer"],
    ]


def test_handles_many_matches_and_empty_input(spark):
    (scan,) = evaluate_column(spark, ["cc by sa " * 20_000], scan_licenses("text"))
    assert (scan.n_words, len(scan.detections), scan.labels) == (
        60_000,
        40_000,
        ["cc-by-sa"],
    )
    assert evaluate_column(spark, [], scan_licenses("text")) == []


def test_rejects_rule_without_prefilter_keyword():
    with pytest.raises(ValueError, match="plain word"):
        LicenseRule("either", "one thing|another", 0.5)


def test_sample_corpus_matches_reference_sql(spark, sample_tables):
    columns, rows = run_statement("license_base_phrases", sample_tables)
    assert as_multiset(
        license_scan(spark, str(sample_tables)).select(columns)
    ) == as_multiset(rows)
