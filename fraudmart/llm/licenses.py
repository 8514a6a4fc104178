"""Detect license statements using priority-ordered regex rules."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    greatest,
    lit,
    lower,
    octet_length,
    parse_json,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from fraudmart.llm.expressions import (
    bind_once,
    find_match_spans,
    null_to_empty,
    record,
    prefix_scan,
)
from fraudmart.llm.license_rules import RULES, LicenseRule

# Matches runs of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = (
    "priority:int,label:string,confidence:double,pattern:string,keywords:array<string>"
)


def scan_licenses(text: Column | str, rules: Sequence[LicenseRule] = RULES) -> Column:
    """Return a struct of ``n_words``, ``detections``, ``labels`` and ``score`` for the full text.

    A rule is evaluated only if the text contains all its keywords. Each detection has zero-based
    word offsets ``start`` (inclusive) and ``end`` (exclusive), plus its rule's ``label``,
    ``confidence`` and ``priority`` (the index in ``rules``; earlier rules take precedence).

    ``is_suppressed`` is set if a detection is contained in another, or partially overlaps a
    higher-priority one that is not itself contained. Identical spans are resolved by priority.
    ``labels`` holds the sorted, distinct labels of the unsuppressed detections, and ``score`` is
    their maximum confidence.

    Null or empty text yields no words, no detections and a score of 0. Rows are evaluated
    independently, so duplicate rows, empty DataFrames and extra columns need no special handling.
    """

    def scan(words: Column) -> Column:
        def summarize(detections: Column) -> Column:
            unsuppressed = F.filter(
                detections, lambda detection: ~detection["is_suppressed"]
            )
            return record(
                n_words=size(words),
                detections=detections,
                labels=sort_array(array_distinct(unsuppressed["label"])),
                score=coalesce(array_max(unsuppressed["confidence"]), lit(0.0)),
            )

        return bind_once(_resolve_overlaps(_find_detections(words, rules)), summarize)

    return bind_once(
        regexp_extract_all(lower(null_to_empty(text)), lit(_WORD_PATTERN), 0), scan
    )


def _find_detections(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Find all matches of rules that pass the keyword prefilter, sorted by start, longest first."""
    rule_array = _foldable_literal(
        [
            {
                "priority": priority,
                "label": rule.label,
                "confidence": rule.confidence,
                "pattern": f" {rule.pattern}(?= )",
                "keywords": rule.keywords,
            }
            for priority, rule in enumerate(rules)
        ],
        f"array<struct<{_RULE_SCHEMA}>>",
    )
    keywords = sorted({word for rule in rules for word in rule.keywords})

    def prefilter_rules(matched_keywords: Column) -> Column:
        return F.filter(
            rule_array,
            lambda rule: forall(
                rule["keywords"], lambda word: array_contains(matched_keywords, word)
            ),
        )

    # Every word in the line is preceded by one space, so counting spaces gives word offsets.
    def match_rule(rule: Column, line: Column) -> Column:
        return transform(
            find_match_spans(line, rule["pattern"], _count_spaces),
            lambda span: record(
                start=span["start"],
                reach=-span["end"],
                priority=rule["priority"],
                end=span["end"],
                label=rule["label"],
                confidence=rule["confidence"],
            ),
        )

    def search(candidates: Column) -> Column:
        line = concat(lit(" "), array_join(words, " "), lit(" "))
        matches = bind_once(
            line,
            lambda line: transform(candidates, lambda rule: match_rule(rule, line)),
        )
        return when(size(candidates) > 0, sort_array(flatten(matches))).otherwise(
            array()
        )

    matched_keywords = array_intersect(
        words, _foldable_literal(keywords, "array<string>")
    )
    return bind_once(bind_once(matched_keywords, prefilter_rules), search)


def _resolve_overlaps(detections: Column) -> Column:
    """Add ``is_suppressed``, comparing each detection only with those that could overlap it."""

    def mark_contained(sorted_detections: Column) -> Column:
        prev_max_ends = array_prepend(
            prefix_scan(sorted_detections["end"], greatest), 0
        )
        return zip_with(
            sorted_detections,
            F.slice(prev_max_ends, 1, size(sorted_detections)),
            lambda detection, prev_max_end: detection.dropFields("reach").withField(
                "is_suppressed", detection["end"] <= prev_max_end
            ),
        )

    def mark_lower_priority(marked: Column) -> Column:
        contained = F.filter(marked, lambda detection: detection["is_suppressed"])
        outermost = F.filter(marked, lambda detection: ~detection["is_suppressed"])
        return sort_array(
            concat(contained, bind_once(outermost, _suppress_weaker_detections))
        )

    return bind_once(bind_once(detections, mark_contained), mark_lower_priority)


def _suppress_weaker_detections(outermost: Column) -> Column:
    """Suppress detections that overlap a higher-priority detection.

    Start offsets are unique, so the maximum span length bounds how many neighbors to check.
    """

    def mark_suppressed(detection: Column, index: Column, max_length: Column) -> Column:
        neighbors = F.slice(
            outermost, greatest(index - max_length, lit(0)) + 1, 2 * max_length + 1
        )
        overlaps_higher_priority = exists(
            neighbors,
            lambda other: (other["priority"] < detection["priority"])
            & (other["start"] < detection["end"])
            & (detection["start"] < other["end"]),
        )
        return detection.withField("is_suppressed", overlaps_higher_priority)

    return bind_once(
        array_max(
            transform(
                outermost, lambda detection: detection["end"] - detection["start"]
            )
        ),
        lambda max_length: transform(
            outermost, lambda detection, i: mark_suppressed(detection, i, max_length)
        ),
    )


def _count_spaces(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(" "), lit("")))


def _foldable_literal(value: list, data_type: str) -> Column:
    """Build a large literal in a single call, to be constant-folded by the optimizer."""
    return parse_json(lit(json.dumps(value))).cast(data_type)
