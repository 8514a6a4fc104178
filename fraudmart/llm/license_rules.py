"""Rules for detecting license statements, highest priority first.

Patterns are matched against the text's lowercased words joined by single spaces, so "GPL-2.0+" is
normalized to ``gpl 2 0``. They match whole words only. Rules are defined in ``license_rules.txt``.
"""

import re
from dataclasses import dataclass
from pathlib import Path

_KEYWORDS_PER_RULE = 3
# Macros expanded in the rule file's patterns.
_PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "UNDER": "(?:licen[sc]ed|released|distributed|published|available|provided) under"
    "(?: the terms of)?(?: the| an?)?",
    "VERSION": "(?:version |ver |v ?)?",
}
_SECTION = re.compile(r"\[[a-z ]+: ([0-9.]+)\]")


@dataclass(frozen=True)
class LicenseRule:
    """A regex over normalized words, with the confidence (0 to 1) that a match implies ``label``."""

    label: str
    pattern: str
    confidence: float

    def __post_init__(self):
        if not self.keywords:
            raise ValueError(
                f"{self.pattern!r} needs a plain word that every match has"
            )

    @property
    def keywords(self) -> list[str]:
        """The longest literal words outside any regex group, which every match must contain."""
        simplified = re.sub(r"\[[^\]]*\]| [?*{]", "*", self.pattern)
        num_replaced = True
        while num_replaced:
            # An optional group that starts with a space leaves the preceding word intact.
            simplified, num_replaced = re.subn(
                r"\((?:\?:)?([^()]*)\)(?:[?*+]|\{[0-9,]+\})?",
                _group_placeholder,
                simplified,
            )
        words = (
            re.findall(r"(?<![^ ])(\w+)#*(?![^ ])", simplified)
            if "|" not in simplified
            else []
        )
        return sorted(set(words), key=lambda word: (-len(word), word))[
            :_KEYWORDS_PER_RULE
        ]


def _group_placeholder(group: re.Match) -> str:
    return "#" if all(branch.startswith(" ") for branch in group[1].split("|")) else "*"


def parse_rules(text: str) -> tuple[LicenseRule, ...]:
    """Parse ``label pattern`` lines grouped under ``[name: confidence]`` section headers."""
    rules, confidence = [], 1.0
    for line in map(str.strip, text.splitlines()):
        if header := _SECTION.fullmatch(line):
            confidence = float(header[1])
        elif line and not line.startswith("#"):
            label, pattern = line.split(maxsplit=1)
            pattern = re.sub(
                "|".join(_PATTERN_MACROS),
                lambda match: _PATTERN_MACROS[match[0]],
                pattern,
            )
            rules.append(LicenseRule(label, pattern, confidence))
    return tuple(rules)


RULES = parse_rules(Path(__file__).with_suffix(".txt").read_text(encoding="utf-8"))
