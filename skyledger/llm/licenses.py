"""Scan documents for license notices using prioritized signature rules.

Text is tokenized into words, so line breaks, comment markers and punctuation are ignored. The rules in
``license_rules.txt`` are regular expressions over those words, and each runs only if its keyword is present.
When detections overlap, the higher-priority rule takes precedence, and a detection contained in another is suppressed.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.texts import apply_text_udf

_RULES_FILE = Path(__file__).with_name("license_rules.txt")

# Placeholders for rule patterns: both spellings of "license", and an optional version number prefix.
_FRAGMENTS = {"<license>": "licen[cs]e", "<v>": "(?:version |ver |v ?)?"}

# Lowercases A-Z, preserves digits, a-z and non-ASCII bytes, and maps everything else to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


class Rule(NamedTuple):
    """A license signature rule. ``priority`` (at most 100) is also its confidence as a percentage."""

    label: str
    priority: int
    keyword: str
    pattern: str


class Detection(NamedTuple):
    """A match of the rule at index ``rule``, spanning the zero-based word offsets ``[start, end)``."""

    rule: int
    label: str
    priority: int
    start: int
    end: int
    suppressed: bool = False


def read_rules(path: Path = _RULES_FILE) -> list[Rule]:
    """Parse a rules file, preserving its order. See the bundled file for the format."""
    rules = []
    for line in path.read_text(encoding="utf-8").splitlines():
        if line.strip() and not line.startswith("#"):
            label, priority, keyword, pattern = line.split(maxsplit=3)
            rules.append(
                Rule(
                    label,
                    int(priority),
                    keyword,
                    re.sub(r"<\w+>", lambda m: _FRAGMENTS[m[0]], pattern),
                )
            )
    return rules


class LicenseScanner:
    """Match text against compiled license rules, indexed by keyword."""

    def __init__(self, rules: Sequence[Rule]):
        self._by_keyword: dict[bytes, list] = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            whole_word_regex = re.compile(f" (?:{rule.pattern})(?= )".encode())
            self._by_keyword[rule.keyword.encode()].append(
                (rule_idx, rule, whole_word_regex)
            )
        self._keywords = frozenset(self._by_keyword)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count of ``text`` and its detections, sorted by position."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        return len(words), _suppress_overlaps(list(self._detections(words)))

    def _detections(self, words: list[bytes]) -> Iterator[Detection]:
        keywords = self._keywords.intersection(words)
        line = b" ".join([b"", *words, b""]) if keywords else b""
        for rule_idx, rule, regex in (
            entry for keyword in keywords for entry in self._by_keyword[keyword]
        ):
            start, byte_offset = 0, 0
            for match in regex.finditer(line):
                start = start + line.count(b" ", byte_offset, match.start())
                byte_offset = match.start()
                yield Detection(
                    rule_idx,
                    rule.label,
                    rule.priority,
                    start,
                    start + match[0].count(b" "),
                )


def _suppress_overlaps(detections: list[Detection]) -> list[Detection]:
    """Suppress detections that overlap a kept one of higher priority or are contained in any kept one.

    Detections are processed by descending priority, then descending length, then rule order.
    """
    kept_by_offset: dict[int, list[Detection]] = defaultdict(list)
    resolved = []
    for detection in sorted(
        detections, key=lambda d: (-d.priority, d.start - d.end, d.rule)
    ):
        suppressed = any(
            kept.priority > detection.priority
            or (kept.start <= detection.start and detection.end <= kept.end)
            for offset in range(detection.start, detection.end)
            for kept in kept_by_offset[offset]
        )
        if not suppressed:
            for offset in range(detection.start, detection.end):
                kept_by_offset[offset].append(detection)
        resolved.append(detection._replace(suppressed=suppressed))
    return sorted(resolved, key=lambda d: (d.start, d.rule))


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` and ``license_score`` columns.

    ``detections`` contains every :class:`Detection`, including suppressed ones. ``licenses`` contains the sorted,
    distinct labels of the unsuppressed detections, and the score is their highest confidence, from 0 to 1. Null or
    empty text has no words, no detections and a score of 0.
    """
    detection_schema = "struct<rule:int,label:string,priority:int,start:long,end:long,suppressed:boolean>"
    scanner = LicenseScanner(read_rules() if rules is None else rules)
    scan_result = apply_text_udf(
        scanner.scan, f"struct<n_words:long,found:array<{detection_schema}>>"
    )
    unsuppressed = F.filter("detections", lambda d: ~d["suppressed"])
    return (
        docs.withColumn("detections", scan_result)
        .withColumns(
            {
                "n_words": F.col("detections.n_words"),
                "detections": F.col("detections.found"),
            }
        )
        .withColumn("licenses", F.sort_array(F.array_distinct(unsuppressed["label"])))
        .withColumn(
            "license_score",
            F.coalesce(F.array_max(unsuppressed["priority"]), F.lit(0)) / 100,
        )
    )
