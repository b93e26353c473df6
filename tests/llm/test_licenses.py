"""Tests for license detection rules, keyword prefiltering and overlap suppression."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger.llm.licenses import Rule, LicenseScanner, read_rules, scan_licenses
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

RULES = read_rules()
SCANNER = LicenseScanner(RULES)


def labels(text: str, scanner: LicenseScanner = SCANNER) -> list[str]:
    return [
        detection.label
        for detection in scanner.scan(text.encode())[1]
        if not detection.suppressed
    ]


def test_every_rule_passes_its_keyword_prefilter():
    for rule_index, rule in enumerate(RULES):

        @settings(
            max_examples=8,
            deadline=None,
            database=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.just(rule_index), st.from_regex(rule.pattern, fullmatch=True))
        def assert_rule_matches(expected_index, text):
            assert expected_index in [
                detection.rule for detection in SCANNER.scan(text.encode())[1]
            ]

        assert_rule_matches()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        (" * GNU Lesser General\n * Public Licence, v2.1", ["lgpl-2.1"]),
        ("the GNU Affero General Public License", ["agpl"]),
        ("// SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
        ("CC BY-NC-SA 4.0, or else the MIT license", ["cc-by-nc-sa", "mit"]),
        ("https://creativecommons.org/licenses/by-nd/4.0/", ["cc-by-nd"]),
        (
            "Copyright (c) 2020. All rights reserved.",
            ["copyright-notice", "all-rights-reserved"],
        ),
        ("mit licenses, submit license, gcc by, émit license", []),
        ("License: MIT", ["mit"]),
    ],
)
def test_most_specific_rule_takes_precedence(text, expected):
    assert labels(text) == expected


def test_priority_and_containment_resolve_overlaps():
    def get_unsuppressed_labels(*rules):
        return labels(
            "a b c",
            LicenseScanner(
                [Rule(pattern, priority, "b", pattern) for pattern, priority in rules]
            ),
        )

    assert get_unsuppressed_labels(("a b", 50), ("b c", 60)) == ["b c"]
    assert get_unsuppressed_labels(("a b", 50), ("b c", 50)) == ["a b", "b c"]
    assert get_unsuppressed_labels(("b", 50), ("a b c", 50)) == ["a b c"]
    assert get_unsuppressed_labels(("a b", 50), ("[a] b", 50)) == ["a b"]


def test_handles_edge_cases_and_detects_notice_at_end_of_long_text(spark):
    rows = [*EDGE_CASE_ROWS, (1, f"{generate_text(1, 200_000)} CC BY-SA")]
    results = scan_licenses(
        documents(spark, rows, "detections", "n_words", "found")
    ).collect()
    assert len(results) == len(rows)
    assert {(row.n_words, row.license_score) for row in results if not row.text} == {
        (0, 0.0)
    }
    (licensed_row,) = (row for row in results if row.licenses)
    assert (
        licensed_row.n_words,
        licensed_row.licenses,
        licensed_row.license_score,
    ) == (200_003, ["cc-by-sa"], 0.8)
    assert [
        (detection.start, detection.end, detection.suppressed)
        for detection in licensed_row.detections
    ] == [
        (200_000, 200_003, False),
        (200_000, 200_002, True),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []
