"""Test license rules on known notices and check match counts against a simple phrase search."""

import re
from dataclasses import replace

import pytest

from cartilha.llm.licenses import (
    Rule,
    LicenseScanner,
    load_default_rules,
    license_report,
    scan_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    make_prose,
    write_documents,
)

pytestmark = pytest.mark.side_by_side

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "See the GNU Lesser\n# General Public License for details.": ["lgpl"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Code: MIT License. Text: CC BY-SA 4.0. Logo: all rights reserved": [
        "all-rights-reserved",
        "cc-by-sa",
        "mit",
    ],
    "This is not licensed under the MIT License.": [],
    "Submit license plates; kommt mit, Apache helicopter!": [],
    "Publicado bajo la licencia MIT": ["mit"],
    "GPLv2": ["gpl-2.0"],
}


def test_assigns_most_specific_license_label(spark):
    texts = [*NOTICES, *NOTICES, *EDGE_CASE_TEXTS]
    for row in assert_columns_preserved(
        scan_licenses(make_documents(spark, texts, [None] * len(texts)))
    ):
        assert row.licenses == NOTICES.get(row.text, [])
        assert 0 <= row.license_score <= 1 and bool(row.license_score) == bool(
            row.licenses
        )


def test_license_name_counts_match_phrase_search(spark, tmp_path):
    texts = [*NOTICES, *EDGE_CASE_TEXTS]
    texts.append("mit_license mit\x7fLICENSE, émit license mit\xa0license mit licenses")
    texts.append(f"Apache-license {make_prose(1, 50_000)} {'mit license ' * 3000}")
    rows = collect_sorted_by_id(license_report(spark, write_documents(tmp_path, texts)))
    for row, text in zip(rows, texts, strict=True):
        lowercased = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        matches = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted({*matches.values()})),
        )
        assert set(matches.values()) <= set(row.labels.split(","))


@pytest.mark.parametrize(
    ("rules", "standing"),
    [
        ([("inner", "b", 90), ("outer", "a b c", 10)], ["outer"]),
        ([("low", "a b c", 10), ("high", "c d", 90)], ["high"]),
        ([("first", "b c", 50), ("second", "b c", 50)], ["first"]),
        (
            [("left", "a b", 70), ("middle", "b c", 60), ("right", "c d", 50)],
            ["left", "right"],
        ),
    ],
)
def test_resolves_overlaps_by_containment_then_priority_then_order(rules, standing):
    scanner = LicenseScanner(
        [Rule(label, phrase, phrase, priority) for label, phrase, priority in rules]
    )
    detections = scanner.scan(b"a b c d")["detections"]
    assert [
        detection["label"] for detection in detections if not detection["suppressed"]
    ] == standing


def test_prefilter_does_not_change_detections():
    rules = load_default_rules()
    prefiltered = LicenseScanner(rules)
    unfiltered = LicenseScanner([replace(rule, keyword="") for rule in rules])
    # Most patterns match their own source once optional groups and alternatives are stripped.
    samples = [
        re.sub(r"\(\?:[^)]*\)\?|<v>|<gap>|\|[^)]*|\(\?:|[)?]", "", r.pattern)
        for r in rules
    ]
    text = (
        " . ".join(samples)
        .replace("<lic>", "license")
        .replace("<under>", "released under")
    )
    detections = prefiltered.scan(text.encode())["detections"]
    assert len({detection["pattern"] for detection in detections}) > 250
    for part in text.encode().split(b"."):
        assert prefiltered.scan(part) == unfiltered.scan(part)
