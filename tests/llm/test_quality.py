"""Test line filters on handwritten pages and text statistics against a pure Python reference."""

import random
import re
from collections import Counter

import pytest

from cartilha.llm.quality import clean_lines, quality_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    make_prose,
    write_documents,
)

pytestmark = pytest.mark.side_by_side

LINES = {
    "Home | News | Contact us": "navigation",
    "» Skip to content": "navigation",
    "© Example. All Rights Reserved.": "boilerplate",
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    'She said: "It works."': None,
    "": None,
    "这是一句话。": None,
    f"{make_prose(1, 90)} Their privacy policy was the subject | of it": None,
}


def compute_expected_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    counts = len(words), len("".join(words)), sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return *counts, len(lines) - len(set(lines)), len(repeated), failed


def test_removes_failing_lines_and_preserves_the_rest(spark):
    docs = make_documents(spark, ["\n".join(LINES)] * 2, ids=[None, None])
    for row in assert_columns_preserved(clean_lines(docs), "Kept"):
        assert row.removed_lines == [
            (i, rule) for i, rule in enumerate(LINES.values()) if rule
        ]
        assert row.clean_text == "\n".join(
            line for line, rule in LINES.items() if not rule
        )
        assert row.kept


def test_rejects_documents_over_removal_threshold_or_without_words(spark):
    texts = ["Stays.\ngoes", "Stays.\ngoes!!!", None, "", " \n"]
    rows = collect_sorted_by_id(clean_lines(make_documents(spark, texts)))
    assert [row.lost_share for row in rows] == [0.4, 7 / 13, 0, 0, 0]
    assert [row.kept for row in rows] == [True, False, False, False, False]


def test_statistics_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\t", "\n", "<é😀>\r\n", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        make_prose(1, 50),
        make_prose(2, 40_000) + "\nthe end." * 9000,
    ]
    rows = collect_sorted_by_id(quality_report(spark, write_documents(tmp_path, texts)))
    assert [row[1:7] for row in rows] == [
        compute_expected_stats(text or "") for text in texts
    ]
    assert [text for row, text in zip(rows, texts) if row.kept] == [make_prose(1, 50)]
