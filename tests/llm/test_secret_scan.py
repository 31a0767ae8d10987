"""Test secret scanning against Python regular expressions. All keys and passwords are fake."""

import hashlib
import math
import random
import re
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartilha.llm.secret_scan import (
    find_secrets,
    generate_training_samples,
    redact_secrets,
    secret_report,
    train_character_models,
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

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

FRAGMENTS = [
    "password",
    "API_key",
    "toKen",
    "to\u212aen",
    "secret",
    "=",
    "=",
    " : ",
    "'",
    '"',
    "\n",
    "😀",
    "é ",
    "AKIA",
    "Z9Z9Z9Z9",
    *["0123456789ab"] * 2,
    "abc",
    "token=1",
    "passwd=abcdef",
]

IDENTIFIERS = """
    getElementsByClassName MAX_CONNECTION_TIMEOUT internationalization usr/local/share/python3
    AbstractSingletonProxyFactoryBean test_returns_empty_list 4111-1111-1111-1111
    background-color-primary XMLHttpRequestUpload release_candidate_2024 onDidChangeConfiguration
""".split()


@pytest.fixture(scope="module")
def models(application):
    docs = make_documents(application, [make_prose(seed, 100) for seed in range(20)])
    return train_character_models(generate_training_samples(docs))


def test_pattern_code_point_offsets_match_python_regex(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=size)) for size in [60] * 200 + [50_000]]
    texts += EDGE_CASE_TEXTS
    rows = collect_sorted_by_id(secret_report(spark, write_documents(tmp_path, texts)))
    assert all(sum(row[column] for row in rows) > 5 for column in (1, 2, 3))
    for row, text in zip(rows, texts, strict=True):
        matches = sorted(
            (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
            for order, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        spans = [span for *_, span in matches]
        assert list(row[1:4]) == [
            sum(order == kind for _, order, _ in matches) for kind in range(3)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == spans


def test_models_distinguish_unseen_keys_from_identifiers(spark, models):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    keys = ["".join(rng.choices(alphabet, k=28)) for alphabet in alphabets * 100]
    docs = make_documents(spark, [f"use {token} here" for token in keys + IDENTIFIERS])
    rows = assert_columns_preserved(find_secrets(docs, models), "secrets")
    detected = {row.text[span.start : span.end] for row in rows for span in row.secrets}
    assert detected <= set(keys) and len(detected) >= 0.98 * len(keys)


def test_log_likelihood_ratio_uses_smoothed_markov_chains(spark):
    tokens = ["ab", "aa", None, "é", "zz"]
    samples = pa.table({"token": tokens, "is_random": [True, False, True, True, None]})
    ratio = train_character_models(spark.createDataFrame(samples)).log_likelihood_ratio(
        F.lit("ab")
    )
    assert spark.range(1).select(ratio).first()[0] == pytest.approx(
        math.log(1.5 / 0.5), abs=0.01
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, models):
    expected = {
        f'é😀 token = "{"0a1b2c" * 6}" or q7Zk2Lm9Xv4Rt8Wp1Ys6\ufeff😀': 'é😀 #" or #\ufeff😀',
        "password=hunter22": "#",
        **{text: text for text in [*EDGE_CASE_TEXTS, make_prose(1, 50)]},
    }
    docs = make_documents(spark, [*expected] * 2).withColumn("n_chars", F.lit(-1))
    redacted_df = redact_secrets(docs, models, placeholder="#", length="n_chars")
    assert redacted_df.dtypes == docs.dtypes
    rows = sorted(assert_columns_preserved(redacted_df))
    assert [row.text for row in rows] == [*expected.values()] * 2
    assert [row.n_chars for row in rows[:3]] == [12, 1, -1]
