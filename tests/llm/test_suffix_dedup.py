"""Test substring deduplication against a brute-force count of every byte window."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from cartilha.llm import bundles
from cartilha.llm.anchors import NGRAM_BYTES, find_anchors
from cartilha.llm.doubling import SUFFIX_SCHEMA, rank_by_prefix_doubling
from cartilha.llm.suffix_dedup import remove_duplicate_substrings, repeat_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    make_prose,
    write_documents,
)

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def small_bundles():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bundles, "ROWS_PER_PART", 400)
        yield


def brute_force_dedup(texts, window):
    """Yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + window] for data in encoded for i in range(len(data))
    )
    for data in encoded:
        is_duplicate = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            is_duplicate[i : i + window] |= window_counts[data[i : i + window]] > 1
        bounds = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        yield list(zip(bounds[::2], bounds[1::2])), np.frombuffer(data, np.uint8)[
            ~is_duplicate
        ].tobytes()


def small_batches_and_partitions(spark):
    """Configure Spark so that groups span batches and partitions, as they do on a cluster."""
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)


def make_overlapping_texts(seed, alphabet, window):
    """Build texts by concatenating overlapping, roughly window-sized substrings of one string."""
    rng = random.Random(seed)
    source = "".join(rng.choices(alphabet, k=12 * window))

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(window // 2, 2 * window)]

    return [
        "".join(sample_substring() for _ in range(rng.randrange(5))) for _ in range(25)
    ]


def test_length_threshold_is_byte_exact(spark, tmp_path):
    shared = [
        make_prose(size, 90).encode("ascii", "ignore")[:size].decode()
        for size in (199, 200)
    ]
    texts = [
        f"{sep}{part}{sep}{make_prose(ord(sep), 40)}" for sep in "<>" for part in shared
    ]
    repeated_text = make_prose(1, 60)
    texts += [
        f"{repeated_text}|{repeated_text}",
        "a" * 200,
        "b" * 201,
        "ab" * 400,
        *EDGE_CASE_TEXTS,
    ]
    # Two adjacent documents that duplicate a third only when concatenated.
    full_text = make_prose(7, 50)
    texts += [
        full_text[:140],
        full_text[140:],
        full_text,
        make_prose(8, 30_000) + repeated_text,
    ]
    texts += make_overlapping_texts(0, "abc é", 200)
    rows = collect_sorted_by_id(repeat_report(spark, write_documents(tmp_path, texts)))
    for row, text, (spans, remaining) in zip(
        rows, texts, brute_force_dedup(texts, 200), strict=True
    ):
        size = len((text or "").encode())
        assert row[1:] == (
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )


@pytest.mark.parametrize(
    ("alphabet", "window", "piece_bytes"),
    [("ab", 16, 1000), ("aaaaaab", 37, 50), ("xé😀 ", 64, 97)],
)
def test_deduplication_matches_brute_force_for_any_chunk_size(
    spark, small_bundles, alphabet, window, piece_bytes
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    small_batches_and_partitions(spark)
    texts = make_overlapping_texts(window, alphabet, window)
    rows = collect_sorted_by_id(
        remove_duplicate_substrings(make_documents(spark, texts), window, piece_bytes)
    )
    assert [(row.removed, row.kept_bytes) for row in rows] == list(
        brute_force_dedup(texts, window)
    )


def test_removes_text_of_duplicate_rows_and_preserves_other_columns(spark):
    duplicate_text = make_prose(1, 80)
    unique_text = make_prose(2, 80)
    docs = make_documents(
        spark,
        [duplicate_text, duplicate_text, unique_text, None],
        ids=[None, None, 1, 1],
    )
    counts = Counter(
        (row.doc_id, row.kept_text)
        for row in assert_columns_preserved(remove_duplicate_substrings(docs))
    )
    assert counts == {(None, ""): 2, (1, unique_text): 1, (1, ""): 1}


def test_prefix_doubling_assigns_equal_ranks_only_to_equal_prefixes(spark):
    small_batches_and_partitions(spark)
    phrases = random.Random(3).choices("aaab", k=300)
    length = 8
    rows = [
        (
            0,
            min(length, 1 << (len(phrases) - i).bit_length() - 1),
            [i],
            [1],
            [ord(phrase)],
            [0],
        )
        for i, phrase in enumerate(phrases)
    ]
    ((_, positions, ranks),) = rank_by_prefix_doubling(
        spark.createDataFrame(rows, SUFFIX_SCHEMA), 300, 2
    ).collect()
    ranks = dict(zip(positions, ranks))
    prefixes = [
        "".join(phrases[i : i + length]) for i in range(len(phrases) - length + 1)
    ]
    counts = Counter(prefixes)
    expected = {
        i: prefixes.index(prefix)
        for i, prefix in enumerate(prefixes)
        if counts[prefix] > 1
    }
    assert {i: rank for i, rank in ranks.items() if i < len(prefixes)} == expected


@pytest.mark.parametrize("text", [make_prose(1, 500), "a" * 500, "abcab" * 90], ids=len)
def test_anchor_gaps_do_not_exceed_spacing(text):
    data = np.frombuffer(text.encode(), np.uint8)
    anchors, _ = find_anchors(data, np.array([0, len(data)]), 20)
    assert (
        np.diff(anchors, prepend=-1, append=len(data) - 20 - NGRAM_BYTES + 1).max()
        <= 20
    )
