"""Test the sliding-window search against brute-force fingerprinting and verification."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cartilha.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    contamination_report,
    drop_contaminated,
    find_contamination,
    weighted_jaccard,
)
from cartilha.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    make_prose,
    write_documents,
    write_table,
)

pytestmark = pytest.mark.side_by_side

BENCHMARK_ITEMS = [
    make_prose(1000 + size, size) for size in (5, 14, 40, 40 + 1, 90, 200)
]


def words_of(text):
    words = Words.of(pa.array([text]))
    return words.spelled(0, len(words))


def make_benchmark(spark, texts):
    return spark.createDataFrame(
        pa.table({"item_id": range(len(texts)), "text": texts})
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(3, 0.5, 9, 4)], ids=["default", "loose"]
)
def test_index_matches_brute_force_window_search(matching):
    rng, texts = random.Random(0), []
    for seed in range(40):
        edited = rng.choice(BENCHMARK_ITEMS).split()
        for _ in range(rng.randrange(5)):
            edited[rng.randrange(len(edited))] = rng.choice(["", "other", "two more"])
        texts.append(
            " ".join([make_prose(seed, seed % 7), *edited, make_prose(-seed, seed % 3)])
        )
    index = BenchmarkIndex(
        list(range(len(BENCHMARK_ITEMS))), pa.array(BENCHMARK_ITEMS), matching
    )
    fuzzy_match_count = 0
    for words, matches in zip(
        map(words_of, texts), index.matches(pa.array(texts)), strict=True
    ):
        expected = {}
        for item_id, item_words in enumerate(map(words_of, BENCHMARK_ITEMS)):
            starts = range(max(len(words) - len(item_words), 0) + 1)
            windows = [words[start : start + len(item_words)] for start in starts]
            window_texts = pa.array([b" ".join(window).decode() for window in windows])
            fingerprints = BenchmarkIndex(windows, window_texts, matching).fingerprints
            is_candidate = (
                np.bitwise_count(fingerprints ^ index.fingerprints[item_id])
                <= matching.max_distance
            )
            for i in np.flatnonzero(is_candidate):
                score = weighted_jaccard(windows[i], item_words, matching.shingle_words)
                if score >= matching.min_similarity:
                    expected[item_id] = max(score, expected.get(item_id, 0))
        assert {match["item_id"]: match["similarity"] for match in matches} == expected
        fuzzy_match_count += any(score < 1 for score in expected.values())
    assert fuzzy_match_count > 3


def test_copies_at_similarity_threshold_are_within_hamming_radius():
    items = [make_prose(seed, 49) for seed in range(300)]
    # Replacing one word changes 5 of 45 shingles, giving a Jaccard similarity of 40 / 50.
    edited = [
        " ".join([*words[:20], "edited", *words[21:]])
        for words in map(str.split, items)
    ]
    index = BenchmarkIndex(list(range(len(items))), pa.array(items), MatchConfig())
    scores = [
        match["similarity"]
        for matches in index.matches(pa.array(edited))
        for match in matches
    ]
    assert set(scores) == {0.8} and len(scores) >= 299


def test_jaccard_weights_shingles_by_frequency():
    assert weighted_jaccard(b"a a a b".split(), b"a b b c".split(), 1) == 2 / 6


def test_matches_ignore_case_and_position_but_do_not_span_documents(spark, tmp_path):
    reformatted = BENCHMARK_ITEMS[2].upper().replace(" ", " —\n").replace(".", "”")
    texts = [
        BENCHMARK_ITEMS[1],
        f"{make_prose(1, 80_000)} «{reformatted}» {BENCHMARK_ITEMS[0]}",
    ]
    texts += [BENCHMARK_ITEMS[4][:250], BENCHMARK_ITEMS[4][250:]]
    items = [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[1], None, "", "x"]
    write_table(tmp_path, "benchmark", item_id=range(len(items)), text=items)
    rows = collect_sorted_by_id(
        contamination_report(spark, write_documents(tmp_path, texts + EDGE_CASE_TEXTS))
    )
    assert [row[1:] for row in rows[:2]] == [(True, 1, "1", 1), (True, 2, "0,2", 1)]
    assert [row[1:] for row in rows[2:]] == [(False, 0, "", 0)] * (
        2 + len(EDGE_CASE_TEXTS)
    )


def test_splitting_benchmark_into_blocks_preserves_matches(spark):
    docs = make_documents(spark, [f"one two {item}" for item in BENCHMARK_ITEMS])
    matches_df = find_contamination(
        docs, make_benchmark(spark, BENCHMARK_ITEMS), block_bytes=700
    )
    for row in assert_columns_preserved(matches_df, "matches"):
        assert row.matches == [(row.doc_id, 1, 2, len(row.text.split()), 0)]


def test_keeps_clean_rows_including_duplicates_and_null_ids(spark):
    docs = make_documents(
        spark,
        [BENCHMARK_ITEMS[2], BENCHMARK_ITEMS[2], "clean", "clean", None],
        ids=[None] * 5,
    )
    clean_rows = assert_columns_preserved(
        drop_contaminated(docs, make_benchmark(spark, BENCHMARK_ITEMS))
    )
    assert sorted(row.text or "" for row in clean_rows) == ["", "clean", "clean"]
