"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cartilha.llm.components import (
    connected_components,
    spanning_forest,
    contract_to_stars,
)
from cartilha.llm.hamming import build_segments
from cartilha.llm.simhash import (
    build_candidate_blocks,
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_report,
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


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 4]).encode(), 42).intdigest()
        for i in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, has_edge):
    roots = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += [other for other in nodes if has_edge(node, other)]
    return roots


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    words = make_prose(1, 600).split()
    sliding_windows = [
        " ".join(words[start : start + 400]) for start in range(0, 120, 3)
    ]
    texts = [
        *sliding_windows,
        make_prose(2, 40_000),
        make_prose(3, 9),
        make_prose(3, 9).upper(),
        "a b " * 9,
        *EDGE_CASE_TEXTS,
    ]
    fingerprints = list(map(fingerprint, texts))
    ids = range(len(texts))
    groups = find_connected_components(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert any(
        (fingerprints[i] ^ fingerprints[root]).bit_count() > 4
        for i, root in groups.items()
    )
    expected = [(i, f"{fingerprints[i]:016x}", groups[i]) for i in ids]
    assert (
        collect_sorted_by_id(
            near_duplicate_report(spark, write_documents(tmp_path, texts))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 2), (4, 2), (7, 2), (9, 5), (60, 22)]
)
def test_sectors_partition_segment_hamming_ball(distance, segments):
    for segment in build_segments(distance, segments):
        sectors = segment.sectors()
        flip_masks = [
            mask >> segment.shift for sector in sectors for mask in sector.flips
        ]
        assert sorted(flip_masks) == sorted(segment.ball())
        assert not any(
            mask & sector.fixed for sector in sectors for mask in sector.flips
        )


def test_replicates_fingerprints_eight_times_and_splits_skewed_buckets(spark):
    sectors = [
        sector for segment in build_segments(4, 2) for sector in segment.sectors()
    ]
    skewed_df = spark.range(1000).toDF("fingerprint")
    assert (
        sum(
            len(row.members)
            for row in build_candidate_blocks(skewed_df, sectors, 1000).collect()
        )
        == 8000
    )
    assert (
        max(
            len(row.members)
            for row in build_candidate_blocks(skewed_df, sectors, 100).collect()
        )
        < 250
    )


@pytest.mark.parametrize(
    ("distance", "segments", "block"), [(4, 2, 512), (4, None, 7), (4, 3, 4), (7, 5, 9)]
)
def test_components_match_brute_force_for_any_segment_count_and_block_size(
    spark, distance, segments, block
):
    rng = random.Random(segments)
    fingerprints = [rng.getrandbits(64) for _ in range(10)]
    for _ in range(400):
        flipped_bits = rng.sample(
            range(rng.choice([0, 40]), 64), distance + rng.randint(-1, 1)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = np.unique(np.array(fingerprints, np.uint64).view(np.int64))
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    components_df = connected_components(
        find_hamming_edges(fingerprints_df, distance, segments, block)
    )
    nodes = signed.tolist()
    roots = find_connected_components(
        nodes, lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_path_graph_contracts_to_single_star(spark):
    path = np.random.default_rng(0).permutation(100)
    expected = dict.fromkeys(range(1, 100), 0)
    assert dict(zip(*contract_to_stars(path[1:], path[:-1]))) == expected
    edge_batches = np.array_split(np.stack([path[1:], path[:-1]]), 20, axis=1)
    assert dict(zip(*spanning_forest(edge_batches, held=12))) == expected
    edges_df = spark.createDataFrame(pa.table({"a": path[1:], "b": path[:-1]}))
    assert dict(connected_components(edges_df).collect()) == expected


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    text_a, text_b, text_c, text_d = (make_prose(seed, 50) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, text_a),
        (None, text_b),
        (None, text_b),
        (5, text_c),
    ]
    rows += [(7, None), (7, ""), (8, " "), (2, text_d), (2, f" {text_d}")]
    ids, texts = zip(*rows)
    docs = make_documents(spark, texts, ids)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [
        (row.doc_id, (row.text or "").strip())
        for row in assert_columns_preserved(deduplicated_df)
    ]
    assert len(actual) == 5 and set(actual) == {
        (5, text_a),
        (None, text_b),
        (5, text_c),
        (7, ""),
        (2, text_d),
    }
