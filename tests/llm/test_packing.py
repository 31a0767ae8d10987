"""Test token chunks against the reference tokenizer and packed sequence counts against bounds."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartilha.llm import genetic
from cartilha.llm.packing import (
    SearchConfig,
    assemble_sequences,
    pack_sequences,
    packing_report,
)
from cartilha.llm.tokens import Encoder, default_tokenizer_file, tokenize_and_chunk
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    make_prose,
    write_documents,
)

pytestmark = pytest.mark.side_by_side
requires_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)

TOKENIZER_EDGE_CASES = [
    "It's ~ a~b ~~ 123 ΟΔΟΣ e \u0301 e\u0301 x<|endoftext|>y 'll",
    "a " * 2047,
    "a " * 2048,
]


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_exact_fit_triplets(num_bins):
    """Generate sizes that exactly fill `num_bins` bins of 1000; best-fit decreasing needs more."""
    rng = np.random.default_rng(0)
    large = rng.integers(380, 490, num_bins)
    medium = rng.integers(250, (1000 - large) // 2)
    return np.concatenate([large, medium, 1000 - large - medium])


@requires_tokenizer
def test_chunks_match_reference_tokenizer_and_pack_near_optimally(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        make_prose(0, 20_000),
        *(make_prose(i, 5 * i) for i in range(1, 150)),
    ]
    tokenizer = Tokenizer.from_file(str(default_tokenizer_file()))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append(
                (doc_id, start // 2048, start, len(chunk), zlib.crc32(chunk))
            )
    rows = packing_report(spark, write_documents(tmp_path, texts)).collect()
    assert sorted(row[:5] for row in rows) == expected
    assert (
        validate_and_count_sequences(rows, 2048)
        <= sum(row.length for row in rows) / 2048 + 2
    )


@requires_tokenizer
@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_on_edge_cases(file):
    tokenizer_json = default_tokenizer_file().with_name(file).read_text("utf-8")
    rng = np.random.default_rng(0)
    alphabet = [
        *"aAJİΣσ's.,!<|> \t\n\x1c\x85\xa0\u0301\u030cक\u093c각😀1²ǅß",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *TOKENIZER_EDGE_CASES,
        *("".join(rng.choice(alphabet, 12)) for _ in range(5000)),
    ]
    ids, sizes = Encoder(tokenizer_json).encode(pa.array(texts))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    actual = [part.tolist() for part in np.split(ids, sizes.cumsum()[:-1])]
    assert actual == [encoding.ids for encoding in expected]


@requires_tokenizer
def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    docs = make_documents(
        spark,
        [make_prose(1, 40), make_prose(1, 40), make_prose(2, 7), None],
        ids=[1, 1, None, None],
    )
    packed_df = pack_sequences(tokenize_and_chunk(docs, capacity=32), capacity=32)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    rows = packed_df.collect()
    assert sum(row.piece == 0 for row in rows) == 4
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_genetic_search_outperforms_best_fit_decreasing(spark):
    sizes = make_exact_fit_triplets(30)
    (greedy,) = genetic.initial_population(sizes, 1000, 1, np.random.default_rng(0))
    chunks_df = spark.createDataFrame(pa.table({"length": sizes}))
    rows = pack_sequences(chunks_df, 1000, SearchConfig(births_per_epoch=300)).collect()
    assert 30 <= validate_and_count_sequences(rows, 1000) <= 32 < greedy.max()


def test_packs_pools_independently_and_preserves_other_columns(spark):
    chunks_df = make_documents(spark, [None] * 300).selectExpr(
        "*", "doc_id % 100 + 1 AS length"
    )
    rows = assert_columns_preserved(
        pack_sequences(chunks_df, 100, SearchConfig(pool_sequences=40))
    )
    assert len(rows) == 300 and validate_and_count_sequences(rows, 100) < 175


@pytest.mark.parametrize("length", ["NULL", "0", "11"])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_sequences(spark.sql(f"SELECT int({length}) AS length"), 10)
