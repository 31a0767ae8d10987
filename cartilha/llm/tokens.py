"""Tokenizing documents and cutting them into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from cartilha.llm.batches import (
    to_binary_array,
    bounded_slices,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from cartilha.llm.corpus import null_to_empty

ID_TYPE = np.dtype("<u4")

# The more text is encoded together, the more of its words are repeats.
BATCH_BYTES = 32 << 20
WORDS_PER_CALL = 256

# Only letters of Latin-1, as some others are normalised into a letter and a mark.
WORD_PUNCTUATION_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[[:punct:]]*)$"


def default_tokenizer_file() -> Path:
    """The word-level BPE vocabulary in the folder that `TOKENIZER_DIR` names."""
    return Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"


class Encoder:
    """Gives the ids of a `tokenizers` tokenizer, without special tokens.

    A tokenizer that marks word ends, drops white space and ignores case encodes a run of letters
    the same wherever it stands. It is then asked about each distinct run once, which is several
    times faster than encoding the texts. Any other tokenizer sees the whole texts.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            final = [
                number for token, number in vocabulary.items() if token.endswith(suffix)
            ]
            self.ends_word[final] = True
        probe = " Two  WORDS,\n\n12\t3 it's \r\x0b\x0cfiné?! "
        by_word, _ = self._wordwise(pa.array([probe]))
        self.is_wordwise = bool(suffix) and by_word.tolist() == self._ids(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if self.is_wordwise:
            return self._wordwise(texts)
        return self._one_by_one(text.as_py() for text in texts)

    def _wordwise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(texts)
        bounds = sizes_to_offsets(split.value_lengths().to_numpy())
        words = split.flatten().dictionary_encode()
        del split
        spelled = self._spelled(words.dictionary).take(words.indices)
        return spelled.values.to_numpy(), np.diff(spelled.offsets.to_numpy()[bounds])

    def _spelled(self, words: pa.Array) -> pa.LargeListArray:
        """The ids of each word, from those of its letters and of any punctuation after them."""
        letters, marks = pc.extract_regex(words, WORD_PUNCTUATION_PATTERN).flatten()
        halves = [pc.ascii_lower(letters), pc.coalesce(marks, words)]
        parts = pa.concat_arrays(halves).fill_null("").dictionary_encode()
        starts = range(0, len(parts.dictionary), WORDS_PER_CALL)
        groups = (
            parts.dictionary.slice(start, WORDS_PER_CALL).to_pylist()
            for start in starts
        )
        ids, sizes = map(np.concatenate, zip(*map(self._together, groups)))
        word_by_word = parts.indices.to_numpy().reshape(2, -1).ravel("F")
        both = pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), ids).take(
            word_by_word
        )
        return pa.LargeListArray.from_arrays(both.offsets[::2], both.values)

    def _together(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode runs of letters in one call, if the word ends show where each of them stops."""
        if all(map(str.isalpha, parts)):
            ids = np.array(self._ids(" ".join(parts)), ID_TYPE)
            if len(ends := np.flatnonzero(self.ends_word[ids])) == len(parts):
                return ids, np.diff(ends, prepend=-1)
        return self._one_by_one(parts)

    def _one_by_one(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.array(self._ids(text), ID_TYPE) for text in texts]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_file: str | Path | None = None,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Each document's ids followed by `end_id`, cut into pieces of `capacity` if they are more.

    Returns the key, `piece` (from 0), `start` (the ids before it), `length` and `ids` (unsigned
    32-bit, little-endian). A null or empty text is one piece with only `end_id`. Null and repeated
    keys are passed on, and other columns left out. The file is read where the job is submitted.
    """
    definition = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    vocabulary = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for part in bounded_slices(
                pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
            ):
                ids, sizes = encoder.encode(batch["text"][part])
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                yield _chunk_token_ids(batch["key"][part], ids, sizes + 1, capacity)

    texts = docs.select(
        F.col(key).alias("key"), F.make_valid_utf8(null_to_empty(text)).alias("text")
    )
    results = StructType.fromDDL("piece int, start long, length long, ids binary")
    return texts.mapInArrow(cut, StructType([texts.schema["key"], *results])).toDF(
        key, *results.names
    )


def _chunk_token_ids(
    keys: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-sizes // capacity)
    owner = parent_indices(counts)
    piece = concat_ranges(0, counts)
    lengths = np.minimum(sizes[owner] - piece * capacity, capacity)
    return pa.record_batch(
        {
            "key": keys.take(owner),
            "piece": piece.astype(np.int32),
            "start": piece * capacity,
            "length": lengths,
            "ids": to_binary_array(ids, lengths),
        }
    )
