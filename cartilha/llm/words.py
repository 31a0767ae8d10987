"""Vectorised word tokenisation, using arrays of offsets and hashes instead of Python strings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartilha.llm.batches import (
    mix64,
    sizes_to_offsets,
    sliding_view,
    concat_ranges,
    get_bytes_and_offsets,
)

SPACE_BYTE = 32

# Maps every non-alphanumeric ASCII byte to a space.
NON_WORD_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE_BYTE for b in range(256)
)

# UTF-8 prefixes of Latin-1 symbols (U+0080 to U+00BF) and general punctuation (up to U+203F).
LATIN_SIGN = 0xC2
GENERAL_PUNCTUATION = (0xE2, 0x80)


@dataclass(frozen=True)
class Words:
    """Lowercase word tokens for a batch of texts, split on whitespace and punctuation.

    `data` holds the text bytes with separators replaced by spaces, padded with at least one leading
    and eight trailing spaces. Text `i` owns the word indices `bounds[i]:bounds[i + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise `texts`, which must not contain nulls."""
        text_bytes, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
        padded = np.insert(text_bytes, offsets[:-1], SPACE_BYTE).tobytes() + b" " * 8
        data = np.frombuffer(bytearray(padded.translate(NON_WORD_TO_SPACE)), np.uint8)
        symbol_idx = np.flatnonzero(data == LATIN_SIGN)
        punct_idx = np.flatnonzero(data == GENERAL_PUNCTUATION[0])
        punct_idx = punct_idx[data[punct_idx + 1] == GENERAL_PUNCTUATION[1]]
        data[
            np.concatenate(
                [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
            )
        ] = SPACE_BYTE
        boundaries = np.flatnonzero(np.diff(data == SPACE_BYTE)) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, offsets + np.arange(len(offsets))),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, summing the hashes of all its eight-byte blocks."""
        block_counts = (self.ends - self.starts + 7) >> 3
        block_idx = concat_ranges(0, block_counts)
        block_offsets = np.repeat(self.starts, block_counts) + 8 * block_idx
        excess_bytes = np.maximum(
            block_offsets + 8 - np.repeat(self.ends, block_counts), 0
        )
        blocks = sliding_view(self.data, "<u8")[block_offsets] << (
            8 * excess_bytes
        ).astype(np.uint64)
        prefix_sums = np.cumsum(mix64(mix64(blocks) + block_idx.astype(np.uint64)))
        return np.diff(
            prefix_sums[sizes_to_offsets(block_counts)[1:] - 1], prepend=np.uint64(0)
        )

    def spelled(self, start: int, stop: int) -> list[bytes]:
        """Return the words with indices in `[start, stop)` as byte strings."""
        if start >= stop:
            return []
        return self.data[self.starts[start] : self.ends[stop - 1]].tobytes().split()
