"""Content-defined anchors, which fall at the same relative positions in identical passages.

A position is an anchor if, among the hashes of the 8-byte n-grams starting from it up to `spacing`
bytes later, the first or last is the minimum (a string synchronizing set, after Kempa and
Kociumaka). This depends only on its context, the next `spacing + 8` bytes. Any `spacing`
consecutive positions contain at least one anchor, and about two on average.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from cartilha.llm.batches import (
    to_binary_array,
    sliding_view,
    parent_indices,
    concat_ranges,
    get_bytes_and_offsets,
)
from cartilha.llm.bundles import group_into_lists, take

NGRAM_BYTES = 8


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, spacing: int
) -> tuple[np.ndarray, ...]:
    """Return anchor positions in concatenated texts, and the text index of each.

    Anchors whose context crosses a text boundary are excluded.
    """
    products = sliding_view(data, "<u8") * np.uint64(0x9E3779B97F4A7C15)
    rolling_min = hashes = (products >> np.uint64(32)).astype(np.uint32)
    width = 1
    while width < spacing:
        step = min(width, spacing - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    # The last hash must be a strict minimum, or periodic text would get two anchors per period.
    anchors = np.flatnonzero(
        (hashes[:-spacing] == rolling_min[:-1]) | (hashes[spacing:] < rolling_min[:-1])
    )
    text_ids = np.searchsorted(offsets, anchors, side="right") - 1
    in_bounds = anchors + spacing + NGRAM_BYTES <= offsets[text_ids + 1]
    return anchors[in_bounds], text_ids[in_bounds]


@dataclass(frozen=True)
class Suffixes:
    """Suffixes starting at the closely spaced anchors of the texts concatenated in `data`.

    A phrase extends from an anchor to the end of the context of the first anchor at least a
    quarter of the spacing later. That anchor is `skip` anchors ahead and starts the next phrase.
    Each suffix is assigned the `windows` that start after the previous anchor, from `first` up to
    and including its own `start`. They all contain its core, which ends at `core_end` and consists
    of its first 1, 2, 4 or 8 `phrases`, as many as are guaranteed to fit.
    """

    window: int
    data: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    first: np.ndarray
    start: np.ndarray
    phrase_end: np.ndarray
    core_end: np.ndarray
    windows: np.ndarray
    phrases: np.ndarray
    skip: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> "Suffixes":
        data, offsets = get_bytes_and_offsets(texts)
        spacing = (window - NGRAM_BYTES) // 4
        context_size = spacing + NGRAM_BYTES
        anchors, text_ids = find_anchors(data, offsets, spacing)
        text_end = offsets[text_ids + 1]
        max_anchor = (
            np.minimum(anchors + window - (spacing - 1), text_end) - context_size
        )
        first_window = np.maximum(np.append(-1, anchors)[:-1] + 1, offsets[text_ids])
        window_counts = np.maximum(
            np.minimum(anchors, text_end - window) - first_window + 1, 0
        )

        # Append a sentinel anchor beyond every `max_anchor` to terminate all phrase chains.
        starts = np.append(anchors, len(data))
        next_phrase = anchors.searchsorted(starts + max(spacing // 4, 1))
        phrase_counts = np.zeros(len(anchors), np.int32)
        last_anchor = anchors.copy()
        jump_table, jump_size = next_phrase, 1
        while (fits := starts[jump_table[:-1]] <= max_anchor).any():
            phrase_counts[fits], last_anchor[fits] = (
                jump_size,
                starts[jump_table[:-1]][fits],
            )
            jump_table = jump_table[jump_table]
            jump_size = 2 * jump_size

        idx = np.flatnonzero(phrase_counts)
        ends = starts[next_phrase[idx]] + context_size, last_anchor[idx] + context_size
        counts = (
            window_counts[idx].astype(np.int32),
            phrase_counts[idx],
            (next_phrase[idx] - idx).astype(np.int32),
        )
        return cls(
            window,
            data,
            offsets,
            text_ids[idx],
            first_window[idx],
            anchors[idx],
            *ends,
            *counts,
        )

    def named(self) -> tuple[pa.Array, dict]:
        """Return the text indices and list columns for `rank_by_prefix_doubling`.

        Each phrase is identified by a 128-bit digest.
        """
        raw_bytes = self.data.tobytes()
        phrases = map(
            raw_bytes.__getitem__,
            map(slice, self.start.tolist(), self.phrase_end.tolist()),
        )
        digest_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, phrases)), np.int64
        )
        columns = {
            "text": self.text,
            "phrases": self.phrases,
            "place": concat_ranges(0, np.bincount(self.text)).astype(np.int32),
            "skip": self.skip,
            "left": digest_halves[::2],
            "right": digest_halves[1::2],
        }
        grouped = group_into_lists(
            take(columns, np.lexsort((self.phrases, self.text))), "text", "phrases"
        )
        return grouped["text"], {
            name: grouped[name] for name in grouped.schema.names[1:]
        }

    def at(self, positions: pa.ListArray) -> np.ndarray:
        """Convert per-text suffix positions to indices into this object's arrays."""
        text_ids = parent_indices(positions.value_lengths().to_numpy())
        return self.text.searchsorted(text_ids) + positions.flatten().to_numpy()

    def flanked(
        self, positions: pa.ListArray, ranks: pa.ListArray
    ) -> tuple[np.ndarray, dict]:
        """Return the text index and attributes of each given suffix with at least one window.

        `rank` and `phrases` identify its core. `flanks` holds the remaining bytes of its `windows`,
        of which `lead` precede the core. `first` is the first window's offset within the text.
        """
        suffix_indices = self.at(positions)
        has_windows = self.windows[suffix_indices] > 0
        idx = suffix_indices[has_windows]
        first_window = self.first[idx]
        lead_sizes = self.start[idx] - self.first[idx]
        trail_sizes = (
            first_window + self.windows[idx] - 1 + self.window - self.core_end[idx]
        )
        starts = np.ravel([first_window, self.core_end[idx]], "F")
        sizes = np.ravel([lead_sizes, trail_sizes], "F")
        return self.text[idx], {
            "rank": ranks.flatten().filter(has_windows),
            "phrases": self.phrases[idx],
            "first": (first_window - self.offsets[self.text[idx]]).astype(np.int32),
            "windows": self.windows[idx],
            "lead": lead_sizes.astype(np.int32),
            "flanks": to_binary_array(
                self.data[concat_ranges(starts, sizes)], lead_sizes + trail_sizes
            ),
        }
