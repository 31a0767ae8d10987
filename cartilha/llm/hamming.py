"""Multi-index hashing of 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012).

Two fingerprints with a small Hamming distance must nearly match in at least one segment, so it is
enough to probe the keys within a small Hamming ball for each segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from cartilha.llm.batches import bounded_slices, concat_ranges

FINGERPRINT_BITS = 64

# Number of fingerprint pairs a task holds in memory at once.
PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Sector:
    """A subset of a segment's Hamming ball whose `flips` preserve the `fixed` bits of its `key`.

    All three fields are bitmasks over the full fingerprint. Fingerprints that differ in the fixed
    bits cannot match under these flips, so the search can be partitioned by those bits.
    """

    key: int
    fixed: int
    flips: tuple[int, ...]

    def near_pairs(
        self, fingerprints: np.ndarray, max_distance: int
    ) -> Iterator[np.ndarray]:
        """Yield bounded batches of pairs within `max_distance` whose keys differ by a flip mask."""
        table = fingerprints[np.argsort(fingerprints & np.uint64(self.key))]
        keys, offsets, sizes = np.unique(
            table & np.uint64(self.key), return_index=True, return_counts=True
        )
        for flip in self.flips:
            probes = keys ^ np.uint64(flip)
            targets = np.minimum(keys.searchsorted(probes), len(keys) - 1)
            hits = np.flatnonzero((keys[targets] == probes) & (keys <= probes))
            query_idx = concat_ranges(offsets[hits], sizes[hits])
            buckets = targets[hits].repeat(sizes[hits])
            # Compare each fingerprint only with later table entries, so no pair is verified twice.
            starts = np.maximum(offsets[buckets], query_idx + 1)
            counts = offsets[buckets] + sizes[buckets] - starts
            for batch in bounded_slices(counts, PAIR_BATCH_SIZE):
                left = table[query_idx[batch]].repeat(counts[batch])
                right = table[concat_ranges(starts[batch], counts[batch])]
                in_radius = np.bitwise_count(left ^ right) <= max_distance
                yield np.stack([left[in_radius], right[in_radius]])


@dataclass(frozen=True)
class Segment:
    """A `width`-bit fingerprint slice at offset `shift`, searched within a Hamming `radius`."""

    shift: int
    width: int
    radius: int

    @property
    def mask(self) -> int:
        return (1 << self.width) - 1

    def ball(self) -> list[int]:
        """Return the XOR masks that map a key to every key within the radius, including itself."""
        return [
            sum(1 << bit for bit in flipped_bits)
            for num_flips in range(self.radius + 1)
            for flipped_bits in combinations(range(self.width), num_flips)
        ]

    def sectors(self) -> list[Sector]:
        """Partition the Hamming ball into sectors that each fix about half of the key or more.

        The key is split into `2 * radius` blocks, and a flip mask affects at most half of them.
        """
        widths = _split_evenly(self.width, max(2 * self.radius, 1))
        block_masks = [
            ((1 << width) - 1) << sum(widths[:k]) for k, width in enumerate(widths)
        ]
        fixed_masks = [
            self.mask ^ sum(free) for free in combinations(block_masks, self.radius)
        ]
        flips_by_fixed: dict[int, list[int]] = {}
        for flip in self.ball():
            fixed = next(mask for mask in fixed_masks if not mask & flip)
            flips_by_fixed.setdefault(fixed << self.shift, []).append(
                flip << self.shift
            )
        key_mask = self.mask << self.shift
        return [
            Sector(key_mask, fixed, tuple(flips))
            for fixed, flips in flips_by_fixed.items()
        ]


def build_segments(max_distance: int, num_segments: int) -> list[Segment]:
    """Build segments whose Hamming balls together cover every fingerprint within `max_distance`.

    A fingerprint is missed only if it differs in at least `radius + 1` bits in every segment, so
    the radii are the smallest for which these thresholds sum to `max_distance + 1`.
    """
    if (
        not 2 <= num_segments <= FINGERPRINT_BITS
        or not 0 <= max_distance <= FINGERPRINT_BITS
    ):
        raise ValueError("expected 2 to 64 segments and a distance of 0 to 64 bits")
    widths = _split_evenly(FINGERPRINT_BITS, num_segments)
    thresholds = _split_evenly(max_distance + 1, num_segments)
    return [
        Segment(sum(widths[:k]), widths[k], thresholds[k] - 1)
        for k in range(num_segments)
        if thresholds[k]
    ]


def unpack_bits(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        hashes.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def majority_fingerprint(
    bit_counts: np.ndarray, num_hashes: np.ndarray | int
) -> np.ndarray:
    """Build a fingerprint from each row of 64 counts, keeping bits set in over half the hashes."""
    bits = np.packbits(
        2 * bit_counts > np.reshape(num_hashes, (-1, 1)), axis=1, bitorder="little"
    )
    return bits.view("<u8")[:, 0]


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [total // num_parts + (k < total % num_parts) for k in range(num_parts)]
