"""Elias-Fano encoded sequences and tries (Pibiri and Venturini, 2017) with vectorized lookups."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from riskloom.llm.arrays import sizes_to_offsets, find_run_offsets

# Select lookup table: for each byte value, the positions of its set bits in order, then its unset bits.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)
_HEADER_BYTES = 24


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty ascending sequence in about 2 + log2(max / count) bits per value.

    The low bits of each value are bit-packed. The high bits are unary coded: each bucket starts
    with a 0 bit, followed by a 1 bit for every value in that bucket.
    """
    width = max(int(values[-1]) // len(values), 1).bit_length() - 1
    low_bits = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=width,
        bitorder="little",
    )
    high_bits = np.zeros(len(values) + (int(values[-1]) >> width) + 3, bool)
    high_bits[(values >> width) + np.arange(1, len(values) + 1)] = True
    high_bits, low_bits = (
        np.packbits(bits, bitorder="little").tobytes() for bits in (high_bits, low_bits)
    )
    return (
        np.array([len(values), width, len(high_bits)], "<i8").tobytes()
        + high_bits
        + low_bits
        + bytes(8)
    )


class EliasFano:
    """Zero-copy reader for a sequence serialized by ``encode``."""

    def __init__(self, buffer):
        self.size, self._width, high_bytes = np.frombuffer(buffer, "<i8", 3).tolist()
        self._highs = np.frombuffer(buffer, np.uint8, high_bytes, _HEADER_BYTES)
        low_offset = _HEADER_BYTES + high_bytes
        self._lows = np.ndarray(
            len(buffer) - low_offset - 7, "<i8", buffer, low_offset, (1,)
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self._highs))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(~self._highs))

    def _low(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self._width
        return (
            self._lows[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._width) - 1
        )

    def _others_before(
        self, ranks: np.ndarray, prefix_counts: np.ndarray, xor_mask: int
    ) -> np.ndarray:
        """Count the zeros before the 1 bit of each rank, or the ones before the 0 bit if ``xor_mask`` is 255."""
        byte_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        return (
            8 * byte_idx
            + _SET_BIT_POSITIONS[
                self._highs[byte_idx] ^ xor_mask, ranks - prefix_counts[byte_idx]
            ]
            - ranks
        )

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return self._others_before(
            places, self._ones_before, 0
        ) - 1 << self._width | self._low(places)

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        buckets = np.minimum(targets >> self._width, self._zeros_before[-1] - 2)
        left, bucket_ends = (
            self._others_before(ranks, self._zeros_before, 255)
            for ranks in (buckets, buckets + 1)
        )
        low_bits = targets & (1 << self._width) - 1
        right = bucket_ends.copy()
        active = np.flatnonzero(left < right)
        while len(active):
            mid = left[active] + right[active] >> 1
            is_below = self._low(mid) < low_bits[active]
            left[active[is_below]], right[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            active = active[left[active] < right[active]]
        return left, (left < bucket_ends) & (self._low(left) == low_bits)


def encode_level(
    pointers: np.ndarray, words: np.ndarray, codes: np.ndarray
) -> list[bytes]:
    """Encode a trie level in which the children of parent i are ``words[pointers[i]:pointers[i + 1]]``.

    Each parent's word ids must be positive and ascending. They are offset by the last encoded value
    of the previous parent, so the whole level is monotonic.
    """
    bases = sizes_to_offsets(words[pointers[1:] - 1])[:-1]
    return [
        encode(pointers),
        encode(words + np.repeat(bases, np.diff(pointers))),
        codes.astype(np.uint8).tobytes(),
    ]


class TrieLevel:
    """Zero-copy reader for a level serialized by ``encode_level``. ``codes`` holds one byte per node."""

    def __init__(self, buffers: Sequence):
        self._pointers, self._words = map(EliasFano, buffers[:2])
        self.codes = np.frombuffer(buffers[2], np.uint8)

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or -1 if there is none or the parent is -1."""
        nodes = np.full(len(words), -1)
        valid_idx = np.flatnonzero((parents >= 0) & (words > 0))
        run_offsets = find_run_offsets(parents[valid_idx])
        run_parents = parents[valid_idx[run_offsets[:-1]]]
        starts = self._pointers[run_parents]
        ends = self._pointers[run_parents + 1]
        bases = np.where(starts > 0, self._words[np.maximum(starts - 1, 0)], 0)
        positions, is_match = self._words.successors(
            np.repeat(bases, np.diff(run_offsets)) + words[valid_idx]
        )
        nodes[valid_idx] = np.where(
            is_match & (positions < np.repeat(ends, np.diff(run_offsets))),
            positions,
            -1,
        )
        return nodes
