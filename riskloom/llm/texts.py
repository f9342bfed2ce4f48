"""Vectorized tokenization, line splitting and hashing for a batch of texts stored in one byte buffer."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from riskloom.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, mix64, ragged_indices


def byte_table(func: Callable[[bytes], int]) -> bytes:
    """Build a lookup table for ``Texts.classify`` by applying ``func`` to every byte value."""
    return bytes(func(bytes([code])) for code in range(256))


NOT_SPACE = byte_table(lambda byte: not byte.isspace())
LETTER_OR_DIGIT = byte_table(lambda byte: byte.isalnum() or not byte.isascii())
NORMALIZE_WORDS = byte_table(
    lambda byte: ord(byte.lower() if LETTER_OR_DIGIT[ord(byte)] else " ")
)
UTF8_CONTINUATION = byte_table(lambda byte: b"\x80" <= byte <= b"\xbf")

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges in a batch. The spans of text i are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first span index of each sliding window of ``size`` spans within a text."""
        rows, positions = ragged_indices(np.maximum(self.counts - size + 1, 0))
        return rows, self.bounds[rows] + positions


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Each is followed by a newline, so no word or line crosses a text boundary."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column, treating nulls as empty texts."""
        values = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return cls(
            b"\n".join([*values, b""]),
            sizes_to_offsets([len(value) + 1 for value in values]),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return self.slices(self.bounds[:-1], self.bounds[1:] - 1)

    @property
    def data(self) -> np.ndarray:
        """The buffer as a ``uint8`` array."""
        return np.frombuffer(self.raw, np.uint8)

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.bounds) - 1

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the bytes of each range."""
        return (
            self.raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.bounds)

    def classify(self, table: bytes) -> np.ndarray:
        """Map every byte through the lookup table."""
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Group ascending byte ranges by the text that contains them."""
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self, table: bytes = NOT_SPACE) -> Spans:
        """Tokenize into maximal runs of the bytes that ``table`` flags as word characters."""
        edges = np.flatnonzero(np.diff(self.classify(table).view(bool), prepend=False))
        return self.spans(edges[::2].copy(), edges[1::2].copy())

    def lines(self) -> Spans:
        """Split on newlines. An empty text has one empty line."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return self.spans(np.concatenate([[0], ends + 1])[:-1], ends)

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each offset as a little-endian integer."""
        return np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each range. Hashing is vectorized for short ranges, including nearly all words."""
        octets, sizes = self.octets(), ends - starts
        result = mix64(
            (octets[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.astype(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in (8, 16):
            remaining = sizes[pending] - offset
            result[pending] = mix64(
                result[pending]
                ^ (
                    octets[starts[pending] + offset]
                    & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        fallback_hashes = map(
            xxhash.xxh3_64_intdigest, self.slices(starts[pending], ends[pending])
        )
        result[pending] = np.fromiter(fallback_hashes, np.uint64, len(pending))
        return result

    def hashed_words(self) -> tuple[Spans, np.ndarray]:
        """Return the whitespace-delimited words and their hashes."""
        words = self.words()
        return words, self.hashes(words.starts, words.ends)

    def code_points(self, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Convert span starts and ends to code point offsets within their own texts."""
        continuation_offsets = np.flatnonzero(
            self.classify(UTF8_CONTINUATION).view(bool)
        )
        byte_offsets = np.stack(
            [np.repeat(self.bounds[:-1], spans.counts), spans.starts, spans.ends]
        )
        text_offsets, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return starts - text_offsets, ends - text_offsets

    def without(self, spans: Spans) -> pa.Array:
        """Remove disjoint spans from each text and return the remainder as a binary column."""
        starts = np.insert(spans.ends, spans.bounds[:-1], self.bounds[:-1])
        ends = np.insert(spans.starts, spans.bounds[1:], self.bounds[1:] - 1)
        parts = list(self.slices(starts, ends))
        offsets = sizes_to_offsets(spans.counts + 1).tolist()
        return pa.array(
            [b"".join(parts[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.binary(),
        )
