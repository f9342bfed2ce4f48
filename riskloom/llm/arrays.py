"""NumPy helpers for ragged arrays: variable-length rows concatenated into one flat array.

``offsets`` always has one more entry than there are rows: row i is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers with well-distributed bits, from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def window_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    window_size: int,
    multiplier: np.uint64 = GOLDEN_RATIO_64,
) -> np.ndarray:
    """Combine ``window_size`` consecutive hashes into one hash for each start index."""
    result = np.zeros(len(starts), np.uint64)
    for offset in range(window_size):
        result *= multiplier
        result += hashes[offset:][starts]
    return mix64(result)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row sizes."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(sizes)[row_indices],
    )


def indices_by_position(offsets: np.ndarray) -> list[np.ndarray]:
    """Group element indices by position within the row, longest rows first, to vectorize across rows."""
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    active_row_counts = np.searchsorted(
        -lengths, -np.arange(max(lengths.max(initial=0), 1))
    )
    return [
        starts[:count] + position
        for position, count in enumerate(active_row_counts.tolist())
    ]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    return np.cumsum(np.concatenate([np.zeros(1, values.dtype), values]))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows."""
    non_empty = np.diff(offsets) > 0
    sums = np.add.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros(len(non_empty), sums.dtype)
    result[non_empty] = sums
    return result


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, touching: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping half-open intervals. Adjacent intervals are also merged if ``touching``."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= max_ends[:-1] + touching
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten an Arrow list array into parent row indices and values. Null lists are treated as empty."""
    sizes = list_array.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(list_array)), sizes), list_array.flatten()
