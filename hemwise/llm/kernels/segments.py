"""Operations on segmented flat arrays. Segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_segments(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment lengths into each value's segment index and position within the segment."""
    offsets = counts_to_offsets(counts)
    segment_idx = owners(offsets)
    return segment_idx, np.arange(offsets[-1]) - offsets[segment_idx]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=0)
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def segment_value_counts(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values, their counts, and the new segment offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def chunk_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous chunks that exceed ``budget`` by at most the last item's cost."""
    cost_offsets = counts_to_offsets(costs)[:-1]
    starts = np.flatnonzero(np.diff(cost_offsets // budget, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(costs)]))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert values and offsets to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list array to values and offsets, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(lengths)
