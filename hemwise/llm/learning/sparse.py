"""Sparse feature matrices and hashed term frequencies."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hemwise.llm.batches import to_struct_array
from hemwise.llm.kernels.segments import (
    to_list_array,
    expand_segments,
    from_list_array,
    counts_to_offsets,
    segment_value_counts,
)
from hemwise.llm.kernels.words import Texts, WordSpans

SPARSE_ROW_SCHEMA = "struct<columns: array<int>, values: array<float>>"


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix: non-zero ``values``, ``columns`` and row ``offsets``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> "SparseRows":
        """Build sparse rows from the output of :meth:`to_arrow`."""
        columns, offsets = from_list_array(rows.field("columns"))
        return cls(columns, from_list_array(rows.field("values"))[0], offsets)

    def to_arrow(self) -> pa.StructArray:
        """Convert the rows to an Arrow array matching ``SPARSE_ROW_SCHEMA``."""
        return to_struct_array(
            columns=to_list_array(self.columns.astype(np.int32), self.offsets),
            values=to_list_array(self.values.astype(np.float32), self.offsets),
        )

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        counts = self.offsets[row_indices + 1] - self.offsets[row_indices]
        output_rows, positions = expand_segments(counts)
        value_indices = self.offsets[row_indices][output_rows] + positions
        return SparseRows(
            self.columns[value_indices],
            self.values[value_indices],
            counts_to_offsets(counts),
        )

    def beside(self, columns: np.ndarray, values: np.ndarray) -> "SparseRows":
        """Return a copy with each row extended by the matching row of ``columns`` and ``values``."""
        width = values.shape[1]
        insert_indices = np.repeat(self.offsets[1:], width)
        return SparseRows(
            np.insert(
                self.columns,
                insert_indices,
                np.broadcast_to(columns, values.shape).ravel(),
            ),
            np.insert(self.values, insert_indices, values.ravel()),
            self.offsets + width * np.arange(len(self.offsets)),
        )


def hashed_term_frequencies(text: Texts, words: WordSpans, buckets: int) -> SparseRows:
    """Compute each text's relative term frequency per hash bucket, ignoring ASCII case."""
    bucket_ids = (text.lower().hashes(words) % np.uint64(buckets)).astype(np.int32)
    columns, counts, offsets = segment_value_counts(bucket_ids, words.offsets)
    total_words = np.repeat(np.diff(words.offsets), np.diff(offsets))
    return SparseRows(columns, (counts / total_words).astype(np.float32), offsets)
