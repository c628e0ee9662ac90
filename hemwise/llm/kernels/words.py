"""Vectorized word splitting and 64-bit hashing over batches of UTF-8 texts."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hemwise.llm.kernels.segments import (
    expand_segments,
    counts_to_offsets,
    segment_sums,
)

# Constants from the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table flagging the bytes that match a regex such as ``[a-z]``."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# All non-ASCII characters are treated as letters.
LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_UTF8_CONTINUATION = byte_class(rb"[\x80-\xBF]")


class WordSpans(NamedTuple):
    """Byte ranges in :class:`Texts`, and the ``offsets`` at which each text's ranges begin."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """A batch of texts stored as concatenated UTF-8 bytes, with the byte offset of each text."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary array, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        return cls(
            bytes(data[offsets[0] : offsets[-1]]) if data else b"", offsets - offsets[0]
        )

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving offsets unchanged."""
        return self._replace(data=self.data.lower())

    def marks(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def words(self, byte_table: bytes) -> WordSpans:
        """Find the maximal runs of bytes from a :func:`byte_class` within each text."""
        return find_runs(self.marks(byte_table), self.offsets)

    def hashes(self, words: WordSpans) -> np.ndarray:
        """Hash all bytes of each word, processing them in 8-byte blocks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = words.ends - words.starts
        block_counts = (lengths + 7) >> 3
        word_idx, block_idx = expand_segments(block_counts)
        block_starts = words.starts[word_idx] + 8 * block_idx
        excess_bits = 8 * np.maximum(block_starts + 8 - words.ends[word_idx], 0)
        blocks = uint64_view[block_starts] << excess_bits.view(np.uint64)
        sums = segment_sums(
            mix64(blocks + _GAMMA * block_idx.view(np.uint64)),
            counts_to_offsets(block_counts),
        )
        return mix64(sums + lengths.view(np.uint64))

    def code_points(self, text_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets relative to the start of each text."""
        continuations = np.flatnonzero(self.marks(_UTF8_CONTINUATION))
        starts = self.offsets[text_idx]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Find the maximal runs of true values within each segment of a boolean array."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, step: int = 1
) -> np.ndarray:
    """Hash the n-gram of ``length`` words at each of ``starts``, truncated before ``ends``."""
    ngram_hashes = np.zeros(len(starts), np.uint64)
    padded = np.append(hashes, np.uint64(0))
    for word_idx in (starts + step * i for i in range(length)):
        ngram_hashes = (
            ngram_hashes * _GAMMA + padded[np.where(word_idx < ends, word_idx, -1)]
        )
    return mix64(ngram_hashes)
