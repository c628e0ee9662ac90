"""Lossless tokenization of arbitrary text with a published byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from hemwise.llm.kernels.segments import to_list_array, expand_segments, from_list_array
from hemwise.llm.kernels.words import Texts, byte_class

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization regex these vocabularies use to split text before applying BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPACE = byte_class(rb" ")
_LINE_FEED = byte_class(rb"\n")
_LETTER = byte_class(rb"[A-Za-z]")
_SURELY_NO_LETTER = byte_class(rb"[^A-Za-z\x80-\xFF]")
# No whitespace character starts with any of these bytes.
_NON_SPACE_START_BYTES = byte_class(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
# This string contains a split point, so it can never occur inside a piece.
_PIECE_SEPARATOR = "\x00 !"
# Cap the piece size: the regex engine overflows its stack on a run of a million spaces.
_MAX_PIECE_BYTES = 2**16


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a BPE rank file. Serialized with tasks, so executors do not need the file."""

    ranks: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a ``.tiktoken`` file, by default the multilingual one in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )


class Tokenizer:
    """A per-task BPE tokenizer.

    ``markers`` are special tokens. Their ids follow the vocabulary's and are never produced by
    encoding input text.
    """

    def __init__(self, vocabulary: Vocabulary, markers: Sequence[str] = ()):
        entries = map(bytes.split, vocabulary.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        next_id = max(ranks.values()) + 1
        special_tokens = {
            marker: i for i, marker in enumerate([*markers, _PIECE_SEPARATOR], next_id)
        }
        self.marker_ids = {marker: special_tokens[marker] for marker in markers}
        self._encoding = tiktoken.Encoding(
            "bytes",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a flat array of token ids and per-text offsets, treating nulls as empty.

        Texts are pre-split into words and punctuation, and each distinct piece is encoded once.
        """
        batch = Texts.of(texts)
        split_points = _split_long_pieces(batch, _find_split_points(batch))
        buffers = [None, pa.py_buffer(split_points), pa.py_buffer(batch.data)]
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(split_points) - 1, buffers
        )
        dict_array = pieces.dictionary_encode()
        tokens, offsets = from_list_array(
            self._encode_each(dict_array.dictionary).take(dict_array.indices)
        )
        return tokens, offsets[np.searchsorted(split_points, batch.offsets)]

    def decode(self, token_ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""
        return self._encoding.decode(token_ids.tolist())

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        joined = _PIECE_SEPARATOR.join([*pieces.to_numpy(zero_copy_only=False), ""])
        tokens = self._encoding.encode_to_numpy(
            joined, allowed_special={_PIECE_SEPARATOR}, disallowed_special=()
        )
        separator_idx = np.flatnonzero(tokens == self._encoding.max_token_value)
        offsets = np.append(0, separator_idx - np.arange(len(separator_idx)))
        return to_list_array(np.delete(tokens, separator_idx).view(np.int32), offsets)


def _find_split_points(batch: Texts) -> np.ndarray:
    """Find offsets where ``SPLIT_PATTERN`` always splits and both sides tokenize independently."""
    is_split = np.zeros(len(batch.data) + 1, bool)
    next_is_non_space = batch.marks(_NON_SPACE_START_BYTES)[1:]
    is_last_line_feed = batch.marks(_LINE_FEED)[:-1] & next_is_non_space
    is_split[:-2] = is_last_line_feed | (batch.marks(_SPACE)[:-1] & next_is_non_space)
    is_last_letter = batch.marks(_LETTER)[:-1] & batch.marks(_SURELY_NO_LETTER)[1:]
    is_split[1:-1] |= is_last_line_feed | is_last_letter
    is_split[batch.offsets] = True
    return np.flatnonzero(is_split)


def _split_long_pieces(batch: Texts, split_points: np.ndarray) -> np.ndarray:
    """Add split points at UTF-8 character boundaries to break up oversized pieces."""
    piece_idx, split_idx = expand_segments(
        (np.diff(split_points) - 1) // _MAX_PIECE_BYTES
    )
    extra_points = split_points[piece_idx] + (split_idx + 1) * _MAX_PIECE_BYTES
    while (
        is_continuation := np.frombuffer(batch.data, np.uint8)[extra_points] >> 6
        == 0b10
    ).any():
        extra_points -= is_continuation
    return np.insert(split_points, piece_idx + 1, extra_points)
