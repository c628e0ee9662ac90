"""Tests that check the vectorized kernels against row-by-row Python reference implementations."""

import base64
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hemwise.llm.batches import split_batches_by_key
from hemwise.llm.kernels.segments import (
    counts_to_offsets,
    owners,
    chunk_by_cost,
    segment_sums,
    segment_value_counts,
)
from hemwise.llm.kernels.tokenizer import SPLIT_PATTERN, Tokenizer
from hemwise.llm.kernels.words import NOT_WHITE_SPACE, Texts

CHARACTERS = "abs' \n\t\x00\u00a0\u2003\u3000é😀7.!"
TEXTS = st.lists(st.none() | st.text(CHARACTERS, max_size=40), max_size=6)
SEGMENTS = st.lists(st.lists(st.integers(0, 5), max_size=8), max_size=6)


def flatten_segments(segments):
    return np.array(sum(segments, []), np.int64), counts_to_offsets(
        list(map(len, segments))
    )


def split_by_offsets(values, offsets):
    return [
        values[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]


@settings(deadline=None)
@given(TEXTS)
def test_word_spans_map_to_code_point_offsets(texts):
    batch = Texts.of(pa.array(["skipped", *texts], pa.string())[1:])
    words = batch.words(NOT_WHITE_SPACE)
    spans = batch.code_points(
        owners(words.offsets), np.stack([words.starts, words.ends])
    ).T
    assert split_by_offsets(spans, words.offsets) == [
        [list(match.span()) for match in re.finditer(r"[^ \t-\r]+", text or "")]
        for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text("a\x00é", min_size=1, max_size=20), min_size=1, max_size=30))
def test_hashes_are_equal_iff_words_are_equal(words):
    batch = Texts.of(pa.array([" ".join(words)]))
    hashes = batch.hashes(batch.words(NOT_WHITE_SPACE))
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@settings(deadline=None)
@given(SEGMENTS)
def test_segment_sums_and_value_counts_match_reference(segments):
    assert segment_sums(*flatten_segments(segments)).tolist() == list(
        map(sum, segments)
    )
    values, counts, offsets = segment_value_counts(*flatten_segments(segments))
    actual = split_by_offsets(np.column_stack([values, counts]), offsets)
    assert actual == [
        sorted(map(list, Counter(segment).items())) for segment in segments
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), max_size=20))
def test_chunks_cover_all_items_within_cost_budget(costs):
    chunks = [
        costs[chunk_slice]
        for chunk_slice in chunk_by_cost(np.array(costs, np.int64), 10)
    ]
    assert sum(chunks, []) == costs
    assert all(chunk and sum(chunk[:-1]) < 10 for chunk in chunks)


@settings(deadline=None)
@given(st.lists(st.integers(-2, 3), max_size=20), st.integers(1, 5))
def test_groups_are_merged_across_batch_boundaries(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [
        group["key"].to_pylist() for group in split_batches_by_key(batches, "key")
    ]
    assert groups == [[key] * count for key, count in sorted(Counter(keys).items())]


@pytest.fixture(scope="module")
def encoders(vocabulary):
    entries = map(bytes.split, vocabulary.ranks.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Tokenizer(vocabulary, ["<end>"]), reference


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    tokenizer, reference = encoders
    texts = [*texts, "a <end> b\x00 !"]
    encoded = split_by_offsets(*tokenizer.encode(pa.array(texts)))
    assert encoded == [reference.encode_ordinary(text or "") for text in texts]
    assert [tokenizer.decode(np.array(ids)) for ids in encoded] == [
        text or "" for text in texts
    ]


@pytest.mark.parametrize("character", " \u3000😀")
def test_long_single_character_run_round_trips(encoders, character):
    tokenizer = encoders[0]
    text = f"x{character * 1_200_000}"
    assert tokenizer.decode(tokenizer.encode(pa.array([text]))[0]) == text
