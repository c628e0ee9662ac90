"""Tests that check benchmark contamination detection against a brute-force n-gram search."""

import re
from itertools import chain
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hemwise.llm.decontamination import find_contamination
from hemwise.llm.kernels.automaton import Automaton
from hemwise.llm.kernels.segments import counts_to_offsets
from hemwise.sources.tables import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    create_documents_df,
    collect_by_doc_id,
    generate_text,
)
from tests.support import get_physical_plan


def create_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(content)) for item_id, content in items
    ):
        size = min(len(item_words), 10)
        windows = [
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        ]
        for start in (i for i in range(len(words)) if words[i : i + size] in windows):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


def flatten_segments(segments):
    return np.array([*chain(*segments)], np.uint64), counts_to_offsets(
        list(map(len, segments))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=7), max_size=12),
    st.lists(st.lists(st.integers(0, 3)), max_size=4),
    st.integers(1, 30),
)
def test_automaton_finds_nested_and_overlapping_patterns(patterns, texts, repeats):
    texts = [text * repeats for text in [*texts, [*chain(*patterns)]]]
    symbols, pattern_offsets = flatten_segments(patterns)
    automaton, final_states = Automaton.of(
        symbols, pattern_offsets[:-1], np.diff(pattern_offsets)
    )
    words, offsets = flatten_segments(texts)
    expected = {
        (offset + i, offset + i + len(pattern), final_state)
        for offset, text in zip(offsets, texts, strict=False)
        for pattern, final_state in zip(patterns, final_states, strict=True)
        for i in range(len(text))
        if text[i : i + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.matches(words, offsets), strict=True)) == sorted(
        expected
    )


@pytest.mark.parametrize("automaton_bytes", [500_000, 600])
def test_hits_match_brute_force_search(spark, automaton_bytes):
    rng = Random(1)
    items = [
        (item_id, generate_text(rng, size))
        for item_id, size in enumerate([3, 9, 10, 11, 12, 25] * 2)
    ]
    items += [
        items[0],
        (30, items[5][1]),
        (31, "ÄB c"),
        (None, "no id"),
        (32, None),
        (33, "?"),
    ]
    texts = [None, "", "äb c", "Äb-C", "no id", "no", "id", "piano idea"]
    for _ in range(150):
        passages = [
            rng.choice(items[:12])[1].split()[rng.randrange(3) :] for _ in range(2)
        ]
        words = [
            *passages[0],
            *generate_text(rng, rng.randrange(3)).split(),
            *passages[1][:11],
        ]
        texts.append(rng.choice([" ", ",\n", "_"]).join(words).title())
    tables = create_documents_df(spark, texts).coalesce(1), create_benchmark_df(
        spark, items
    )
    result_df = find_contamination(*tables, automaton_bytes=automaton_bytes)
    expected = [brute_force_contamination(text, items) for text in texts]
    assert (
        collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )


def test_spans_index_into_original_text(spark):
    text = "😀é -- WHAT is\n2+2?! Nobody knows. (It is: four)"
    item = "q1", "What is 2 + 2?", "it is four"
    benchmark_df = create_local_df(
        spark, [item], "id string, question string, answer string"
    )
    options = {"item_id": "id", "item_texts": ["question", "answer"]}
    result = find_contamination(
        create_documents_df(spark, [text]), benchmark_df, **options
    ).first()
    assert [text[start:end] for start, end, _, _ in result.spans] == [
        "WHAT is\n2+2",
        "It is: four",
    ]
    assert [(span.first_word, span.end_word) for span in result.spans] == [
        (1, 5),
        (7, 10),
    ]
    assert result.item_ids == ["q1"]


def test_finds_passage_at_end_of_long_text_without_shuffle(spark):
    docs_df = create_documents_df(spark, [f"{LONG_TEXT} last three words", LONG_TEXT])
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, [(1, "last three words")])
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_by_doc_id(result_df, "n_words", "n_hit") == [
        (200_003, 3),
        (200_000, 0),
    ]


def test_multi_megabyte_benchmark_uses_single_scan(spark):
    rng = Random(2)
    items = [(item_id, generate_text(rng, 60)) for item_id in range(5_000)]
    docs_df = create_documents_df(
        spark, [items[0][1], generate_text(rng, 60), f"so {items[-1][1]} {items[7][1]}"]
    )
    result_df = find_contamination(docs_df, create_benchmark_df(spark, items))
    assert "parquet" not in get_physical_plan(result_df)
    assert collect_by_doc_id(result_df, "n_hit", "item_ids") == [
        (60, ["0"]),
        (0, []),
        (120, ["4999", "7"]),
    ]


def test_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="at least one word"):
        find_contamination(
            create_documents_df(spark, ["a"]),
            create_benchmark_df(spark, []),
            window_words=0,
        )


def test_empty_benchmark_yields_no_hits(spark):
    result_df = find_contamination(
        create_documents_df(spark, ["a b"]), create_benchmark_df(spark, [])
    )
    assert collect_by_doc_id(result_df, "n_words", "contaminated", "spans") == [
        (2, False, [])
    ]
