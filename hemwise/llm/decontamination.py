"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are normalized to 64-bit word hashes after ASCII lowercasing. The automaton holds every word
n-gram (window) of every benchmark item, so a single scan of a document finds all matches without
shuffling any documents.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.llm.batches import (
    to_struct_array,
    text_udf,
    valid_text,
    with_struct_fields,
)
from hemwise.llm.kernels.automaton import Automaton
from hemwise.llm.kernels.segments import (
    to_list_array,
    expand_segments,
    owners,
    segment_sums,
)
from hemwise.llm.kernels.words import LETTER_OR_DIGIT, Texts, WordSpans, find_runs
from hemwise.sources.scratch import LoopState, materialize_with_metrics

_SPANS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"
)
_SCAN_RESULT_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: {_SPANS_SCHEMA}>"


class _WindowIndex(NamedTuple):
    """Maps the windows' sorted accepting ``states`` to ``items``, which are indices into ``ids``."""

    states: np.ndarray
    items: np.ndarray
    ids: np.ndarray

    def item_ids(self, states: np.ndarray) -> np.ndarray:
        """Return the ids of the items that match any of ``states``, ignoring duplicate states."""
        distinct_states = np.unique(states)
        starts, ends = (
            self.states.searchsorted(distinct_states, side)
            for side in ("left", "right")
        )
        window_indices, positions = expand_segments(ends - starts)
        return self.ids[np.unique(self.items[starts[window_indices] + positions])]


def find_contamination(
    rows: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = 8_000_000,
) -> DataFrame:
    """Add columns describing each text's benchmark overlap, replacing any with the same names.

    A word is a run of letters, digits and non-ASCII characters. Each of an item's ``item_texts``,
    such as its question and its answer, is split into sliding windows of ``window_words`` words.
    A shorter text forms a single window. A word is matched if it lies in an occurrence of a window.

    ``n_words`` and ``n_hit`` count total and matched words, ``contaminated`` flags any match, and
    ``item_ids`` lists the matched items as sorted strings. ``spans`` gives each run of matched
    words as a zero-based, half-open range, both in code points of the original text and in words.

    All rows, including duplicates, are kept and scanned in full. Null and empty texts have no
    words, and an empty benchmark matches nothing. Duplicate items are listed once. Items with a
    null id still match but are not listed.

    An automaton needs about 20 bytes per byte of prose. A benchmark larger than ``automaton_bytes``
    is partitioned across several automata, which takes one scan each and gives the same result.
    """
    if window_words < 1:
        raise ValueError(f"A window has at least one word, not {window_words}.")
    spark = rows.sparkSession
    partitions = _partition_benchmark(benchmark, item_id, item_texts, automaton_bytes)
    prior_matches = F.array().cast("array<string>"), F.array().cast(_SPANS_SCHEMA)
    state = LoopState()
    for partition_index, items in enumerate(partitions):
        if partition_index:
            rows = state.advance(rows)
            prior_matches = ("item_ids", "spans")
        # Broadcast plain tuples so that workers without this package can deserialize the arrays.
        arrays = list(map(tuple, _build_index(items.toArrow(), window_words)))
        scan_udf = text_udf(
            partial(_scan_texts, spark.sparkContext.broadcast(arrays)),
            _SCAN_RESULT_SCHEMA,
        )
        rows = with_struct_fields(rows, scan_udf(valid_text(text), *prior_matches))
    return rows.withColumn("contaminated", F.col("n_hit") > 0)


def _partition_benchmark(
    benchmark: DataFrame, item_id: str, item_texts: Sequence[str], max_bytes: int
) -> list[DataFrame]:
    """Hash-partition the distinct ``(item_id, text)`` pairs into parts of about ``max_bytes``."""
    pairs = benchmark.select(
        valid_text(item_id).alias("item_id"),
        F.explode(F.array(*map(valid_text, item_texts))).alias("text"),
    )
    items, metrics = materialize_with_metrics(
        pairs.distinct(), size=F.sum(F.octet_length("text"))
    )
    num_partitions = math.ceil((metrics["size"] or 1) / max_bytes)
    partition_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions))
    return [
        items.where((partition_id == i) & (F.col("text") != ""))
        for i in range(num_partitions)
    ]


def _build_index(items: pa.Table, window_words: int) -> tuple[Automaton, _WindowIndex]:
    """Build an automaton over the items' windows and a reverse index from its states to items."""
    text = Texts.of(items["text"].combine_chunks()).lower()
    words = text.words(LETTER_OR_DIGIT)
    word_counts = np.diff(words.offsets)
    item_indices, positions = expand_segments(
        np.maximum(word_counts - window_words + 1, word_counts > 0)
    )
    starts = words.offsets[item_indices] + positions
    lengths = np.minimum(word_counts[item_indices], window_words)
    automaton, states = Automaton.of(text.hashes(words), starts, lengths)
    by_state = np.array([states, item_indices], np.int32).take(
        np.argsort(states), axis=1
    )
    return automaton, _WindowIndex(*by_state, items["item_id"].to_numpy())


def _scan_texts(
    index: Broadcast, texts: pa.Array, item_ids: pa.Array, spans: pa.Array
) -> pa.StructArray:
    """Find each text's matches and merge them with the ``item_ids`` and ``spans`` of prior scans."""
    automaton = Automaton(*index.value[0])
    windows = _WindowIndex(*index.value[1])
    text = Texts.of(texts).lower()
    words = text.words(LETTER_OR_DIGIT)
    starts, ends, states = automaton.matches(text.hashes(words), words.offsets)

    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(words.starts) + 1)
        for bounds in (starts, ends)
    )
    is_matched = np.cumsum(start_counts - end_counts)[:-1] > 0
    for offset, prior_spans in zip(words.offsets, spans.to_pylist(), strict=False):
        for span in prior_spans:
            is_matched[offset + span["first_word"] : offset + span["end_word"]] = True

    states_per_text = np.split(states, ends.searchsorted(words.offsets[1:-1], "right"))
    merged_ids = [
        (
            sorted({*prior_ids, *windows.item_ids(text_states)} - {None})
            if len(text_states)
            else prior_ids
        )
        for prior_ids, text_states in zip(
            item_ids.to_pylist(), states_per_text, strict=True
        )
    ]
    return to_struct_array(
        n_words=np.diff(words.offsets),
        n_hit=segment_sums(is_matched, words.offsets),
        item_ids=pa.array(merged_ids, pa.list_(pa.string())),
        spans=_build_match_spans(text, words, find_runs(is_matched, words.offsets)),
    )


def _build_match_spans(
    text: Texts, words: WordSpans, matches: WordSpans
) -> pa.ListArray:
    text_indices = owners(matches.offsets)
    spans = to_struct_array(
        start=text.code_points(text_indices, words.starts[matches.starts]),
        end=text.code_points(text_indices, words.ends[matches.ends - 1]),
        first_word=matches.starts - words.offsets[text_indices],
        end_word=matches.ends - words.offsets[text_indices],
    )
    return to_list_array(spans, matches.offsets)
