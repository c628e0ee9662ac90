"""Detect out-of-distribution languages by character n-gram coverage.

A closed-set classifier assigns all probability to its known classes, so it cannot reject an unknown
language. This module measures the fraction of a text's n-grams that occur in the labelled texts and
compares it with the coverage of held-out texts in the same language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.llm.batches import iter_text_chunks, text_udf, valid_text
from hemwise.llm.kernels.segments import (
    expand_segments,
    counts_to_offsets,
    segment_sums,
)
from hemwise.llm.kernels.words import LETTER_OR_DIGIT, Texts
from hemwise.llm.language import sample_windows
from hemwise.llm.learning.sampling import hash_uniform

_WINDOW_BYTES = 128
_HOLDOUT_FRACTION = 0.2
# Fraction of a language's own windows allowed to fall below its coverage threshold.
_FALSE_REJECTION_RATE = 0.01
# Non-ASCII symbols and tokens containing a digit are language-neutral.
_NEUTRAL_PATTERN = r"[^\p{L}\p{M}\x00-\x7f]+|[a-z]*[0-9][a-z0-9]*"


@dataclass(frozen=True)
class SpellingModel:
    """An n-gram vocabulary (``sequences``) and per-language coverage thresholds (``floors``)."""

    sequences: pa.Array
    floors: dict[str, float]

    def familiar_shares(self, texts: pa.Array, languages: pa.Array) -> pa.Array:
        """Return the fraction of each text's letters in windows with sufficient n-gram coverage."""
        coverage, sizes, offsets = _stretches(texts, self.sequences)
        thresholds = np.array(
            [self.floors.get(language, 0.0) for language in languages.to_pylist()]
        )
        # Hoeffding's bound: shorter windows need a wider margin for sampling error.
        margin = np.sqrt(-np.log(_FALSE_REJECTION_RATE) / (2 * sizes))
        text_idx = expand_segments(np.diff(offsets))[0]
        is_foreign = coverage + margin < thresholds[text_idx]
        # A foreign window next to a familiar one may mix languages, so credit its known n-grams.
        transitions = np.flatnonzero((np.diff(text_idx) == 0) & np.diff(is_foreign))
        is_mixed = np.isin(np.arange(len(sizes)), [transitions, transitions + 1])
        foreign_counts = sizes * is_foreign * (1 - coverage * is_mixed)
        totals = np.maximum(segment_sums(sizes, offsets), 1)
        return pa.array(1 - segment_sums(foreign_counts, offsets) / totals)


def fit_spelling_model(
    labelled: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    max_windows_per_language: int = 8_000,
) -> SpellingModel:
    """Build the n-gram vocabulary from sampled windows and calibrate thresholds on a holdout split.

    Duplicate texts share a split. A language with too few texts for both splits has no threshold.
    """
    content = F.encode(valid_text(text), "UTF-8").alias("content")
    examples = labelled.select(valid_text(label).alias("language"), content)
    # Salt the split hash, because window sampling already uses the unsalted text hash.
    is_held_out = hash_uniform(F.lit("held out"), "content") < _HOLDOUT_FRACTION
    train, held_out = (
        sample_windows(
            examples.where(split_filter), max_windows_per_language, _WINDOW_BYTES
        )
        .select("language", valid_text("window").alias("window"))
        .toArrow()
        for split_filter in (~is_held_out, is_held_out)
    )
    vocabulary = _distinct_ngrams(train)
    thresholds = {}
    for language in train["language"].unique().to_pylist():
        windows = held_out.filter(pc.field("language") == language)[
            "window"
        ].combine_chunks()
        coverage = _stretches(windows, vocabulary)[0]
        thresholds[language] = (
            float(np.quantile(coverage, _FALSE_REJECTION_RATE))
            if len(coverage)
            else 0.0
        )
    return SpellingModel(
        _distinct_ngrams(pa.concat_tables([train, held_out])), thresholds
    )


def spelling_familiarity(
    model: SpellingModel, language: str, *, text: str = "text"
) -> Column:
    """Return the fraction of the text that meets the coverage threshold for column ``language``.

    The score is 1 for texts without words and for languages without a threshold.
    """
    return text_udf(model.familiar_shares, "double")(valid_text(text), language)


def _distinct_ngrams(sample: pa.Table) -> pa.Array:
    windows = sample["window"].combine_chunks()
    ngrams = np.empty(0, np.uint32)
    for chunk in iter_text_chunks(windows):
        ngrams = np.union1d(ngrams, _extract_ngrams(windows[chunk])[0])
    return pa.array(ngrams)


def _stretches(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into even windows; return per-window coverage and size, and per-text offsets."""
    ngrams, offsets = _extract_ngrams(texts)
    lengths = np.diff(offsets)
    counts = -(-lengths // _WINDOW_BYTES)
    text_idx, window_idx = expand_segments(counts)
    bounds = np.append(
        offsets[text_idx] + lengths[text_idx] * window_idx // counts[text_idx],
        len(ngrams),
    )
    unknown_idx = np.flatnonzero(~np.asarray(pc.is_in(pa.array(ngrams), vocabulary)))
    sizes = np.diff(bounds)
    return (
        1 - np.diff(np.searchsorted(unknown_idx, bounds)) / sizes,
        sizes,
        counts_to_offsets(counts),
    )


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return within-word 4-grams (each byte, two before and one after) and per-text offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NEUTRAL_PATTERN, " "
    ).cast(pa.string())
    text = Texts.of(pc.binary_join_element_wise(normalized, "", " "))
    is_letter = text.marks(LETTER_OR_DIGIT)
    letters = np.pad(np.frombuffer(text.data, np.uint8) * is_letter, (2, 1))
    previous = letters[1:-2]
    ngram_bytes = letters[:-3] * (previous > 0), previous, letters[2:-1], letters[3:]
    letter_idx = np.flatnonzero(is_letter)
    return np.column_stack(ngram_bytes).view(np.uint32)[letter_idx, 0], np.searchsorted(
        letter_idx, text.offsets
    )
