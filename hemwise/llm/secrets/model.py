"""A character-level CNN that classifies secret candidates, with calibrated thresholds.

The input is a candidate with its surrounding context. Candidate bytes use separate token IDs, so
that filters can distinguish ``key`` before a value from ``key`` inside it.

Word-like values can only be classified by context, whereas keys are secrets in any context. Sharing
one network lowers recall on keys, so word-like values have a separate network and threshold.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.llm.batches import to_struct_array, iter_text_chunks, text_udf, valid_text
from hemwise.llm.kernels.segments import expand_segments, counts_to_offsets
from hemwise.llm.kernels.words import Texts
from hemwise.llm.learning.convnet import ConvNet, ConvSettings
from hemwise.llm.learning.descent import Weights, run_gradient_descent, sigmoid
from hemwise.llm.learning.sampling import hash_uniform
from hemwise.llm.secrets.candidates import (
    CONTEXT_AFTER,
    CONTEXT_BEFORE,
    LEARNED,
    MISSED,
    PROSE_WORDS,
    is_word_like,
)

NETWORK_SETTINGS = ConvSettings(
    widths=(2, 3, 5), filters_per_width=24, embedding_size=8, steps=700
)
# Length bucket boundaries. Short values are harder to classify, so thresholds are set per bucket.
LENGTH_BREAKS = (16, 32)

_WORD_CLASS = len(LENGTH_BREAKS) + 1
_PARTS = "before", "value", "after"
_VALUE_BYTES, _VALUE_OVERLAP = 56, 8
_IN_VALUE, _PADDING = 256, 512
_CALIBRATION_FRACTION = 0.25
_BINS_PER_LOGIT, _MAX_LOGIT = 20, 40


@dataclass(frozen=True)
class SecretModel:
    """The two networks, their Platt scaling parameters, and the logit thresholds for reporting."""

    network: ConvNet
    word_network: ConvNet
    slope: float = 1.0
    intercept: float = 0.0
    thresholds: tuple[float, ...] = (np.inf,) * (_WORD_CLASS + 1)

    def judge(self, findings: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each finding's probability of being a secret and whether to report it."""
        logits = self.logits(findings)
        is_reported = (
            logits
            >= np.array(self.thresholds)[_length_classes(findings.field("value"))]
        )
        return sigmoid(self.slope * logits + self.intercept), is_reported

    def logits(self, findings: pa.StructArray) -> np.ndarray:
        """Return uncalibrated logits, taking the maximum over the windows of a long value."""
        logits = np.empty(len(findings))
        is_word = is_word_like(findings.field("value"))
        for network, mask in ((self.network, ~is_word), (self.word_network, is_word)):
            subset = findings.filter(mask)
            indices = np.flatnonzero(mask)
            for chunk in iter_text_chunks(subset.field("value")):
                windows, offsets = _build_windows(subset[chunk])
                non_secret, secret = network.logits(windows).T
                logits[indices[chunk]] = np.maximum.reduceat(
                    secret - non_secret, offsets[:-1]
                )
        return logits.clip(-_MAX_LOGIT, _MAX_LOGIT)


def fit_secret_model(
    findings: DataFrame,
    *,
    min_recall: float = 0.98,
    max_examples: int = 30_000,
    settings: ConvSettings = NETWORK_SETTINGS,
) -> SecretModel:
    """Fit a secret classifier on rows of ``before``, ``value``, ``after`` and ``is_secret``.

    Training uses at most ``max_examples`` distinct findings. A quarter of the values are held out,
    with all their findings, to calibrate the probabilities and set each length bucket's threshold:
    a probability of 0.5, lowered as needed to reach ``min_recall`` on the held-out secrets.

    Two columns are optional. Rows with ``is_example`` do not count towards ``max_examples``: all
    those not held out are used for training, with at least the total weight of the other rows.
    Secrets whose ``kind`` is a base rule are always reported, so they are excluded from recall.
    Secrets of kind ``MISSED`` count as false negatives regardless of their score.

    Findings without a value or label are ignored, and null contexts are treated as empty. The model
    reports nothing unless the training data contains both classes.
    """
    before, value, after = (F.ifnull(valid_text(part), F.lit("")) for part in _PARTS)
    valid_findings = findings.where(
        F.col("is_secret").isNotNull() & (value != "")
    ).select(
        F.right(before, F.lit(CONTEXT_BEFORE)).alias("before"),
        value.alias("value"),
        F.left(after, F.lit(CONTEXT_AFTER)).alias("after"),
        F.col("is_secret").cast("boolean"),
        _column_or_default(findings, "kind", LEARNED),
        _column_or_default(findings, "is_example", False),
    )
    is_held_out = hash_uniform("value") < _CALIBRATION_FRACTION
    sample = _build_training_set(valid_findings.where(~is_held_out), max_examples)
    labels = np.asarray(sample.field("is_secret")).astype(np.int64)
    model = SecretModel(
        *(ConvNet.untrained(_PADDING + 1, 2, settings) for _ in range(2))
    )
    if len(np.unique(labels)) < 2:
        return replace(model, slope=0.0)
    is_word = is_word_like(sample.field("value"))
    for network, mask in ((model.network, ~is_word), (model.word_network, is_word)):
        # Train on all findings if this network's subset does not contain both classes.
        train_mask = mask | (len(np.unique(labels[mask])) < 2)
        windows, offsets = _build_windows(sample.filter(train_mask))
        network.train(
            windows, np.repeat(labels[train_mask], np.diff(offsets)), settings
        )
    return calibrate(model, valid_findings.where(is_held_out), min_recall)


def calibrate(
    model: SecretModel, findings: DataFrame, min_recall: float
) -> SecretModel:
    """Return the model with Platt scaling and thresholds fitted to a histogram of all findings."""

    def assign_bins(value: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        logits = model.logits(to_struct_array(before=before, value=value, after=after))
        lower_edges = np.floor(logits * _BINS_PER_LOGIT) / _BINS_PER_LOGIT
        return to_struct_array(length=_length_classes(value), logit=lower_edges)

    bin_udf = text_udf(assign_bins, "struct<length: bigint, logit: double>")
    kind = _column_or_default(findings, "kind", LEARNED)
    binned = findings.select(
        bin_udf("value", "before", "after").alias("bin"), "is_secret", kind
    )
    histogram = binned.groupBy("bin.length", "bin.logit").agg(
        F.count_if("is_secret"),
        F.count("*"),
        F.count_if(F.col("is_secret") & (F.col("kind") == LEARNED)),
        F.count_if(F.col("is_secret") & (F.col("kind") == MISSED)),
    )
    bins = np.array(sorted(histogram.collect())).reshape(-1, len(histogram.columns))
    lengths, logits, positives, totals, learned, missed = bins.T
    slope, intercept = fit_platt_scaling(logits, positives, totals)
    recall_thresholds = (
        recall_threshold(logits[mask], learned[mask], min_recall, missed[mask].sum())
        for mask in (lengths == length for length in range(_WORD_CLASS + 1))
    )
    thresholds = (min(-intercept / slope, threshold) for threshold in recall_thresholds)
    return replace(
        model, slope=slope, intercept=intercept, thresholds=tuple(thresholds)
    )


def fit_platt_scaling(
    logits: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling with smoothed targets and return the positive slope and the intercept."""
    negatives = totals - positives
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    log_slope, intercept = np.zeros(1), np.zeros(1)

    def compute_gradients() -> Weights:
        scaled = np.exp(log_slope) * logits
        errors = totals * sigmoid(scaled + intercept) - targets
        return {"log_slope": errors @ scaled, "intercept": errors.sum()}

    if positives.any() and negatives.any():
        run_gradient_descent(
            {"log_slope": log_slope, "intercept": intercept},
            compute_gradients,
            steps=1000,
            rate=0.1,
        )
    return float(np.exp(log_slope[0])), float(intercept[0])


def recall_threshold(
    logits: np.ndarray, positives: np.ndarray, min_recall: float, missed: float = 0
) -> float:
    """Return the highest threshold in the ascending ``logits`` that achieves ``min_recall``.

    ``missed`` counts additional secrets that are false negatives at any threshold. The threshold
    is lowered to compensate for them as far as possible.
    """
    if not positives.any():
        return np.inf
    true_positives = np.cumsum(positives[::-1])[::-1]
    required = min(min_recall * (positives.sum() + missed), positives.sum())
    return float(logits[true_positives >= required][-1])


def _column_or_default(findings: DataFrame, name: str, default: str | bool) -> Column:
    column = F.col(name) if name in findings.columns else F.lit(None)
    return F.ifnull(column, F.lit(default)).alias(name)


def _build_training_set(findings: DataFrame, limit: int) -> pa.StructArray:
    """Combine up to ``limit`` corpus findings with all examples, oversampled to at least as many."""
    example_rows, corpus_rows = (
        findings.where(F.col("is_example") == is_example).select(*_PARTS, "is_secret")
        for is_example in (True, False)
    )
    examples = _sample(example_rows, example_rows.count())
    corpus_sample = _sample(corpus_rows, limit)
    repeats = max(-(-len(corpus_sample) // len(examples)), 1) if len(examples) else 0
    return pa.concat_arrays([corpus_sample, *[examples] * repeats])


def _sample(findings: DataFrame, limit: int) -> pa.StructArray:
    """Sample up to ``limit`` findings, cropping each value to one window at a hash-based offset."""
    sample_key = hash_uniform(*findings.columns)
    fraction = 2 * limit / max(findings.count(), 1)
    num_starts = F.greatest(F.length("value") - _VALUE_BYTES + 1, F.lit(1))
    window = F.substring("value", F.pmod(F.hash("value"), num_starts) + 1, _VALUE_BYTES)
    cropped = (
        findings.where(sample_key < fraction).withColumn("value", window).distinct()
    )
    sample = cropped.orderBy(sample_key, *findings.columns).limit(limit).toArrow()
    return to_struct_array(
        **{name: sample[name].combine_chunks() for name in sample.column_names}
    )


def _length_classes(values: pa.Array) -> np.ndarray:
    length_buckets = np.searchsorted(
        LENGTH_BREAKS, pc.binary_length(values).to_numpy(), "right"
    )
    return np.where(is_word_like(values), _WORD_CLASS, length_buckets)


def _mask_words(values: pa.Array) -> pa.Array:
    """Mask word letters to show only ``PROSE_WORDS`` membership, as any word can be a password."""
    is_prose_word = pc.is_in(values, pa.array(PROSE_WORDS))
    masked = pc.if_else(
        is_prose_word, "r" * 8, pc.replace_substring_regex(values, "[A-Za-z]", "a")
    )
    return pc.if_else(is_word_like(values), masked, values)


def _build_windows(findings: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row per value window, with its context, and each finding's row offset."""
    before, after = (Texts.of(findings.field(part)) for part in ("before", "after"))
    value = Texts.of(_mask_words(findings.field("value")))
    stride = _VALUE_BYTES - _VALUE_OVERLAP
    counts = np.maximum(-(-(np.diff(value.offsets) - _VALUE_OVERLAP) // stride), 1)
    finding_idx, window_idx = expand_segments(counts)
    windows = np.full(
        (len(finding_idx), CONTEXT_BEFORE + _VALUE_BYTES + CONTEXT_AFTER),
        _PADDING,
        "i2",
    )

    def write_tokens(
        text: Texts, starts: np.ndarray, lengths: np.ndarray, start_col, shift: int = 0
    ) -> None:
        row_idx, byte_idx = expand_segments(lengths)
        token_ids = np.frombuffer(text.data, np.uint8)[
            starts[row_idx] + byte_idx
        ].astype(np.int16)
        windows[
            row_idx, np.broadcast_to(start_col, len(windows))[row_idx] + byte_idx
        ] = (token_ids + shift)

    before_lengths = np.minimum(np.diff(before.offsets), CONTEXT_BEFORE)[finding_idx]
    write_tokens(
        before,
        before.offsets[finding_idx + 1] - before_lengths,
        before_lengths,
        CONTEXT_BEFORE - before_lengths,
    )
    starts = value.offsets[finding_idx] + stride * window_idx
    lengths = np.minimum(value.offsets[finding_idx + 1] - starts, _VALUE_BYTES)
    write_tokens(value, starts, lengths, CONTEXT_BEFORE, _IN_VALUE)
    after_lengths = np.minimum(np.diff(after.offsets), CONTEXT_AFTER)[finding_idx]
    write_tokens(
        after, after.offsets[finding_idx], after_lengths, CONTEXT_BEFORE + lengths
    )
    return windows, counts_to_offsets(counts)
