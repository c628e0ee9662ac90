"""Document quality classifier: a factorization machine over word, structure and metadata features.

Feature interactions capture patterns that individual features cannot. For example, a high symbol
ratio is normal in one type of document but indicates low quality in another.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hemwise.llm.batches import to_struct_array, text_udf, valid_text
from hemwise.llm.kernels.segments import (
    to_list_array,
    from_list_array,
    owners,
    segment_sums,
    segment_value_counts,
)
from hemwise.llm.kernels.words import LETTER_OR_DIGIT, Texts, WordSpans, byte_class
from hemwise.llm.learning.descent import sigmoid
from hemwise.llm.learning.factorization import (
    FactorizationMachine,
    FactorizationSettings,
)
from hemwise.llm.learning.sampling import collect_examples
from hemwise.llm.learning.sparse import (
    SPARSE_ROW_SCHEMA,
    SparseRows,
    hashed_term_frequencies,
)

DEFAULT_FM_SETTINGS = FactorizationSettings()
METADATA_BUCKETS = 2**12

# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = {
    "upper_case": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "white_space": byte_class(rb"\s"),
    "punctuation": byte_class(rb"[.,;:?'\"()-]"),
    "symbols": byte_class(rb"[!#$%&*+/<=>@\[\\\]^_`{|}~]"),
    "beyond_ascii": byte_class(rb"[\x80-\xFF]"),
}
TEXT_STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "word_concentration",
    "log_words_per_line",
    "repeated_lines",
)
_NOT_LINE_FEED = byte_class(rb"[^\n]")
_SHORT_WORD_BYTES = 3
# Clipping limit for z-scores, and the minimum standard deviation used to compute them.
_MAX_DEVIATIONS, _MIN_DEVIATION = 6, 0.01


@dataclass(frozen=True)
class QualityModel:
    """A factorization machine and its feature extraction and scaling parameters."""

    machine: FactorizationMachine
    word_buckets: int
    metadata: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray

    def score(self, texts: pa.Array, hashed_metadata: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text, given its list of metadata buckets."""
        logits = self.machine.logits(
            self.features(*_extract_features(texts, self.word_buckets), hashed_metadata)
        )
        return pa.array(sigmoid(logits.astype(np.float64)))

    def features(
        self,
        word_features: SparseRows,
        statistics: np.ndarray,
        hashed_metadata: pa.Array,
    ) -> SparseRows:
        """Assemble word features, standardized statistics and metadata in disjoint column ranges."""
        z_scores = ((statistics - self.means) / self.deviations).clip(
            -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        text_features = word_features.beside(
            self.word_buckets + np.arange(len(TEXT_STATISTICS)), z_scores
        )
        bucket_ids = from_list_array(hashed_metadata)[0].reshape(
            len(hashed_metadata), len(self.metadata)
        )
        return text_features.beside(
            self.word_buckets + len(TEXT_STATISTICS) + bucket_ids,
            np.ones(bucket_ids.shape),
        )


def fit_quality_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    *,
    text: str = "text",
    label: str = "quality",
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    word_buckets: int = 2**15,
    settings: FactorizationSettings = DEFAULT_FM_SETTINGS,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` documents, joined to binary labels on ``doc_id``.

    Numeric ``metadata`` columns are bucketed by order of magnitude; other columns are categorical.
    Null metadata is its own category. Null labels and IDs are ignored, and repeated IDs are
    deduplicated, keeping the highest label. With no training examples, every score is 0.5.
    """
    features_udf = text_udf(
        partial(_extract_training_features, buckets=word_buckets),
        f"struct<words: {SPARSE_ROW_SCHEMA}, statistics: array<double>>",
    )
    input_cols = valid_text(text).alias("text"), _hash_metadata(
        documents_df, metadata
    ).alias("facts")
    sample = collect_examples(
        documents_df.select("doc_id", *input_cols),
        labels_df.select("doc_id", label),
        max_examples,
        described=features_udf("text"),
        facts=F.col("facts"),
    )
    classifier = FactorizationMachine.untrained(
        word_buckets + len(TEXT_STATISTICS) + METADATA_BUCKETS, settings
    )
    if not len(sample):
        return QualityModel(
            classifier, word_buckets, tuple(metadata), np.zeros(1), np.ones(1)
        )
    word_features = SparseRows.from_arrow(sample["described"].field("words"))
    statistics = from_list_array(sample["described"].field("statistics"))[0].reshape(
        len(sample), -1
    )
    std_devs = np.maximum(statistics.std(axis=0), _MIN_DEVIATION)
    model = QualityModel(
        classifier, word_buckets, tuple(metadata), statistics.mean(0), std_devs
    )
    features = model.features(word_features, statistics, sample["facts"])
    classifier.train(features, from_list_array(sample["labels"])[0], settings)
    return model


def score_quality(
    rows: DataFrame, model: QualityModel, *, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    Existing columns with these names are replaced. All rows are kept, including duplicates, and
    texts are scored without truncation. Null text is treated as an empty string.
    """
    score = text_udf(model.score, "double")(
        valid_text(text), _hash_metadata(rows, model.metadata)
    )
    scored_df = rows.withColumn("score", score)
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _hash_metadata(rows: DataFrame, metadata: Sequence[str]) -> Column:
    """Return an array with the hash bucket of each metadata column's value."""

    def hash_column(name: str) -> Column:
        value = F.col(name)
        if isinstance(rows.select(value).schema[0].dataType, NumericType):
            value = F.rint(F.asinh(value.cast("double")))
        return F.pmod(
            F.hash(F.lit(name), value.cast("string")), F.lit(METADATA_BUCKETS)
        )

    return F.array(*map(hash_column, metadata)).cast("array<int>")


def _extract_training_features(texts: pa.Array, buckets: int) -> pa.StructArray:
    word_features, statistics = _extract_features(texts, buckets)
    offsets = len(TEXT_STATISTICS) * np.arange(len(texts) + 1)
    return to_struct_array(
        words=word_features.to_arrow(),
        statistics=to_list_array(statistics.ravel(), offsets),
    )


def _extract_features(texts: pa.Array, buckets: int) -> tuple[SparseRows, np.ndarray]:
    """Return each text's L2-normalized hashed word vector and its ``TEXT_STATISTICS``."""
    text = Texts.of(texts)
    words = text.words(LETTER_OR_DIGIT)
    term_freqs = hashed_term_frequencies(text, words, buckets)
    stats_by_name = (
        _byte_class_ratios(text)
        | _word_statistics(words, term_freqs)
        | _line_statistics(text, words)
    )
    statistics = np.column_stack([stats_by_name[name] for name in TEXT_STATISTICS])
    return term_freqs._replace(values=np.sqrt(term_freqs.values)), statistics


def _byte_class_ratios(text: Texts) -> dict[str, np.ndarray]:
    byte_values = np.frombuffer(text.data, np.uint8)
    text_lengths = np.diff(text.offsets)
    counts = np.bincount(
        256 * owners(text.offsets) + byte_values, minlength=256 * len(text_lengths)
    )
    ratios = counts.reshape(-1, 256) / np.maximum(text_lengths, 1)[:, None]
    return {
        name: ratios[:, np.frombuffer(mask, bool)].sum(axis=1)
        for name, mask in _BYTE_CLASSES.items()
    }


def _word_statistics(words: WordSpans, term_freqs: SparseRows) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    word_counts = np.maximum(np.diff(words.offsets), 1)
    return {
        "log_words": np.log1p(np.diff(words.offsets)),
        "log_word_length": np.log1p(segment_sums(lengths, words.offsets) / word_counts),
        "short_words": segment_sums(lengths <= _SHORT_WORD_BYTES, words.offsets)
        / word_counts,
        "distinct_words": np.diff(term_freqs.offsets) / word_counts,
        "word_concentration": segment_sums(term_freqs.values**2, term_freqs.offsets),
    }


def _line_statistics(text: Texts, words: WordSpans) -> dict[str, np.ndarray]:
    lines = text.words(_NOT_LINE_FEED)
    line_counts = np.diff(lines.offsets)
    distinct_counts = np.diff(
        segment_value_counts(text.hashes(lines), lines.offsets)[2]
    )
    return {
        "log_words_per_line": np.log1p(
            np.diff(words.offsets) / np.maximum(line_counts, 1)
        ),
        "repeated_lines": (line_counts - distinct_counts) / np.maximum(line_counts, 1),
    }
