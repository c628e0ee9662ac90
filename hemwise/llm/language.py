"""Language identification with a byte-level convolutional network.

Each text is split into overlapping, fixed-size byte windows. The network classifies the windows in
batches, and their probabilities are averaged per text, weighted by window length.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.functions.text import literal_map
from hemwise.llm.batches import (
    to_struct_array,
    text_udf,
    valid_text,
    with_struct_fields,
)
from hemwise.llm.kernels.segments import (
    expand_segments,
    counts_to_offsets,
    segment_sums,
)
from hemwise.llm.kernels.words import Texts
from hemwise.llm.learning.convnet import ConvNet, ConvSettings
from hemwise.llm.learning.descent import softmax
from hemwise.llm.learning.sampling import hash_uniform
from hemwise.operators.ranking import top_n_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 500
DEFAULT_CONV_SETTINGS = ConvSettings()

_LETTER_PATTERN = r"\p{L}"
_PADDING_ID = 256

# Maps texts and their predicted languages to one score per text.
Scorer = Callable[[pa.Array, pa.Array], pa.Array]


@dataclass(frozen=True)
class LanguageModel:
    """A convolutional classifier with one class per entry in ``languages``."""

    languages: tuple[str, ...]
    network: ConvNet
    window_bytes: int

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        # Class 0 is UNDETERMINED, which argmax selects only when all probabilities are zero.
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(
                False
            )
            probs[:, 1:] = self._probabilities(texts) * np.asarray(has_letter)[:, None]
        labels = pa.array([UNDETERMINED, *self.languages])
        return to_struct_array(
            lang_pred=labels.take(probs.argmax(axis=1)), score=probs.max(axis=1)
        )

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        windows, lengths, offsets = _extract_windows(
            texts, self.window_bytes, self.network.reach
        )
        weighted_probs = (
            softmax(self.network.logits(windows).astype(np.float64)) * lengths[:, None]
        )
        total_lengths = np.maximum(segment_sums(lengths, offsets), 1)
        return np.minimum(
            segment_sums(weighted_probs, offsets) / total_lengths[:, None], 1
        )


def fit_language_model(
    training_data: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    max_windows_per_language: int = 8_000,
    window_bytes: int = 128,
    settings: ConvSettings = DEFAULT_CONV_SETTINGS,
) -> LanguageModel:
    """Train a language classifier on byte windows sampled deterministically by text hash.

    Collects up to ``max_windows_per_language`` distinct windows for each of at most
    ``MAX_LANGUAGES`` languages. Null labels and windows without a letter are ignored, and duplicate
    texts count once. If no examples remain, the model has no languages.
    """
    content = F.encode(valid_text(text), "UTF-8").alias("content")
    examples = training_data.select(valid_text(label).alias("language"), content)
    sample = sample_windows(examples, max_windows_per_language, window_bytes).toArrow()
    sample = sample.sort_by([("language", "ascending"), ("window", "ascending")])
    languages, labels = np.unique(sample["language"].to_numpy(), return_inverse=True)
    network = ConvNet.untrained(_PADDING_ID + 1, len(languages), settings)
    if len(sample):
        windows = _extract_windows(
            sample["window"].combine_chunks(), window_bytes, network.reach
        )[0]
        network.train(
            *_augment_with_truncation(windows, labels, settings.seed), settings
        )
    return LanguageModel(tuple(languages), network, window_bytes)


def identify_language(
    rows: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    ratings: Mapping[str, Scorer] | None = None,
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, replacing any columns with those names.

    All rows are preserved, including duplicates, and texts are never truncated. Texts that are
    null, empty or contain no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first.

    Each scorer in ``ratings`` adds a column named after its key in the same pass. A separate UDF
    reading ``lang_pred`` would need a second Python worker per task, which executors keep alive.
    """
    ratings = dict(ratings or {})
    score_fields = ", ".join(f"`{name}`: double" for name in ("score", *ratings))
    predict_udf = text_udf(
        partial(_predict_and_score, model, ratings),
        f"struct<lang_pred: string, {score_fields}>",
    )
    return with_struct_fields(rows, predict_udf(valid_text(text)))


def sample_windows(examples: DataFrame, limit: int, window_bytes: int) -> DataFrame:
    """Sample up to ``limit`` distinct byte windows per language.

    Only a small multiple of ``limit`` windows per language is generated and shuffled.
    """
    language_counts = examples.dropna(subset="language").groupBy("language").count()
    counts = dict(language_counts.take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    sampling_rates = {
        language: 2 * limit / n_texts for language, n_texts in counts.items()
    }
    windows_per_text = (
        literal_map(sampling_rates)[F.col("language")] if sampling_rates else F.lit(0)
    )

    n_positions = F.greatest(F.length("content") - window_bytes + 1, F.lit(1))
    start = F.pmod(F.xxhash64("chance", "number"), n_positions).cast("int") + 1
    windows = (
        examples.withColumn("chance", hash_uniform("content"))
        .where(F.col("chance") < windows_per_text)
        .withColumn(
            "number",
            F.explode(
                F.sequence(F.lit(1), F.least(F.ceil(windows_per_text), n_positions))
            ),
        )
        .select("language", F.substring("content", start, window_bytes).alias("window"))
    )
    has_letter = F.make_valid_utf8(F.col("window").cast("string")).rlike(
        _LETTER_PATTERN
    )
    distinct_windows = windows.where(has_letter).distinct()
    return top_n_per_group(
        distinct_windows, ["language"], [hash_uniform("window"), "window"], limit
    )


def _predict_and_score(
    model: LanguageModel, ratings: dict[str, Scorer], texts: pa.Array
) -> pa.StructArray:
    languages, scores = model.predict(texts).flatten()
    extra_scores = {name: scorer(texts, languages) for name, scorer in ratings.items()}
    return to_struct_array(lang_pred=languages, score=scores, **extra_scores)


def _extract_windows(
    texts: pa.Array, size: int, reach: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded byte windows, their lengths without overlap or padding, and per-text offsets.

    Windows overlap by ``reach - 1`` bytes so the widest filter can start at every byte position.
    """
    batch = Texts.of(texts).lower()
    window_counts = -(-np.diff(batch.offsets) // size)
    text_idx, window_idx = expand_segments(window_counts)
    starts = batch.offsets[text_idx] + size * window_idx
    remaining = batch.offsets[text_idx + 1] - starts
    width = size + reach - 1
    symbols = np.frombuffer(batch.data + bytes(width), np.uint8)
    windows = sliding_window_view(symbols, width)[starts].astype(np.int16)
    windows[np.arange(width) >= remaining[:, None]] = _PADDING_ID
    return windows, np.minimum(remaining, size), counts_to_offsets(window_counts)


def _augment_with_truncation(
    windows: np.ndarray, labels: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Add a randomly truncated copy of each window so the network learns to handle short texts."""
    width = windows.shape[1]
    lengths = np.random.default_rng(seed).integers(
        1, width // 2, (len(windows), 1), endpoint=True
    )
    truncated = np.where(np.arange(width) < lengths, windows, _PADDING_ID)
    return np.concatenate([windows, truncated]), np.tile(labels, 2)
