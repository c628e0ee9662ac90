"""Multi-label toxicity scoring with a linear classifier chain over hashed words and stems.

Categories are correlated: an insult makes contempt more likely, and either makes a text toxic. Each
category's classifier therefore also uses the probabilities of the preceding categories as features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.llm.batches import (
    to_struct_array,
    text_udf,
    valid_text,
    with_struct_fields,
)
from hemwise.llm.kernels.segments import from_list_array
from hemwise.llm.kernels.words import LETTER_OR_DIGIT, Texts, WordSpans
from hemwise.llm.learning.chain import (
    ChainSettings,
    ChainLink,
    predict_chain_probabilities,
    fit_chain,
)
from hemwise.llm.learning.sampling import collect_examples
from hemwise.llm.learning.sparse import (
    SPARSE_ROW_SCHEMA,
    SparseRows,
    hashed_term_frequencies,
)

CHAIN_SETTINGS = ChainSettings()

# Each word's prefix is also counted, as an approximate stem shared by its inflected forms.
_STEM_BYTES = 6
# Relative frequency at which a word or stem has a feature value of 1.
_TERM_FREQUENCY_SCALE = 0.005


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain with one link for each of ``categories``."""

    categories: tuple[str, ...]
    links: tuple[ChainLink, ...]
    word_buckets: int

    @property
    def score_columns(self) -> list[str]:
        """The output column names for the category probabilities."""
        return [f"{category}_score" for category in self.categories]

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Predict the probability of every category for each text."""
        probabilities = predict_chain_probabilities(
            self.links, _extract_features(texts, self.word_buckets)
        )
        return to_struct_array(
            **dict(zip(self.score_columns, probabilities.T, strict=True))
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    text: str = "text",
    max_examples: int = 20_000,
    word_buckets: int = 2**20,
    settings: ChainSettings = CHAIN_SETTINGS,
) -> ToxicityModel:
    """Fit on at most ``max_examples`` documents; ``labels`` has one 0/1 column per category.

    The chain follows the order of ``categories``, so put the broadest last. Label rows with a null
    are ignored, and duplicate ``doc_id`` rows are merged by taking each label's maximum. With no
    training examples, every probability is 0.5.
    """
    if not categories:
        raise ValueError("Name at least one category.")
    features_udf = text_udf(
        lambda texts: _extract_features(texts, word_buckets).to_arrow(),
        SPARSE_ROW_SCHEMA,
    )
    sample = collect_examples(
        documents.select("doc_id", valid_text(text).alias("text")),
        labels.select("doc_id", *categories),
        max_examples,
        words=features_udf("text"),
    )
    label_matrix = from_list_array(sample["labels"])[0].reshape(-1, len(categories))
    links = fit_chain(
        SparseRows.from_arrow(sample["words"]), label_matrix, word_buckets, settings
    )
    return ToxicityModel(tuple(categories), tuple(links), word_buckets)


def score_toxicity(
    rows: DataFrame, model: ToxicityModel, *, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add ``<category>_score`` columns and a ``toxic`` flag, set if any exceeds ``threshold``.

    Existing columns with these names are replaced. All rows are kept, including duplicates, and
    scored without truncation. Null or empty texts score the same as texts with no predictive words.
    """
    fields = ", ".join(f"`{name}`: double" for name in model.score_columns)
    scored = with_struct_fields(
        rows, text_udf(model.score, f"struct<{fields}>")(valid_text(text))
    )
    return scored.withColumn(
        "toxic", F.array_max(F.array(*model.score_columns)) > threshold
    )


def _extract_features(texts: pa.Array, buckets: int) -> SparseRows:
    text = Texts.of(texts)
    starts, ends, offsets = text.words(LETTER_OR_DIGIT)
    term_ends = np.column_stack([ends, np.minimum(ends, starts + _STEM_BYTES)])
    frequencies = hashed_term_frequencies(
        text, WordSpans(starts.repeat(2), term_ends.ravel(), 2 * offsets), buckets
    )
    return frequencies._replace(
        values=np.sqrt(frequencies.values / np.float32(_TERM_FREQUENCY_SCALE))
    )
