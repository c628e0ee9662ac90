"""Small synthetic corpora and edge-case texts that every operator must handle."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from hemwise.sources.tables import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Maps each synthetic language to its stop words and the syllables used to generate other words.
LANGUAGES = {
    "en": ("the of and is to", "th ing er sh wh ed ou ble"),
    "de": ("der und die ist mit", "sch ung keit pf tz ö ü lich"),
    "es": ("el que y los por", "ción ado ñ ll rr ía mente os"),
}


def generate_text(rng: Random, num_words: int, language: str = "en") -> str:
    stop_words, syllables = (part.split() for part in LANGUAGES[language])

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(stop_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced by new ones."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"new{rng.getrandbits(32)}"
    return " ".join(words)


LONG_TEXT = generate_text(Random(0), 200_000)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "é" * 700,
    "😀 \x00 İ",
    "w" * 100_000,
    LONG_TEXT,
)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return create_local_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` in ``doc_id`` order as tuples, or as scalars for a single column."""
    rows = df.orderBy("doc_id").select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def brute_force_components(sets: Sequence[set], threshold: float = 0.75) -> list[int]:
    """Return the lowest index in each set's connected component, by all-pairs Jaccard similarity."""
    roots = list(range(len(sets)))
    for j, right in enumerate(sets):
        for i, left in enumerate(sets[:j]):
            if left and len(left & right) >= threshold * len(left | right):
                low, high = sorted((roots[i], roots[j]))
                roots = [low if root == high else root for root in roots]
    return roots
