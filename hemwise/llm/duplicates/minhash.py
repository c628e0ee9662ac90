"""Detect near duplicates with b-bit MinHash signatures and a multi-index Hamming join.

The fraction of positions where two signatures agree estimates the Jaccard similarity of the texts'
word shingles (Li and König, WWW 2010). The index finds all signature pairs within its maximum
distance and most of those slightly beyond. Candidates are then verified on the full sets, so there
are no false positives. With the default index, the false negative probability is 5 in a million at
a similarity of exactly 0.75, and 4 in 100 million at 0.8.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.llm.batches import text_udf, valid_text, with_struct_fields
from hemwise.llm.duplicates.linking import (
    SUMMARY_FIELDS,
    BucketedSketches,
    exact_threshold,
    cluster_similar_documents,
    sketches_to_matrix,
    summarize_sets,
)
from hemwise.llm.duplicates.multi_index import MultiIndex, binomial_tail
from hemwise.llm.kernels.segments import (
    to_list_array,
    expand_segments,
    counts_to_offsets,
    segment_value_counts,
)
from hemwise.llm.kernels.words import NOT_WHITE_SPACE, Texts, hash_ngrams, mix64
from hemwise.operators.joins import lookup_narrow
from hemwise.sources.scratch import (
    materialize,
    materialize_result,
    materialize_with_metrics,
)

DEFAULT_INDEX = MultiIndex()

# Skip the full comparison beyond a Hamming distance that similar sets exceed less often than this.
_NEGLIGIBLE_PROBABILITY = 1e-7


def find_near_duplicates(
    documents: DataFrame,
    *,
    text: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.75,
    bits: int = 16,
    index: MultiIndex = DEFAULT_INDEX,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Texts are ASCII-lowercased and split on ASCII whitespace. Each text becomes a set of distinct
    shingles, or a single shingle if it has fewer than ``shingle_words`` words. Documents are linked
    if their Jaccard similarity is at least ``similarity``. ``component_id`` is the lowest id in the
    connected component, and that document is marked ``kept``. A signature stores ``bits`` bits (at
    most 16) of each MinHash value.

    Texts are never truncated. Null texts and texts without words are not linked. Neither are rows
    with a null id, which are kept and have a null component. Rows that share an id form one
    document with the links of all its texts. Other columns are ignored, and empty input yields no
    rows.
    """
    if not 1 <= bits <= 16:
        raise ValueError(f"A symbol has 1 to 16 bits, not {bits}.")
    scheme = _MinHashScheme(shingle_words, exact_threshold(similarity), bits, index)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), valid_text(text).alias("text")
    )
    summary_udf = text_udf(scheme.summaries, f"struct<{SUMMARY_FIELDS}>")
    keys_udf = text_udf(scheme.keys, "array<bigint>")
    shingles_udf = text_udf(scheme.shingle_lists, "array<bigint>")

    def build_entries(summaries: DataFrame) -> DataFrame:
        keyed = summaries.select("doc_id", keys_udf("sketch").alias("keys"))
        return keyed.select(F.explode("keys").alias("key"), "doc_id")

    def with_sets(doc_ids: DataFrame) -> DataFrame:
        matched_texts = lookup_narrow(texts, doc_ids, ["doc_id"])
        return matched_texts.withColumn("elements", shingles_udf("text"))

    def build_clusters() -> DataFrame:
        summaries = materialize(
            with_struct_fields(texts, summary_udf("text")).drop("text")
        )
        clusters = cluster_similar_documents(
            summaries, scheme.threshold, build_entries, scheme.screen, with_sets
        )
        return clusters.withColumnRenamed("size", "n_shingles")

    return materialize_result(documents.sparkSession, build_clusters)


def drop_duplicates(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``clusters``, with all their columns.

    If several rows share a kept id, only the one with the lowest hash is retained. All rows with a
    null id are retained.
    """
    id_counts = clusters.dropna(subset="doc_id").groupBy("doc_id", "kept").count()
    duplicates, metrics = materialize_with_metrics(
        id_counts.where(~F.col("kept") | (F.col("count") > 1)),
        repeated=F.count_if("kept"),
    )
    unique_docs = lookup_narrow(
        documents, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    unique_docs = unique_docs.to(documents.schema)
    if not metrics["repeated"]:
        return unique_docs
    repeated_ids = duplicates.where("kept").select("doc_id")
    repeated_docs = lookup_narrow(documents, repeated_ids, ["doc_id"], "left_semi").to(
        documents.schema
    )
    row = F.struct("*")
    deduplicated = repeated_docs.groupBy("doc_id").agg(
        F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    text = Texts.of(texts).lower()
    words = text.words(NOT_WHITE_SPACE)
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices, positions = expand_segments(shingle_counts)
    starts = words.offsets[text_indices] + positions
    ends = words.offsets[text_indices + 1]
    shingles = hash_ngrams(text.hashes(words), starts, ends, shingle_words)
    distinct, _, offsets = segment_value_counts(
        shingles, counts_to_offsets(shingle_counts)
    )
    return distinct, offsets


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, length: int, bits: int
) -> np.ndarray:
    """Compute each set's MinHash signature over ``length`` permutations, with ``bits`` bits each."""
    seeds = (
        mix64(np.arange(1, length + 1, dtype=np.uint64)).view(np.uint32).reshape(-1, 2)
        | 1
    )
    low = elements.astype(np.uint32)
    high = (elements >> 32).astype(np.uint32)
    non_empty = np.diff(offsets) > 0
    minima = np.zeros((length, len(non_empty)), np.uint64)
    for minimum, (low_seed, high_seed) in zip(minima, seeds, strict=True):
        minimum[non_empty] = np.minimum.reduceat(
            low * low_seed + high * high_seed, offsets[:-1][non_empty]
        )
    return (mix64(minima.T) >> (64 - bits)).astype(np.uint16)


@dataclass(frozen=True)
class _MinHashScheme:
    """MinHash parameters and the executor-side operations on texts and signatures."""

    shingle_words: int
    threshold: Fraction
    bits: int
    index: MultiIndex

    def summaries(self, texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, self.shingle_words)
        return summarize_sets(
            *sets, compute_signatures(*sets, self.index.length, self.bits)
        )

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, self.shingle_words)
        # Shift right by one bit so that the hashes stay sorted as signed integers.
        return to_list_array((shingles >> 1).view(np.int64), offsets)

    def keys(self, sketches: pa.Array) -> pa.Array:
        keys = self.index.keys(sketches_to_matrix(sketches).view(np.uint16))
        return to_list_array(keys.ravel(), keys.shape[1] * np.arange(len(keys) + 1))

    def screen(
        self, rows: BucketedSketches
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a Hamming distance filter that accepts a pair only under its first shared key."""
        signatures = rows.sketches.view(np.uint16)
        length = self.index.length
        keys = self.index.keys(signatures)
        p_mismatch = 1 - float(self.threshold)
        cutoff = next(
            d
            for d in range(length + 1)
            if binomial_tail(length, p_mismatch, d) < _NEGLIGIBLE_PROBABILITY
        )

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            distances = np.count_nonzero(signatures[left] != signatures[right], axis=1)
            mask = distances <= max(cutoff, self.index.max_distance)
            left, right = left[mask], right[mask]
            first_shared = (keys[left] == keys[right]).argmax(axis=1)
            mask[mask] = keys[left, first_shared] == rows.keys[left]
            return mask

        return is_candidate
