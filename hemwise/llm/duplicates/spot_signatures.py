"""Document fingerprinting based on Theobald, Siddharth and Paepcke, "SpotSigs" (SIGIR 2008).

A spot signature (*spot*) is a stopword, the anchor, plus the chain of content words following it.
A fingerprint is the set of spots in a text. Anchors are frequent in prose and rare in boilerplate
such as menus and banners, so a fingerprint mostly represents the main content.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemwise.llm.batches import text_udf, valid_text, with_struct_fields
from hemwise.llm.duplicates.linking import (
    SUMMARY_FIELDS,
    BucketedSketches,
    exact_threshold,
    cluster_similar_documents,
    meets_threshold,
    summarize_sets,
)
from hemwise.llm.kernels.segments import (
    to_list_array,
    counts_to_offsets,
    owners,
    segment_value_counts,
)
from hemwise.llm.kernels.words import LETTER_OR_DIGIT, Texts, hash_ngrams, mix64
from hemwise.operators.joins import lookup, lookup_narrow
from hemwise.operators.ranking import first_row_per_group
from hemwise.sources.scratch import materialize, materialize_result

# Articles, conjunctions, prepositions and forms of "to be" and "to have", by language.
STOPWORDS = {
    "en": "a an and are as be by for has have in is it of on that the this to was were with",
    "de": "auf das dem den der des die ein eine für hat in ist mit nicht sind und von war zu",
    "fr": "dans de des du en est et la le les par pour que qui sont sur un une",
    "es": "con de del el en es la las los no para por que se su un una y",
}

_SKETCH_BITS = 1024
# Widen the length partitions slightly so that floating-point rounding cannot cause a missed match.
_EPSILON = 1e-6


@dataclass(frozen=True)
class SpotScheme:
    """Spot extraction settings: chains of ``chain_length`` content words, ``spot_distance`` apart.

    To cover text without anchors, the first word of a text also starts a spot. After more than
    ``max_gap`` words without an anchor, so does one word in four, sampled by hash.
    """

    anchors: str = " ".join(STOPWORDS.values())
    chain_length: int = 2
    spot_distance: int = 1
    max_gap: int = 16

    def spots(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 63-bit spot hashes of each text, and per-text offsets."""
        hashes, offsets = _hash_words(texts)
        is_anchor = np.isin(hashes, _hash_words(pa.array([self.anchors]))[0])
        text_idx = owners(offsets)
        word_idx = np.arange(len(hashes))
        is_start = is_anchor | (word_idx == offsets[text_idx])
        gap = word_idx - np.maximum.accumulate(np.where(is_start, word_idx, 0))
        starts = np.flatnonzero(is_start | ((gap > self.max_gap) & (hashes % 4 == 0)))

        content_hashes = hashes[~is_anchor]
        content_offsets = counts_to_offsets(~is_anchor)
        chain_starts = content_offsets[starts + 1] + self.spot_distance - 1
        text_ends = content_offsets[offsets[text_idx[starts] + 1]]
        chain_hashes = hash_ngrams(
            content_hashes,
            chain_starts,
            text_ends,
            self.chain_length,
            self.spot_distance,
        )
        spots = mix64(chain_hashes + hashes[starts]) >> 1
        distinct_spots, _, spot_offsets = segment_value_counts(
            spots, np.searchsorted(starts, offsets)
        )
        return distinct_spots, spot_offsets

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return the spot hashes of each text as an Arrow list array."""
        spots, offsets = self.spots(texts)
        return to_list_array(spots.view(np.int64), offsets)


DEFAULT_SCHEME = SpotScheme()


def fingerprint(text: str, scheme: SpotScheme = DEFAULT_SCHEME) -> Column:
    """Compute a deterministic fingerprint of each full text in a column, as a sorted array.

    ASCII case and punctuation are ignored. Null texts and texts without words give an empty array.
    """
    return text_udf(scheme.fingerprints, "array<bigint>")(valid_text(text))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty."""
    overlap = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(overlap, F.size(left) + F.size(right) - overlap), F.lit(1.0)
    )


def length_partition(size: Column, similarity: float | Fraction = 0.75) -> Column:
    """Map a fingerprint size to its partition. Matches are in the same or an adjacent partition."""
    return F.floor(
        F.log(F.greatest(size, F.lit(1))) / (_EPSILON - math.log(similarity))
    )


def is_match(
    left: Column | str, right: Column | str, similarity: float = 0.75
) -> Column:
    """Check whether the :func:`jaccard_similarity` of two fingerprints is at least ``similarity``.

    Comparing length partitions rules out most pairs.
    """
    threshold = exact_threshold(similarity)
    sizes = [F.size(side).cast("bigint") for side in (left, right)]
    left_partition, right_partition = (
        length_partition(size, threshold) for size in sizes
    )
    overlap = F.size(F.array_intersect(left, right)).cast("bigint")
    return F.when(
        F.abs(left_partition - right_partition) <= 1,
        meets_threshold(threshold, overlap, *sizes),
    ).otherwise(False)


def match_fingerprints(
    documents: DataFrame,
    *,
    text: str = "text",
    similarity: float = 0.75,
    scheme: SpotScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Cluster near-duplicate documents by fingerprint similarity.

    Returns ``doc_id``, ``n_spots``, ``component_id`` and ``kept`` for every row. Two documents are
    linked if and only if their fingerprints meet the ``similarity`` threshold. ``component_id`` is
    the lowest id in the connected component, and that document is marked as ``kept``.

    Empty fingerprints and rows with a null id are never linked. Rows with a null id are kept and
    have a null component. Rows sharing an id are treated as one document with the links of all its
    texts. Other columns are ignored, and empty input produces an empty result.
    """
    threshold = exact_threshold(similarity)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), valid_text(text).alias("text")
    )
    summarize_udf = text_udf(
        partial(_summarize_fingerprints, scheme),
        f"struct<{SUMMARY_FIELDS}, elements: array<bigint>>",
    )

    def build_clusters() -> DataFrame:
        summaries = materialize(
            with_struct_fields(texts, summarize_udf("text")).drop("text")
        )
        clusters = cluster_similar_documents(
            summaries.drop("elements"),
            threshold,
            index=partial(_index_rarest_spots, threshold, summaries.drop("sketch")),
            screen=partial(_build_overlap_filter, threshold),
            with_sets=lambda doc_ids: lookup_narrow(summaries, doc_ids, ["doc_id"]),
            repeats_pairs=True,
        )
        return clusters.withColumnRenamed("size", "n_spots")

    return materialize_result(documents.sparkSession, build_clusters)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    batch = Texts.of(texts).lower()
    words = batch.words(LETTER_OR_DIGIT)
    return batch.hashes(words), words.offsets


def _summarize_fingerprints(scheme: SpotScheme, texts: pa.Array) -> pa.Array:
    """Summarize each text's fingerprint, including a parity sketch of its spots.

    Each spot flips one bit, so the Hamming distance between two sketches is a lower bound on the
    size of the symmetric difference of their sets.
    """
    spots, offsets = scheme.spots(texts)
    bit_idx = _SKETCH_BITS * owners(offsets) + spots.view(np.int64) % _SKETCH_BITS
    flip_counts = np.bincount(bit_idx, minlength=_SKETCH_BITS * len(texts)).reshape(
        len(texts), -1
    )
    elements = to_list_array(spots.view(np.int64), offsets)
    return summarize_sets(
        spots, offsets, np.packbits(flip_counts % 2, axis=1), elements=elements
    )


def _count_spots(sets: DataFrame, distinct: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the frequency of each shared spot and the number of unshared spots per document.

    Documents that only contain duplicates of the ``distinct`` fingerprints are excluded.
    """
    sets = sets.dropna(subset="doc_id")
    duplicate_ids = lookup(
        sets.select("doc_id"), distinct.select("doc_id"), ["doc_id"], "left_anti"
    )
    deduplicated = lookup_narrow(
        sets, materialize(duplicate_ids), ["doc_id"], "left_anti"
    )
    spots = deduplicated.select("doc_id", F.explode("elements").alias("spot"))
    spot_counts = spots.groupBy("spot").agg(
        F.count("*").alias("count"), F.min("doc_id").alias("owner")
    )
    is_shared = F.col("count") > 1
    by_spot_or_doc = spot_counts.groupBy(
        F.when(is_shared, F.col("spot")).alias("spot"),
        F.when(~is_shared, F.col("owner")).alias("doc_id"),
    )
    counts = materialize(by_spot_or_doc.agg(F.sum("count").alias("count")))
    return counts.drop("doc_id").dropna(), counts.drop("spot").dropna()


def _find_matchable_ids(
    threshold: Fraction, distinct: DataFrame, unshared_counts: DataFrame
) -> DataFrame:
    """Return the ids with enough shared spots for at least their smallest fingerprint to match."""
    sizes = distinct.groupBy("doc_id").agg(
        F.sum("size").alias("all"), F.min("size").alias("least")
    )
    n_shared = F.col("all") - F.ifnull("count", F.lit(0))
    can_match = n_shared * threshold.denominator >= F.col("least") * threshold.numerator
    return materialize(
        sizes.join(unshared_counts, "doc_id", "left").where(can_match).select("doc_id")
    )


def _index_rarest_spots(
    threshold: Fraction, sets: DataFrame, distinct: DataFrame
) -> DataFrame:
    """Build an inverted index of distinct fingerprints, keyed by rare spot and length partition.

    Length filtering: the size ratio of similar sets is bounded by the threshold, so they fall in
    the same or adjacent partitions. Prefix filtering: similar sets can differ in only a limited
    number of spots, so their prefixes must overlap when spots are ordered rarest first.

    Counting shuffles all spots once. Only documents from :func:`_find_matchable_ids` have their
    spots ranked.
    """
    shared_counts, unshared_counts = _count_spots(sets, distinct)
    candidates = lookup_narrow(
        sets, _find_matchable_ids(threshold, distinct, unshared_counts), ["doc_id"]
    )
    spots = first_row_per_group(candidates, ["digest"], ["doc_id"]).select(
        "doc_id", "digest", "size", F.explode("elements").alias("spot")
    )
    size = F.col("size")
    digest_window = Window.partitionBy("digest")
    # Rank from the most frequent spot, so omitting unshared spots (the rarest) changes no ranks.
    frequency_rank = F.row_number().over(
        digest_window.orderBy(F.desc("count"), F.desc("spot"))
    )
    ranked = lookup(spots, shared_counts, ["spot"]).withColumn(
        "from_commonest", frequency_rank
    )
    is_in_prefix = F.col("from_commonest").cast("bigint") * threshold.denominator >= (
        size * threshold.numerator
    )
    partition = length_partition(size, threshold)
    keys = F.array(*(F.xxhash64("spot", partition + offset) for offset in (0, 1)))
    return materialize(
        ranked.where(is_in_prefix).select(F.explode(keys).alias("key"), "doc_id")
    )


def _build_overlap_filter(
    threshold: Fraction, rows: BucketedSketches
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a filter that prunes pairs whose sizes or sketches rule out the required overlap."""
    sketches = rows.sketches.view(np.uint64)

    def can_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes = rows.sizes[left], rows.sizes[right]
        hamming_distance = np.bitwise_count(sketches[left] ^ sketches[right]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            np.minimum(*sizes), (sum(sizes) - hamming_distance) // 2
        )
        return meets_threshold(threshold, max_overlap, *sizes)

    return can_match
