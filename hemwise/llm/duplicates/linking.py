"""Cluster similar sets from index buckets without enumerating every pair in a cluster.

Three steps produce the same result as an all-pairs comparison within each bucket:

1. Documents with identical sets are linked and deduplicated to one representative.
2. Each document is compared with its *pivot*, the lowest id it shares a bucket with. This connects
   most of a large near-duplicate cluster, whose members take the pivot as their ``label``. More
   pivots are sampled from buckets that remain oversized, for as long as that makes progress.
3. Buckets that still contain several labels are split into blocks of bounded size. Each pair of
   blocks, a *cell*, uses sketches to filter document pairs with different labels. Full sets are
   shuffled to the cell only for these candidates, and it emits a spanning forest over its labels.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.llm.batches import (
    to_struct_array,
    split_batches_by_key,
    align_batches_by_key,
)
from hemwise.llm.kernels.segments import (
    to_list_array,
    expand_segments,
    from_list_array,
    counts_to_offsets,
    chunk_by_cost,
    segment_sums,
)
from hemwise.llm.kernels.words import Texts, mix64
from hemwise.operators.components import find_component_roots
from hemwise.operators.joins import lookup
from hemwise.operators.ranking import first_row_per_group
from hemwise.sources.scratch import materialize, materialize_with_metrics

SUMMARY_FIELDS = "size: bigint, digest: binary, sketch: binary"
# Target number of set elements and approximate maximum number of documents per block.
BLOCK_ELEMENTS, BLOCK_DOCUMENTS = 2**19, 256
# A bucket is oversized if it fills more blocks than this, excluding its largest label.
CROWDED_BLOCKS = 32

_PAIRS_PER_CHUNK = 2**14
_MIN_SUMMARIES_PER_TASK = 4096
# Resample pivots only if the last round left at most this fraction of the oversized buckets' blocks.
_WORTHWHILE_SHARE = 0.9


class BucketedSketches(NamedTuple):
    """The bucket key, set size and sketch (a row of bytes) of each bucketed document."""

    keys: np.ndarray
    sizes: np.ndarray
    sketches: np.ndarray


# Takes a batch of documents and returns a predicate for which index pairs need a full comparison.
PairFilter = Callable[
    [BucketedSketches], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def exact_threshold(similarity: float) -> Fraction:
    """Convert the similarity threshold to the exact fraction of its decimal literal."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {similarity}."
        )
    return Fraction(similarity).limit_denominator(10**6)


def meets_threshold(threshold: Fraction, overlap, left_size, right_size):
    """Check whether Jaccard similarity meets the threshold. Accepts scalars, arrays or columns."""
    return threshold.denominator * overlap >= threshold.numerator * (
        left_size + right_size - overlap
    )


def summarize_sets(
    hashes: np.ndarray, offsets: np.ndarray, sketches: np.ndarray, **extra_fields
) -> pa.Array:
    """Compute ``SUMMARY_FIELDS`` for each set. The 128-bit ``digest`` identifies identical sets."""
    digests = np.column_stack(
        [segment_sums(half, offsets) for half in (hashes, mix64(hashes))]
    )
    return to_struct_array(
        size=np.diff(offsets),
        digest=_to_binary_array(digests),
        sketch=_to_binary_array(sketches),
        **extra_fields,
    )


def sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    """Convert a column of sketches to a byte matrix with one row per sketch."""
    return np.frombuffer(Texts.of(sketches).data, np.uint8).reshape(len(sketches), -1)


def cluster_similar_documents(
    summaries: DataFrame,
    threshold: Fraction,
    index: Callable[[DataFrame], DataFrame],
    screen: PairFilter,
    with_sets: Callable[[DataFrame], DataFrame],
    *,
    repeats_pairs: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``component_id`` and ``kept`` for each materialized summary.

    ``index`` maps summaries to rows of ``key`` and ``doc_id`` such that similar sets share a key.
    ``with_sets`` adds the sorted ``elements`` to a DataFrame with ``doc_id``. Set ``repeats_pairs``
    if ``screen`` accepts a pair under every shared key, so that the pair is compared only once.
    """
    linkable = summaries.where(F.col("doc_id").isNotNull() & (F.col("size") > 0))
    deduplicated = first_row_per_group(linkable, ["digest"], ["doc_id"])
    distinct, metrics = materialize_with_metrics(deduplicated, rows=F.count("*"))
    representatives = distinct.select("digest", F.col("doc_id").alias("first"))
    duplicate_edges = lookup(
        linkable.select("digest", "doc_id"), representatives, ["digest"]
    ).drop("digest")

    members = _find_shared_buckets(
        index(_repartition_summaries(distinct, metrics["rows"]))
    )
    pivots = materialize(members.groupBy("doc_id").agg(F.min("pivot").alias("pivot")))
    sets = materialize(
        with_sets(pivots).select("doc_id", "pivot", "elements").distinct()
    )
    labels, mixed_buckets = _label_buckets(members.drop("pivot"), sets, threshold)
    cells = _cells(
        members.drop("pivot").join(labels, "doc_id").join(mixed_buckets, "key")
    )
    candidates = _filter_candidates(
        cells.join(distinct.select("doc_id", "size", "sketch"), "doc_id"), screen
    )
    if repeats_pairs:
        candidates = _deduplicate_pairs(candidates).join(labels.drop("load"), "doc_id")
    verified_edges = _confirmed(
        candidates.join(sets.drop("pivot"), "doc_id"), threshold
    )

    edges = duplicate_edges.union(labels.select("doc_id", "label")).union(
        verified_edges
    )
    roots = find_component_roots(edges).toDF("doc_id", "root")
    return summaries.join(roots, "doc_id", "left").select(
        "doc_id",
        "size",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def _repartition_summaries(summaries: DataFrame, rows: int) -> DataFrame:
    """Repartition up to the shuffle partition count, as a small summary yields many index entries."""
    shuffle_partitions = int(
        summaries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return summaries.repartition(
        min(shuffle_partitions, rows // _MIN_SUMMARIES_PER_TASK + 1), "doc_id"
    )


def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose key has multiple documents, adding the key's lowest id as ``pivot``."""
    id_bounds = entries.groupBy("key").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    shared_keys = materialize(
        id_bounds.where(F.col("pivot") < F.col("last")).drop("last")
    )
    return materialize(entries.join(shared_keys, "key"))


def _label_buckets(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Iterate :func:`_assign_labels` and :func:`_find_mixed_buckets`; return labels and buckets."""
    is_oversized = F.col("mixed_blocks") > CROWDED_BLOCKS
    block_count = F.sum(F.when(is_oversized, F.col("mixed_blocks")))
    labels = materialize(_assign_labels(sets, threshold))
    previous_blocks = math.inf
    while True:
        labelled = members.join(labels, "doc_id")
        mixed_buckets, metrics = materialize_with_metrics(
            _find_mixed_buckets(labelled), blocks=block_count
        )
        if (
            not metrics["blocks"]
            or metrics["blocks"] > _WORTHWHILE_SHARE * previous_blocks
        ):
            return labels, mixed_buckets
        previous_blocks = metrics["blocks"]
        pivots = _sample_pivots(
            labelled.join(mixed_buckets.where(is_oversized), "key"),
            seed=previous_blocks,
        )
        new_labels = _assign_labels(
            sets.drop("pivot").join(materialize(pivots), "doc_id"), threshold
        )
        roots = find_component_roots(labels.union(new_labels).drop("load")).toDF(
            "doc_id", "root"
        )
        label = F.coalesce("root", "doc_id").alias("label")
        labels = materialize(
            labels.join(roots, "doc_id", "left").select("doc_id", label, "load")
        )


def _sample_pivots(members: DataFrame, seed: int) -> DataFrame:
    """Sample a pivot for each document from its buckets, excluding each bucket's ``pure_label``."""

    def pick_random(column: str) -> Column:
        return F.min_by(column, F.xxhash64(column, F.lit(seed))).alias("pivot")

    bucket_pivots = (
        members.where(~F.equal_null("label", "pure_label"))
        .groupBy("key")
        .agg(pick_random("doc_id"))
    )
    return (
        lookup(members, bucket_pivots, ["key"])
        .groupBy("doc_id")
        .agg(pick_random("pivot"))
    )


def _assign_labels(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each document's ``label`` (its pivot if similar, otherwise its own id) and ``load``."""

    def count(elements: Column | str) -> Column:
        return F.size(elements).cast("bigint")

    pivot_sets = sets.select(
        F.col("doc_id").alias("pivot"), F.col("elements").alias("hub")
    )
    overlap = count(F.array_intersect("elements", "hub"))
    is_similar = meets_threshold(threshold, overlap, count("elements"), count("hub"))
    label = F.when(is_similar, F.col("pivot")).otherwise(F.col("doc_id"))
    load = count("elements") + BLOCK_ELEMENTS // BLOCK_DOCUMENTS
    grouped = sets.join(pivot_sets, "pivot").groupBy("doc_id")
    return grouped.agg(F.min(label).alias("label"), F.sum(load).alias("load"))


def _find_mixed_buckets(members: DataFrame) -> DataFrame:
    """Find multi-label buckets. The largest label gets its own *pure* blocks if it exceeds a block."""
    label_loads = members.groupBy("key", "label").agg(F.sum("load").alias("load"))
    buckets = label_loads.groupBy("key").agg(
        F.max(F.struct("load", "label")).alias("largest"), F.sum("load").alias("total")
    )
    largest_load = F.col("largest.load")
    total_load = F.col("total")
    pure_load = F.when(largest_load > BLOCK_ELEMENTS, largest_load).otherwise(0)
    return buckets.where(largest_load < total_load).select(
        "key",
        F.when(pure_load > 0, F.col("largest.label")).alias("pure_label"),
        F.ceil(pure_load / BLOCK_ELEMENTS).alias("pure_blocks"),
        F.ceil((total_load - pure_load) / BLOCK_ELEMENTS).alias("mixed_blocks"),
    )


def _cells(members: DataFrame) -> DataFrame:
    """Replicate each member per ``other`` block paired with its ``block``, skipping pure-pure pairs."""
    is_pure = F.equal_null("label", "pure_label")
    pure_blocks = F.col("pure_blocks")
    mixed_blocks = F.col("mixed_blocks")
    doc_hash = F.hash("doc_id")
    block = F.when(is_pure, mixed_blocks + F.pmod(doc_hash, pure_blocks))
    paired_blocks = mixed_blocks + F.when(is_pure, 0).otherwise(pure_blocks)
    replicated = members.select(
        "key",
        "doc_id",
        "label",
        block.otherwise(F.pmod(doc_hash, mixed_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), paired_blocks - 1)).alias("other"),
    )
    cell = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    return replicated.withColumn("cell", cell)


def _filter_candidates(cells: DataFrame, screen: PairFilter) -> DataFrame:
    """Keep cell members that are in a candidate pair. One side lists the other in ``partners``."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_by_key(batches, "cell"):
            left, right = map(
                np.concatenate, zip(*_iter_candidate_pairs(batch, screen), strict=True)
            )
            offsets = counts_to_offsets(np.bincount(left, minlength=len(batch)))
            partners = to_list_array(batch["doc_id"].take(right), offsets)
            with_partners = batch.select(["cell", "doc_id", "label"]).append_column(
                "partners", partners
            )
            yield with_partners.take(np.union1d(left, right))

    schema = "cell bigint, doc_id bigint, label bigint, partners array<bigint>"
    sorted_cells = cells.repartition("cell").sortWithinPartitions(
        "cell", "doc_id", "sketch"
    )
    return sorted_cells.mapInArrow(filter_batches, schema)


def _iter_candidate_pairs(
    batch: pa.RecordBatch, screen: PairFilter
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    cell, key, size, label, block, other_block = (
        batch[name].to_numpy()
        for name in ("cell", "key", "size", "label", "block", "other")
    )
    is_candidate = screen(
        BucketedSketches(key, size, sketches_to_matrix(batch["sketch"]))
    )
    pair_counts = np.searchsorted(cell, cell, "right") - np.arange(len(cell)) - 1
    for chunk in chunk_by_cost(pair_counts, _PAIRS_PER_CHUNK):
        row_indices, positions = expand_segments(pair_counts[chunk])
        left = chunk.start + row_indices
        right = chunk.start + row_indices + positions + 1
        is_eligible = (label[left] != label[right]) & (
            other_block[left] == block[right]
        )
        left = left[is_eligible]
        right = right[is_eligible]
        mask = is_candidate(left, right)
        yield left[mask], right[mask]


def _deduplicate_pairs(candidates: DataFrame) -> DataFrame:
    """Keep each pair only in its lowest cell to avoid shuffling its sets once per shared key."""
    pairs = candidates.select("cell", "doc_id", F.explode("partners").alias("partner"))
    distinct_pairs = pairs.groupBy("doc_id", "partner").agg(F.min("cell").alias("cell"))
    partner_row = F.struct(
        F.col("partner").alias("doc_id"), F.lit(None).alias("partner")
    )
    members = distinct_pairs.select(
        "cell", F.inline(F.array(F.struct("doc_id", "partner"), partner_row))
    )
    return members.groupBy("cell", "doc_id").agg(
        F.collect_list("partner").alias("partners")
    )


def _confirmed(cells: DataFrame, threshold: Fraction) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_by_key(batches, "cell"):
            cells = split_batches_by_key([batch], "cell")
            edges = [
                edge for cell in cells for edge in _iter_spanning_edges(cell, threshold)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["from", "to"]
            )

    sorted_cells = cells.repartition("cell").sortWithinPartitions(
        "cell", "doc_id", "elements"
    )
    return sorted_cells.mapInArrow(verify_batches, "from bigint, to bigint")


def _iter_spanning_edges(
    cell: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield edges between the labels of similar pairs, skipping labels that are already connected."""
    elements, offsets = from_list_array(cell["elements"])
    sets = np.split(elements, offsets[1:-1])
    labels = cell["label"].to_numpy()
    ids = cell["doc_id"].to_numpy()
    components = labels.copy()
    partners, partner_offsets = from_list_array(cell["partners"])
    for left in np.flatnonzero(np.diff(partner_offsets)):
        partner_ids = partners[partner_offsets[left] : partner_offsets[left + 1]]
        for right in np.flatnonzero(
            (ids[:, None] == partner_ids).any(axis=1) & (components != components[left])
        ):
            if components[left] != components[right] and _are_similar(
                sets[left], sets[right], threshold
            ):
                components[components == components[right]] = components[left]
                yield labels[left], labels[right]


def _are_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    overlap = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return meets_threshold(threshold, overlap, len(left), len(right))


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    arrow_type = pa.binary(rows.shape[1] * rows.itemsize)
    buffer = pa.py_buffer(rows.tobytes())
    return pa.Array.from_buffers(arrow_type, len(rows), [None, buffer]).cast(
        pa.binary()
    )
