"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

As in Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024), only documents longer
than a sequence are split. Pieces are assigned longest first, each to the fullest sequence with
enough space. This implementation adds two constraints: the sequence must not already contain the
piece's duplicate cluster, and must be below the limit for the piece's source.

Documents are hash-partitioned into shards of bounded size, and each shard is packed independently.
Hashing the whole row avoids skew from a hot source or cluster.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.llm.batches import split_batches_by_key, valid_text
from hemwise.llm.kernels.segments import (
    to_list_array,
    expand_segments,
    counts_to_offsets,
    segment_sums,
)
from hemwise.llm.kernels.tokenizer import Tokenizer, Vocabulary
from hemwise.operators.joins import lookup_narrow
from hemwise.sources.scratch import materialize_with_metrics

END_OF_TEXT = "<|endoftext|>"

_SEQUENCE_SCHEMA = """
    sequence_id bigint, n_tokens bigint, doc_ids array<bigint>, piece_nos array<bigint>,
    piece_tokens array<bigint>, sources array<string>, token_ids array<int>
"""
# Per-row overhead added to the text size. This also bounds the number of rows per shard.
_ROW_BYTES = 1024
_MAX_UNSALTED_DUPLICATES = 16


@dataclass(order=True, slots=True)
class _Bin:
    """A partially filled sequence. ``sources`` and ``clusters`` are bitmasks of disallowed keys."""

    room: int
    number: int
    sources: int = field(default=0, compare=False)
    clusters: int = field(default=0, compare=False)


def pack_sequences(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    capacity: int = 2048,
    text: str = "text",
    source: str | None = "source",
    cluster: str | None = None,
    max_per_source: int = 2,
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, one row per ``sequence_id``.

    ``token_ids`` holds the sequence's ``n_tokens`` tokens. ``doc_ids``, ``piece_nos`` (zero-based),
    ``piece_tokens`` and ``sources`` describe its pieces in order. Every document ends with
    ``END_OF_TEXT``, and each of its tokens appears in exactly one sequence. A sequence contains at
    most ``max_per_source`` pieces per source and one piece per ``cluster``, which defaults to the
    text itself. Pass ``source=None`` to disable the source limit.

    A null or empty text yields only the end token. A null source or cluster never conflicts, and a
    null ``doc_id`` is preserved. Duplicate rows are all packed, with the cluster constraint keeping
    them in separate sequences. Ties are broken by row hash, other columns are ignored, and empty
    input produces no sequences.
    """
    if min(capacity, max_per_source) < 1:
        raise ValueError("capacity and max_per_source must be at least 1.")
    text_col = F.coalesce(valid_text(text), F.lit(""))
    input_df = documents_df.select(
        F.col("doc_id").cast("bigint"),
        text_col.alias("text"),
        (valid_text(source) if source else F.lit(None).cast("string")).alias("source"),
        (valid_text(cluster) if cluster else F.xxhash64(text_col)).alias("cluster"),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for shard in split_batches_by_key(batches, "shard"):
            tokenizer = tokenizer or Tokenizer(vocabulary, [END_OF_TEXT])
            yield _pack_shard(shard, tokenizer, capacity, max_per_source)

    sharded_df = _with_shards(input_df, shard_bytes).repartition("shard")
    return sharded_df.sortWithinPartitions("shard", "row_hash").mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )


def pack_best_fit(
    lengths: Sequence[int],
    source_bits: Sequence[int],
    cluster_bits: Sequence[int],
    capacity: int,
    max_per_source: int,
) -> list[int]:
    """Return each piece's bin ID. Sources and clusters are single-bit masks, or 0 for no conflict."""
    open_bins: list[_Bin] = []
    bin_ids = [0] * len(lengths)
    source_counts = Counter()
    num_bins = 0
    for piece_index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[piece_index]
        source_bit = source_bits[piece_index]
        cluster_bit = cluster_bits[piece_index]
        best_fit_index = bisect_left(
            open_bins, length, key=lambda candidate: candidate.room
        )
        for bin_index, candidate in enumerate(
            open_bins[best_fit_index:], best_fit_index
        ):
            if not (candidate.sources & source_bit or candidate.clusters & cluster_bit):
                target_bin = open_bins.pop(bin_index)
                break
        else:
            target_bin = _Bin(capacity, num_bins)
            num_bins = num_bins + 1
        bin_ids[piece_index] = target_bin.number
        target_bin.room -= length
        target_bin.clusters |= cluster_bit
        source_counts[target_bin.number, source_bit] += 1
        if source_counts[target_bin.number, source_bit] >= max_per_source:
            target_bin.sources |= source_bit
        if target_bin.room:
            insort(open_bins, target_bin)
    return bin_ids


def _with_shards(df: DataFrame, shard_bytes: int) -> DataFrame:
    """Add ``row_hash`` and ``shard``, salting heavily duplicated rows with their partition ID."""
    df = df.withColumn("row_hash", F.xxhash64(*df.columns))
    hash_stats_df = df.groupBy("row_hash").agg(
        F.count("*").alias("repeats"),
        F.sum(F.octet_length("text") + _ROW_BYTES).alias("bytes"),
    )
    is_hot_key = F.col("repeats") > _MAX_UNSALTED_DUPLICATES
    # Aggregate all other rows under a null hash, which never matches in the join.
    hot_keys_df, metrics = materialize_with_metrics(
        hash_stats_df.groupBy(
            F.when(is_hot_key, F.col("row_hash")).alias("row_hash")
        ).agg(F.sum("bytes").alias("bytes")),
        bytes=F.sum("bytes"),
    )
    num_shards = math.ceil((metrics["bytes"] or 1) / shard_bytes)
    salt = F.when(F.col("bytes").isNotNull(), F.spark_partition_id())
    joined_df = lookup_narrow(df, hot_keys_df, ["row_hash"], "left")
    return joined_df.select(
        *df.columns, F.pmod(F.xxhash64("row_hash", salt), num_shards).alias("shard")
    )


def _pack_shard(
    shard: pa.RecordBatch, tokenizer: Tokenizer, capacity: int, max_per_source: int
) -> pa.RecordBatch:
    tokens, offsets = tokenizer.encode(shard["text"])
    tokens = np.insert(tokens, offsets[1:], tokenizer.marker_ids[END_OF_TEXT])
    doc_lengths = np.diff(offsets) + 1
    row_indices, piece_indices = expand_segments(-(-doc_lengths // capacity))
    piece_lengths = np.minimum(
        doc_lengths[row_indices] - capacity * piece_indices, capacity
    )
    conflict_bits = (
        _assign_conflict_bits(shard[name].take(row_indices))
        for name in ("source", "cluster")
    )
    bin_ids = np.array(
        pack_best_fit(piece_lengths.tolist(), *conflict_bits, capacity, max_per_source)
    )

    order = np.argsort(bin_ids, kind="stable")
    bin_offsets = counts_to_offsets(np.bincount(bin_ids))
    sequence_lengths = segment_sums(piece_lengths[order], bin_offsets)
    packed_tokens = (
        to_list_array(tokens, counts_to_offsets(piece_lengths)).take(order).flatten()
    )
    return pa.record_batch(
        {
            "sequence_id": (shard["shard"][0].as_py() << 32)
            + np.arange(len(sequence_lengths)),
            "n_tokens": sequence_lengths,
            "doc_ids": to_list_array(
                shard["doc_id"].take(row_indices[order]), bin_offsets
            ),
            "piece_nos": to_list_array(piece_indices[order], bin_offsets),
            "piece_tokens": to_list_array(piece_lengths[order], bin_offsets),
            "sources": to_list_array(
                shard["source"].take(row_indices[order]), bin_offsets
            ),
            "token_ids": to_list_array(
                packed_tokens, counts_to_offsets(sequence_lengths)
            ),
        }
    )


def _assign_conflict_bits(keys: pa.Array) -> list[int]:
    """Assign a bit to each duplicated key. Unique and null keys cannot conflict and get 0."""
    keys = keys.to_pylist()
    duplicate_keys = (
        key for key, count in Counter(keys).items() if count > 1 and key is not None
    )
    bit_by_key = {key: 1 << position for position, key in enumerate(duplicate_keys)}
    return [bit_by_key.get(key, 0) for key in keys]
