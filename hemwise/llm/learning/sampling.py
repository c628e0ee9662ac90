"""Deterministic, size-limited training samples, independent of row order and partitioning."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.operators.ranking import first_row_per_group


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def collect_examples(
    documents_df: DataFrame, labels_df: DataFrame, limit: int, **features: Column
) -> pa.RecordBatch:
    """Collect ``features`` and a ``labels`` list of 0/1 values for at most ``limit`` documents.

    Both inputs must have ``doc_id``; every other column of ``labels_df`` is a label. IDs are sampled
    first, so only the sampled texts are shuffled. Label rows containing a null are dropped.
    Duplicate IDs resolve to the maximum of each label and the first document in sort order.
    """
    non_null_labels_df = labels_df.dropna()
    sample_fraction = 2 * limit / max(non_null_labels_df.count(), 1)
    label_aggs = (
        F.max(F.col(name).cast("int") != 0) for name in labels_df.drop("doc_id").columns
    )
    sampled_labels_df = (
        non_null_labels_df.where(hash_uniform("doc_id") < sample_fraction)
        .groupBy("doc_id")
        .agg(F.array(*label_aggs).cast("array<int>").alias("labels"))
        .orderBy(hash_uniform("doc_id"), "doc_id")
        .limit(limit)
    )
    deduplicated_df = first_row_per_group(
        documents_df.join(F.broadcast(sampled_labels_df), "doc_id"),
        ["doc_id"],
        documents_df.columns,
    )
    features_df = deduplicated_df.select(
        "doc_id", "labels", *(expr.alias(name) for name, expr in features.items())
    )
    sample = features_df.toArrow().sort_by("doc_id")
    return pa.record_batch(
        [column.combine_chunks() for column in sample], sample.schema
    )
