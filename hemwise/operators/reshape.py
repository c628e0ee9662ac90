"""Projection helpers and conversion of measures between wide and long format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.functions.measures import is_measured


def select_with_pushdown_barrier(
    rows: DataFrame, kept: Sequence[str], **expensive_columns: Column
) -> DataFrame:
    """Select ``kept`` and ``expensive_columns`` so that downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions into it. It does
    not do so with the output of a generator.
    """
    values = F.struct(*(value.alias(name) for name, value in expensive_columns.items()))
    return rows.select(*kept, F.inline(F.array(values)))


def unpivot_measures(
    rows: DataFrame,
    ids: Sequence[Column | str],
    measures: Mapping[str, Column] | Sequence[str],
) -> DataFrame:
    """Unpivot to one row of ``ids``, ``measure`` and ``value`` per finite, positive measure."""
    if isinstance(measures, Mapping):
        measures = [value.alias(name) for name, value in measures.items()]
    long_df = rows.unpivot(list(ids), list(measures), "measure", "value")
    return long_df.where(is_measured(F.col("value")))


def pivot_measures(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    measures: Sequence[str],
    struct_name: str,
) -> DataFrame:
    """Pivot to one row per key, with a struct that holds each measure's value, or null if missing."""
    fields = [
        F.max(F.when(F.col("measure") == measure, value)).alias(measure)
        for measure in measures
    ]
    return rows.groupBy(*keys).agg(F.struct(*fields).alias(struct_name))
