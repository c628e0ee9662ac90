"""Skew-tolerant running aggregates over ordered groups of any size.

A window function processes each group in a single task. This module first detects hot keys, whose
groups are too large for that, and range-partitions them into evenly sized slices. Each slice is
scanned independently, then combined with the other slices' contribution from a table with one row
per slice. All other groups use a regular window.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemwise.operators.joins import lookup
from hemwise.sources.scratch import materialize, materialize_with_metrics

HOT_KEY_ROWS = 200_000
MAX_HOT_KEYS = 50_000
MAX_SLICES = 100_000

# This many sampled rows estimate a key's row count to within about 10%.
_SAMPLED_PER_HOT_KEY = 100
_KEY, _SLICE, _TIE = "_key", "_slice", "_tie"


class RunningAggregate(NamedTuple):
    """An aggregate over the rows strictly before, or strictly after, the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column) -> RunningAggregate:
    """Define a running sum over the following rows, which is 0 for the last row."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Define a maximum over the preceding rows. A struct led by the sort key gives the latest row."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Define a minimum over the following rows."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return estimated row counts, by key hash, for the largest keys that are too big for one task.

    The estimate comes from a small sample. A missed key just falls back to a regular window.
    """
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / HOT_KEY_ROWS)
    estimated_rows = F.ceil(F.count("*") / fraction).alias("rows")
    counts_df = (
        rows.sample(fraction, seed=0).groupBy(_key_hash(keys)).agg(estimated_rows)
    )
    hot_keys_df = counts_df.where(F.col("rows") > HOT_KEY_ROWS)
    return dict(hot_keys_df.orderBy(F.desc("rows")).take(MAX_HOT_KEYS))


def has_hot_key(keys: Sequence[str], hot_keys: Mapping[int, int]) -> Column:
    """Return whether a row's ``keys`` are among those detected by :func:`find_hot_keys`."""
    return _key_hash(keys).isin(list(hot_keys))


def materialize_with_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, dict[int, int]]:
    """Materialize rows to avoid recomputation and return them with their :func:`find_hot_keys` result."""
    materialized_df, metrics = materialize_with_metrics(rows, rows=F.count("*"))
    return materialized_df, (
        find_hot_keys(materialized_df, keys) if metrics["rows"] > HOT_KEY_ROWS else {}
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    hot_keys: Mapping[int, int],
) -> DataFrame:
    """Add running aggregates, computed per group of ``keys`` in ascending ``order``.

    ``hot_keys`` affects only partitioning, so it may come from :func:`find_hot_keys` on any table
    that is cheap to scan and has roughly the same keys.
    """
    if not hot_keys:
        return _apply_windows(rows, keys, order, columns)
    is_hot = has_hot_key(keys, hot_keys)
    # The tie-breaker id lets equal rows span slices. Materializing keeps it stable across task retries.
    hot_df = materialize(
        rows.where(is_hot).withColumn(_TIE, F.monotonically_increasing_id())
    )
    num_slices = min(math.ceil(sum(hot_keys.values()) / HOT_KEY_ROWS), MAX_SLICES)
    hot_df = _apply_windows_in_slices(
        hot_df, keys, [*order, _TIE], columns, num_slices
    ).drop(_TIE)
    return _apply_windows(rows.where(~is_hot), keys, order, columns).unionByName(hot_df)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    hot_keys: Mapping[int, int],
) -> DataFrame:
    """Add a new column for each of ``values`` with its sum over the row's group of ``keys``.

    This takes one shuffle. Only the ``hot_keys`` groups are aggregated separately and joined back.
    """

    def with_window_totals(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: F.sum(value).over(window) for name, value in values.items()}
        )

    if not hot_keys:
        return with_window_totals(rows)
    is_hot = has_hot_key(keys, hot_keys)
    hot_df = rows.where(is_hot).withColumn(_KEY, F.struct(F.lit(0), *keys))
    totals_df = hot_df.groupBy(_KEY).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    return with_window_totals(rows.where(~is_hot)).unionByName(
        lookup(hot_df, totals_df, [_KEY]).drop(_KEY)
    )


def with_row_number(
    rows: DataFrame, order: Sequence[str], name: str, first: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in ascending ``order``, processing large inputs in slices."""
    materialized_df, hot_keys = materialize_with_hot_keys(rows, [])
    numbered_df = with_running_aggregates(
        materialized_df, [], order, {name: sum_before(F.lit(1))}, hot_keys
    )
    return numbered_df.withColumn(name, F.col(name) + first)


def _apply_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    start: Callable[[str], Column] = lambda name: F.lit(None),
) -> DataFrame:
    """Compute the aggregates with regular windows; ``start`` maps a column name to its initial value."""

    def build_window_expr(name: str, spec: RunningAggregate) -> Column:
        direction = F.desc if spec.looks_ahead else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return spec.combine(spec.aggregate(spec.value).over(frame), start(name))

    return rows.withColumns(
        {name: build_window_expr(name, spec) for name, spec in columns.items()}
    )


def _apply_windows_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    num_slices: int,
) -> DataFrame:
    # Wrap the keys in a struct to make the join null-safe.
    slice_columns = {_KEY: F.struct(F.lit(0), *keys), _SLICE: F.spark_partition_id()}
    sliced_df = materialize(
        rows.repartitionByRange(num_slices, *keys, *order).withColumns(slice_columns)
    )
    totals_df = sliced_df.groupBy(_KEY, _SLICE).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
    )
    offset_specs = {
        name: spec._replace(value=F.col(name)) for name, spec in columns.items()
    }
    offsets_df = _apply_windows(totals_df, [_KEY], [_SLICE], offset_specs)
    joined_df = lookup(sliced_df, offsets_df, [_KEY, _SLICE])
    return _apply_windows(joined_df, [_KEY, _SLICE], order, columns, start=F.col).drop(
        _KEY, _SLICE
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
