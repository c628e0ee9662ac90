"""An exact k-nearest-neighbor join.

A k-d tree built from a bounded sample of the candidates partitions the space into roughly balanced
cells, at least one per core. Each query searches its home cell first to bound its search radius,
then searches only the other cells within that radius. Candidates are broadcast instead only when
they are a separate DataFrame whose row count is within the broadcast threshold.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.operators import point_search
from hemwise.operators.ranking import filter_by_dense_rank
from hemwise.sources.scratch import materialize, materialize_with_metrics

MAX_PANEL_POINTS = 5_000
MIN_CELL_POINTS, CELL_POINTS = 1_000, 50_000
CELL_QUERIES = 50_000
MAX_SAMPLE_POINTS = 500_000

_SAMPLE_POINTS_PER_CELL = 64
_MIN_SAMPLE_POINTS_PER_CELL = 8
_POINT_SCHEMA = (
    "id bigint, label string, group string, point array<double>, owner string"
)
_QUERY_SCHEMA = f"{_POINT_SCHEMA}, excluded_id bigint, reach double"
_CELL_FIELD = "cell bigint"
_MATCHES_FIELD = "matches array<struct<distance: double, id: bigint, label: string>>"

# Serialize the search code with the task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(point_search)


def as_points(
    rows: DataFrame,
    id_column: str,
    group: Sequence[Column],
    point: Sequence[Column | str],
    *,
    label: str | None = None,
    owner: str | None = None,
) -> DataFrame:
    """Project rows to the input schema of :func:`nearest`.

    The id and label together must uniquely identify a row, and the coordinates must be finite.
    """
    group_key = F.to_json(F.array(*(key.cast("string") for key in group)))
    point_columns = [
        F.col(id_column).alias("id"),
        (F.col(label) if label else F.lit("")).alias("label"),
        group_key.alias("group"),
        F.array(F.hash(group_key).cast("double"), *point).alias("point"),
    ]
    return rows.select(
        *point_columns, *([F.col(owner).alias("owner")] if owner else [])
    )


def nearest(
    queries: DataFrame, count: int, candidates: DataFrame | None = None
) -> DataFrame:
    """Return each query's ``id`` and ``label``, and its ``count`` nearest neighbors in ``matches``.

    A candidate is eligible if it is in the query's group and does not share its owner. Without
    ``candidates``, this is a self-join that excludes the query's own id. Each match is a
    ``(distance, id, label)`` struct with the Euclidean distance; matches sort by those fields.
    """
    is_self_join = candidates is None
    if is_self_join:
        queries, query_count = _materialize(queries)
        candidates = queries
    excluded_id = F.col("id") if is_self_join else F.lit(None).cast("bigint")
    has_owners = "owner" in candidates.columns
    queries = _with_default_owner(queries).withColumns(
        {"excluded_id": excluded_id, "reach": F.lit(math.inf)}
    )
    candidates = _materialize(
        _with_default_owner(_prune_tied_candidates(candidates, count))
    )
    if candidates.size > (0 if is_self_join else MAX_PANEL_POINTS):
        materialized = (
            _Materialized(queries, query_count)
            if is_self_join
            else _materialize(queries)
        )
        return _nearest_by_cells(materialized, candidates, count, has_owners)
    candidates_bc = queries.sparkSession.sparkContext.broadcast(
        candidates.rows.toArrow()
    )
    matches_df = _map_tables(
        queries,
        lambda rows: point_search.search(rows, candidates_bc.value, count),
        _QUERY_SCHEMA,
        _MATCHES_FIELD,
    )
    return matches_df.select("id", "label", "matches")


class _Materialized(NamedTuple):
    rows: DataFrame
    size: int


def _materialize(rows: DataFrame) -> _Materialized:
    materialized_df, metrics = materialize_with_metrics(rows, size=F.count("*"))
    return _Materialized(materialized_df, metrics["size"])


def _with_default_owner(points: DataFrame) -> DataFrame:
    if "owner" in points.columns:
        return points
    return points.withColumn("owner", F.lit(None).cast("string"))


def _prune_tied_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Drop candidates that always lose the tie-break, as no split can separate duplicate points.

    A query excludes at most one id and one owner, so its nearest matches are always retained.
    """
    # Sorting by a hash first avoids most comparisons of full coordinate arrays.
    point_keys = ["_hash", "group", "point"]
    max_rank = count + 1
    candidates = candidates.withColumn("_hash", F.xxhash64("point"))
    if "owner" in candidates.columns:
        candidates = filter_by_dense_rank(
            candidates, [*point_keys, "owner"], "id", max_rank
        )
        max_rank *= 2
    return filter_by_dense_rank(candidates, point_keys, "id", max_rank).drop("_hash")


def _nearest_by_cells(
    queries: _Materialized, candidates: _Materialized, count: int, has_owners: bool
) -> DataFrame:
    sc = queries.rows.sparkSession.sparkContext
    points = candidates.rows
    points_per_core = candidates.size / sc.defaultParallelism
    points_per_cell = min(CELL_POINTS, max(MIN_CELL_POINTS, points_per_core))
    fraction = min(
        1.0,
        _SAMPLE_POINTS_PER_CELL / points_per_cell,
        MAX_SAMPLE_POINTS / candidates.size,
    )
    sample = points.sample(fraction, seed=0).toArrow() or points.limit(1).toArrow()
    samples_per_cell = max(
        _MIN_SAMPLE_POINTS_PER_CELL, math.ceil(fraction * points_per_cell)
    )
    # Capture the tree in closures: a broadcast uses plain pickle, so executors would need this package.
    tree = point_search.KdTree(point_search.coordinates(sample), samples_per_cell)

    def route_to_home(rows: pa.Table) -> pa.Table:
        return point_search.assign_home_cells(rows, tree)

    cell_candidates = materialize(
        _map_tables(points, route_to_home, _POINT_SCHEMA, _CELL_FIELD)
    )
    pruning_bc = sc.broadcast(
        (_find_single_owner_cells(cell_candidates) if has_owners else {}, sample)
    )

    def route_to_neighbors(rows: pa.Table) -> pa.Table:
        return point_search.replicate_to_neighbor_cells(
            rows, tree, *pruning_bc.value, count
        )

    def search_cells(
        rows: DataFrame, route: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        sides = _salt_hot_cells(
            _map_tables(rows, route, _QUERY_SCHEMA, _CELL_FIELD),
            cell_candidates,
            queries.size,
        )
        return _search(
            *sides, count, tasks=max(len(tree.members), sc.defaultParallelism)
        )

    home_matches = materialize(search_cells(queries.rows, route_to_home))
    neighbor_matches = search_cells(home_matches.drop("matches"), route_to_neighbors)
    top_matches = F.slice(F.sort_array(F.flatten(F.collect_list("matches"))), 1, count)
    return (
        home_matches.unionByName(neighbor_matches)
        .groupBy("id", "label")
        .agg(top_matches.alias("matches"))
    )


def _find_single_owner_cells(candidates: DataFrame) -> dict[int, str]:
    """Map each single-owner cell to its owner, so that owner's queries can skip the cell."""
    has_single_owner = (F.min("owner") == F.max("owner")) & (
        F.count("owner") == F.count("*")
    )
    owners = candidates.groupBy("cell").agg(
        F.when(has_single_owner, F.min("owner")).alias("owner")
    )
    return dict(owners.dropna().collect())


def _salt_hot_cells(
    queries: DataFrame, candidates: DataFrame, query_count: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``copy`` salt to both sides, splitting a hot cell's queries and replicating its candidates."""
    if query_count <= CELL_QUERIES:
        return queries.withColumn("copy", F.lit(0)), candidates.withColumn(
            "copy", F.lit(0)
        )
    # Safe to broadcast: one row per cell, and there are no more cells than sampled points.
    salt_counts = F.broadcast(
        queries.groupBy("cell").agg(F.ceil(F.count("*") / CELL_QUERIES).alias("copies"))
    )
    salted_queries = queries.join(salt_counts, "cell").select(
        *queries.columns, F.pmod(F.hash("id", "label"), "copies").alias("copy")
    )
    replicated_candidates = candidates.join(salt_counts, "cell").select(
        *candidates.columns,
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
    )
    return salted_queries, replicated_candidates


def _search(
    queries: DataFrame, candidates: DataFrame, count: int, tasks: int
) -> DataFrame:
    # Repartition explicitly: the data is small but CPU-intensive, so AQE would use too few tasks.
    keys = "cell", "copy"
    left, right = (
        side.repartition(tasks, *keys).groupBy(*keys) for side in (queries, candidates)
    )
    return left.cogroup(right).applyInArrow(
        lambda cell_queries, points: point_search.search(
            cell_queries.drop_columns("copy"), points, count
        ),
        f"{_QUERY_SCHEMA}, cell bigint, {_MATCHES_FIELD}",
    )


def _map_tables(
    rows: DataFrame, transform: Callable[[pa.Table], pa.Table], *columns: str
) -> DataFrame:
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from transform(pa.Table.from_batches([batch])).to_batches()

    return rows.mapInArrow(transform_batches, ", ".join(columns))
