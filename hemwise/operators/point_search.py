"""Task-local search for the nearest-neighbor join, implemented on NumPy arrays."""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LEAF_POINTS = 192


class _KdNode(NamedTuple):
    low: np.ndarray
    high: np.ndarray
    leaf: int = -1
    axis: int = 0
    halves: tuple = ()


class KdTree:
    """A k-d tree that partitions space into numbered leaves, each with a small subset of the points."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.members: list[np.ndarray] = []
        bound = np.full(points.shape[1], np.inf)
        self._root = self._split(
            points, np.arange(len(points)), -bound, bound, leaf_size
        )

    def homes(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf id with the row indices of the ``points`` inside that leaf."""
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) and node.halves:
                is_left = points[rows, node.axis] <= node.halves[0].high[node.axis]
                stack += zip(node.halves, (rows[is_left], rows[~is_left]))
            elif len(rows):
                yield node.leaf, rows

    def within(
        self, points: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf id with the row indices of the ``points`` within radius ``reach`` of it."""
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            coords = points[rows]
            distances = _distances(coords, np.clip(coords, node.low, node.high))
            rows = rows[np.isfinite(distances) & (distances <= reach[rows])]
            if len(rows) and node.halves:
                stack += [(child, rows) for child in node.halves]
            elif len(rows):
                yield node.leaf, rows

    def _split(self, points, rows, low, high, leaf_size) -> _KdNode:
        if (
            len(rows) <= leaf_size
            or not (axis_varies := np.ptp(points[rows], axis=0) > 0).any()
        ):
            self.members.append(rows)
            return _KdNode(low, high, leaf=len(self.members) - 1)
        # Split by group first, then by widest IQR, which is robust to values in the wrong unit.
        q1, median, q3 = np.quantile(
            points[rows], [0.25, 0.5, 0.75], axis=0, method="lower"
        )
        axis = (
            0 if axis_varies[0] else int(np.argmax(np.where(axis_varies, q3 - q1, -1)))
        )
        values = points[rows, axis]
        threshold = (
            median[axis]
            if median[axis] < values.max()
            else values[values < values.max()].max()
        )
        axis_mask = np.arange(len(low)) == axis
        left = (rows[values <= threshold], low, np.where(axis_mask, threshold, high))
        right = (
            rows[values > threshold],
            np.where(axis_mask, np.nextafter(threshold, np.inf), low),
            high,
        )
        children = tuple(
            self._split(points, *side, leaf_size) for side in (left, right)
        )
        return _KdNode(low, high, axis=axis, halves=children)


def coordinates(rows: pa.Table) -> np.ndarray:
    """Return the ``point`` column of a non-empty table as a matrix."""
    return pc.list_flatten(rows["point"]).to_numpy().reshape(rows.num_rows, -1)


def search(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """Add ``matches``: each query's nearest eligible candidates within its search radius, ``reach``.

    If a query has ``count`` matches, its radius is reduced to the distance of the farthest one.
    """
    candidates = candidates.sort_by([("id", "ascending"), ("label", "ascending")])
    reach = queries["reach"].to_numpy().copy()
    empty_pairs = (np.empty(0, int), np.empty(0, int), np.empty(0))
    pairs = (
        _find_candidate_pairs(queries, candidates, count, reach)
        if queries and candidates
        else []
    )
    query_idx, candidate_idx, distances = map(np.concatenate, zip(empty_pairs, *pairs))

    order = np.lexsort((candidate_idx, distances, query_idx))
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k = order[rank < count]
    kth = order[rank == count - 1]
    reach[query_idx[kth]] = distances[kth]
    neighbors = candidates.select(["id", "label"]).take(candidate_idx[top_k])
    fields = [
        pa.array(distances[top_k]),
        *(column.combine_chunks() for column in neighbors.columns),
    ]
    offsets = np.searchsorted(query_idx[top_k], np.arange(queries.num_rows + 1)).astype(
        np.int32
    )
    matches = pa.StructArray.from_arrays(fields, ["distance", "id", "label"])
    return _with_columns(
        queries, reach=reach, matches=pa.ListArray.from_arrays(offsets, matches)
    )


def assign_home_cells(rows: pa.Table, cells: KdTree) -> pa.Table:
    """Add ``cell``: the id of the leaf that contains each point."""
    return _route_to_cells(rows, cells.homes(coordinates(rows)))


def replicate_to_neighbor_cells(
    queries: pa.Table,
    cells: KdTree,
    single_owner_cells: Mapping[int, str],
    sample: pa.Table,
    count: int,
) -> pa.Table:
    """Replicate each query to every cell that may contain a better match, except its home cell.

    If the home cell had too few matches, a ``sample`` of all candidates bounds the search radius.
    """
    reach = queries["reach"].to_numpy().copy()
    home_cells = queries["cell"].to_numpy()
    if (is_unbounded := np.isinf(reach)).any():
        reach[is_unbounded] = search(queries.filter(is_unbounded), sample, count)[
            "reach"
        ].to_numpy()
    owners = queries["owner"].to_numpy()
    assignments = []
    for cell, rows in cells.within(coordinates(queries), reach):
        if cell in single_owner_cells:
            rows = rows[owners[rows] != single_owner_cells[cell]]
        assignments.append((cell, rows[home_cells[rows] != cell]))
    return _route_to_cells(_with_columns(queries, reach=reach), assignments)


def _route_to_cells(
    table: pa.Table, assignments: Iterable[tuple[int, np.ndarray]]
) -> pa.Table:
    cells, rows = zip(*assignments)
    cell_ids = np.repeat(np.array(cells, np.int64), [len(indices) for indices in rows])
    return _with_columns(table.take(np.concatenate(rows)), cell=cell_ids)


def _with_columns(table: pa.Table, **columns) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def _find_candidate_pairs(
    queries: pa.Table, candidates: pa.Table, count: int, reach: np.ndarray
) -> list:
    """Return per-leaf query indices, candidate indices and distances that include all nearest matches."""
    query_points = coordinates(queries)
    candidate_points = coordinates(candidates)
    groups = _factorize(queries["group"], candidates["group"])
    owners = _factorize(queries["owner"], candidates["owner"])
    ids = _factorize(queries["excluded_id"], candidates["id"])
    tree = KdTree(candidate_points, _LEAF_POINTS)

    def search_leaf(leaf: int, rows: np.ndarray) -> tuple:
        """Return the leaf's eligible pairs within the search radius, tightening ``reach`` in place."""
        members = tree.members[leaf]
        if np.ptp(owners[1][members]) == 0:
            # If all points in the leaf share one owner, skip that owner's queries.
            rows = rows[owners[0][rows] != owners[1][members[0]]]
        query_idx = rows[:, None]
        is_eligible = (
            (groups[0][query_idx] == groups[1][members])
            & (owners[0][query_idx] != owners[1][members])
            & (ids[0][query_idx] != ids[1][members])
        )
        distances = np.where(
            is_eligible,
            _distances(query_points[query_idx], candidate_points[members]),
            np.inf,
        )
        if len(members) >= count:
            reach[rows] = np.minimum(
                reach[rows], np.partition(distances, count - 1)[:, count - 1]
            )
        row_idx, member_idx = np.nonzero(is_eligible & (distances <= reach[query_idx]))
        return rows[row_idx], members[member_idx], distances[row_idx, member_idx]

    # Searching a query's own leaf first tightens its radius enough to prune most other leaves.
    for leaf, rows in tree.homes(query_points):
        search_leaf(leaf, rows)
    return [search_leaf(leaf, rows) for leaf, rows in tree.within(query_points, reach)]


def _factorize(left: pa.ChunkedArray, right: pa.ChunkedArray) -> list[np.ndarray]:
    """Encode both arrays with shared numeric codes. Null becomes NaN, which never compares equal."""
    encoded = pa.concat_arrays(left.chunks + right.chunks).dictionary_encode()
    return np.split(encoded.indices.to_numpy(zero_copy_only=False), [len(left)])


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return Euclidean distances, or infinity where the group hash (coordinate 0) differs."""
    squared_distances = sum(
        (left[..., axis] - right[..., axis]) ** 2 for axis in range(1, left.shape[-1])
    )
    return np.where(left[..., 0] == right[..., 0], np.sqrt(squared_distances), np.inf)
