"""Exact k-nearest-neighbour search for every item, without an all-pairs comparison.

The space is partitioned into cells of bounded size. An item's neighbours within its own cell give
an upper bound on the distance to its true neighbours, so only cells within that radius are
searched. This prunes most cells with a handful of features, but few with dozens of features.

Each item-cell pair is a shuffled row, so cells are large. Within a task, a cell is indexed by a
k-d tree, and an item is only compared with the points in leaves within its search radius.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, struct

from larder.functions.sql_text import array_sql, quote_identifier
from larder.functions.text import has_text
from larder.operators.lookup import lookup_join
from larder.operators.model import fit_scaler
from larder.operators.tiling import Tiling
from larder.spec import DatasetSpec
from larder.workspace import checkpoint_rows, get_shuffle_partitions

MAX_NEIGHBOURS = 100

_BLOCK_ROWS = 512

# Large enough that each child of a split node holds at least MAX_NEIGHBOURS + 1 points.
_LEAF_SIZE = 256

# Pads every radius so that floating-point error cannot exclude a neighbour on the boundary.
_DISTANCE_TOLERANCE = 1e-9


def find_similar_items(mart: DataFrame, spec: DatasetSpec, count: int = 5) -> DataFrame:
    """Find the ``count`` nearest other keys for each key, using standardised features.

    Rows are deduplicated by key, keeping the one with the lexicographically smallest features.
    """
    scaler, _ = fit_scaler(mart, spec.features)
    items_df = (
        mart.filter(has_text(spec.key))
        .groupBy(spec.key)
        .agg(F.min(struct(*spec.features)).alias("_least"))
        .select(spec.key, "_least.*")
    )
    return find_nearest_neighbours(
        scaler.transform(items_df), spec.key, scaler.columns, count
    )


def find_nearest_neighbours(
    items_df: DataFrame,
    key: str,
    coordinate_columns: Sequence[str],
    count: int,
    cell_points: int = 30_000,
) -> DataFrame:
    """Return each item's neighbours as rows of ``key``, ``place``, ``neighbour`` and ``distance``.

    ``key`` must be a unique string column. Distance ties go to the smallest key, so the result
    does not depend on the tiling.
    """
    if not 0 < count <= min(MAX_NEIGHBOURS, cell_points):
        raise ValueError(
            f"Cannot look for {count} neighbours in cells of {cell_points} points"
        )
    # Adding zero normalises -0.0 to 0.0, so that equal points have the same hash.
    point_sql = array_sql(
        f"{quote_identifier(name)} + 0D" for name in coordinate_columns
    )
    points_df = checkpoint_rows(
        items_df.selectExpr(f"{quote_identifier(key)} AS id", f"{point_sql} AS point")
    )

    # Among items with identical coordinates, only the first count + 1 by id can be neighbours.
    duplicate_rank_sql = (
        "row_number() OVER (PARTITION BY xxhash64(point), point ORDER BY id) AS copy"
    )
    candidates_df = checkpoint_rows(
        points_df.selectExpr("*", duplicate_rank_sql)
        .filter(f"copy <= {count + 1}")
        .drop("copy")
    )
    neighbours_df = _search_neighbours(
        candidates_df, len(coordinate_columns), count, cell_points
    )
    return neighbours_df.unionByName(
        _get_excess_duplicate_neighbours(points_df, candidates_df, count)
    ).withColumnRenamed("id", key)


def _get_excess_duplicate_neighbours(
    points_df: DataFrame, candidates_df: DataFrame, count: int
) -> DataFrame:
    """Return neighbours for duplicates excluded from the search: the lowest ids at their point."""
    duplicate_groups_df = (
        candidates_df.groupBy("point")
        .agg(expr("sort_array(collect_list(id)) AS first_ids"))
        .filter(f"size(first_ids) > {count}")
    )
    return (
        lookup_join(points_df, duplicate_groups_df, ["point"])
        .filter(f"id > first_ids[{count}]")
        .selectExpr(
            "id", f"posexplode(slice(first_ids, 1, {count})) AS (position, neighbour)"
        )
        .selectExpr("id", "position + 1 AS place", "neighbour", "0D AS distance")
    )


def _search_neighbours(
    points_df: DataFrame, dimensions: int, count: int, cell_points: int
) -> DataFrame:
    def add_search_radius(cell: pa.Table) -> pa.Table:
        coordinates = _to_point_matrix(cell)
        radii = cell["reach"].to_numpy().copy()
        for members in _BoundingBoxNode.around(
            coordinates, np.arange(len(cell))
        ).smallest():
            radii[members] = np.minimum(
                radii[members], _compute_search_radii(coordinates[members], count)
            )
        return cell.select(["id", "point"]).append_column(
            "radius", [radii * (1 + _DISTANCE_TOLERANCE)]
        )

    # The search is CPU-heavy, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = get_shuffle_partitions(points_df.sparkSession)
    tiling = Tiling.of(points_df, dimensions, cell_points)
    cell_items_df = tiling.with_cell(points_df)
    grouped_by_cell = cell_items_df.repartition(num_partitions, "cell").groupBy("cell")
    queries_df = grouped_by_cell.applyInArrow(
        add_search_radius, "id STRING, point ARRAY<DOUBLE>, radius DOUBLE"
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour) AS place"
    )
    return (
        tiling.with_touched_cells(queries_df)
        .unionByName(cell_items_df.drop("reach"), allowMissingColumns=True)
        .repartition(num_partitions, "cell")
        .sortWithinPartitions("cell", isnotnull("radius"))
        .mapInArrow(
            partial(_search_cell_batches, count),
            "id STRING, neighbour STRING, distance DOUBLE",
        )
        .selectExpr("id", rank_sql, "neighbour", "distance")
        .filter(f"place <= {count}")
    )


@dataclass(frozen=True)
class _BoundingBoxNode:
    """A k-d tree node: a bounding box, its point indices, and two children unless it is a leaf."""

    low: np.ndarray
    high: np.ndarray
    members: np.ndarray
    halves: tuple[_BoundingBoxNode, ...]

    @classmethod
    def around(cls, points: np.ndarray, members: np.ndarray) -> _BoundingBoxNode:
        axes = points[members].T.copy()
        children = ()
        split_idx = len(members) // 2
        if len(members) > _LEAF_SIZE:
            members = members[axes[axes.var(axis=1).argmax()].argpartition(split_idx)]
            children = cls.around(points, members[:split_idx]), cls.around(
                points, members[split_idx:]
            )
        return cls(axes.min(axis=1), axes.max(axis=1), members, children)

    def smallest(self) -> list[np.ndarray]:
        """Return the point indices of each leaf."""
        return [members for child in self.halves for members in child.smallest()] or [
            self.members
        ]

    def visits(
        self, queries: np.ndarray, sq_radii: np.ndarray, query_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each leaf in range, yield the matching subset of ``query_idx`` and its point indices.

        ``sq_radii`` holds squared search radii, which the caller may shrink during iteration.
        """
        offsets = queries.take(query_idx, axis=0)
        offsets -= offsets.clip(self.low, self.high)
        query_idx = query_idx[
            np.einsum("ij,ij->i", offsets, offsets) <= sq_radii[query_idx]
        ]
        if not len(query_idx):
            return
        if not self.halves:
            yield query_idx, self.members
        for child in self.halves:
            yield from child.visits(queries, sq_radii, query_idx)


@dataclass(frozen=True)
class _CellItems:
    """The items of one cell, sorted by id and indexed by a k-d tree."""

    ids: pa.Array
    points: np.ndarray
    box: _BoundingBoxNode

    @classmethod
    def of(cls, batches: Sequence[pa.RecordBatch]) -> _CellItems:
        table = pa.Table.from_batches(batches).sort_by("id")
        points = _to_point_matrix(table)
        return cls(
            table["id"].combine_chunks(),
            points,
            _BoundingBoxNode.around(points, np.arange(len(table))),
        )


def _search_cell_batches(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each cell's items (null radius, sorted first) and stream its queries against them."""
    current_cell = None
    item_batches = []
    cell_items = None
    for batch in batches:
        cells = batch["cell"].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(cells[1:] != cells[:-1]) + 1, len(cells)]
        ):
            if cells[start] != current_cell:
                current_cell = cells[start]
                item_batches = []
                cell_items = None
            query_start = start + batch["radius"][start:end].null_count
            if start < query_start:
                item_batches.append(batch[start:query_start])
            if item_batches and query_start < end:
                cell_items = cell_items or _CellItems.of(item_batches)
                queries = pa.Table.from_batches([batch[query_start:end]])
                yield from _find_nearest_in_cell(
                    queries, cell_items, count
                ).to_batches()


def _compute_search_radii(points: np.ndarray, count: int) -> np.ndarray:
    """Return a radius per point that contains ``count`` other points, or infinity if too few."""
    radii = np.full(len(points), np.inf)
    if len(points) > count:
        for block, sq_distances, _ in _rough_squares(points, points):
            nearest_idx = np.argpartition(sq_distances, count, axis=1)[:, : count + 1]
            radii[block] = np.linalg.norm(
                points[nearest_idx] - points[block, None], axis=2
            ).max(axis=1)
    return radii


def _find_nearest_in_cell(
    queries: pa.Table, cell_items: _CellItems, count: int
) -> pa.Table:
    """Return up to ``count`` nearest items within each query's radius, excluding self-matches."""
    query_points = _to_point_matrix(queries)
    sq_radii = np.square(queries["radius"].to_numpy())
    self_idx = pc.index_in(queries["id"], cell_items.ids).fill_null(-1).to_numpy()
    query_idx, item_idx = _find_candidate_pairs(
        query_points, sq_radii, cell_items, count
    )
    not_self = item_idx != self_idx[query_idx]
    query_idx = query_idx[not_self]
    item_idx = item_idx[not_self]
    distances = np.linalg.norm(
        query_points[query_idx] - cell_items.points[item_idx], axis=1
    )
    # Pairs are already sorted by query and item, so the stable sort breaks ties by item id.
    sort_order = np.lexsort((distances, query_idx))
    rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    top_k = sort_order[rank < count]
    ids = queries["id"].take(query_idx[top_k]), cell_items.ids.take(item_idx[top_k])
    return pa.table([*ids, distances[top_k]], names=["id", "neighbour", "distance"])


def _find_candidate_pairs(
    queries: np.ndarray, sq_radii: np.ndarray, cell_items: _CellItems, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (query, item) index pairs covering all nearest neighbours within ``sq_radii``.

    If a query matches many points in a leaf, its radius is shrunk in place to cover the nearest.
    """
    encoded_pairs = [np.empty(0, np.int64)]
    num_items = len(cell_items.points)
    for query_idx, members in cell_items.box.visits(
        queries, sq_radii, np.arange(len(queries))
    ):
        for block, sq_distances, error_bounds in _rough_squares(
            queries[query_idx], cell_items.points[members]
        ):
            block_query_idx = query_idx[block]
            match_idx = np.flatnonzero(
                sq_distances <= (sq_radii[block_query_idx] + error_bounds)[:, None]
            )
            row, column = np.divmod(match_idx, len(members))
            if len(rows_to_prune := np.flatnonzero(np.bincount(row) > count + 1)):
                new_sq_radii = (
                    np.partition(sq_distances[rows_to_prune], count, axis=1)[:, count]
                    + error_bounds[rows_to_prune]
                )
                sq_radii[block_query_idx[rows_to_prune]] = np.minimum(
                    sq_radii[block_query_idx[rows_to_prune]], new_sq_radii
                )
                in_radius = (
                    sq_distances.ravel()[match_idx]
                    <= (sq_radii[block_query_idx] + error_bounds)[row]
                )
                row, column = row[in_radius], column[in_radius]
            encoded_pairs.append(block_query_idx[row] * num_items + members[column])
    return np.divmod(np.sort(np.concatenate(encoded_pairs)), num_items)


def _rough_squares(
    queries: np.ndarray, points: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Approximate squared distances by matrix product per block of queries, with error bounds."""
    centroid = points.mean(axis=0)
    queries = queries - centroid
    points = points - centroid
    query_sq_norms = np.square(queries).sum(axis=1)
    point_sq_norms = np.square(points).sum(axis=1)
    left = np.column_stack([queries, query_sq_norms, np.ones(len(queries))])
    right = np.column_stack([-2 * points, np.ones(len(points)), point_sq_norms]).T
    error_bounds = 1e-12 * (query_sq_norms + point_sq_norms.max())
    for start in range(0, len(queries), _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        yield block, left[block] @ right, error_bounds[block]


def _to_point_matrix(table: pa.Table) -> np.ndarray:
    return table["point"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
