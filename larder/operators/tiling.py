"""Spatial partitioning into cells that each hold a bounded number of points.

The partition tree is built level by level from a random sample of the points: every cell over
capacity is split into slabs at quantiles of its highest-variance axis. Each level is a DataFrame
rather than an in-process structure, so the tree can have as many cells as the data needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from larder.functions.sql_text import array_sql, double
from larder.operators.columns import projection_barrier
from larder.operators.lookup import broadcast_if_small
from larder.workspace import checkpoint_rows

# Number of sampled points in a cell at full capacity.
_SAMPLES_PER_CELL = 128

# Size slabs below capacity so that uneven splits rarely require another level.
_TARGET_FILL_RATIO = 0.7
_MIN_SLABS = 4
_QUANTILE_STEPS = 48


@dataclass(frozen=True)
class Tiling:
    """A spatial partition tree.

    A level has one row per slab: the ``child`` cell covers the interval ``(start, stop]`` of its
    ``parent`` along ``axis``. ``low`` and ``high`` bound the parent's sampled points.
    """

    dimensions: int
    levels: tuple[DataFrame, ...]

    @classmethod
    def of(cls, points: DataFrame, dimensions: int, cell_points: int) -> Tiling:
        """Build the tree from checkpointed ``point`` arrays, which must have few duplicates."""
        fraction = min(1.0, _SAMPLES_PER_CELL / cell_points)
        sample_df = points.select("point").sample(fraction=fraction, seed=0)
        sample_df = checkpoint_rows(sample_df.selectExpr("point", "0L AS cell"))
        capacity = cell_points * fraction
        max_slabs = max(
            _MIN_SLABS, round((sample_df.count() / capacity) ** (1 / dimensions))
        )
        levels = []
        while True:
            level = checkpoint_rows(
                _split_full_cells(sample_df, dimensions, capacity, max_slabs)
            )
            num_slabs = level.count()
            if not num_slabs:
                return cls(dimensions, tuple(levels))
            # A level too large to broadcast has enough cells to shuffle evenly.
            levels.append(
                broadcast_if_small(level, num_slabs * (100 + 16 * dimensions))
            )
            assigned = sample_df.join(levels[-1], _intersects_slab("0"))
            sample_df = assigned.selectExpr("point", "child AS cell")

    def with_cell(self, points: DataFrame) -> DataFrame:
        """Add each point's ``cell`` and ``reach``, a radius enclosing a cell's worth of points."""
        max_sq_distance = " + ".join(
            f"pow(greatest(point[{axis}] - low[{axis}], high[{axis}] - point[{axis}]), 2)"
            for axis in range(self.dimensions)
        )
        assigned = points.selectExpr("*", "0L AS cell", "double('inf') AS reach")
        for level in self.levels:
            assigned = _descend_level(
                assigned, level, "0", reach=f"least(reach, sqrt({max_sq_distance}))"
            )
        return assigned

    def with_touched_cells(self, query_points: DataFrame) -> DataFrame:
        """Replicate each row for every ``cell`` within ``radius`` of its ``point``."""
        slab_offsets = "start - point[axis], point[axis] - stop"
        gaps = {
            f"gap{axis}": f"if(axis = {axis}, greatest(gap{axis}, {slab_offsets}), gap{axis})"
            for axis in range(self.dimensions)
        }
        in_range = f"sqrt({' + '.join(f'pow({gap}, 2)' for gap in gaps)}) <= radius"
        routed = query_points.selectExpr(
            "*", "0L AS cell", *[f"0D AS {gap}" for gap in gaps]
        )
        for level in self.levels:
            routed = _descend_level(routed, level, "radius", **gaps).filter(in_range)
        return routed.drop(*gaps)


def _descend_level(
    df: DataFrame, level: DataFrame, radius: str, **updates: str
) -> DataFrame:
    """Route rows of cells split by ``level`` to the slabs they intersect, applying ``updates``.

    A projection barrier per level keeps a deep tree from compiling to one huge codegen method.
    """
    updates["cell"] = "coalesce(child, cell)"
    columns = [expr(f"{updates.get(name, name)} AS {name}") for name in df.columns]
    return df.join(level, _intersects_slab(radius), "left").select(
        projection_barrier(*columns)
    )


def _intersects_slab(radius: str) -> Column:
    return expr(
        f"cell = parent AND point[axis] + {radius} > start AND point[axis] - {radius} <= stop"
    )


def _split_full_cells(
    sample_df: DataFrame, dimensions: int, capacity: float, max_slabs: int
) -> DataFrame:
    def aggregate_per_axis(template: str, name: str) -> Column:
        values = (template.format(f"point[{axis}]") for axis in range(dimensions))
        return expr(f"{array_sql(values)} AS {name}")

    probabilities = array_sql(
        double(step / _QUANTILE_STEPS) for step in range(_QUANTILE_STEPS + 1)
    )
    quantile_splits = f"""transform(sequence(1, slabs - 1),
                              i -> quantiles[axis][int(i * {_QUANTILE_STEPS} / slabs)])"""
    # A split at the maximum separates nothing, so move it just below to isolate the points there.
    lowered_split = "greatest(low[axis], cut - greatest(abs(cut) * 1e-15, 1e-300))"
    adjusted_split = f"if(cut < high[axis], cut, {lowered_split})"
    return (
        sample_df.groupBy("cell")
        .agg(
            expr("count(*) AS size"),
            aggregate_per_axis("min({0})", "low"),
            aggregate_per_axis("max({0})", "high"),
            aggregate_per_axis("if(min({0}) < max({0}), var_pop({0}), -1)", "widths"),
            aggregate_per_axis(
                f"percentile_approx({{0}}, {probabilities}, 200)", "quantiles"
            ),
        )
        .filter(f"size > {capacity} AND low != high")
        .selectExpr(
            "*",
            "int(array_position(widths, array_max(widths)) - 1) AS axis",
            f"int(least({max_slabs}, ceil(size / {capacity * _TARGET_FILL_RATIO}))) AS slabs",
        )
        .selectExpr(
            "*",
            f"array_distinct(transform({quantile_splits}, cut -> {adjusted_split})) AS useful",
        )
        .selectExpr("*", "array_sort(useful) AS cuts")
        .selectExpr(
            "*", "posexplode(array_append(cuts, double('inf'))) AS (slab, stop)"
        )
        .selectExpr(
            "cell AS parent",
            "xxhash64(cell, slab) AS child",
            "axis",
            "coalesce(get(cuts, slab - 1), double('-inf')) AS start",
            "stop",
            "low",
            "high",
        )
    )
