"""A hierarchical spatial index that deepens with the data. It is built, stored and queried in Spark, never collected.

All DataFrames here have a ``cell``, an array of doubles ``point``, and a random integer ``draw`` that serves as a salt
to distribute rows across tasks.

Up to 64 children of one cell form a block. A cell's ``address`` is its block ID followed by its ``slot`` in that block.
A search shuffles a point once per block, with a bitmask of the slots to search, rather than once per cell.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import explode_range
from mercastat.functions.randomness import uniform
from mercastat.operators.cells import Cells
from mercastat.operators.frames import (
    to_list_array,
    as_matrix,
    collect_single_row,
    summarize,
)
from mercastat.operators.joins import look_up
from mercastat.session import materialize

CellPartitioner = Callable[[np.ndarray, int], Cells]

# A cell is split if it exceeds the target row count by this factor.
OVERSIZE_FACTOR = 16

# These two limits bound per-task memory. More data means more levels and more tasks, not larger tasks.
_SAMPLE_NUMBERS_PER_TASK = 8_000_000
_ROWS_PER_TASK = 50_000
_ROWS_PER_CHUNK = 2048

_SLOT_BITS = 6
_SLOTS = 1 << _SLOT_BITS


@dataclass(frozen=True)
class CellIndex:
    """The ``points`` assigned to leaf cells, and one DataFrame per level with each oversized cell's ``division``."""

    points: DataFrame
    levels: tuple[DataFrame, ...]

    @classmethod
    def build(
        cls, points: DataFrame, divide: CellPartitioner, minimum: int, cell_rows: int
    ) -> "CellIndex":
        """Recursively split the cells of ``points`` into children of about ``cell_rows`` rows until none is oversized.

        Every child has at least ``minimum`` points. The build also stops once ``divide`` cannot split any cell further.
        """
        points = materialize(points.withColumn("address", F.col("cell")))
        levels = []
        previous_cell_count = 0
        while True:
            sizes = summarize(
                points, ["cell"], n=F.count("*"), numbers=F.sum(F.size("point"))
            )
            cell_count, max_size = collect_single_row(
                sizes.agg(F.count("*"), F.max("n"))
            )
            if (
                cell_count == previous_cell_count
                or max_size <= OVERSIZE_FACTOR * cell_rows
            ):
                return cls(points, tuple(levels))
            fraction = F.least(
                F.lit(minimum / cell_rows), _SAMPLE_NUMBERS_PER_TASK / F.col("numbers")
            )
            oversized = sizes.filter(F.col("n") > OVERSIZE_FACTOR * cell_rows).select(
                "cell", fraction.alias("share")
            )
            levels.append(
                _fit_cell_partitions(points, materialize(oversized), divide, minimum)
            )
            points = _assign_child_cells(points, levels[-1])
            previous_cell_count = cell_count

    def home(self, df: DataFrame) -> DataFrame:
        """Route each row from its root cell to the leaf containing its point, and add that leaf's ``address``."""
        df = df.withColumn("address", F.col("cell"))
        for level in self.levels:
            df = _assign_child_cells(df, level)
        return df

    def nearby(self, df: DataFrame) -> DataFrame:
        """Expand each row into one row per candidate block under its root cell, given its squared ``radius``.

        The block ID replaces ``cell``. ``wanted`` is a bitmask of leaves to search, excluding the address ``home``.
        """
        probes = assign_blocks(df.withColumn("address", F.col("cell")))
        probes = probes.withColumn("wanted", F.expr("shiftleft(1L, slot)")).drop(
            "address", "slot"
        )
        for level in self.levels:
            probes = _expand_to_nearby_cells(probes, level)
        home_mask = f"if(cell = shiftright(home, {_SLOT_BITS}), shiftleft(1L, int(pmod(home, {_SLOTS}))), 0L)"
        return probes.withColumn("wanted", F.expr(f"wanted & ~{home_mask}")).filter(
            "wanted != 0"
        )


def assign_blocks(df: DataFrame) -> DataFrame:
    """Replace each row's ``cell`` with the block ID of its ``address``, and add its ``slot``."""
    slot = F.pmod("address", F.lit(_SLOTS)).cast("int")
    return df.withColumns({"cell": F.shiftright("address", _SLOT_BITS), "slot": slot})


def meet_in_cells(
    df: DataFrame,
    others: DataFrame,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by cell and apply ``function``, pairing each row with each of its cell's ``others`` exactly once.

    Cells are tiled to bound the size of both sides of a task. Both tables passed to ``function`` gain the column
    ``tile``, and either may be empty.
    """
    sides = df.selectExpr("cell", "true AS is_row").union(
        others.selectExpr("cell", "false")
    )
    height, width = (
        F.ceil(F.count_if(F.expr(side)) / _ROWS_PER_TASK)
        for side in ("is_row", "NOT is_row")
    )
    grids = summarize(sides, ["cell"], height=height, width=F.greatest(width, F.lit(1)))
    grids = materialize(grids.filter("height > 0"))

    def assign_tiles(side: DataFrame, salt_axis: str, copy_axis: str) -> DataFrame:
        tiled = look_up(side, grids, ["cell"], ["draw"]).withColumn(
            f"at_{copy_axis}", explode_range(0, F.col(copy_axis) - 1)
        )
        tiled = tiled.withColumn(f"at_{salt_axis}", F.pmod("draw", salt_axis))
        # Alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        aliased = (f"{name} AS {name}" for name in side.columns)
        return tiled.selectExpr(*aliased, "at_height * width + at_width AS tile")

    left = assign_tiles(df, "height", "width")
    right = assign_tiles(others, "width", "height")
    return (
        left.groupBy("cell", "tile")
        .cogroup(right.groupBy("cell", "tile"))
        .applyInArrow(function, schema)
    )


def _fit_cell_partitions(
    points: DataFrame, oversized: DataFrame, divide: CellPartitioner, minimum: int
) -> DataFrame:
    def fit_partition(sample: pa.Table) -> pa.Table:
        cells = divide(as_matrix(sample.sort_by("draw")["point"]), minimum)
        return (
            sample[:1]
            .select(["cell", "address"])
            .append_column("division", pa.array([cloudpickle.dumps(cells)]))
        )

    sampled = look_up(points, oversized, ["cell"], ["draw"]).filter(
        uniform("cells", "cell", "draw") < F.col("share")
    )
    grouped = sampled.select("cell", "address", "draw", "point").groupBy("cell")
    splits = grouped.applyInArrow(
        fit_partition, "cell long, address long, division binary"
    )
    return materialize(splits.withColumn("draw", F.col("cell")))


def _block_id_sql(cell: str, group: str) -> str:
    """Return the SQL expression for the block ID of one group of a cell's children."""
    return f"shiftright(xxhash64({cell}, {group}), {_SLOT_BITS})"


def _assign_child_cells(df: DataFrame, level: DataFrame) -> DataFrame:
    """Assign each row to the child cell containing its point. Rows in cells that are not split are unchanged."""

    def route(batch: pa.Table, splits: pa.Table) -> pa.Table:
        child_ids = pa.nulls(len(batch), pa.int64())
        if len(batch) and len(splits):
            child_ids = pa.array(
                cloudpickle.loads(splits["division"][0].as_py()).home(
                    as_matrix(batch["point"])
                )
            )
        return batch.drop_columns("tile").append_column("part", child_ids)

    routed = materialize(
        meet_in_cells(df, level, route, f"{df.schema.toDDL()}, part long")
    )
    block = _block_id_sql("cell", f"part DIV {_SLOTS}")
    cell = F.expr("if(part IS NULL, cell, xxhash64(cell, part))")
    address = F.expr(f"if(part IS NULL, address, {block} * {_SLOTS} + part % {_SLOTS})")
    return routed.withColumns({"cell": cell, "address": address}).select(*df.columns)


def _expand_to_nearby_cells(probes: DataFrame, level: DataFrame) -> DataFrame:
    """Replace each candidate cell that is split at this level with its nearby children. Keep the other candidates."""

    def route(batch: pa.Table, splits: pa.Table) -> pa.Table:
        slot_masks = batch["wanted"].to_numpy().copy()
        radii = batch["radius"].to_numpy()
        points = as_matrix(batch["point"]) if len(batch) else None
        matches = [np.zeros((4, 0), np.int64)]
        for split in splits.to_pylist():
            cells = cloudpickle.loads(split["division"])
            bit = np.int64(1) << split["slot"]
            query_rows = np.flatnonzero(slot_masks & bit)
            slot_masks &= ~bit
            for start in range(0, len(query_rows), _ROWS_PER_CHUNK):
                chunk = query_rows[start : start + _ROWS_PER_CHUNK]
                rows, groups, child_masks = _encode_slot_bitmasks(
                    *cells.nearby(points[chunk], radii[chunk])
                )
                matches.append(
                    np.stack(
                        [
                            chunk[rows],
                            np.full(len(rows), split["parent"]),
                            groups,
                            child_masks,
                        ]
                    )
                )
        matches = np.concatenate(matches, axis=1)
        rows, *fields = matches[:, matches[0].argsort()]
        children = pa.StructArray.from_arrays(
            [pa.array(field) for field in fields], ["parent", "number", "wanted"]
        )
        remaining = batch.drop_columns(["tile", "wanted"]).append_column(
            "wanted", pa.array(slot_masks)
        )
        return remaining.append_column(
            "onward", to_list_array(children, np.bincount(rows, minlength=len(batch)))
        )

    # Materialize each point once with an array of its blocks, and explode it only on input to the next shuffle.
    extra_ddl = (
        "wanted long, onward array<struct<parent: long, number: long, wanted: long>>"
    )
    parents = assign_blocks(level.withColumn("parent", F.col("cell")))
    routed = materialize(
        meet_in_cells(
            probes,
            parents,
            route,
            f"{probes.drop('wanted').schema.toDDL()}, {extra_ddl}",
        )
    )
    block = _block_id_sql("step.parent", "step.number")
    child_blocks = (
        f"transform(onward, step -> struct({block} AS cell, step.wanted AS wanted))"
    )
    blocks = F.expr(f"array_append({child_blocks}, struct(cell, wanted))")
    return routed.select(
        F.inline(blocks), *probes.drop("cell", "wanted").columns
    ).filter("wanted != 0")


def _encode_slot_bitmasks(
    rows: np.ndarray, parts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode (row, child cell) pairs as parallel arrays of rows, child groups, and each group's slot bitmask."""
    groups, slots = np.divmod(parts, _SLOTS)
    group_count = groups.max(initial=0) + 1
    keys, key_indices = np.unique(rows * group_count + groups, return_inverse=True)
    masks = np.zeros(len(keys), np.int64)
    np.bitwise_or.at(masks, key_indices, np.int64(1) << slots)
    return *np.divmod(keys, group_count), masks
