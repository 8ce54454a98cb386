"""Nearest-neighbor joins that compare each row only with nearby candidates."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from mercastat.functions.randomness import random_key
from mercastat.functions.vectors import vector_norm
from mercastat.operators.cell_index import (
    CellIndex,
    CellPartitioner,
    assign_blocks,
    meet_in_cells,
)
from mercastat.operators.cells import BoxCells, CentroidCells, squared_distances
from mercastat.operators.frames import to_list_array, as_matrix, summarize
from mercastat.operators.joins import salted_join
from mercastat.operators.ordering import running_totals
from mercastat.session import materialize

_POINT_HASH_COLUMNS = ["_site_high", "_site_low"]

# Minimum number of sample points used to fit each cell.
_SAMPLE_PER_CELL = 32
_CHUNK_DISTANCES = 500_000


def nearest_neighbors(
    queries: DataFrame,
    donors: DataFrame,
    k: int,
    divide: CellPartitioner = BoxCells,
    cell_rows: int = 512,
    resolution: float | None = None,
) -> DataFrame:
    """Add a ``neighbors`` array with each query's ``k`` nearest donors, sorted by ascending ``squared_distance``.

    Both sides have an integer ``space`` and an array of doubles ``point``; only points in the same space are compared.
    Donors also have a ``donor`` struct, which is returned unchanged. Its first field is a unique id used to break ties.

    Query points are deduplicated, and only the first ``k`` donors at each point are kept, so heavily duplicated points
    add no search cost. If ``resolution`` is set, points that round to the same multiples of it count as duplicates.

    The first pass searches the query's own cell to get a search radius. The second pass searches the other cells that
    the ``divide`` partitioner considers close enough. With the defaults the result is exact.
    """
    root_cell = F.col("space").cast("long").alias("cell")
    point_window = Window.partitionBy(*_POINT_HASH_COLUMNS).orderBy("donor")
    donors = (
        _with_point_hash(donors, resolution)
        .withColumn("copy", F.row_number().over(point_window))
        .filter(F.col("copy") <= k)
    )
    donors = donors.select(
        root_cell, random_key("draw", "donor").alias("draw"), "point", "donor"
    )
    index = CellIndex.build(donors, divide, max(k, _SAMPLE_PER_CELL), cell_rows)

    queries = _with_point_hash(queries, resolution)
    query_points = queries.select(
        *_POINT_HASH_COLUMNS,
        "space",
        root_cell,
        F.col(_POINT_HASH_COLUMNS[0]).alias("draw"),
        "point",
    ).dropDuplicates(_POINT_HASH_COLUMNS)
    query_points = index.home(materialize(query_points))
    # The first pass does not replicate query points, so each cell is its own block.
    probes = query_points.withColumns({"radius": F.lit(math.inf), "wanted": F.lit(1)})
    neighbors = _merge_top_k(
        _search_blocks(probes, index.points.withColumn("slot", F.lit(0)), k), k
    )
    if index.levels:
        same_cell_neighbors = materialize(neighbors)
        radii = same_cell_neighbors.select(
            *_POINT_HASH_COLUMNS,
            F.array_max("neighbors.squared_distance").alias("radius"),
        )
        radius_queries = query_points.select(
            *_POINT_HASH_COLUMNS,
            F.col("address").alias("home"),
            root_cell,
            "draw",
            "point",
        ).join(radii, _POINT_HASH_COLUMNS)
        other_cell_neighbors = _search_blocks(
            index.nearby(materialize(radius_queries)), assign_blocks(index.points), k
        )
        neighbors = _merge_top_k(same_cell_neighbors.union(other_cell_neighbors), k)
    return salted_join(
        queries, neighbors, _POINT_HASH_COLUMNS, queries.columns, "left"
    ).drop(*_POINT_HASH_COLUMNS)


def _with_point_hash(df: DataFrame, resolution: float | None) -> DataFrame:
    """Add a 128-bit hash of each point, which is much faster to sort and join on than an array of doubles."""
    point = (
        F.transform("point", lambda element: F.rint(element / resolution))
        if resolution
        else F.col("point")
    )
    return df.withColumns(
        {name: random_key(name, "space", point) for name in _POINT_HASH_COLUMNS}
    )


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    return summarize(
        matches,
        _POINT_HASH_COLUMNS,
        neighbors=F.slice(F.sort_array(F.flatten(F.collect_list("neighbors"))), 1, k),
    )


def _search_blocks(probes: DataFrame, donors: DataFrame, k: int) -> DataFrame:
    """Find each query point's nearest donors within its search radius in the probed cells.

    Returns a partial ``neighbors`` array from each task in which the point has matches.
    """

    def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        pairs = [(np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0))]
        if len(queries) and len(candidates):
            points = as_matrix(queries["point"])
            radii = queries["radius"].to_numpy()
            slot_masks = queries["wanted"].to_numpy()
            donor_points = as_matrix(candidates["point"])
            slots = candidates["slot"].to_numpy()
            for slot in np.unique(slots):
                query_idx = np.flatnonzero(slot_masks >> slot & 1)
                donor_idx = np.flatnonzero(slots == slot)
                if len(query_idx):
                    rows, matches, distances = _exact_knn(
                        points[query_idx], radii[query_idx], donor_points[donor_idx], k
                    )
                    pairs.append((query_idx[rows], donor_idx[matches], distances))
        rows, matches, distances = _top_k_pairs(*map(np.concatenate, zip(*pairs)), k)
        matched_rows, counts = np.unique(rows, return_counts=True)
        matched_donors = candidates["donor"].take(matches).combine_chunks()
        neighbors = pa.StructArray.from_arrays(
            [pa.array(distances), matched_donors], ["squared_distance", "donor"]
        )
        return (
            queries.select(_POINT_HASH_COLUMNS)
            .take(matched_rows)
            .append_column("neighbors", to_list_array(neighbors, counts))
        )

    neighbor_type = (
        StructType()
        .add("squared_distance", "double")
        .add("donor", donors.schema["donor"].dataType)
    )
    schema = StructType(
        [
            *probes.select(*_POINT_HASH_COLUMNS).schema,
            StructField("neighbors", ArrayType(neighbor_type)),
        ]
    )
    probes = probes.select(
        "cell", "draw", *_POINT_HASH_COLUMNS, "point", "radius", "wanted"
    )
    return meet_in_cells(probes, donors.drop("address"), search_block, schema.toDDL())


def _top_k_pairs(
    rows: np.ndarray, matches: np.ndarray, distances: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the ``k`` closest pairs for each row, including ties, sorted by row."""
    order = np.lexsort((distances, rows))
    rows, matches, distances = rows[order], matches[order], distances[order]
    cutoff_idx = (
        np.minimum(rows.searchsorted(rows) + k, rows.searchsorted(rows, "right")) - 1
    )
    return [
        values[~(distances > distances[cutoff_idx])]
        for values in (rows, matches, distances)
    ]


def _exact_knn(
    points: np.ndarray, radii: np.ndarray, others: np.ndarray, k: int
) -> list[np.ndarray]:
    """Find each point's ``k`` nearest neighbors within its radius by brute force, including ties.

    Returns indices into ``points``, indices into ``others`` and the exact squared distances.
    """
    center = others.mean(axis=0)
    centered, results = others - center, []
    chunk_size = max(1, _CHUNK_DISTANCES // len(others))
    max_squared_norm = (centered**2).sum(axis=1).max()
    for start in range(0, len(points), chunk_size):
        chunk = points[start : start + chunk_size] - center
        cutoffs = radii[start : start + chunk_size].copy()
        approx_distances = squared_distances(chunk, centered)
        rows_over_k = np.flatnonzero(
            np.count_nonzero(approx_distances <= cutoffs[:, None], axis=1) > k
        )
        if len(rows_over_k):
            cutoffs[rows_over_k] = np.partition(
                approx_distances[rows_over_k], k - 1, axis=1
            )[:, k - 1]
        tolerance = 1e-13 * ((chunk**2).sum(axis=1) + max_squared_norm)
        rows, matches = np.divmod(
            np.flatnonzero(approx_distances <= (cutoffs + tolerance)[:, None]),
            len(others),
        )
        results.append(
            (
                start + rows,
                matches,
                ((points[start + rows] - others[matches]) ** 2).sum(axis=1),
            )
        )
    return [np.concatenate(parts) for parts in zip(*results)]


def nearest_neighbors_self_join(
    df: DataFrame,
    key: str,
    point: Column,
    k: int,
    carry: Sequence[str] = (),
    **search_options,
) -> DataFrame:
    """Find each row's ``k`` nearest neighbors in the same DataFrame, excluding the row itself.

    Each ``donor`` holds the key and the ``carry`` columns. ``search_options`` are passed to :func:`nearest_neighbors`.
    """
    points = df.withColumns({"space": F.lit(0), "point": point})
    matches = nearest_neighbors(
        points,
        points.withColumn("donor", F.struct(key, *carry)),
        k + 1,
        **search_options,
    )
    non_self_neighbors = F.filter(
        "neighbors", lambda neighbor: neighbor["donor"][key] != F.col(key)
    )
    return matches.select(
        *df.columns, F.slice(non_self_neighbors, 1, k).alias("neighbors")
    )


def most_similar(
    df: DataFrame, key: str, vector: str, k: int, cell_rows: int = 1024
) -> DataFrame:
    """Return the top ``k`` matches per non-zero vector as rows of ``rank``, ``neighbor_id`` and cosine ``similarity``.

    The search is approximate; see :class:`CentroidCells`.
    """
    with_norms = df.select(key, vector, vector_norm(vector).alias("length")).filter(
        "length > 0"
    )
    unit_vector = F.zip_with(
        vector,
        F.array_repeat("length", F.size(vector)),
        lambda element, norm: element / norm,
    )
    normalized = materialize(with_norms.select(key, unit_vector.alias("unit")))
    # Multiples of a vector differ by rounding error after normalization; the resolution treats them as duplicates.
    search_options = {
        "divide": CentroidCells,
        "cell_rows": cell_rows,
        "resolution": 1e-6,
    }
    matches = nearest_neighbors_self_join(
        normalized, key, F.col("unit"), k, **search_options
    )

    # Round so that vectors with the same direction tie exactly and the lower id sorts first.
    def to_match(neighbor: Column) -> Column:
        cosine_distance = F.round(neighbor["squared_distance"] / 2, 12)
        return F.struct(
            cosine_distance.alias("gap"), neighbor["donor"][key].alias("neighbor_id")
        )

    ranked = matches.select(
        key,
        F.posexplode(F.sort_array(F.transform("neighbors", to_match))).alias(
            "index", "match"
        ),
    )
    return ranked.selectExpr(
        key, "index + 1 AS rank", "match.neighbor_id", "1 - match.gap AS similarity"
    )


def nearest_value_join(
    left: DataFrame, right: DataFrame, on: str, key: str
) -> DataFrame:
    """Add a ``match`` struct to each left row with the right row nearest in ``on``, breaking ties by lowest ``key``.

    Both sides are sorted together, and a running count of right values identifies the two that bracket each left row.
    Rows with a missing ``on`` value are ignored; other left rows are dropped only if the right side is empty.
    """
    right_rows = summarize(
        right.dropna(subset=on), [on], offer=F.min_by(F.struct(*right.columns), key)
    )
    left_rows = left.dropna(subset=on).select(
        on, key, F.struct(*left.columns).alias("seeker")
    )
    merged = right_rows.withColumn("slot", F.lit(1)).unionByName(
        left_rows.withColumn("slot", F.lit(0)), True
    )
    indexed = materialize(running_totals(merged, [on, key], ["slot"]))

    bounds = indexed.filter("slot = 1").select(
        "offer", F.explode(F.expr("array(slot_cum - 1, slot_cum)")).alias("gap")
    )
    candidates = summarize(bounds, ["gap"], offers=F.collect_list("offer"))

    def build_sort_key(candidate: Column) -> Column:
        return F.struct(
            F.abs(candidate[on] - F.col("seeker")[on]),
            candidate[key],
            candidate.alias("offer"),
        )

    queries = indexed.filter("slot = 0").selectExpr("seeker", "slot_cum AS gap")
    matched = salted_join(queries, candidates, ["gap"], [F.col("seeker")[key]])
    return matched.select(
        "seeker.*",
        F.array_min(F.transform("offers", build_sort_key))["offer"].alias("match"),
    )
