"""Test nearest neighbor search against brute force, with cells small enough to force cross-cell searches."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mercastat.operators import cell_index, neighbors
from mercastat.operators.cell_index import OVERSIZE_FACTOR, CellIndex, meet_in_cells
from mercastat.operators.cells import BoxCells, CentroidCells
from mercastat.operators.neighbors import (
    most_similar,
    nearest_neighbors_self_join,
    nearest_value_join,
)
from tests.support import to_sorted_pandas


@pytest.mark.parametrize(
    "sample_numbers", [10**6, 270], ids=["one level", "several levels"]
)
def test_box_search_is_exact_with_ties_duplicates_outliers_and_split_cells(
    spark, monkeypatch, sample_numbers
):
    monkeypatch.setattr(cell_index, "_ROWS_PER_TASK", 40)
    monkeypatch.setattr(cell_index, "_SAMPLE_NUMBERS_PER_TASK", sample_numbers)
    rng = np.random.default_rng(0)
    points = np.rint(rng.lognormal(1, 1, (2400, 3)))
    points[::3], points[1] = [2, 3, 2], [1e6, -1e6, 0]
    df = spark.createDataFrame(pd.DataFrame({"id": range(2400), "at": list(points)}))
    result = to_sorted_pandas(
        nearest_neighbors_self_join(df, "id", F.col("at"), 5, cell_rows=32), "id"
    )
    distances = ((points[:, None] - points) ** 2).sum(axis=2) + np.diag([np.inf] * 2400)
    neighbor_ids = [
        [neighbor["donor"]["id"] for neighbor in row] for row in result.neighbors
    ]
    assert neighbor_ids == distances.argsort(axis=1, kind="stable")[:, :5].tolist()


@pytest.mark.parametrize("separation", [0, 2])
def test_centroid_search_maintains_recall_with_and_without_clusters(spark, separation):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(4000, 64))
        + separation * rng.normal(size=(20, 64))[rng.integers(20, size=4000)]
    )
    df = spark.createDataFrame(
        pd.DataFrame({"id": range(4000), "vector": list(vectors)})
    )
    result = to_sorted_pandas(most_similar(df, "id", "vector", 5, cell_rows=64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    kth_similarity = np.sort(vectors @ vectors.T)[:, -6]
    assert (
        len(result) == 20_000
        and (result.similarity >= kth_similarity[result.id] - 1e-9).mean() > 0.93
    )


def test_centroid_search_maintains_recall_with_multilevel_index(spark, monkeypatch):
    monkeypatch.setattr(cell_index, "_SAMPLE_NUMBERS_PER_TASK", 16 * 400)
    vectors = np.random.default_rng(5).normal(size=(5000, 16))
    df = spark.createDataFrame(
        pd.DataFrame({"id": range(5000), "vector": list(vectors)})
    )
    result = to_sorted_pandas(most_similar(df, "id", "vector", 5, cell_rows=32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    kth_similarity = np.sort(vectors @ vectors.T)[:, -6]
    assert (
        len(result) == 25_000
        and (result.similarity >= kth_similarity[result.id] - 1e-9).mean() >= 0.9
    )


@pytest.mark.parametrize("rows, least_levels", [(2000, 1), (20_000, 2)])
def test_cell_size_stays_bounded_as_data_grows(spark, monkeypatch, rows, least_levels):
    monkeypatch.setattr(cell_index, "_SAMPLE_NUMBERS_PER_TASK", 1200)
    points = spark.range(rows).selectExpr(
        "0L AS cell", "xxhash64(id) AS draw", "array(sin(id), sqrt(id)) AS point"
    )
    index = CellIndex.build(points, BoxCells, minimum=32, cell_rows=32)
    sizes = to_sorted_pandas(index.points.groupBy("cell").count())["count"]
    assert (
        sizes.sum() == rows
        and sizes.between(32, OVERSIZE_FACTOR * 32).all()
        and len(index.levels) >= least_levels
    )


def test_oversized_cell_is_split_into_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(cell_index, "_ROWS_PER_TASK", 100)
    df = spark.range(900).selectExpr("if(id < 300, 0, id DIV 50) AS cell", "id AS draw")

    def count_rows(left, right):
        return pa.table({"height": [len(left)], "width": [len(right)]})

    tiles = to_sorted_pandas(
        meet_in_cells(df, df, count_rows, "height long, width long")
    )
    assert (
        tiles.to_numpy().max() == 100
        and tiles.height @ tiles.width == 300**2 + 12 * 50**2
    )


def test_query_vectors_are_not_replicated_per_probed_cell(spark, monkeypatch):
    row_counts = []

    def spy_meet_in_cells(queries, *args):
        row_counts.append(queries.count())
        return meet_in_cells(queries, *args)

    monkeypatch.setattr(neighbors, "meet_in_cells", spy_meet_in_cells)
    vectors = np.random.default_rng(6).normal(size=(3000, 64))
    df = spark.createDataFrame(
        pd.DataFrame({"id": range(3000), "vector": list(vectors)})
    )
    assert most_similar(
        df, "id", "vector", 5, cell_rows=64
    ).count() == 15_000 and row_counts == [3000, 3000]


def test_similarity_search_handles_many_collinear_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 64))
    vectors[::3] = vectors[0] * rng.uniform(0.1, 9, (1000, 1))
    df = spark.createDataFrame(
        pd.DataFrame({"id": range(3000), "vector": list(vectors.astype(np.float32))})
    )
    matches = to_sorted_pandas(most_similar(df, "id", "vector", 5).where("id % 3 = 0"))
    assert (
        len(matches) == 5000
        and (matches.similarity == 1).all()
        and matches.neighbor_id.nunique() < 100
    )


def test_clustered_data_needs_few_probes():
    rng = np.random.default_rng(2)
    cells = CentroidCells(
        rng.normal(size=(6000, 32))
        + 3 * rng.normal(size=(40, 32))[rng.integers(40, size=6000)],
        32,
    )
    assert cells.probes <= len(cells.centroids) / 8


def test_nearest_value_join_breaks_value_and_distance_ties_by_lowest_key(spark):
    left = spark.createDataFrame(
        list(zip("abcdze", [-9.0, 2.0, 3.0, 4.0, 3.0, 99.0])), ["key", "x"]
    )
    right = spark.createDataFrame(
        [("q", 1.0), ("p", 1.0), ("r", 3.0), ("m", 5.0), ("n", None)], left.schema
    )
    matches = {
        row.key: row.match.key
        for row in nearest_value_join(left, right, "x", "key").collect()
    }
    assert matches == {"a": "p", "b": "p", "c": "r", "z": "r", "d": "m", "e": "m"}
    assert nearest_value_join(left, right.limit(0), "x", "key").isEmpty()
