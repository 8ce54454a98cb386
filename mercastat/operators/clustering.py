"""k-means with restarts and silhouette scoring, for a small number of standardized features."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import add_all, weighted_mean
from mercastat.operators.cells import squared_distances
from mercastat.operators.frames import as_matrix, collect_single_row, summarize
from mercastat.operators.transforms import standardizers
from mercastat.session import map_concurrently, materialize, shuffle_partitions

_MAX_ITERATIONS = 300

# A run has converged when no centroid moves more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 1e-3

_INITIAL_CELL_WIDTH = 0.4
_MAX_SHARED_CELLS = 2_000_000


def with_clusters(
    df: DataFrame, features: Sequence[str], k: int, restarts: int = 10, seed: int = 42
) -> DataFrame:
    """Add a zero-based ``cluster`` label and each feature's standardized value ``z_<feature>``.

    The restarts run concurrently on all rows, and the model with the lowest within-cluster sum of squares is used.
    """
    standardized = {
        f"z_{name}": column for name, column in standardizers(df, features).items()
    }
    scaled_df = df.withColumns(standardized)
    if scaled_df.isEmpty():
        return scaled_df.withColumn("cluster", F.lit(0))
    points = VectorAssembler(
        inputCols=list(standardized), outputCol="_point"
    ).transform(scaled_df)
    training = materialize(points.select("_point"))
    kmeans = KMeans(
        featuresCol="_point",
        predictionCol="cluster",
        k=k,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
    )
    param_maps = [{kmeans.seed: seed + restart} for restart in range(restarts)]
    models = map_concurrently(
        df.sparkSession,
        lambda params: kmeans.fit(training, params),
        param_maps,
        restarts,
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("_point")
    )


def silhouette(
    df: DataFrame,
    axes: Sequence[str],
    cluster: str = "cluster",
    max_error: float = 0.02,
) -> float | None:
    """Estimate the mean silhouette using unsquared Euclidean distance; return ``None`` with fewer than two clusters.

    Compares grid cells instead of all pairs of rows, correcting for within-cell variance. The cell width is halved
    until the approximation error, which is the within-cell variance relative to the squared distances being compared,
    is at most ``max_error``.
    """
    width = _INITIAL_CELL_WIDTH
    while True:
        cell_keys = [
            F.rint(F.asinh(name) / width).alias(f"cell_{name}") for name in axes
        ]
        moments = {
            "n": F.count("*"),
            "mean": F.array(*map(F.avg, axes)),
            "variance": add_all(map(F.var_pop, axes)),
        }
        estimate, error = _estimate_silhouette_from_cells(
            materialize(summarize(df, [cluster, *cell_keys], **moments)), axes, cluster
        )
        if error <= max_error:
            return estimate
        width /= 2


def _estimate_silhouette_from_cells(
    cells: DataFrame, axes: Sequence[str], cluster: str
) -> tuple[float | None, float]:
    """Return the silhouette estimate and its second-order error: cell variance divided by squared distance."""
    if cells.count() > _MAX_SHARED_CELLS:
        raise ValueError(
            f"so exact a silhouette takes more than {_MAX_SHARED_CELLS} cells; allow a larger error"
        )
    all_cells = cells.toArrow()
    labels = np.unique(all_cells[cluster].to_numpy())
    if len(labels) < 2:
        return None, 0.0
    centers = as_matrix(all_cells["mean"])
    variances = all_cells["variance"].to_numpy()
    weights = (all_cells[cluster].to_numpy()[:, None] == labels) * all_cells[
        "n"
    ].to_numpy()[:, None].astype(float)
    sizes = weights.sum(axis=0)
    orthogonal_fraction = (len(axes) - 1) / len(axes)

    def score_cell(
        label: int, center: np.ndarray, variance: float
    ) -> tuple[float, float]:
        squared = squared_distances(center[None], centers)[0] + orthogonal_fraction * (
            variance + variances
        )
        distance_sums = np.sqrt(np.maximum(squared, 0)) @ weights
        is_own_cluster = labels == label
        if sizes[is_own_cluster] == 1:
            return 0.0, 0.0
        intra_distance = (
            distance_sums[is_own_cluster] / (sizes[is_own_cluster] - 1)
        ).item()
        inter_distance = (distance_sums / sizes)[~is_own_cluster].min()
        scale = max(intra_distance, inter_distance) or 1.0
        return (inter_distance - intra_distance) / scale, variance / scale**2

    @F.arrow_udf("array<double>")
    def score_cells(label: pa.Array, mean: pa.Array, variance: pa.Array) -> pa.Array:
        return pa.array(
            map(score_cell, label.to_numpy(), as_matrix(mean), variance.to_numpy()),
            pa.list_(pa.float64()),
        )

    repartitioned = cells.repartition(
        min(shuffle_partitions(cells.sparkSession), 1 + len(centers) // 500)
    )
    scored = repartitioned.withColumn(
        "rating", score_cells(cluster, "mean", "variance")
    )
    return collect_single_row(
        scored.agg(*(weighted_mean(F.col("rating")[index], "n") for index in (0, 1)))
    )
