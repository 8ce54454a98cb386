"""Distribution summaries for plotting. Output size depends on the requested resolution, not on the input size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import explode_range
from mercastat.functions.distributions import normal_density
from mercastat.operators.frames import join_summary, summarize
from mercastat.operators.ordering import running_totals
from mercastat.session import materialize

_CELLS_PER_BANDWIDTH = 16
_KERNEL_REACH = 8


def histogram(
    df: DataFrame,
    column: str,
    bins: int,
    by: Sequence[str] = (),
    bounds: tuple[float, float] | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Compute equal-width bins, including empty ones: ``bin`` from 1, ``bin_low``, ``bin_high``, ``n`` and ``density``.

    Bins span ``bounds`` or else each group's range, in which case constant groups yield no rows. Bins include their
    lower edge, and the last also includes its upper edge. Pass ``decimals`` for fixed-precision values such as money
    so that values on an edge are binned exactly.
    """
    scale = 10.0 ** (decimals or 0)
    scaled = F.col(column) if decimals is None else F.rint(F.col(column) * scale)
    values = df.select(*by, scaled.cast("double").alias("value")).dropna(subset="value")
    if bounds is None:
        ranges = summarize(values, by, low=F.min("value"), high=F.max("value"))
        values = join_summary(values, ranges, by).filter("low < high")
    else:
        values = values.withColumns(
            {"low": F.lit(bounds[0] * scale), "high": F.lit(bounds[1] * scale)}
        )
        values = values.filter("value BETWEEN low AND high")

    span = F.col("high") - F.col("low")
    bin_index = F.least(
        F.floor((F.col("value") - F.col("low")) * bins / span) + 1, F.lit(bins)
    ).cast("int")
    counts = summarize(
        values, [*by, "low", "high", bin_index.alias("bin")], n=F.count("*")
    )
    groups = summarize(
        counts, [*by, "low", "high"], counts=_collect_map("bin", "n"), total=F.sum("n")
    )
    n = F.coalesce(F.try_element_at("counts", "bin"), F.lit(0))
    return groups.withColumn("bin", explode_range(1, bins)).select(
        *by,
        "bin",
        ((F.col("low") + span * (F.col("bin") - 1) / bins) / scale).alias("bin_low"),
        ((F.col("low") + span * F.col("bin") / bins) / scale).alias("bin_high"),
        n.alias("n"),
        (n / F.col("total") / (span / bins / scale)).alias("density"),
    )


def kernel_density(
    df: DataFrame,
    column: str,
    points: int = 200,
    by: Sequence[str] = (),
    at_bin_middles: bool = False,
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` with Scott's bandwidth at ``x``, for ``point`` from 1 to ``points``.

    The grid spans a group's minimum to its maximum, or uses the midpoints of that many histogram bins. Rows are
    pre-aggregated into cells far narrower than the bandwidth, which changes the curve by less than 0.1% of its peak.
    Each cell contributes only to the grid points within the kernel cutoff. Constant groups yield no rows.
    """
    values = df.select(*by, F.col(column).cast("double").alias("value")).dropna(
        subset="value"
    )
    spacing = (F.max("value") - F.min("value")) / (
        points if at_bin_middles else points - 1
    )
    grids = summarize(
        values,
        by,
        total=F.count("*"),
        bandwidth=F.stddev_samp("value") * F.count("*") ** -0.2,
        spacing=spacing,
        origin=F.min("value") - (spacing / 2 if at_bin_middles else spacing),
    )
    grids = materialize(grids.filter("spacing > 0"))

    cell = F.floor(
        (F.col("value") - F.col("origin")) / F.col("bandwidth") * _CELLS_PER_BANDWIDTH
    ).alias("cell")
    with_grid = join_summary(values, grids, by).filter("spacing IS NOT NULL")
    cells = summarize(
        with_grid, [*grids.columns, cell], n=F.count("*"), value=F.avg("value")
    )

    def grid_position(bandwidths: int) -> Column:
        return (
            F.col("value") + bandwidths * F.col("bandwidth") - F.col("origin")
        ) / F.col("spacing")

    first = F.greatest(F.floor(grid_position(-_KERNEL_REACH)), F.lit(1))
    last = F.least(F.ceil(grid_position(_KERNEL_REACH)), F.lit(points))
    x = F.col("origin") + F.col("point") * F.col("spacing")
    kernel = normal_density((x - F.col("value")) / F.col("bandwidth")) / F.col(
        "bandwidth"
    )
    exploded = cells.withColumn("point", explode_range(first, last))
    curve = summarize(
        exploded, [*by, "point"], density=F.sum(kernel * F.col("n") / F.col("total"))
    )
    full_grid = join_summary(
        grids.withColumn("point", explode_range(1, points)), curve, [*by, "point"]
    )
    return full_grid.select(
        *by, "point", x.alias("x"), F.coalesce("density", F.lit(0.0)).alias("density")
    )


def hexagon_counts(df: DataFrame, x: str, y: str, width: int = 40) -> DataFrame:
    """Count points in hexagonal bins, ``width`` across, returning ``cell_x``, ``cell_y``, the center and ``n``.

    The centers form two interleaved rectangular lattices within the range of the points. Each point is assigned to the
    nearest center, with ties going to the lower one. Cell indices count half steps from the minimum ``x`` and ``y``.
    """
    grid_size = {"x": width, "y": int(width / math.sqrt(3))}
    points = df.select(F.col(x).alias("x"), F.col(y).alias("y")).dropna()
    extent = summarize(
        points,
        low_x=F.min("x"),
        span_x=F.max("x") - F.min("x"),
        low_y=F.min("y"),
        span_y=F.max("y") - F.min("y"),
    )
    u, v = (
        F.expr(
            f"coalesce(try_divide(({axis} - low_{axis}) * {n_cells}, span_{axis}), 0)"
        )
        for axis, n_cells in grid_size.items()
    )

    def nearest_center(shift: float) -> Column:
        center_u, center_v = (
            F.greatest(F.ceil(F.col(axis) - (0.5 + shift)), F.lit(0)) + shift
            for axis in "uv"
        )
        distance = (F.col("u") - center_u) ** 2 + 3 * (F.col("v") - center_v) ** 2
        cell_x = (2 * center_u).cast("int")
        cell_y = (2 * center_v).cast("int")
        return F.struct(
            distance.alias("distance"), cell_x.alias("cell_x"), cell_y.alias("cell_y")
        )

    binned = (
        join_summary(points, extent)
        .withColumns(
            {
                "u": F.least(u, F.lit(grid_size["x"])),
                "v": F.least(v, F.lit(grid_size["y"])),
            }
        )
        .withColumn("cell", F.least(nearest_center(0.0), nearest_center(0.5)))
    )
    centers = {
        f"center_{axis}": F.first(
            F.expr(f"low_{axis} + span_{axis} * cell.cell_{axis} / {2 * n_cells}")
        )
        for axis, n_cells in grid_size.items()
    }
    return summarize(binned, ["cell.cell_x", "cell.cell_y"], **centers, n=F.count("*"))


def binned_trend(df: DataFrame, x: str, y: str, bins: int = 50) -> DataFrame:
    """Smooth ``y`` along ``x``, returning ``n``, ``mean_x`` and ``mean_y`` for up to ``bins`` equal-frequency bins."""
    points = df.select(F.col(x).alias("x"), F.col(y).alias("y")).dropna()
    cumulative = running_totals(
        summarize(points, ["x"], n=F.count("*"), sum_y=F.sum("y")), ["x"], ["n"]
    )
    return summarize(
        cumulative,
        [F.expr(f"CAST((n_cum - n) * {bins} div n_total + 1 AS int) AS bin")],
        n=F.sum("n"),
        mean_x=F.sum(F.col("x") * F.col("n")) / F.sum("n"),
        mean_y=F.sum("sum_y") / F.sum("n"),
    )


def _collect_map(key: str, value: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(key, value)))
