"""Exact Pearson, Spearman, Kendall and partial correlations over all rows. Results have one row per column pair."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import combinations, combinations_with_replacement, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import clip
from mercastat.functions.distributions import t_p_value
from mercastat.functions.estimates import pearson
from mercastat.operators.frames import create_small_dataframe, summarize
from mercastat.operators.ordering import RANGE_COLUMN, average_ranks, partition_by_range
from mercastat.session import materialize

PAIR_COLUMNS = ["metric_a", "metric_b"]

_CELLS_PER_STRIP = 500_000
_MAX_STRIPS = 4096


def pearson_matrix(
    df: DataFrame, columns: Sequence[str], name: str = "pearson"
) -> DataFrame:
    """Compute ``n`` and the correlation of every ordered column pair, dropping rows missing any of ``columns``."""
    upper_triangle = {
        pair: pearson(*pair)
        for pair in combinations_with_replacement(sorted(columns), 2)
    }
    pairs = _pair_array(
        product(columns, repeat=2),
        lambda a, b: upper_triangle[min(a, b), max(a, b)],
        name,
    )
    return summarize(
        df.dropna(subset=list(columns)), pairs=pairs, n=F.count("*")
    ).select(F.inline("pairs"), "n")


def spearman_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``spearman`` correlation by applying :func:`pearson_matrix` to the average ranks."""
    return pearson_matrix(
        average_ranks(df.select(*columns).dropna(), columns), columns, "spearman"
    )


def partial_correlations(
    df: DataFrame, columns: Sequence[str], given: str
) -> DataFrame:
    """Compute each pair's ``partial`` correlation and p-value ``partial_p``, controlling linearly for ``given``."""

    def partial_corr(a: str, b: str) -> Column:
        corr_a = pearson(a, given)
        corr_b = pearson(b, given)
        unexplained_a = 1 - corr_a**2
        unexplained_b = 1 - corr_b**2
        return F.try_divide(
            pearson(a, b) - corr_a * corr_b,
            F.sqrt(
                _null_if_negligible(unexplained_a) * _null_if_negligible(unexplained_b)
            ),
        )

    pairs = _pair_array(combinations(columns, 2), partial_corr, "partial")
    stats = summarize(
        df.dropna(subset=[*columns, given]), pairs=pairs, dof=F.count("*") - 2
    )
    r, dof = F.col("partial"), F.col("dof")
    p_value = F.when(F.abs(r) == 1, 0.0).otherwise(
        t_p_value(r * F.sqrt(F.try_divide(dof, 1 - r * r)), dof)
    )
    return stats.select(F.inline("pairs"), "dof").select(
        *PAIR_COLUMNS, r, F.when(dof > 0, p_value).alias("partial_p")
    )


def joined_pearson_matrix(tables: Sequence[DataFrame], join_key: str) -> DataFrame:
    """Compute :func:`pearson_matrix` of all non-key columns over a many-to-many join, without materializing that join.

    For each ``join_key`` value the join is a Cartesian product, so a sum over the join can be derived by multiplying
    per-key sums and row counts.
    """
    count_cols = [f"_rows_{index}" for index in range(len(tables))]
    count_col_by_name = {
        name: col
        for table, col in zip(tables, count_cols)
        for name in table.drop(join_key).columns
    }
    per_key = (
        _aggregate_sums_by_key(table.dropna(), join_key, col)
        for table, col in zip(tables, count_cols)
    )
    joined = reduce(lambda left, right: left.join(right, join_key), per_key)

    def sum_sql(*names: str) -> str:
        sources = {count_col_by_name[name] for name in names}
        factors = (
            [f"`{'*'.join(sorted(names))}`"]
            if len(sources) == 1
            else [f"`{name}`" for name in sorted(names)]
        )
        return f"sum({' * '.join([*factors, *(col for col in count_cols if col not in sources)])})"

    def comoment_sql(a: str, b: str) -> str:
        return f"({sum_sql(a, b)} - {sum_sql(a)} * {sum_sql(b)} / {sum_sql()})"

    def correlation(a: str, b: str) -> Column:
        has_variance = " AND ".join(
            f"min(`min {name}`) < max(`max {name}`)" for name in (a, b)
        )
        return F.expr(
            f"if({has_variance}, try_divide({comoment_sql(a, b)}, sqrt({comoment_sql(a, a)} * {comoment_sql(b, b)})), NULL)"
        )

    pairs = _pair_array(product(count_col_by_name, repeat=2), correlation, "pearson")
    return summarize(joined, pairs=pairs, n=F.expr(f"coalesce({sum_sql()}, 0)")).select(
        F.inline("pairs"), "n"
    )


def _aggregate_sums_by_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
    columns = sorted(df.drop(key).columns)
    aggregates = [f"count(*) AS {count_col}"]
    for index, a in enumerate(columns):
        aggregates += [
            f"sum(double(`{a}`)) AS `{a}`",
            f"min(`{a}`) AS `min {a}`",
            f"max(`{a}`) AS `max {a}`",
        ]
        aggregates += [
            f"sum(double(`{a}`) * `{b}`) AS `{a}*{b}`" for b in columns[index:]
        ]
    return df.groupBy(key).agg(*map(F.expr, aggregates))


def _pair_array(
    pairs: Iterable[tuple[str, str]], statistic: Callable[[str, str], Column], name: str
) -> Column:
    rows = F.array(*(F.struct(F.lit(a), F.lit(b), statistic(a, b)) for a, b in pairs))
    named_rows = rows.cast(
        f"array<struct<metric_a: string, metric_b: string, {name}: double>>"
    )
    return F.transform(
        named_rows, lambda row: row.withField(name, clip(row[name], -1.0, 1.0))
    )


def _null_if_negligible(fraction: Column) -> Column:
    return F.when(fraction > 1e-12, fraction)


def kendall_tau(
    df: DataFrame, columns: Sequence[str], cells_per_strip: int = _CELLS_PER_STRIP
) -> DataFrame:
    """Compute Kendall's tau-b, as ``kendall``, for each column pair in the given order, without enumerating row pairs.

    The distinct points are range-partitioned into equal-sized vertical and horizontal strips. Two discordant points lie
    in the same vertical strip, or else in the same horizontal strip, or else in discordant tiles of the resulting grid.
    Each of the three cases is an O(n log n) inversion count on a partition of bounded size.
    """
    pairs = list(combinations(columns, 2))
    points = F.array(
        *(F.expr(f"struct(double(`{a}`) AS x, double(`{b}`) AS y)") for a, b in pairs)
    )
    exploded = df.dropna(subset=list(columns)).select(
        F.posexplode(points).alias("pair", "point")
    )
    cells = materialize(
        summarize(
            exploded, ["pair", "point.x", "point.y"], n=F.count("*").cast("double")
        )
    )
    n_strips = min(
        _MAX_STRIPS,
        max(
            cells.count() // cells_per_strip,
            df.sparkSession.sparkContext.defaultParallelism,
        ),
    )

    counts = summarize(
        cells,
        ["pair"],
        total=_pair_count(F.sum("n")),
        tied_xy=F.sum(_pair_count(F.col("n"))),
    )
    for axis in ("x", "y"):
        ties = summarize(cells, ["pair", axis], tied=_pair_count(F.sum("n")))
        counts = counts.join(
            ties.groupBy("pair").agg(F.sum("tied").alias(f"tied_{axis}")), "pair"
        )
    net_concordant = F.expr("total - tied_x - tied_y + tied_xy - 2 * discordant")
    tau = F.try_divide(
        net_concordant, F.expr("sqrt((total - tied_x) * (total - tied_y))")
    )
    taus = counts.join(_count_discordant_pairs(cells, n_strips), "pair").select(
        "pair", tau.alias("kendall")
    )

    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    labels = create_small_dataframe(
        df.sparkSession, indexed_pairs, "pair int, metric_a string, metric_b string"
    )
    return labels.join(taus, "pair", "left").drop("pair")


def _pair_count(n: Column) -> Column:
    return n * (n - 1) / 2


def _count_discordant_pairs(cells: DataFrame, n_strips: int) -> DataFrame:
    by_x = cells.repartitionByRange(n_strips, "pair", "x", "y").withColumn(
        "x_strip", F.spark_partition_id()
    )
    partitioned = partition_by_range(
        by_x, ["pair", "y", "x"], n_strips
    ).withColumnRenamed(RANGE_COLUMN, "y_strip")
    tiles = summarize(partitioned, ["pair", "x_strip", "y_strip"], n=F.sum("n"))
    combined = (
        partitioned.selectExpr(
            "pair", "'vertical' AS kind", "x_strip AS strip", "x", "y", "n"
        )
        .union(
            partitioned.selectExpr(
                "pair", "'horizontal'", "y_strip", "double(x_strip)", "y", "n"
            )
        )
        .union(
            tiles.selectExpr(
                "pair", "'grid'", "0", "double(x_strip)", "double(y_strip)", "n"
            )
        )
    )
    inversions = combined.groupBy("pair", "kind", "strip").applyInPandas(
        _count_weighted_inversions, "pair int, count double"
    )
    return summarize(inversions, ["pair"], discordant=F.sum("count"))


def _count_weighted_inversions(piece: pd.DataFrame) -> pd.DataFrame:
    """Count the weighted inversions of ``y`` when sorted by ``x``, processing the ranks of ``y`` one bit at a time."""
    piece = piece.sort_values(["x", "y"])
    rank = np.unique(piece["y"], return_inverse=True)[1]
    weight = piece["n"].to_numpy()
    inversions = 0.0
    for bit in reversed(range(int(rank.max()).bit_length())):
        prefix = rank >> (bit + 1)
        is_high = (rank >> bit) & 1
        high_before = np.cumsum(weight * is_high) - weight * is_high
        inversions += (weight * (1 - is_high)) @ (
            high_before - high_before[np.searchsorted(prefix, prefix)]
        )
        sort_order = np.argsort(rank >> bit, kind="stable")
        rank = rank[sort_order]
        weight = weight[sort_order]
    return pd.DataFrame({"pair": piece["pair"].iloc[:1], "count": inversions})
