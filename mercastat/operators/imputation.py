"""Missing value imputation. Only nulls are filled; observed values are never modified."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import add_all, linear_combination
from mercastat.functions.vectors import array_mean
from mercastat.operators.frames import (
    collect_bounded,
    largest_groups,
    collect_single_row,
    create_small_dataframe,
    summarize,
)
from mercastat.operators.moments import Moments, grouped_moments
from mercastat.operators.neighbors import nearest_neighbors
from mercastat.operators.quantiles import column_quantiles

# Capped because the neighbor search handles every pair of missingness patterns separately.
_MAX_PATTERNS = 256


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column."""
    return {
        name: median for name, (median,) in column_quantiles(df, columns, [0.5]).items()
    }


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Return the mode of each column, breaking ties by lowest value. All-null columns are omitted."""
    return {
        name: row[name]
        for name in columns
        for row in largest_groups(df, name, 1).collect()
    }


def fill_nulls(df: DataFrame, fill_values: dict[str, object]) -> DataFrame:
    """Replace nulls with a constant per column, such as the output of :func:`medians` or :func:`modes`."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def impute_knn(
    df: DataFrame, key: str, columns: Sequence[str], k: int = 5
) -> DataFrame:
    """Impute each null with the mean of the ``k`` nearest rows that have a value, falling back to the column mean.

    Distance is the mean squared difference over columns observed in both rows, with ties broken by lowest key. For any
    pair of missingness patterns this ranks like Euclidean distance, so each pair is searched on its shared columns.
    """
    values = F.array(*columns).cast("array<double>")
    vectors_df = df.select(
        key, values.alias("values"), _non_null_bitmask(columns).alias("known")
    )
    patterns = [
        pattern
        for (pattern,) in collect_bounded(
            vectors_df.select("known").distinct(), _MAX_PATTERNS
        )
    ]
    pairs = [
        (own, donor, own & donor)
        for own in patterns
        for donor in patterns
        if own & donor and donor & ~own
    ]

    def project(side: int) -> DataFrame:
        subspaces = {
            (pair[side], pair[2], pair[1] << len(columns) | pair[2]) for pair in pairs
        }
        subspaces_df = create_small_dataframe(
            df.sparkSession, subspaces, "known int, shared int, space int"
        )
        point = F.expr(
            "transform(values, (value, index) -> if(bit_get(shared, index) = 1, value, 0D))"
        )
        return vectors_df.join(F.broadcast(subspaces_df), "known").withColumn(
            "point", point
        )

    knn_df = nearest_neighbors(
        project(0), project(1).withColumn("donor", F.struct(key, "values")), k
    )
    candidate = F.expr(
        "struct(squared_distance / bit_count(shared) AS distance, donor)"
    )
    candidates = summarize(
        knn_df.select(key, "shared", F.inline("neighbors")),
        [key],
        _candidates=F.sort_array(F.collect_list(candidate)),
    )

    def neighbor_mean(index: int) -> Column:
        donor_values = F.array_compact(
            F.transform(
                "_candidates", lambda neighbor: neighbor["donor"]["values"][index]
            )
        )
        return array_mean(F.slice(donor_values, 1, k))

    means = collect_single_row(df.agg(*map(F.avg, columns)))
    imputed = {
        name: F.coalesce(name, neighbor_mean(index), F.lit(means[index]))
        for index, name in enumerate(columns)
    }
    return df.join(candidates, key, "left").withColumns(imputed).select(*df.columns)


def fit_chained_imputation(
    df: DataFrame, columns: Sequence[str], iterations: int = 10
) -> dict[str, Column]:
    """Fit chained least-squares regressions and return an imputation expression for each column.

    Missing values are initialized to the column means. Each iteration visits the columns in ascending order of null
    count, regresses each on the current values of the others, and replaces its missing values with the predictions.
    Within a missingness pattern, every value remains an affine function of the observed ones, so the per-pattern
    moments are computed in one pass and reused across iterations.
    """
    n_cols = len(columns)
    mask = _non_null_bitmask(columns)
    zero_filled = [
        F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in columns
    ]
    filled_df = df.select(mask, *zero_filled).toDF("_known", *columns)
    moments = {
        pattern: stats
        for (pattern,), stats in sorted(
            grouped_moments(filled_df, columns, ["_known"]).items()
        )
    }
    affine_maps = {pattern: (np.eye(n_cols), np.zeros(n_cols)) for pattern in moments}

    def get_missing_patterns(i: int) -> list[int]:
        return [pattern for pattern in moments if not pattern >> i & 1]

    def get_observed_moments(i: int) -> Moments:
        parts = [
            stats.transformed(*affine_maps[pattern])
            for pattern, stats in moments.items()
            if pattern >> i & 1
        ]
        return sum(parts, Moments.empty(n_cols))

    order = sorted(
        (i for i in range(n_cols) if get_observed_moments(i).n),
        key=lambda i: -get_observed_moments(i).n,
    )
    for i in order:
        for pattern in get_missing_patterns(i):
            affine_maps[pattern][1][i] = get_observed_moments(i).mean[i]
    for i in order * iterations:
        predictors = [j for j in range(n_cols) if j != i]
        intercept, slopes = (
            get_observed_moments(i).select([i, *predictors]).regress_first()
        )
        for matrix, offset in (
            affine_maps[pattern] for pattern in get_missing_patterns(i)
        ):
            matrix[i] = slopes @ matrix[predictors]
            offset[i] = intercept + slopes @ offset[predictors]

    def impute_column(i: int) -> Column:
        predictions = [
            F.when(
                mask == p,
                linear_combination(
                    zero_filled, affine_maps[p][0][i], affine_maps[p][1][i]
                ),
            )
            for p in (get_missing_patterns(i) if i in order else [])
        ]
        return F.coalesce(columns[i], *predictions)

    return {name: impute_column(i) for i, name in enumerate(columns)}


def _non_null_bitmask(columns: Sequence[str]) -> Column:
    """Encode a row's missingness pattern as a bitmask in which bit i is set if column i is non-null."""
    return add_all(
        F.col(name).isNotNull().cast("int") * (1 << index)
        for index, name in enumerate(columns)
    )
