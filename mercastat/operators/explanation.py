"""Random forest explainability: partial dependence, Shapley values, permutation importance and surrogate rules.

A forest trained on binned features is constant within each cell (combination of bins), so these methods only need row
counts per cell. With few features, both the forest and the background data fit in small tables, and results are exact.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import clip
from mercastat.functions.estimates import population_stddev
from mercastat.operators.binning import Binning
from mercastat.operators.frames import (
    to_list_array,
    as_matrix,
    create_small_dataframe,
    summarize,
)
from mercastat.operators.quantiles import column_quantiles
from mercastat.operators.sampling import shuffle_rows
from mercastat.operators.trees import SEED, TreeModel, train_forest
from mercastat.session import materialize

# Maximum number of cells in a lookup table that is sent to every executor.
MAX_BROADCAST_CELLS = 1 << 21


@dataclass(frozen=True)
class ResponseTable:
    """Lookup table of a forest's prediction for every cell. A lookup is far cheaper than traversing the trees."""

    binning: Binning
    values: np.ndarray

    @classmethod
    def of(cls, forest: TreeModel) -> "ResponseTable":
        """Build the table as the prefix sum of a difference array over the leaves' bounding boxes."""
        binning, leaves = forest.binning, forest.leaves()
        if binning.max_cells > MAX_BROADCAST_CELLS:
            raise ValueError(
                f"a forest with {binning.max_cells} cells is too large to tabulate; use fewer bins"
            )
        if not leaves:
            return cls(binning, np.full(binning.shape, np.nan))
        low, high, prediction = map(np.array, zip(*leaves))
        total = np.zeros(np.add(binning.shape, 1))
        for corner in product((False, True), repeat=total.ndim):
            np.add.at(
                total,
                tuple(np.where(corner, high, low).T),
                (-1) ** sum(corner) * prediction,
            )
        for axis in range(total.ndim):
            total = np.delete(total.cumsum(axis), -1, axis)
        return cls(
            binning,
            np.clip(
                total / forest.model.getNumTrees, prediction.min(), prediction.max()
            ),
        )

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the forest's prediction as ``output_col``."""
        values = self.values

        @F.arrow_udf("double")
        def predict(cells: pa.Array) -> pa.Array:
            return pa.array(values[tuple(as_matrix(cells).T)], from_pandas=True)

        return self.binning.apply(df).select(
            *df.columns, predict(F.array(*self.binning.columns)).alias(output_col)
        )

    def cell_shares(self, background: DataFrame) -> np.ndarray:
        """Return the fraction of background rows in each cell."""
        counts = (
            self.binning.apply(background)
            .groupBy(*self.binning.columns)
            .count()
            .toArrow()
        )
        shares = np.zeros(self.values.shape)
        shares[tuple(counts[name].to_numpy() for name in self.binning.columns)] = (
            counts["count"].to_numpy()
        )
        return shares / max(shares.sum(), 1)

    def averaged(self, shares: np.ndarray, is_fixed: Sequence[bool]) -> np.ndarray:
        """Return the mean prediction per bin of the fixed features, marginalizing the rest over the background."""
        fixed_axes = tuple(np.flatnonzero(is_fixed))
        free_axes = tuple(np.flatnonzero(np.logical_not(is_fixed)))
        return (self.values * shares.sum(axis=fixed_axes, keepdims=True)).sum(
            axis=free_axes, keepdims=True
        )


def partial_dependence(
    table: ResponseTable, df: DataFrame, features: Sequence[str], points: int = 30
) -> DataFrame:
    """Compute the ``mean_prediction`` over all rows with the features fixed at each grid point.

    Each feature's grid is evenly spaced from its 5th to its 95th percentile and indexed by ``<feature>_step``.
    """
    names = [name for name in table.binning.features if name in features]
    schema = ", ".join(
        [
            *(f"{name}_step int, {name} double" for name in names),
            "mean_prediction double",
        ]
    )
    ranges = column_quantiles(df, names, [0.05, 0.95])
    if any(low is None for low, _ in ranges.values()):
        return create_small_dataframe(df.sparkSession, [], schema)

    is_fixed = [name in names for name in table.binning.features]
    surface = table.averaged(table.cell_shares(df), is_fixed).reshape(
        np.compress(is_fixed, table.binning.shape)
    )
    axes = {name: np.linspace(*ranges[name], points) for name in names}
    predictions = surface[
        np.ix_(*(table.binning.bins_of(name, values) for name, values in axes.items()))
    ]
    rows = [
        (
            *(
                field
                for step, values in zip(steps, axes.values())
                for field in (step, values[step])
            ),
            prediction,
        )
        for steps, prediction in np.ndenumerate(predictions)
    ]
    return create_small_dataframe(df.sparkSession, rows, schema)


def with_shapley_values(
    table: ResponseTable, df: DataFrame, background: DataFrame
) -> DataFrame:
    """Add ``base_value`` (the mean background prediction) and one exact ``shapley_<feature>`` per feature.

    A coalition's payoff is the mean prediction with its features taken from the row and the rest from the background.
    The base value and the contributions sum to the row's prediction.
    """
    features = table.binning.features
    shares = table.cell_shares(background)
    ndim, shape = len(features), table.values.shape
    payoffs = {
        coalition: table.averaged(shares, coalition)
        for coalition in product((False, True), repeat=ndim)
    }
    is_used = np.array(
        [np.ptp(table.values, axis=axis).max() > 1e-12 for axis in range(ndim)]
    )

    def compute_weights(coalition: tuple[bool, ...]) -> np.ndarray:
        size = sum(coalition)
        return np.array(
            [
                (1 if member else -1) / (ndim * math.comb(ndim - 1, size - member))
                for member in coalition
            ]
        )

    weights = np.array([compute_weights(coalition) for coalition in payoffs]) * is_used

    @F.arrow_udf("array<double>")
    def compute_shapley_values(cells: pa.Array) -> pa.Array:
        index = tuple(as_matrix(cells).T)
        values = (
            np.column_stack(
                [np.broadcast_to(means, shape)[index] for means in payoffs.values()]
            )
            @ weights
        )
        return to_list_array(
            pa.array(values.ravel(), from_pandas=True), np.full(len(values), ndim)
        )

    shapley_df = table.binning.apply(df).withColumn(
        "_shapley", compute_shapley_values(F.array(*table.binning.columns))
    )
    return shapley_df.select(
        *df.columns,
        F.nanvl(F.lit(payoffs[(False,) * ndim].item()), F.lit(None)).alias(
            "base_value"
        ),
        *(
            F.col("_shapley")[index].alias(f"shapley_{name}")
            for index, name in enumerate(features)
        ),
    )


def permutation_importance(
    table: ResponseTable, df: DataFrame, key: str, label: str, repeats: int = 10
) -> DataFrame:
    """Compute the baseline ``accuracy`` at threshold 0.5 and its mean decrease when each ``feature`` is permuted.

    The rows are randomly ordered once; each permutation is a circular shift of that order by a random offset.
    """
    features = table.binning.features
    rows, n = shuffle_rows(df.select(key, label, *features), [key], "permutation")
    offsets = np.random.default_rng(SEED).integers(1, max(n, 2), repeats).tolist()
    donors = rows.select(
        F.struct(*features).alias("donor"),
        "position",
        F.explode(F.lit(offsets)).alias("distance"),
    )
    paired_df = rows.join(
        donors.withColumn("position", F.expr(f"(position + distance) % {max(n, 1)}")),
        "position",
    )

    permuted_df = paired_df.withColumn(
        "feature", F.explode(F.lit([None, *features]))
    ).withColumns(
        {
            name: F.when(F.col("feature") == name, F.col("donor")[name]).otherwise(
                F.col(name)
            )
            for name in features
        }
    )
    is_correct = (F.col("score") > 0.5) == F.col(label)
    n_correct = {
        name: F.count_if(is_correct & F.col("feature").eqNullSafe(name))
        for name in (None, *features)
    }
    n_trials = F.lit(n * repeats)
    importances = {
        name: F.try_divide(n_correct[None] - n_correct[name], n_trials)
        for name in features
    }
    totals = summarize(
        table.score(permuted_df),
        accuracy=F.try_divide(n_correct[None], n_trials),
        **importances,
    )
    return totals.unpivot("accuracy", features, "feature", "permutation_importance")


def surrogate_rules(forest: TreeModel, df: DataFrame, depth: int = 3) -> DataFrame:
    """Approximate a forest with a shallow surrogate tree and return one row per ``leaf``.

    A leaf contains the ``n`` rows with ``<feature>_low`` < feature <= ``<feature>_high``; null means unbounded.
    ``prediction`` is their mean forest prediction, and ``fidelity`` is the tree's R-squared against the forest.
    """
    binning = forest.binning
    scored_df = materialize(forest.score(df.select(*binning.features), "_forest"))
    leaves = train_forest(scored_df, "_forest", binning, trees=1, depth=depth).leaves()

    def build_predicate(low: Sequence[int], high: Sequence[int]) -> str:
        return " AND ".join(
            f"`{name}` BETWEEN {a} AND {b - 1}"
            for name, a, b in zip(binning.columns, low, high)
        )

    def build_bound(axis: int, split: int) -> str:
        """Return SQL for the midpoint of the nearest values on either side of a split; null if one side is empty."""
        name = binning.features[axis]
        is_below = f"`{binning.columns[axis]}` < {split}"
        return f"(max(if({is_below}, `{name}`, NULL)) + min(if({is_below}, NULL, `{name}`))) / 2"

    def build_rule(
        leaf: int, low: Sequence[int], high: Sequence[int], prediction: float
    ) -> Column:
        bounds = [
            f"{build_bound(axis, splits[axis])} AS `{name}_{side}`"
            for axis, name in enumerate(binning.features)
            for side, splits in (("low", low), ("high", high))
        ]
        fields = [
            f"{leaf} AS leaf",
            "count(*) AS n_total",
            *bounds,
            f"count_if({build_predicate(low, high)}) AS n",
        ]
        return F.struct(*map(F.expr, fields), F.lit(prediction).alias("prediction"))

    fallback_leaves = [((0,) * len(binning.shape), binning.shape, 0.0)]
    rules = F.array(
        *(
            build_rule(leaf, *box)
            for leaf, box in enumerate(leaves or fallback_leaves, start=1)
        )
    )
    totals = summarize(
        binning.apply(scored_df),
        rules=rules,
        mean=F.avg("_forest"),
        sd=population_stddev("_forest"),
    )
    explained_var = F.expr(
        "aggregate(rules, 0D, (total, r) -> total + r.n / r.n_total * pow(r.prediction - mean, 2))"
    )
    fidelity = clip(F.try_divide(explained_var, F.col("sd") ** 2), 0.0, 1.0)
    return totals.where("mean IS NOT NULL").select(
        F.inline("rules"), fidelity.alias("fidelity")
    )


def format_rules(rules: DataFrame, units: Mapping[str, str]) -> DataFrame:
    """Format each leaf from :func:`surrogate_rules` as a readable ``rule``, using each feature's unit."""
    conditions = [
        F.concat(
            F.lit(f"{name} {operator} "),
            F.round(f"{name}_{side}", 3),
            F.lit(f" {unit}".rstrip()),
        )
        for name, unit in units.items()
        for side, operator in (("low", ">"), ("high", "<="))
    ]
    condition = F.coalesce(
        F.nullif(F.concat_ws(" and ", *conditions), F.lit("")), F.lit("always")
    )
    rule = F.format_string("%s: predict %.2f (%d rows)", condition, "prediction", "n")
    return rules.select("leaf", rule.alias("rule"))
