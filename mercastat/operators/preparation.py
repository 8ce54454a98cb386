"""Feature imputation, scaling and one-hot encoding, fitted on the training data only."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.operators.binning import Binning
from mercastat.operators.frames import collect_bounded
from mercastat.operators.imputation import fill_nulls, medians
from mercastat.operators.moments import table_moments
from mercastat.operators.trees import TreeModel

_MAX_LEVELS = 1000


@dataclass(frozen=True)
class Preparation:
    """SQL expressions for model inputs: standardized ``numbers`` and one-hot ``indicators`` such as ``hour_7``."""

    numbers: Mapping[str, str]
    indicators: Mapping[str, str]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> "Preparation":
        """Fit median and mode imputation, scaling and encoding. Unseen levels are encoded as all zeros."""
        fill_values = {
            name: median or 0.0
            for name, median in medians(train_df, numeric_cols).items()
        }
        moments = table_moments(fill_nulls(train_df, fill_values), numeric_cols)
        numeric_exprs = {
            name: f"(coalesce(`{name}`, {fill_values[name]}D) - {mean}D) / {scale}D"
            for name, mean, scale in zip(numeric_cols, moments.mean, moments.scale)
        }
        indicator_exprs = {}
        for name in categorical_cols:
            counts_df = (
                train_df.dropna(subset=name)
                .groupBy(name, F.col(name).cast("string").alias("text"))
                .count()
            )
            levels = sorted(collect_bounded(counts_df, _MAX_LEVELS))
            for level in levels:
                mode = max(levels, key=lambda row: row["count"]).text
                condition = f"coalesce(string(`{name}`), {_quote_literal(mode)}) = {_quote_literal(level.text)}"
                indicator_exprs[f"{name}_{level.text}"] = f"double({condition})"
        return cls(numeric_exprs, indicator_exprs)

    def _select_list(self) -> list[str]:
        feature_exprs = [
            f"{sql} AS `{name}`"
            for name, sql in {**self.numbers, **self.indicators}.items()
        ]
        return [f"* EXCEPT ({_quote_columns(self.numbers)})", *feature_exprs]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the numeric features with imputed, standardized values and add the indicator columns."""
        return df.selectExpr(*self._select_list())

    def binning(self, prepared_df: DataFrame) -> Binning:
        """Return quantile bins for the numeric features and two bins for each indicator."""
        return Binning(
            Binning.fit(prepared_df, list(self.numbers)).edges
            | dict.fromkeys(self.indicators, (0.0,))
        )

    def with_forest(self, forest: TreeModel, score_col: str = "score") -> PipelineModel:
        """Build an MLlib pipeline that scores raw rows. Saving and loading it requires only Spark."""
        intermediate_cols = [
            *self.indicators,
            *forest.binning.columns,
            forest.assembler.getOutputCol(),
        ]
        return PipelineModel(
            [
                _select_transformer(self._select_list()),
                _select_transformer(["*", *forest.binning.expressions()]),
                forest.assembler,
                forest.model.copy({forest.model.predictionCol: score_col}),
                _select_transformer(
                    [f"* EXCEPT ({_quote_columns(intermediate_cols)})"]
                ),
            ]
        )


def _select_transformer(expressions: Sequence[str]) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT {', '.join(expressions)} FROM __THIS__")


def _quote_columns(columns: Sequence[str] | Mapping[str, str]) -> str:
    return ", ".join(f"`{name}`" for name in columns)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
