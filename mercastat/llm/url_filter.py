"""URL filtering with allow and block rules, falling back to gradient-boosted trees on URL features.

The trees are trained with MLlib and compiled to ``CASE`` expressions, so filtering is plain SQL over a single scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import add_all
from mercastat.functions.randomness import random_index, random_key
from mercastat.llm.documents import (
    ascii_lower,
    compute_once,
    null_to_empty,
    unwrap_columns,
    wrap_columns,
)
from mercastat.operators.frames import collect_single_row, summarize
from mercastat.operators.tree_nodes import node_table
from mercastat.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "n_parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
    **{
        f"{part}_entropy": f"""aggregate(
            transform(
                array_distinct(regexp_extract_all({part}, '(?s).', 0)),
                letter -> 1 - length(replace({part}, letter)) / length({part})
            ), 0D, (bits, share) -> bits - share * log2(share))"""
        for part in ("url", "host")
    },
}

# URL suffixes that are target-encoded with their block rate in the training data.
SUFFIXES = {
    "zone": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "regexp_extract(substring_index(path, '/', -1), '[.]([^.]*)$')",
}

_FEATURES = [*LEXICAL_FEATURES, *(f"{suffix}_rate" for suffix in SUFFIXES)]
_FOLDS = 5
_PRIOR_WEIGHT = 10


class UrlRule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Apply the rules as in :func:`filter_urls`, without a classifier. ``verdict`` is null if no rule matches."""
    return unwrap_columns(_match_rules(pages, rules), "host", "path", "rule", "verdict")


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], classifier: "UrlClassifier"
) -> DataFrame:
    """Assign each ``url`` the verdict of the longest matching rule, falling back to the classifier.

    ``host`` runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; ``path`` follows it
    up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``; such URLs are still scored by the
    classifier. Ties in rule length go to the first rule listed. Rows are evaluated independently, without a shuffle.

    Adds ``host``, ``path``, ``rule``, ``verdict`` and the classifier's ``block_probability``.
    """
    scored_df = classifier.score(_match_rules(pages, rules))
    verdict = F.coalesce(
        "verdict", F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    )
    return unwrap_columns(
        scored_df,
        "host",
        "path",
        "rule",
        verdict=verdict,
        block_probability=F.col("block_probability"),
    )


@dataclass(frozen=True)
class UrlClassifier:
    """A fitted classifier: the block probability as a column expression, plus the suffix block rates it depends on."""

    probability: Column
    suffix_rates: DataFrame
    base_rate: float

    @classmethod
    def train(
        cls,
        labeled_df: DataFrame,
        max_training_rows: int = 50_000,
        trees: int = 20,
        depth: int = 4,
        rate_digits: int | None = 1,
    ) -> "UrlClassifier":
        """Fit to a hash-based sample of at most ``max_training_rows`` distinct ``url`` values, labeled by ``blocked``.

        Rows with a null in either column are ignored, and conflicting labels resolve to blocked. If there is only one
        class, it is predicted for every URL; if there are no labels, every URL is allowed.

        Suffix block rates are rounded to ``rate_digits`` unless it is None. More precise rates vary randomly between
        folds, and with few labels the trees overfit to that noise.
        """
        labels = summarize(
            labeled_df.select("url", "blocked").dropna(),
            ["url"],
            label=F.max(F.expr("int(blocked)")),
        )
        sample_df = labels.orderBy(random_key("training", "url"), "url").limit(
            max_training_rows
        )
        train_df = materialize(
            _extract_features(_parse_urls(sample_df)).withColumn(
                "fold", random_index(_FOLDS, "fold", "url")
            )
        )
        base_rate = collect_single_row(train_df.agg(F.avg("label")))[0] or 0.0
        suffix_labels = train_df.unpivot("label", list(SUFFIXES), "kind", "suffix")
        rate = _smoothed_rate(F.sum("label"), F.count("*"), base_rate, rate_digits)
        rates = summarize(suffix_labels, ["kind", "suffix"], rate=rate)
        rates = materialize(rates.repartition(1))
        if base_rate in (0, 1):
            return cls(F.lit(base_rate), rates, base_rate)

        # Use out-of-fold target encoding to avoid label leakage.
        for suffix in SUFFIXES:
            suffix_window, fold_window = Window.partitionBy(suffix), Window.partitionBy(
                suffix, "fold"
            )
            num_blocked, num_urls = (
                agg.over(suffix_window) - agg.over(fold_window)
                for agg in (F.sum("label"), F.count("*"))
            )
            train_df = train_df.withColumn(
                f"{suffix}_rate",
                _smoothed_rate(num_blocked, num_urls, base_rate, rate_digits),
            )
        train_df = materialize(
            train_df.repartition(1)
            .sortWithinPartitions("url")
            .select("label", *_FEATURES)
        )
        assembled_df = VectorAssembler(
            inputCols=_FEATURES, outputCol="features"
        ).transform(train_df)
        model = GBTClassifier(
            maxIter=trees, maxDepth=depth, maxBins=256, stepSize=0.3, seed=0
        ).fit(assembled_df)
        return cls(
            _model_to_expression(labeled_df.sparkSession, model), rates, base_rate
        )

    def score(self, parsed_df: DataFrame) -> DataFrame:
        """Add ``block_probability`` to a DataFrame with ``url``, ``host`` and ``path`` columns."""
        df = _extract_features(parsed_df)
        for suffix in SUFFIXES:
            # Safe to broadcast: each kind has at most one hashed suffix per training row.
            rates = self.suffix_rates.filter(F.col("kind") == suffix).select(
                F.col("suffix").alias(suffix), "rate"
            )
            df = df.join(F.broadcast(rates), suffix, "left")
            df = df.withColumn(
                f"{suffix}_rate", F.coalesce("rate", F.lit(self.base_rate))
            ).drop("rate")
        return df.select(
            *parsed_df.columns, self.probability.alias("block_probability")
        )


def _parse_urls(urls: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return compute_once(urls, host=ascii_lower(host), path=path)


def _match_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    dotted_host = F.concat(F.lit("."), "host")
    match = F.when(F.lit(False), F.lit(None).cast("array<string>"))
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        is_match = dotted_host.endswith(f".{host}") & F.col("path").startswith(path)
        match = match.when(is_match, F.lit([host + path, verdict]))
    parsed_df = _parse_urls(wrap_columns(pages, url=null_to_empty("url"))).withColumn(
        "match", match
    )
    return parsed_df.withColumns(
        {"rule": F.col("match")[0], "verdict": F.col("match")[1]}
    )


def _extract_features(parsed_df: DataFrame) -> DataFrame:
    lexical = {
        name: F.expr(expr).cast("double") for name, expr in LEXICAL_FEATURES.items()
    }
    return compute_once(
        parsed_df,
        **lexical,
        **{name: F.xxhash64(F.expr(expr)) for name, expr in SUFFIXES.items()},
    )


def _smoothed_rate(
    num_blocked: Column, num_urls: Column, base_rate: float, digits: int | None
) -> Column:
    rate = (num_blocked + _PRIOR_WEIGHT * base_rate) / (num_urls + _PRIOR_WEIGHT)
    return rate if digits is None else F.round(rate, digits)


def _model_to_expression(spark: SparkSession, model: GBTClassificationModel) -> Column:
    nodes = {
        (node.tree, node.node): node for node in node_table(spark, model).collect()
    }

    def to_sql(tree: int, node_id: int) -> str:
        node = nodes[tree, node_id]
        if node.left < 0:
            return f"{node.prediction}D"
        return f"if({_FEATURES[node.feature]} <= {node.threshold}D, {to_sql(tree, node.left)}, {to_sql(tree, node.right)})"

    margin = add_all(
        weight * F.expr(to_sql(tree, 0))
        for tree, weight in enumerate(model.treeWeights)
    )
    return 1 / (1 + F.exp(-2 * margin))
