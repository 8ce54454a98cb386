"""Decision lists learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer 1994).

Rules are conjunctions of threshold conditions. Each search step is a single aggregation over the examples, and the
learned list compiles to a ``CASE`` expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercastat.functions.randomness import random_index
from mercastat.operators.frames import collect_single_row, summarize
from mercastat.session import materialize

# One of this many folds is held out from rule growing and used for pruning.
_PRUNING_FOLDS = 3


@dataclass(frozen=True)
class DecisionList:
    """Rules in order of precedence, each a SQL conjunction such as ``a > 0.5 AND b <= 3``."""

    rules: tuple[str, ...] = ()

    def first_match(self) -> Column:
        """Return the text of the first rule that matches each row, or null if none does."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(F.expr(rule), rule)
        return case_expr

    @classmethod
    def learn(
        cls,
        examples: DataFrame,
        key: str,
        label: str,
        features: Sequence[str],
        max_rules: int = 12,
        max_conditions: int = 4,
        min_precision: float = 0.8,
        min_support: int = 2,
    ) -> "DecisionList":
        """Learn rules that predict the boolean ``label``. The examples must fit in a single partition.

        Each rule is grown greedily by information gain and pruned on a holdout set, and the examples it covers are
        then removed. Learning stops at the first rule that covers fewer than ``min_support`` positive examples or
        falls below ``min_precision``, either overall or on the holdout set.
        """
        is_held_out = random_index(_PRUNING_FOLDS, "pruning", key) == 0
        uncovered = examples.select(
            *features, F.col(label).alias("_label"), is_held_out.alias("_held_out")
        )
        uncovered = materialize(uncovered.repartition(1)).coalesce(1)
        rules = []
        while len(rules) < max_rules and (
            conditions := _grow_rule(
                uncovered.filter("NOT _held_out"), features, max_conditions
            )
        ):
            rule = _prune_rule(uncovered, conditions, min_precision, min_support)
            if rule is None:
                break
            rules.append(rule)
            uncovered = uncovered.filter(f"({rule}) IS NOT TRUE")
        return cls(tuple(rules))


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> list[str]:
    conditions = []
    while len(conditions) < max_conditions and (
        best := _rank_conditions_by_gain(examples, features).first()
    ):
        conditions.append(
            f"{best.feature} {best.relation} {_choose_rounded_threshold(best.value, best.next_value)}"
        )
        if best.hits == best.covered:
            break
        examples = examples.filter(conditions[-1])
    return conditions


def _rank_conditions_by_gain(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank both sides of each candidate split by information gain, breaking ties by the widest relative gap."""
    values = examples.unpivot("_label", list(features), "feature", "value").filter(
        "value IS NOT NULL"
    )
    ordered_window = Window.partitionBy("feature").orderBy("value")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = summarize(
        values, ["feature", "value"], n=F.count("*"), n_true=F.count_if("_label")
    ).withColumns(
        {
            "next_value": F.lead("value").over(ordered_window),
            "n_below": F.sum("n").over(ordered_window),
            "true_below": F.sum("n_true").over(ordered_window),
            "n_all": F.sum("n").over(full_window),
            "true_all": F.sum("n_true").over(full_window),
        }
    )
    sides_expr = "stack(2, '<=', true_below, n_below, '>', true_all - true_below, n_all - n_below)"
    return (
        splits.filter("next_value IS NOT NULL")
        .selectExpr("*", f"{sides_expr} AS (relation, hits, covered)")
        .filter("hits * n_all > true_all * covered")
        .withColumn("gain", F.expr("hits * ln(hits * n_all / (covered * true_all))"))
        .withColumn(
            "width", F.expr("(next_value - value) / (abs(next_value) + abs(value))")
        )
        .orderBy(F.desc("gain"), F.desc("width"), "feature", "value", "relation")
    )


def _choose_rounded_threshold(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle third of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        candidate
        for candidate in candidates
        if abs(candidate - midpoint) <= (high - low) / 6
    )


def _prune_rule(
    examples: DataFrame, conditions: list[str], min_precision: float, min_support: int
) -> str | None:
    """Return the rule prefix with the best holdout score, or None if none has enough precision and support."""
    rules = [
        " AND ".join(conditions[: length + 1]) for length in range(len(conditions))
    ]
    subsets = ["_held_out AND _label", "_held_out", "_label", "true"]
    count_exprs = (
        F.array(*(F.count_if(F.expr(f"{rule} AND {subset}")) for subset in subsets))
        for rule in rules
    )
    scores = {
        rule: (holdout_hits + 1) / (holdout_covered + 2)
        for rule, (holdout_hits, holdout_covered, hits, covered) in zip(
            rules, collect_single_row(examples.agg(*count_exprs))
        )
        if hits >= max(min_support, min_precision * covered)
        and holdout_hits >= min_precision * holdout_covered
    }
    return max(scores, key=scores.get, default=None)
