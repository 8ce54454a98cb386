"""Class weighting and resampling for imbalanced data. Labels are boolean."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercastat.functions.randomness import random_index, uniform
from mercastat.operators.neighbors import nearest_neighbors_self_join
from mercastat.operators.ordering import with_row_index
from mercastat.operators.sampling import sample_rows


def count_classes(df: DataFrame, label: str) -> dict[bool, int]:
    """Count the rows in each class."""
    return {True: 0, False: 0} | dict(
        df.dropna(subset=label).groupBy(label).count().collect()
    )


def balanced_weight(df: DataFrame, label: str) -> Column:
    """Return the sample weight ``n / (2 * class count)``, which gives both classes the same total weight."""
    counts = count_classes(df, label)
    pos_weight, neg_weight = (
        sum(counts.values()) / (2 * max(counts[value], 1)) for value in (True, False)
    )
    return F.when(F.col(label), pos_weight).otherwise(neg_weight)


def undersample(df: DataFrame, key: str, label: str) -> DataFrame:
    """Return all minority-class rows and a random majority-class sample of exactly the same size."""
    counts = count_classes(df, label)
    is_minority = F.col(label) == min(counts, key=counts.get)
    return df.filter(is_minority).union(
        sample_rows(df.filter(~is_minority), [key], min(counts.values()), "undersample")
    )


def generate_smote_samples(
    df: DataFrame, key: str, features: Sequence[str], n_samples: int, k: int = 5
) -> DataFrame:
    """Generate ``n_samples`` SMOTE samples from the minority-class rows in ``df``.

    Each sample interpolates between a random row and one of its ``k`` exact nearest neighbors, chosen at random.
    Returns ``example`` (numbered from 1), the ``source`` and ``neighbor`` keys, the uniform interpolation weight
    ``mix`` and the features. The result is empty if the input has fewer than two rows.
    """
    indexed_df, n = with_row_index(df.select(key, *features), [key])
    sources = nearest_neighbors_self_join(
        indexed_df, key, F.array(*features).cast("array<double>"), k, carry=features
    )
    examples = df.sparkSession.range(1, max(n_samples, 0) + 1 if n > 1 else 1).toDF(
        "example"
    )
    sampled_df = examples.withColumn(
        "position", random_index(max(n, 1), "source", "example")
    ).join(sources, "position")
    neighbor = F.col("neighbors")[
        random_index(F.size("neighbors"), "neighbor", "example").cast("int")
    ]["donor"]
    weight = uniform("mix", "example")
    return sampled_df.select(
        "example",
        F.col(key).alias("source"),
        neighbor[key].alias("neighbor"),
        weight.alias("mix"),
        *(
            (F.col(name) + weight * (neighbor[name] - F.col(name))).alias(name)
            for name in features
        ),
    )
