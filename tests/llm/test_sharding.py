"""Test shard balancing with the largest differencing method."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercastat.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.llm.corpus import (
    create_documents_df,
    assert_columns_preserved,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, family string, bytes int"


def shard_loads(rows, result, n_shards):
    assert Counter(row[:3] for row in result) == Counter(rows)
    shards_by_family = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in result:
        shards_by_family[row.family].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in shards_by_family.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return np.sort(
        np.bincount(
            [row.shard for row in result], [row.bytes or 0 for row in result], n_shards
        )
    )


@pytest.mark.parametrize(
    "head_start, sums",
    [([0, 0], [14, 16]), ([0, 0, 0], [8, 11, 11]), ([30, 0], [30, 30])],
)
def test_largest_differencing_matches_hand_computed_loads(head_start, sums):
    loads = [8, 7, 6, 5, 4]
    assert (
        sorted(
            np.bincount(largest_differencing(loads, head_start), loads, len(sums))
            + head_start
        )
        == sums
    )


@pytest.mark.parametrize("groups_per_task", [50_000, 400])
def test_shards_stay_balanced_with_large_groups(spark, groups_per_task):
    rng = random.Random(0)
    rows = [(n, f"lone {n}", int(rng.lognormvariate(7, 1))) for n in range(4000)]
    rows += [(n, f"family {n % 5}", 1000) for n in range(4000, 7000)]
    docs = create_documents_df(spark, rows, SCHEMA)
    result = assign_shards(
        docs, F.col("bytes"), F.col("family"), 12, groups_per_task=groups_per_task
    ).collect()
    assert np.ptp(shard_loads(rows, result, 12)) <= 50


def test_sharding_handles_oversized_group_nulls_and_duplicates(spark, tmp_path):
    rows = [(n, None, 100) for n in range(30)] + [
        (n, str(n), 10) for n in range(30, 58)
    ]
    rows += [(None, "twice", 10), (None, "twice", 10), (99, "twice", None)]
    docs = with_conflicting_columns(create_documents_df(spark, rows, SCHEMA))
    assigned = assign_shards(docs, F.col("bytes"), F.col("family"), 4)
    assert shard_loads(rows, assigned.collect(), 4).tolist() == [100, 100, 100, 3000]
    assert_columns_preserved(assigned.collect(), set())

    write_shards(assigned, f"{tmp_path}/shards")
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            row.slot
            for file in files
            for row in spark.read.parquet(str(file)).collect()
        ]
        assert slots == list(range(len(slots))) and slots
