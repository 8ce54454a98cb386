"""Size-balanced sharding of row groups with the largest differencing method (Karmarkar and Karp 1982).

Groups are never split and are processed in a few waves of decreasing size. Each task in a wave partitions a bounded
number of groups, taking into account its share of the imbalance left by earlier waves. The largest groups are therefore
balanced against each other first, and the smallest correct the remaining imbalance.
"""

import heapq
import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import constant_array
from mercastat.llm.documents import unwrap_columns, wrap_columns
from mercastat.operators.frames import summarize
from mercastat.operators.joins import find_hot_keys, salted_join
from mercastat.operators.ordering import with_row_index
from mercastat.session import materialize, materialize_as_table

_WAVE_GROWTH = 64


def assign_shards(
    df: DataFrame,
    size: Column,
    group: Column,
    num_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    groups_per_task: int = 50_000,
) -> DataFrame:
    """Assign rows to ``num_shards`` shards of nearly equal total ``size``, keeping each ``group`` together.

    A null size counts as 0, null group keys form one group, and duplicate rows each count. A group larger than the
    average shard gets its own shard, and the rest are balanced separately. All columns of ``df`` go through the sort.

    Adds the zero-based ``shard`` and ``slot``, the consecutive row index within the shard when sorted by ``order_by``.
    """
    rows = materialize_as_table(
        wrap_columns(
            df,
            size=F.coalesce(size.cast("long"), F.lit(0)),
            group=F.struct(group.alias("value")),
        )
    )
    groups = summarize(rows, ["group"], load=F.sum("size"), n=F.count("*"))
    groups, num_groups = with_row_index(groups, [F.desc("load"), "group"], "rank")

    waves = [groups.filter("false").withColumn("shard", F.lit(0))]
    loads, row_counts = np.zeros((2, num_shards), np.int64)
    for start, stop in pairwise(_compute_wave_bounds(num_groups, groups_per_task)):
        num_tasks = math.ceil((stop - start) / groups_per_task)
        wave = groups.filter(F.col("rank").between(start, stop - 1))
        waves.append(
            materialize(
                _assign_wave_shards(wave, num_tasks, (loads - loads.min()) / num_tasks)
            )
        )
        for shard, load, n in waves[-1].groupBy("shard").sum("load", "n").collect():
            loads[shard] += load
            row_counts[shard] += n

    assignments = reduce(DataFrame.union, waves).select("group", "shard")
    sort_keys = [F.col("row")[name] for name in order_by]
    assigned_df = salted_join(
        rows,
        assignments,
        ["group"],
        sort_keys,
        hot=find_hot_keys(groups, ["group"], "n"),
    )
    indexed_df, _ = with_row_index(assigned_df, ["shard", *sort_keys, "group"])
    shard_offsets = constant_array(
        [*accumulate(row_counts.tolist(), initial=0)], "bigint"
    )
    return unwrap_columns(
        indexed_df, "shard", slot=F.col("position") - shard_offsets[F.col("shard")]
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write each shard as Parquet to a new directory ``path/shard=N``. File name order matches slot order."""
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _compute_wave_bounds(num_groups: int, groups_per_task: int) -> list[int]:
    """Return the rank boundaries of the waves. The first and last fit in one task; those between grow geometrically."""
    last_start = max(0, num_groups - groups_per_task)
    bounds = {0, last_start, num_groups}
    rank = groups_per_task
    while rank < last_start:
        bounds.add(rank)
        rank *= _WAVE_GROWTH
    return sorted(bounds)


def _assign_wave_shards(
    wave: DataFrame, num_tasks: int, initial_loads: np.ndarray
) -> DataFrame:
    def assign_groups(groups: pa.Table) -> pa.Table:
        groups = groups.sort_by("rank").drop_columns("task")
        shard_ids = largest_differencing(
            groups["load"].to_pylist(), initial_loads.tolist()
        )
        return groups.append_column("shard", pa.array(shard_ids, pa.int32()))

    partitioned_df = wave.withColumn("task", F.col("rank") % num_tasks).repartitionById(
        num_tasks, F.col("task").cast("int")
    )
    return partitioned_df.groupBy("task").applyInArrow(
        assign_groups, f"{wave.schema.toDDL()}, shard int"
    )


def largest_differencing(
    loads: Sequence[int], initial_loads: Sequence[float]
) -> list[int]:
    """Return the shard index for each load, given shards that already hold ``initial_loads``.

    Each load starts as its own partial partition. The two with the largest spread between their largest and smallest
    subset sums are merged, pairing largest with smallest, until one partition remains.
    """
    num_shards = len(initial_loads)
    num_items = len(loads)

    # A partial partition lists its non-empty subsets as (sum, id), largest first. Shards have the highest ids.
    def make_heap_entry(subsets: list[tuple[float, int]]) -> tuple[float, list]:
        subsets.sort(reverse=True)
        return (subsets[-1][0] if len(subsets) == num_shards else 0) - subsets[0][
            0
        ], subsets

    heap = [make_heap_entry([(load, item)]) for item, load in enumerate(loads)]
    heap.append(
        make_heap_entry(
            [(load, num_items + shard) for shard, load in enumerate(initial_loads)]
        )
    )
    heapq.heapify(heap)
    parent = list(range(num_items + num_shards))
    while len(heap) > 1:
        left = heapq.heappop(heap)[1]
        right = heapq.heappop(heap)[1]
        left_unpaired = num_shards - len(right)
        right_unpaired = num_shards - len(left)
        subsets = left[:left_unpaired] + right[:right_unpaired]
        for (left_load, left_id), (right_load, right_id) in zip(
            left[left_unpaired:], reversed(right[right_unpaired:])
        ):
            parent[min(left_id, right_id)] = max(left_id, right_id)
            subsets.append((left_load + right_load, max(left_id, right_id)))
        heapq.heappush(heap, make_heap_entry(subsets))
    for item in reversed(range(num_items)):
        parent[item] = parent[parent[item]]
    return [root - num_items for root in parent[:num_items]]
