"""Test that salted joins return the same rows as regular joins."""

import pytest
from pyspark.sql import functions as F

from mercastat.jobs import sql_definition
from mercastat.jobs.modeling.features import order_feature_table
from mercastat.jobs.monitoring.streams import stream_cancellation_cusum
from mercastat.jobs.regions.delivery import shipping_distance_analysis
from mercastat.jobs.regions.states import state_flow_centrality
from mercastat.operators import joins
from mercastat.operators.neighbors import (
    nearest_neighbors_self_join,
    nearest_value_join,
)
from mercastat.plans import marketplace
from tests.support import assert_same_rows, to_sorted_pandas, largest_partition_share

ROWS = 9000


@pytest.fixture(autouse=True)
def nothing_is_broadcast(monkeypatch):
    monkeypatch.setattr(marketplace, "_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_hot_key_is_spread_across_partitions(wide_spark, hot):
    df = wide_spark.range(ROWS).selectExpr(
        "id", f"nullif(if(id < 3000, {hot}, id % 500), 9) AS key"
    )
    lookup_df = wide_spark.range(400).selectExpr("id AS key", "-id AS value")
    joined = joins.look_up(df, lookup_df, ["key"], ["id"], "left")
    assert_same_rows(
        to_sorted_pandas(joined), to_sorted_pandas(df.join(lookup_df, "key", "left"))
    )
    assert largest_partition_share(joined) < 0.12


def test_salt_count_is_proportional_to_key_frequency(wide_spark):
    df = wide_spark.range(ROWS).selectExpr(
        "CASE WHEN id < 4500 THEN -1 WHEN id < 5625 THEN -2 ELSE id END AS key"
    )
    assert dict(joins.find_hot_keys(df, ["key"]).collect()) == {-1: 96, -2: 24}


def test_hot_key_is_detected_in_files_sorted_by_product(wide_spark, tmp_path):
    ids = wide_spark.range(0, ROWS, 1, 30)
    order_items = ids.selectExpr(
        "string(id) AS order_id", "string(greatest(id, 3000)) AS product_id"
    )
    order_items.write.parquet(f"{tmp_path}/order_items.parquet")
    order_items.select("product_id").distinct().write.parquet(
        f"{tmp_path}/products.parquet"
    )
    joined = marketplace.Marketplace(wide_spark, str(tmp_path)).product_lines()
    assert joined.count() == ROWS and largest_partition_share(joined) < 0.12


def test_duplicate_points_do_not_skew_neighbor_join(wide_spark):
    df = wide_spark.range(ROWS).selectExpr("id", "double(greatest(id, 3000)) AS x")
    assert (
        largest_partition_share(nearest_neighbors_self_join(df, "id", F.array("x"), 2))
        < 0.12
    )


def test_out_of_range_values_do_not_skew_nearest_value_join(wide_spark):
    left = wide_spark.range(ROWS).selectExpr("id", "id + 0.25D AS x")
    right = wide_spark.range(6000).selectExpr("-id AS id", "double(id) AS x")
    matched = nearest_value_join(left, right, "x", "id")
    assert (
        matched.where("match.x = least(id, 5999)").count() == ROWS
        and largest_partition_share(matched) < 0.12
    )


@pytest.mark.parametrize(
    "job",
    [
        order_feature_table,
        state_flow_centrality,
        stream_cancellation_cusum,
        shipping_distance_analysis,
    ],
)
def test_jobs_match_sql_definitions_without_broadcast_joins(spark, hostile, job):
    assert_same_rows(
        to_sorted_pandas(job(spark, hostile.dir)), hostile.sql(sql_definition(job))
    )
