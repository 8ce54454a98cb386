"""Tests for isotonic calibration and for streaming jobs restarted between input batches."""

import pytest

from mercastat.jobs import sql_definition
from mercastat.jobs.monitoring import streams
from mercastat.jobs.monitoring.charts import accuracy_ewma_chart
from mercastat.jobs.monitoring.scores import score_isotonic_map
from mercastat.sources.output import JobOutput
from tests.jobs.runs import parametrize_jobs
from tests.support import assert_same_rows, assert_close, to_sorted_pandas

STREAMS = {
    streams.stream_daily_orders: ("shop_orders", streams.stream_daily_orders),
    streams.stream_cancellation_cusum: (
        "shop_orders",
        streams.stream_cancellation_cusum,
    ),
    streams.stream_accuracy_ewma: ("card_transactions", accuracy_ewma_chart),
    streams.stream_ab_test: ("baskets", streams.stream_ab_test),
    streams.stream_feature_drift: ("card_transactions", streams.stream_feature_drift),
}


class FailingOutput(JobOutput):
    """Simulate a crash after writing the ``current`` table but before the stream commits the micro-batch."""

    def write(self, name, df, partition_by=()):
        super().write(name, df, partition_by)
        if name == "current":
            raise RuntimeError("simulated crash")


@parametrize_jobs(score_isotonic_map)
def test_isotonic_map_matches_pool_adjacent_violators(run, data):
    scores = data.sql("""
        SELECT model_score, count(*), count(*) FILTER (is_fraud = 1) FROM (SELECT DISTINCT * FROM card_transactions)
        WHERE model_score IS NOT NULL AND is_fraud IN (0, 1) GROUP BY ALL ORDER BY ALL
    """)
    blocks = []
    for score, n, frauds in scores.itertuples(index=False):
        min_score = score
        while blocks and blocks[-1][3] * n >= frauds * blocks[-1][2]:
            min_score, _, prev_n, prev_frauds = blocks.pop()
            n, frauds = n + prev_n, frauds + prev_frauds
        blocks.append((min_score, score, n, frauds))
    expected = [
        (step, *block, block[3] / block[2])
        for step, block in enumerate(blocks, start=1)
    ]
    assert_close(run.rows("step"), expected)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_handles_restarts_late_data_and_duplicates(
    spark, hostile, tmp_path, job
):
    table, reference_job = STREAMS[job]
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    hostile.export("FROM shop_customers", input_dir / "shop_customers.parquet")
    # Randomly split rows, including duplicates, into three batches; only the drift baseline is pinned to the first.
    baseline_filter = (
        "txn_time < '2017-02-01'" if job is streams.stream_feature_drift else "false"
    )
    batches_sql = f"SELECT *, if({baseline_filter}, 0, hash(row_number() OVER ()) % 3) AS delivery FROM {table}"
    for batch_id in range(3):
        query = f"SELECT * EXCLUDE (delivery) FROM ({batches_sql}) WHERE delivery = {batch_id}"
        hostile.export(query, input_dir / f"{table}.parquet" / f"{batch_id}.parquet")
        if batch_id == 1:
            with pytest.raises(Exception, match="simulated crash"):
                job(spark, str(input_dir), FailingOutput(spark, output_dir))
        else:
            result = job(spark, str(input_dir), JobOutput(spark, output_dir))
    expected = hostile.sql(sql_definition(reference_job))
    assert_same_rows(to_sorted_pandas(result), expected)
    assert_same_rows(
        to_sorted_pandas(job(spark, str(input_dir), JobOutput(spark, output_dir))),
        expected,
    )
