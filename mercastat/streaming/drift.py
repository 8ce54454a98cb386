"""Streaming drift detection against a stored baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mercastat.operators.frames import collect_bounded, summarize
from mercastat.operators.monitoring import drift_tests
from mercastat.session import materialize
from mercastat.sources.output import JobOutput
from mercastat.streaming.tables import CURRENT_TABLE, checkpointed_writer

BASELINE = "baseline"

_COUNTS = "value_counts"


def monitor_drift(
    stream: DataFrame, period_col: str, baseline: DataFrame, output: JobOutput
) -> DataStreamWriter:
    """Return a writer that maintains an exact Kolmogorov-Smirnov test of ``value`` for each date in ``period_col``.

    Baseline value counts are stored on the first start and reused on restarts. Each micro-batch writes its own value
    counts partitioned by period, and only the affected periods are read back and retested.
    """
    if not output.exists(BASELINE):
        output.write(BASELINE, summarize(baseline, ["value"], n=F.count("*")))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts = materialize(summarize(batch, [period_col, "value"], n=F.count("*")))
        output.write(
            f"{_COUNTS}/batch={batch_id}",
            counts.repartitionByRange(period_col, "value"),
            partition_by=[period_col],
        )
        stored_counts = output.read(
            _COUNTS, f"value double, n bigint, batch bigint, {period_col} date"
        )
        unchanged = None
        if output.exists(CURRENT_TABLE):
            is_affected = F.col(period_col).isin(
                [
                    row[period_col]
                    for row in collect_bounded(counts.select(period_col).distinct())
                ]
            )
            stored_counts = stored_counts.filter(is_affected)
            unchanged = output.read(CURRENT_TABLE).filter(~is_affected)
        results = drift_tests(
            stored_counts.unionByName(
                output.read(BASELINE, "value double, n bigint"), True
            ),
            period_col,
        )
        output.write_interim(
            CURRENT_TABLE,
            results if unchanged is None else results.unionByName(unchanged),
        )

    return checkpointed_writer(stream, output).foreachBatch(process_batch)
