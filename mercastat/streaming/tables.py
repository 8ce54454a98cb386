"""Stream writers that publish a table after each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from mercastat.session import materialize
from mercastat.sources.output import JobOutput

CURRENT_TABLE = "current"

_STATE_DIR = "_stream_state"


def current_table_writer(
    aggregates: DataFrame,
    output: JobOutput,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Return a writer that applies ``transform`` to a small streaming aggregate and publishes it as ``CURRENT_TABLE``.

    Each micro-batch rebuilds the table from the complete aggregate, so late data corrects all derived values and
    replaying a batch after a failure is idempotent.
    """
    writer = checkpointed_writer(aggregates, output).outputMode("complete")
    return writer.foreachBatch(
        lambda batch, _: output.write_interim(
            CURRENT_TABLE, transform(materialize(batch))
        )
    )


def checkpointed_writer(stream: DataFrame, output: JobOutput) -> DataStreamWriter:
    """Return a writer that checkpoints to the output directory, so the query can resume after a restart."""
    return stream.writeStream.option("checkpointLocation", output.path(_STATE_DIR))


def run_available_now(writer: DataStreamWriter, output: JobOutput) -> DataFrame:
    """Process all files that have arrived since the last run, stop the query, and return the current table."""
    writer.trigger(availableNow=True).start().awaitTermination()
    if not output.exists(CURRENT_TABLE):
        raise FileNotFoundError(
            "no input file has arrived yet, so there is no current table"
        )
    return output.read(CURRENT_TABLE)
