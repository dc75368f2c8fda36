"""Helpers for starting a streaming query and awaiting its termination."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridform.plans.run import RunContext
from gridform.session import unless_configured
from gridform.sources.scratch import scratch_scope

# Without a watermark, state is never evicted, so keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Micro-batch size and trigger options. By default, process all available input and then stop."""

    files_per_batch: int | None = 1000
    # Set a trigger interval such as "30 seconds" to keep the stream running.
    interval: str | None = None


def run_stream(
    run: RunContext,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each micro-batch and its id, resuming from the run's checkpoint."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, batch_id)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", str(run.outputs.folder / f"_checkpoints/{name}"))
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with unless_configured(run.spark, _ROCKSDB_STATE_STORE_CONFIG):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
