"""Runner for streaming queries that write to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from worthline.sources.warehouse import Warehouse


def run_available_now(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
) -> None:
    """Pass all available data to ``process_batch`` in micro-batches, then stop.

    The checkpoint is stored under the warehouse root, so the next call reads only new files.
    ``process_batch`` also receives a batch label that is stable across replays after a crash.

    No stream uses a watermark, because late rows must not be dropped. Per-ticker state is
    therefore stored in the stream's target table rather than in executor memory.
    """

    def process_with_label(batch_df: DataFrame, batch_id: int) -> None:
        # With a new checkpoint, batch IDs restart at 0, but the new query ID keeps labels unique.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{stream_name}.{query_id}.{batch_id}")

    query = (
        stream_df.writeStream.foreachBatch(process_with_label)
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/streams/{stream_name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
