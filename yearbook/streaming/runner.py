"""Run a streaming query until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

TRIGGER_INTERVAL_KEY = "spark.yearbook.triggerInterval"


def run_stream(
    stream: DataFrame, root: str, process_batch: Callable[[DataFrame], None]
) -> None:
    """Call `process_batch` on each available micro-batch, checkpointing progress under `root`.

    If `spark.yearbook.triggerInterval` is set (e.g. `5 minutes`), the query instead polls for new
    files at that interval until it is stopped.
    """

    def run_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Without this, a small cached batch writes one file per shuffle partition. The query runs in a
        # cloned session, so the caller's configuration is unaffected.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        process_batch(batch_df)

    interval = stream.sparkSession.conf.get(TRIGGER_INTERVAL_KEY, None)
    writer = stream.writeStream.foreachBatch(run_batch).outputMode("update")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{root}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
