"""Apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from foliowalk.storage.store import Store
from foliowalk.storage.workspace import materialize, temporary_steps


def start_store_sink(
    stream: DataFrame,
    root: str,
    process_batch: Callable[[Store, DataFrame], None],
    every: str | None = None,
    settings: str = "",
    copy_batch: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(store, df)`` for each micro-batch and commits the changes.

    The batch ID is committed with the changes, so a batch that Spark replays after a crash is skipped.
    ``every`` is the trigger interval, such as ``"1 minute"``; without it, the query processes the available data and
    stops. Restarting with different ``settings`` raises ``ValueError``, since the stored state would be incompatible.

    ``process_batch`` receives a materialized copy of the batch. If it reads the batch only once or twice, set
    ``copy_batch=False`` to skip the copy.
    """
    Store(stream.sparkSession, root).pin_settings(settings)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(batch_df.sparkSession):
            store = Store(batch_df.sparkSession, root)
            is_replay = batch_id <= store.notes.get("batch_id", -1)
            # Replayed batches must still be computed, because stateful operators only commit state when they run.
            df = materialize(batch_df) if copy_batch or is_replay else batch_df
            if not is_replay:
                store.pin_settings(settings)
                process_batch(store, df)
                store.commit(batch_id=batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch_once)
    writer_with_trigger = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer_with_trigger.option(
        "checkpointLocation", f"{root}/checkpoint"
    ).start()
