"""Idempotent sink that applies each micro-batch to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from termstar.session import set_defaults
from termstar.sources.scratch import Scratch
from termstar.sources.store import Draft, TableStore

LAST_BATCH = "last_batch"

# State is never evicted, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

ApplyBatch = Callable[[Draft, DataFrame, Scratch], None]


def start_idempotent_sink(
    stream: DataFrame,
    store: TableStore,
    apply_batch: ApplyBatch,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``apply_batch`` on a draft and publishes it for each micro-batch.

    The batch id is committed with the changes, so a batch that Spark replays after a failure is not
    applied twice. The checkpoint is kept inside the store so the two stay consistent, which means
    each stream needs its own store.

    ``apply_batch`` should first materialise the batch with ``scratch.keep``. This evaluates it only
    once and lets Spark plan the remaining work adaptively, using the batch's actual size.

    If ``trigger_interval`` is set, e.g. ``"1 minute"``, the query runs at that interval. Otherwise
    it processes the available data and stops.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        if batch_id <= draft.notes.get(LAST_BATCH, -1):
            # Stateful operators commit their state only once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with Scratch(store.spark) as scratch:
            apply_batch(draft, batch_df, scratch)
        draft.publish(**{LAST_BATCH: batch_id})

    set_defaults(stream.sparkSession, _STATE_SETTINGS)
    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{store.root}/_stream").start()
