"""Shared helpers for configuring and starting streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from showsift.sources.records import records_to_df
from showsift.sources.scratch import materialize
from showsift.sources.warehouse import Warehouse

# Duplicates can arrive arbitrarily late, so deduplication state never expires. Keep it on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    By default a job processes all available files and then stops. With an ``interval`` such as
    '1 minute' it keeps running. ``files_per_batch`` limits the size of each micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None


def deduplicate_deliveries(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream on its first column, the delivery ID.

    Spark shuffles all duplicates of an ID to the task holding its state, so input tasks deduplicate locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[0].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        stream.columns[:1]
    )


def start(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    job_name: str,
    config: TriggerConfig,
) -> StreamingQuery:
    """Run ``handle_batch`` on each micro-batch, resuming from the warehouse checkpoint for ``job_name``.

    Each batch is materialized and can be read repeatedly. After a restart, the last batch may be
    replayed with the same ID, so ``handle_batch`` must be idempotent.
    """

    def materialize_and_handle(batch: DataFrame, batch_id: int) -> None:
        # AQE is disabled in a stateful stream's session. A union runs in the session of its left DataFrame.
        empty_df = records_to_df(warehouse.spark, [], batch.schema)
        handle_batch(empty_df.union(materialize(batch)), batch_id)

    spark_conf = warehouse.spark.conf
    defaults = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if spark_conf.get(key, None) is None
    }
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(materialize_and_handle)
        .trigger(**trigger)
    )
    try:
        for key, value in defaults.items():
            spark_conf.set(key, value)
        return writer.start(checkpointLocation=warehouse.path("streams", job_name))
    finally:
        for key in defaults:
            spark_conf.unset(key)
