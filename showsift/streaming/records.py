"""Streaming ingestion of show records, with a quarantine table and daily data quality counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showsift.concurrency import run_concurrently
from showsift.plans import feed
from showsift.sources.inputs import Sources
from showsift.sources.records import records_to_df
from showsift.sources.scratch import materialize
from showsift.sources.warehouse import Warehouse
from showsift.streaming.runner import TriggerConfig, deduplicate_deliveries, start

ACCEPTED = "streamed_records"
REFUSED = "quarantine/streamed_records"
SIGHTINGS = "streamed_record_sightings"
COUNTS = "streamed_record_counts"

_DAILY_KEY_COLUMNS = ["export_day", "verdict"]


def ingest_records(
    sources: Sources, warehouse: Warehouse, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Append each record exactly once to the accepted or quarantine table, and update the daily counts.

    For each day and verdict, a show is counted only in the first batch that contains it, so distinct
    counts are additive across batches.
    """
    first_seen_table = warehouse[SIGHTINGS]

    def update_daily_counts(records: DataFrame, batch_id: int) -> None:
        shows = materialize(
            records.groupBy(
                F.expr("date(exported_at) AS export_day"), "verdict", "show_id"
            ).count()
        )
        unseen = shows.dropna(subset="show_id").drop("count")
        if batch_id:
            # Parquet statistics let the scan skip the history before this batch's first day.
            first_day = shows.agg(F.min("export_day")).first()[0]
            seen = first_seen_table.read().filter(
                (F.col("batch_id") < batch_id) & (F.col("export_day") >= first_day)
            )
            unseen = materialize(unseen.join(seen, unseen.columns, "left_anti"))
        batch_key = records_to_df(warehouse.spark, [(batch_id,)], "batch_id bigint")
        first_seen_table.replace(
            unseen.selectExpr(f"{batch_id}L AS batch_id", "*"), batch_key
        )
        new_shows = unseen.selectExpr(
            *_DAILY_KEY_COLUMNS, "0L AS record_count", "1L AS show_count"
        )
        counts = shows.selectExpr(
            *_DAILY_KEY_COLUMNS, "count AS record_count", "0L AS show_count"
        ).union(new_shows)
        warehouse.log(COUNTS).append(_sum_daily_counts(counts), batch_id)

    def handle_batch(records: DataFrame, batch_id: int) -> None:
        writes = [
            partial(warehouse.log(ACCEPTED).append, feed.accepted(records), batch_id),
            partial(
                warehouse.log(REFUSED).append,
                feed.get_rejected_records(records),
                batch_id,
            ),
            partial(update_daily_counts, records, batch_id),
        ]
        run_concurrently(warehouse.spark, writes)

    deliveries = deduplicate_deliveries(
        sources.stream("show_feed", pace.files_per_batch)
    )
    return start(
        feed.parse_records(deliveries), handle_batch, warehouse, "show_records", pace
    )


def daily_counts(warehouse: Warehouse) -> DataFrame:
    """Return the current record and distinct show counts per export day and verdict."""
    return _sum_daily_counts(warehouse.log(COUNTS).read())


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_DAILY_KEY_COLUMNS).agg(
        *[F.sum(column).alias(column) for column in ("record_count", "show_count")]
    )
