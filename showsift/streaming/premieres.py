"""Incrementally update premiere dates and show counts per decade from the air date stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showsift.operators.reshape import union_all
from showsift.operators.small_sides import KeySet
from showsift.plans import cleaning
from showsift.sources.inputs import Sources
from showsift.sources.tables import Table
from showsift.sources.warehouse import Warehouse
from showsift.streaming.runner import TriggerConfig, start

PREMIERES = "premieres"
DATES = "premiere_dates"
DECADES = "premiere_decades"


def track_premieres(
    sources: Sources, warehouse: Warehouse, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Run the batch premiere logic as a streaming aggregation and upsert the updated shows.

    The state holds one date per show. There is no watermark, because an earlier date applies however late it arrives.
    Decade totals are rolled up from per-date show counts, which each batch updates incrementally.
    """

    def handle_batch(updates: DataFrame, _: int) -> None:
        _update_premiere_counts(warehouse[DATES], warehouse[PREMIERES], updates)
        warehouse[PREMIERES].replace(updates)
        warehouse[DECADES].supersede(_count_by_decade(warehouse[DATES].read()))

    air_dates = sources.stream("air_dates", pace.files_per_batch).filter(
        "date IS NOT NULL"
    )
    return start(
        cleaning.get_premieres(air_dates), handle_batch, warehouse, "premieres", pace
    )


def _update_premiere_counts(
    date_counts: Table, premieres: Table, updates: DataFrame
) -> None:
    """For each updated show, decrement the count for its old date in ``premieres`` and increment its new one.

    For idempotency, the counts record the version of ``premieres`` from before the batch. A replay either
    finds that version and is skipped, or finds the new dates already applied and makes no net change.
    """
    metadata = {"premieres": premieres.version() if premieres.exists() else "none"}
    if date_counts.notes() == metadata:
        return
    date_columns = ["first_air_date", "decade", "plausible"]
    partial_counts = [updates.selectExpr(*date_columns, "1L AS show_count")]
    if premieres.exists():
        previous_premieres = KeySet(updates.select("show_id")).select(premieres.read())
        partial_counts += [
            date_counts.read(),
            previous_premieres.selectExpr(*date_columns, "-1L AS show_count"),
        ]
    counts = (
        union_all(partial_counts)
        .groupBy(*date_columns)
        .agg(F.sum("show_count").alias("show_count"))
    )
    date_counts.supersede(counts.filter("show_count > 0"), notes=metadata)


def _count_by_decade(date_counts: DataFrame) -> DataFrame:
    return (
        date_counts.filter("plausible")
        .groupBy("decade")
        .agg(
            F.sum("show_count").alias("show_count"),
            F.min("first_air_date").alias("earliest_premiere"),
            F.max("first_air_date").alias("latest_premiere"),
        )
    )
