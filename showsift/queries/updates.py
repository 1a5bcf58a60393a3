"""Batch queries that apply the show and vote change logs to stored tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from showsift.concurrency import run_concurrently
from showsift.jobs import build, merge, recommend, refresh
from showsift.queries.common import store_repeatable_clusters
from showsift.sources import scratch
from showsift.sources.inputs import Sources
from showsift.sources.warehouse import Warehouse
from showsift.streaming import clusters


def parse_show_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw show records into typed rows with a validation verdict, and quarantine invalid records."""
    return merge.ingest_records(
        Sources(spark, data_dir), Warehouse.temporary(spark)
    ).drop("exported_at")


def upsert_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and re-exported records, and return the resulting shows table."""
    return merge.upsert_shows(
        Sources(spark, data_dir), Warehouse.temporary(spark)
    ).rows.drop("exported_at")


def upsert_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest vote updates, and return the resulting votes table."""
    return merge.upsert_votes(
        Sources(spark, data_dir), Warehouse.temporary(spark)
    ).rows.drop("counted_at")


def refresh_clean_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both change logs to ``shows_clean``, and return the refreshed table."""
    snapshot, warehouse = _prepare_stale_warehouse(spark, data_dir, build.clean)
    refresh.refresh_clean(snapshot, warehouse)
    return warehouse[build.CLEAN].read()


def refresh_search_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both change logs to the stored catalog, and return the added, changed and removed shows."""
    snapshot, warehouse = _prepare_stale_warehouse(spark, data_dir, _store_catalog)
    return refresh.refresh_catalog(
        warehouse, refresh.refresh_clean(snapshot, warehouse)
    )


def assign_new_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both change logs, and assign newly eligible shows to existing clusters with the saved model."""
    return refresh.assign_new_shows(
        *_prepare_stale_warehouse(spark, data_dir, store_repeatable_clusters)
    )


def retrain_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the saved model on the refreshed shows, and report cluster reassignments."""
    return refresh.retrain(
        *_prepare_stale_warehouse(spark, data_dir, store_repeatable_clusters)
    )


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both change logs to a built warehouse, recompute only affected recommendations, and export its tables."""
    warehouse = _build_refreshed_warehouse(spark, data_dir)
    tables = [build.CATALOG, build.CLUSTERED, recommend.RECOMMENDATIONS]
    return warehouse.export(tables, scratch.new_scratch_dir(spark))[
        recommend.RECOMMENDATIONS
    ]


def serve_stored_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a built warehouse, then serve app requests from its precomputed tables where possible."""
    return recommend.serve(
        Sources(spark, data_dir)["app_requests"],
        _build_refreshed_warehouse(spark, data_dir),
    )


def promote_streamed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the stream-trained centroids to the stored model, and report which refreshed shows were reassigned."""
    snapshot, warehouse = _prepare_stale_warehouse(
        spark, data_dir, _store_streamed_centres
    )
    return refresh.promote(snapshot, warehouse, clusters.streamed_centres(warehouse))


def _build_refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    snapshot, warehouse = _prepare_stale_warehouse(
        spark, data_dir, _store_recommendations
    )
    refresh.refresh_all(snapshot, warehouse)
    return warehouse


def _prepare_stale_warehouse(
    spark: SparkSession, data_dir: str, store: Callable[[Sources, Warehouse], object]
) -> tuple[merge.CurrentSnapshot, Warehouse]:
    """Return a source snapshot with both change logs applied, and a warehouse built by ``store`` without them."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    tasks = [
        partial(store, sources, warehouse),
        partial(merge.apply_logs, sources, Warehouse.temporary(spark)),
    ]
    _, snapshot = run_concurrently(spark, tasks)
    return snapshot, warehouse


def _store_catalog(sources: Sources, warehouse: Warehouse) -> None:
    build.clean(sources, warehouse)
    build.build_catalog(warehouse)


def _store_recommendations(sources: Sources, warehouse: Warehouse) -> None:
    build.rebuild_all(sources, warehouse, seed=None)
    recommend.current_recommendations(warehouse)


def _store_streamed_centres(sources: Sources, warehouse: Warehouse) -> None:
    store_repeatable_clusters(sources, warehouse)
    clusters.follow_records(sources, warehouse).awaitTermination()
