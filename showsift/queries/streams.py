"""Queries that run each streaming job until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showsift.queries.common import build_serving_warehouse, store_repeatable_clusters
from showsift.sources.inputs import Sources
from showsift.sources.warehouse import Warehouse
from showsift.streaming import clusters, premieres, records, requests, top_lists


def stream_show_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the show records as a stream, and count records and shows per day and validation verdict."""
    warehouse = Warehouse.temporary(spark)
    records.ingest_records(Sources(spark, data_dir), warehouse).awaitTermination()
    return records.daily_counts(warehouse)


def stream_premiere_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the air dates as a stream, and count the shows per premiere decade."""
    warehouse = Warehouse.temporary(spark)
    premieres.track_premieres(Sources(spark, data_dir), warehouse).awaitTermination()
    return warehouse[premieres.DECADES].read()


def stream_top_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the vote updates as a stream, and return the current top titles per genre."""
    warehouse = Warehouse.temporary(spark)
    top_lists.track_top_lists(Sources(spark, data_dir), warehouse).awaitTermination()
    return warehouse[top_lists.TOP_LISTS].read()


def stream_app_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog and cluster tables, then serve app requests as a stream."""
    sources = Sources(spark, data_dir)
    warehouse = build_serving_warehouse(sources, seed=None)
    requests.serve_requests(sources, warehouse).awaitTermination()
    return warehouse.log(requests.ANSWERS).read()


def stream_cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each streamed show record to a cluster with the saved model."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    store_repeatable_clusters(sources, warehouse)
    clusters.assign_records(sources, warehouse).awaitTermination()
    return warehouse.log(clusters.ASSIGNMENTS).read()


def stream_cluster_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the saved centroids from streamed show records, and report their drift per feature."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    store_repeatable_clusters(sources, warehouse)
    clusters.follow_records(sources, warehouse).awaitTermination()
    return clusters.centre_movements(warehouse)
