"""Setup helpers shared by the query modules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from showsift.concurrency import run_concurrently
from showsift.jobs import build
from showsift.plans import catalog, features, summaries
from showsift.plans.clustering import ClusterModel, TrainingSet
from showsift.plans.features import Features
from showsift.sources.inputs import Sources
from showsift.sources.scratch import materialize
from showsift.sources.warehouse import Warehouse


def catalog_from_sources(sources: Sources, **label_options: bool) -> DataFrame:
    """Build the search catalog from the source tables, passing ``label_options`` to ``summaries.from_sources``."""
    return catalog.build_entries(summaries.from_sources(sources, **label_options))


def features_from_sources(sources: Sources) -> Features:
    return features.build(
        features.materialize_inputs(summaries.from_sources(sources, genres=True))
    )


def fit_deterministic_model(sources: Sources) -> tuple[ClusterModel, Features]:
    """Fit a model from fixed initial centroids and return it with its training features."""
    shows = features_from_sources(sources)
    return TrainingSet.of(shows).fit_repeatable(), shows


def assign_clusters(model: ClusterModel, shows: Features) -> Features:
    """Add cluster assignments to the features and materialize the result for reuse."""
    return shows.with_rows(materialize(model.assign(shows).rows))


def build_clean_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse containing ``shows_clean``."""
    warehouse = Warehouse.temporary(spark)
    build.clean(Sources(spark, data_dir), warehouse)
    return warehouse


def store_repeatable_clusters(sources: Sources, warehouse: Warehouse) -> None:
    """Fit the deterministic model directly from the source tables and write it along with ``shows_clustered``."""
    build.store_clusters(warehouse, *fit_deterministic_model(sources))


def build_serving_warehouse(sources: Sources, seed: int | None) -> Warehouse:
    """Create a temporary warehouse with the catalog and the clusters for ``seed``, skipping ``shows_clean``."""
    warehouse = Warehouse.temporary(sources.spark)
    show_summaries = materialize(
        summaries.from_sources(sources, genres=True, network=True, kinds=True)
    )

    def fit_and_store_clusters() -> None:
        shows = features.build(show_summaries)
        build.store_clusters(warehouse, TrainingSet.of(shows).fit(seed=seed), shows)

    store_catalog = partial(
        warehouse[build.CATALOG].write,
        catalog.build_stored_entries(show_summaries),
        build.CATALOG_LAYOUT,
    )
    run_concurrently(sources.spark, [fit_and_store_clusters, store_catalog])
    return warehouse
