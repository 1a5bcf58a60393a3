"""Refresh the derived tables after the change logs have been merged.

Every job in this module can be interrupted at any point and safely rerun.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showsift.concurrency import run_concurrently
from showsift.jobs import build, recommend
from showsift.jobs.merge import CurrentSnapshot
from showsift.operators.small_sides import KeySet
from showsift.plans import catalog, cleaning, clustering, features, summaries
from showsift.plans.clustering import ClusterModel
from showsift.plans.features import Features
from showsift.sources.schemas import FACT_SCHEMAS
from showsift.sources.scratch import materialize
from showsift.sources.tables import Table
from showsift.sources.warehouse import Warehouse

CATALOG_CHANGES = "search_catalog_changes"
CLUSTER_MOVES = "cluster_moves"
PROMOTION_MOVES = "promotion_moves"


@dataclass(frozen=True)
class ChangeSet:
    """The ``shows`` that a refresh rebuilt in ``shows_clean``, and the change log state they were rebuilt from."""

    shows: KeySet
    log_state: str


def refresh_all(snapshot: CurrentSnapshot, warehouse: Warehouse) -> DataFrame:
    """Refresh every derived table from the change logs and return the catalog diff."""
    changed = refresh_clean(snapshot, warehouse)
    summarized = _summarize_changed_shows(warehouse, changed)
    steps = (
        [refresh_catalog, refresh_clusters]
        if warehouse[build.CLUSTERED].exists()
        else [refresh_catalog]
    )
    diff, *_ = run_concurrently(
        warehouse.spark,
        [partial(step, warehouse, changed, summarized) for step in steps],
    )
    recommend.update_precomputed(warehouse)
    return diff


def refresh_clean(snapshot: CurrentSnapshot, warehouse: Warehouse) -> ChangeSet:
    """Rebuild the ``shows_clean`` rows for only the shows referenced in the change logs."""
    warehouse[build.CLEAN].require()
    shows, log_state = run_concurrently(
        warehouse.spark, [partial(KeySet.of, snapshot.named), snapshot.log_state]
    )
    filtered_facts = {
        table: shows.select(snapshot.sources[table]) for table in FACT_SCHEMAS
    }
    warehouse[build.CLEAN].replace(
        cleaning.clean_rows(snapshot.sources.replacing(**filtered_facts)), shows.keys
    )
    return ChangeSet(shows, log_state)


def refresh_catalog(
    warehouse: Warehouse, changed: ChangeSet, summarized: DataFrame | None = None
) -> DataFrame:
    """Sync the catalog entries of the ``changed`` shows with ``shows_clean`` and return the diff.

    The diff is written before the catalog is modified, with the log state and build generation as metadata.
    Rerunning the same refresh preserves it. Any other refresh overwrites it, even with an empty diff.
    Pass ``summarized`` to reuse existing summaries of the changed shows.
    """
    table = warehouse[build.CATALOG]
    diff_table = warehouse[CATALOG_CHANGES]
    stored = materialize(changed.shows.select(table.read()))
    entries = catalog.build_stored_entries(
        _summarize_changed_shows(warehouse, changed)
        if summarized is None
        else summarized
    )
    metadata = {"logs": changed.log_state, "build": table.generation()}
    if diff_table.notes() != metadata:
        diff_table.write(catalog.diff_catalogs(stored, entries), notes=metadata)
    _replace_changed_rows(table, stored, entries)
    return diff_table.read()


def refresh_clusters(
    warehouse: Warehouse, changed: ChangeSet, summarized: DataFrame | None = None
) -> None:
    """Insert, update or delete the ``changed`` shows in ``shows_clustered`` without modifying the stored model."""
    model = build.load_model(warehouse)
    table = warehouse[build.CLUSTERED]
    if summarized is None:
        summarized = _summarize_changed_shows(warehouse, changed)
    assignments = materialize(
        model.assign(features.encode(summarized, model.vocabulary)).with_genre_columns()
    )
    _replace_changed_rows(table, changed.shows.select(table.read()), assignments)


def assign_new_shows(snapshot: CurrentSnapshot, warehouse: Warehouse) -> DataFrame:
    """Assign clusters to eligible shows missing from ``shows_clustered``, using the stored model unchanged."""
    model = build.load_model(warehouse)
    existing_shows = warehouse[build.CLUSTERED].read()
    new_shows = summaries.from_sources(snapshot.sources, genres=True).join(
        existing_shows, "show_id", "left_anti"
    )
    return model.place(features.encode(new_shows, model.vocabulary), "show_id")


def retrain(snapshot: CurrentSnapshot, warehouse: Warehouse) -> DataFrame:
    """Refit the stored model from its current centres, replace it and ``shows_clustered``, and store reassignments."""
    model = build.load_model(warehouse)
    shows = _build_current_features(snapshot, model)
    refitted = clustering.refit(model, shows)
    previous = warehouse[build.CLUSTERED].read()
    moves = warehouse.store(
        CLUSTER_MOVES,
        clustering.compare_assignments(previous, refitted.assign(shows).rows),
    )
    build.store_clusters(warehouse, refitted, shows, beside_old=True)
    return moves


def promote(
    snapshot: CurrentSnapshot, warehouse: Warehouse, centres: np.ndarray
) -> DataFrame:
    """Replace the stored model's ``centres`` without refitting, reassign current shows, and store the reassignments.

    This leaves the stored recommendations stale; they are rebuilt on next use. Promoting the model's
    current centres is a no-op that returns the same reassignments.
    """
    model = build.load_model(warehouse)
    table = warehouse[PROMOTION_MOVES]
    is_promoted = np.array_equal(model.centres, centres)
    metadata = {"centres": sha256(centres.tobytes()).hexdigest()}
    if not (is_promoted and table.notes() == metadata):
        promoted = replace(model, centres=centres)
        shows = _build_current_features(snapshot, model)
        table.write(clustering.compare_models(model, promoted, shows), notes=metadata)
        build.store_clusters(warehouse, promoted, shows, beside_old=True)
    return table.read()


def _summarize_changed_shows(warehouse: Warehouse, changed: ChangeSet) -> DataFrame:
    return materialize(
        summaries.from_clean(changed.shows.select(warehouse[build.CLEAN].read()))
    )


def _build_current_features(snapshot: CurrentSnapshot, model: ClusterModel) -> Features:
    shows = features.encode(
        summaries.from_sources(snapshot.sources, genres=True), model.vocabulary
    )
    return shows.with_rows(materialize(shows.rows))


def _replace_changed_rows(table: Table, stored: DataFrame, updated: DataFrame) -> None:
    """Replace ``stored`` shows with ``updated``, writing only those that differ so downstream steps skip the rest."""
    old, new = (
        df.select("show_id", F.struct("*").alias(name))
        for name, df in (("old", stored), ("new", updated))
    )
    changed_keys = KeySet(
        materialize(
            old.join(new, "show_id", "full").filter("NOT old <=> new").select("show_id")
        )
    )
    table.replace(changed_keys.select(updated), changed_keys.keys)
