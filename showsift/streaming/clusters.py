"""Streaming cluster assignment and online k-means updates for incoming show records."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showsift.errors import ShowsiftError
from showsift.jobs.build import CLUSTERED, load_model
from showsift.operators import kmeans
from showsift.operators.small_sides import KeySet
from showsift.plans import cleaning, features, feed, summaries
from showsift.plans.clustering import ClusterModel
from showsift.plans.features import Features
from showsift.sources.inputs import Sources
from showsift.sources.records import records_to_df
from showsift.sources.scratch import materialize
from showsift.sources.warehouse import Warehouse
from showsift.streaming.runner import TriggerConfig, deduplicate_deliveries, start

ASSIGNMENTS = "streamed_assignments"
CENTRES = "streamed_centres"

_CENTRE_COLUMNS = """cluster_id int, record_count bigint, weight double, drift double,
    saved_centre array<double>, centre array<double>"""


def assign_records(
    sources: Sources, warehouse: Warehouse, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Append a cluster assignment for each record whose show the model covers. The model is not updated."""
    model = load_model(warehouse)

    def handle_batch(show_features: Features, batch_id: int) -> None:
        warehouse.log(ASSIGNMENTS).append(
            model.place(show_features, "feed_id", "show_id"), batch_id
        )

    return _start_feature_stream(
        sources, warehouse, model, handle_batch, "cluster_assignment", pace
    )


def follow_records(
    sources: Sources,
    warehouse: Warehouse,
    pace: TriggerConfig = TriggerConfig(),
    half_life: float | None = None,
) -> StreamingQuery:
    """Update the cluster centres between full refits, using one k-means step per micro-batch.

    Each centre is initially weighted by its stored cluster size and moves to the weighted mean of itself
    and its assigned records. Existing weights decay by half every ``half_life`` records, which defaults to
    the training set size. Each batch logs all centres, so a replay resumes from the previous batch's state.
    If the model was refitted since the last run, the state is reinitialized from the new model.
    """
    model = load_model(warehouse)
    half_life = half_life or max(model.show_count, 1)
    centre_log = warehouse.log(CENTRES)

    def load_previous_state(batch_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = sorted(centre_log.read_batch(batch_id - 1).collect()) if batch_id else []
        if rows and [row.saved_centre for row in rows] == model.centres.tolist():
            return tuple(
                np.array([row[column] for row in rows])
                for column in ("centre", "weight", "record_count")
            )
        cluster_sizes = dict(
            warehouse[CLUSTERED].read().groupBy("cluster_id").count().collect()
        )
        weights = np.array(
            [
                cluster_sizes.get(cluster_id, 0)
                for cluster_id in range(len(model.centres))
            ],
            float,
        )
        return model.centres, weights, np.zeros(len(weights), int)

    def handle_batch(show_features: Features, batch_id: int) -> None:
        centres, weights, counts = load_previous_state(batch_id)
        points = show_features.rows.selectExpr(*model.space.columns, "1 AS weight")
        batch_counts, batch_sums = kmeans.cluster_sums(points, model.space, centres)
        weights = weights * 0.5 ** (batch_counts.sum() / half_life)
        centres = kmeans.update_centres(
            centres, weights + batch_counts, centres * weights[:, None] + batch_sums
        )
        drifts = np.linalg.norm(centres - model.centres, axis=1)
        cluster_stats = zip(
            (counts + batch_counts).astype(int),
            weights + batch_counts,
            drifts,
            model.centres,
            centres,
        )
        records = [(cluster_id, *row) for cluster_id, row in enumerate(cluster_stats)]
        centre_log.append(
            records_to_df(warehouse.spark, records, _CENTRE_COLUMNS).coalesce(1),
            batch_id,
        )

    return _start_feature_stream(
        sources, warehouse, model, handle_batch, "cluster_training", pace
    )


def centre_movements(warehouse: Warehouse) -> DataFrame:
    """Return one row per centre and standardized feature, with its saved and current values.

    ``drift`` is the Euclidean distance from the saved centre. A large value indicates that a full refit is due.
    """
    values = F.inline(
        F.arrays_zip(
            F.lit(load_model(warehouse).feature_names), "saved_centre", "centre"
        )
    )
    columns = [
        values.alias("feature", "saved_value", "current_value"),
        "record_count",
        "weight",
        "drift",
    ]
    return warehouse.log(CENTRES).read_last().select("cluster_id", *columns)


def streamed_centres(warehouse: Warehouse) -> np.ndarray:
    """Return the centres from the latest ``follow_records`` batch. Raise if they belong to an earlier model."""
    rows = sorted(warehouse.log(CENTRES).read_last().collect())
    model_centres = load_model(warehouse).centres.tolist()
    centres = [row.centre for row in rows]
    if model_centres not in (centres, [row.saved_centre for row in rows]):
        raise ShowsiftError(
            "the streamed centres belong to an earlier model; let the training stream run again"
        )
    return np.array(centres)


def _start_feature_stream(
    sources: Sources,
    warehouse: Warehouse,
    model: ClusterModel,
    handle_batch: Callable[[Features, int], None],
    job_name: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Encode each batch of valid records as features for ``handle_batch``. Static sources are aggregated once."""
    contexts = materialize(summaries.show_contexts(sources))

    def encode_batch(records: DataFrame, batch_id: int) -> None:
        shows = cleaning.join_and_filter_premieres(
            records, KeySet.of(records.select("show_id")).select(contexts)
        )
        handle_batch(features.encode(shows, model.vocabulary, "feed_id"), batch_id)

    deliveries = deduplicate_deliveries(
        sources.stream("show_feed", pace.files_per_batch)
    )
    records = feed.accepted(feed.parse_records(deliveries)).select(
        "feed_id", *cleaning.SHOW_COLUMNS
    )
    return start(records, encode_batch, warehouse, job_name, pace)
