"""Serve streaming app requests from the stored catalog and clusters."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from showsift.concurrency import run_concurrently
from showsift.jobs.build import CATALOG, load_clusters
from showsift.jobs.recommend import current_recommendations
from showsift.operators.reshape import union_all
from showsift.plans import bulk_search, similarity
from showsift.sources.inputs import Sources
from showsift.sources.scratch import materialize
from showsift.sources.warehouse import Warehouse
from showsift.streaming.runner import TriggerConfig, deduplicate_deliveries, start

ANSWERS = "answers"


def serve_requests(
    sources: Sources, warehouse: Warehouse, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Append each request's results exactly once. A request with no results gets one row with rank 0.

    Titles are looked up in the stored recommendations, which are recomputed only if missing or stale.
    Searches run against a small candidate set. Per-batch shuffle size does not grow with the catalog.
    """
    loaders = [
        partial(load, warehouse)
        for load in (current_recommendations, _load_search_candidates)
    ]
    recommendations, candidates = run_concurrently(warehouse.spark, loaders)
    look_up_titles = partial(
        similarity.look_up_requests,
        clustered=load_clusters(warehouse),
        stored=recommendations,
    )

    def handle_batch(requests: DataFrame, batch_id: int) -> None:
        handlers = [
            partial(look_up_titles, requests),
            partial(bulk_search.answer_requests, requests, candidates),
        ]
        results_by_type = run_concurrently(warehouse.spark, handlers)
        results = union_all(
            df.select("request_id", "rank", "show_id", "name") for df in results_by_type
        )
        answers = requests.join(results, "request_id", "left").fillna(0, "rank")
        warehouse.log(ANSWERS).append(
            answers.select("request_id", "rank", "tab", "show_id", "name"), batch_id
        )

    requests = deduplicate_deliveries(
        sources.stream("app_requests", pace.files_per_batch)
    )
    return start(requests, handle_batch, warehouse, "app_requests", pace)


def _load_search_candidates(warehouse: Warehouse) -> DataFrame:
    return materialize(bulk_search.select_search_candidates(warehouse[CATALOG].read()))
