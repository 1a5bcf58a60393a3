"""Check that streaming jobs match the batch result regardless of micro-batch boundaries or failure points."""

from datetime import datetime
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from showsift.jobs import build, merge, refresh
from showsift.operators.neighbours import NeighbourJoin
from showsift.plans.clustering import TrainingSet
from showsift.queries import streams_sql
from showsift.queries.common import features_from_sources, store_repeatable_clusters
from showsift.sources.inputs import Sources
from showsift.sources.tables import BatchLog, Table
from showsift.sources.warehouse import Warehouse
from showsift.streaming import clusters, premieres, records, requests, top_lists
from showsift.streaming.runner import TriggerConfig, deduplicate_deliveries, start
from tests.awkward_catalog import make_edge_case_tables
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_same_rows,
    append_to_table,
    get_executed_plan,
    run_sql,
    show,
    stopping,
    write_tables,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture(scope="module")
def built(spark, awkward_dir) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    build.rebuild_all(Sources(spark, awkward_dir), warehouse, seed=None)
    return warehouse


@pytest.fixture
def rough_ride(spark, tmp_path):
    """Return a helper that runs a job on three overlapping log files, fails its second micro-batch and restarts it."""

    def run_with_failure(
        job, log_name: str, warehouse: Warehouse, failure_point: tuple
    ) -> None:
        tables = make_edge_case_tables()
        rows = tables[log_name]
        data_dir = write_tables(tmp_path / "data", **tables | {log_name: rows[2::3]})

        def run_job() -> None:
            job(
                Sources(spark, data_dir),
                Warehouse(spark, warehouse.location),
                ONE_FILE_PER_BATCH,
            ).awaitTermination()

        run_job()
        append_to_table(data_dir, log_name, rows[1::3] + rows[:30])
        append_to_table(data_dir, log_name, rows[0::3])
        with stopping(*failure_point), pytest.raises(StreamingQueryException):
            run_job()
        run_job()

    return run_with_failure


def test_micro_batches_use_adaptive_execution_and_rocksdb_state_store(
    spark, awkward_dir, warehouse
):
    plans = []
    stream_df = (
        Sources(spark, awkward_dir).stream("show_feed").dropDuplicates(["feed_id"])
    )
    query = start(
        stream_df,
        lambda batch_df, _: plans.append(get_executed_plan(batch_df.distinct())),
        warehouse,
        "probe",
        TriggerConfig(),
    )
    query.awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]
    assert any(
        "rocksdb" in metric
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )


def test_most_duplicate_deliveries_are_dropped_before_state_store(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path / "data",
        show_feed=[(n % 2, datetime(2025, 3, 1), "") for n in range(30_000)],
    )
    output_rows = []
    stream_df = deduplicate_deliveries(Sources(spark, data_dir).stream("show_feed"))
    query = start(
        stream_df,
        lambda batch_df, _: output_rows.extend(batch_df.collect()),
        warehouse,
        "probe",
        TriggerConfig(),
    )
    query.awaitTermination()
    assert (
        len(output_rows) == 2
        and query.lastProgress.stateOperators[0].customMetrics[
            "numDroppedDuplicateRows"
        ]
        < 10
    )


def test_record_ingestion_matches_sql_after_restart(rough_ride, warehouse, awkward_dir):
    rough_ride(
        records.ingest_records,
        "show_feed",
        warehouse,
        (BatchLog, "append", records.COUNTS),
    )
    assert_matches_sql(
        records.daily_counts(warehouse), streams_sql.DAILY_RECORD_COUNTS, awkward_dir
    )
    accepted_df, rejected_df = (
        warehouse.log(name).read() for name in (records.ACCEPTED, records.REFUSED)
    )
    stored_ids_df = accepted_df.select("feed_id").union(rejected_df.select("feed_id"))
    assert_matches_sql(
        stored_ids_df, "SELECT DISTINCT feed_id FROM show_feed", awkward_dir
    )
    assert (
        "csv_record" in rejected_df.columns
        and rejected_df.filter("verdict = 'ok'").isEmpty()
    )


@pytest.mark.parametrize(
    "write", [("replace", premieres.PREMIERES), ("supersede", premieres.DECADES)]
)
def test_premiere_decades_match_sql_after_restart(
    rough_ride, warehouse, awkward_dir, write
):
    rough_ride(premieres.track_premieres, "air_dates", warehouse, (Table, *write))
    assert_matches_sql(
        warehouse[premieres.DECADES].read(), streams_sql.PREMIERE_DECADES, awkward_dir
    )


def test_top_lists_match_sql_after_restart(rough_ride, warehouse, awkward_dir):
    rough_ride(
        top_lists.track_top_lists,
        "vote_updates",
        warehouse,
        (Table, "supersede", top_lists.TOP_LISTS),
    )
    assert_matches_sql(
        warehouse[top_lists.TOP_LISTS].read(),
        streams_sql.CURRENT_TOP_BY_GENRE,
        awkward_dir,
    )


def test_catalog_is_reranked_only_when_buffer_is_exhausted(
    spark, tmp_path, warehouse, monkeypatch
):
    def make_low_rating_update(show_id: int) -> list[tuple]:
        return [(show_id, datetime(2025, 3, 1), show_id, 100, 0.5)]

    ids = range(1, 9)
    data_dir = write_tables(
        tmp_path / "data",
        shows=[show(i, f"Show {i}") for i in ids],
        show_votes=[(i, 100, 10.0 - i) for i in ids],
        genres=[(i, 1) for i in ids],
        genre_types=[(1, "Saga")],
        vote_updates=make_low_rating_update(8),
    )
    for top_show_id in (1, 2):
        append_to_table(data_dir, "vote_updates", make_low_rating_update(top_show_id))
    rebuild_calls = []
    original_rebuild = top_lists.TopShowsBuffer.rebuild
    monkeypatch.setattr(
        top_lists.TopShowsBuffer,
        "rebuild",
        lambda *args: rebuild_calls.append(1) or original_rebuild(*args),
    )
    top_lists.track_top_lists(
        Sources(spark, data_dir), warehouse, ONE_FILE_PER_BATCH, n=1, reserve_rows=2
    ).awaitTermination()
    assert_same_rows(
        warehouse[top_lists.TOP_LISTS].read().select("genre", "name"),
        [("Saga", "Show 3")],
    )
    assert len(rebuild_calls) == 2


def test_full_rebuild_preserves_streamed_vote_updates(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data",
        shows=[show(1, "Fallen"), show(2, "Steady")],
        show_votes=[(1, 100, 9.0), (2, 100, 5.0)],
        genres=[(1, 1), (2, 1)],
        genre_types=[(1, "Saga")],
    )
    for show_id, rating in [(1, 1.0), (2, 6.0)]:
        build.clean(Sources(spark, data_dir), warehouse)
        append_to_table(
            data_dir,
            "vote_updates",
            [(show_id, datetime(2025, 3, 1), show_id, 100, rating)],
        )
        top_lists.track_top_lists(
            Sources(spark, data_dir), warehouse
        ).awaitTermination()
    top_shows_df = (
        warehouse[top_lists.TOP_LISTS].read().select("rank", "name", "vote_average")
    )
    assert_same_rows(top_shows_df, [(1, "Steady", 6.0), (2, "Fallen", 1.0)])


def test_request_serving_runs_neighbour_join_once_across_restarts(
    rough_ride, built, awkward_dir
):
    with mock.patch.object(
        NeighbourJoin, "run", autospec=True, side_effect=NeighbourJoin.run
    ) as join_spy:
        rough_ride(
            requests.serve_requests,
            "app_requests",
            built,
            (BatchLog, "append", requests.ANSWERS),
        )
    assert join_spy.call_count == 1
    assert_matches_sql(
        built.log(requests.ANSWERS).read(), streams_sql.REQUEST_ANSWERS, awkward_dir
    )


def test_cluster_assignments_match_sql_after_restart(rough_ride, built, awkward_dir):
    rough_ride(
        clusters.assign_records,
        "show_feed",
        built,
        (BatchLog, "append", clusters.ASSIGNMENTS),
    )
    assert_matches_sql(
        built.log(clusters.ASSIGNMENTS).read(), streams_sql.RECORD_CLUSTERS, awkward_dir
    )


def test_centre_updates_apply_each_record_exactly_once(rough_ride, built, awkward_dir):
    def update_centres_without_decay(*args):
        return clusters.follow_records(*args, half_life=float("inf"))

    rough_ride(
        update_centres_without_decay,
        "show_feed",
        built,
        (BatchLog, "append", clusters.CENTRES),
    )
    record_vectors = np.array(
        [row[1] for row in run_sql(streams_sql.RECORD_VECTORS, awkward_dir)[1]]
    )
    agg_exprs = ["sum(record_count)", "sum(weight)", "sum(weight * current_value)"]
    movements_df = clusters.centre_movements(built)
    totals = np.array(
        movements_df.groupBy("feature")
        .agg(*map(F.expr, agg_exprs))
        .sort("feature")
        .drop("feature")
        .collect()
    )
    assert set(totals[:, 0]) == {len(record_vectors)}
    assert set(totals[:, 1]) == {
        len(record_vectors) + build.load_model(built).show_count
    }
    # Stored shows are standardized to zero mean, so only streamed records contribute to the centres' weighted sum.
    assert totals[:, 2] == pytest.approx(record_vectors.sum(axis=0))


def test_centres_reset_after_model_refit(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data",
        shows=[show(1), show(2, seasons=9)],
        show_votes=[(1, 5, 1.0), (2, 5, 1.0)],
    )
    features = features_from_sources(Sources(spark, data_dir))
    for k in (1, 2):
        build.store_clusters(
            warehouse, TrainingSet.of(features).fit_repeatable(k), features
        )
        append_to_table(
            data_dir, "show_feed", [(k, datetime(2025, 3, k), "1,A Show,1.0,1,,,,,,")]
        )
        clusters.follow_records(
            Sources(spark, data_dir), warehouse, half_life=1
        ).awaitTermination()
    stats_df = (
        clusters.centre_movements(warehouse)
        .select("cluster_id", "record_count", "weight", "drift")
        .distinct()
    )
    assert_same_rows(stats_df, [(0, 1, 1.5, 0.0), (1, 0, 0.5, 0.0)])


def test_promoting_centres_updates_model_idempotently(spark, awkward_dir, warehouse):
    def promote() -> list:
        return sorted(
            refresh.promote(
                merged, warehouse, clusters.streamed_centres(warehouse)
            ).collect()
        )

    sources = Sources(spark, awkward_dir)
    store_repeatable_clusters(sources, warehouse)
    clusters.follow_records(sources, warehouse).awaitTermination()
    merged = merge.apply_logs(sources, warehouse)
    old_model = build.load_model(warehouse)
    with stopping(Table, "supersede", build.CLUSTERED), pytest.raises(
        SimulatedJobFailure
    ):
        promote()
    moves = promote()
    version = warehouse[build.CLUSTERED].version()
    assert promote() == moves and warehouse[build.CLUSTERED].version() == version

    new_model = build.load_model(warehouse)
    shows = build.load_clusters(warehouse).rows.orderBy("show_id").toArrow()
    assert (
        new_model.space == old_model.space
        and (new_model.centres == clusters.streamed_centres(warehouse)).all()
    )
    assert shows["cluster_id"].to_pylist() == [move.cluster_id for move in moves]
    for model, actual in (
        (old_model, [move[1:3] for move in moves]),
        (new_model, [move[3:5] for move in moves]),
    ):
        distances = np.square(model.space.matrix(shows)[:, None] - model.centres).sum(
            axis=2
        )
        assert np.allclose(
            actual, np.column_stack([distances.argmin(axis=1), distances.min(axis=1)])
        )
    assert all(move.moved == (move.old_cluster_id != move.cluster_id) for move in moves)
