"""Check that incremental updates produce the same tables regardless of batching, ordering, replays or failures."""

from datetime import datetime

import pytest

from showsift.jobs import build, merge, refresh
from showsift.plans import catalog, summaries
from showsift.queries import updates_sql
from showsift.queries.common import store_repeatable_clusters
from showsift.sources.inputs import Sources
from showsift.sources.tables import Table
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_same_rows,
    append_to_table,
    show,
    stopping,
    write_tables,
)


@pytest.fixture
def sources(spark, awkward_dir) -> Sources:
    return Sources(spark, awkward_dir)


def select_update_batch(sources: Sources, batch_index: int) -> Sources:
    return sources.replacing(
        show_feed=sources["show_feed"].filter(f"feed_id % 2 = {batch_index}"),
        vote_updates=sources["vote_updates"].filter(f"update_id % 2 = {batch_index}"),
    )


def test_handles_out_of_order_and_replayed_batches(sources, warehouse, awkward_dir):
    build.clean(sources, warehouse)
    for batch_index in (1, 0, 1):
        refresh.refresh_clean(
            merge.apply_logs(select_update_batch(sources, batch_index), warehouse),
            warehouse,
        )
    assert_matches_sql(
        warehouse[merge.SHOWS].read().drop("exported_at"),
        updates_sql.UPSERTED_SHOWS,
        awkward_dir,
    )
    assert_matches_sql(
        warehouse[merge.VOTES].read().drop("counted_at"),
        updates_sql.UPSERTED_VOTES,
        awkward_dir,
    )
    assert_matches_sql(
        warehouse[build.CLEAN].read(), updates_sql.REFRESHED_CLEAN_SHOWS, awkward_dir
    )
    rejected_sql = f"""SELECT DISTINCT feed_id, csv_record, verdict FROM ({updates_sql.PARSED_RECORDS})
                  JOIN show_feed USING (feed_id) WHERE verdict <> 'ok'"""
    quarantine_df = warehouse[merge.REFUSED_RECORDS].read()
    assert_matches_sql(
        quarantine_df.select("feed_id", "csv_record", "verdict"),
        rejected_sql,
        awkward_dir,
    )


def test_refresh_recovers_from_repeated_failures(sources, warehouse, awkward_dir):
    def run_refresh():
        changed = refresh.refresh_clean(merge.apply_logs(sources, warehouse), warehouse)
        return refresh.refresh_catalog(warehouse, changed)

    build.clean(sources, warehouse)
    build.build_catalog(warehouse)
    for table in (build.CLEAN, build.CATALOG):
        with stopping(Table, "replace", table), pytest.raises(SimulatedJobFailure):
            run_refresh()
    for _ in range(2):
        assert_matches_sql(run_refresh(), updates_sql.CATALOG_CHANGES, awkward_dir)
    rebuilt_df = catalog.build_stored_entries(
        summaries.from_clean(warehouse[build.CLEAN].read())
    )
    assert_same_rows(warehouse[build.CATALOG].read(), rebuilt_df)


def test_refresh_after_full_rebuild_uses_new_sources(spark, tmp_path, warehouse):
    for name in ("Old Title", "New Title"):
        vote_update = (1, datetime(2025, 3, 1), 1, 20, 5.0)
        inputs = Sources(
            spark,
            write_tables(
                tmp_path / name, shows=[show(1, name)], vote_updates=[vote_update]
            ),
        )
        build.clean(inputs, warehouse)
        refresh.refresh_clean(merge.apply_logs(inputs, warehouse), warehouse)
        assert_same_rows(
            warehouse[build.CLEAN].read().select("name", "vote_count"), [(name, 20)]
        )


def test_retraining_updates_model_and_clusters_atomically(sources, warehouse):
    store_repeatable_clusters(sources, warehouse)
    merged = merge.apply_logs(sources, warehouse)
    old_centres = build.load_model(warehouse).centres
    with stopping(Table, "supersede", build.CLUSTERED), pytest.raises(
        SimulatedJobFailure
    ):
        refresh.retrain(merged, warehouse)
    assert (build.load_model(warehouse).centres == old_centres).all()
    moves_df = refresh.retrain(merged, warehouse)
    assert (build.load_model(warehouse).centres != old_centres).any()
    clustered = build.load_clusters(warehouse)
    assert_same_rows(
        clustered.rows.select("show_id", "cluster_id"),
        moves_df.select("show_id", "cluster_id").dropna(),
    )
    assert_same_rows(build.load_model(warehouse).assign(clustered).rows, clustered.rows)


def test_noop_refresh_publishes_empty_change_list(spark, tmp_path, warehouse):
    def refresh_and_collect_changes() -> list[tuple]:
        changes_df = refresh.refresh_all(
            merge.apply_logs(Sources(spark, data_dir), warehouse), warehouse
        )
        return changes_df.select("show_id", "change").collect()

    no_votes = (datetime(2025, 3, 1), 1, 0, 0.0)
    data_dir = write_tables(
        tmp_path / "data",
        shows=[show(1)],
        show_votes=[(1, 20, 5.0)],
        vote_updates=[(1, *no_votes)],
    )
    build.clean(Sources(spark, data_dir), warehouse)
    build.build_catalog(warehouse)
    assert refresh_and_collect_changes() == [(1, "removed")]
    append_to_table(data_dir, "vote_updates", [(2, *no_votes)])
    assert refresh_and_collect_changes() == []
