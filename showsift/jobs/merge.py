"""Upsert the show and vote change logs into the current shows and votes tables.

A merge writes only the shows that changed. It is idempotent and safe to rerun after an interruption at any point.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from showsift.concurrency import run_concurrently
from showsift.operators.reshape import union_with_label
from showsift.operators.small_sides import KeySet
from showsift.plans import feed
from showsift.sources.inputs import Sources
from showsift.sources.scratch import materialize
from showsift.sources.tables import Table
from showsift.sources.warehouse import Warehouse

SHOWS = "current_shows"
VOTES = "current_votes"
ACCEPTED_RECORDS = "show_records"
REFUSED_RECORDS = "quarantine/show_records"

# Maps each target table to its source table and initial load function.
_INITIAL_LOADS = {
    SHOWS: ("shows", feed.initial_shows),
    VOTES: ("show_votes", feed.initial_votes),
}


@dataclass(frozen=True)
class MergeResult:
    """A table's rows after a merge, and the show ids in the change log (``named``), whether or not they changed."""

    rows: DataFrame
    named: KeySet


@dataclass(frozen=True)
class CurrentSnapshot:
    """The sources with both change logs applied, and the show ids in those logs (``named``)."""

    sources: Sources
    named: DataFrame

    def log_state(self) -> str:
        """Return a checksum of all event ids in both change logs, used to distinguish a new refresh from a rerun."""
        id_columns = {"show_feed": "feed_id", "vote_updates": "update_id"}
        events_df = union_with_label(
            {
                log: self.sources[log].selectExpr(f"{column} AS id")
                for log, column in id_columns.items()
            },
            "log",
        )
        return str(
            events_df.selectExpr("sum(CAST(xxhash64(log, id) AS decimal(20)))").first()[
                0
            ]
        )


def ingest_records(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Parse the show feed, write the valid records, quarantine the rest, and return the union of both."""
    records_df = _parse_feed_records(sources)
    tables = {
        ACCEPTED_RECORDS: feed.accepted(records_df),
        REFUSED_RECORDS: feed.get_rejected_records(records_df),
    }
    accepted_df, rejected_df = warehouse.store_all(tables)
    return accepted_df.unionByName(rejected_df.drop("csv_record"))


def upsert_shows(sources: Sources, warehouse: Warehouse) -> MergeResult:
    """Upsert valid show records into ``current_shows`` and quarantine the rest."""

    def parse_and_quarantine() -> DataFrame:
        records_df = _parse_feed_records(sources)
        warehouse[REFUSED_RECORDS].replace(feed.get_rejected_records(records_df))
        return records_df

    table, records_df = run_concurrently(
        sources.spark,
        [partial(_get_or_init_table, SHOWS, sources, warehouse), parse_and_quarantine],
    )
    return _merge(table, feed.get_latest_records(records_df), feed.show_changes)


def upsert_votes(sources: Sources, warehouse: Warehouse) -> MergeResult:
    """Upsert the latest vote updates into ``current_votes``."""
    return _merge(
        _get_or_init_table(VOTES, sources, warehouse),
        feed.get_latest_vote_updates(sources["vote_updates"]),
        feed.vote_changes,
    )


def apply_logs(sources: Sources, warehouse: Warehouse) -> CurrentSnapshot:
    """Run the show and vote upserts concurrently and return the resulting snapshot."""
    merges = [
        partial(upsert, sources, warehouse) for upsert in (upsert_shows, upsert_votes)
    ]
    shows, votes = run_concurrently(sources.spark, merges)
    return CurrentSnapshot(
        sources.replacing(shows=shows.rows, show_votes=votes.rows),
        shows.named.keys.union(votes.named.keys),
    )


def reset_current_tables(sources: Sources, warehouse: Warehouse) -> None:
    """Reload the current shows and votes tables, if they exist, so that later merges start from these sources."""
    for name, (source, initial_load) in _INITIAL_LOADS.items():
        if warehouse[name].exists():
            warehouse[name].write(initial_load(sources[source]))


def _get_or_init_table(name: str, sources: Sources, warehouse: Warehouse) -> Table:
    source, initial_load = _INITIAL_LOADS[name]
    if not warehouse[name].exists():
        warehouse[name].write(initial_load(sources[source]))
    return warehouse[name]


def _merge(
    table: Table,
    latest_df: DataFrame,
    compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
) -> MergeResult:
    latest_df = materialize(latest_df)
    merge_keys = KeySet(latest_df.select("show_id"))
    table.replace(compute_changes(merge_keys.select(table.read()), latest_df))
    return MergeResult(table.read(), merge_keys)


def _parse_feed_records(sources: Sources) -> DataFrame:
    return materialize(feed.parse_records(sources["show_feed"].distinct()))
