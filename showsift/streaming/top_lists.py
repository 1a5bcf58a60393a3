"""Incrementally update the top-N shows per genre from the vote update stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showsift.functions.genres import split_genres, match_genres
from showsift.operators.ranking import top_n_per_key, top_titles
from showsift.operators.small_sides import KeySet
from showsift.plans import catalog, feed, search, summaries
from showsift.sources.inputs import Sources
from showsift.sources.scratch import materialize
from showsift.sources.warehouse import Warehouse
from showsift.streaming.runner import TriggerConfig, start

TOP_LISTS = "top_by_genre"
READINGS = "streamed_votes"
BUFFER_ROWS = 500

_COLUMNS = (*search.RESULT_COLUMNS, "genres")


def track_top_lists(
    sources: Sources,
    warehouse: Warehouse,
    pace: TriggerConfig = TriggerConfig(),
    n: int = catalog.RESULT_LIMIT,
    reserve_rows: int = BUFFER_ROWS,
) -> StreamingQuery:
    """Upsert the latest vote update for each show and refresh the top lists.

    The streaming state tracks the latest update, so a batch doesn't need to read stored votes. Updates
    are stored separately from ``show_votes``, so they survive a full rebuild.
    """
    shows = materialize(
        summaries.from_sources(sources, genres=True).select(
            "show_id", "name", "adult", "genres"
        )
    )
    buffer = TopShowsBuffer(search.get_available_genres(shows), n, reserve_rows)

    def build_catalog_entries(shows: DataFrame, votes: DataFrame) -> DataFrame:
        return catalog.build_entries(
            shows.join(
                summaries.best_votes(sources.replacing(show_votes=votes)), "show_id"
            )
        )

    def handle_batch(vote_updates: DataFrame, _: int) -> None:
        warehouse[READINGS].replace(vote_updates)
        top_lists = None
        if buffer.reserve is not None:
            changed_keys = KeySet(vote_updates.select("show_id"))
            top_lists = buffer.update(
                changed_keys,
                build_catalog_entries(changed_keys.select(shows), vote_updates),
            )
        if top_lists is None:
            top_lists = buffer.rebuild(
                build_catalog_entries(shows, current_votes(sources, warehouse))
            )
        warehouse[TOP_LISTS].supersede(
            top_lists.select("genre", "rank", *search.RESULT_COLUMNS)
        )

    latest_votes = feed.get_latest_vote_updates(
        sources.stream("vote_updates", pace.files_per_batch)
    )
    return start(latest_votes, handle_batch, warehouse, "top_lists", pace)


def current_votes(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Return the stored vote updates, falling back to ``show_votes`` for shows without one."""
    updates = warehouse[READINGS].read()
    return (
        feed.initial_votes(sources["show_votes"])
        .join(updates, "show_id", "left_anti")
        .unionByName(updates)
    )


class TopShowsBuffer:
    """A buffer of each genre's top-ranked shows, used to update top lists without re-ranking the catalog.

    The first show past the buffer limit is kept as a sentinel row with a null name. All shows ranked above
    it are buffered, so a top list is exact unless it contains a sentinel. The full catalog is re-ranked
    only in that case or after a restart.
    """

    def __init__(self, genres: tuple[str, ...], n: int, reserve_rows: int):
        self.genres = genres
        self.n = n
        self.reserve_rows = reserve_rows
        self.reserve: DataFrame | None = None

    def rebuild(self, entries: DataFrame) -> DataFrame:
        """Rebuild the buffer from the full catalog and return the top lists."""
        entries = materialize(entries)
        self.reserve = self._fenced(self._matches(entries))
        return search.top_by_genre(entries, n=self.n)

    def update(self, changed_keys: KeySet, entries: DataFrame) -> DataFrame | None:
        """Apply the new ``entries`` for ``changed_keys`` and return the top lists, or None if a rebuild is needed."""
        sentinels = self.reserve.filter("name IS NULL")
        shows = self.reserve.filter("name IS NOT NULL")
        self.reserve = materialize(
            self._fenced(
                sentinels.union(changed_keys.exclude(shows)).union(
                    self._matches(entries)
                )
            )
        )
        top_lists = materialize(
            top_titles(self.reserve, ["genre"], search.ranking_order(), self.n)
        )
        # A genre that appears in the buffer only as a substring of other genres may no longer be available.
        available_genres = self.reserve.filter("name IS NOT NULL").select(
            F.explode(split_genres("genres")).alias("genre")
        )
        unverified = top_lists.filter("name IS NULL").unionByName(
            top_lists.join(available_genres, "genre", "left_anti")
        )
        return top_lists if unverified.isEmpty() else None

    def _matches(self, entries: DataFrame) -> DataFrame:
        eligible = entries.filter(f"vote_count >= {catalog.MIN_VOTES}")
        return eligible.select(
            F.explode(match_genres(F.col("genres"), self.genres)).alias("genre"),
            *_COLUMNS,
        )

    def _fenced(self, matches: DataFrame) -> DataFrame:
        ranked = top_n_per_key(
            matches,
            ["genre"],
            [*search.ranking_order(), F.asc_nulls_last("name")],
            self.reserve_rows + 1,
        )
        return ranked.withColumn(
            "name", F.expr(f"if(rank > {self.reserve_rows}, NULL, name)")
        ).drop("rank")
