"""The search catalog, and the lists and cards that an app builds its pages from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showsift.functions import display
from showsift.functions.attributes import vote_quality
from showsift.functions.genres import split_genres
from showsift.operators.ranking import (
    add_row_number_distributed,
    add_row_number_single_partition,
)
from showsift.plans.summaries import from_clean

CATALOG_COLUMNS = (
    "show_id",
    "name",
    "popularity",
    "vote_average",
    "vote_count",
    "decade",
    "number_of_seasons",
    "number_of_episodes",
    "episode_run_time",
    "status_name",
    "genres",
    "network",
    "vote_quality",
)

# A show needs this many votes to be recommended, and an answer has this many titles.
MIN_VOTES = 10
RESULT_LIMIT = 5

_IS_LISTED = "adult = 0 AND vote_count > 0"


def verdict() -> Column:
    """Why a show summary is left out of the catalog, or 'ok'."""
    return F.expr("""CASE WHEN adult IS NULL THEN 'adult_unknown'
                WHEN adult != 0 THEN 'adult'
                WHEN vote_count > 0 THEN 'ok'
                ELSE 'no_votes' END""")


def build_entries(summaries: DataFrame) -> DataFrame:
    """The summaries of shows that have votes and are known to suit all ages, with ``vote_quality``."""
    quality = vote_quality(F.col("vote_average"), F.col("vote_count"))
    return summaries.filter(_IS_LISTED).withColumn("vote_quality", quality)


def build_stored_entries(summaries: DataFrame) -> DataFrame:
    """The catalog as it is stored. It keeps the list ``genre_names`` for searches by whole names."""
    return build_entries(summaries).select(*CATALOG_COLUMNS, "genre_names")


def build_from_clean_rows(shows_clean: DataFrame) -> DataFrame:
    """The ``stored_entries`` of some cleaned rows. Rows that cannot count are skipped by the scan."""
    return build_stored_entries(from_clean(shows_clean.filter(_IS_LISTED)))


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per show that was 'added', 'removed' or 'changed' between two catalogs.

    The network is only one of possibly several, so a different one alone is no change.
    """
    compared = [
        column for column in CATALOG_COLUMNS if column not in ("show_id", "network")
    ]
    before = old.select("show_id", F.struct(*compared).alias("old"))
    after = new.select("show_id", F.struct(*compared).alias("new"))
    return (
        before.join(after, "show_id", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "show_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            "coalesce(new.name, old.name) AS name",
            "old.vote_count AS old_vote_count",
            "new.vote_count AS new_vote_count",
            "old.vote_quality AS old_vote_quality",
            "new.vote_quality AS new_vote_quality",
        )
    )


def genre_facet(catalog: DataFrame) -> DataFrame:
    """The genres on offer, in order. Each distinct line of genres is split only once."""
    lines = catalog.groupBy("genres").count()
    counts = lines.select(F.explode(split_genres("genres")).alias("genre"), "count")
    genres = counts.groupBy("genre").agg(F.sum("count").alias("show_count"))
    return add_row_number_single_partition(genres, ["genre"], "position").select(
        "genre", "position", "show_count"
    )


def decade_facet(catalog: DataFrame) -> DataFrame:
    """The decades on offer, in order."""
    decades = (
        catalog.filter("decade IS NOT NULL")
        .groupBy("decade")
        .agg(F.count("*").alias("show_count"))
    )
    return add_row_number_single_partition(decades, ["decade"], "position").select(
        "decade", "position", "show_count"
    )


def title_facet(modelled: DataFrame) -> DataFrame:
    """Every title that recommendations can start from, in order, with the show that stands for it."""
    return add_row_number_distributed(
        _aggregate_titles(modelled), ["name"], "position"
    ).select("name", "position", "show_count", "seed_show_id")


def look_up_titles(
    requests: DataFrame, catalog: DataFrame, modelled: DataFrame
) -> DataFrame:
    """Resolve each requested title to the show displayed and the show that recommendations start from.

    The two can differ, because the catalog and the model admit shows by different rules.
    """
    titles = (
        requests.filter("tab = 'title' AND title IS NOT NULL")
        .groupBy(F.col("title").alias("name"))
        .agg(F.count_distinct("request_id").alias("request_count"))
    )
    displayed = catalog.groupBy("name").agg(
        F.expr("count(*) AS match_count"),
        F.expr("min(struct(show_id, vote_count, vote_average)) AS shown"),
    )
    resolved = titles.join(displayed, "name", "left").join(
        _aggregate_titles(modelled), "name", "left"
    )
    return resolved.selectExpr(
        "name AS title",
        "request_count",
        "coalesce(match_count, 0) AS match_count",
        "shown.*",
        "seed_show_id",
    )


def cards(shows: DataFrame, *keep: str) -> DataFrame:
    """The display values of catalog rows or answers, after the columns to ``keep``."""
    return shows.withColumn(
        "rating", display.round_to_tenth(F.col("vote_average"))
    ).select(
        *keep,
        "show_id",
        "name",
        "rating",
        display.rating_band(F.col("rating")).alias("rating_band"),
        F.col("vote_count").alias("votes"),
        display.decade_label(F.col("decade")).alias("decade_label"),
        display.seasons_label(F.col("number_of_seasons")).alias("seasons_label"),
        "genres",
        display.network_label(F.col("network")).alias("network_label"),
    )


def _aggregate_titles(modelled: DataFrame) -> DataFrame:
    return modelled.groupBy("name").agg(
        F.count("*").alias("show_count"), F.min("show_id").alias("seed_show_id")
    )
