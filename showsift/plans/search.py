"""Search the catalog for top-rated titles, by genre or by any combination of filters."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showsift.functions.genres import split_genres, match_genres
from showsift.operators.ranking import add_row_number_distributed, top_titles
from showsift.plans.catalog import RESULT_LIMIT, MIN_VOTES
from showsift.plans.features import distinct_genres

# Sentinel values that the search form sends for "any genre" and "any decade".
ANY_GENRE, ANY_DECADE = "Tous", "Toutes"

RESULT_COLUMNS = ("show_id", "name", "vote_average", "vote_count", "vote_quality")

# SQL expressions that normalize the form fields. A disabled filter gets a value that matches every
# show, so filters are never null, equivalent searches have identical rows, and one predicate covers them all.
LOWEST = "double('-inf')"
HIGHEST = "double('inf')"
NORMALIZED_FILTERS = {
    "wanted_genre": f"coalesce(nullif(genre, '{ANY_GENRE}'), '')",
    "wanted_decade": f"coalesce(nullif(decade, '{ANY_DECADE}'), '')",
    "fewest_seasons": f"coalesce(if(seasons_max IS NULL, NULL, seasons_min), {LOWEST})",
    "most_seasons": f"coalesce(if(seasons_min IS NULL, NULL, seasons_max), {HIGHEST})",
    "lowest_rating": f"coalesce(nullif(note_min, 0), {LOWEST})",
    "fewest_votes": f"coalesce(votes_min, {MIN_VOTES})",
}
SEASON_RANGE_CONDITION = (
    f"coalesce(number_of_seasons, {LOWEST}) BETWEEN fewest_seasons AND most_seasons"
)


@dataclass(frozen=True)
class Filters:
    """The fields of the search form.

    A filter is disabled when it is None, empty, ``ANY_GENRE``, ``ANY_DECADE`` or a rating of 0. The season
    range applies only when both bounds are set. A null value never matches an active filter.
    """

    genre: str | None = None
    decade: str | int | None = None
    note_min: float | None = None
    votes_min: int | None = MIN_VOTES
    seasons_min: int | None = None
    seasons_max: int | None = None

    def conditions(self) -> Iterator[Column]:
        """Yield one simple predicate per active filter, so each can be pushed down to the Parquet scan."""
        yield F.col("vote_count") >= (
            MIN_VOTES if self.votes_min is None else self.votes_min
        )
        if self.genre not in (None, "", ANY_GENRE):
            yield F.col("genres").contains(self.genre)
        if self.decade not in (None, "", ANY_DECADE):
            is_number = re.fullmatch("0|[1-9][0-9]{0,8}", str(self.decade))
            yield F.col("decade") == int(self.decade) if is_number else F.lit(False)
        if self.note_min:
            yield F.col("vote_average") >= float(self.note_min)
        if self.seasons_min is not None and self.seasons_max is not None:
            yield F.col("number_of_seasons").between(self.seasons_min, self.seasons_max)


def ranking_order() -> list[Column]:
    """Return the sort order used for all search results."""
    return [F.desc_nulls_last("vote_quality"), F.asc("show_id")]


def get_available_genres(catalog: DataFrame) -> tuple[str, ...]:
    """Return the genres that a user can choose from."""
    return distinct_genres(
        catalog.select("genres").distinct().select(F.explode(split_genres("genres")))
    )


def top_by_genre(
    catalog: DataFrame,
    genres: Sequence[str] | None = None,
    n: int = RESULT_LIMIT,
    *,
    exact: bool = False,
) -> DataFrame:
    """Return the top ``n`` titles for each of ``genres``, defaulting to all available genres.

    Genres are matched by substring, or by full name if ``exact`` is set.
    """
    if not exact:
        matched_genres = match_genres(
            F.col("genres"), get_available_genres(catalog) if genres is None else genres
        )
    elif genres is None:
        matched_genres = F.col("genre_names")
    else:
        matched_genres = F.array_intersect("genre_names", F.lit(list(genres)))
    candidates = catalog.filter(f"vote_count >= {MIN_VOTES}").withColumn(
        "genre", F.explode(matched_genres)
    )
    return top_titles(candidates, ["genre"], ranking_order(), n).select(
        "genre", "rank", *catalog.columns
    )


def search(catalog: DataFrame, filters: Filters, n: int = RESULT_LIMIT) -> DataFrame:
    """Return the top ``n`` titles that match the filters."""
    matches = reduce(
        lambda df, condition: df.filter(condition), filters.conditions(), catalog
    )
    return top_titles(matches, [], ranking_order(), n).select("rank", *catalog.columns)


def best_show_per_title(catalog: DataFrame) -> DataFrame:
    """Rank all titles by their best show. Only shows with at least ``MIN_VOTES`` are ranked or counted in ``show_count``."""
    best_show_sql = "max_by(struct(show_id, vote_average, vote_count, vote_quality), struct(vote_quality, ~show_id)) AS best"
    candidates = catalog.filter(f"vote_count >= {MIN_VOTES}")
    titles = candidates.groupBy("name").agg(
        F.expr(best_show_sql), F.count("*").alias("show_count")
    )
    ranked = add_row_number_distributed(
        titles.select("name", "best.*", "show_count"), ranking_order(), "rank"
    )
    return ranked.select(
        "name",
        "rank",
        "show_id",
        "vote_average",
        "vote_count",
        "vote_quality",
        "show_count",
    )
