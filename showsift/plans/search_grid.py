"""Precompute results and match counts for every filter combination (grid key) in the search form.

Each show is exploded into the few grid keys it matches, so the number of catalog scans does not
depend on the size of the grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showsift.functions.genres import match_genres
from showsift.operators.ranking import top_titles
from showsift.operators.reshape import union_all
from showsift.operators.small_sides import broadcast_if_small
from showsift.plans.catalog import RESULT_LIMIT, MIN_VOTES
from showsift.plans.search import (
    ANY_DECADE,
    ANY_GENRE,
    ranking_order,
    get_available_genres,
)

# The form's length presets as season ranges, and the sentinel value for "any length".
LENGTH_PRESETS = {"mini": (1, 1), "short": (2, 3), "medium": (4, 7), "long": (8, 999)}
ANY_LENGTH = "all"

# Rating slider settings: default value, maximum value and steps per rating point.
DEFAULT_RATING = 6.0
TOP_RATING = 10
NOTCHES_PER_POINT = 2

_GRID_KEY_COLUMNS = ["genre", "decade", "length_preset"]
_MAX_RATING_STEP = TOP_RATING * NOTCHES_PER_POINT


def top_lists(catalog: DataFrame, n: int = RESULT_LIMIT) -> DataFrame:
    """Return the top ``n`` titles for every genre, decade and length, with the sliders at their defaults.

    Shows with the same genres, decade and length match the same grid keys, so only their top ``n`` titles are exploded.
    """
    filtered = catalog.filter(
        (F.col("vote_average") >= DEFAULT_RATING) & (F.col("vote_count") >= MIN_VOTES)
    )
    with_preset = filtered.withColumn("length_preset", _length_preset())
    candidates = top_titles(
        with_preset, ["genres", "decade", "length_preset"], ranking_order(), n
    ).drop("rank")
    matches = _choices(candidates, get_available_genres(catalog))
    return top_titles(matches, _GRID_KEY_COLUMNS, ranking_order(), n).select(
        *_GRID_KEY_COLUMNS, "rank", "show_id", "name", "vote_quality"
    )


def with_grid_key(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each request's ``top_lists`` key as the struct ``choice``, or null if the grid does not cover the request."""
    decades = [
        str(row.decade)
        for row in catalog.select("decade").dropna().distinct().collect()
    ]
    genre = F.expr(f"coalesce(nullif(genre, ''), '{ANY_GENRE}')")
    decade = F.expr(f"coalesce(nullif(decade, ''), '{ANY_DECADE}')")
    length = F.when(F.isnull("seasons_min") | F.isnull("seasons_max"), ANY_LENGTH)
    for preset, (low, high) in LENGTH_PRESETS.items():
        length = length.when(
            F.expr(f"seasons_min = {low} AND seasons_max = {high}"), preset
        )
    uses_defaults = f"tab = 'search' AND note_min = {DEFAULT_RATING} AND coalesce(votes_min, {MIN_VOTES}) = {MIN_VOTES}"
    in_grid = (
        genre.isin(ANY_GENRE, *get_available_genres(catalog))
        & decade.isin(ANY_DECADE, *decades)
        & length.isNotNull()
    )
    grid_key = F.struct(
        *[
            value.alias(name)
            for name, value in zip(_GRID_KEY_COLUMNS, (genre, decade, length))
        ]
    )
    return requests.withColumn(
        "choice", F.when(F.expr(uses_defaults) & in_grid, grid_key)
    )


def look_up_grid_results(requests: DataFrame, grid: DataFrame) -> DataFrame:
    """Join requests to the stored ``top_lists`` on ``choice``. Unmatched requests get rank 0."""
    results = broadcast_if_small(
        grid.select(
            F.struct(*_GRID_KEY_COLUMNS).alias("choice"), "rank", "show_id", "name"
        )
    )
    return (
        requests.select("request_id", "choice")
        .distinct()
        .join(results, "choice", "left")
        .fillna(0, "rank")
    )


def match_counts(catalog: DataFrame) -> DataFrame:
    """Count matching shows and titles for every grid key and rating slider step, including zero counts.

    Shows and titles are counted at the highest step they reach, then summed cumulatively in descending step order.
    """
    genres = get_available_genres(catalog)
    rating_step_sql = f"int(floor(least(greatest(vote_average, 0), {TOP_RATING}) * {NOTCHES_PER_POINT})) AS notch"
    shows = _choices(catalog.selectExpr("*", rating_step_sql), genres)
    titles = shows.groupBy(*_GRID_KEY_COLUMNS, "name").agg(
        F.max("notch").alias("notch")
    )
    increments = union_all(
        [
            shows.selectExpr(*_GRID_KEY_COLUMNS, "notch", "1 AS shows", "0 AS titles"),
            titles.selectExpr(*_GRID_KEY_COLUMNS, "notch", "0 AS shows", "1 AS titles"),
            _build_full_grid(catalog, genres).selectExpr(
                *_GRID_KEY_COLUMNS, "notch", "0 AS shows", "0 AS titles"
            ),
        ]
    )
    window_sql = (
        f"OVER (PARTITION BY {', '.join(_GRID_KEY_COLUMNS)} ORDER BY notch DESC)"
    )
    step_counts = increments.groupBy(*_GRID_KEY_COLUMNS, "notch").agg(
        F.expr("sum(shows) AS shows"), F.expr("sum(titles) AS titles")
    )
    return step_counts.selectExpr(
        *_GRID_KEY_COLUMNS,
        f"notch / {NOTCHES_PER_POINT} AS note_min",
        f"sum(shows) {window_sql} AS show_count",
        f"sum(titles) {window_sql} AS title_count",
    )


def _choices(catalog: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Explode each show with at least ``MIN_VOTES`` into one row per matching grid key."""
    return (
        catalog.filter(f"vote_count >= {MIN_VOTES}")
        .withColumn(
            "genre",
            F.explode(
                F.array_union(match_genres(F.col("genres"), genres), F.lit([ANY_GENRE]))
            ),
        )
        .withColumn("decade", F.expr(f"explode(array(string(decade), '{ANY_DECADE}'))"))
        .withColumn(
            "length_preset", F.explode(F.array(_length_preset(), F.lit(ANY_LENGTH)))
        )
        .dropna(subset=_GRID_KEY_COLUMNS)
    )


def _length_preset() -> Column:
    """Map a show's season count to its length preset, or null if none applies."""
    when_clauses = " ".join(
        f"WHEN number_of_seasons BETWEEN {low} AND {high} THEN '{preset}'"
        for preset, (low, high) in LENGTH_PRESETS.items()
    )
    return F.expr(f"CASE {when_clauses} END")


def _build_full_grid(catalog: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Build one row per grid key and rating step. Cleaning allows only 13 decades, so ``collect_set`` stays small."""
    return (
        catalog.selectExpr(
            f"explode(array_append(collect_set(string(decade)), '{ANY_DECADE}')) AS decade"
        )
        .withColumn("genre", F.explode(F.lit([*genres, ANY_GENRE])))
        .withColumn("length_preset", F.explode(F.lit([*LENGTH_PRESETS, ANY_LENGTH])))
        .withColumn("notch", F.expr(f"explode(sequence(0, {_MAX_RATING_STEP}))"))
    )
