"""Numeric features derived from show attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid range of premiere decades; values outside it are treated as data entry errors.
FIRST_DECADE, LAST_DECADE = 1900, 2020

# Vote count at which a rating gets a weight of 0.5.
HALF_WEIGHT_VOTES = 100

# Lower bounds of the medium and high popularity buckets.
KNOWN_POPULARITY, FAMOUS_POPULARITY = 50, 200


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number and lets it pass ``>=`` filters."""
    return F.nanvl(value, F.lit(None))


def decade_of(date: Column | str) -> Column:
    year = F.year(date)
    return year - F.pmod(year, 10)


def is_plausible_decade(decade: Column) -> Column:
    """Return whether the decade is null or within the valid range."""
    return decade.isNull() | decade.between(FIRST_DECADE, LAST_DECADE)


def vote_quality(rating: Column, votes: Column) -> Column:
    """Weight a rating by its vote count, shrinking it towards 0 when there are few votes."""
    return rating * F.try_divide(votes, votes + float(HALF_WEIGHT_VOTES))


def season_count_bucket(seasons: Column) -> Column:
    """Bucket the season count: 1 for one season or null, 2 for other counts up to three, 3 up to seven, else 4."""
    return (
        F.when(seasons > 7, 4).when(seasons > 3, 3).when(seasons != 1, 2).otherwise(1)
    )


def popularity_bucket(popularity: Column) -> Column:
    """Bucket popularity as 1 (low), 2 (medium) or 3 (high)."""
    return (
        F.when(popularity < KNOWN_POPULARITY, 1)
        .when(popularity < FAMOUS_POPULARITY, 2)
        .otherwise(3)
    )


def episodes_per_season(episodes: Column, seasons: Column) -> Column:
    """Return the mean number of episodes per season, or 0 for a show with no seasons."""
    return F.coalesce(F.try_divide(episodes, F.greatest(seasons, F.lit(0))), F.lit(0.0))
