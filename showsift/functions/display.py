"""Column expressions that format values for show display cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder labels for missing values, and network names treated as missing.
NO_DECADE = "N/A"
NO_SEASONS = "?"
NO_NETWORK = "Chaîne inconnue"
BLANK_NETWORKS = ("", "nan")

# Minimum displayed ratings for the mid and high bands.
MID_RATING, HIGH_RATING = 5, 7


def round_to_tenth(value: Column) -> Column:
    """Round the exact floating-point value to one decimal place, with ties to even.

    Spark's built-in rounding uses the decimal representation, so 7.35 rounds to 7.4 even though its binary
    value is slightly lower. This computes 10x as 8x + 2x instead. Both terms are exact, so the rounding error
    of their sum can be recovered, and its sign shows which side of an apparent tie the exact product is on.
    """
    times_eight, times_two = value * 8, value * 2
    scaled = times_eight + times_two
    rounding_error = times_two - (scaled - times_eight)
    correction = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(rounding_error) / 2
    ).otherwise(0.0)
    return F.rint(scaled + correction) / 10


def rating_band(rating: Column) -> Column:
    return (
        F.when(rating >= HIGH_RATING, "high")
        .when(rating >= MID_RATING, "mid")
        .otherwise("low")
    )


def decade_label(decade: Column) -> Column:
    return F.coalesce(F.concat(decade.cast("string"), F.lit("s")), F.lit(NO_DECADE))


def seasons_label(seasons: Column) -> Column:
    return F.coalesce(seasons.cast("string"), F.lit(NO_SEASONS))


def network_label(network: Column) -> Column:
    return F.when(~network.isin(*BLANK_NETWORKS), network).otherwise(NO_NETWORK)
