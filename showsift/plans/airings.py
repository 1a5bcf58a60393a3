"""Reports over the full air dates table, by far the largest source.

Distinct days are counted with bitmaps: a show's airings are aggregated into one 64-bit word per two
months before the shuffle. That is several times smaller than one row per day, and the bitmap size
does not depend on how often a show airs each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showsift.functions.attributes import (
    FIRST_DECADE,
    LAST_DECADE,
    decade_of,
    is_plausible_decade,
)
from showsift.functions.genres import NO_GENRE


def audit_premieres(shows: DataFrame, air_dates: DataFrame) -> DataFrame:
    """Validate each show's flagged premiere against all its air dates and record the result in ``finding``."""
    air_date_stats = (
        _build_day_bitmaps(air_dates)
        .groupBy("show_id")
        .agg(
            F.expr("sum(bit_count(days)) AS air_days"),
            F.expr("min(earliest) AS earliest_date"),
            F.expr("max(latest) AS latest_date"),
            F.expr("sum(bit_count(flagged_days)) AS flagged_days"),
            F.expr("min(earliest_flagged) AS first_air_date"),
        )
    )
    finding = (
        F.when(F.expr("air_days = 0"), "undated")
        .when(F.expr("flagged_days = 0"), "unflagged")
        .when(~is_plausible_decade(decade_of("first_air_date")), "implausible")
        .when(F.expr("earliest_date < first_air_date"), "aired_earlier")
        .when(F.expr("flagged_days > 1"), "ambiguous")
        .otherwise("ok")
    )
    audited = (
        shows.select("show_id")
        .join(air_date_stats, "show_id", "left")
        .fillna(0, ["air_days", "flagged_days"])
    )
    return audited.withColumn("finding", finding)


def count_by_genre_and_decade(shows: DataFrame, air_dates: DataFrame) -> DataFrame:
    """Count airings, show days and shows per genre and airing decade. ``shows`` must have ``genre_names``."""
    valid_air_dates = air_dates.filter(
        f"date BETWEEN DATE '{FIRST_DECADE}-01-01' AND DATE '{LAST_DECADE + 9}-12-31'"
    )
    per_show = (
        _build_day_bitmaps(valid_air_dates)
        .groupBy("show_id", F.expr("year - year % 10 AS decade"))
        .agg(F.expr("sum(airings) AS airings"), F.expr("sum(bit_count(days)) AS days"))
    )
    genres = F.when(F.size("genre_names") > 0, F.col("genre_names")).otherwise(
        F.lit([NO_GENRE])
    )
    return (
        per_show.join(shows.select("show_id", "genre_names"), "show_id")
        .withColumn("genre", F.explode(genres))
        .groupBy("genre", "decade")
        .agg(
            F.expr("sum(airings) AS airing_count"),
            F.expr("sum(days) AS show_days"),
            F.expr("count(*) AS show_count"),
        )
    )


def _build_day_bitmaps(air_dates: DataFrame) -> DataFrame:
    """Return one row per show, year and 64-day block, with a bit set for each day the show aired."""
    day_bits = air_dates.filter("show_id IS NOT NULL AND date IS NOT NULL").selectExpr(
        "*",
        "year(date) AS year",
        "dayofyear(date) DIV 64 AS word",
        "shiftleft(1L, dayofyear(date) % 64) AS day",
    )
    return day_bits.groupBy("show_id", "year", "word").agg(
        F.expr("count(*) AS airings"),
        F.expr("bit_or(day) AS days"),
        F.expr("bit_or(if(is_first = 1, day, 0)) AS flagged_days"),
        F.expr("min(date) AS earliest"),
        F.expr("max(date) AS latest"),
        F.expr("min(if(is_first = 1, date, NULL)) AS earliest_flagged"),
    )
