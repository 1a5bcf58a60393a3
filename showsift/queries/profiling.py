"""Data profiling queries for raw and cleaned shows, computed without building the full cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showsift.operators import statistics
from showsift.operators.small_sides import KeySet
from showsift.plans import airings, cleaning, profiling, summaries
from showsift.sources.inputs import Sources
from showsift.sources.scratch import materialize


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw shows table."""
    return statistics.null_counts(Sources(spark, data_dir)["shows"])


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each pipeline stage, from the raw shows to the model input and the catalog."""
    return profiling.stage_row_counts(Sources(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the cleaned table's six numeric columns, at row grain and show grain."""
    sources = Sources(spark, data_dir)
    return profiling.numeric_summary(
        cleaning.build_weighted_rows(sources, "show_votes"),
        summaries.from_sources(sources),
    )


def most_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cleaned rows and top ten shows by popularity, joining detail rows for those shows only."""
    sources = Sources(spark, data_dir)
    by_popularity = cleaning.get_valid_shows(sources).orderBy(
        F.desc("popularity"), "show_id"
    )
    top_shows = materialize(by_popularity.limit(profiling.POPULAR_ROWS))
    top_ids = KeySet(top_shows.select("show_id"))
    filtered_sources = sources.replacing(
        **{table: top_ids.select(sources[table]) for table in cleaning.DETAIL_TABLES}
    )
    return profiling.most_popular(
        cleaning.build_weighted_rows(
            filtered_sources, "genres", "networks", shows=top_shows
        )
    )


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows and distinct shows per genre, ranked by descending row count."""
    return profiling.label_distribution(
        cleaning.build_weighted_rows(Sources(spark, data_dir), "genres"), "genre_name"
    )


def network_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows and distinct shows per network, ranked by descending row count."""
    return profiling.label_distribution(
        cleaning.build_weighted_rows(Sources(spark, data_dir), "networks"),
        "network_name",
    )


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows and distinct shows per production status, ranked by descending row count."""
    sources = Sources(spark, data_dir)
    weighted_rows = cleaning.decode(
        cleaning.build_weighted_rows(sources), sources, "status_types"
    )
    return profiling.label_distribution(weighted_rows, "status_name")


def decade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows and distinct shows per premiere decade, in chronological order."""
    return profiling.decade_distribution(
        cleaning.build_weighted_rows(Sources(spark, data_dir))
    )


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out that the vote, genre and network joins cause in the cleaned table."""
    return profiling.join_fanout(Sources(spark, data_dir))


def airings_by_genre_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airings per genre and decade across all air dates."""
    sources = Sources(spark, data_dir)
    shows = cleaning.get_valid_shows(sources).join(
        summaries.genre_lists(sources), "show_id", "left"
    )
    return airings.count_by_genre_and_decade(shows, sources["air_dates"])


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the cleaned table's numeric columns, to help evaluate their thresholds."""
    weighted_rows = cleaning.build_weighted_rows(Sources(spark, data_dir), "show_votes")
    return statistics.quantiles(
        weighted_rows, profiling.NUMERIC_COLUMNS, F.col("row_count"), profiling.PERCENTS
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of shows, titles and networks per genre in the cleaned table."""
    return profiling.distinct_counts_by_genre(
        cleaning.build_weighted_rows(Sources(spark, data_dir), "genres", "networks")
    )
