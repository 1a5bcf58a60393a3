"""Profiling reports for the cleaned shows.

Functions that take ``weighted_df`` expect the columns of ``shows_clean`` plus a ``row_count`` weight:
the number of cleaned rows each input row represents. They therefore accept both the stored table
(weight 1) and ``cleaning.build_weighted_rows``, which profiles the sources without the join fan-out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showsift.functions.genres import NO_GENRE
from showsift.operators import statistics
from showsift.operators.ranking import (
    first_row_per_key,
    add_row_number_single_partition,
    top_n_per_key,
)
from showsift.operators.reshape import union_with_label
from showsift.plans import catalog, cleaning, features
from showsift.sources.inputs import Sources
from showsift.sources.scratch import materialize

NUMERIC_COLUMNS = (
    "popularity",
    "number_of_seasons",
    "number_of_episodes",
    "episode_run_time",
    "vote_average",
    "vote_count",
)
PERCENTS = (1, 25, 50, 75, 90, 99)
POPULAR_ROWS = 10


def stage_row_counts(sources: Sources) -> DataFrame:
    """Count the rows remaining at each stage, from the raw shows to the model input and the catalog."""
    votes = (
        sources["show_votes"]
        .groupBy("show_id")
        .agg(F.max("vote_count").alias("vote_count"))
    )
    shows = cleaning.build_weighted_rows(sources).join(votes, "show_id", "left")
    counts = shows.agg(
        F.expr("coalesce(sum(row_count), 0) AS joined"),
        F.expr("count(*) AS per_show"),
        F.count_if(features.eligibility_verdict() == "ok").alias("eligible"),
        F.count_if(catalog.verdict() == "ok").alias("catalog"),
    )
    return deduplication_counts(sources["shows"]).unionByName(
        counts.unpivot([], None, "stage", "row_count")
    )


def deduplication_counts(shows: DataFrame) -> DataFrame:
    """Count raw rows, distinct ids (null counts as one) and shows with a complete row."""
    has_complete_row = F.bool_or(cleaning.defect_reason().isNull()).alias("usable")
    per_id = shows.groupBy("show_id").agg(F.count("*").alias("size"), has_complete_row)
    counts = per_id.selectExpr(
        "coalesce(sum(size), 0) AS raw",
        "count(*) AS distinct_ids",
        "count_if(usable) AS complete",
    )
    return counts.unpivot([], None, "stage", "row_count")


def eligibility_counts(summaries: DataFrame) -> DataFrame:
    """Count shows before and after applying the model's eligibility rules."""
    counts = summaries.agg(
        F.count("*").alias("per_show"),
        F.count_if(features.eligibility_verdict() == "ok").alias("eligible"),
    )
    return counts.unpivot([], None, "stage", "row_count")


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, shows, titles and votes in each table. Assumes each show has one name."""

    def compute_counts(df: DataFrame) -> DataFrame:
        shows = df.groupBy("show_id", "name").agg(
            F.expr("count(*) AS size"), F.expr("sum(vote_count) AS votes")
        )
        return shows.selectExpr(
            "coalesce(sum(size), 0) AS row_count",
            "count(*) AS show_count",
            "count(DISTINCT name) AS title_count",
            "coalesce(sum(votes), 0) AS vote_total",
        )

    return union_with_label(
        {name: compute_counts(df) for name, df in tables.items()}, "table_name"
    )


def numeric_summary(weighted_df: DataFrame, summaries: DataFrame) -> DataFrame:
    """Compute summary statistics for the numeric columns at both cleaned-row and show grain."""
    stats_by_grain = {
        "row": statistics.describe(weighted_df, NUMERIC_COLUMNS, F.col("row_count")),
        "show": statistics.describe(summaries, NUMERIC_COLUMNS, F.lit(1)),
    }
    return union_with_label(stats_by_grain, "grain")


def most_popular(weighted_df: DataFrame, n: int = POPULAR_ROWS) -> DataFrame:
    """Return the top ``n`` cleaned rows (a show may repeat) and the top ``n`` distinct shows by popularity."""
    columns = ["show_id", "name", "popularity", "genre_name", "network_name"]
    order = [
        F.desc("popularity"),
        "show_id",
        F.asc_nulls_last("genre_name"),
        F.asc_nulls_last("network_name"),
    ]
    exploded = (
        weighted_df.orderBy(*order)
        .limit(n)
        .selectExpr(*columns, f"explode(sequence(1, least(row_count, {n:d})))")
    )
    dfs_by_grain = {
        "row": exploded,
        "show": first_row_per_key(weighted_df, ["show_id"], order),
    }
    top_by_grain = {
        grain: top_n_per_key(df, [], order, n).select("rank", *columns)
        for grain, df in dfs_by_grain.items()
    }
    return union_with_label(top_by_grain, "grain")


def label_distribution(weighted_df: DataFrame, label: str) -> DataFrame:
    """Count cleaned rows and distinct shows per value of the lookup column ``label``, ranked by descending row count."""
    return _rank_by_row_count(
        weighted_df.groupBy(label).agg(*_row_and_show_counts()), label
    )


def decade_distribution(weighted_df: DataFrame) -> DataFrame:
    """Count cleaned rows and distinct shows per decade, ranked chronologically with nulls first."""
    return _rank_by_decade(weighted_df.groupBy("decade").agg(*_row_and_show_counts()))


def distributions(
    weighted_df: DataFrame, labels: Sequence[str]
) -> dict[str, DataFrame]:
    """Compute the distributions of ``labels`` and ``decade`` in a single pass, keyed by column name."""
    columns = [*labels, "decade"]
    grouping_column = F.coalesce(
        *[F.when(F.grouping(column) == 0, column) for column in columns]
    ).alias("subject")
    grouped = weighted_df.groupingSets([[column] for column in columns], *columns)
    counts = materialize(grouped.agg(grouping_column, *_row_and_show_counts()))

    def select_counts(column: str) -> DataFrame:
        return counts.filter(F.col("subject") == column).select(
            column, "row_count", "show_count"
        )

    by_label = {
        label: _rank_by_row_count(select_counts(label), label) for label in labels
    }
    return {**by_label, "decade": _rank_by_decade(select_counts("decade"))}


def join_fanout(sources: Sources) -> DataFrame:
    """Count shows and resulting cleaned rows for each combination of vote-row, genre-link and network-link counts."""
    renames = {
        "show_votes_rows": "vote_rows",
        "genres_rows": "genre_links",
        "networks_rows": "network_links",
    }
    grouped = (
        cleaning.build_weighted_rows(sources)
        .withColumnsRenamed(renames)
        .groupBy(*renames.values())
    )
    return grouped.agg(
        F.count("*").alias("show_count"), F.sum("row_count").alias("clean_rows")
    )


def distinct_counts_by_genre(weighted_df: DataFrame) -> DataFrame:
    """Estimate distinct shows, titles and networks per genre; only sketches are shuffled."""
    return weighted_df.groupBy(
        F.coalesce("genre_name", F.lit(NO_GENRE)).alias("genre")
    ).agg(
        F.sum("row_count").alias("row_count"),
        statistics.distinct_estimate("show_id").alias("show_estimate"),
        statistics.distinct_estimate("name").alias("title_estimate"),
        statistics.distinct_estimate("network_name").alias("network_estimate"),
    )


def _row_and_show_counts() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        F.count_distinct("show_id").alias("show_count"),
    ]


def _rank_by_row_count(counts: DataFrame, label: str) -> DataFrame:
    return add_row_number_single_partition(
        counts, [F.desc("row_count"), F.asc_nulls_last(label)], "position"
    )


def _rank_by_decade(counts: DataFrame) -> DataFrame:
    return add_row_number_single_partition(
        counts, [F.asc_nulls_first("decade")], "position"
    )
