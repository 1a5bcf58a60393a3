"""Build ``shows_clean`` from the nine raw sources: one row per show, vote row, genre link and network link."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showsift.functions.attributes import decade_of, is_plausible_decade, nan_as_null
from showsift.operators.skew import (
    HOT_KEY_ROWS,
    flag_first_rows,
    hot_keys,
    salted_left_join,
    salted_left_joins,
)
from showsift.sources.inputs import Sources
from showsift.sources.schemas import LOOKUP_SCHEMAS

CLEAN_COLUMNS = (
    "show_id",
    "name",
    "popularity",
    "number_of_seasons",
    "number_of_episodes",
    "episode_run_time",
    "vote_average",
    "vote_count",
    "genre_name",
    "network_name",
    "status_name",
    "type_name",
    "first_air_date",
    "adult",
    "decade",
)

_OPTIONAL_COLUMNS = (
    "number_of_seasons",
    "number_of_episodes",
    "eposide_run_time",
    "adult",
    "status_id",
    "type_id",
)
SHOW_COLUMNS = ("show_id", "name", "popularity", *_OPTIONAL_COLUMNS)

# One-to-many tables that fan out a show's rows, mapped to the columns they add.
DETAIL_TABLES = {
    "show_votes": ("vote_count", "vote_average"),
    "genres": ("genre_name",),
    "networks": ("network_name",),
}


def defect_reason() -> Column:
    """Return the reason a raw show row is invalid, or null if it is complete."""
    return F.expr(
        """CASE WHEN show_id IS NULL THEN 'no_id'
                WHEN name IS NULL OR name = '' THEN 'no_name'
                WHEN popularity IS NULL OR isnan(popularity) THEN 'no_popularity' END"""
    )


def filter_complete_rows(shows: DataFrame) -> DataFrame:
    """Keep rows with no ``defect_reason``, using a filter that allows Parquet predicate pushdown."""
    return shows.filter(
        "show_id IS NOT NULL AND name != '' AND popularity IS NOT NULL AND NOT isnan(popularity)"
    )


def deduplicate(shows: DataFrame) -> DataFrame:
    """Return one complete row per show, with the show's number of complete rows in ``copies``.

    Incomplete rows are dropped first, so they never displace a valid one. The row is selected by an
    aggregate, so each task reduces duplicates before the shuffle, however many a show has.
    """
    grouped = filter_complete_rows(shows).groupBy("show_id")
    deduplicated = grouped.agg(
        F.min(_dedup_sort_key()).alias("kept"), F.count("*").alias("copies")
    )
    return deduplicated.select(
        "show_id", *[f"kept.{column}" for column in SHOW_COLUMNS[1:]], "copies"
    )


def get_premieres(air_dates: DataFrame) -> DataFrame:
    """Return each show's earliest date flagged as a premiere, its decade, and whether that is ``plausible``."""
    return (
        air_dates.filter("is_first = 1 AND show_id IS NOT NULL")
        .groupBy("show_id")
        .agg(F.min("date").alias("first_air_date"))
        .withColumn("decade", decade_of("first_air_date"))
        .withColumn("plausible", is_plausible_decade(F.col("decade")))
    )


def join_and_filter_premieres(shows: DataFrame, premieres: DataFrame) -> DataFrame:
    """Left join ``premieres`` (in the ``get_premieres`` schema) and drop shows with an implausible premiere."""
    joined = shows.join(premieres, "show_id", "left").filter("plausible IS NOT FALSE")
    return joined.drop("plausible").withColumnRenamed(
        "eposide_run_time", "episode_run_time"
    )


def get_valid_shows(sources: Sources) -> DataFrame:
    """Return one row per show that passes cleaning, with its premiere."""
    return join_and_filter_premieres(
        deduplicate(sources["shows"]).drop("copies"),
        get_premieres(sources["air_dates"]),
    )


def decode(df: DataFrame, sources: Sources, *lookups: str) -> DataFrame:
    """Replace ids with their labels from the ``lookups`` tables. A null or unmatched id gives a null label."""
    for lookup in lookups:
        join_key = LOOKUP_SCHEMAS[lookup].names[0]
        df = df.join(sources[lookup], join_key, "left").drop(join_key)
    return df


def get_detail_rows(sources: Sources, table: str) -> DataFrame:
    """Return one of the ``DETAIL_TABLES`` with its columns as they appear in ``shows_clean``."""
    if table == "show_votes":
        return sources[table].select(
            "show_id", "vote_count", nan_as_null("vote_average").alias("vote_average")
        )
    return decode(
        sources[table],
        sources,
        {"genres": "genre_types", "networks": "network_types"}[table],
    )


def clean_rows(sources: Sources, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Build the ``shows_clean`` table.

    All joins reuse the same partitioning by ``show_id``. Hot keys (shows with more than about ``hot_rows``
    rows in a detail table) are joined separately and salted to spread them across tasks.
    """
    hot_ids_by_table = hot_keys(
        {table: sources[table] for table in DETAIL_TABLES}, "show_id", hot_rows
    )
    df = decode(get_valid_shows(sources), sources, "status_types", "show_types")
    details = [
        (get_detail_rows(sources, table), hot_ids_by_table[table])
        for table in sorted(DETAIL_TABLES, key=lambda name: len(hot_ids_by_table[name]))
    ]
    return salted_left_joins(df, details, "show_id").select(*CLEAN_COLUMNS)


def build_weighted_rows(
    sources: Sources, *expanded_tables: str, shows: DataFrame | None = None
) -> DataFrame:
    """Build ``shows_clean`` without the join fan-out: each row represents ``row_count`` rows of that table.

    Only the detail tables in ``expanded_tables`` contribute their columns. Every detail table adds
    ``<table>_rows``, its matching row count. ``shows`` restricts the result to a subset of the valid shows.
    """
    df = get_valid_shows(sources) if shows is None else shows
    for table in reversed(DETAIL_TABLES):
        details = (
            get_detail_rows(sources, table)
            if table in expanded_tables
            else sources[table].select("show_id")
        )
        detail_counts = details.groupBy(*details.columns).agg(
            F.count("*").alias(f"{table}_rows")
        )
        # Distinct labels per show are bounded by the lookup table, but distinct vote rows are unbounded.
        hot_ids = (
            hot_keys({table: details}, "show_id")[table]
            if "vote_count" in details.columns
            else []
        )
        df = salted_left_join(df, detail_counts, "show_id", [], hot_ids)
    count_columns = [f"{table}_rows" for table in DETAIL_TABLES]
    return df.fillna(0, count_columns).withColumn(
        "row_count",
        F.expr(" * ".join(f"greatest({column}, 1)" for column in count_columns)),
    )


def get_rejected_rows(shows: DataFrame, air_dates: DataFrame) -> DataFrame:
    """Return every raw show row excluded from ``shows_clean``, with all columns and a rejection ``reason``.

    Ranking is limited to the few shows with duplicates or an implausible premiere.
    """
    incomplete = shows.withColumn("reason", defect_reason()).filter(
        "reason IS NOT NULL"
    )
    complete = filter_complete_rows(shows)
    invalid_date_ids = (
        get_premieres(air_dates)
        .filter("NOT plausible")
        .selectExpr("show_id", "true AS misdated")
    )
    duplicate_ids = (
        complete.groupBy("show_id")
        .count()
        .filter("count > 1")
        .selectExpr("show_id", "true AS repeated")
    )
    hot_ids = hot_keys({"shows": shows}, "show_id")["shows"]
    flagged = salted_left_join(
        complete,
        duplicate_ids.join(invalid_date_ids, "show_id", "full"),
        "show_id",
        hot_ids,
        [],
    )
    rejection_candidates = flagged.filter("repeated OR misdated")
    ranked = flag_first_rows(
        rejection_candidates,
        "show_id",
        [_dedup_sort_key(), F.asc_nulls_last("overview")],
        "kept",
    )
    reason = F.expr("if(kept, 'bad_decade', 'duplicate') AS reason")
    return incomplete.unionByName(
        ranked.filter("NOT kept OR misdated").select(*shows.columns, reason)
    )


def _dedup_sort_key() -> Column:
    """Return the sort key for duplicates: highest popularity first, then the other columns with nulls last."""
    tie_breakers = ", ".join(
        f"{column} IS NULL, {column}" for column in _OPTIONAL_COLUMNS
    )
    return F.expr(f"struct(-popularity, name, {tie_breakers}, popularity)")
