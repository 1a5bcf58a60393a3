"""Build one row per cleaned show, the shared input to the search catalog and the model features.

A summary contains the show-level columns, the best vote row and optional labels. It can be aggregated
from a stored ``shows_clean`` or built directly from the sources. The latter pre-aggregates each
detail table to one row per show before joining, which avoids the join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showsift.functions.genres import format_genres
from showsift.plans.cleaning import (
    CLEAN_COLUMNS,
    DETAIL_TABLES,
    decode,
    get_detail_rows,
    get_valid_shows,
    get_premieres,
)
from showsift.sources.inputs import Sources


def from_sources(
    sources: Sources,
    *,
    genres: bool = False,
    network: bool = False,
    kinds: bool = False,
) -> DataFrame:
    """Build show summaries from the sources, reading only the tables needed for the requested labels.

    ``genres`` adds the ``genre_names`` array and the ``genres`` string, ``network`` adds one network, and
    ``kinds`` adds ``status_name`` and ``type_name``.
    """
    shows = get_valid_shows(sources).join(best_votes(sources), "show_id", "left")
    if genres:
        genre_columns = {
            "genre_names": F.expr("coalesce(genre_names, array())"),
            "genres": format_genres("genre_names"),
        }
        shows = shows.join(genre_lists(sources), "show_id", "left").withColumns(
            genre_columns
        )
    if network:
        shows = shows.join(
            get_detail_rows(sources, "networks").groupBy("show_id").agg(_network()),
            "show_id",
            "left",
        )
    return decode(shows, sources, "status_types", "show_types") if kinds else shows


def from_clean(shows_clean: DataFrame) -> DataFrame:
    """Aggregate ``shows_clean`` to one row per show, including all labels."""
    detail_columns = {
        column for columns in DETAIL_TABLES.values() for column in columns
    }
    show_columns = [
        column for column in CLEAN_COLUMNS[1:] if column not in detail_columns
    ]
    # Aggregate the show-level columns instead of grouping by them, so Spark can prune unused ones.
    show_aggs = [F.expr(f"first({column}) AS {column}") for column in show_columns]
    aggregated = shows_clean.groupBy("show_id").agg(
        *show_aggs, _best_vote(), _genre_names(), _network()
    )
    label_columns = [
        "genre_names",
        format_genres("genre_names").alias("genres"),
        "network",
    ]
    return aggregated.select("show_id", *show_columns, "vote.*", *label_columns)


def show_contexts(sources: Sources) -> DataFrame:
    """Return the premiere, best vote row and genres for each show id, including ids missing from ``shows``.

    ``cleaning.join_and_filter_premieres`` joins these to any show row to produce its summary.
    """
    premieres = get_premieres(sources["air_dates"])
    return premieres.join(best_votes(sources), "show_id", "full").join(
        genre_lists(sources), "show_id", "full"
    )


def best_votes(sources: Sources) -> DataFrame:
    """Return each show's vote row with the most votes, breaking ties by highest rating, nulls last."""
    return (
        get_detail_rows(sources, "show_votes")
        .groupBy("show_id")
        .agg(_best_vote())
        .select("show_id", "vote.*")
    )


def genre_lists(sources: Sources) -> DataFrame:
    """Return each show's sorted, distinct ``genre_names``. Array size is bounded by the genre lookup table."""
    return get_detail_rows(sources, "genres").groupBy("show_id").agg(_genre_names())


def _best_vote() -> Column:
    return F.expr("max(struct(vote_count, vote_average)) AS vote")


def _genre_names() -> Column:
    return F.expr("sort_array(collect_set(genre_name)) AS genre_names")


def _network() -> Column:
    return F.expr("min(network_name) AS network")
