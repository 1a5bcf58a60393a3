"""Recommend the titles most similar to a given title.

A title resolves to its seed: the show with that name and the lowest ``show_id``. Candidates must have at
least ``MIN_VOTES`` and a different name from the seed. Results are deduplicated by name and ranked by
cosine similarity of the unscaled features.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from showsift.concurrency import run_concurrently
from showsift.functions.genres import has_common_genre
from showsift.operators.cell_search import Ranking
from showsift.operators.neighbours import NeighbourJoin
from showsift.operators.ranking import first_row_per_key, explode_with_rank, top_titles
from showsift.operators.skew import lookup_join
from showsift.operators.small_sides import KeySet, broadcast_if_small
from showsift.plans.catalog import RESULT_LIMIT, MIN_VOTES
from showsift.plans.clustering import ClusterModel
from showsift.plans.features import SIMILARITY_NUMERIC_COLUMNS, Features
from showsift.sources.records import records_to_df
from showsift.sources.scratch import materialize

# Standardized vectors have many duplicates; rounding makes equal similarities tie consistently across machines.
SCALED_DECIMALS = 9


def most_voted(features: Features) -> Row | None:
    """Return the ``show_id`` and ``name`` of the show with the most votes."""
    return (
        features.rows.orderBy(F.desc("vote_count"), "show_id")
        .select("show_id", "name")
        .first()
    )


def score_similarity_to_show(features: Features, show_id: int | None) -> DataFrame:
    """Return every show's similarity to ``show_id``, or no rows if that id is unknown."""
    return _scored(features, F.col("show_id") == show_id)[1].select(
        "show_id", "seed_show_id", "similarity"
    )


def similar_to_title(
    clustered: Features,
    catalog: DataFrame,
    title: str | None,
    n: int = RESULT_LIMIT,
    *keep: str,
) -> DataFrame:
    """Return the ``n`` titles most similar to ``title`` in its cluster, with the ``keep`` columns and catalog details.

    The seed and the ``n`` results are collected to the driver so that each scan can use literals for data skipping.
    """
    seed, scored = _scored(clustered, F.col("name") == title)
    in_cluster = F.col("cluster_id") == (seed.cluster_id if seed else None)
    candidates = _filter_candidates(scored).filter(
        in_cluster & (F.col("name") != title)
    )
    columns = [
        "rank",
        "seed_show_id",
        "cluster_id",
        "show_id",
        "name",
        "vote_count",
        "similarity",
        *keep,
    ]
    top_matches = top_titles(
        candidates, [], [F.desc("similarity"), "show_id"], n
    ).select(*columns)
    top_rows = top_matches.collect()
    details = catalog.filter(
        F.col("show_id").isin([row.show_id for row in top_rows])
    ).selectExpr(
        "show_id",
        "genres",
        "network",
        "number_of_seasons",
        "vote_average",
        "decade AS decade_clean",
    )
    results = records_to_df(catalog.sparkSession, top_rows, top_matches.schema)
    return results.join(F.broadcast(details), "show_id", "left").select(
        *columns, *details.columns[1:]
    )


def title_seeds(features: Features, requests: DataFrame | None = None) -> DataFrame:
    """Return the seed's feature row for each title, restricted to the titles in ``requests`` if given."""
    seeds = first_row_per_key(features.rows, ["name"], ["show_id"])
    if requests is None:
        return seeds
    return seeds.join(
        _title_requests(requests).selectExpr("title AS name").distinct(),
        "name",
        "left_semi",
    )


def neighbour_lists(
    features: Features,
    seeds: DataFrame,
    n: int = RESULT_LIMIT,
    *,
    within_cluster: bool = True,
) -> DataFrame:
    """Return one row per seed with its ``title``, ``seed_show_id`` and array of nearest ``neighbours``.

    If ``within_cluster`` is set, search the seed's cluster and include ``cluster_id``; otherwise search the whole catalog.
    """
    group_sql = f"{'cluster_id' if within_cluster else 0} AS `group`"
    neighbour_join = NeighbourJoin(
        features.space(SIMILARITY_NUMERIC_COLUMNS), Ranking(n + 1)
    )
    queries = seeds.selectExpr(
        "*", "name AS title", "show_id AS seed_show_id", group_sql
    )
    key_columns = ["seed_show_id", "title", *(["cluster_id"] if within_cluster else [])]
    return _exclude_seed_title(
        neighbour_join.run(
            queries,
            key_columns,
            _filter_candidates(features.rows).selectExpr("*", group_sql),
        ),
        n,
    )


def recommendations(
    clustered: Features, seeds: DataFrame, n: int = RESULT_LIMIT
) -> DataFrame:
    """Return one recommendation per seed and rank. A seed without candidates gets one row with rank 0."""
    ranked = explode_neighbours(
        neighbour_lists(clustered, seeds, n),
        "seed_show_id",
        "cluster_id",
        keep_unanswered=True,
    )
    return ranked.select(
        "seed_show_id", "rank", "cluster_id", "show_id", "name", "similarity"
    )


def affected_seeds(
    stored: DataFrame, clustered: Features, changed_ids: KeySet, n: int = RESULT_LIMIT
) -> DataFrame:
    """Return the ``show_id`` of each seed whose ``stored`` recommendations may be stale given ``changed_ids``.

    These are the changed shows, seeds that recommend a changed show, and seeds for which a changed show now
    ties or beats the similarity at rank ``n`` (or can fill an incomplete list). Only the last group requires
    a neighbour search, and it runs against the changed shows only.
    """
    directly_affected = KeySet.of(
        changed_ids.keys.union(changed_ids.select(stored).select("seed_show_id"))
    )
    changed_candidates = clustered.with_rows(
        materialize(_filter_candidates(changed_ids.select(clustered.rows)))
    )
    affected_cluster_ids = [
        row.cluster_id
        for row in changed_candidates.rows.select("cluster_id").distinct().collect()
    ]
    remaining_seeds = directly_affected.exclude(
        clustered.rows.filter(F.col("cluster_id").isin(affected_cluster_ids))
    )
    nearest_changed = explode_neighbours(
        neighbour_lists(changed_candidates, remaining_seeds, 1), "seed_show_id"
    )
    thresholds = stored.filter(F.col("rank") == n).selectExpr(
        "seed_show_id", "similarity AS floor"
    )
    indirectly_affected = nearest_changed.join(
        thresholds, "seed_show_id", "left"
    ).filter("floor IS NULL OR similarity >= floor")
    return directly_affected.keys.union(indirectly_affected.select("seed_show_id"))


def look_up_requests(
    requests: DataFrame, clustered: Features, stored: DataFrame
) -> DataFrame:
    """Join each 'title' request to its seed's ``stored`` recommendations. Unmatched requests get one row with rank 0.

    Neither stored table is shuffled as long as the number of requests is small.
    """
    title_requests = _title_requests(requests)
    matching_shows = KeySet.of(title_requests.selectExpr("title AS name")).select(
        clustered.rows
    )
    seeds = materialize(
        matching_shows.groupBy("name")
        .agg(F.min("show_id"))
        .toDF("title", "seed_show_id")
    )
    seed_recommendations = stored.join(broadcast_if_small(seeds), "seed_show_id")
    return lookup_join(
        title_requests.distinct(), seed_recommendations, ["title"], "request_id"
    ).fillna(0, "rank")


def scaled_neighbour_lists(
    features: Features, model: ClusterModel, n: int = RESULT_LIMIT
) -> DataFrame:
    """Return every ``title`` with its ``neighbours`` by cosine similarity of the standardized model features.

    Titles with identical vectors share one search, so the cost scales with the small number of distinct vectors.
    """
    feature_columns = model.space.columns
    cluster_id = model.nearest(features)["cluster_id"]
    queries = (
        features.rows.select(*feature_columns)
        .distinct()
        .withColumn("group", cluster_id)
    )
    neighbour_join = NeighbourJoin(model.space, Ranking(n + 1, SCALED_DECIMALS))
    neighbours = neighbour_join.run(
        queries,
        feature_columns,
        _filter_candidates(features.rows).withColumn("group", cluster_id),
    )
    titles = first_row_per_key(features.rows, ["name"], ["show_id"]).selectExpr(
        "name AS title", *feature_columns
    )
    return _exclude_seed_title(
        lookup_join(titles, neighbours, feature_columns, "title"), n
    )


def explode_neighbours(
    neighbours: DataFrame, *keep: str, keep_unanswered: bool = False
) -> DataFrame:
    """Explode to one row per neighbour, with the ``keep`` columns, ``rank``, ``show_id``, ``name`` and ``similarity``."""
    return explode_with_rank(
        neighbours, "neighbours", *keep, keep_empty=keep_unanswered
    )


def answer_requests(requests: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Join each 'title' request to its seed and ranked neighbours. Requests without results get one row with rank 0."""
    joined = lookup_join(
        _title_requests(requests).distinct(), neighbours, ["title"], "request_id"
    )
    ranked = explode_neighbours(
        joined, "request_id", "seed_show_id", keep_unanswered=True
    )
    return ranked.select(
        "request_id", "rank", "seed_show_id", "show_id", "name", "similarity"
    )


def with_details(answers: DataFrame, details: DataFrame) -> DataFrame:
    """Enrich request results with catalog columns, which are null for shows missing from the catalog."""
    enriched = lookup_join(materialize(answers), details, ["show_id"], "request_id")
    return enriched.select(*answers.columns, *details.drop("show_id").columns)


def compute_coverage(clustered: Features, neighbours: DataFrame) -> DataFrame:
    """Compute each candidate's recommendation count and best rank in ``neighbours``."""
    per_show = explode_neighbours(neighbours).groupBy("show_id")
    recommendation_stats = per_show.agg(
        F.count("*").alias("times_recommended"), F.min("rank").alias("best_rank")
    )
    shows = _filter_candidates(clustered.rows).select("show_id", "cluster_id")
    return shows.join(recommendation_stats, "show_id", "left").fillna(
        0, "times_recommended"
    )


def evaluate_quality(clustered: Features, seeds: DataFrame) -> DataFrame:
    """Per cluster, compute recall against a full-catalog search and count recommendations sharing a genre with the seed."""
    seeds = materialize(seeds)

    def find_neighbour_ids(column: str, within_cluster: bool) -> DataFrame:
        neighbours = neighbour_lists(clustered, seeds, within_cluster=within_cluster)
        return materialize(
            neighbours.selectExpr("seed_show_id", f"neighbours.show_id AS {column}")
        )

    searches = [
        partial(find_neighbour_ids, "offered", within_cluster=True),
        partial(find_neighbour_ids, "nearest", within_cluster=False),
    ]
    cluster_neighbours, global_neighbours = run_concurrently(
        seeds.sparkSession, searches
    )
    seed_attributes = seeds.selectExpr(
        "show_id AS seed_show_id", "cluster_id", "genre_flags AS seed_flags"
    )
    seed_recommendations = seed_attributes.join(cluster_neighbours, "seed_show_id")
    counts = (
        seed_recommendations.join(global_neighbours, "seed_show_id")
        .groupBy("cluster_id")
        .agg(
            F.expr("count(*) AS seed_count"),
            F.expr("sum(size(offered)) AS recommended_count"),
            F.expr("sum(size(nearest)) AS nearest_count"),
            F.expr("sum(size(array_intersect(offered, nearest))) AS kept_count"),
        )
    )
    # Pre-aggregate before the join to avoid skew from shows recommended for many seeds.
    recommendation_counts = (
        seed_recommendations.withColumn("show_id", F.explode("offered"))
        .groupBy("show_id", "seed_flags")
        .count()
    )
    shared_genre_counts = (
        recommendation_counts.join(clustered.rows, "show_id")
        .filter(has_common_genre("seed_flags", "genre_flags"))
        .groupBy("cluster_id")
        .agg(F.sum("count").alias("shared"))
    )
    return counts.join(shared_genre_counts, "cluster_id", "left").selectExpr(
        "cluster_id",
        "seed_count",
        "recommended_count",
        "coalesce(shared, 0) AS shared_genre_count",
        "nearest_count",
        "kept_count",
        "try_divide(kept_count, nearest_count) AS recall",
    )


def _filter_candidates(shows: DataFrame) -> DataFrame:
    return shows.filter(f"vote_count >= {MIN_VOTES}")


def _title_requests(requests: DataFrame) -> DataFrame:
    return requests.filter("tab = 'title'").select("request_id", "title")


def _scored(features: Features, is_seed: Column) -> tuple[Row | None, DataFrame]:
    """Return the first show matching ``is_seed``, and all shows with their similarity to it as a column expression."""
    shows = features.rows
    space = features.space(SIMILARITY_NUMERIC_COLUMNS)
    seed = shows.filter(is_seed).orderBy("show_id").first()
    if seed is None:
        return None, shows.filter("false").selectExpr(
            "*", "bigint(NULL) AS seed_show_id", "double(NULL) AS similarity"
        )
    score_columns = {
        "seed_show_id": F.lit(seed.show_id).cast("bigint"),
        "similarity": space.cosine_to(seed.asDict()),
    }
    return seed, shows.withColumns(score_columns)


def _exclude_seed_title(neighbours: DataFrame, n: int) -> DataFrame:
    """Remove the seed's own title and keep the top ``n`` neighbours. Callers fetch ``n + 1`` to allow for this."""
    return neighbours.withColumn(
        "neighbours",
        F.expr(f"slice(filter(neighbours, other -> other.name != title), 1, {n:d})"),
    )
