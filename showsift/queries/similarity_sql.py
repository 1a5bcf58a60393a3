"""DuckDB reference SQL for the similarity queries, using brute-force comparison of seeds and candidates."""

from showsift.queries.clustering_sql import CLUSTERED_VECTORS, FLAG_LIST, SHOW_FEATURES
from showsift.queries.search_sql import SEARCH_CATALOG, top_five

_PROFILE = f"""[popularity, vote_quality, vote_count, decade, serie_length, popularity_cat, content_density]
    || {FLAG_LIST}::DOUBLE[] AS profile"""

_PROFILES = f"SELECT *, {_PROFILE} FROM ({SHOW_FEATURES})"
_CLUSTERED = f"FROM ({_PROFILES}) JOIN ({CLUSTERED_VECTORS}) USING (show_id)"

_ALL_SEEDS = "FROM modelled QUALIFY show_id = min(show_id) OVER (PARTITION BY name)"
_REQUESTED_SEEDS = f"FROM ({_ALL_SEEDS}) WHERE name IN (SELECT title FROM app_requests WHERE tab = 'title')"
_SAME_CLUSTER = "other.cluster_id = seed.cluster_id"


def _cosine(column: str) -> str:
    def dot(left: str, right: str) -> str:
        return f"list_dot_product({left}.{column}, {right}.{column})"

    norm_product = f"sqrt({dot('seed', 'seed')}) * sqrt({dot('other', 'other')})"
    return f"coalesce({dot('seed', 'other')} / nullif({norm_product}, 0), 0)"


def _neighbours(
    seeds_sql: str, join_condition: str, similarity_expr: str = _cosine("profile")
) -> str:
    pairs_sql = f"""
    SELECT seed.name AS title, seed.show_id AS seed_show_id, other.show_id, other.name, {similarity_expr} AS similarity
    FROM ({seeds_sql}) AS seed JOIN modelled AS other ON {join_condition} AND other.name <> seed.name AND other.vote_count >= 10
    """
    return top_five(pairs_sql, "seed_show_id", "similarity DESC, show_id")


def recommendations(clustered: str) -> str:
    """Build the recommendations SQL for every show in ``clustered``, a query of features with a ``cluster_id``."""
    return f"""
    WITH modelled AS (SELECT *, {_PROFILE} FROM ({clustered}))
    SELECT seed_show_id, coalesce(rank, 0) AS rank, cluster_id, show_id, name, similarity
    FROM (SELECT show_id AS seed_show_id, cluster_id FROM modelled)
    LEFT JOIN ({_neighbours("FROM modelled", _SAME_CLUSTER)}) USING (seed_show_id)
    """


COSINE_SCORES = f"""
WITH modelled AS ({_PROFILES})
SELECT other.show_id, seed.show_id AS seed_show_id, {_cosine("profile")} AS similarity
FROM modelled AS other, (FROM modelled ORDER BY vote_count DESC, show_id LIMIT 1) AS seed
"""

TITLE_ANSWERS = f"""
WITH modelled AS ({_CLUSTERED})
SELECT request_id, coalesce(rank, 0) AS rank, seed_show_id, show_id, name, similarity, genres, vote_average
FROM (SELECT DISTINCT request_id, title FROM app_requests WHERE tab = 'title')
LEFT JOIN (SELECT name AS title, show_id AS seed_show_id FROM ({_ALL_SEEDS})) USING (title)
LEFT JOIN ({_neighbours(_REQUESTED_SEEDS, _SAME_CLUSTER)}) USING (seed_show_id)
LEFT JOIN (SELECT show_id, genres, vote_average FROM ({SEARCH_CATALOG})) USING (show_id)
"""

SIMILAR_SHOWS_SCALED = f"""
WITH modelled AS ({_CLUSTERED})
SELECT title, rank, show_id, name, similarity
FROM ({_neighbours(_ALL_SEEDS, _SAME_CLUSTER, f"round({_cosine('vector')}, 9)")})
"""

SIMILAR_SHOWS_UNCLUSTERED = f"""
WITH modelled AS ({_PROFILES})
SELECT title, rank, show_id, name, similarity FROM ({_neighbours(_REQUESTED_SEEDS, "true")})
"""

RECOMMENDATION_QUALITY = f"""
WITH modelled AS ({_CLUSTERED}),
offered AS ({_neighbours(_REQUESTED_SEEDS, _SAME_CLUSTER)}),
truly_nearest AS ({_neighbours(_REQUESTED_SEEDS, "true")}),
per_seed AS (
    SELECT cluster_id,
           (SELECT count(*) FROM offered WHERE seed_show_id = seed.show_id) AS recommended,
           (SELECT count(*) FROM offered JOIN modelled AS other USING (show_id)
            WHERE seed_show_id = seed.show_id AND list_dot_product(seed.profile[8:], other.profile[8:]) > 0) AS shared,
           (SELECT count(*) FROM truly_nearest WHERE seed_show_id = seed.show_id) AS closest,
           (SELECT count(*) FROM truly_nearest JOIN offered USING (seed_show_id, show_id)
            WHERE seed_show_id = seed.show_id) AS kept
    FROM ({_REQUESTED_SEEDS}) AS seed)
SELECT cluster_id, count(*) AS seed_count, sum(recommended)::BIGINT AS recommended_count,
       sum(shared)::BIGINT AS shared_genre_count, sum(closest)::BIGINT AS nearest_count,
       sum(kept)::BIGINT AS kept_count, sum(kept) / nullif(sum(closest), 0) AS recall
FROM per_seed GROUP BY cluster_id
"""

RECOMMENDATION_COVERAGE = f"""
WITH modelled AS ({_CLUSTERED})
SELECT show_id, cluster_id, count(rank) AS times_recommended, min(rank) AS best_rank
FROM modelled LEFT JOIN ({_neighbours(_ALL_SEEDS, _SAME_CLUSTER)}) USING (show_id)
WHERE vote_count >= 10 GROUP BY show_id, cluster_id
"""
