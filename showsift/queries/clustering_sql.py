"""Reference DuckDB SQL for the feature and deterministic clustering queries, defined over the source tables."""

from showsift.queries.cleaning_sql import SHOW_SUMMARIES

VOCABULARY = f"""
SELECT coalesce(list(DISTINCT genre ORDER BY genre), []) AS vocabulary
FROM (SELECT unnest(genre_names) AS genre FROM ({SHOW_SUMMARIES}))
"""


def features(summaries_sql: str) -> str:
    """Return SQL that derives features from show summaries, using the source tables' genre vocabulary."""
    return f"""
    SELECT show_id, name, popularity,
           coalesce(vote_average, 0) * (vote_count / (vote_count::DOUBLE + 100)) AS vote_quality, vote_count,
           coalesce(decade, 0) AS decade,
           CASE WHEN seasons = 1 THEN 1 WHEN seasons <= 3 THEN 2 WHEN seasons <= 7 THEN 3 ELSE 4 END AS serie_length,
           1 + (popularity >= 50)::INT + (popularity >= 200)::INT AS popularity_cat,
           if(seasons > 0, coalesce(number_of_episodes, 0) / seasons, 0) AS content_density,
           coalesce(array_to_string([list_contains(genre_names, genre)::INT FOR genre IN vocabulary], ''), '')
               AS genre_flags
    FROM (SELECT *, coalesce(number_of_seasons, 0) AS seasons FROM ({summaries_sql})), ({VOCABULARY})
    WHERE coalesce(episode_run_time, 0) BETWEEN 0 AND 179 AND vote_count > 0 AND coalesce(adult, 0) = 0
    """


def _raw_values(features_sql: str) -> str:
    return f"""
    SELECT show_id,
           unnest(['decade', 'serie_length', 'popularity_cat'] || ['genre:' || g FOR g IN vocabulary]) AS feature,
           unnest([decade, serie_length, popularity_cat] || {FLAG_LIST})::DOUBLE AS raw_value
    FROM ({features_sql}), ({VOCABULARY})
    """


def _scaled_values(features_sql: str) -> str:
    return f"""
    SELECT show_id, feature, raw_value, if(stddev = 0, 0, (raw_value - mean) / stddev) AS scaled_value
    FROM ({_raw_values(features_sql)}) JOIN ({FEATURE_SCALING_STATS}) USING (feature)
    """


def vectors(features_sql: str) -> str:
    """Return SQL that assembles feature vectors, standardized with the source tables' scaling statistics."""
    return f"SELECT show_id, list(scaled_value ORDER BY feature) AS vector FROM ({_scaled_values(features_sql)}) GROUP BY 1"


def nearest(points_table: str, centroids_table: str) -> str:
    """Return SQL that assigns each vector to its nearest centroid, given a one-row table with a ``centres`` list."""
    return f"""
    SELECT *, (list_position([gap <= least_gap + 1e-9 FOR gap IN gaps], true) - 1)::INT AS cluster_id,
           if(gaps[cluster_id + 1] < 1e-9, 0, gaps[cluster_id + 1]) AS squared_distance
    FROM (SELECT *, [list_distance(vector, centre) ** 2 FOR centre IN centres] AS gaps, list_min(gaps) AS least_gap
          FROM {points_table}, {centroids_table})
    """


def final_centres(features_sql: str, initial_centroids_sql: str) -> str:
    """Return SQL for the centroids after 20 iterations of Lloyd's algorithm from ``initial_centroids_sql``."""
    return f"""
    WITH RECURSIVE points AS MATERIALIZED (SELECT vector, count(*) AS weight FROM ({vectors(features_sql)}) GROUP BY vector),
    fit(step, centres) AS (
        SELECT 0, centres FROM ({initial_centroids_sql})
        UNION ALL
        SELECT step + 1, [coalesce(means[i - 1], centres[i]) FOR i IN generate_series(1, len(centres))]
        FROM (SELECT step, centres, map(list(cluster_id::BIGINT), list(mean)) AS means
              FROM (SELECT step, centres, cluster_id,
                           [list_sum([m.vector[i] * m.weight FOR m IN members]) / size
                            FOR i IN generate_series(1, len(centres[1]))] AS mean
                    FROM (SELECT step, centres, cluster_id, sum(weight) AS size,
                                 list({{'vector': vector, 'weight': weight}}) AS members
                          FROM ({nearest("points", "fit")}) WHERE step < 20 GROUP BY step, centres, cluster_id))
              GROUP BY step, centres))
    SELECT centres FROM fit WHERE step = 20
    """


def _group_scores(labelled_sql: str) -> str:
    """Return SQL for per-show cost and silhouette over all distinct vector pairs. Requires ``vector`` and ``label``."""
    return f"""
    WITH points AS (SELECT row_number() OVER () AS point, vector, label, count(*) AS weight
                    FROM ({labelled_sql}) GROUP BY vector, label),
    gaps AS (SELECT own.point, own.label, own.weight, own.label = other.label AS inside, sum(other.weight) AS size,
                    sum(other.weight * list_distance(own.vector, other.vector) ** 2) AS total
             FROM points AS own, points AS other GROUP BY own.point, own.label, own.weight, other.label)
    SELECT label, weight, cost,
           CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0 ELSE (b - a) / greatest(a, b) END AS score
    FROM (SELECT label, weight, min(total / size / 2) FILTER (inside) AS cost,
                 min(total / nullif(size - 1, 0)) FILTER (inside) AS a, min(total / size) FILTER (NOT inside) AS b
          FROM gaps GROUP BY point, label, weight)
    """


FLAG_LIST = "[genre_flags[i]::INT FOR i IN generate_series(1, len(genre_flags))]"

SHOW_FEATURES = features(SHOW_SUMMARIES)

FEATURE_SCALING_STATS = f"""
SELECT feature, count(*) AS show_count, avg(raw_value) AS mean,
       if(min(raw_value) = max(raw_value), 0, stddev_samp(raw_value)) AS stddev
FROM ({_raw_values(SHOW_FEATURES)}) GROUP BY feature
"""

SCALED_FEATURES = _scaled_values(SHOW_FEATURES)

_COMMONEST_VECTORS = f"""
SELECT list(vector ORDER BY weight DESC, first_show)[:15] AS centres
FROM (SELECT vector, count(*) AS weight, min(show_id) AS first_show FROM ({vectors(SHOW_FEATURES)}) GROUP BY vector)
"""
REPEATABLE_CENTRES = final_centres(SHOW_FEATURES, _COMMONEST_VECTORS)

CLUSTERED_VECTORS = f"""
SELECT show_id, cluster_id, squared_distance, vector
FROM ({nearest(f"({vectors(SHOW_FEATURES)})", f"({REPEATABLE_CENTRES})")})
"""
REPEATABLE_CLUSTERS = f"SELECT * EXCLUDE (vector) FROM ({CLUSTERED_VECTORS})"

CLUSTER_QUALITY = f"""
SELECT coalesce(label, -1) AS cluster_id, sum(weight)::BIGINT AS show_count, sum(weight * cost) AS cost,
       sum(weight * score) / sum(weight) AS silhouette
FROM ({_group_scores(f"SELECT vector, cluster_id AS label FROM ({CLUSTERED_VECTORS})")})
GROUP BY ROLLUP (label)
"""

LABEL_SILHOUETTES = (
    f"WITH labelled AS (FROM ({vectors(SHOW_FEATURES)}) JOIN ({SHOW_SUMMARIES}) USING (show_id))"
    + (" UNION ALL ".join(f"""
        SELECT '{column}' AS grouped_by, count(*)::INT AS group_count, min(size)::BIGINT AS min_size,
               max(size)::BIGINT AS max_size, sum(cost) AS cost, sum(score) / sum(size) AS silhouette
        FROM (SELECT sum(weight) AS size, sum(weight * cost) AS cost, sum(weight * score) AS score
              FROM ({_group_scores(f"SELECT vector, dense_rank() OVER (ORDER BY {column}) AS label FROM labelled")})
              GROUP BY label)
        """ for column in ("type_name", "status_name", "decade")))
)

CLUSTER_PROFILES = f"""
SELECT cluster_id, feature, count(*) AS show_count, avg(raw_value) AS cluster_mean, mean AS overall_mean,
       avg(raw_value) / nullif(mean, 0) AS lift
FROM ({_raw_values(SHOW_FEATURES)}) JOIN ({REPEATABLE_CLUSTERS}) USING (show_id)
JOIN ({FEATURE_SCALING_STATS}) USING (feature)
GROUP BY cluster_id, feature, mean
"""
