"""DuckDB reference SQL for the update queries, fully recomputed from the merged tables."""

from showsift.queries import clustering_sql, similarity_sql
from showsift.queries.cleaning_sql import CLEAN_SHOWS, DEDUP_SHOWS, SHOW_SUMMARIES
from showsift.queries.clustering_sql import (
    REPEATABLE_CENTRES,
    REPEATABLE_CLUSTERS,
    SHOW_FEATURES,
)
from showsift.queries.search_sql import (
    DECADE_FACET,
    GENRE_FACET,
    SEARCH_ANSWERS,
    SEARCH_CATALOG,
)

_COLUMNS = """show_id name popularity number_of_seasons number_of_episodes eposide_run_time adult status_id type_id
    overview""".split()
_RECORD_PATTERN = ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * len(_COLUMNS))


def _parse_number_sql(column: str, sql_type: str) -> str:
    number_pattern = (
        r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if sql_type == "DOUBLE"
        else "[0-9]+"
    )
    cast_expr = f"try_cast(trim({column}) AS {sql_type})"
    is_valid = f"regexp_full_match({column}, ' *[+-]?{number_pattern} *') AND isfinite({cast_expr})"
    return f"CASE WHEN {is_valid} THEN {cast_expr} END AS {column}"


def with_tables(query: str, **tables: str) -> str:
    """Wrap ``query`` in CTEs that override the named source tables with the given subqueries."""
    outer_ctes = ", ".join(
        f"other_{name} AS ({subquery})" for name, subquery in tables.items()
    )
    inner_ctes = ", ".join(f"{name} AS (FROM other_{name})" for name in tables)
    return f"WITH {outer_ctes} FROM (WITH {inner_ctes} FROM ({query}))"


PARSED_RECORDS = f"""
WITH split AS (
    SELECT DISTINCT feed_id, coalesce(regexp_full_match(csv_record, '{_RECORD_PATTERN}'), false) AS well_formed,
           unnest(regexp_extract(coalesce(csv_record, ''), '^{_RECORD_PATTERN}$', {_COLUMNS}))
    FROM show_feed),
texts AS (
    SELECT feed_id, well_formed,
           nullif(replace(regexp_replace(COLUMNS({_COLUMNS}), '(?s)^"(.*)"$', '\\1'), '""', '"'), '')
    FROM split),
typed AS (
    SELECT feed_id, well_formed, {_parse_number_sql("show_id", "BIGINT")}, name, {_parse_number_sql("popularity", "DOUBLE")},
           {", ".join(_parse_number_sql(column, "INT") for column in _COLUMNS[3:7])},
           {_parse_number_sql("status_id", "BIGINT")}, {_parse_number_sql("type_id", "BIGINT")}, overview
    FROM texts)
SELECT feed_id,
       CASE WHEN NOT well_formed THEN 'malformed' WHEN show_id IS NULL THEN 'no_id' WHEN name IS NULL THEN 'no_name'
            WHEN popularity IS NULL THEN 'no_popularity' ELSE 'ok' END AS verdict,
       * EXCLUDE (feed_id, well_formed)
FROM typed
"""

DATED_RECORDS = f"FROM ({PARSED_RECORDS}) JOIN (SELECT DISTINCT feed_id, exported_at FROM show_feed) USING (feed_id)"

UPSERTED_SHOWS = f"""
WITH first_load AS ({DEDUP_SHOWS}),
winners AS (
    FROM ({DATED_RECORDS}) WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY exported_at DESC, feed_id DESC) = 1)
SELECT * EXCLUDE (copies), NULL::BIGINT AS feed_id, 'kept' AS outcome FROM first_load ANTI JOIN winners USING (show_id)
UNION ALL
SELECT {", ".join(_COLUMNS[:-1])}, feed_id, if(show_id IN (SELECT show_id FROM first_load), 'updated', 'inserted')
FROM winners
"""

UPSERTED_VOTES = """
WITH winners AS (
    SELECT show_id, vote_count, vote_average, update_id FROM vote_updates
    WHERE show_id IS NOT NULL AND vote_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY counted_at DESC, update_id DESC) = 1)
SELECT * REPLACE (CASE WHEN NOT isnan(vote_average) THEN vote_average END AS vote_average)
FROM (FROM winners UNION ALL SELECT *, NULL FROM show_votes ANTI JOIN winners USING (show_id) WHERE show_id IS NOT NULL)
"""


def _with_upserted_tables(query: str) -> str:
    return with_tables(
        query,
        shows=f"SELECT *, NULL AS overview FROM ({UPSERTED_SHOWS})",
        show_votes=UPSERTED_VOTES,
    )


REFRESHED_CLEAN_SHOWS = _with_upserted_tables(CLEAN_SHOWS)

CATALOG_CHANGES = f"""
WITH earlier AS (SELECT * EXCLUDE (network) FROM ({SEARCH_CATALOG})),
later AS (SELECT * EXCLUDE (network) FROM ({_with_upserted_tables(SEARCH_CATALOG)}))
SELECT coalesce(later.show_id, earlier.show_id) AS show_id,
       CASE WHEN earlier.name IS NULL THEN 'added' WHEN later.name IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(later.name, earlier.name) AS name,
       earlier.vote_count AS old_vote_count, later.vote_count AS new_vote_count,
       earlier.vote_quality AS old_vote_quality, later.vote_quality AS new_vote_quality
FROM earlier FULL JOIN later ON earlier.show_id = later.show_id
WHERE earlier IS DISTINCT FROM later
"""

_REFRESHED_FEATURES = clustering_sql.features(_with_upserted_tables(SHOW_SUMMARIES))
_REFRESHED_VECTORS = f"({clustering_sql.vectors('FROM refreshed')})"

NEW_SHOW_CLUSTERS = f"""
WITH refreshed AS ({_REFRESHED_FEATURES})
SELECT show_id, cluster_id, squared_distance
FROM ({clustering_sql.nearest(_REFRESHED_VECTORS, f"({REPEATABLE_CENTRES})")})
ANTI JOIN ({SHOW_FEATURES}) USING (show_id)
"""

CLUSTER_MOVES = f"""
WITH refreshed AS ({_REFRESHED_FEATURES}), saved AS ({REPEATABLE_CENTRES}),
retrained AS ({clustering_sql.final_centres("FROM refreshed", "FROM saved")})
SELECT show_id, old_cluster_id, cluster_id, coalesce(old_cluster_id <> cluster_id, false) AS moved
FROM (SELECT show_id, cluster_id AS old_cluster_id FROM ({REPEATABLE_CLUSTERS}))
FULL JOIN ({clustering_sql.nearest(_REFRESHED_VECTORS, "retrained")}) USING (show_id)
"""

_REFRESHED_CLUSTERS = f"""
WITH refreshed AS ({_REFRESHED_FEATURES})
SELECT refreshed.*, cluster_id
FROM refreshed JOIN ({clustering_sql.nearest(_REFRESHED_VECTORS, f"({REPEATABLE_CENTRES})")}) USING (show_id)
"""

REFRESHED_RECOMMENDATIONS = similarity_sql.recommendations(_REFRESHED_CLUSTERS)

SERVED_ANSWERS = f"""
WITH placed AS ({_REFRESHED_CLUSTERS}), asked AS (SELECT DISTINCT * FROM app_requests)
SELECT request_id, coalesce(rank, 0) AS rank, 'recommendations' AS source, show_id, name
FROM asked LEFT JOIN (SELECT name AS title, min(show_id) AS seed_show_id FROM placed GROUP BY name) USING (title)
LEFT JOIN ({similarity_sql.recommendations("FROM placed")}) USING (seed_show_id)
WHERE tab = 'title'
UNION ALL
SELECT request_id, rank,
       if(tab = 'search' AND note_min = 6 AND coalesce(votes_min, 10) = 10
          AND (coalesce(genre, '') IN ('', 'Tous') OR genre IN (SELECT genre FROM ({_with_upserted_tables(GENRE_FACET)})))
          AND (coalesce(decade, '') IN ('', 'Toutes')
               OR decade IN (SELECT decade::VARCHAR FROM ({_with_upserted_tables(DECADE_FACET)})))
          AND coalesce(seasons_min || '-' || seasons_max, '') IN ('', '1-1', '2-3', '4-7', '8-999'),
          'search_grid', 'catalog'),
       show_id, name
FROM ({_with_upserted_tables(SEARCH_ANSWERS)}) JOIN asked USING (request_id)
"""
