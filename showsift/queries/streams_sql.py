"""DuckDB reference SQL for the final output of the streaming queries, computed over the complete logs."""

from showsift.queries import clustering_sql
from showsift.queries.cleaning_sql import FIRST_AIR_DATES, SHOW_SUMMARIES
from showsift.queries.search_sql import SEARCH_ANSWERS, SEARCH_CATALOG, TOP_BY_GENRE
from showsift.queries.similarity_sql import TITLE_ANSWERS
from showsift.queries.updates_sql import (
    DATED_RECORDS,
    PARSED_RECORDS,
    UPSERTED_VOTES,
    with_tables,
)

DAILY_RECORD_COUNTS = f"""
SELECT exported_at::DATE AS export_day, verdict, count(*) AS record_count, count(DISTINCT show_id) AS show_count
FROM ({DATED_RECORDS}) GROUP BY ALL
"""

PREMIERE_DECADES = f"""
SELECT decade, count(*) AS show_count, min(first_air_date) AS earliest_premiere, max(first_air_date) AS latest_premiere
FROM ({FIRST_AIR_DATES}) WHERE decade BETWEEN 1900 AND 2020 GROUP BY decade
"""

CURRENT_TOP_BY_GENRE = f"SELECT * EXCLUDE (genres) FROM ({with_tables(TOP_BY_GENRE, show_votes=UPSERTED_VOTES)})"

REQUEST_ANSWERS = f"""
SELECT request_id, coalesce(rank, 0) AS rank, tab, show_id, name
FROM (SELECT DISTINCT request_id, tab FROM app_requests)
LEFT JOIN (SELECT request_id, rank, show_id, name FROM ({TITLE_ANSWERS})
           UNION ALL SELECT request_id, rank, show_id, name FROM ({SEARCH_ANSWERS})) USING (request_id)
"""

UNANSWERED_COUNTS = f"""
WITH asked AS (SELECT DISTINCT *, requested_at::DATE AS request_day FROM app_requests),
furthest AS (
    SELECT request_id, max(CASE
        WHEN vote_count < if(tab = 'genre', 10, coalesce(votes_min, 10)) THEN 1
        WHEN tab = 'genre' THEN if(genre <> '' AND contains(genres, genre), 6, 2)
        WHEN coalesce(genre, '') NOT IN ('', 'Tous') AND NOT contains(genres, genre) THEN 2
        WHEN coalesce(asked.decade, '') NOT IN ('', 'Toutes', coalesce(entry.decade::VARCHAR, '')) THEN 3
        WHEN note_min <> 0 AND (vote_average >= note_min) IS NOT TRUE THEN 4
        WHEN seasons_min IS NOT NULL AND seasons_max IS NOT NULL
             AND (number_of_seasons BETWEEN seasons_min AND seasons_max) IS NOT TRUE THEN 5
        ELSE 6 END) AS step
    FROM asked, ({SEARCH_CATALOG}) AS entry WHERE tab IN ('search', 'genre') GROUP BY request_id),
judged AS (
    SELECT request_day, tab, count(*) OVER (PARTITION BY request_day, tab) AS tab_request_count,
           CASE WHEN tab IN ('search', 'genre')
                    THEN ['votes', 'genre', 'decade', 'rating', 'seasons'][coalesce(step, 1)]
                WHEN tab <> 'title' THEN 'unknown_tab'
                WHEN rank = 0 THEN if(seed_show_id IS NULL, 'unknown_title', 'no_candidates') END AS cause
    FROM asked LEFT JOIN furthest USING (request_id)
    LEFT JOIN (FROM ({TITLE_ANSWERS}) WHERE rank = 0) USING (request_id))
SELECT request_day, tab, cause, count(*) AS unanswered_count, tab_request_count
FROM judged WHERE cause IS NOT NULL GROUP BY ALL
"""

# Substitute feed_id for show_id in every table so that each record is cleaned as a separate show.
_RECORD_SUMMARIES = with_tables(
    SHOW_SUMMARIES,
    shows="SELECT * REPLACE (feed_id AS show_id) FROM records",
    **{
        table: f"SELECT detail.* REPLACE (feed_id AS show_id) FROM {table} AS detail JOIN records USING (show_id)"
        for table in ("show_votes", "genres", "air_dates")
    },
)

RECORD_VECTORS = f"""
WITH records AS (FROM ({PARSED_RECORDS}) WHERE verdict = 'ok')
SELECT feed_id, vector, records.show_id
FROM ({clustering_sql.vectors(clustering_sql.features(_RECORD_SUMMARIES))}) AS encoded
JOIN records ON encoded.show_id = feed_id
"""

RECORD_CLUSTERS = f"""
WITH arrivals AS ({RECORD_VECTORS}), saved AS ({clustering_sql.REPEATABLE_CENTRES})
SELECT feed_id, show_id, cluster_id, squared_distance FROM ({clustering_sql.nearest("arrivals", "saved")})
"""
