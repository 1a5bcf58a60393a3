"""Reference DuckDB SQL for the profiling queries, defined over the source tables."""

from showsift.queries.cleaning_sql import (
    CLEAN_SHOWS,
    DEDUP_SHOWS,
    ELIGIBILITY_REPORT,
    SHOW_SUMMARIES,
)

NULL_PROFILE = """
SELECT column_name, null_count, (SELECT count(*) FROM shows) AS row_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shows) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
"""

STAGE_ROW_COUNTS = f"""
WITH clean AS ({CLEAN_SHOWS}), verdicts AS ({ELIGIBILITY_REPORT})
SELECT 'raw' AS stage, count(*) AS row_count FROM shows
UNION ALL SELECT 'distinct_ids', count(*) FROM (SELECT DISTINCT show_id FROM shows)
UNION ALL SELECT 'complete', count(*) FROM ({DEDUP_SHOWS})
UNION ALL SELECT 'joined', count(*) FROM clean
UNION ALL SELECT 'per_show', count(DISTINCT show_id) FROM clean
UNION ALL SELECT 'eligible', count(*) FROM verdicts WHERE model_verdict = 'ok'
UNION ALL SELECT 'catalog', count(*) FROM verdicts WHERE catalog_verdict = 'ok'
"""

NUMERIC_SUMMARY = (
    f"WITH row_grain AS ({CLEAN_SHOWS}), show_grain AS ({SHOW_SUMMARIES})"
    + " UNION ALL ".join(
        f"""
    SELECT '{grain}' AS grain, '{column}' AS column_name, count({column}) AS value_count, avg({column}) AS mean,
           stddev_samp({column}) AS stddev, min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value
    FROM {grain}_grain
    """
        for grain in ("row", "show")
        for column in "popularity number_of_seasons number_of_episodes episode_run_time vote_average vote_count".split()
    )
)

MOST_POPULAR = f"""
WITH ordered AS (
    SELECT row_number() OVER (ORDER BY popularity DESC, show_id, genre_name, network_name) AS place,
           show_id, name, popularity, genre_name, network_name
    FROM ({CLEAN_SHOWS}))
SELECT grain, row_number() OVER (PARTITION BY grain ORDER BY place)::INT AS rank, * EXCLUDE (grain, place)
FROM (SELECT 'row' AS grain, * FROM ordered
      UNION ALL SELECT 'show', * FROM ordered QUALIFY place = min(place) OVER (PARTITION BY show_id))
QUALIFY rank <= 10
"""


def _distribution(column: str, order_by: str) -> str:
    return f"""
    SELECT *, row_number() OVER (ORDER BY {order_by})::INT AS position
    FROM (SELECT {column}, count(*) AS row_count, count(DISTINCT show_id) AS show_count
          FROM ({CLEAN_SHOWS}) GROUP BY {column})
    """


GENRE_DISTRIBUTION = _distribution("genre_name", "row_count DESC, genre_name")
NETWORK_DISTRIBUTION = _distribution("network_name", "row_count DESC, network_name")
STATUS_DISTRIBUTION = _distribution("status_name", "row_count DESC, status_name")
DECADE_DISTRIBUTION = _distribution("decade", "decade NULLS FIRST")

JOIN_FANOUT = f"""
SELECT vote_rows, genre_links, network_links, count(DISTINCT show_id) AS show_count, count(*) AS clean_rows
FROM (SELECT show_id,
             (SELECT count(*) FROM show_votes WHERE show_id = clean.show_id) AS vote_rows,
             (SELECT count(*) FROM genres WHERE show_id = clean.show_id) AS genre_links,
             (SELECT count(*) FROM networks WHERE show_id = clean.show_id) AS network_links
      FROM ({CLEAN_SHOWS}) AS clean)
GROUP BY ALL
"""

AIRINGS_BY_GENRE_DECADE = f"""
SELECT genre, (year(date) // 10 * 10)::INT AS decade, count(*) AS airing_count,
       count(DISTINCT (show_id, date)) AS show_days, count(DISTINCT show_id) AS show_count
FROM air_dates
JOIN (SELECT show_id, unnest(if(len(genre_names) > 0, genre_names, ['Non renseigné'])) AS genre
      FROM ({SHOW_SUMMARIES})) USING (show_id)
WHERE year(date) BETWEEN 1900 AND 2029
GROUP BY ALL
"""
