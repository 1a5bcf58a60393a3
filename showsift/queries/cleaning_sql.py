"""Reference DuckDB SQL for the cleaning queries, defined over the source tables."""

_RANKED_DUPLICATES = """
SELECT *, count(*) OVER (PARTITION BY show_id) AS copies,
       row_number() OVER (PARTITION BY show_id ORDER BY popularity DESC, name, number_of_seasons,
                          number_of_episodes, eposide_run_time, adult, status_id, type_id) AS place
FROM shows
WHERE show_id IS NOT NULL AND name <> '' AND NOT isnan(popularity)
"""

DEDUP_SHOWS = (
    f"SELECT * EXCLUDE (overview, place) FROM ({_RANKED_DUPLICATES}) WHERE place = 1"
)

FIRST_AIR_DATES = """
SELECT show_id, min(date) AS first_air_date, CAST(floor(year(min(date)) / 10) * 10 AS INT) AS decade,
       coalesce(year(min(date)) BETWEEN 1900 AND 2029, true) AS plausible
FROM air_dates
WHERE is_first = 1 AND show_id IS NOT NULL
GROUP BY show_id
"""

CLEAN_SHOWS = f"""
SELECT show_id, name, popularity, number_of_seasons, number_of_episodes, eposide_run_time AS episode_run_time,
       CASE WHEN NOT isnan(vote_average) THEN vote_average END AS vote_average, vote_count,
       genre_name, network_name, status_name, type_name, first_air_date, adult, decade
FROM ({DEDUP_SHOWS})
LEFT JOIN show_votes USING (show_id)
LEFT JOIN genres USING (show_id)
LEFT JOIN genre_types USING (genre_type_id)
LEFT JOIN networks USING (show_id)
LEFT JOIN network_types USING (network_type_id)
LEFT JOIN status_types USING (status_id)
LEFT JOIN show_types USING (type_id)
LEFT JOIN ({FIRST_AIR_DATES}) USING (show_id)
WHERE coalesce(plausible, true)
"""

# One row per cleaned show, with its most-voted vote row and a sorted list of its genres.
SHOW_SUMMARIES = f"""
WITH clean AS ({CLEAN_SHOWS}),
labels AS (
    SELECT show_id, list_sort(list_distinct(list(genre_name))) AS genre_names, min(network_name) AS network
    FROM clean GROUP BY show_id)
SELECT * EXCLUDE (genre_name, network_name)
FROM clean JOIN labels USING (show_id)
QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY vote_count DESC, vote_average DESC) = 1
"""

REJECTED_SHOWS = f"""
SELECT show_id, name, CASE WHEN NOT isnan(popularity) THEN popularity END AS popularity,
       CASE WHEN show_id IS NULL THEN 'no_id' WHEN coalesce(name, '') = '' THEN 'no_name'
            ELSE 'no_popularity' END AS reason
FROM shows
WHERE show_id IS NULL OR coalesce(name, '') = '' OR coalesce(isnan(popularity), true)
UNION ALL
SELECT show_id, name, popularity, CASE WHEN place > 1 THEN 'duplicate' ELSE 'bad_decade' END
FROM ({_RANKED_DUPLICATES}) LEFT JOIN ({FIRST_AIR_DATES}) USING (show_id)
WHERE place > 1 OR NOT plausible
"""

REPEATED_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table}) - coalesce(sum(size), 0)::BIGINT AS null_key_rows,
           count(*) AS key_count, count(*) FILTER (size > 1) AS repeated_key_count,
           count(*) FILTER (variants > 1) AS conflicting_key_count, coalesce(max(size), 0) AS max_rows_per_key
    FROM (SELECT count(*) AS size, count(DISTINCT whole_row) AS variants FROM {table} AS whole_row
          WHERE {" AND ".join(f"{column} IS NOT NULL" for column in key_columns)} GROUP BY {", ".join(key_columns)})
    """
    for table, key_columns in [
        ("shows", ["show_id"]),
        ("show_votes", ["show_id"]),
        ("genres", ["show_id", "genre_type_id"]),
        ("networks", ["show_id", "network_type_id"]),
        ("air_dates", ["show_id", "date"]),
    ]
)

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS row_count
    FROM {table} ANTI JOIN {parent_table} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}
    """
    for table, column, parent_table in [
        ("show_votes", "show_id", "shows"),
        ("genres", "show_id", "shows"),
        ("networks", "show_id", "shows"),
        ("air_dates", "show_id", "shows"),
        ("genres", "genre_type_id", "genre_types"),
        ("networks", "network_type_id", "network_types"),
        ("shows", "status_id", "status_types"),
        ("shows", "type_id", "show_types"),
    ]
)

PREMIERE_AUDIT = f"""
SELECT *, CASE WHEN air_days = 0 THEN 'undated' WHEN flagged_days = 0 THEN 'unflagged'
               WHEN year(first_air_date) NOT BETWEEN 1900 AND 2029 THEN 'implausible'
               WHEN earliest_date < first_air_date THEN 'aired_earlier'
               WHEN flagged_days > 1 THEN 'ambiguous' ELSE 'ok' END AS finding
FROM (SELECT show_id, count(DISTINCT date) AS air_days, min(date) AS earliest_date, max(date) AS latest_date,
             count(DISTINCT date) FILTER (is_first = 1) AS flagged_days,
             min(date) FILTER (is_first = 1) AS first_air_date
      FROM ({DEDUP_SHOWS}) LEFT JOIN air_dates USING (show_id) GROUP BY show_id)
"""

ELIGIBILITY_REPORT = f"""
SELECT show_id,
       CASE WHEN episode_run_time NOT BETWEEN 0 AND 179 THEN 'bad_run_time'
            WHEN coalesce(vote_count, 0) <= 0 THEN 'no_votes' WHEN adult <> 0 THEN 'adult'
            ELSE 'ok' END AS model_verdict,
       CASE WHEN adult IS NULL THEN 'adult_unknown' WHEN adult <> 0 THEN 'adult'
            WHEN coalesce(vote_count, 0) <= 0 THEN 'no_votes' ELSE 'ok' END AS catalog_verdict,
       model_verdict = 'ok' AND coalesce(vote_count, 0) >= 10 AS recommendable
FROM ({SHOW_SUMMARIES})
"""

REBUILT_TABLE_SIZES = f"""
WITH summaries AS (FROM ({SHOW_SUMMARIES}) JOIN ({ELIGIBILITY_REPORT}) USING (show_id))
SELECT table_name, count(*) AS row_count, count(DISTINCT show_id) AS show_count,
       count(DISTINCT name) AS title_count, coalesce(sum(vote_count), 0)::BIGINT AS vote_total
FROM (SELECT 'shows_clean' AS table_name, show_id, name, vote_count FROM ({CLEAN_SHOWS})
      UNION ALL SELECT 'shows_clustered', show_id, name, vote_count FROM summaries WHERE model_verdict = 'ok'
      UNION ALL SELECT 'search_catalog', show_id, name, vote_count FROM summaries WHERE catalog_verdict = 'ok')
GROUP BY table_name
"""
