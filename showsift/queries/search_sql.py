"""Reference DuckDB SQL for the catalog and search queries, defined over the source tables."""

from showsift.queries.cleaning_sql import SHOW_SUMMARIES
from showsift.queries.clustering_sql import SHOW_FEATURES

_RANKING_ORDER = "vote_quality DESC NULLS LAST, show_id"
_RESULT_COLUMNS = "rank, show_id, name, vote_average, vote_count, vote_quality"


def top_five(
    matches_sql: str, partition_by: str, order_by: str = _RANKING_ORDER
) -> str:
    """Return SQL for the five top-ranked rows per partition, deduplicated by name with the first row kept."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INT AS rank
    FROM (FROM ({matches_sql}) QUALIFY row_number() OVER (PARTITION BY {partition_by}, name ORDER BY {order_by}) = 1)
    QUALIFY rank <= 5
    """


_CATALOG = f"""
SELECT show_id, name, popularity, vote_average, vote_count, decade, number_of_seasons, number_of_episodes,
       episode_run_time, status_name,
       coalesce(nullif(array_to_string(genre_names, ', '), ''), 'Non renseigné') AS genres, network,
       vote_average * (vote_count / (vote_count::DOUBLE + 100)) AS vote_quality, genre_names
FROM ({SHOW_SUMMARIES})
WHERE adult = 0 AND vote_count > 0
"""

SEARCH_CATALOG = f"SELECT * EXCLUDE (genre_names) FROM ({_CATALOG})"

GENRE_FACET = rf"""
SELECT genre, row_number() OVER (ORDER BY genre)::INT AS position, count(DISTINCT show_id) AS show_count
FROM (SELECT show_id, regexp_replace(unnest(string_split(genres, ', ')), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS genre
      FROM ({_CATALOG}))
WHERE genre NOT IN ('', 'Non renseigné')
GROUP BY genre
"""

DECADE_FACET = f"""
SELECT decade, row_number() OVER (ORDER BY decade)::INT AS position, count(*) AS show_count
FROM ({_CATALOG}) WHERE decade IS NOT NULL GROUP BY decade
"""

TITLE_FACET = f"""
SELECT name, row_number() OVER (ORDER BY name) AS position, count(*) AS show_count, min(show_id) AS seed_show_id
FROM ({SHOW_FEATURES}) GROUP BY name
"""

_GENRE_MATCHES = f"FROM ({GENRE_FACET}) JOIN ({_CATALOG}) ON contains(genres, genre) WHERE vote_count >= 10"
TOP_BY_GENRE = f"SELECT genre, {_RESULT_COLUMNS}, genres FROM ({top_five(_GENRE_MATCHES, 'genre')})"

_EXACT_MATCHES = (
    f"SELECT *, unnest(genre_names) AS genre FROM ({_CATALOG}) WHERE vote_count >= 10"
)
TOP_BY_GENRE_EXACT = (
    f"SELECT genre, {_RESULT_COLUMNS} FROM ({top_five(_EXACT_MATCHES, 'genre')})"
)

_SAGA_MATCHES = f"""
FROM ({_CATALOG})
WHERE vote_count >= 10 AND contains(genres, 'Saga') AND decade = 2010 AND vote_average >= 6 AND number_of_seasons = 1
"""
MULTI_FILTER_SEARCH = f"SELECT {_RESULT_COLUMNS}, genres, decade, number_of_seasons FROM ({top_five(_SAGA_MATCHES, 'decade')})"

_REQUEST_MATCHES = f"""
SELECT request_id, entry.*
FROM requests JOIN ({_CATALOG}) AS entry ON CASE tab
    WHEN 'genre' THEN genre <> '' AND contains(genres, genre) AND vote_count >= 10
    ELSE vote_count >= coalesce(votes_min, 10)
        AND (coalesce(genre, '') IN ('', 'Tous') OR contains(genres, genre))
        AND (coalesce(requests.decade, '') IN ('', 'Toutes') OR entry.decade::VARCHAR = requests.decade)
        AND (coalesce(note_min, 0) = 0 OR vote_average >= note_min)
        AND (seasons_min IS NULL OR seasons_max IS NULL OR number_of_seasons BETWEEN seasons_min AND seasons_max) END
"""
SEARCH_ANSWERS = f"""
WITH requests AS (SELECT DISTINCT * FROM app_requests WHERE tab IN ('search', 'genre'))
SELECT request_id, coalesce(rank, 0) AS {_RESULT_COLUMNS}
FROM requests LEFT JOIN ({top_five(_REQUEST_MATCHES, "request_id")}) USING (request_id)
"""

_GRID = f"""
SELECT genre, decade, length_preset, fewest, most
FROM (SELECT genre FROM ({GENRE_FACET}) UNION SELECT 'Tous'),
     (SELECT decade::VARCHAR AS decade FROM ({DECADE_FACET}) UNION SELECT 'Toutes'),
     (VALUES ('mini', 1, 1), ('short', 2, 3), ('medium', 4, 7), ('long', 8, 999), ('all', NULL, NULL))
         AS presets(length_preset, fewest, most)
"""
_GRID_MATCHES = f"""
SELECT genre, grid.decade, length_preset, show_id, name, vote_average, vote_quality
FROM ({_GRID}) AS grid JOIN ({_CATALOG}) AS entry ON vote_count >= 10
    AND (genre = 'Tous' OR contains(genres, genre))
    AND (grid.decade = 'Toutes' OR entry.decade::VARCHAR = grid.decade)
    AND (length_preset = 'all' OR number_of_seasons BETWEEN fewest AND most)
"""
SEARCH_GRID_TOP = f"""
SELECT genre, decade, length_preset, rank, show_id, name, vote_quality
FROM ({top_five(f"{_GRID_MATCHES} AND vote_average >= 6", "genre, decade, length_preset")})
"""
SEARCH_GRID_COUNTS = f"""
SELECT genre, decade, length_preset, note_min,
       count(show_id) FILTER (note_min = 0 OR vote_average >= note_min) AS show_count,
       count(DISTINCT name) FILTER (note_min = 0 OR vote_average >= note_min) AS title_count
FROM ({_GRID}) LEFT JOIN ({_GRID_MATCHES}) USING (genre, decade, length_preset),
     (SELECT range / 2 AS note_min FROM range(21))
GROUP BY genre, decade, length_preset, note_min
"""

BEST_SHOW_PER_TITLE = f"""
SELECT name, row_number() OVER (ORDER BY {_RANKING_ORDER}) AS rank,
       show_id, vote_average, vote_count, vote_quality, show_count
FROM (SELECT *, count(*) OVER (PARTITION BY name) AS show_count FROM ({_CATALOG}) WHERE vote_count >= 10
      QUALIFY row_number() OVER (PARTITION BY name ORDER BY {_RANKING_ORDER}) = 1)
"""

TITLE_LOOKUP = f"""
WITH entries AS ({_CATALOG})
SELECT title, request_count, coalesce(match_count, 0) AS match_count, show_id, vote_count, vote_average, seed_show_id
FROM (SELECT title, count(DISTINCT request_id) AS request_count FROM app_requests
      WHERE tab = 'title' AND title IS NOT NULL GROUP BY title)
LEFT JOIN (SELECT name AS title, count(*) AS match_count, min(show_id) AS show_id FROM entries GROUP BY name)
    USING (title)
LEFT JOIN entries USING (show_id)
LEFT JOIN (SELECT name AS title, seed_show_id FROM ({TITLE_FACET})) USING (title)
"""

SHOW_CARDS = f"""
SELECT show_id, name, printf('%.1f', vote_average)::DOUBLE AS rating,
       CASE WHEN rating >= 7 THEN 'high' WHEN rating >= 5 THEN 'mid' ELSE 'low' END AS rating_band,
       vote_count AS votes, coalesce(decade || 's', 'N/A') AS decade_label,
       coalesce(number_of_seasons::VARCHAR, '?') AS seasons_label, genres,
       if(coalesce(network, '') IN ('', 'nan'), 'Chaîne inconnue', network) AS network_label
FROM ({_CATALOG})
"""
