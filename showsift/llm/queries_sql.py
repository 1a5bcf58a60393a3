"""Reference DuckDB SQL for the deduplication queries over ``documents``, comparing text instead of hashes."""

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]+"
_LOWERED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

REPEATED_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS place,
           regexp_replace(unnest(lowered), '^{_SPACE}+|{_SPACE}+$', '', 'g') AS key
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS texts,
                 string_split({_LOWERED_TEXT}, chr(10)) AS lowered FROM documents)),
keepers AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(keeper, doc_id) = doc_id), ''))
           AS kept_sha256
FROM lines LEFT JOIN keepers USING (key) GROUP BY doc_id
"""

EXACT_DUPLICATES = f"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(spaced) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '{_SPACE}+', ' ', 'g') AS spaced FROM documents)
WINDOW same AS (PARTITION BY spaced)
"""

REPEATED_PASSAGES = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '{_WORD}') AS words FROM documents)),
passages AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
              AS passage
    FROM words),
judged AS (
    SELECT *, place + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM passages),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def _document_links_sql(width: int, percent: int) -> str:
    """Build CTEs for ``links`` (pairs with at least ``percent``% Jaccard similarity) and their ``components``."""
    shingle_words = ", ".join(
        f"lead(word, {offset}) OVER text" for offset in range(width)
    )
    return f"""
WITH RECURSIVE words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED_TEXT}, '{_WORD}') AS words FROM documents)),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', {shingle_words}) AS shingle FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - {width - 1}, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM sized AS a JOIN sized AS b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= {percent} * (a.n_shingles + b.n_shingles - count(*))),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id),
components AS (
    SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL)"""


NEAR_DUPLICATES = f"{_document_links_sql(width=3, percent=90)} FROM components"

NEAR_DUPLICATE_LINKS = f"""{_document_links_sql(width=5, percent=80)}
SELECT doc_id, n_shingles, component_id, count(other_id) AS n_links
FROM components LEFT JOIN links USING (doc_id) GROUP BY ALL
"""
