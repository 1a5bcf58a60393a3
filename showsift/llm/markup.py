"""Column expressions that extract language signals from a page's HTML and URL. Null input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches comments, scripts, styles and site boilerplate. An unclosed one matches to the end of the input.
_BOILERPLATE_PATTERN = (
    r"<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)"
)
_TAG_OR_ENTITY_PATTERN = r"<[^<>]*>|&#?\w+;"


def extract_visible_text(html: Column) -> Column:
    """Strip boilerplate, tags and entities from HTML. Approximate, but sufficient for language identification."""
    return F.regexp_replace(
        html, f"(?is){_BOILERPLATE_PATTERN}|{_TAG_OR_ENTITY_PATTERN}", " "
    )


def extract_declared_language(html: Column) -> Column:
    """Extract the ``lang`` attribute of the ``html`` element, falling back to a content-language ``meta`` tag."""
    patterns = [
        r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
        r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
    ]
    return F.coalesce(
        *[
            F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
            for pattern in patterns
        ]
    )


def extract_host(url: Column) -> Column:
    """Extract a URL's hostname without user info, port or trailing dot. Return an empty string if it has none."""
    return F.rtrim(
        F.regexp_extract(url, r"^\s*(?:\w+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1),
        F.lit("."),
    )
