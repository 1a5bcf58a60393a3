"""Column expressions for short ranked lists of shows stored as arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_distinct_titles(shows_col: str, n: int) -> Column:
    """Deduplicate an array of structs by ``name``, keeping first occurrences, and return the first ``n``."""
    first_match_sql = f"{shows_col}[int(array_position(names, title)) - 1]"
    deduped_sql = (
        f"transform(slice(array_distinct(names), 1, {n:d}), title -> {first_match_sql})"
    )
    # Wrap the names in a single-element array so they are extracted once rather than once per title.
    return F.expr(f"transform(array({shows_col}.name), names -> {deduped_sql})[0]")
