"""Column expressions for genres as an array of names, a delimited string or a multi-hot flag string."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a show with no genres, and the delimiter between genre names.
NO_GENRE = "Non renseigné"
SEPARATOR = ", "


def format_genres(names: Column | str) -> Column:
    """Join already sorted genre names into the string used for display and search."""
    return F.coalesce(
        F.nullif(F.array_join(names, SEPARATOR), F.lit("")), F.lit(NO_GENRE)
    )


def split_genres(text: Column | str) -> Column:
    """Split a delimited string into distinct, trimmed genre names, excluding blanks and the placeholder."""
    names = F.transform(
        F.split(text, SEPARATOR),
        lambda name: F.regexp_replace(name, r"(?U)\A\s+|\s+\z", ""),
    )
    return F.array_except(names, F.lit(["", NO_GENRE]))


def match_genres(text: Column, genres: Sequence[str]) -> Column:
    """Return the ``genres`` that are substrings of ``text``, including matches within a longer name."""
    return F.filter(_string_array_literal(genres), lambda genre: text.contains(genre))


def genre_flags(names: Column | str, vocabulary: Sequence[str]) -> Column:
    """Multi-hot encode ``names`` as a string with one digit per vocabulary genre: 1 if present, else 0."""
    # Use one expression per genre: these support codegen, whereas Spark interprets higher-order functions.
    return F.concat_ws(
        "",
        *[
            F.when(F.array_contains(names, genre), "1").otherwise("0")
            for genre in vocabulary
        ],
    )


def flag_sql(index: int) -> str:
    """Return SQL that extracts the ``genre_flags`` digit at zero-based ``index`` as an integer."""
    return f"int(substr(genre_flags, {index + 1}, 1) = '1')"


def has_common_genre(flags: Column | str, other_flags: Column | str) -> Column:
    """Return whether two flag strings have a 1 at the same position."""
    pairs = F.zip_with(
        F.split(flags, ""), F.split(other_flags, ""), lambda a, b: F.concat(a, b)
    )
    return F.array_contains(pairs, "11")


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")
