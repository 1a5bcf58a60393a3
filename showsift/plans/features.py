"""Build the per-show feature table shared by clustering, the parameter sweep and similarity scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showsift.errors import SourceError
from showsift.functions import attributes
from showsift.functions.genres import flag_sql, genre_flags
from showsift.operators.space import VectorSpace
from showsift.sources.scratch import materialize

# Run times of at least this many minutes are assumed to be data errors or films.
RUN_TIME_LIMIT = 180

# Each genre adds a dimension to a dense vector. A larger vocabulary indicates corrupt lookup tables.
MAX_GENRES = 1_000

# Numeric columns of each feature vector. In every vector they are followed by one flag per genre.
SWEEP_NUMERIC_COLUMNS = ("decade", "serie_length")
MODEL_NUMERIC_COLUMNS = (*SWEEP_NUMERIC_COLUMNS, "popularity_cat")
WIDE_NUMERIC_COLUMNS = (
    *SWEEP_NUMERIC_COLUMNS,
    "popularity",
    "vote_count",
    "vote_quality",
    "content_density",
)
SIMILARITY_NUMERIC_COLUMNS = (
    "popularity",
    "vote_quality",
    "vote_count",
    *MODEL_NUMERIC_COLUMNS,
    "content_density",
)

FEATURE_COLUMNS = ("show_id", "name", *SIMILARITY_NUMERIC_COLUMNS, "genre_flags")

_INPUT_NUMERIC_COLUMNS = [
    "vote_average",
    "vote_count",
    "decade",
    "number_of_seasons",
    "number_of_episodes",
]


@dataclass(frozen=True)
class Features:
    """Feature rows and the vocabulary that maps each ``genre_flags`` position to a genre."""

    rows: DataFrame
    vocabulary: tuple[str, ...]

    def names(self, numeric_columns: Sequence[str]) -> list[str]:
        return feature_names(numeric_columns, self.vocabulary)

    def space(self, numeric_columns: Sequence[str]) -> VectorSpace:
        """Return the unscaled vector space of ``numeric_columns`` and the genre flags."""
        return VectorSpace(tuple(numeric_columns), len(self.vocabulary))

    def with_rows(self, rows: DataFrame) -> Features:
        return replace(self, rows=rows)

    def with_genre_columns(self) -> DataFrame:
        """Return the rows with a 0/1 indicator column ``genre_<position>:<name>`` per genre.

        The position disambiguates genres that differ only in case, as Spark column names are case-insensitive.
        """
        flags = [
            F.expr(flag_sql(i)).alias(f"genre_{i}:{genre}")
            for i, genre in enumerate(self.vocabulary)
        ]
        return self.rows.select("*", *flags)

    @classmethod
    def from_genre_columns(cls, stored: DataFrame) -> Features:
        """Rebuild the features from the output of ``with_genre_columns``."""
        vocabulary = tuple(
            name.partition(":")[2] for name in stored.columns if ":" in name
        )
        return cls(
            stored.select(*[name for name in stored.columns if ":" not in name]),
            vocabulary,
        )


def feature_names(
    numeric_columns: Sequence[str], vocabulary: Sequence[str]
) -> list[str]:
    """Return the feature names in vector order."""
    return [*numeric_columns, *[f"genre:{genre}" for genre in vocabulary]]


def eligibility_verdict() -> Column:
    """Return the reason a show summary is excluded from the model, or 'ok'. A null run time or adult flag passes."""
    return F.expr(
        f"""CASE WHEN episode_run_time < 0 OR episode_run_time >= {RUN_TIME_LIMIT} THEN 'bad_run_time'
                 WHEN coalesce(vote_count, 0) <= 0 THEN 'no_votes'
                 WHEN adult != 0 THEN 'adult'
                 ELSE 'ok' END"""
    )


def filter_eligible(summaries: DataFrame) -> DataFrame:
    """Filter summaries to the shows that are eligible for the model."""
    return summaries.filter(eligibility_verdict() == "ok")


def materialize_inputs(summaries: DataFrame, *keep: str) -> DataFrame:
    """Materialize the feature input columns so that fitting and scoring never rescan the sources."""
    input_columns = [
        "show_id",
        "name",
        "popularity",
        *_INPUT_NUMERIC_COLUMNS,
        "episode_run_time",
        "adult",
        "genre_names",
    ]
    return materialize(summaries.select(*input_columns, *keep))


def build(summaries: DataFrame, *keep: str, drop_undated: bool = False) -> Features:
    """Fit the vocabulary on all summaries and encode the eligible ones, passing through the ``keep`` columns.

    Undated shows are encoded as decade 0, or dropped if ``drop_undated`` is set.
    """
    vocabulary = distinct_genres(summaries.select(F.explode("genre_names")))
    return encode(
        summaries.dropna(subset="decade") if drop_undated else summaries,
        vocabulary,
        *keep,
    )


def encode(summaries: DataFrame, vocabulary: tuple[str, ...], *keep: str) -> Features:
    """Encode the eligible summaries with an existing vocabulary. Missing numeric inputs are filled with 0."""
    seasons = F.col("number_of_seasons")
    derived_columns = {
        "vote_quality": attributes.vote_quality(
            F.col("vote_average"), F.col("vote_count")
        ),
        "serie_length": attributes.season_count_bucket(seasons),
        "popularity_cat": attributes.popularity_bucket(F.col("popularity")),
        "content_density": attributes.episodes_per_season(
            F.col("number_of_episodes"), seasons
        ),
        "genre_flags": genre_flags(F.col("genre_names"), vocabulary),
    }
    encoded = (
        filter_eligible(summaries)
        .fillna(0, _INPUT_NUMERIC_COLUMNS)
        .withColumns(derived_columns)
    )
    return Features(encoded.select(*FEATURE_COLUMNS, *keep), vocabulary)


def distinct_genres(genre_names: DataFrame) -> tuple[str, ...]:
    """Collect the distinct genres from a single-column DataFrame, in code point order."""
    rows = genre_names.toDF("genre").distinct().orderBy("genre").take(MAX_GENRES + 1)
    if len(rows) > MAX_GENRES:
        raise SourceError(f"the shows have more than {MAX_GENRES} different genres")
    return tuple(row.genre for row in rows)
