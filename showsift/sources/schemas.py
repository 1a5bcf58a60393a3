"""Declared schemas of the nine source tables and the three logs."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FACT_SCHEMAS = {
    "shows": _schema(
        show_id=_ID,
        name=_TEXT,
        popularity=_DOUBLE,
        number_of_seasons=_INT,
        number_of_episodes=_INT,
        eposide_run_time=_INT,  # Misspelled in the source exports; renamed during cleaning.
        adult=_INT,
        status_id=_ID,
        type_id=_ID,
        overview=_TEXT,
    ),
    "show_votes": _schema(show_id=_ID, vote_count=_INT, vote_average=_DOUBLE),
    "genres": _schema(show_id=_ID, genre_type_id=_ID),
    "networks": _schema(show_id=_ID, network_type_id=_ID),
    "air_dates": _schema(show_id=_ID, is_first=_INT, date=DateType()),
}

LOOKUP_SCHEMAS = {
    "genre_types": _schema(genre_type_id=_ID, genre_name=_TEXT),
    "network_types": _schema(network_type_id=_ID, network_name=_TEXT),
    "status_types": _schema(status_id=_ID, status_name=_TEXT),
    "show_types": _schema(type_id=_ID, type_name=_TEXT),
}

LOG_SCHEMAS = {
    "show_feed": _schema(feed_id=_ID, exported_at=_TIME, csv_record=_TEXT),
    "vote_updates": _schema(
        update_id=_ID,
        counted_at=_TIME,
        show_id=_ID,
        vote_count=_INT,
        vote_average=_DOUBLE,
    ),
    "app_requests": _schema(
        request_id=_ID,
        requested_at=_TIME,
        tab=_TEXT,
        title=_TEXT,
        genre=_TEXT,
        decade=_TEXT,
        note_min=_DOUBLE,
        votes_min=_INT,
        seasons_min=_INT,
        seasons_max=_INT,
    ),
}

SOURCE_SCHEMAS = FACT_SCHEMAS | LOOKUP_SCHEMAS
SCHEMAS = SOURCE_SCHEMAS | LOG_SCHEMAS
