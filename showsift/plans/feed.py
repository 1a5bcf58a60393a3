"""Process the two change feeds: show records that arrive as CSV text, and vote updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showsift.functions.attributes import nan_as_null
from showsift.functions.parsing import split_csv_record, parse_as_type, unquoted
from showsift.operators.ranking import first_row_per_key
from showsift.plans import cleaning
from showsift.sources.schemas import SCHEMAS

# Version columns that order a show's changes. They are null in rows from the initial load.
SHOW_VERSION = ("exported_at", "feed_id")
VOTE_VERSION = ("counted_at", "update_id")

_VOTE_COLUMNS = ("vote_count", "vote_average")


def parse_records(feed: DataFrame) -> DataFrame:
    """Parse CSV records into typed ``shows`` columns and add a ``verdict``: 'malformed', a defect reason or 'ok'.

    Spark's ``from_csv`` is avoided because it tolerates stray quotes and missing fields, and would accept
    malformed records.
    """
    schema = SCHEMAS["shows"]
    fields = F.transform(split_csv_record(F.col("csv_record"), len(schema)), unquoted)
    # Wrap the split in a generator so that Spark evaluates it once instead of at every reference.
    with_fields = feed.withColumn("fields", F.explode(F.array(fields)))
    typed_columns = {
        field.name: parse_as_type(F.expr(f"fields[{i}]"), field.dataType)
        for i, field in enumerate(schema)
    }
    verdict = F.when(F.isnull("fields"), "malformed").otherwise(
        F.coalesce(cleaning.defect_reason(), F.lit("ok"))
    )
    return with_fields.withColumns(typed_columns).select(
        *feed.columns, verdict.alias("verdict"), *schema.names
    )


def accepted(records: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation, without their raw CSV text."""
    return records.filter("verdict = 'ok'").drop("csv_record")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that failed validation, with their raw CSV text."""
    return records.filter("verdict != 'ok'")


def initial_shows(shows: DataFrame) -> DataFrame:
    """Build the initial load of the stored shows, before any feed records are applied."""
    return cleaning.deduplicate(shows).selectExpr(
        *cleaning.SHOW_COLUMNS,
        "CAST(NULL AS timestamp_ntz) AS exported_at",
        "bigint(NULL) AS feed_id",
        "'kept' AS outcome",
    )


def initial_votes(show_votes: DataFrame) -> DataFrame:
    """Build the initial load of the stored votes, before any vote updates are applied."""
    votes = show_votes.filter("show_id IS NOT NULL").withColumn(
        "vote_average", nan_as_null("vote_average")
    )
    return votes.selectExpr(
        "*", "CAST(NULL AS timestamp_ntz) AS counted_at", "bigint(NULL) AS update_id"
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each show."""
    valid_records = accepted(records).select(*cleaning.SHOW_COLUMNS, *SHOW_VERSION)
    return first_row_per_key(
        valid_records, ["show_id"], [F.desc(column) for column in SHOW_VERSION]
    )


def get_latest_vote_updates(vote_updates: DataFrame) -> DataFrame:
    """Return each show's latest update with a non-null vote count. Uses an aggregate, so it also supports streaming."""
    valid_updates = vote_updates.filter(
        "show_id IS NOT NULL AND vote_count IS NOT NULL"
    )
    columns = [
        "show_id",
        "vote_count",
        nan_as_null("vote_average").alias("vote_average"),
        *VOTE_VERSION,
    ]
    latest = (
        valid_updates.select(*columns)
        .groupBy("show_id")
        .agg(F.max(F.struct(*VOTE_VERSION, *_VOTE_COLUMNS)).alias("reading"))
    )
    return latest.select(
        "show_id", *[f"reading.{column}" for column in (*_VOTE_COLUMNS, *VOTE_VERSION)]
    )


def show_changes(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the rows from ``get_latest_records`` to upsert into the stored shows.

    ``outcome`` is 'updated' for shows from the initial load, and stays 'inserted' for shows added later.
    """
    stored_versions = stored.select(
        "show_id", F.struct(*SHOW_VERSION).alias("held_version"), "outcome"
    )
    outcome = F.expr("if(outcome IN ('kept', 'updated'), 'updated', 'inserted')")
    return _filter_newer_changes(latest, stored_versions, SHOW_VERSION).withColumn(
        "outcome", outcome
    )


def vote_changes(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the rows from ``get_latest_vote_updates`` to upsert into the stored votes. Counts are totals, not deltas."""
    stored_versions = stored.filter("update_id IS NOT NULL").select(
        "show_id", F.struct(*VOTE_VERSION).alias("held_version")
    )
    return _filter_newer_changes(latest, stored_versions, VOTE_VERSION)


def _filter_newer_changes(
    changes: DataFrame, stored_versions: DataFrame, version_columns: Sequence[str]
) -> DataFrame:
    """Keep changes newer than the stored version, if any. This makes upserts idempotent and order-independent."""
    is_newer = (
        f"held_version IS NULL OR struct({', '.join(version_columns)}) > held_version"
    )
    return (
        changes.join(stored_versions, "show_id", "left")
        .filter(is_newer)
        .drop("held_version")
    )
