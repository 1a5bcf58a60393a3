"""Queries that clean the source tables and audit the resulting changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showsift.functions.attributes import nan_as_null
from showsift.jobs import build
from showsift.plans import airings, audits, cleaning, summaries
from showsift.sources.inputs import Sources
from showsift.sources.warehouse import Warehouse


def clean_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and join the nine sources, write the result and its profiling reports, and return ``shows_clean``."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    shows_clean = build.clean(sources, warehouse)
    build.profile(sources, warehouse)
    return shows_clean


def rebuild_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned, clustered and search tables end to end, and return their sizes."""
    warehouse = Warehouse.temporary(spark)
    build.rebuild_all(Sources(spark, data_dir), warehouse)
    return build.table_sizes(warehouse)


def dedup_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one complete row per show, with the number of rows it was selected from."""
    return cleaning.deduplicate(Sources(spark, data_dir)["shows"])


def first_air_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each show's premiere, its decade, and whether that decade is in the valid range."""
    return cleaning.get_premieres(Sources(spark, data_dir)["air_dates"])


def rejected_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw show rows rejected by cleaning, and return them with the rejection reason."""
    rejected = build.quarantine_shows(
        Sources(spark, data_dir), Warehouse.temporary(spark)
    )
    return rejected.select(
        "show_id", "name", nan_as_null("popularity").alias("popularity"), "reason"
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates and conflicting rows in each table whose key should be unique."""
    return audits.count_duplicate_keys(Sources(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys that have no matching show or lookup entry."""
    return audits.find_orphan_ids(Sources(spark, data_dir))


def premiere_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each show's flagged premiere against all its air dates."""
    sources = Sources(spark, data_dir)
    return airings.audit_premieres(
        cleaning.deduplicate(sources["shows"]), sources["air_dates"]
    )


def eligibility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each cleaned show is included in or excluded from the model and the search catalog."""
    return audits.audit_eligibility(summaries.from_sources(Sources(spark, data_dir)))
