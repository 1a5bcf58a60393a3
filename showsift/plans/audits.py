"""Data quality checks on the raw sources, exposing rows that cleaning silently drops, merges or relabels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showsift.operators.reshape import union_with_label, union_all
from showsift.operators.statistics import duplicate_key_stats
from showsift.plans import catalog, features
from showsift.sources.inputs import Sources

# Expected primary key of each table.
KEYS = {
    "shows": ["show_id"],
    "show_votes": ["show_id"],
    "genres": ["show_id", "genre_type_id"],
    "networks": ["show_id", "network_type_id"],
    "air_dates": ["show_id", "date"],
}

# Foreign keys as (key column, parent table, child tables).
FOREIGN_KEYS = (
    ("show_id", "shows", ["show_votes", "genres", "networks", "air_dates"]),
    ("genre_type_id", "genre_types", ["genres"]),
    ("network_type_id", "network_types", ["networks"]),
    ("status_id", "status_types", ["shows"]),
    ("type_id", "show_types", ["shows"]),
)


def count_duplicate_keys(sources: Sources) -> DataFrame:
    """Count each table's duplicate keys and how many of them have conflicting values."""
    return union_with_label(
        {
            table: duplicate_key_stats(sources[table], key)
            for table, key in KEYS.items()
        },
        "table_name",
    )


def find_orphan_ids(sources: Sources) -> DataFrame:
    """Return each orphaned foreign key value with its row count. Ids are aggregated before the join."""

    def find_orphans(
        column: str, parent_table: str, child_tables: list[str]
    ) -> DataFrame:
        ids = union_with_label(
            {table: sources[table].select(column) for table in child_tables},
            "table_name",
        )
        count_exprs = [
            F.expr(f"count_if(table_name = '{table}') AS {table}")
            for table in child_tables
        ]
        counts = ids.filter(f"{column} IS NOT NULL").groupBy(column).agg(*count_exprs)
        orphans = counts.join(
            sources[parent_table].select(column).distinct(), column, "left_anti"
        )
        unpivoted = orphans.unpivot(
            column, child_tables, "table_name", "row_count"
        ).filter("row_count > 0")
        return unpivoted.selectExpr(
            "table_name",
            f"'{column}' AS column_name",
            f"{column} AS missing_id",
            "row_count",
        )

    return union_all(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)


def audit_eligibility(summaries: DataFrame) -> DataFrame:
    """Return each show's model and catalog eligibility verdicts, and whether it can be recommended."""
    with_verdicts = summaries.withColumns(
        {
            "model_verdict": features.eligibility_verdict(),
            "catalog_verdict": catalog.verdict(),
        }
    )
    recommendable_expr = (
        f"model_verdict = 'ok' AND vote_count >= {catalog.MIN_VOTES} AS recommendable"
    )
    return with_verdicts.selectExpr(
        "show_id", "model_verdict", "catalog_verdict", recommendable_expr
    )
