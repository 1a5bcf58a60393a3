"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showsift.llm.arrays import slice_by_bytes, release_memory
from showsift.operators.skew import get_salt_bucket_count
from showsift.operators.small_sides import broadcast_if_small
from showsift.sources.scratch import materialize

# Bytes of text a task processes at a time. Its intermediate arrays use tens of times as much memory.
SLICE_BYTES = 4 * 2**20

TextReader = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id, replacing null text with an empty string."""
    return docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def row_key() -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids, unless their texts also match."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def matrix_sql(rows: Iterable[Sequence[float]]) -> str:
    """Build a SQL literal for a nested array of finite numbers. ``F.lit`` would make a JVM call per element."""
    arrays = ", ".join(
        f"array({', '.join(f'{float(value)!r}D' for value in row)})" for row in rows
    )
    return f"CAST(array({arrays}) AS array<array<double>>)"


def prevent_inlining(column: Column) -> Column:
    """Wrap a column so that Spark doesn't inline its expression into every downstream filter and loop that uses it."""
    return F.explode(F.array(column))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def rename_columns_by_position(df: DataFrame, *exclude: str) -> DataFrame:
    """Rename columns by position, except those in ``exclude``. Spark's Arrow operations fail on names with dots."""
    return df.toDF(
        *[
            name if name in exclude else f"_column_{i}"
            for i, name in enumerate(df.columns)
        ]
    )


def map_texts(
    df: DataFrame,
    make_reader: Callable[[], TextReader],
    columns_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns that a reader derives from it, as declared in ``columns_ddl``.

    Each task creates one reader. Invalid UTF-8 bytes are passed to it as replacement characters.
    """
    added_schema = StructType.fromDDL(columns_ddl)
    df = df.drop(*added_schema.names).withColumn(
        "text", F.make_valid_utf8(text_or_empty())
    )
    output_cols = [*df.drop("text").columns, *added_schema.names]
    df = rename_columns_by_position(df, "text")
    schema = StructType([*df.drop("text").schema, *added_schema])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            for chunk in slice_by_bytes(batch, "text", slice_bytes):
                reader = reader or make_reader()
                yield pa.record_batch(
                    [*chunk.drop_columns(["text"]).columns, *reader(chunk["text"])],
                    schema.names,
                )
        release_memory()

    return df.mapInArrow(map_batches, schema).toDF(*output_cols)


def join_by_row_key(docs: DataFrame, results: DataFrame, output_col: str) -> DataFrame:
    """Left join ``results`` to ``docs`` on ``row_key``, as a struct column that is null for unmatched documents.

    ``results`` must be cheap to re-read. If it is small enough to broadcast, no text is shuffled.
    """
    nested_results = broadcast_if_small(results.select(F.struct("*").alias(output_col)))
    return docs.join(nested_results, row_key() == F.col(output_col)["row_key"], "left")


def keep_representatives(
    docs: DataFrame, groups: DataFrame, representative_col: str
) -> DataFrame:
    """Keep one row per document listed in the ``representative_col`` of ``groups``, plus all rows with a null id."""
    is_representative = F.bool_or(F.col("doc_id") == F.col(representative_col)).alias(
        "stays"
    )
    doc_stats = groups.groupBy("doc_id").agg(
        is_representative, F.count("*").alias("n_rows")
    )
    affected = materialize(doc_stats.filter("n_rows > 1 OR NOT stays"))
    unaffected = docs.join(
        broadcast_if_small(affected.select("doc_id")), "doc_id", "left_anti"
    )
    duplicated = docs.join(
        broadcast_if_small(affected.filter("stays").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return (
        docs.limit(0)
        .unionByName(unaffected)
        .unionByName(duplicated.dropDuplicates(["doc_id", "text"]))
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    spread_by: str,
    having: Column | str = "true",
) -> DataFrame:
    """Add per-``key`` aggregates to each row, like a window function but safe for arbitrarily large groups.

    Groups are partially aggregated within each task first. Rows are salted by the ``spread_by`` column, and a
    group's aggregates are replicated only to the salt buckets it occupies. Rows with a null key, and rows in
    groups that fail ``having``, are dropped. ``df`` is read twice.
    """
    salted = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(spread_by), F.lit(get_salt_bucket_count(df.sparkSession))),
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = (
        salted.groupBy(key)
        .agg(F.collect_set("_salt").alias("_salt"), *agg_exprs)
        .filter(having)
    )
    return salted.join(
        groups.withColumn("_salt", F.explode("_salt")), [key, "_salt"]
    ).drop("_salt")
