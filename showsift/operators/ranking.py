"""Top-n selection and row numbering that avoid sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showsift.sources.records import records_to_df
from showsift.sources.scratch import materialize

Columns = Sequence[Column | str]


def top_n_per_key(rows: DataFrame, keys: Columns, order: Columns, n: int) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank``, or the global top ``n`` if ``keys`` is empty.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most ``n`` rows
    per key, regardless of skew.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    if not keys:
        return (
            rows.orderBy(*order)
            .limit(n)
            .withColumn("rank", _row_number_in_partition().cast("int"))
        )
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"rank <= {n:d}")


def first_row_per_key(rows: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``."""
    return top_n_per_key(rows, keys, order, 1).drop("rank")


def top_titles(rows: DataFrame, keys: Columns, order: Columns, n: int) -> DataFrame:
    """Like ``top_n_per_key``, but first deduplicate by ``name`` within each key, keeping the top-ranked row."""
    return top_n_per_key(
        first_row_per_key(rows, ["name", *keys], order), keys, order, n
    )


def explode_with_rank(
    df: DataFrame, array_col: str, *keep_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Explode a sorted array of structs into rows with ``keep_cols``, ``rank`` and the struct fields.

    With ``keep_empty``, an empty or null array produces one row with rank 0.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = df.select(*keep_cols, explode(array_col).alias("place", "entry"))
    return exploded.selectExpr(*keep_cols, "coalesce(place + 1, 0) AS rank", "entry.*")


def add_row_number_single_partition(
    rows: DataFrame, order: Columns, output_col: str
) -> DataFrame:
    """Add a 1-based row number in a single task. Only for tables of bounded size, such as one row per decade."""
    return (
        rows.repartition(1)
        .sortWithinPartitions(*order)
        .withColumn(output_col, _row_number_in_partition().cast("int"))
    )


def add_row_number_distributed(
    rows: DataFrame, order: Columns, output_col: str
) -> DataFrame:
    """Add a 1-based row number to a table of any size. ``order`` must have no ties.

    Each range partition is numbered in its own task and offset by the row counts of the preceding
    partitions. Only those counts, one per partition, are collected to the driver. The partitions are
    materialized because Spark resamples the range boundaries on every evaluation.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": _row_number_in_partition(),
    }
    numbered = materialize(rows.orderBy(*order).withColumns(position_cols))
    sizes = dict(sorted(numbered.groupBy("_range").count().collect()))
    offsets = records_to_df(
        rows.sparkSession,
        zip(sizes, accumulate(sizes.values(), initial=0)),
        "_range int, _shift bigint",
    )
    return numbered.join(F.broadcast(offsets), "_range").select(
        *rows.columns, F.expr("_place + _shift").alias(output_col)
    )


def _row_number_in_partition() -> Column:
    """Return the 1-based row number within a partition, from the low 33 bits of ``monotonically_increasing_id``."""
    return F.expr(f"monotonically_increasing_id() % {2**33} + 1")
