"""Joins and window functions for skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showsift.operators.ranking import Columns
from showsift.operators.reshape import union_with_label

HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1_000


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per hot key, equal to the number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(
    tables: Mapping[str, DataFrame], key: str, min_rows: int = HOT_KEY_ROWS
) -> dict[str, list]:
    """Estimate the most frequent keys of each table from a sample.

    The result only affects how a join is partitioned, never its output. An unlisted key has
    at most about ``min_rows`` rows or 0.1% of all rows.
    """
    fraction = min(1.0, 100 / min_rows)
    keys = union_with_label(
        {name: df.select(key) for name, df in tables.items()}, "source"
    ).dropna()
    counts = (
        keys.sample(fraction, seed=0)
        .groupBy("source", key)
        .count()
        .filter(F.col("count") >= min_rows * fraction)
    )
    top_keys = counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    return {
        name: [row[key] for row in top_keys if row.source == name] for name in tables
    }


def salted_left_join(
    left: DataFrame, right: DataFrame, key: str, hot_left: Sequence, hot_right: Sequence
) -> DataFrame:
    """Left join on ``key``, salting hot keys to distribute their rows across tasks."""
    return salted_left_joins(left, [(right, hot_right)], key, hot_left)


def salted_left_joins(
    left: DataFrame,
    right_sides: Sequence[tuple[DataFrame, Sequence]],
    key: str,
    hot_left: Sequence = (),
) -> DataFrame:
    """Left join several tables, each paired with its hot keys.

    All other keys use regular joins, which share one partitioning. Only hot keys are salted,
    starting at the join where they fan out.
    """

    def join_unsalted(condition: Column) -> DataFrame:
        filtered_dfs = [
            df.filter(condition) for df in (left, *[right for right, _ in right_sides])
        ]
        return reduce(lambda acc, right: acc.join(right, key, "left"), filtered_dfs)

    all_hot_keys = sorted(
        {*hot_left, *chain.from_iterable(keys for _, keys in right_sides)}
    )
    if not all_hot_keys:
        return join_unsalted(F.lit(True))
    is_hot = F.col(key).isin(all_hot_keys)
    hot_df = left.filter(is_hot)
    current_hot_keys = list(hot_left)
    for right, hot_right in right_sides:
        hot_df = _salted_left_join(
            hot_df, right.filter(is_hot), key, current_hot_keys, hot_right
        )
        current_hot_keys += hot_right
    return join_unsalted(F.col(key).isNull() | ~is_hot).unionByName(hot_df)


def _salted_left_join(
    left: DataFrame, right: DataFrame, key: str, hot_left: list, hot_right: Sequence
) -> DataFrame:
    """Left join by assigning one salt to each row on the skewed side and replicating the other side to all salts.

    Adaptive query execution (AQE) cannot handle skew on the right side of a left join.
    """
    if not hot_left and not hot_right:
        return left.join(right, key, "left")
    num_buckets = get_salt_bucket_count(left.sparkSession)
    is_hot_right = F.col(key).isin(list(hot_right)).eqNullSafe(True)
    is_hot_left_only = F.col(key).isin(list(set(hot_left) - set(hot_right)))

    def add_salt(
        df: DataFrame, should_salt: Column, should_replicate: Column
    ) -> DataFrame:
        salts = F.when(should_salt, F.array("_salt")).when(
            should_replicate, F.sequence(F.lit(0), F.lit(num_buckets - 1))
        )
        return _salt_by_position(df, "_salt").withColumn(
            "_salt", F.explode(salts.otherwise(F.lit([0])))
        )

    salted_right = add_salt(right, is_hot_right, is_hot_left_only).withColumn(
        "_matched", F.lit(True)
    )
    joined = add_salt(left, is_hot_left_only, is_hot_right).join(
        salted_right, [key, "_salt"], "left"
    )
    # A key that is hot on the right always has matches, so drop left replicas that landed in an empty salt bucket.
    return joined.filter(F.col("_matched") | ~is_hot_right).drop("_salt", "_matched")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_sql: str,
    *,
    costly: bool = False,
) -> DataFrame:
    """Left join a large, possibly skewed ``df`` to a ``lookup`` table with one or a few rows per key.

    Rows are salted by ``salt_sql``, an expression that varies within a key. Each lookup row is replicated
    only to the salts present for its key, so hot keys need not be known in advance. Set ``costly`` when
    expensive work follows, to stop AQE from coalescing the partitions based on their small byte size.
    """
    num_buckets = get_salt_bucket_count(df.sparkSession)
    salted_keys = [*keys, "_salt"]
    salted_df = df.selectExpr(
        "*", f"pmod(xxhash64({salt_sql}), {num_buckets}) AS _salt"
    )
    salted_lookup = salted_df.select(*salted_keys).distinct().join(lookup, list(keys))
    if costly:
        salted_df, salted_lookup = (
            side.repartition(num_buckets, *salted_keys)
            for side in (salted_df, salted_lookup)
        )
    return salted_df.join(salted_lookup, salted_keys, "left").drop("_salt")


def flag_first_rows(
    df: DataFrame, key: str, order: Columns, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that flags the first row of each key, keeping all rows.

    Rows are ranked within salt buckets first, so only each bucket's top row goes to a single task.
    """

    def is_first_in_bucket() -> Column:
        return (
            F.row_number().over(Window.partitionBy(key, "_heat").orderBy(*order)) == 1
        )

    salted = _salt_by_position(df, "_heat").withColumn(
        "_finalist", is_first_in_bucket()
    )
    rebucketed = salted.withColumn("_heat", F.when(~F.col("_finalist"), F.col("_heat")))
    return rebucketed.withColumn(
        output_col, F.col("_finalist") & is_first_in_bucket()
    ).drop("_heat", "_finalist")


def _salt_by_position(df: DataFrame, salt_col: str) -> DataFrame:
    """Salt rows by position. Unlike a content hash, this also distributes exact duplicates.

    Each partition is sorted first, so a task retried after executor loss assigns the same salts.
    """
    salt = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()),
        F.lit(get_salt_bucket_count(df.sparkSession)),
    )
    return df.sortWithinPartitions(*df.columns).withColumn(salt_col, salt.cast("int"))
