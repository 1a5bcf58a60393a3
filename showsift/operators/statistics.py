"""Column profiling statistics for any DataFrame, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showsift.sources.records import records_to_df

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY + 1 / (2 * QUANTILE_MARKS).
QUANTILE_ACCURACY = 10_000
QUANTILE_MARKS = 2_000

# Approximate distinct counts have a relative error of about 0.4%.
DISTINCT_SKETCH_BITS = 16


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``null_count`` and ``row_count`` for each column. NaN does not count as null."""
    counts = ", ".join(
        f"struct('{name}', count(*) - count(`{name}`), count(*))" for name in df.columns
    )
    return df.selectExpr(
        f"inline(array({counts})) AS (column_name, null_count, row_count)"
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``null_count`` and the exact ``distinct_count`` for each ``column_name``."""
    counts = ", ".join(
        f"struct('{name}', count(*), count(*) - count(`{name}`), count(DISTINCT `{name}`))"
        for name in df.columns
    )
    return df.selectExpr(
        f"inline(array({counts})) AS (column_name, row_count, null_count, distinct_count)"
    )


def duplicate_key_stats(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row summary of null, duplicate and conflicting keys.

    A key's rows conflict if any non-key column has multiple values or mixes nulls and non-nulls. Detecting
    this needs only min, max and count aggregates and a single shuffle. Strings are compared by SHA-256
    digest, so long values are read in full but not shuffled.
    """
    value_exprs = [
        f"unhex(sha2(`{name}`, 256))" if data_type == "string" else f"`{name}`"
        for name, data_type in df.dtypes
        if name not in key_cols
    ]
    conflict_checks = [
        f"NOT min({value}) <=> max({value}) OR count({value}) NOT IN (0, count(*))"
        for value in value_exprs
    ]
    per_key = df.groupBy(*key_cols).agg(
        F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in key_cols)).alias(
            "is_key"
        ),
        F.count("*").alias("size"),
        F.expr(" OR ".join(conflict_checks) or "false").alias("conflicts"),
    )
    return per_key.selectExpr(
        "coalesce(sum(size), 0) AS row_count",
        "coalesce(sum(size) FILTER (WHERE NOT is_key), 0) AS null_key_rows",
        "count_if(is_key) AS key_count",
        "count_if(is_key AND size > 1) AS repeated_key_count",
        "count_if(is_key AND conflicts) AS conflicting_key_count",
        "coalesce(max(size) FILTER (WHERE is_key), 0) AS max_rows_per_key",
    )


def describe(df: DataFrame, columns: Sequence[str], weight: Column) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min and max, with ``weight`` as frequency weight.

    Spark's numerically stable moments are computed per distinct weight and then pooled. The number of
    distinct weights is bounded by roughly the square root of the total weight.
    """
    per_weight = (
        _unpivot_values(df, columns, weight)
        .groupBy("column_name", "weight")
        .agg(
            F.expr("count(value) * weight AS size"),
            F.expr("avg(value) AS centre"),
            F.expr("var_pop(value) AS spread"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
    )
    window_sql = "OVER (PARTITION BY column_name)"
    pooled = per_weight.selectExpr(
        "*",
        f"try_divide(sum(size * centre) {window_sql}, sum(size) {window_sql}) AS mean",
    )
    stats = pooled.groupBy("column_name").agg(
        F.expr("sum(size) AS value_count"),
        F.expr("first(mean) AS mean"),
        F.expr(
            "sqrt(try_divide(sum(size * (spread + pow(centre - mean, 2))), sum(size) - 1)) AS stddev"
        ),
        F.expr("min(low) AS min_value"),
        F.expr("max(high) AS max_value"),
    )
    return _fill_missing_columns(columns, stats)


def quantiles(
    df: DataFrame, columns: Sequence[str], weight: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Return a percentile ``estimate`` per ``column_name`` and ``percent``, with ``weight`` as frequency weight.

    Spark's quantile sketch is unweighted, so one is built per bit of the weight. Each is summarized as
    evenly spaced quantiles that carry an equal share of its weight, and only those summary points are sorted.
    """
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / QUANTILE_MARKS}D' for i in range(QUANTILE_MARKS))})"
    )
    cdf = (
        _unpivot_values(df, columns, weight)
        .filter("value IS NOT NULL")
        .selectExpr("*", "explode(sequence(0, length(bin(weight)) - 1)) AS digit")
        .filter("getbit(weight, digit) = 1")
        .groupBy("column_name", "digit")
        .agg(
            F.expr("count(*) * shiftleft(1L, digit) AS copies"),
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "marks"
            ),
        )
        .selectExpr("*", "sum(copies) OVER (PARTITION BY column_name) AS value_count")
        .selectExpr(
            "column_name",
            "value_count",
            "copies / value_count AS share",
            "explode(marks) AS mark",
        )
        .selectExpr(
            "*",
            f"sum(share) OVER (PARTITION BY column_name ORDER BY mark) / {QUANTILE_MARKS} AS reached",
        )
    )
    estimates = F.array(
        *[
            F.expr(f"min(if(reached >= {percentile / 100}, mark, NULL))")
            for percentile in percentiles
        ]
    )
    stats = cdf.groupBy("column_name", "value_count").agg(estimates.alias("estimates"))
    exploded = _fill_missing_columns(columns, stats).select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percent")
    )
    return exploded.selectExpr(
        "column_name", "percent", "value_count", "estimates[place] AS estimate"
    )


def distinct_estimate(column: str) -> Column:
    """Return a HyperLogLog aggregate that estimates the number of distinct non-null values in a column.

    Values are hashed first because the sketch ignores empty strings.
    """
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS))


def _unpivot_values(df: DataFrame, columns: Sequence[str], weight: Column) -> DataFrame:
    numeric_df = df.select(
        weight.alias("weight"), *[F.col(name).cast("double") for name in columns]
    )
    return numeric_df.unpivot("weight", list(columns), "column_name", "value")


def _fill_missing_columns(columns: Sequence[str], stats: DataFrame) -> DataFrame:
    """Add a row with a ``value_count`` of 0 for each column missing from ``stats``."""
    names_df = records_to_df(
        stats.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(F.broadcast(stats), "column_name", "left").fillna(
        0, "value_count"
    )
