"""Test that the generic DataFrame operators match their naive equivalents and mitigate key skew."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from showsift.operators import small_sides, statistics
from showsift.operators.ranking import add_row_number_distributed, top_titles
from showsift.operators.skew import (
    flag_first_rows,
    hot_keys,
    lookup_join,
    salted_left_join,
)
from showsift.operators.skyband import skyband
from showsift.operators.substrings import substring_join
from showsift.sources.records import records_to_df
from tests.support import assert_same_rows, get_executed_plan, settings


def test_top_titles_applies_limit_after_deduplicating_by_name(spark):
    df = records_to_df(
        spark, [("A", 9), ("A", 8), ("B", 7), ("C", 6)], "name string, score int"
    )
    assert_same_rows(
        top_titles(df, [], [F.desc("score")], 2), [("A", 9, 1), ("B", 7, 2)]
    )
    with pytest.raises(ValueError, match="at least 1"):
        top_titles(df, [], ["score"], 0)


def test_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_number_distributed(
            spark.range(5000), [F.desc("id")], "place"
        )
    assert_same_rows(numbered_df, [(i, 5000 - i) for i in range(5000)])


def test_hot_keys_are_detected_from_a_sample(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS id"
    )
    assert hot_keys({"skewed": skewed_df, "even": spark.range(90_000)}, "id") == {
        "skewed": [-1],
        "even": [],
    }


@pytest.mark.parametrize(
    ("hot_left", "hot_right"), [([1, 3], []), ([], [1, 2]), ([1, 3], [1, 2])]
)
def test_salted_join_matches_left_join(spark, hot_left, hot_right):
    left_df = records_to_df(
        spark,
        [(key, i % 2) for i, key in enumerate([1] * 20 + [2, 3, 3, 4, 5, None])],
        "id int, a int",
    )
    right_df = records_to_df(
        spark,
        [(key, i % 2) for i, key in enumerate([1] * 20 + [2, 4, 6, None])],
        "id int, b int",
    )
    assert_same_rows(
        salted_left_join(left_df, right_df, "id", hot_left, hot_right),
        left_df.join(right_df, "id", "left"),
    )


def test_salted_join_distributes_exact_duplicates_across_partitions(spark):
    duplicates_df = spark.range(8000).selectExpr("0L AS id", "'same' AS value")
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = salted_left_join(spark.range(10), duplicates_df, "id", [], [0])
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < 4000


def test_salting_is_deterministic_on_retry_regardless_of_row_order(spark):
    def get_partition_assignments(value_expr: str) -> list:
        skewed_df = spark.range(0, 500, 1, 1).selectExpr(
            "id DIV 500 AS id", f"{value_expr} AS value"
        )
        return (
            salted_left_join(spark.range(3), skewed_df, "id", [], [0])
            .select("value", F.spark_partition_id())
            .collect()
        )

    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert_same_rows(
            get_partition_assignments("id"), get_partition_assignments("499 - id")
        )


def test_lookup_join_matches_left_join_and_distributes_hot_key(spark):
    skewed_df = spark.range(6000).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 0 WHEN id % 2 = 0 THEN id END AS key", "id"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], "id")
        partition_sizes = Counter(
            row[0]
            for row in joined_df.select(F.spark_partition_id(), "value").collect()
        )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert max(partition_sizes.values()) < 2000


def test_flag_first_rows_flags_one_row_per_key(spark):
    df = spark.range(300).selectExpr("id % 3 AS key", "id DIV 30 AS value")
    flagged_df = flag_first_rows(df, "key", [F.desc("value")], "first")
    assert_same_rows(flagged_df.drop("first"), df)
    assert_same_rows(flagged_df.filter("first"), [(key, 9, True) for key in range(3)])


def test_skyband_keeps_rows_dominated_by_fewer_than_n_titles(spark):
    rng, n = random.Random(0), 3
    rows = [
        (i % 2, i, rng.random(), rng.choice(["Hot", f"Name {i}", f"Name {i % 40}"]))
        for i in range(2000)
    ]
    df = records_to_df(spark, rows, "key int, place int, x double, name string")
    retained_positions = {
        row.place for row in skyband(df, ["key"], "place", "x", n).collect()
    }
    for key, position, x, name in rows:
        dominating_titles = {
            other[3] for other in rows[:position] if other[0] == key and other[2] > x
        }
        assert (
            position in retained_positions
            or name in dominating_titles
            or len(dominating_titles) >= n
        )
    assert len(retained_positions) < 100


def test_skyband_distributes_unprunable_key_across_partitions(spark):
    df = spark.range(20_000).selectExpr("0 * id AS key", "id", "string(id) AS name")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        retained_rows = (
            skyband(df, ["key"], "id", "id", 3)
            .select("page_number", F.spark_partition_id())
            .collect()
        )
    page_sizes, partition_sizes = map(Counter, zip(*retained_rows))
    assert (
        len(retained_rows) == 20_000
        and max(page_sizes.values()) < 1300
        and max(partition_sizes.values()) < 8000
    )


def test_substring_join_matches_literally(spark):
    texts = ["", "Ballad", "Balladry, Saga", "Épopée 😀", "a.c"]
    substrings = [
        "",
        "a",
        "Ballad",
        "Balladr",
        "Ballads",
        "y, Saga",
        "😀",
        "a.c",
        "abc",
        "saga",
    ]
    input_dfs = records_to_df(spark, zip(texts * 2), "t string"), records_to_df(
        spark, zip(substrings * 2), "n string"
    )
    assert_same_rows(
        substring_join(input_dfs[0], "t", input_dfs[1], "n"),
        [(t, n) for t in texts for n in substrings if n in t],
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(160, True), (159, False)])
def test_key_set_is_broadcast_only_within_size_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(small_sides, "MAX_BROADCAST_BYTES", limit)
    keys = small_sides.KeySet.of(spark.range(30).selectExpr("id % 10 AS id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            "BroadcastHashJoin" in get_executed_plan(keys.select(spark.range(5, 15)))
        ) == is_broadcast
    assert_same_rows(keys.select(spark.range(5, 15)), spark.range(5, 10))
    assert_same_rows(keys.exclude(spark.range(5, 15)), spark.range(10, 15))


def test_quantiles_use_frequency_weights(spark):
    df = spark.range(100_000).selectExpr(
        "double(hash(id)) AS x", "double(NULL) AS none", "1 + id % 7 * id AS copies"
    )
    values, weights = np.array(df.select("x", "copies").collect()).T
    estimates_df = statistics.quantiles(df, ["x", "none"], F.col("copies"), [1, 50, 99])
    assert_same_rows(
        estimates_df.filter("column_name = 'none'"),
        [("none", percent, 0, None) for percent in (1, 50, 99)],
    )
    for _, percent, count, estimate in estimates_df.filter(
        "column_name = 'x'"
    ).collect():
        assert count == weights.sum() and estimate in values
        assert weights[values <= estimate].sum() / count == pytest.approx(
            percent / 100, abs=0.0005
        )


def test_describe_uses_frequency_weights(spark):
    rows = [
        (1e9 + 0.1, 5.0, None, 1),
        (1e9 + 0.2, None, None, 3),
        (1e9 + 0.7, None, None, 3),
    ]
    df = records_to_df(spark, rows, "many double, one double, none double, copies int")
    expanded = np.repeat([row[0] for row in rows], [row[3] for row in rows])
    summary_df = statistics.describe(df, ["many", "one", "none"], F.col("copies"))
    stats = {row[0]: tuple(row[1:]) for row in summary_df.collect()}
    assert stats["many"] == pytest.approx(
        (7, expanded.mean(), expanded.std(ddof=1), expanded.min(), expanded.max())
    )
    assert stats["one"] == (1, 5.0, None, 5.0, 5.0)
    assert stats["none"] == (0, None, None, None, None)
