"""Tests that exact deduplication finds duplicates regardless of the merge tree's shape."""

from collections import Counter

from pyspark.sql import functions as F

from showsift.llm import exact_dedup
from showsift.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import documents
from tests.support import assert_same_rows, settings

LONG_TEXT = "word " * 200_000
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " "),
    (4, "\r\n"),
    (5, "a \tb"),
    (5, "a \tb"),
    (6, "a b"),
    (7, "A b"),
]
EDGE_CASE_ROWS += [
    (None, "a b"),
    (8, LONG_TEXT + "x"),
    (9, LONG_TEXT + "y"),
    (10, LONG_TEXT + " x"),
]


def test_finds_duplicates_with_deep_merge_tree_and_hot_key(spark):
    docs_df = spark.range(0, 3000, 1, 11).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 1, -1, id % 700)) AS text"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        actual = (
            find_exact_duplicates(docs_df, fan_in=2, node_entries=200)
            .drop("text_sha256")
            .collect()
        )
    texts = [-1 if n % 3 == 1 else n % 700 for n in range(3000)]
    group_sizes = Counter(texts)
    keep_ids = list(map(texts.index, texts))
    assert_same_rows(
        actual,
        [
            (n, keep_id, group_sizes[texts[n]], keep_id == n)
            for n, keep_id in enumerate(keep_ids)
        ],
    )


def test_handles_edge_case_rows(spark):
    result_df = find_exact_duplicates(
        documents(spark, EDGE_CASE_ROWS, ["key", "leaf", "keep_id"])
    )
    expected = [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 2),
        (4, 3, 2),
        (5, 5, 3),
        (5, 5, 3),
        (6, 5, 3),
        (7, 7, 1),
    ]
    assert_same_rows(
        result_df.select("doc_id", "keep_id", "group_size"),
        [*expected, (8, 8, 2), (9, 9, 1), (10, 8, 2)],
    )


def test_drop_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS, ["stays"]).select(
        "stays", "text", "doc_id"
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "stays"),
        [(n, "mine") for n in (1, 3, 5, 7, 8, 9, None)],
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda *_: F.lit("0" * 64))
    result_df = find_exact_duplicates(
        documents(spark, [(1, "one"), (2, "two"), (3, "one")])
    )
    assert_same_rows(result_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1)])


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
