"""Tests that line deduplication keeps a line repeated across many documents in only one of them."""

import pytest

from showsift.llm.line_dedup import drop_repeated_lines, find_candidate_duplicates
from showsift.operators import small_sides
from showsift.sources.scratch import materialize
from tests.llm.corpus import documents
from tests.support import assert_same_rows, get_executed_plan

FOOTER = "All Rights Reserved É"


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["broadcast", "shuffled"])
def test_handles_edge_case_rows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(small_sides, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rare_line = "only two documents hold this"
    short_line = "😀" * 19
    long_line = "x" * 1_000_000
    cases = [
        (
            1,
            f"{FOOTER}\n{FOOTER}\n{short_line}\n{rare_line}",
            f"{FOOTER}\n{FOOTER}\n{short_line}\n{rare_line}",
            4,
            0,
        ),
        (
            2,
            f"\t{FOOTER.upper()} \r\n{short_line}\n{rare_line}\n",
            f"{short_line}\n{rare_line}\n",
            4,
            1,
        ),
        (2, f"{rare_line}\n{FOOTER}", rare_line, 2, 1),
        (3, FOOTER, "", 1, 1),
        (3, FOOTER, "", 1, 1),
        (4, f"{FOOTER.lower()}\n{short_line}", f"{FOOTER.lower()}\n{short_line}", 2, 0),
        (5, f"{FOOTER}\n" * 20_000 + long_line, long_line, 20_001, 20_000),
        (6, None, "", 1, 0),
        (None, f"{FOOTER}\n{rare_line}", f"{FOOTER}\n{rare_line}", 2, 0),
    ]
    docs_df = documents(
        spark, [case[:2] for case in cases], ["n_lines", "row_key", "positions", "a.b"]
    )
    result_df = drop_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_dropped"]
    expected = [
        (doc_id, *expected_values, "mine") for doc_id, _, *expected_values in cases
    ]
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped", "row_key"), expected
    )


def test_filter_on_deduplicated_text_does_not_recompute_split(spark):
    docs_df = materialize(documents(spark, [(n, FOOTER) for n in range(3)]))
    assert (
        get_executed_plan(drop_repeated_lines(docs_df).filter("text != ''")).count(
            "split("
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_candidates_include_all_duplicates_with_few_false_positives(spark):
    lines_df = spark.range(0, 300_000, 1, 5).selectExpr(
        "id AS doc_id", "unhex(sha2(string(id % 299000), 256)) AS digest"
    )
    candidate_ids = {
        row.doc_id for row in find_candidate_duplicates(lines_df).collect()
    }
    assert {*range(1000), *range(299_000, 300_000)} <= candidate_ids
    assert len(candidate_ids) < 2000 + 0.01 * 300_000


def test_rejects_invalid_min_documents(spark):
    with pytest.raises(ValueError, match="min_documents"):
        drop_repeated_lines(documents(spark, []), min_documents=1)
