"""Tests that substring deduplication is exact regardless of how texts are partitioned into blocks."""

import random

import numpy as np
import pytest

from showsift.llm.recompression import window_anchors
from showsift.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import generate_edge_case_corpus, documents, words_of
from tests.support import assert_same_rows, get_executed_plan


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words = words_of(text)
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        results.append(
            (
                doc_id,
                " ".join(w for n, w in enumerate(words) if n not in removed_positions),
                len(words),
                len(removed_positions),
            )
        )
        seen.update(windows)
    return results


@pytest.mark.parametrize("width", [1, 2, 5, 13, 50])
@pytest.mark.parametrize("n_distinct", [1, 2, 3, 8, 1000])
def test_identical_windows_have_same_anchor_regardless_of_context(width, n_distinct):
    rng = np.random.default_rng(width)
    passages = [
        np.repeat(rng.integers(n_distinct, size=60), rng.geometric(0.8, 60))
        for _ in range(20)
    ]
    slices = rng.integers([20, 30, 30], size=(600, 3))
    codes = np.concatenate(
        [
            passages[index][start : start + 40 + extra_length]
            for index, start, extra_length in slices
        ]
    )
    anchors = window_anchors(
        rng.integers(2**64, size=n_distinct, dtype=np.uint64)[codes], width
    )
    anchor_by_window = {}
    for start in range(len(codes) - width + 1):
        assert (
            anchor_by_window.setdefault(
                codes[start : start + width].tobytes(), anchors[start]
            )
            == anchors[start]
        )


def test_adjacent_windows_share_anchors():
    hashes = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    assert len(set(window_anchors(hashes, 13))) < 0.3 * len(hashes)


@pytest.mark.parametrize("width", [3, 50])
def test_matches_brute_force_with_many_small_blocks(spark, width):
    rng = random.Random(width)
    rows = generate_edge_case_corpus(1) + [
        (20_000 + n, " ".join(rng.choices("ab", k=80))) for n in range(30)
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), width, block_bytes=10_000
    )
    assert_same_rows(result_df.drop("removed"), brute_force_dedup(rows, width))


def test_handles_edge_case_rows_and_reports_removed_spans(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c a b c"),
        (1, "a b c"),
        (2, "a b c x\na  b c a"),
        (2, "a b"),
        (3, None),
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows, ["block", "address", "n_words"]), width=3
    )
    assert "ReusedExchange" in get_executed_plan(result_df)
    expected = [
        (1, "a b c a b c", []),
        (1, "a b c", []),
        (2, "x", [(0, 3), (4, 8)]),
        (2, "a b", []),
        (3, "", []),
    ]
    assert_same_rows(
        [
            (row.doc_id, row.text, list(map(tuple, row.removed)))
            for row in result_df.collect()
        ],
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_handles_empty_input_and_empty_text(spark, rows):
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)).drop("removed"),
        brute_force_dedup(rows, 13),
    )
