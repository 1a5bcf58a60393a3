"""Tests that the Jaccard join finds the same connected components as brute force under each candidate generation strategy."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from showsift.llm import jaccard_join as join
from showsift.llm.jaccard_join import drop_near_duplicates, jaccard_join
from showsift.llm.prefix_filter import MAX_MATCHES, choose_match_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = words_of(ascii_lower(text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def generate_near_duplicate_chains(seed: int) -> list[tuple[int, str | None]]:
    """Generate chains of edited copies, so many pairs fall near any threshold and components are connected transitively."""
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.choice([4, 12, 60, 60, 200])) for _ in range(12)]
    for _ in range(300):
        text = apply_random_edits(rng, rng.choice(texts), rng.randrange(4))
        texts.append(
            rng.choice(
                [
                    text,
                    text,
                    text.upper(),
                    f"{text} {generate_text(rng, 3)}",
                    text.partition(" ")[2] or text,
                ]
            )
        )
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "spreading"),
    [
        (2, "0.85", {"max_rare": 1000}),
        (1, "0.9", {"max_rare": 1, "chunk_weight": 3000}),
        (5, "0.7", {"chunk_weight": 2000}),
    ],
    ids=["by_pairs", "by_crowds", "by_both"],
)
def test_components_and_link_counts_match_brute_force(
    spark, width, threshold, spreading
):
    rows = generate_near_duplicate_chains(width)
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles}
    n_links = Counter()
    for a, b in combinations(filter(shingles.get, shingles), 2):
        if Fraction(
            len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b])
        ) >= Fraction(threshold):
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
            n_links.update([a, b])
    result = jaccard_join(
        documents(spark, rows), width, float(threshold), count_links=True, **spreading
    )
    assert_same_rows(
        result.documents,
        [(n, len(shingles[n]), min(components[n]), n_links[n]) for n in shingles],
    )
    for a, b, similarity in result.links.collect():
        assert a > b and similarity == len(shingles[a] & shingles[b]) / len(
            shingles[a] | shingles[b]
        ) >= float(threshold)


def test_large_near_duplicate_cluster_is_verified_once_in_small_tiles(
    spark, monkeypatch
):
    def verify_spy(tiles_df, *args):
        tile_sizes.extend(
            row["count"]
            for row in tiles_df.groupBy("pivot", "chunk", "visit").count().collect()
        )
        return original_verify(tiles_df, *args)

    tile_sizes = []
    original_verify = join._verified
    base_text = generate_text(random.Random(0), 100)
    monkeypatch.setattr(join, "_verified", verify_spy)
    result = jaccard_join(
        documents(spark, [(n, f"{base_text} copy{n}") for n in range(3000)]),
        chunk_weight=50_000,
    )
    assert {row.component_id for row in result.documents.collect()} == {0}
    assert max(tile_sizes) < 200 and sum(tile_sizes) < 3100


def test_counts_links_across_chunks_of_large_cluster_and_edge_case_rows(spark):
    base_text = generate_text(random.Random(0), 100)
    long_text = " ".join(map(str, range(100_000)))
    near_duplicates = [(n, f"{base_text} copy{n % 1000}") for n in range(10, 3010)]
    edge_cases = [
        (1, long_text),
        (1, long_text),
        (1, long_text[1000:]),
        (2, long_text[1000:]),
        (None, long_text),
        (3, None),
        (4, ""),
        (5, "alone"),
    ]
    docs_df = documents(
        spark, near_duplicates + edge_cases, ["n_links", "copies", "set_digest"]
    )
    result_df = jaccard_join(
        docs_df, count_links=True, chunk_weight=50_000
    ).documents.select("doc_id", "n_links")
    assert_same_rows(
        result_df,
        [(1, 3)] * 3
        + [(2, 3), (3, 0), (4, 0), (5, 0)]
        + [(n, 2999) for n, _ in near_duplicates],
    )


def test_count_links_on_empty_input_returns_no_rows(spark):
    result_df = jaccard_join(documents(spark, []), count_links=True).documents
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
        and result_df.collect() == []
    )


def test_prefix_extends_until_next_shingle_is_too_frequent():
    frequencies = np.array(
        [[2] * 100, [2] * 13 + [10_000] * 87, [2] * 11 + [10_000] * 89]
    ).ravel()
    assert choose_match_counts(
        frequencies, np.arange(4) * 100, spare=np.full(3, 10)
    ).tolist() == [MAX_MATCHES, 3, 1]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(100_000)))
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "A b c d e"),
        (3, "a b c x"),
        (None, "a b c d"),
        (4, None),
        (5, " "),
    ]
    docs_df = documents(
        spark,
        [*rows, (7, long_text), (6, long_text[1000:])],
        ["component_id", "pivot", "block"],
    )
    deduped_df = drop_near_duplicates(docs_df, width=1, threshold=0.8)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "pivot"),
        [(n, "mine") for n in (1, 3, None, 4, 5, 6)],
    )
