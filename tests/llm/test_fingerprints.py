"""Tests that fingerprint collision rates match the weighted Jaccard similarity of the texts."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from showsift.llm.fingerprints import fingerprint, estimate_similarity
from tests.llm.corpus import documents
from tests.support import get_executed_plan

# Pairs of term weight vectors. The first two pairs have identical term sets and differ only in their weights.
WEIGHTS = [
    ([1] * 50, [4] * 50),
    ([90, 1, 1], [30, 30, 1]),
    ([1] * 300 + [0] * 100, [0] * 100 + [1] * 300),
    ([2], [3]),
]


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    rng = random.Random(0)
    texts = []
    expected = []
    n_trials = 300
    n_samples = 16
    for weight_pair in WEIGHTS:
        for _ in range(n_trials):
            terms = [f"{rng.getrandbits(40):x}" for _ in weight_pair[0]]
            term_counts = [
                Counter(dict(zip(terms, weights))) for weights in weight_pair
            ]
            texts += [" ".join(counts.elements()) for counts in term_counts]
        expected.append(
            (term_counts[0] & term_counts[1]).total()
            / (term_counts[0] | term_counts[1]).total()
        )
    fingerprints_df = fingerprint(
        documents(spark, enumerate(texts)), n_samples=n_samples
    )
    pairs_df = fingerprints_df.groupBy(F.expr("doc_id div 2")).agg(
        estimate_similarity(F.min("fingerprint"), F.max("fingerprint"))
    )
    rates = np.array([rate for _, rate in sorted(pairs_df.collect())]).reshape(
        len(WEIGHTS), n_trials
    )
    expected = np.array(expected)
    expected_std = np.sqrt(expected * (1 - expected) / n_samples)
    assert (
        abs(rates.mean(axis=1) - expected) < 4 * expected_std / np.sqrt(n_trials)
    ).all()
    assert np.allclose(rates.std(axis=1), expected_std, rtol=0.2)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "B a\ta"),
        (4, "B a\ta"),
        (None, " a a b"),
        (5, long_text),
        (6, long_text[:5000]),
    ]
    result_df = fingerprint(
        documents(spark, rows, ["term", "weight", "fingerprint"]), n_samples=8
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    fingerprints = dict(result_df.collect())
    assert (
        fingerprints[1]
        == fingerprints[2]
        == fingerprints[3]
        != fingerprints[4]
        == fingerprints[None]
    )
    assert (
        fingerprints[5] != fingerprints[6]
        and len(fingerprints) == 7
        and set(map(len, fingerprints.values())) == {16}
    )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint(documents(spark, []), n_samples=2).collect() == []
