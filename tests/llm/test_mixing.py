"""Tests that fitted sampling rates meet each domain's target token share, even with soft domain assignments."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from showsift.llm.domain_classifier import DomainClassifier, fit_domain_classifier
from showsift.llm.mixing import MixConfig, fit_rates, mix, plan_mix
from showsift.sources.records import records_to_df
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, get_executed_plan

LABEL_SCHEMA = "doc_id bigint, domain string"
KEYWORD_CLASSIFIER = DomainClassifier(("plain", "marked"), [-50.0], {"mark": [100.0]})


def test_rates_meet_targets_and_match_reference_projected_gradient_descent(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 1000, 400)
    posteriors = rng.dirichlet([0.3, 0.1, 0.1], 400)
    docs_df = records_to_df(
        spark,
        zip(range(400), token_counts, posteriors),
        "id int, n_tokens bigint, posterior array<double>",
    )
    rates = fit_rates(
        docs_df,
        "abc",
        MixConfig({"a": 3, "b": 14, "c": 3}, total_tokens=100_000, tolerance=0.005),
    )
    actual = np.array(
        [
            rate
            for _, rate in sorted(docs_df.select("id", rates.of("posterior")).collect())
        ]
    )
    targets = np.array([15_000, 70_000, 15_000])
    expected = np.zeros(400)
    for _ in rates.steps:
        residuals = expected * token_counts @ posteriors - targets
        expected = np.maximum(
            expected - posteriors @ (residuals / (token_counts @ posteriors)), 0
        )
    assert actual == pytest.approx(expected) and actual.min() == 0
    assert actual * token_counts @ posteriors == pytest.approx(targets, abs=500)


def test_copy_counts_match_rates_and_rare_domain_is_capped_at_max_rate(spark):
    docs_df = documents(
        spark, [(n, "mark a" if n % 10 == 0 else "b c") for n in range(2000)]
    )
    plan_df = plan_mix(
        docs_df,
        KEYWORD_CLASSIFIER,
        MixConfig({"plain": 1, "marked": 1}, total_tokens=3600, max_rate=2.5),
    )
    domain_stats = {
        row[0]: row[1:]
        for row in plan_df.groupBy("domain")
        .agg(F.avg("rate"), F.sum("copies"))
        .collect()
    }
    assert domain_stats["plain"] == (0.5, pytest.approx(900, abs=70))
    assert domain_stats["marked"] == (2.5, pytest.approx(500, abs=25))


def test_handles_edge_case_rows(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (2, None), (3, " ")]
    rows += [(4, "a " * 199_994), (5, "a " * 99_999 + "MARK")]
    docs_df = documents(
        spark, rows, ["rate", "copies", "posterior", "row_key", "tokens"]
    )
    mixed_df = mix(docs_df, KEYWORD_CLASSIFIER, MixConfig({"plain": 1, "marked": 1}))
    assert mixed_df.columns == docs_df.columns
    assert Counter(
        row.doc_id for row in mixed_df.where("copies = 'mine'").collect()
    ) == {1: 2, None: 1, 4: 1, 5: 2}


def test_classifier_predicts_true_domain_of_held_out_documents(spark):
    rng = random.Random(0)
    # "grumblewort" is a made-up insult.
    text_generators = {
        "prose": lambda: generate_text(rng, 80),
        "rude": lambda: f"{generate_text(rng, 70)} Grumblewort {generate_text(rng, 10)}",
        "junk": lambda: f"{generate_text(rng, 1)} " * 80,
    }
    domains = rng.choices(list(text_generators), [4, 1, 1], k=600)
    docs_df = documents(
        spark,
        [(n, text_generators[domain]()) for n, domain in enumerate(domains)],
        ["domain"],
    )
    labels_df = records_to_df(
        spark,
        [*enumerate(domains[:400]), (0, None), (None, "rude"), (999, "junk"), (1, "?")],
        LABEL_SCHEMA,
    )
    classifier = fit_domain_classifier(
        docs_df, labels_df, [*text_generators, "unseen"], max_examples=300
    )
    classified_df = classifier.classify(docs_df.where("doc_id >= 400"))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_executed_plan(classified_df)
    )
    true_domain_probs = [
        row.posterior[list(text_generators).index(domains[row.doc_id])]
        for row in classified_df.collect()
    ]
    assert len(true_domain_probs) == 200 and np.mean(true_domain_probs) > 0.97


def test_later_domain_takes_precedence_over_many_earlier_domain_features(spark):
    rng, noise = random.Random(0), " ".join(
        symbol * size for symbol in "#$%&*" for size in range(2, 8)
    )
    # "grumblewort" is a made-up insult.
    suffixes = {"prose": "", "junk": noise, "rude": "grumblewort"}
    domains = ["prose", "prose", "junk", "rude"] * 50
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(rng, 80)} {suffixes[domain]}")
            for n, domain in enumerate(domains)
        ],
    )
    noisy_df = documents(
        spark,
        [(n, f"{generate_text(rng, 80)} {noise} grumblewort") for n in range(200, 210)],
    )
    labels_df = records_to_df(spark, enumerate(domains + ["rude"] * 5), LABEL_SCHEMA)
    classified_df = fit_domain_classifier(
        docs_df.union(noisy_df), labels_df, list(suffixes)
    ).classify(noisy_df)
    assert min(row.posterior[2] for row in classified_df.collect()) > 0.99


def test_single_term_is_downweighted_in_long_text(spark):
    classifier = DomainClassifier(
        ("plain", "marked"), [-3.0], {"mark": [6.0]}, usual_tokens=100
    )
    docs_df = documents(
        spark, [(n, "a " * (n - 1) + "mark") for n in (1, 100, 2000, 200_000)]
    )
    marked_probs = [
        row.posterior[1] for row in sorted(classifier.classify(docs_df).collect())
    ]
    assert marked_probs == pytest.approx([0.953, 0.953, 0.5, 0.047], abs=0.001)


def test_handles_empty_labels_and_empty_input(spark):
    docs_df = documents(spark, [(1, "a b")])
    untrained_classifier = fit_domain_classifier(
        docs_df, records_to_df(spark, [], LABEL_SCHEMA), ["plain", "marked"]
    )
    config = MixConfig({"plain": 1, "marked": 3})
    assert_same_rows(
        plan_mix(docs_df, untrained_classifier, config),
        [(1, 2, [1.0, 0.0], "plain", 1.0, 1)],
    )
    assert mix(documents(spark, []), untrained_classifier, config).collect() == []


def test_rejects_invalid_mix_config(spark):
    with pytest.raises(ValueError, match="weights"):
        MixConfig({"plain": 0})
    with pytest.raises(ValueError, match="unknown domains"):
        plan_mix(documents(spark, []), KEYWORD_CLASSIFIER, MixConfig({"other": 1}))
