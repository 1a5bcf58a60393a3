"""Corpus resampling to target domain weights with soft domain assignments, in pure Spark SQL.

A document with sampling rate ``r`` contributes ``r * n_tokens * posterior[d]`` expected tokens to domain ``d``.
Rates are fitted by projected gradient descent on the squared errors of the domain totals, each divided by the
domain's available tokens. Per token, the objective has curvature at most 1, so a step size of 1 always descends.

Each step is a single aggregation that returns one value per domain. Intermediate rates are never stored: a
document's rate is recomputed from its posterior and the step history.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showsift.llm.domain_classifier import DomainClassifier
from showsift.llm.frames import matrix_sql, temp_column_name, row_key, join_by_row_key
from showsift.sources.scratch import materialize

POSTERIORS_PER_TASK = 100_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the target domain mix.

    ``weights`` are relative; unlisted domains get 0. ``total_tokens`` defaults to the size at which the
    highest-weighted domain present in the data is used exactly once. Sampling rates are capped at
    ``max_rate``. Fitting stops when every domain total is within ``tolerance * total_tokens`` of its target,
    when the totals converge, or after ``max_steps``.
    """

    weights: Mapping[str, float]
    total_tokens: float | None = None
    max_rate: float = math.inf
    tolerance: float = 0.001
    max_steps: int = 60

    def __post_init__(self):
        if (
            min(self.weights.values(), default=0) < 0
            or sum(self.weights.values()) <= 0
            or self.max_rate <= 0
        ):
            raise ValueError(
                f"need weights that are not negative nor all 0, and a positive max_rate: {self}"
            )


@dataclass(frozen=True)
class SamplingRates:
    """Fitted sampling rates, with per-domain ``targets`` and ``expected`` tokens, which differ if infeasible."""

    steps: Sequence[Sequence[float]]
    max_rate: float
    targets: Sequence[float]
    expected: Sequence[float]

    def of(self, posterior_col: str) -> Column:
        """Return each row's sampling rate, computed from the given posterior column."""
        return F.expr(_projected_gradient_sql(posterior_col, self.steps, self.max_rate))


def fit_rates(
    classified: DataFrame, domains: Sequence[str], config: MixConfig
) -> SamplingRates:
    """Fit sampling rates, initialized to 0, for rows with ``n_tokens`` and a ``posterior`` over ``domains``."""
    if unknown_domains := set(config.weights) - set(domains):
        raise ValueError(f"the recipe names unknown domains: {sorted(unknown_domains)}")
    # Documents with the same posterior always have the same rate, so pre-aggregate them.
    tokens_by_posterior = materialize(
        classified.groupBy("posterior").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    tokens_by_posterior = materialize(
        tokens_by_posterior.coalesce(
            tokens_by_posterior.count() // POSTERIORS_PER_TASK + 1
        )
    )

    def sum_domain_tokens(rate_sql: str) -> list[float]:
        sums = [
            f"coalesce(sum(drawn * posterior[{i}]), 0)" for i in range(len(domains))
        ]
        return list(
            tokens_by_posterior.selectExpr(
                "posterior", f"{rate_sql} * n_tokens AS drawn"
            )
            .selectExpr(*sums)
            .first()
        )

    available_tokens = sum_domain_tokens("1D")
    targets = _compute_token_targets(
        [config.weights.get(domain, 0.0) for domain in domains],
        available_tokens,
        config.total_tokens,
    )
    steps, expected, abs_tolerance = (
        [],
        [0.0] * len(domains),
        config.tolerance * sum(targets),
    )
    while (
        len(steps) < config.max_steps
        and _max_abs_diff(expected, targets) > abs_tolerance
    ):
        steps.append(
            [
                (target - current) / size if size else 0.0
                for target, current, size in zip(targets, expected, available_tokens)
            ]
        )
        previous, expected = expected, sum_domain_tokens(
            _projected_gradient_sql("posterior", steps, config.max_rate)
        )
        if _max_abs_diff(expected, previous) < abs_tolerance / config.max_steps:
            break
    return SamplingRates(steps, config.max_rate, targets, expected)


def plan_mix(
    docs: DataFrame, classifier: DomainClassifier, config: MixConfig, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``posterior``, most likely ``domain``, ``rate`` and ``copies`` for each row.

    ``copies`` is the rate stochastically rounded using a hash of the document and ``seed``, so it is unbiased
    and deterministic across task retries. Null and blank texts have no tokens and a rate of 0. Ties go to the
    first domain. Rows with a null id are sampled like any other; duplicate rows are counted separately and
    get the same ``copies``. Other columns are ignored, and empty input produces empty output.
    """
    return _build_sampling_plan(docs, classifier, config, seed).drop("row_key")


def mix(
    docs: DataFrame, classifier: DomainClassifier, config: MixConfig, seed: int = 0
) -> DataFrame:
    """Resample ``docs``, emitting each row ``copies`` times according to ``plan_mix`` and preserving all columns."""
    copy_counts = (
        _build_sampling_plan(docs, classifier, config, seed)
        .filter("copies > 0")
        .select("row_key", "copies")
        .distinct()
    )
    match_col = temp_column_name()
    sampled = join_by_row_key(docs, materialize(copy_counts), match_col).filter(
        F.col(match_col).isNotNull()
    )
    return sampled.withColumn(
        match_col, F.explode(F.sequence(F.lit(1), F.col(match_col)["copies"]))
    ).drop(match_col)


def _build_sampling_plan(
    docs: DataFrame, classifier: DomainClassifier, config: MixConfig, seed: int
) -> DataFrame:
    classified = materialize(
        classifier.classify(docs, ["doc_id", row_key().alias("row_key")])
    )
    rates = fit_rates(classified, classifier.domains, config)
    best_position = F.array_position("posterior", F.array_max("posterior")).cast("int")
    uniform_sample = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key"), 11) / 2**53
    )
    with_rates = classified.withColumns(
        {
            "domain": F.element_at(F.lit(list(classifier.domains)), best_position),
            # Round to mask floating-point differences caused by summation order.
            "rate": F.when(
                F.col("n_tokens") > 0, F.round(rates.of("posterior"), 9)
            ).otherwise(0.0),
        }
    )
    return with_rates.withColumn("copies", F.floor(F.col("rate") + uniform_sample))


def _compute_token_targets(
    weights: Sequence[float],
    available_tokens: Sequence[float],
    total_tokens: float | None,
) -> list[float]:
    shares = [weight / sum(weights) for weight in weights]
    if total_tokens is None:
        share, tokens = max(
            (
                (share, size)
                for share, size in zip(shares, available_tokens)
                if share and size
            ),
            default=(1, 0),
        )
        total_tokens = tokens / share
    return [share * total_tokens for share in shares]


def _projected_gradient_sql(
    posterior_col: str, steps: Sequence[Sequence[float]], max_rate: float
) -> str:
    """Build SQL that computes a document's rate by applying each gradient step and clipping to ``[0, max_rate]``."""
    if not steps:
        return "0D"
    update_sql = " + ".join(
        ["rate", *[f"{posterior_col}[{i}] * step[{i}]" for i in range(len(steps[0]))]]
    )
    return f"aggregate({matrix_sql(steps)}, 0D, (rate, step) -> least(greatest({update_sql}, 0D), double('{max_rate}')))"


def _max_abs_diff(first: Sequence[float], second: Sequence[float]) -> float:
    return max(abs(a - b) for a, b in zip(first, second))
