"""Estimate each document's domain probabilities from labelled examples, in pure Spark SQL.

Later domains take precedence over earlier ones. Each has its own Bernoulli naive Bayes model that separates it
from all earlier domains using discriminative features: terms and lexical diversity. No amount of evidence for
an earlier domain can override the evidence for a later one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showsift.llm.frames import prevent_inlining, matrix_sql, text_or_empty
from showsift.sources.scratch import materialize

# A token is a run of letters and digits, or a run of other non-whitespace characters.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"

# Feature selection thresholds. A feature's association with a domain must be significant even among a million
# terms, and it must be at least MIN_LIFT times as frequent in one class. Weaker features, such as common words,
# are mostly redundant, and naive Bayes would count each as independent evidence.
MIN_CHI_SQUARED = 30.0
MIN_LIFT = 10


@dataclass(frozen=True)
class DomainClassifier:
    """Base log odds and feature weights that score each domain except the first against all earlier domains.

    A text with ``k`` times ``usual_tokens`` tokens is ``k`` times as likely to contain a rare feature by chance,
    so the feature's weight is discounted accordingly.
    """

    domains: tuple[str, ...]
    base_scores: Sequence[float]
    feature_scores: Mapping[str, Sequence[float]]
    usual_tokens: float = math.inf

    def classify(
        self, docs: DataFrame, keys: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Return ``keys``, ``n_tokens`` and ``posterior`` (an array in ``domains`` order) for each input row.

        This is a single scan with no shuffle. Null and blank texts have no tokens and no features.
        """
        df = _with_features(docs.select(F.struct(*keys).alias("keys"), "text"))
        binary_probs = F.transform(
            self._log_odds(), lambda score: 1 / (1 + F.exp(-score))
        )
        probs = [
            F.lit(1.0),
            *[F.col("chances")[i] for i in range(len(self.base_scores))],
        ]
        posteriors = [
            math.prod([1 - p for p in probs[i + 1 :]], start=prob)
            for i, prob in enumerate(probs)
        ]
        df = df.withColumn("chances", prevent_inlining(binary_probs))
        return df.select("keys.*", "n_tokens", F.array(*posteriors).alias("posterior"))

    def _log_odds(self) -> Column:
        vocab = [F.lit(feature) for feature in self.feature_scores]
        matrix = matrix_sql(self.feature_scores.values())
        weights = F.map_from_arrays(
            F.array(vocab).cast("array<string>"), F.expr(matrix)
        )
        # Round to limit the number of distinct posteriors, since mixing treats documents that share one as a group.
        length_penalty = (
            F.rint(
                4 * F.log(F.greatest(F.col("n_tokens") / self.usual_tokens, F.lit(1.0)))
            )
            / 4
        )

        def add_weight(score: Column, weight: Column) -> Column:
            return score + F.least(
                weight, F.greatest(weight - length_penalty, F.lit(0.0))
            )

        matched_features = F.filter("features", lambda feature: feature.isin(vocab))
        initial = F.lit(list(self.base_scores)).cast("array<double>")
        return F.aggregate(
            matched_features,
            initial,
            lambda acc, x: F.zip_with(acc, weights[x], add_weight),
        )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = 10_000,
    max_features: int = 1024,
) -> DomainClassifier:
    """Fit a classifier on the documents that ``labels`` (``doc_id``, ``domain``) assigns to one of ``domains``.

    Uses at most ``max_examples`` labelled documents, sampled by a hash of their id, and at most ``max_features``
    features per domain. Labels that are null, name another domain or match no document are ignored. A domain
    with no examples is never predicted; with no examples at all, every document is assigned to the first domain.
    """
    valid_labels = labels.select("doc_id", "domain").filter(
        F.col("domain").isin(list(domains))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "domain").limit(
        max_examples
    )
    examples = _with_features(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    # Add an empty-string sentinel feature to every example so that the same pass also counts the examples.
    exploded = examples.select(
        "domain",
        "n_tokens",
        F.explode_outer(F.array_append("features", "")).alias("feature"),
    )
    per_domain = F.array(
        *[F.count_if(F.col("domain") == domain) for domain in domains]
    ).alias("counts")
    counts = materialize(
        exploded.filter("feature IS NOT NULL")
        .groupBy("feature")
        .agg(per_domain, F.avg("n_tokens"))
    )
    _, class_sizes, avg_tokens = counts.filter("feature = ''").first() or (
        "",
        [0] * len(domains),
        1,
    )

    models = [
        _fit_naive_bayes(counts, class_sizes, i, max_features)
        for i in range(1, len(domains))
    ]
    features = sorted({feature for _, weights in models for feature in weights})
    feature_scores = {
        feature: [weights.get(feature, 0.0) for _, weights in models]
        for feature in features
    }
    return DomainClassifier(
        tuple(domains), [bias for bias, _ in models], feature_scores, max(avg_tokens, 1)
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and ``features``: the distinct tokens plus the type-token ratio, bucketed into tenths."""
    df = df.withColumn(
        "tokens",
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(TOKEN_PATTERN), 0),
    )
    df = df.withColumns(
        {
            "n_tokens": F.size("tokens").cast("bigint"),
            "terms": F.array_distinct("tokens"),
        }
    )
    diversity_feature = F.concat(
        F.lit("variety "), F.floor(F.try_divide(F.size("terms") * 10.0, "n_tokens"))
    )
    return df.withColumn("features", F.array_append("terms", diversity_feature))


def _fit_naive_bayes(
    counts: DataFrame, class_sizes: Sequence[int], domain_index: int, max_features: int
) -> tuple[float, dict[str, float]]:
    """Fit one domain against all earlier ones, returning the bias (log odds with no features) and feature weights."""
    n_pos = class_sizes[domain_index]
    n_neg = sum(class_sizes[:domain_index])
    if not n_pos or not n_neg:
        return (math.inf if n_pos else -math.inf), {}
    pos_count = F.col("counts")[domain_index]
    neg_count = sum(F.col("counts")[i] for i in range(domain_index))
    rates = (pos_count / n_pos, neg_count / n_neg)
    pooled_rate = (pos_count + neg_count) / (n_pos + n_neg)
    chi_squared = F.try_divide(
        (rates[0] - rates[1]) ** 2,
        pooled_rate * (1 - pooled_rate) * (1 / n_pos + 1 / n_neg),
    )
    selected = counts.filter(
        (chi_squared >= MIN_CHI_SQUARED)
        & (F.greatest(*rates) >= MIN_LIFT * F.least(*rates))
    )
    # Smooth each class with one pseudo-example that has the feature at the pooled rate.
    probs = (pos_count + pooled_rate) / (n_pos + 1), (neg_count + pooled_rate) / (
        n_neg + 1
    )
    ranked = selected.orderBy(chi_squared.desc(), "feature").select("feature", *probs)

    bias, weights = math.log(n_pos / n_neg), {}
    for feature, pos_prob, neg_prob in ranked.take(max_features):
        absent_log_ratio = math.log((1 - pos_prob) / (1 - neg_prob))
        bias += absent_log_ratio
        weights[feature] = math.log(pos_prob / neg_prob) - absent_log_ratio
    return bias, weights
