"""Bayesian language identification from the text, declared language, domain suffix and host.

The prior is estimated from the other texts in the corpus. It starts from the corpus-wide language distribution
and is refined by suffix, domain and host, with each level smoothed towards its parent. The prior of a host with
two pages thus mostly reflects its domain, while that of a host with thousands reflects its own pages. The accuracy
of declared languages is also estimated from the corpus. A long text outweighs these signals; a short one doesn't.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showsift.llm.arrays import to_lists
from showsift.llm.frames import (
    prevent_inlining,
    map_texts,
    temp_column_name,
    row_key,
    join_by_row_key,
    with_group_aggregates,
)
from showsift.llm.language_model import SLICE_BYTES, UNDETERMINED, LanguageModel
from showsift.operators.skew import lookup_join
from showsift.sources.scratch import materialize

# Pseudocount (in texts) given to the parent level when estimating the distribution of a suffix, domain or host.
PRIOR_TEXTS = 5.0

# Country-code TLDs with one dominant language. They bias the prior until the corpus has texts with that suffix.
SUFFIXES_OF_LANGUAGE = {
    "de": ["at", "de"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe"],
    "fr": ["fr"],
    "it": ["it"],
    "ja": ["jp"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "zh": ["cn", "tw"],
}

# Matches the last two labels of a host, or the last three for a suffix such as co.uk.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)$"
)
_LEVELS = ("suffix", "domain", "host")


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    keys: Sequence[Column | str] = ("doc_id",),
    *,
    host: Column | None = None,
    declared: Column | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return ``keys``, ``lang``, ``confidence``, ``text_lang`` and ``accepted`` for each input row.

    ``lang`` is the most probable language, ``confidence`` is its posterior, and ``text_lang`` is the text-only
    prediction. A row is accepted if ``lang`` is a known language with a confidence of at least ``min_confidence``.

    A null or empty ``host`` and a null or unknown ``declared`` language are ignored. Null texts and texts
    without letters get ``und`` with confidence 0. Ties are broken alphabetically. Duplicate rows and rows
    with null keys are classified like any other. Other columns are ignored, and empty input produces
    empty output.
    """
    languages = model.languages
    scored = materialize(_score_texts(docs, model, keys, F.lit(host), F.lit(declared)))
    corpus_prior, declared_accuracy = _compute_corpus_stats(scored, len(languages))
    enriched = lookup_join(
        scored, _votes_by_host(scored, len(languages)), ["host"], "keys"
    )

    prior = F.zip_with(
        F.lit(corpus_prior), _suffix_hints(languages), lambda prob, hint: prob + hint
    )
    enriched = enriched.withColumn("prior", prior).withColumn(
        "prior", _normalize(F.col("prior"))
    )
    for level in _LEVELS:
        enriched = enriched.withColumn(
            "prior", _smooth_prior(F.col("prior"), F.col(f"{level}_votes"))
        )
    enriched = enriched.withColumn("prior", prevent_inlining(F.col("prior")))

    def log_posterior(log_likelihood: Column, index: Column) -> Column:
        mismatch_prob = (1 - declared_accuracy) / max(len(languages) - 1, 1)
        declared_prob = F.when(F.col("declared") == index, declared_accuracy).otherwise(
            mismatch_prob
        )
        return log_likelihood + F.log(declared_prob * F.get("prior", index))

    scores = prevent_inlining(F.transform("likelihoods", log_posterior))
    posteriors = enriched.select(
        "keys", "has_letters", "likelihoods", scores.alias("scores")
    )
    posteriors = posteriors.withColumn("posterior", _softmax(F.col("scores")))
    predictions = posteriors.select(
        "keys",
        _argmax_language(F.col("posterior"), languages).alias("lang"),
        F.when(F.col("has_letters"), F.array_max("posterior"))
        .otherwise(0.0)
        .alias("confidence"),
        _argmax_language(F.col("likelihoods"), languages).alias("text_lang"),
    )
    is_accepted = (F.col("lang") != UNDETERMINED) & (
        F.col("confidence") >= min_confidence
    )
    return predictions.select(
        "keys.*", "lang", "confidence", "text_lang", is_accepted.alias("accepted")
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    *,
    host: Column | None = None,
    declared: Column | None = None,
) -> DataFrame:
    """Return the rows accepted by ``identify_languages``, with all columns and ``lang`` set to the prediction.

    Rows with the same id and text all get the highest-confidence prediction among them.
    """
    predictions = identify_languages(
        docs, model, [row_key().alias("row_key")], host=host, declared=declared
    )
    best_lang = F.max(F.struct("confidence", "lang"))["lang"].alias("lang")
    match_col = temp_column_name()
    joined = join_by_row_key(
        docs,
        materialize(predictions.filter("accepted").groupBy("row_key").agg(best_lang)),
        match_col,
    )
    return (
        joined.filter(F.col(match_col).isNotNull())
        .withColumn("lang", F.col(match_col)["lang"])
        .drop(match_col)
    )


def _score_texts(
    docs: DataFrame,
    model: LanguageModel,
    keys: Sequence[Column | str],
    host: Column,
    declared: Column,
) -> DataFrame:
    """Score each text. ``votes`` is the text-only posterior, or null if the text has no letters."""

    def score_batch(texts: pa.Array) -> list:
        likelihoods, n_letters = model.log_likelihoods(texts)
        return [
            to_lists(
                likelihoods.ravel(), np.arange(len(texts) + 1) * len(model.languages)
            ),
            n_letters > 0,
        ]

    lang_tag = F.lower(F.regexp_extract(declared.cast("string"), r"^\s*([A-Za-z]*)", 1))
    features = docs.select(
        F.struct(*keys).alias("keys"),
        F.coalesce(F.lower(host.cast("string")), F.lit("")).alias("host"),
        (
            F.nullif(F.array_position(F.lit(list(model.languages)), lang_tag), F.lit(0))
            - 1
        )
        .cast("int")
        .alias("declared"),
        "text",
    )
    scored = map_texts(
        features,
        lambda: score_batch,
        "likelihoods array<double>, has_letters boolean",
        SLICE_BYTES,
    )
    return scored.withColumn(
        "votes", F.when(F.col("has_letters"), _softmax(F.col("likelihoods")))
    )


def _compute_corpus_stats(
    scored: DataFrame, n_languages: int
) -> tuple[list[float], float]:
    """Estimate the corpus-wide language distribution and the probability that a declared language is correct."""
    agreement = F.get("votes", "declared")
    votes, agreement_sum, n_declared = scored.agg(
        _elementwise_sum("votes", n_languages), F.sum(agreement), F.count(agreement)
    ).first()
    counts = np.array(votes) + 1
    # Smooth towards a prior of four correct declarations in five.
    return (counts / counts.sum()).tolist(), ((agreement_sum or 0) + 4) / (
        n_declared + 5
    )


def _votes_by_host(scored: DataFrame, n_languages: int) -> DataFrame:
    """Return one row per host with votes summed at the host, domain and suffix levels."""
    hosts = (
        scored.filter("host != ''")
        .groupBy("host")
        .agg(_elementwise_sum("votes", n_languages).alias("host_votes"))
    )
    parents = {
        "domain": F.regexp_extract("host", _DOMAIN_PATTERN, 1),
        "suffix": F.regexp_extract("host", r"\.([^.]+)$", 1),
    }
    hosts = materialize(hosts.withColumns(parents))
    for level in parents:
        hosts = with_group_aggregates(
            hosts,
            level,
            {f"{level}_votes": _elementwise_sum("host_votes", n_languages)},
            "host",
        )
    return hosts


def _elementwise_sum(column: str, size: int) -> Column:
    return F.array(
        *[F.coalesce(F.sum(F.col(column)[i]), F.lit(0.0)) for i in range(size)]
    )


def _suffix_hints(languages: Sequence[str]) -> Column:
    suffix_matches = [
        F.col("suffix").isin(SUFFIXES_OF_LANGUAGE.get(language, []))
        for language in languages
    ]
    return F.array(
        *[F.when(is_match, 1.0).otherwise(0.0) for is_match in suffix_matches]
    )


def _smooth_prior(prior: Column, votes: Column) -> Column:
    """Smooth a level's votes towards the parent prior, excluding the text's own votes (leave-one-out)."""
    other_votes = F.zip_with(
        votes, "votes", lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    return F.coalesce(
        _normalize(
            F.zip_with(
                other_votes, prior, lambda count, prob: count + PRIOR_TEXTS * prob
            )
        ),
        prior,
    )


def _normalize(weights: Column) -> Column:
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(weights, lambda w: w / total),
    )


def _softmax(scores: Column) -> Column:
    return _normalize(
        F.transform(scores, lambda score: F.exp(score - F.array_max(scores)))
    )


def _argmax_language(scores: Column, languages: Sequence[str]) -> Column:
    best_position = F.array_position(scores, F.array_max(scores)).cast("int")
    return F.when(
        F.col("has_letters"), F.element_at(F.lit(list(languages)), best_position)
    ).otherwise(UNDETERMINED)
