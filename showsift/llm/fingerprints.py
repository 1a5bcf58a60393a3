"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010), in pure Spark SQL.

A document is a bag of terms weighted by term frequency. Two fingerprints match in each slot with probability
equal to the generalised Jaccard similarity: the sum of the minimum weights over the sum of the maximum weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showsift.llm.frames import text_or_empty

# Unrelated samples collide with probability 1 / 65,536.
SLOT_BYTES = 2

# A slot's minimum score is exponentially distributed with mean 1 / n_words. It exceeds this multiple of the
# mean with a probability of about one in a million.
PRUNING_CUTOFF_MEANS = 14

# Bits of one hash allocated to each of a sample's four uniform draws. The first needs the most precision,
# as it distinguishes between the terms of a long text.
UNIFORM_BITS = (28, 12, 12, 12)


def fingerprint(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), n_samples: int = 64
) -> DataFrame:
    """Return one row per distinct value of ``keys``, with a binary ``fingerprint`` of ``n_samples`` slots.

    Terms are the lower-cased words of ``text``, split on ASCII whitespace. They are counted within each row
    and sampled in a partial aggregate, so only completed fingerprints are shuffled.

    Null, empty and blank texts share a fingerprint that matches no other. Null keys are grouped like any
    other key. Rows with the same key get one fingerprint based on each term's maximum count, so duplicate rows
    have no effect. Other columns are ignored, and empty input returns no rows.
    """
    if n_samples < 1:
        raise ValueError(f"n_samples must be at least 1, got {n_samples}")
    key_cols = [f"key_{i}" for i in range(len(keys))]
    terms = compute_term_frequencies(
        docs.select(*keys, text_or_empty()).toDF(*key_cols, "text"), key_cols
    )
    minima = terms.groupBy(*key_cols).agg(
        F.array(
            *[F.min(_weighted_minhash_value(slot)) for slot in range(n_samples)]
        ).alias("minima")
    )
    # A minimum score identifies the term and quantised weight that produced it, so its hash represents that sample.
    hex_hashes = F.transform(
        "minima",
        lambda min_score: F.hex(F.pmod(F.xxhash64(min_score), F.lit(256**SLOT_BYTES))),
    )
    slots = F.transform(hex_hashes, lambda slot: F.lpad(slot, 2 * SLOT_BYTES, "0"))
    return minima.select(*key_cols, F.unhex(F.array_join(slots, ""))).toDF(
        *keys, "fingerprint"
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two texts as the fraction of matching slots in their fingerprints."""
    starts = F.sequence(F.lit(1), F.octet_length(left), F.lit(SLOT_BYTES))
    matches = F.filter(
        starts,
        lambda pos: F.substring(left, pos, SLOT_BYTES)
        == F.substring(right, pos, SLOT_BYTES),
    )
    return F.array_size(matches) / F.array_size(starts)


def compute_term_frequencies(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per distinct word in each text: its hash ``term``, count ``weight`` and the text's ``n_words``.

    A text with no words yields a single term for the empty string.
    """
    words = F.split(F.lower(F.btrim("text", F.lit(" \t\n\v\f\r"))), r"\s+")
    hashed = texts.select(
        *keys,
        F.sort_array(F.transform(words, lambda word: F.xxhash64(word))).alias("hashes"),
    )
    ends_sql = "filter(sequence(1, size(hashes)), at -> NOT get(hashes, at) <=> hashes[at - 1]) AS ends"
    runs_sql = "inline_outer(arrays_zip(array_distinct(hashes), slice(array_prepend(ends, 0), 1, size(ends)), ends))"
    with_run_ends = hashed.selectExpr("*", ends_sql, "double(size(hashes)) AS n_words")
    terms = with_run_ends.selectExpr(
        *keys, "n_words", f"{runs_sql} AS (term, start, end)"
    )
    return terms.selectExpr(*keys, "n_words", "term", "double(end - start) AS weight")


def _weighted_minhash_value(slot: int) -> Column:
    """Return a term's score for one slot. The term with the minimum score is sampled.

    The method draws ``r`` and ``c`` from Gamma(2, 1) and ``beta`` uniformly, quantises the weight to
    ``t = floor(ln(weight) / r + beta)`` and scores ``c / exp(r * (t - beta + 1))``. With uniform ``u`` and
    ``v``, ``r = -ln(u * v)`` and ``beta = ln(v) / ln(u * v)`` have the same joint distribution, and the score
    becomes ``c * u * (u * v) ** t``, where low-weight terms have ``t = 0``. Logarithms dominate the cost, so
    terms are pruned when a cheap lower bound on their score exceeds the cutoff.
    """
    u, v, *factors = _uniform_draws_sql(slot)
    product = " * ".join(factors)
    is_low_weight = f"weight * {u} < 1"
    lower_bound = f"(1 - {product}) * {u} * if({is_low_weight}, 1D, {v} / weight)"
    t = f"floor(ln({v} / weight) / ln({u} * {v}))"
    score = f"-ln({product}) * {u} * if({is_low_weight}, 1D, pow({u} * {v}, {t}))"
    return F.expr(
        f"if({lower_bound} * n_words > {PRUNING_CUTOFF_MEANS}, NULL, {score})"
    )


def _uniform_draws_sql(slot: int) -> list[str]:
    """Build SQL for four uniform draws in the open interval (0, 1), determined only by the term and the slot."""
    bit_fields = zip(accumulate(UNIFORM_BITS, initial=0), UNIFORM_BITS)
    draws = [
        (f"(shiftright(xxhash64(term ^ {slot}L), {shift}) & {2**bits - 1}L)", bits)
        for shift, bits in bit_fields
    ]
    return [f"(({draw} + 0.5D) * {2**-bits}D)" for draw, bits in draws]
