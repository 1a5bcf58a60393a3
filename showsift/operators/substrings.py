"""A substring containment join that avoids a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ANCHOR_LENGTH = 6


def substring_join(
    texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Return the distinct pairs where ``text_col`` contains ``pattern_col`` as a literal substring.

    A text can only contain a pattern if it contains the pattern's prefix. Text n-grams are therefore
    equi-joined to pattern prefixes, and each candidate pair is then checked on the full values.
    """
    ngrams_sql = f"""array_union(array(''), flatten(transform(
        sequence(1, length({text_col})),
        start -> transform(sequence(1, {_ANCHOR_LENGTH}), size -> substr({text_col}, start, size)))))"""
    ngrams = (
        texts.select(text_col)
        .distinct()
        .withColumn("_anchor", F.explode(F.expr(ngrams_sql)))
    )
    prefixes = (
        patterns.select(pattern_col)
        .distinct()
        .withColumn("_anchor", F.substring(pattern_col, 1, _ANCHOR_LENGTH))
    )
    return (
        ngrams.join(prefixes, "_anchor")
        .filter(f"contains({text_col}, {pattern_col})")
        .drop("_anchor")
    )
