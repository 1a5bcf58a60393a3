"""Skyband pruning: keep the rows that can rank in the top n under some pair of minimum thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from showsift.operators.skew import get_salt_bucket_count


def skyband(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    measure: str,
    n: int,
    can_dominate: str = "true",
    page_size: int = 1_000,
) -> DataFrame:
    """Drop most rows that are dominated, within their key, by ``n`` distinct names or by a row of the same ``name``.

    A row satisfying ``can_dominate`` dominates another if it sorts earlier in ``order`` and has a greater ``measure``;
    all three are SQL expressions. Pruning is conservative: it keeps every skyband row, plus a few dominated ones.

    Each key is first pruned within salt buckets. The remaining rows are split into pages of about
    ``page_size`` rows, pruned again and returned with their ``page_number``. A key that cannot be pruned
    is therefore never shuffled to a single task.
    """
    num_buckets = get_salt_bucket_count(df.sparkSession)
    salt_sql = f"pmod(hash({measure}), {num_buckets}) AS _part"
    salted = df.selectExpr(
        "*",
        f"{measure} AS _measure",
        f"if({can_dominate}, {measure}, NULL) AS _strength",
        salt_sql,
    )
    # Estimate the key's remaining row count by treating each bucket as a representative sample.
    page_count_sql = f"ceil(count(*) OVER (PARTITION BY {', '.join(keys)}, _part) * {num_buckets} / {page_size})"
    pruned = _prune_dominated_rows(salted, [*keys, "_part"], order, n)
    paged = pruned.selectExpr(
        "*", f"pmod(xxhash64(_measure), {page_count_sql}) AS page_number"
    )
    return _prune_dominated_rows(paged, [*keys, "page_number"], order, n).select(
        *df.columns, "page_number"
    )


def _prune_dominated_rows(
    df: DataFrame, keys: Sequence[str], order: str, n: int
) -> DataFrame:
    """Drop dominated rows using a running maximum of the measure for each hash bucket of names.

    Different buckets hold different names, and extra buckets reduce the chance that collisions hide ``n``
    distinct names. Each row is also compared with the previous one, which prunes runs of the same name.
    """
    num_buckets = n + n // 2 + 1
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {order}"
    dominating_bucket_count = " + ".join(
        f"if(max(if(_bucket = {bucket}, _strength, NULL)) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) > _measure, 1, 0)"
        for bucket in range(num_buckets)
    )
    same_name_dominates = f"lag(name) OVER ({window_spec}) = name AND lag(_strength) OVER ({window_spec}) > _measure"
    bucketed = df.selectExpr("*", f"pmod(hash(name), {num_buckets}) AS _bucket")
    flagged = bucketed.selectExpr(
        "*",
        f"{dominating_bucket_count} >= {n:d} OR ({same_name_dominates}) IS TRUE AS _beaten",
    )
    return flagged.filter("NOT _beaten").select(*df.columns)
