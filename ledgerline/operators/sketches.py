"""Mergeable summaries for distinct counts, quantiles and frequent items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimates(df: DataFrame, keys: Sequence[Column], col: str, out: str,
                       lg_k: int = 14, buckets: int = 8) -> DataFrame:
    """HyperLogLog estimate of the distinct values of ``col`` per group.

    lg_k 14 gives a relative standard error near 0.8%.  A sketch that was
    never merged estimates in another way than a merged one, so each group's
    values are first sketched in hash buckets and the buckets always merged.
    The estimate then does not depend on how rows are partitioned.
    """
    bucket = F.pmod(F.xxhash64(col), F.lit(buckets)).alias("_bucket")
    parts = df.groupBy(*keys, bucket).agg(F.hll_sketch_agg(F.col(col), lg_k).alias("_sketch"))
    names = [c for c in parts.columns if c not in ("_bucket", "_sketch")]
    return parts.groupBy(*names).agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("bigint").alias(out))


def quantile_estimates(col: str, probs: Sequence[float], accuracy: int = 1000) -> Column:
    """Approximate quantiles with rank error about 1 / accuracy of the group size."""
    return F.percentile_approx(F.col(col), list(probs), accuracy)


def frequent_items(df: DataFrame, key: str, phi: float, count_col: str = "estimate") -> DataFrame:
    """Keys holding at least ``phi`` of all rows, with their counts.

    Counts come from a partial aggregation (each task folds its rows per key
    before the shuffle), so the error bound is zero and a key holding a large
    share of the rows never concentrates raw rows in one task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    # The total is summed from the per-key counts, so the subquery reuses
    # their shuffle instead of reading the input again.
    total = counts.select(F.sum(count_col)).scalar()
    return counts.filter(F.col(count_col) >= F.lit(phi) * total)
