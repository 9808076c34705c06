"""Repeatable sampling and splitting decided by a hash of a row's key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = float(1 << 53)


def key_uniform(keys: Sequence[str | Column], seed: int) -> Column:
    """A number in [0, 1) fixed by the key values and the seed.

    It does not depend on partitioning, row order or other rows, so reruns
    and added rows leave each row's draw unchanged.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def hash_sample(df: DataFrame, keys: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, by key hash."""
    return df.filter(key_uniform(keys, seed) < F.lit(fraction))


def hash_split_label(
    keys: Sequence[str], weights: Sequence[float], labels: Sequence[str], seed: int
) -> Column:
    """The label of the weight bucket each key falls into."""
    total = float(sum(weights))
    u = key_uniform(keys, seed)
    expr = None
    edge = 0.0
    for w, label in zip(weights[:-1], labels[:-1]):
        edge += w / total
        expr = F.when(u < edge, F.lit(label)) if expr is None else expr.when(u < edge, F.lit(label))
    last = F.lit(labels[-1])
    return last if expr is None else expr.otherwise(last)
