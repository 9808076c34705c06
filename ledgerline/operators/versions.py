"""Collapse change feeds to their latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(
    df: DataFrame, key: str, order: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Rows that tie on (key, order) must be identical, which holds for change
    feeds where a version is identified by its key and write time.  Each
    column is picked with its own ``max_by``; every aggregate buffer is then
    fixed width, so Spark plans a hash aggregate with a map-side partial step
    that folds repeated and superseded versions before the shuffle.
    """
    cols = list(columns or df.columns)
    picks = [
        F.max_by(F.col(c), F.col(order)).alias(c) for c in cols if c not in (key, order)
    ]
    out = df.groupBy(key).agg(F.max(order).alias(order), *picks)
    return out.select(*cols)


def one_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per key where rows sharing a key are exact repeats."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
