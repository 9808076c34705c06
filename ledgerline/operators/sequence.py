"""Previous-row lookups within a key that stay balanced when one key is hot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage


def previous_in_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str = "previous",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` in ``order``.

    ``order`` must be a total order within a key.  A window partitioned by the
    key alone would put a hot key's rows in one task.  Instead the rows are
    range-partitioned on (key, order), which splits a hot key over several
    tasks, and written once so that every later step sees the same partitions.
    The lag is taken inside each partition; a partition's first row takes over
    the last row of the partition before it, if that has the same key.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = cut_lineage(
        df.repartitionByRange(n, key, *order).withColumn("_slice", F.spark_partition_id()))
    ends = ranged.groupBy("_slice").agg(
        F.max_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")),
                 F.struct(key, *order)).alias("_end"))
    # one row per partition
    carry = ends.select("_slice", F.lag("_end").over(Window.orderBy("_slice")).alias("_carry"))
    w = Window.partitionBy("_slice", key).orderBy(*order)
    same = F.col("_carry.k").eqNullSafe(F.col(key))
    previous = F.when(F.row_number().over(w) > 1, F.lag(value).over(w)).otherwise(
        F.when(same, F.col("_carry.v")))
    return ranged.join(carry, "_slice").withColumn(out, previous).select(*df.columns, out)
