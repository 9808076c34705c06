"""Surrogate keys: consecutive ids after the current maximum, without a global sort task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage


def assign_consecutive_ids(
    new: DataFrame,
    existing_max: Column,
    order: Sequence[str],
    id_col: str = "new_id",
    partitions: int | None = None,
) -> DataFrame:
    """Number ``new`` rows ``existing_max + 1, + 2, ...`` in ``order``.

    ``order`` must be a total order.  Rows are range-partitioned on it and
    numbered inside each partition; a table of per-partition counts (one row
    per partition) gives each partition its offset.  No step puts all rows in
    one task, and the numbers depend only on the order, not on the split.
    The numbered rows are checkpointed so both uses see the same partitions.
    """
    n = partitions or new.sparkSession.sparkContext.defaultParallelism
    ordered = new.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    local = Window.partitionBy("_part").orderBy(*order)
    numbered = cut_lineage(ordered.withColumn("_local", F.row_number().over(local)))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: the running total is over a bounded, tiny table
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    base = F.coalesce(existing_max.cast("bigint"), F.lit(0).cast("bigint"))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, base + F.col("_off") + F.col("_local"))
        .drop("_part", "_local", "_off")
    )


def number_in_group(df: DataFrame, group: str, order: str, name: str = "number") -> DataFrame:
    """Number the rows of every ``group`` 1, 2, ... by the unique column ``order``.

    Rows are range-partitioned on both columns, so a large group spans several tasks; counts per
    group and partition give each part its first number.
    """
    sliced = cut_lineage(df.repartitionByRange(group, order)
                         .withColumn("_part", F.spark_partition_id()))
    sizes = sliced.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = (Window.partitionBy(group).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(group, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_off"))
    local = F.row_number().over(Window.partitionBy(group, "_part").orderBy(order))
    return (sliced.withColumn("_local", local).join(offsets, [group, "_part"])
            .withColumn(name, F.col("_off") + F.col("_local")).drop("_part", "_local", "_off"))
