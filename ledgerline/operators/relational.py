"""Small relational building blocks used across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def predicate_share(df: DataFrame, cond: Column) -> DataFrame:
    """Count and share of rows meeting ``cond``, in one aggregate."""
    return df.agg(
        F.count_if(cond).alias("matching"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumn("share", F.try_divide(F.col("matching").cast("double"), F.col("rows")))


def gap_below_max(df: DataFrame, col: str, out: str = "delta") -> DataFrame:
    """Each row's distance below the column's maximum over the whole table.

    The maximum is a scalar subquery, computed once; no row moves.
    """
    top = df.select(F.max(col)).scalar()
    return df.withColumn(out, top - F.col(col))


def latest_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row of a descending order (ties broken by later keys)."""
    return df.orderBy(*order).limit(1)


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per partition, to check how a repartition or coalesce spread the data."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def correlated_scalar(outer: DataFrame, inner: DataFrame, keys: Sequence[str], agg: Column, name: str) -> DataFrame:
    """Attach a per-key aggregate of ``inner`` to every ``outer`` row (null when absent).

    The correlated lookup is written as an aggregate and a left join, so
    each key is aggregated once.
    """
    per_key = inner.groupBy(*keys).agg(agg.alias(name))
    return outer.join(per_key, list(keys), "left")


def generated_books(spark: SparkSession, n: int, seed: int = 7) -> DataFrame:
    """``n`` synthetic books: 100 cyclic authors, 200 cyclic titles, a rating 1-5
    and a year 1995-1997 drawn from a seeded hash of the row id.

    Rows are generated inside tasks from ``spark.range``; nothing is built
    on the driver.
    """
    ids = spark.range(n)
    draw = F.xxhash64(F.lit(seed), F.col("id"))
    return ids.select(
        F.concat(F.lit("Author "), (F.col("id") % 100).cast("string")).alias("author"),
        F.concat(F.lit("Title "), (F.col("id") % 200).cast("string")).alias("title"),
        (F.pmod(draw, F.lit(5)) + 1).cast("int").alias("rating"),
        (F.pmod(F.shiftright(draw, 8), F.lit(3)) + 1995).cast("int").alias("year"),
    )
