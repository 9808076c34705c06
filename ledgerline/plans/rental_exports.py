"""Rentals for others: parts of even size, and the full history with validity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.rental import current_rentals
from ledgerline.session import job_folder
from ledgerline.sources.tables import read_table

# --- parts of even size -----------------------------------------------------------


def write_even_parts(df: DataFrame, path: str, parts: int) -> None:
    """Write ``df`` into ``parts`` folders that hold nearly the same number of rows.

    Each task deals its rows out in turn, so parts differ by one row per task at most, no rows
    are shuffled for it, and no column's skew matters.
    """
    # row number within the task; tasks start at different parts
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    (df.withColumn("part", F.pmod(row + F.spark_partition_id(), F.lit(parts)).cast("int"))
     .write.partitionBy("part").parquet(path))


def part_sizes(spark: SparkSession, path: str, schema: str, parts: int) -> DataFrame:
    """Rows in each written part; an empty part has 0."""
    written = spark.read.schema(f"{schema}, part int").parquet(path)
    sizes = written.groupBy("part").agg(F.count("*").alias("rows"))
    every = spark.range(parts).select(F.col("id").cast("int").alias("part"))
    return every.join(sizes, "part", "left").na.fill(0, ["rows"])


def rentals_even_export_job(spark: SparkSession, tables_dir: str, parts: int = 4) -> DataFrame:
    """Hand all current rentals over in ``parts`` parts and report their sizes."""
    rentals = current_rentals(read_table(spark, tables_dir, "rentals"))
    path = job_folder(spark, "rentals_even_export")
    write_even_parts(rentals, path, parts)
    return part_sizes(spark, path, "rental_id bigint", parts)


# --- history ----------------------------------------------------------------------

VERSION_COLUMNS = ["rental_date", "inventory_id", "customer_id", "return_date", "staff_id"]
HISTORY_BUCKETS = 64


def rental_history(versions: DataFrame) -> DataFrame:
    """Number each rental's versions by time and give each the period in which it was valid."""
    by_time = Window.partitionBy("rental_id").orderBy("valid_from")
    return (versions.withColumnRenamed("last_update", "valid_from")
            .dropDuplicates(["rental_id", "valid_from"])
            .select("rental_id", F.row_number().over(by_time).alias("version"), *VERSION_COLUMNS,
                    "valid_from", F.lead("valid_from").over(by_time).alias("valid_to")))


def add_delivery(delivery: DataFrame, stored: DataFrame | None, path: str,
                 buckets: int = HISTORY_BUCKETS) -> DataFrame:
    """Add a delivery of rental versions to a stored history and write the result to ``path``.

    Deliveries may repeat versions or bring older ones, in any order.  ``path`` must be new, so
    the old history stays whole until readers move on.  The history lies in ``buckets`` folders
    by rental, and only those that the delivery touches are computed again.
    """
    spark = delivery.sparkSession
    bucket = F.pmod(F.xxhash64("rental_id"), F.lit(buckets)).cast("int").alias("bucket")
    new = delivery.select("rental_id", *VERSION_COLUMNS, "last_update", bucket)
    if stored is None:
        changed = new
    else:
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        stored.where(~F.col("bucket").isin(touched)).write.partitionBy("bucket").parquet(path)
        old = stored.where(F.col("bucket").isin(touched)).select(
            "rental_id", *VERSION_COLUMNS, F.col("valid_from").alias("last_update"), "bucket")
        changed = old.union(new)
    (rental_history(changed.drop("bucket")).withColumn("bucket", bucket)
     .write.mode("append").partitionBy("bucket").parquet(path))
    return spark.read.parquet(path)


def rentals_as_of(history: DataFrame, moment: str) -> DataFrame:
    """The rentals as they were known at a moment such as ``2023-05-01 12:00:00``."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        "rental_id", *VERSION_COLUMNS, F.col("valid_from").alias("last_update"))


def rentals_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history of the whole rentals feed and return it."""
    path = job_folder(spark, "rentals_history")
    return add_delivery(read_table(spark, tables_dir, "rentals"), None, path).drop("bucket")


RENTALS_HISTORY_SQL = """
SELECT rental_id, CAST(row_number() OVER w AS INTEGER) AS version, rental_date, inventory_id,
       customer_id, return_date, staff_id, last_update AS valid_from,
       lead(last_update) OVER w AS valid_to
FROM (SELECT DISTINCT ON (rental_id, last_update) * FROM rentals) r
WINDOW w AS (PARTITION BY rental_id ORDER BY last_update)
"""
