"""Loading payments: validation with a quarantine, and month-partitioned storage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.versions import one_per_key
from ledgerline.session import job_folder
from ledgerline.sources.tables import read_table

PAYMENT_COLUMNS = ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date"]


def payment_rules() -> dict[str, Column]:
    """Reasons a payment row is bad.  Refunds (negative amounts) are good."""
    return {"null amount": F.col("amount").isNull()}


def split_bad_rows(df: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with a 'reason' column); a row's reason is its first failed rule."""
    reason = None
    for name, failed in rules.items():
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    tagged = df.withColumn("reason", reason)
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def clean_load(payments: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Quarantine bad rows, drop repeated deliveries and replace the clean table.

    Both outputs are replaced on every run, so loading the same input twice
    gives the same tables.
    """
    good, bad = split_bad_rows(payments.select(*PAYMENT_COLUMNS), payment_rules())
    bad.write.mode("overwrite").parquet(quarantine_path)
    one_per_key(good, "payment_id").write.mode("overwrite").parquet(clean_path)


def write_by_month(df: DataFrame, ts_col: str, path: str) -> None:
    """One folder partition per calendar month of ``ts_col``; rows stay unchanged.

    Rows are clustered by month before writing, and a large month is split over
    tasks, so each task writes few partitions; within a month sorted by time so Parquet statistics
    can skip row groups on time filters.
    """
    month = F.trunc(F.col(ts_col), "month")
    (
        df.withColumn("month", month)
        .hint("rebalance", "month")
        .sortWithinPartitions("month", ts_col)
        .write.mode("overwrite")
        .partitionBy("month")
        .parquet(path)
    )


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    """All month partitions as one table; a filter on month prunes folders."""
    return spark.read.parquet(path).withColumn("month", F.col("month").cast("date"))


def payments_clean_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_folder(spark, "payments_clean_load")
    clean_load(read_table(spark, tables_dir, "payments"), f"{root}/clean", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/clean")


def payments_month_partitioned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = job_folder(spark, "payments_by_month")
    write_by_month(read_table(spark, tables_dir, "payments").select(*PAYMENT_COLUMNS),
                   "payment_date", path)
    return read_by_month(spark, path).select(*PAYMENT_COLUMNS, "month")


PAYMENTS_CLEAN_SQL = """
SELECT payment_id, customer_id, staff_id, rental_id, amount, payment_date
FROM payments WHERE amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payment_id) = 1
"""

PAYMENTS_BY_MONTH_SQL = """
SELECT payment_id, customer_id, staff_id, rental_id, amount, payment_date,
       CAST(date_trunc('month', payment_date) AS DATE) AS month
FROM payments
"""
