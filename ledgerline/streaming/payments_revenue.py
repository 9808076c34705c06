"""Running monthly revenue per store from the payments stream.

Repeated deliveries are dropped with streaming de-duplication on
payment_id (the state remembers every id seen, so a repeat is recognised
however late it comes).  Payments are attributed to their staff member's
store with a stream-static join, then summed per store and month in a
stateful aggregation.  Each trigger's updated totals are written to their
own batch folder; the latest total per store and month is the result.
State and progress live in the checkpoint, so a restart neither loses nor
double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.streaming import batch_log

PAYMENT_SCHEMA = (
    "payment_id bigint, customer_id bigint, staff_id int, rental_id bigint, "
    "amount decimal(5,2), payment_date timestamp_ntz"
)
TOTALS_SCHEMA = "store_id int, month date, revenue decimal(18,2), payments bigint"


def monthly_totals(payments: DataFrame, staff: DataFrame) -> DataFrame:
    """Revenue and distinct payments per store and month, streaming or batch."""
    distinct = payments.filter(F.col("amount").isNotNull()).dropDuplicates(["payment_id"])
    stores = staff.select("staff_id", "store_id").dropDuplicates(["staff_id"])
    attributed = distinct.join(stores, "staff_id", "left")
    return attributed.groupBy(
        F.col("store_id"), F.trunc("payment_date", "month").alias("month")
    ).agg(
        F.sum("amount").cast("decimal(18,2)").alias("revenue"),
        F.count(F.lit(1)).alias("payments"),
    )


def totals(spark: SparkSession, root: str) -> DataFrame:
    """The latest emitted total for each store and month."""
    log = batch_log.read_log(spark, root, TOTALS_SCHEMA)
    return log.groupBy("store_id", "month").agg(
        F.max_by("revenue", "batch").alias("revenue"),
        F.max_by("payments", "batch").alias("payments"),
    )


def start(
    spark: SparkSession, source: str, staff: DataFrame, root: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Stream Parquet payment files from ``source``; emit updated totals under ``root``."""
    reader = spark.readStream.schema(PAYMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = monthly_totals(reader.parquet(source), staff)
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: batch_log.write_batch(df, root, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
