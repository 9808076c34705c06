"""Running revenue per film from a payments stream and a rentals stream.

A payment names its rental and the rental names the copy, so a payment counts once both have
arrived, in whatever order.  The two streams are stacked and grouped by rental; the state keeps
each rental's payments and versions, with the time of the batch that brought them.  A batch
compares what its rentals add up to with and without its own rows and changes the film totals by
the difference.  A later version that names another copy so moves the money to the other film.

Every batch writes the complete totals, one row per film, to its own folder.  A replayed batch
starts from the totals before it and writes the same folder again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.streaming import batch_log
from ledgerline.streaming.payments_revenue import PAYMENT_SCHEMA
from ledgerline.streaming.rentals_upsert import RENTAL_SCHEMA

TOTALS_SCHEMA = "film_id int, revenue decimal(18,2), payments bigint"


def _arrivals(payments: DataFrame, rentals: DataFrame) -> DataFrame:
    """Per rental that a batch touches: all its ``paid`` and ``versions``, and the batch's time."""
    paid = payments.where("amount is not null and rental_id is not null").select(
        "rental_id", F.struct("payment_id", "amount", F.current_timestamp().alias("seen")).alias("paid"))
    versions = rentals.select(
        "rental_id",
        F.struct("last_update", "inventory_id", F.current_timestamp().alias("seen")).alias("version"))
    return (paid.unionByName(versions, allowMissingColumns=True).groupBy("rental_id")
            .agg(F.collect_set("paid").alias("paid"), F.collect_set("version").alias("versions"))
            .withColumn("now", F.current_timestamp()))


def _standing(sign: int, paid: Column, versions: Column) -> Column:
    """The copy that a rental's latest version names, and its distinct payments."""
    latest = F.array_max(F.transform(
        versions, lambda v: F.struct(v["last_update"], v["inventory_id"].alias("inventory_id"))))
    return F.struct(
        F.lit(sign).alias("sign"), latest["inventory_id"].alias("inventory_id"),
        F.array_distinct(F.transform(
            paid, lambda p: F.struct(p["payment_id"], p["amount"].alias("amount")))).alias("paid"))


def film_changes(arrivals: DataFrame, inventory: DataFrame) -> DataFrame:
    """What the rows of one batch add to, or take from, each film's totals."""
    def earlier(rows: str) -> Column:
        return F.filter(rows, lambda r: r["seen"] != F.col("now"))

    changes = (
        arrivals.select(F.inline(F.array(
            _standing(-1, earlier("paid"), earlier("versions")),
            _standing(1, F.col("paid"), F.col("versions")))))
        .where("inventory_id is not null")
        .select("sign", "inventory_id", F.explode("paid").alias("payment"))
        .groupBy("inventory_id")
        .agg(F.sum(F.col("sign") * F.col("payment.amount")).alias("revenue"),
             F.sum("sign").alias("payments"))
    )
    copies = inventory.select("inventory_id", "film_id").dropDuplicates(["inventory_id"])
    return changes.join(copies, "inventory_id").select("film_id", "revenue", "payments")


def _totals_before(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    ids = [i for i in batch_log.batch_ids(spark, root) if batch_id is None or i < batch_id]
    if not ids:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{root}/batch={ids[-1]}")


def totals(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and number of payments of every film with a counted payment."""
    return _totals_before(spark, root).where("payments > 0")


def start(
    spark: SparkSession, payments: str, rentals: str, inventory: DataFrame, root: str,
    checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Stream Parquet files from the folders ``payments`` and ``rentals``; keep totals in ``root``.

    Payments without an amount or a rental, of a rental that has not arrived, or of a copy that
    is not in ``inventory`` count nothing.  The state holds every rental and payment, because
    either may arrive at any time.
    """
    def read(schema: str, folder: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder)

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = _totals_before(batch.sparkSession, root, batch_id)
        after = before.unionByName(film_changes(batch, inventory)).groupBy("film_id").agg(
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
            F.sum("payments").alias("payments"))
        batch_log.write_batch(after, root, batch_id)

    writer = (
        _arrivals(read(PAYMENT_SCHEMA, payments), read(RENTAL_SCHEMA, rentals))
        .writeStream.outputMode("update").foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
