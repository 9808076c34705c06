"""Estimates over rentals: distinct renters, holding-time quantiles, heavy
renters, and a repeatable sample.

Each estimate is a mergeable summary computed with partial aggregation, so a
group holding a third of the rows is summarised on the map side and never
shipped whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.sampling import hash_sample
from ledgerline.operators.sketches import distinct_estimates, frequent_items, quantile_estimates
from ledgerline.plans.rental import current_rentals, film_categories
from ledgerline.sources.tables import read_table


def renter_distinct_approx(rentals: DataFrame, inventory: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct renters per store and calendar month of rental_date."""
    linked = current_rentals(rentals).select("inventory_id", "customer_id", "rental_date").join(
        inventory.select("inventory_id", "store_id"), "inventory_id"
    )
    month = F.trunc("rental_date", "month").alias("month")
    return distinct_estimates(linked, [F.col("store_id"), month], "customer_id",
                              "renters_estimate", lg_k)


def rental_duration_quantiles_approx(
    rentals: DataFrame, inventory: DataFrame, films: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimated median and 90th percentile of days held, per film category."""
    held = (
        current_rentals(rentals)
        .filter(F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date")))
        .select(
            "inventory_id",
            (
                (F.unix_micros(F.col("return_date").cast("timestamp"))
                 - F.unix_micros(F.col("rental_date").cast("timestamp"))) / F.lit(86400e6)
            ).alias("held_days"),
        )
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film_categories(films), "film_id")
    )
    q = quantile_estimates("held_days", [0.5, 0.9], accuracy)
    return held.groupBy("category").agg(q.alias("q")).select(
        "category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def renter_heavy_hitters(rentals: DataFrame, phi: float = 0.01) -> DataFrame:
    """Renters holding at least ``phi`` of all current rentals, with their counts."""
    cur = current_rentals(rentals).select("customer_id")
    return frequent_items(cur, "customer_id", phi, "rentals_estimate")


def rental_sample(rentals: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable Bernoulli sample of current rentals decided by rental_id and seed."""
    return hash_sample(current_rentals(rentals), ["rental_id"], fraction, seed)


def renter_distinct_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renter_distinct_approx(
        read_table(spark, tables_dir, "rentals"), read_table(spark, tables_dir, "inventory")
    )


def rental_duration_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rental_duration_quantiles_approx(
        *[read_table(spark, tables_dir, t) for t in ("rentals", "inventory", "films")]
    )


def renter_heavy_hitters_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renter_heavy_hitters(read_table(spark, tables_dir, "rentals"))


def rental_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rental_sample(read_table(spark, tables_dir, "rentals"))


# Counts are exact, so the report is exactly the renters at or above phi * N.
HEAVY_HITTERS_SQL = """
WITH c AS (SELECT * FROM rentals
           QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT customer_id, count(*) AS rentals_estimate FROM c GROUP BY customer_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM c)
"""
