"""Reports and upkeep of the rental store: facts, stock, unpaid rentals, lapsed renters, lost copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import sqlapi
from ledgerline.plans.rental import MONEY, current_rentals, distinct_payments, whole_days
from ledgerline.session import job_folder
from ledgerline.sources.tables import read_table

AS_OF = dt.datetime(2025, 1, 1)
PURGE_CUTOFF = dt.datetime(2024, 1, 1)


def _instant(at: dt.datetime) -> Column:
    return F.lit(at).cast("timestamp_ntz")


def _month(at: Column) -> Column:
    """First day of the month of ``at``."""
    return F.trunc(at, "MM")


def _months(first: Column, last: Column) -> Column:
    """Every month start from ``first`` to ``last``; an empty list if they are out of order."""
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>"))


def paid_per_rental(payments: DataFrame) -> DataFrame:
    """Exact sum of each rental's payments; repeated deliveries of a payment count once."""
    return (distinct_payments(payments).where("rental_id IS NOT NULL").groupBy("rental_id")
            .agg(F.sum("amount").cast(MONEY).alias("paid")))


# --- rental facts -----------------------------------------------------------------


def rental_facts(rentals: DataFrame, inventory: DataFrame, films: DataFrame, payments: DataFrame
                 ) -> DataFrame:
    """Every current rental with its store, film, days held, days late and money paid."""
    held = F.when(F.col("return_date") >= F.col("rental_date"),
                  whole_days(F.col("rental_date"), F.col("return_date")))
    late = F.col("days_held") - F.col("rental_duration")
    return (current_rentals(rentals)
            .join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id", "left")
            .join(films.select("film_id", "rental_duration"), "film_id", "left")
            .join(paid_per_rental(payments), "rental_id", "left")
            .withColumn("days_held", held)
            .select("rental_id", "rental_date", "return_date", "customer_id", "staff_id", "store_id",
                    "film_id", "days_held",
                    F.when(late < 0, 0).otherwise(late).cast("bigint").alias("days_late"),
                    F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid")))


def rental_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rental facts in one folder per month and return them as stored."""
    tables = (read_table(spark, tables_dir, t)
              for t in ("rentals", "inventory", "films", "payments"))
    path = job_folder(spark, "rental_facts")
    facts = rental_facts(*tables)
    (facts.withColumn("month", F.date_format("rental_date", "yyyy-MM")).hint("rebalance", "month")
     .write.mode("overwrite").partitionBy("month").parquet(path))
    return spark.read.parquet(path).select(*facts.columns)


# --- stock at month ends ----------------------------------------------------------


def store_stock_month_end(inventory: DataFrame, rentals: DataFrame, films: DataFrame) -> DataFrame:
    """Copies owned, copies out and their value per store at the end of every month.

    Needs the SQL function ``month_end`` (see ``register_stock_functions``).  A rental gives one
    row for each month end that it spans, so most give none.
    """
    current = current_rentals(rentals)
    lowest = current.select(F.min("rental_date")).scalar()
    highest = current.select(F.max("rental_date")).scalar()
    last = F.add_months(_month(highest), 1)
    spans = _months(F.add_months(_month(F.col("rental_date")), 1),
                    F.least(F.coalesce(_month(F.col("return_date")), last), last))
    copies = inventory.select("inventory_id", "store_id", "film_id")
    out = (current.select("inventory_id", F.explode(spans).alias("at")).distinct()
           .join(copies, "inventory_id")
           .join(films.select("film_id", "replacement_cost"), "film_id", "left")
           .groupBy("store_id", "at")
           .agg(F.count("*").alias("copies_out"), F.sum("replacement_cost").alias("value_out")))
    months = _months(F.add_months(_month(lowest), 1), last)
    owned = copies.groupBy("store_id").agg(F.count("*").alias("copies"))
    return (owned.select("store_id", "copies", F.explode(months).alias("at"))
            .join(out, ["store_id", "at"], "left")
            .select("store_id", F.expr("month_end(date_sub(at, 1))").alias("month_end"), "copies",
                    F.coalesce("copies_out", F.lit(0)).alias("copies_out"),
                    F.coalesce("value_out", F.lit(0)).cast(MONEY).alias("value_out")))


def register_stock_functions(spark: SparkSession, inventory: DataFrame, rentals: DataFrame) -> None:
    """Offer ``month_end(day)`` and the table function ``copies_out_at(store, instant)`` in SQL."""
    sqlapi.register_view(inventory, "stock_copies")
    sqlapi.register_view(current_rentals(rentals), "stock_rentals")
    sqlapi.create_sql_function(spark, "month_end", "day DATE", "DATE", "last_day(day)")
    sqlapi.create_table_function(
        spark, "copies_out_at", "p_store INT, p_at TIMESTAMP_NTZ", "inventory_id BIGINT, film_id INT",
        "SELECT DISTINCT c.inventory_id, c.film_id FROM stock_copies c JOIN stock_rentals r "
        "ON r.inventory_id = c.inventory_id WHERE c.store_id = p_store "
        "AND r.rental_date < p_at AND (r.return_date IS NULL OR r.return_date >= p_at)")


def store_stock_month_end_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inventory, rentals, films = (
        read_table(spark, tables_dir, t) for t in ("inventory", "rentals", "films"))
    register_stock_functions(spark, inventory, rentals)
    return store_stock_month_end(inventory, rentals, films)


# --- unpaid rentals, in SQL -------------------------------------------------------

UNPAID_REPORT = """
SELECT store_id, CAST(date_trunc('MONTH', rental_date) AS DATE) AS month, count(*) AS rentals,
       count_if(paid < rental_rate) AS unpaid,
       count_if(paid < rental_rate) / count(*) AS unpaid_share,
       CAST(coalesce(sum(CASE WHEN paid < rental_rate THEN rental_rate - paid END), 0)
            AS DECIMAL(18, 2)) AS missing
FROM rentals_with_payments GROUP BY ALL
"""


def unpaid_rental_share(rentals: DataFrame, inventory: DataFrame, films: DataFrame,
                        payments: DataFrame) -> DataFrame:
    """Per store and month, rentals paid below the film's rate and the money missing.

    The rentals stay available in SQL as the view ``rentals_with_payments``.
    """
    paid = (current_rentals(rentals)
            .join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id")
            .join(films.select("film_id", "rental_rate"), "film_id")
            .join(paid_per_rental(payments), "rental_id", "left")
            .select("rental_id", "store_id", "rental_date", "rental_rate",
                    F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid")))
    sqlapi.register_view(paid, "rentals_with_payments")
    return rentals.sparkSession.sql(UNPAID_REPORT)


def unpaid_rental_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpaid_rental_share(*(read_table(spark, tables_dir, t)
                                 for t in ("rentals", "inventory", "films", "payments")))


# --- lapsed renters ---------------------------------------------------------------


def renter_churn_by_store(rentals: DataFrame, renters: DataFrame, days: int = 90) -> DataFrame:
    """Per home store and month, renters so far and those without a rental in the last ``days``.

    A rental keeps its renter active at the few month ends that follow within ``days``, so no
    renter's history is sorted or held in one task.
    """
    homes = renters.select("customer_id", "store_id")
    known = (current_rentals(rentals).select("customer_id", "rental_date")
             .join(homes.select("customer_id"), "customer_id", "left_semi"))
    last = F.add_months(_month(known.select(F.max("rental_date")).scalar()), 1)
    next_month = F.add_months(_month(F.col("rental_date")), 1)
    reach = _month(F.col("rental_date") + F.expr(f"INTERVAL {int(days) * 24} HOURS"))
    active = (known.select("customer_id", F.explode(_months(next_month, F.least(reach, last)))
                           .alias("at")).distinct()
              .join(homes, "customer_id").groupBy("store_id", "at").agg(F.count("*").alias("active")))
    joined = (known.groupBy("customer_id").agg(F.min(next_month).alias("at"))
              .join(homes, "customer_id").groupBy("store_id", "at").agg(F.count("*").alias("new")))
    every = (joined.groupBy("store_id").agg(F.min("at").alias("first"))
             .select("store_id", F.explode(_months(F.col("first"), last)).alias("at")))
    before = (joined.withColumnRenamed("at", "since").join(every, "store_id")
              .where(F.col("since") <= F.col("at"))
              .groupBy("store_id", "at").agg(F.sum("new").alias("renters")))
    return before.join(active, ["store_id", "at"], "left").select(
        "store_id", F.add_months("at", -1).alias("month"), "renters",
        (F.col("renters") - F.coalesce("active", F.lit(0))).alias("lapsed"))


def renter_churn_by_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renter_churn_by_store(read_table(spark, tables_dir, "rentals"),
                                 read_table(spark, tables_dir, "renters"))


# --- copies: lost ones and ones to delete -----------------------------------------


def lost_copies(rentals: DataFrame, inventory: DataFrame, films: DataFrame,
                as_of: dt.datetime = AS_OF) -> DataFrame:
    """Open rentals out longer than any returned rental of the same film at the same store."""
    linked = (current_rentals(rentals)
              .join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id")
              .join(films.select("film_id", "replacement_cost"), "film_id"))
    longest = (linked.where("return_date >= rental_date").groupBy("film_id", "store_id")
               .agg(F.max(whole_days(F.col("rental_date"), F.col("return_date")))
                    .alias("longest_days")))
    now = _instant(as_of)
    return (linked.where(F.col("return_date").isNull() & (F.col("rental_date") <= now))
            .withColumn("days_out", whole_days(F.col("rental_date"), now))
            .join(longest, ["film_id", "store_id"]).where("days_out > longest_days")
            .select("rental_id", "inventory_id", "store_id", "film_id", "customer_id", "days_out",
                    "longest_days", "replacement_cost"))


def lost_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lost_copies(*(read_table(spark, tables_dir, t)
                         for t in ("rentals", "inventory", "films")))


def purge_requests(inventory: DataFrame, rentals: DataFrame, cutoff: dt.datetime = PURGE_CUTOFF
                   ) -> DataFrame:
    """Copies not rented since ``cutoff``; one that any rental refers to must not be deleted."""
    # versions of a rental fold first, so the count per copy needs no distinct
    refs = (rentals.groupBy("inventory_id", "rental_id").agg(F.max("rental_date").alias("d"))
            .groupBy("inventory_id").agg(F.count("*").alias("n"), F.max("d").alias("latest")))
    return (inventory.select("inventory_id").join(refs, "inventory_id", "left")
            .where(F.col("latest").isNull() | (F.col("latest") < _instant(cutoff)))
            .select("inventory_id", F.coalesce("n", F.lit(0)).alias("rentals"),
                    F.col("n").isNull().alias("deleted")))


def inventory_purge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write inventory without the deleted copies and return what became of each request."""
    inventory = read_table(spark, tables_dir, "inventory")
    path = job_folder(spark, "inventory_purge")
    purge_requests(inventory, read_table(spark, tables_dir, "rentals")).write.parquet(
        f"{path}/requests")
    requests = spark.read.parquet(f"{path}/requests")
    inventory.join(requests.where("deleted"), "inventory_id", "left_anti").write.parquet(
        f"{path}/inventory")
    return requests


# --- DuckDB statements of the same results ----------------------------------------

_CURRENT = """(SELECT DISTINCT * FROM rentals
 QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)"""
_PAID = """(SELECT rental_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments) p
 WHERE rental_id IS NOT NULL GROUP BY rental_id)"""


def _days(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) // 86400000000"


RENTAL_FACTS_SQL = f"""
SELECT rental_id, rental_date, return_date, customer_id, staff_id, store_id, film_id, held AS days_held,
       CASE WHEN held IS NOT NULL AND rental_duration IS NOT NULL
            THEN greatest(held - rental_duration, 0) END AS days_late, coalesce(paid, 0) AS paid
FROM (SELECT *, CASE WHEN return_date >= rental_date
                     THEN {_days('rental_date', 'return_date')} END AS held FROM {_CURRENT} c)
LEFT JOIN (SELECT inventory_id, store_id, film_id FROM inventory) USING (inventory_id)
LEFT JOIN (SELECT film_id, rental_duration FROM films) USING (film_id)
LEFT JOIN {_PAID} USING (rental_id)
"""

STOCK_MONTH_END_SQL = f"""
WITH cur AS {_CURRENT},
ends AS (SELECT unnest(generate_series(date_trunc('month', min(rental_date)) + INTERVAL 1 MONTH,
                date_trunc('month', max(rental_date)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS t
         FROM cur),
gone AS (SELECT DISTINCT t, inventory_id FROM ends JOIN cur
         ON rental_date < t AND (return_date IS NULL OR return_date >= t))
SELECT store_id, CAST(t - INTERVAL 1 DAY AS DATE) AS month_end, count(*) AS copies,
       count(g.inventory_id) AS copies_out,
       coalesce(sum(replacement_cost) FILTER (WHERE g.inventory_id IS NOT NULL), 0) AS value_out
FROM inventory i CROSS JOIN ends LEFT JOIN gone g USING (t, inventory_id)
LEFT JOIN films USING (film_id) GROUP BY store_id, t
"""

UNPAID_SHARE_SQL = f"""
SELECT store_id, CAST(date_trunc('month', rental_date) AS DATE) AS month, count(*) AS rentals,
       count(*) FILTER (WHERE owed > 0) AS unpaid,
       count(*) FILTER (WHERE owed > 0) / count(*) AS unpaid_share,
       coalesce(sum(owed) FILTER (WHERE owed > 0), 0) AS missing
FROM (SELECT store_id, rental_date, rental_rate - coalesce(paid, 0) AS owed FROM {_CURRENT} c
      JOIN inventory USING (inventory_id) JOIN films USING (film_id)
      LEFT JOIN {_PAID} USING (rental_id)) GROUP BY 1, 2
"""

RENTER_CHURN_SQL = f"""
WITH cur AS (SELECT customer_id, r.store_id, rental_date FROM {_CURRENT} c
             JOIN renters r USING (customer_id)),
ends AS (SELECT unnest(generate_series(date_trunc('month', min(rental_date)) + INTERVAL 1 MONTH,
                date_trunc('month', max(rental_date)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS t
         FROM cur)
SELECT store_id, CAST(t - INTERVAL 1 MONTH AS DATE) AS month, count(*) AS renters,
       count(*) FILTER (WHERE latest < t - INTERVAL 2160 HOURS) AS lapsed
FROM (SELECT store_id, t, customer_id, max(rental_date) AS latest FROM ends JOIN cur
      ON rental_date < t GROUP BY ALL) GROUP BY store_id, t
"""

LOST_COPIES_SQL = f"""
WITH cur AS (SELECT c.*, store_id, film_id, replacement_cost FROM {_CURRENT} c
             JOIN inventory USING (inventory_id) JOIN films USING (film_id)),
longest AS (SELECT film_id, store_id, max({_days('rental_date', 'return_date')}) AS longest_days
            FROM cur WHERE return_date >= rental_date GROUP BY ALL)
SELECT rental_id, inventory_id, store_id, film_id, customer_id,
       {_days('rental_date', "TIMESTAMP '2025-01-01'")} AS days_out, longest_days, replacement_cost
FROM cur JOIN longest USING (film_id, store_id)
WHERE return_date IS NULL AND rental_date <= TIMESTAMP '2025-01-01' AND days_out > longest_days
"""

INVENTORY_PURGE_SQL = """
SELECT i.inventory_id, count(DISTINCT rental_id) AS rentals, count(rental_id) = 0 AS deleted
FROM inventory i LEFT JOIN rentals r USING (inventory_id) GROUP BY i.inventory_id
HAVING coalesce(max(rental_date) < TIMESTAMP '2024-01-01', TRUE)
"""
