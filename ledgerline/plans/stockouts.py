"""When all copies of a film were out at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.rental import current_rentals
from ledgerline.plans.store_reports import AS_OF
from ledgerline.sources.tables import read_table


def film_stockouts(inventory: DataFrame, rentals: DataFrame, as_of: dt.datetime = AS_OF
                   ) -> DataFrame:
    """Per store and film, how often and how long every copy was out.

    Each copy's rentals fold into spans without overlap.  Only films whose copies have all been
    rented go on; their spans are followed in time, one task per film and store at most.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    group = ["store_id", "film_id"]
    copies = inventory.groupBy(*group).agg(F.count("*").alias("copies"))
    rented = (current_rentals(rentals)
              .select("inventory_id", F.col("rental_date").alias("start"),
                      F.least(F.coalesce("return_date", now), now).alias("end"))
              .where("end > start"))
    by_copy = Window.partitionBy("inventory_id").orderBy("start", "end")
    reach = F.max("end").over(by_copy.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > F.col("reach"), F.lit(True)).cast("int")
    spans = (rented.withColumn("reach", reach)
             .withColumn("span", F.sum(apart).over(by_copy.rowsBetween(
                 Window.unboundedPreceding, Window.currentRow)))
             .groupBy("inventory_id", "span")
             .agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .join(inventory.select("inventory_id", *group), "inventory_id"))
    all_rented = (inventory.join(rented, "inventory_id", "left_semi").groupBy(*group)
                  .agg(F.count("*").alias("copies")).join(copies, [*group, "copies"]))
    steps = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                              F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"))))
    changes = (spans.select(*group, steps.alias("s")).groupBy(*group, "s.at")
               .agg(F.sum("s.step").alias("step")).where("step <> 0").join(all_rented, group))
    in_time = Window.partitionBy(*group).orderBy("at")
    outages = (changes.withColumns({"out": F.sum("step").over(in_time),
                                    "next": F.lead("at").over(in_time)})
               .where("out = copies").groupBy(*group)
               .agg(F.count("*").alias("stockouts"),
                    F.sum(F.timestamp_diff("MICROSECOND", F.col("at"), F.col("next"))).alias("us")))
    return copies.join(outages, group, "left").select(
        *group, "copies", F.coalesce("stockouts", F.lit(0)).alias("stockouts"),
        F.coalesce(F.expr("us div 1000000"), F.lit(0)).alias("stockout_seconds"))


def film_stockouts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_stockouts(read_table(spark, tables_dir, "inventory"),
                          read_table(spark, tables_dir, "rentals"))


FILM_STOCKOUTS_SQL = """
WITH spans AS (
  SELECT store_id, film_id, inventory_id, rental_date AS a,
         least(coalesce(return_date, TIMESTAMP '2025-01-01'), TIMESTAMP '2025-01-01') AS b
  FROM (SELECT DISTINCT * FROM rentals
        QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1) r
  JOIN inventory USING (inventory_id) WHERE b > a),
times AS (SELECT store_id, film_id, a AS t FROM spans UNION SELECT store_id, film_id, b FROM spans),
pieces AS (SELECT *, lead(t) OVER (PARTITION BY store_id, film_id ORDER BY t) AS u FROM times),
owned AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY ALL),
state AS (SELECT store_id, film_id, t, u, count(DISTINCT inventory_id) = any_value(copies) AS none
          FROM pieces LEFT JOIN spans USING (store_id, film_id) JOIN owned USING (store_id, film_id)
          WHERE u IS NOT NULL AND a <= t AND b >= u GROUP BY ALL),
marked AS (SELECT *, lag(u) OVER (PARTITION BY store_id, film_id ORDER BY t) AS before
           FROM state WHERE none)
SELECT store_id, film_id, copies, count(t) FILTER (WHERE before IS NULL OR before < t) AS stockouts,
       coalesce(CAST(sum(epoch_us(u) - epoch_us(t)) AS BIGINT) // 1000000, 0) AS stockout_seconds
FROM owned LEFT JOIN marked USING (store_id, film_id) GROUP BY store_id, film_id, copies
"""
