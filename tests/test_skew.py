"""A key holding a third of the rows must be folded before any shuffle."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans import rental

T0 = dt.datetime(2024, 1, 1)


def _rentals(spark, n=3000):
    # renter 1 holds every third rental; rental ids also repeat as two versions
    rows = []
    for i in range(n):
        cust = 1 if i % 3 == 0 else 100 + i % 50
        rows.append((i, T0 + dt.timedelta(hours=i), i % 40, cust, None, 1, T0))
        rows.append((i, T0 + dt.timedelta(hours=i), i % 40, cust, T0 + dt.timedelta(days=1), 1,
                     T0 + dt.timedelta(days=1)))
    return spark.createDataFrame(
        rows, "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, "
        "return_date timestamp_ntz, staff_id int, last_update timestamp_ntz").repartition(6)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_renter_is_folded_before_the_shuffle(spark):
    rentals = _rentals(spark)
    renters = spark.range(1, 200).select(F.col("id").alias("customer_id"))
    payments = spark.createDataFrame(
        [(i, 1 if i % 3 == 0 else 101, 1, i, Decimal("1.00"), T0) for i in range(900)],
        "payment_id long, customer_id long, staff_id int, rental_id long, amount decimal(5,2), "
        "payment_date timestamp_ntz")
    out = rental.renter_lifetime_value(renters, rentals, payments)
    got = {r.customer_id: (r.rentals, r.paid) for r in out.collect()}
    assert got[1] == (1000, Decimal("300.00"))
    assert sum(v[0] for v in got.values()) == 3000
    plan = _plan(out)
    # every aggregate on customer_id has a partial step below its exchange
    assert re.search(r"HashAggregate\(keys=\[customer_id#\d+L\], functions=\[partial_", plan)


def test_hot_category_is_limited_before_the_shuffle(spark):
    films = spark.createDataFrame(
        [(f, f"F{f}", ["Hot"] if f % 10 else ["Cold", "Hot"]) for f in range(40)],
        "film_id int, title string, categories array<string>")
    inventory = spark.createDataFrame([(i, i, 1) for i in range(40)],
                                      "inventory_id long, film_id int, store_id int")
    top = rental.top_films_per_category(_rentals(spark), inventory, films)
    got = [(r.category, r.rank, r.film_id) for r in top.orderBy("category", "rank").collect()]
    assert [g for g in got if g[0] == "Hot"] == [("Hot", k + 1, k) for k in range(5)]
    assert [g[2] for g in got if g[0] == "Cold"] == [0, 10, 20, 30]
    assert "WindowGroupLimit" in _plan(top)


def test_late_fee_of_a_far_future_return_is_kept(spark):
    # made-up rental that was "returned" on the last day a calendar can hold
    rentals = spark.createDataFrame(
        [(1, T0, 1, 7, dt.datetime(9999, 12, 31), 1, T0)],
        "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, "
        "return_date timestamp_ntz, staff_id int, last_update timestamp_ntz")
    films = spark.createDataFrame([(1, Decimal("0.99"), 3)],
                                  "film_id int, rental_rate decimal(4,2), rental_duration short")
    payments = spark.createDataFrame(
        [], "payment_id long, customer_id long, staff_id int, rental_id long, "
            "amount decimal(5,2), payment_date timestamp_ntz")
    got = rental.customer_balance(
        spark.createDataFrame([(7,)], "customer_id long"), rentals,
        spark.createDataFrame([(1, 1)], "inventory_id long, film_id int"), films, payments).first()
    days = (dt.datetime(9999, 12, 31) - T0).days - 3
    assert got.balance == days + Decimal("0.99")
