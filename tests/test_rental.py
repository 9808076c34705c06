from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.plans import rental as R
from tests.conftest import assert_same

CASES = [
    (R.rentals_current_state_job, R.CURRENT_RENTALS_SQL),
    (R.inventory_in_stock_job, R.INVENTORY_IN_STOCK_SQL),
    (R.film_in_stock_job, R.FILM_IN_STOCK_SQL),
    (R.film_not_in_stock_job, R.FILM_NOT_IN_STOCK_SQL),
    (R.inventory_holder_job, R.INVENTORY_HOLDER_SQL),
    (R.customer_balance_job, R.CUSTOMER_BALANCE_SQL),
    (R.rewards_report_job, R.REWARDS_REPORT_SQL),
    (R.renter_lifetime_value_job, R.RENTER_LIFETIME_VALUE_SQL),
    (R.sales_by_film_category_job, R.SALES_BY_FILM_CATEGORY_SQL),
    (R.sales_by_store_job, R.SALES_BY_STORE_SQL),
    (R.store_monthly_revenue_job, R.STORE_MONTHLY_REVENUE_SQL),
    (R.late_return_share_job, R.LATE_RETURN_SHARE_SQL),
    (R.overdue_rentals_job, R.OVERDUE_RENTALS_SQL),
    (R.top_films_per_category_job, R.TOP_FILMS_PER_CATEGORY_SQL),
    (R.film_list_job, R.FILM_LIST_SQL),
    (R.film_list_capitalized_job, R.FILM_LIST_CAPITALIZED_SQL),
    (R.actor_info_job, R.ACTOR_INFO_SQL),
    (R.staff_list_job, R.STAFF_LIST_SQL),
    (R.customer_list_job, R.CUSTOMER_LIST_SQL),
    (R.actor_revenue_job, R.ACTOR_REVENUE_SQL),
    (R.store_inventory_turnover_job, R.STORE_INVENTORY_TURNOVER_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _rentals(spark, rows):
    return spark.createDataFrame(
        rows,
        "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, "
        "return_date timestamp_ntz, staff_id int, last_update timestamp_ntz",
    )


T0 = dt.datetime(2024, 1, 1)


def test_stock_cases(spark):
    inventory = spark.createDataFrame(
        [(1, 10, 1), (2, 10, 1), (3, 11, 2)], "inventory_id long, film_id int, store_id int"
    )
    day = dt.timedelta(days=1)
    rentals = _rentals(spark, [
        # item 2: rented and returned (two versions)
        (100, T0, 2, 5, None, 1, T0), (100, T0, 2, 5, T0 + day, 1, T0 + day),
        # item 3: one open rental, written twice
        (101, T0, 3, 6, None, 1, T0), (101, T0, 3, 6, None, 1, T0),
    ])
    got = {r.inventory_id: r.in_stock for r in R.inventory_in_stock(inventory, rentals).collect()}
    assert got == {1: True, 2: True, 3: False}
    out = [r.inventory_id for r in R.film_not_in_stock(inventory, rentals).collect()]
    assert out == [3]
    holders = {r.inventory_id: r.customer_id for r in R.inventory_holder(inventory, rentals).collect()}
    assert holders == {1: None, 2: None, 3: 6}


def test_balance_late_fee(spark):
    renters = spark.createDataFrame([(5,)], "customer_id long")
    inventory = spark.createDataFrame([(1, 10, 1)], "inventory_id long, film_id int, store_id int")
    films = spark.createDataFrame(
        [(10, Decimal("4.99"), 3)], "film_id int, rental_rate decimal(4,2), rental_duration short"
    )
    rentals = _rentals(spark, [(100, T0, 1, 5, T0 + dt.timedelta(days=5), 1, T0)])
    payments = spark.createDataFrame(
        [(1, 5, 1, 100, Decimal("2.00"), T0)],
        "payment_id long, customer_id long, staff_id int, rental_id long, amount decimal(5,2), "
        "payment_date timestamp_ntz",
    )
    got = R.customer_balance(renters, rentals, inventory, films, payments).collect()
    assert got[0].balance == Decimal("4.99")


def test_rewards_thresholds_are_strict(spark):
    renters = spark.createDataFrame([(1,), (2,)], "customer_id long")
    nov = dt.datetime(2024, 11, 10)
    rows = [(i, 1, 1, None, Decimal("3.00"), nov) for i in range(8)]
    rows += [(100 + i, 2, 1, None, Decimal("3.00"), nov) for i in range(7)]
    payments = spark.createDataFrame(
        rows, "payment_id long, customer_id long, staff_id int, rental_id long, "
        "amount decimal(5,2), payment_date timestamp_ntz",
    )
    got = [r.customer_id for r in R.rewards_report(payments, renters).collect()]
    assert got == [1]
    with pytest.raises(ValueError):
        R.rewards_report(payments, renters, min_count=0)


def test_current_state_is_idempotent(spark, sf001, tmp_path):
    rentals = spark.read.parquet(f"{sf001}/rentals.parquet")
    path = str(tmp_path / "current")
    R.write_current_state(rentals, path)
    first = sorted(spark.read.parquet(path).collect())
    R.write_current_state(rentals, path)
    assert sorted(spark.read.parquet(path).collect()) == first


def test_rental_gaps_match_a_plain_window(spark, odd):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    got = {r.customer_id: r for r in R.renter_rental_gaps_job(spark, odd).collect()}
    cur = R.current_rentals(spark.read.parquet(f"{odd}/rentals.parquet"))
    w = Window.partitionBy("customer_id").orderBy("rental_date", "rental_id")
    gaps = cur.withColumn(
        "gap", (F.unix_micros(F.col("rental_date").cast("timestamp"))
                - F.unix_micros(F.lag("rental_date").over(w).cast("timestamp"))) / 86400e6)
    want = {r.customer_id: r for r in gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.count("gap").alias("gaps"),
        F.avg("gap").alias("mean"), F.max("gap").alias("longest"),
        F.collect_list("gap").alias("all")).collect()}
    assert set(got) == set(want)
    for k, w_row in want.items():
        g = got[k]
        assert (g.rentals, g.gaps) == (w_row.rentals, w_row.gaps)
        if w_row.gaps:
            assert abs(g.mean_gap_days - w_row.mean) < 1e-6
            assert abs(g.longest_gap_days - w_row.longest) < 1e-9
            values = sorted(w_row.all)
            below = sum(1 for v in values if v < g.median_gap_days)
            assert below <= len(values) / 2 <= below + values.count(g.median_gap_days) + 1
        else:
            assert g.median_gap_days is None


def test_holder_prefers_latest_then_highest_id(spark):
    inventory = spark.createDataFrame([(1, 10, 1), (2, 10, 1)], "inventory_id long, film_id int, store_id int")
    later = T0 + dt.timedelta(days=2)
    rentals = _rentals(spark, [
        (100, T0, 1, 5, None, 1, T0), (101, later, 1, 6, None, 1, later),
        (200, T0, 2, 7, None, 1, T0), (201, T0, 2, 8, None, 1, T0),
    ])
    got = {r.inventory_id: r.customer_id for r in R.inventory_holder(inventory, rentals).collect()}
    assert got == {1: 6, 2: 8}
