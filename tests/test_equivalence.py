"""Results must not depend on how the input is split into partitions."""

from __future__ import annotations

import pytest

from ledgerline.plans import attendance, lottery, rental, store_checks

TABLES = ["renters", "rentals", "inventory", "films", "payments", "stores", "staff",
          "film_actor", "actors", "attendance", "prize_rows"]


def _load(spark, folder, parts):
    out = {}
    for t in TABLES:
        df = spark.read.parquet(f"{folder}/{t}.parquet")
        out[t] = df.coalesce(1) if parts == 1 else df.repartition(parts)
    return out


CASES = {
    "customer_balance": lambda t: rental.customer_balance(
        t["renters"], t["rentals"], t["inventory"], t["films"], t["payments"]),
    "store_monthly_revenue": lambda t: rental.store_monthly_revenue(
        t["payments"], t["rentals"], t["inventory"], t["stores"], t["staff"]),
    "top_films_per_category": lambda t: rental.top_films_per_category(
        t["rentals"], t["inventory"], t["films"]),
    "actor_info": lambda t: rental.actor_info(t["actors"], t["film_actor"], t["films"]),
    "inventory_holder": lambda t: rental.inventory_holder(t["inventory"], t["rentals"]),
    "school_rating": lambda t: attendance.school_rating(attendance.unified_attendance(t["attendance"])),
    "enrollment_by_year": lambda t: attendance.enrollment_by_year(
        attendance.unified_attendance(t["attendance"])),
    "draws": lambda t: lottery.assemble_draws(t["prize_rows"]),
    "lag_features": lambda t: lottery.lag_features(lottery.assemble_draws(t["prize_rows"])),
    "unique_keys": lambda t: store_checks.check_unique_keys(t),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_one_partition_equals_many(spark, odd, name):
    one = CASES[name](_load(spark, odd, 1)).collect()
    many = CASES[name](_load(spark, odd, 7)).collect()
    assert sorted(map(repr, one)) == sorted(map(repr, many))
