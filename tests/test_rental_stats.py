from __future__ import annotations

import math

import pytest

from ledgerline.plans import rental_stats as S
from tests.conftest import duck

CUR = """(SELECT * FROM rentals QUALIFY row_number() OVER
          (PARTITION BY rental_id ORDER BY last_update DESC) = 1)"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_bounds(spark, folder):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r.store_id, r.month): r.renters_estimate
           for r in S.renter_distinct_approx_job(spark, d).collect()}
    exact = duck(d).execute(f"""
        SELECT i.store_id, CAST(date_trunc('month', c.rental_date) AS DATE), count(DISTINCT customer_id)
        FROM {CUR} c JOIN inventory i ON c.inventory_id = i.inventory_id GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for store, month, n in exact:
        est = got[(store, month)]
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.06 * n


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.category: r for r in S.rental_duration_quantiles_approx_job(spark, sf001).collect()}
    con = duck(sf001)
    held = con.execute(f"""
        SELECT fc.category, (epoch_us(c.return_date) - epoch_us(c.rental_date)) / 86400e6
        FROM {CUR} c JOIN inventory i ON c.inventory_id = i.inventory_id
        JOIN (SELECT DISTINCT film_id, unnest(categories) AS category FROM films) fc
          ON fc.film_id = i.film_id
        WHERE c.return_date IS NOT NULL AND c.return_date >= c.rental_date""").fetchall()
    by_cat: dict[str, list[float]] = {}
    for cat, v in held:
        if cat is not None:
            by_cat.setdefault(cat, []).append(v)
    assert set(by_cat) == set(got)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        for p, est in ((0.5, got[cat].p50), (0.9, got[cat].p90)):
            lo = sum(1 for v in values if v < est - 1e-9)
            hi = sum(1 for v in values if v <= est + 1e-9)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_exact_and_complete(spark, sf001):
    got = {r.customer_id: r.rentals_estimate
           for r in S.renter_heavy_hitters_approx_job(spark, sf001).collect()}
    con = duck(sf001)
    n = con.execute(f"SELECT count(*) FROM {CUR} c").fetchone()[0]
    counts = dict(con.execute(f"SELECT customer_id, count(*) FROM {CUR} c GROUP BY 1").fetchall())
    assert 1 in got
    for cust, c in counts.items():
        if c >= 0.01 * n:
            assert cust in got
        if c < 0.009 * n:
            assert cust not in got
    for cust, est in got.items():
        assert abs(est - counts[cust]) <= 0.001 * n


def test_sample_is_repeatable_and_sized(spark, sf001):
    a = {r.rental_id for r in S.rental_sample_job(spark, sf001).collect()}
    rentals = spark.read.parquet(f"{sf001}/rentals.parquet").repartition(5)
    b = {r.rental_id for r in S.rental_sample(rentals).collect()}
    assert a == b
    n = duck(sf001).execute(f"SELECT count(*) FROM {CUR} c").fetchone()[0]
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(len(a) - 0.01 * n) <= 3 * sd
    fewer = rentals.filter("rental_id % 2 = 0")
    c = {r.rental_id for r in S.rental_sample(fewer).collect()}
    assert c == {x for x in a if x % 2 == 0}
