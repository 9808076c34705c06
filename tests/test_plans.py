"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from ledgerline.plans import attendance, catalog, lottery, ml, rental, rental_stats, store_checks
from ledgerline.plans.rental import current_rentals


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = [
    attendance.absenteeism_rating_job, attendance.enrollment_gap_to_peak_job,
    attendance.absenteeism_extremes_job,
    rental.customer_balance_job, rental.rewards_report_job, rental.sales_by_film_category_job,
    rental.sales_by_store_job, rental.store_monthly_revenue_job, rental.renter_lifetime_value_job,
    rental.top_films_per_category_job, rental.film_list_job, rental.actor_info_job,
    rental.overdue_rentals_job, rental.late_return_share_job, rental.inventory_in_stock_job,
    store_checks.check_unique_keys_job, store_checks.check_foreign_keys_job,
    store_checks.check_film_domain_job, catalog.film_term_vector_job, catalog.table_profile_job,
    rental_stats.renter_distinct_approx_job, rental_stats.renter_heavy_hitters_approx_job,
    rental_stats.rental_duration_quantiles_approx_job, rental_stats.rental_sample_job,
    lottery.draw_assemble_job, lottery.draw_lag_features_job, lottery.draw_hot_cold_job,
    lottery.calendar_urls_job, lottery.page_url_date_job, ml.ml_index_labels_job,
    rental.renter_rental_gaps_job, lottery.draw_code_gaps_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_pairs(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert not any(n in p for n in PYTHON_NODES), p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, p


def test_html_records_use_one_arrow_step(spark, sf001):
    p = plan(lottery.html_prize_records_job(spark, sf001))
    assert "MapInArrow" in p and "BatchEvalPython" not in p


def test_current_rentals_is_a_hash_aggregate(spark, sf001):
    p = plan(current_rentals(spark.read.parquet(f"{sf001}/rentals.parquet")))
    assert "HashAggregate" in p and "SortAggregate" not in p
    assert "Window" not in p


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(rental.customer_balance_job(spark, sf001))
    assert "ReadSchema: struct<customer_id:bigint>" in p
    film_scan = re.search(r"ReadSchema: struct<(film_id[^>]*rental_[^>]*)>", p)
    assert film_scan and "title" not in film_scan.group(1)
    for column in ("email", "description", "special_features", "address"):
        assert column not in p


def test_month_filter_reaches_the_scan(spark, sf001):
    p = plan(rental.rewards_report_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(payment_date), GreaterThanOrEqual(payment_date," in p


def test_payments_shuffle_once_before_the_rental_join(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(rental.sales_by_film_category_job(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    payment_side = p[p.index("REPARTITION_BY_COL"):]
    assert p.count("REPARTITION_BY_COL") == 1
    assert "hashpartitioning(payment_id" not in p
    assert payment_side


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    p = plan(rental.top_films_per_category_job(spark, sf001))
    assert "WindowGroupLimit" in p


def test_totals_are_scalar_subqueries(spark, sf001):
    p = plan(rental_stats.renter_heavy_hitters_approx_job(spark, sf001))
    assert "Subquery" in p
