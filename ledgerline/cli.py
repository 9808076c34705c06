"""Run a job from the command line.

    python -m ledgerline --list
    python -m ledgerline customer_balance /data/store /data/reports/balances
    python -m ledgerline staff_list /data/store /data/reports/staff --format csv

Each job reads the Parquet tables it needs from ``tables_dir`` and the
result is written to ``output``, which must not exist yet: the runner never
removes what is already there.  Session settings come from
``spark-submit`` or the environment; ``RECOMMENDED_SETTINGS`` fill the gaps.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import (
    attendance,
    attendance_daily,
    catalog,
    late_risk,
    lottery,
    ml,
    payments_io,
    rental,
    rental_stats,
    stockouts,
    store_checks,
    store_publishing,
    store_questions,
    store_reports,
)
from ledgerline.session import RECOMMENDED_SETTINGS


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Jobs that read a folder of tables, by name."""
    return {
        "attendance_unify": attendance.attendance_unify_job,
        "enrollment_average": attendance.enrollment_average_job,
        "enrollment_by_year": attendance.enrollment_by_year_job,
        "enrollment_gap_to_peak": attendance.enrollment_gap_to_peak_job,
        "enrollment_max": attendance.enrollment_max_job,
        "absence_min": attendance.absence_min_job,
        "absenteeism_rating": attendance.absenteeism_rating_job,
        "attendance_rate": attendance.attendance_rate_job,
        "absenteeism_extremes": attendance.absenteeism_extremes_job,
        "attendance_report_export": attendance.attendance_report_export_job,
        "attendance_daily_load": attendance_daily.attendance_daily_load_job,
        "rental_facts_build": store_reports.rental_facts_job,
        "store_stock_month_end": store_reports.store_stock_month_end_job,
        "unpaid_rental_share": store_reports.unpaid_rental_share_job,
        "renter_churn_by_store": store_reports.renter_churn_by_store_job,
        "lost_copies": store_reports.lost_copies_job,
        "inventory_purge": store_reports.inventory_purge_job,
        "film_stockouts": stockouts.film_stockouts_job,
        "rental_late_risk": late_risk.rental_late_risk_job,
        "longest_films_by_rating": store_questions.longest_films_job,
        "renter_search_names": store_questions.renter_search_names_job,
        "weekend_rental_share": store_questions.weekend_rental_share_job,
        "renter_delete_blocks": store_questions.renter_delete_blocks_job,
        "films_rented_together": store_questions.films_rented_together_job,
        "renter_login_names": store_publishing.renter_login_names_job,
        "film_catalog_publish": store_publishing.film_catalogue_job,
        "rentals_current_state": rental.rentals_current_state_job,
        "inventory_in_stock": rental.inventory_in_stock_job,
        "film_in_stock": rental.film_in_stock_job,
        "film_not_in_stock": rental.film_not_in_stock_job,
        "inventory_holder": rental.inventory_holder_job,
        "customer_balance": rental.customer_balance_job,
        "rewards_report": rental.rewards_report_job,
        "renter_lifetime_value": rental.renter_lifetime_value_job,
        "sales_by_film_category": rental.sales_by_film_category_job,
        "sales_by_store": rental.sales_by_store_job,
        "store_monthly_revenue": rental.store_monthly_revenue_job,
        "late_return_share": rental.late_return_share_job,
        "overdue_rentals": rental.overdue_rentals_job,
        "top_films_per_category": rental.top_films_per_category_job,
        "film_list": rental.film_list_job,
        "film_list_capitalized": rental.film_list_capitalized_job,
        "actor_info": rental.actor_info_job,
        "actor_revenue": rental.actor_revenue_job,
        "staff_list": rental.staff_list_job,
        "customer_list": rental.customer_list_job,
        "store_inventory_turnover": rental.store_inventory_turnover_job,
        "renter_rental_gaps": rental.renter_rental_gaps_job,
        "check_unique_keys": store_checks.check_unique_keys_job,
        "check_foreign_keys": store_checks.check_foreign_keys_job,
        "check_film_domain": store_checks.check_film_domain_job,
        "store_delete_set_null": store_checks.store_delete_set_null_job,
        "film_term_vector": catalog.film_term_vector_job,
        "table_profile": catalog.table_profile_job,
        "renter_distinct_approx": rental_stats.renter_distinct_approx_job,
        "rental_duration_quantiles_approx": rental_stats.rental_duration_quantiles_approx_job,
        "renter_heavy_hitters_approx": rental_stats.renter_heavy_hitters_approx_job,
        "rental_sample": rental_stats.rental_sample_job,
        "payments_clean_load": payments_io.payments_clean_load_job,
        "payments_month_partitioned": payments_io.payments_month_partitioned_job,
        "page_url_date": lottery.page_url_date_job,
        "calendar_urls": lottery.calendar_urls_job,
        "html_prize_records": lottery.html_prize_records_job,
        "prize_csv_handover": lottery.prize_csv_handover_job,
        "draw_assemble": lottery.draw_assemble_job,
        "draw_number_frequency": lottery.draw_number_frequency_job,
        "draw_hot_cold": lottery.draw_hot_cold_job,
        "draw_prize_tiers": lottery.draw_prize_tiers_job,
        "draw_lag_features": lottery.draw_lag_features_job,
        "draw_code_gaps": lottery.draw_code_gaps_job,
        "draw_train_test_split": lottery.draw_train_test_split_job,
        "draw_predict_next": ml.draw_predict_next_job,
        "embedding_label_forest": ml.embedding_label_forest_job,
        "ml_index_labels": ml.ml_index_labels_job,
    }


def run(spark: SparkSession, job: str, tables_dir: str, output: str, fmt: str = "parquet") -> None:
    """Run one job and write its result to the new folder ``output``."""
    result = jobs()[job](spark, tables_dir)
    writer = result.write.mode("errorifexists")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run a ledgerline job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs())))
        return
    if not (args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    run(spark, args.job, args.tables_dir, args.output, args.format)
