from __future__ import annotations

import pytest

from ledgerline.plans import store_reports as R
from tests.conftest import assert_same

CASES = {
    "rental_facts": (R.rental_facts_job, R.RENTAL_FACTS_SQL),
    "stock": (R.store_stock_month_end_job, R.STOCK_MONTH_END_SQL),
    "unpaid": (R.unpaid_rental_share_job, R.UNPAID_SHARE_SQL),
    "churn": (R.renter_churn_by_store_job, R.RENTER_CHURN_SQL),
    "lost": (R.lost_copies_job, R.LOST_COPIES_SQL),
    "purge": (R.inventory_purge_job, R.INVENTORY_PURGE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_report_equals_sql(spark, request, name, folder):
    job, sql = CASES[name]
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_copies_out_in_sql_agree_with_the_report(spark, sf0001):
    row = R.store_stock_month_end_job(spark, sf0001).orderBy("month_end", "store_id").first()
    out = spark.sql(f"SELECT count(*) FROM copies_out_at({row.store_id}, "
                    f"CAST(date_add(DATE'{row.month_end}', 1) AS TIMESTAMP_NTZ))").first()[0]
    assert out == row.copies_out
