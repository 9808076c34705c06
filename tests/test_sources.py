from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from decimal import Decimal

from ledgerline.plans import payments_io as P
from tests.conftest import assert_same

PAY_SCHEMA = ("payment_id long, customer_id long, staff_id int, rental_id long, "
              "amount decimal(5,2), payment_date timestamp_ntz")


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_clean_load_quarantines_and_is_idempotent(spark):
    t = dt.datetime(2024, 5, 1, 10, 0, 0)
    rows = [(1, 1, 1, 10, Decimal("2.99"), t), (1, 1, 1, 10, Decimal("2.99"), t),
            (2, 1, None, None, Decimal("-1.00"), t), (3, 2, 1, 11, None, t)]
    df = spark.createDataFrame(rows, PAY_SCHEMA)
    root = _scratch()
    P.clean_load(df, f"{root}/clean", f"{root}/bad")
    first = sorted(spark.read.parquet(f"{root}/clean").collect())
    P.clean_load(df, f"{root}/clean", f"{root}/bad")
    assert sorted(spark.read.parquet(f"{root}/clean").collect()) == first
    assert [r.payment_id for r in first] == [1, 2]
    bad = spark.read.parquet(f"{root}/bad").collect()
    assert [(r.payment_id, r.reason) for r in bad] == [(3, "null amount")]


def test_month_partitions_round_trip_and_prune(spark, sf001):
    path = _scratch() + "/by_month"
    pay = spark.read.parquet(f"{sf001}/payments.parquet")
    P.write_by_month(pay, "payment_date", path)
    back = P.read_by_month(spark, path)
    assert_same(back.select(*P.PAYMENT_COLUMNS, "month"), sf001, P.PAYMENTS_BY_MONTH_SQL)
    one = back.filter("month = DATE'2023-03-01'")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2023-03-01" in plan
    assert one.count() == pay.filter("payment_date >= '2023-03-01' AND payment_date < '2023-04-01'").count()
