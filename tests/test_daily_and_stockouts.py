from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import attendance_daily as A
from ledgerline.plans import stockouts as S
from ledgerline.plans.late_risk import rental_late_risk_job
from ledgerline.sources.tables import read_table
from tests.conftest import assert_same


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_jobs_equal_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(A.attendance_daily_load_job(spark, tables), tables, A.DAILY_ATTENDANCE_SQL)
    assert_same(S.film_stockouts_job(spark, tables), tables, S.FILM_STOCKOUTS_SQL)


def test_rows_without_a_real_date_or_feed_are_set_aside(spark):
    # deliberately broken rows
    rows = spark.createDataFrame(
        [("20150230", "daily_2018"), ("01/02/2016", "daily_2018"), ("20180102", "other"),
         ("02/29/2016", "historical_2015_2018"), ("20180102", "daily_2018")], "date string, feed string")
    got = [(r.day, r.reason) for r in A.dated_rows(rows).collect()]
    bad = (None, "not a date in the feed's format")
    assert got == [bad, bad, (None, "unknown feed"), (dt.date(2016, 2, 29), None),
                   (dt.date(2018, 1, 2), None)]


def test_every_open_rental_has_a_risk(spark, sf0001):
    got = rental_late_risk_job(spark, sf0001)
    assert got.count() == got.where("late_probability BETWEEN 0 AND 1 AND "
                                    "likely_late = (late_probability > 0.5)").count() > 0
    metrics = spark.table("rental_late_metrics").first()
    assert metrics.test_rows > 0 and 0 <= metrics.accuracy <= 1
    assert got.join(read_table(spark, sf0001, "rentals"), "rental_id", "left_anti").count() == 0
