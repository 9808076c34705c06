from __future__ import annotations

import pytest
from pyspark.sql import Row

from ledgerline.plans import attendance as A
from tests.conftest import assert_same

CASES = [
    (A.attendance_unify_job, A.UNIFIED_ATTENDANCE_SQL),
    (A.enrollment_average_job, A.ENROLLMENT_AVERAGE_SQL),
    (A.enrollment_max_job, A.ENROLLMENT_MAX_SQL),
    (A.absence_min_job, A.ABSENCE_MIN_SQL),
    (A.enrollment_by_year_job, A.ENROLLMENT_BY_YEAR_SQL),
    (A.enrollment_gap_to_peak_job, A.ENROLLMENT_GAP_TO_PEAK_SQL),
    (A.absenteeism_rating_job, A.SCHOOL_RATING_SQL),
    (A.absenteeism_extremes_job, A.ABSENTEEISM_EXTREMES_SQL),
    (A.attendance_report_export_job, A.SCHOOL_RATING_SQL),
    (A.attendance_rate_job, A.ATTENDANCE_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


ODD = CASES[:8] + CASES[9:]


@pytest.mark.parametrize("job,sql", ODD, ids=[c[0].__name__ for c in ODD])
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_ratio_of_means_and_bands(spark):
    rows = [
        Row(school="s1", date="20070102", school_year="20062007", enrolled=10, present=9,
            absent=1, released=0, feed="historical_2006_2015"),
        Row(school="s1", date="01/03/2016", school_year="20152016", enrolled=90, present=45,
            absent=45, released=0, feed="historical_2015_2018"),
        Row(school="s2", date="20180912", school_year=None, enrolled=0, present=0,
            absent=0, released=0, feed="daily_2018"),
        Row(school="s3", date="bad", school_year="20062007", enrolled=None, present=1,
            absent=None, released=0, feed="historical_2006_2015"),
    ]
    att = A.unified_attendance(spark.createDataFrame(rows))
    got = {r.school: r for r in A.school_rating(att).collect()}
    assert got["s1"].percentage == pytest.approx(46.0)
    assert got["s1"].rating == "Not bad"
    assert got["s2"].percentage is None and got["s2"].rating is None
    assert got["s3"].rating is None
    years = {r.school_year for r in att.collect()}
    assert years == {"2006", "2015", "2018"}
    assert att.filter("date is null").count() == 1


def test_bands_at_edges(spark):
    df = spark.createDataFrame([(19.99,), (20.0,), (50.0,), (None,)], "p double")
    got = [r[0] for r in df.select(A.rating_band(df.p)).collect()]
    assert got == ["Good", "Not bad", "Bad", None]


def test_sum_of_means_truncates_exactly(spark):
    rows = [("a", "2006", 10), ("a", "2006", 11), ("b", "2006", 20), ("b", "2006", 20),
            ("b", "2006", 20), ("b", "2006", 21)]
    att = spark.createDataFrame(rows, "school string, school_year string, enrolled int")
    assert A.enrollment_by_year(att).collect()[0].enrollment == 30


def test_a_feed_without_known_formats_is_an_error(spark):
    row = [("01M015", "20190101", "20182019", 10, 9, 1, 0, "daily_2031")]
    df = spark.createDataFrame(row, "school string, date string, school_year string, enrolled int, "
                                    "present int, absent int, released int, feed string")
    with pytest.raises(Exception, match="unknown attendance feed: daily_2031"):
        A.unified_attendance(df).collect()
