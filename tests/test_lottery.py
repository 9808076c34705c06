from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import lottery as L
from ledgerline.sources.html import table_records
from tests.conftest import assert_same

CASES = [
    (L.page_url_date_job, L.PAGE_URL_DATE_SQL),
    (L.calendar_urls_job, L.CALENDAR_URLS_SQL),
    (L.draw_assemble_job, L.DRAW_ASSEMBLE_SQL),
    (L.draw_number_frequency_job, L.NUMBER_FREQUENCY_SQL),
    (L.draw_hot_cold_job, L.HOT_COLD_SQL),
    (L.draw_prize_tiers_job, L.PRIZE_TIERS_SQL),
    (L.draw_lag_features_job, L.LAG_FEATURES_SQL),
    (L.draw_code_gaps_job, L.CODE_GAPS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


# A made-up results page: loose markup, omitted end tags, a decoy table and comment.
PAGE = """<html><body><table id="other"><tr><td>X</td><td>1</td><td>1</td></tr></table>
<!-- a long comment <table id="results0"> -->
<table id="results0"><tr><th>Prize</th><th>Numbers</th><th>#</th></tr>
<tr><td>G.8</td><td><em>05</em></td><td>1</td></tr>
<tr><td> G.6 <b>x</b></td><td>4261 <p>4015<br>
3993</p></td><td> 3 </td></tr>
<tr><td>G.5<td>  5681<td>
<tr><td>G.4</td><td></td><td>5</td></tr>
<tr><td>ĐB</td><td><em>236246</em></td></tr>
</table><table id="results1"><tr><td>G.1</td><td>111</td><td>8</td></tr></table></body></html>"""


def test_table_records_handle_loose_markup():
    got = table_records(PAGE, "results0")
    assert got == [
        ("G.8", "05", "1", 1),
        ("G.6", "4261 4015 3993", "3", 2),
        ("G.5", "5681", None, 3),
        ("ĐB", "236246", None, 5),
    ]


def test_pages_without_table_give_nothing():
    assert table_records("<html><p>pending</p></html>", "results0") == []
    assert table_records("<table id='results1'><tr><td>a</td><td>1</td></tr></table>", "results0") == []


def test_html_records_job_over_pages(spark):
    pages = spark.createDataFrame(
        [(1, "https://draws.example.org/abc/day-7-6-2010?ref=home", 200, PAGE),
         (2, "https://draws.example.org/abc/day-8-6-2010/", 404, PAGE),
         (3, "https://draws.example.org/abc/day-9-6-2010", 200, None)],
        "page_id long, url string, status int, html string",
    )
    got = L.html_prize_records(pages).collect()
    assert {(r.province, r.date) for r in got} == {("abc", "7-6-2010")}
    assert [r.row_position for r in sorted(got, key=lambda r: r.row_position)] == [1, 2, 3, 5]


def test_url_dates(spark):
    pages = spark.createDataFrame(
        [(1, "https://draws.example.org/p1/day-2-1-2007/"), (2, "https://draws.example.org/p1/x")],
        "page_id long, url string",
    )
    got = {r.page_id: r.draw_date for r in L.page_url_date(pages).collect()}
    assert got == {1: dt.date(2007, 1, 2), 2: None}


def test_lag_uses_dates_not_text(spark):
    codes = "01 02 03 04 05 06 07 08 09 10 11 12 13 14 15 16 17 18"
    rows = [("P", d, "G.8", codes, "1", "f") for d in ("2-1-2007", "10-1-2007", "1-2-2007")]
    prize_rows = spark.createDataFrame(
        rows, "province_code string, date string, title string, prize_codes string, "
        "prize_order string, source_file string")
    got = L.lag_features(L.assemble_draws(prize_rows)).collect()
    assert [(r.draw_date, len(r.lag1)) for r in got] == [(dt.date(2007, 2, 1), 18)]


def test_split_is_repeatable_and_near_weights(spark, sf001):
    a = {(r.province_code, r.draw_date): r.split for r in L.draw_train_test_split_job(spark, sf001).collect()}
    draws = L.assemble_draws(spark.read.parquet(f"{sf001}/prize_rows.parquet").repartition(3))
    b = {(r.province_code, r.draw_date): r.split for r in L.train_test_split(draws).collect()}
    assert a == b
    big = spark.range(20000).selectExpr("'p' AS province_code", "date_add(DATE'2000-01-01', CAST(id AS INT)) AS draw_date")
    share = L.train_test_split(big).filter("split = 'train'").count() / 20000
    assert abs(share - 0.8) < 0.02


def test_csv_handover_round_trip(spark, sf001):
    got = L.prize_csv_handover_job(spark, sf001)
    want = L.prize_rows_from_pages(spark.read.parquet(f"{sf001}/draw_pages.parquet"))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() > 0


def test_calendar_has_every_day_of_a_leap_year(spark):
    pages = spark.createDataFrame([(1, "https://draws.example.org/p1/day-1-1-2008")], "page_id long, url string")
    days = L.calendar_urls(pages, 2008, 2008).orderBy("day").collect()
    assert len(days) == 366
    assert days[0].url.endswith("/p1/day-1-1-2008") and days[-1].url.endswith("day-31-12-2008")


def test_pages_without_results_tables_give_no_records(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").withColumn("status", F.lit(200))
    assert L.html_prize_records(pages).count() == 0


def test_void_tags_and_nested_tables_keep_a_row():
    html = ('<table id="t"><tr><td><img src="x">G.8</td><td>12<table><tr><td>34</td></tr></table>'
            '</td><td>1</td></tr></table>')
    assert table_records(html, "t") == [("G.8", "12 34", "1", 1)]
