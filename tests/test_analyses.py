from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.hours import is_open
from ledgerline.functions.numbers import parse_number_list
from ledgerline.plans import analyses as A

HOURS_CASES = [
    ("09:00-17:00", "09:00:00", True),
    ("09:00-17:00", "17:00:00", True),
    ("09:00-17:00", "17:00:01", False),
    ("9:5-17:0", "12:00:00", True),
    ("Closed", "12:00:00", False),
    ("", "12:00:00", False),
    ("09:00 - 17:00", "12:00:00", False),
    ("09:00-17:00 - lunch 12:00-13:00", "12:30:00", True),
    ("09:00-17:00 (16:00 in summer)", "12:00:00", False),
    ("09:00-12:00 and 14:00-17:00", "10:00:00", False),
    ("22:00-02:00", "23:00:00", False),
    ("09:00-24:00", "23:00:00", False),
    (None, "12:00:00", False),
]


def test_opening_hours_rules(spark):
    rows = [(t, dt.datetime.fromisoformat(f"2019-03-11 {h}")) for t, h, _ in HOURS_CASES]
    df = spark.createDataFrame(rows, "hours string, ts timestamp_ntz")
    got = [r[0] for r in df.select(is_open(F.col("hours"), F.col("ts"))).collect()]
    assert got == [c[2] for c in HOURS_CASES]


def test_opening_hours_microsecond_precision(spark):
    df = spark.createDataFrame([("09:00-17:00", dt.datetime(2019, 3, 11, 17, 0, 0, 1))],
                               "hours string, ts timestamp_ntz")
    assert df.select(is_open(F.col("hours"), F.col("ts"))).first()[0] is False


def _places(spark):
    cols = ", ".join(f"{c} string" for c in A.WEEKDAY_COLUMNS)
    rows = [(k, *["09:00-17:00"] * 6) for k in range(5)]
    return spark.createDataFrame(rows, f"s_suppkey long, {cols}")


def test_opening_hours_do_not_depend_on_the_grid(spark):
    instants = spark.createDataFrame(
        [(dt.datetime(2019, 3, 11 + d, h),) for d in range(7) for h in (8, 12, 18)],
        "instant timestamp_ntz")
    a = A.opening_hours_check(_places(spark), instants, "s_suppkey")
    b = A.opening_hours_check(_places(spark), instants, "s_suppkey", grid=4)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == 5 * 21
    sunday = [r.is_open for r in a.collect() if r.instant.weekday() == 6]
    assert sunday and not any(sunday)


def test_facility_type_and_coordinates(spark):
    nested = spark.createDataFrame(
        [("s", ("d1", "n", None, None, None, "NC", "1", None, "2001-01-01", None, "1 - Restaurant", [1.5, 2.5])),
         ("s", ("d2", "m", None, None, None, "NC", "2", None, None, None, "Stall", [3.0]))],
        "datasetid string, fields struct<id string, premise_name string, premise_address1 string, "
        "premise_address2 string, premise_city string, premise_state string, premise_zip string, "
        "premise_phone string, opening_date string, closing_date string, type_description string, "
        "geolocation array<double>>")
    got = {r.dataset_id: r for r in A.facility_normalize_nested(nested, "Durham").collect()}
    assert got["d1"].type == "Restaurant" and got["d2"].type is None
    assert (got["d1"].geox, got["d1"].geoy) == (1.5, 2.5) and got["d2"].geoy is None
    assert got["d1"].date_start == dt.date(2001, 1, 1)
    assert list(A.facility_normalize_nested(nested, "x").columns) == A.FACILITY_COLUMNS


def test_census_parts(spark):
    df = spark.createDataFrame([(12345, "North County, Somestate", 10, 12, 15), (7, "Solo", 1, 1, 1)],
                               "id long, label string, real2010 long, est2010 long, est2017 long")
    got = {r.id: r for r in A.census_growth(df).collect()}
    r = got[12345]
    assert (r.state_id, r.county_id, r.county, r.state, r.diff, r.growth) == (
        12, 345, "North County", "Somestate", 2, 5)
    assert got[7].state is None and got[7].county == "Solo"


def test_postcode_from_address(spark):
    df = spark.createDataFrame([("1 Main St Town ST 00501-1234",), ("x 02134",)], "a string")
    assert [r[0] for r in df.select(A.address_postcode(F.col("a"))).collect()] == ["00501", "02134"]


def test_word_rules(spark):
    lines = spark.createDataFrame([("Don't \"stop\" the THE, café 42",)], "value string")
    got = {r.word: r["count"] for r in A.word_frequency(lines).collect()}
    assert got == {"don": 1, "the": 2, "caf": 1}


def test_top_words_ties(spark):
    freq = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "word string, count long")
    assert [r.word for r in A.top_words(freq, 2).collect()] == ["c", "a"]


def test_replicate_gives_times_plus_one(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, None)],
                               "`Lower Confidence Limit` double, `Upper Confidence Limit` double")
    out = A.interval_midpoint(df, 60)
    assert out.count() == 122
    assert out.columns == ["lcl", "ucl", "avg", "lcl2", "ucl2"]
    assert {r.avg for r in out.collect()} == {1.5, None}
    assert A.interval_midpoint(df, 60, "noob").columns == ["lcl", "ucl"]
    assert A.interval_midpoint(df, 60, "full").columns == ["lcl", "ucl"]


def test_number_lists(spark):
    df = spark.createDataFrame([("01,2",), ("1,,2",), (None,), ("  ",), ("1,2,",), ("3,--",)], "t string")
    got = [r[0] for r in df.select(parse_number_list(F.col("t"))).collect()]
    assert got == [[1.0, 2.0], [], [], [], [], []]


def test_top_rated_modes_agree(spark):
    from ledgerline.operators.relational import generated_books
    books = generated_books(spark, 10000)
    plain = sorted(A.top_rated_counts(books, "plain").collect())
    assert plain == sorted(A.top_rated_counts(books, "cached").collect())
    assert plain == sorted(A.top_rated_counts(books, "written").collect())
    assert sum(r["count"] for r in plain if r.dimension == "year") == books.filter("rating >= 5").count()
    with pytest.raises(ValueError):
        A.top_rated_counts(books, "other")


def test_order_summary_sql_equals_dataframe(spark):
    rows = [("A", "B", "S", 2, 10.0), ("A", "B", "S", 3, 20.0), (None, "B", None, 1, None)]
    df = spark.createDataFrame(rows, "firstName string, lastName string, state string, quantity int, revenue double")
    a = A.customer_order_summary(df).collect()
    b = A.customer_order_summary_sql(spark, df).collect()
    assert {tuple(r) for r in a} == {tuple(r) for r in b}
    got = {(r.firstName, r.state): r for r in a}
    assert got[("A", "S")].total_quantity == 5 and got[("A", "S")].avg_revenue == 15.0


def test_population_rounds_half_away_and_excludes(spark):
    df = spark.createDataFrame(
        [("P", Decimal("1.0000000"), Decimal("1.0000005")), ("Q", Decimal("2.0000005"), Decimal("2.0")),
         ("World", Decimal("9"), Decimal("9")), (None, Decimal("1"), Decimal("1"))],
        "geo string, y0 decimal(20,8), y1 decimal(20,8)")
    got = {r.geo: r.evolution for r in A.population_change(df, "geo", "y0", "y1", ["World"]).collect()}
    assert got == {"P": 1, "Q": -1}


def test_shipment_counts_are_separate(spark):
    docs = spark.createDataFrame(
        [(("c", "x", "y"), ("s",), [("t1", 1), ("t2", 2)]), (("d", None, None), ("s",), [("t3", 3)])],
        "customer struct<name string, city string, country string>, supplier struct<name string>, "
        "books array<struct<title string, qty int>>")
    c = A.shipment_counts(docs).first()
    assert (c.lines, c.shipments) == (3, 2)
    assert A.shipment_lines(docs).count() == 3


def test_multi_line_texts_count_like_their_lines(spark):
    text = "Alpha beta\r\ngamma alpha\rdelta\n\nbeta's"
    whole = spark.createDataFrame([(text,)], "value string")
    lines = A.lines_of(spark.createDataFrame([(text,)], "text string"))
    assert sorted(A.word_frequency(whole).collect()) == sorted(A.word_frequency(lines).collect())
    got = {r.word: r["count"] for r in A.word_frequency(whole).collect()}
    assert got == {"alpha": 2, "beta": 2, "gamma": 1, "delta": 1}


def test_nested_feed_without_optional_fields(spark):
    nested = spark.createDataFrame(
        [("s", ("d1", "n", "NC", "1 - Cafe")), ("s", ("d2", "m", None, None))],
        "datasetid string, fields struct<id string, premise_name string, premise_state string, type_description string>")
    r, without_state = A.facility_normalize_nested(nested, "Wake").orderBy("dataset_id").collect()
    assert without_state.id is None
    assert (r.id, r.name, r.type, r.address2, r.geox) == ("NC_Wake_d1", "n", "Cafe", None, None)


def test_institutions_are_listed_once_per_county(spark):
    inst = spark.createDataFrame([(1, "Institution", "1 Main St 00001-22")],
                                 "id long, kind string, address string")
    zips = spark.createDataFrame([("00001", 7)] * 3, "zip string, county long")
    census = spark.createDataFrame([(7, 10), (7, 30), (7, 20)], "county long, population long")
    got = A.institution_population(inst, zips, census).collect()
    assert [tuple(r) for r in got] == [(1, "00001", 7, 30)]


def test_negative_census_ids_truncate_towards_zero(spark):
    df = spark.createDataFrame([(-5, "X, Y", 1, 1, 1)],
                               "id long, label string, real2010 long, est2010 long, est2017 long")
    r = A.census_growth(df).first()
    assert (r.state_id, r.county_id) == (0, -5)


def test_number_lists_take_only_plain_numbers(spark):
    from ledgerline.functions.numbers import parse_number_list
    texts = ["1, -2.5,3e2", "1d", "1f", "NaN", "Infinity", "1,,2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_number_list(F.col("t")).alias("v")).collect()]
    assert got == [[1.0, -2.5, 300.0], [], [], [], [], []]
