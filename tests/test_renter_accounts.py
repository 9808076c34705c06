"""Statements, cohorts, exports, history and unusual days against SQL; the draw archive by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgerline.plans import draw_archive, rental_exports
from ledgerline.plans.lottery import TIER_ORDER, TIER_SIZES
from ledgerline.session import job_folder
from ledgerline.sources.tables import read_table
from tests.conftest import rows_of


def test_even_parts(spark, sf001):
    rentals = read_table(spark, sf001, "rentals")
    total = rentals.select("rental_id").distinct().count()
    for parts in (1, 4, 7):
        sizes = {r.part: r.rows for r in rental_exports.rentals_even_export_job(spark, sf001, parts)
                 .collect()}
        assert sorted(sizes) == list(range(parts)) and sum(sizes.values()) == total
        assert all(abs(n - total / parts) <= max(100, total / 100) for n in sizes.values())
    path = job_folder(spark, "test")
    rental_exports.write_even_parts(spark.range(2), path, 4)
    sizes = rental_exports.part_sizes(spark, path, "id bigint", 4)
    sizes = [r.rows for r in sizes.collect()]
    assert len(sizes) == 4 and sum(sizes) == 2


def test_history_does_not_depend_on_deliveries(spark, sf0001):
    rentals = read_table(spark, sf0001, "rentals")
    want = rental_exports.rentals_history_job(spark, sf0001)
    history = None
    # later versions first, then everything again, then a few late ones
    for rows in (rentals.where("last_update > '2023-01-01'"), rentals, rentals.where("rental_id < 9")):
        history = rental_exports.add_delivery(rows, history, job_folder(spark, "test"))
    assert rows_of(history.select(want.columns)) == rows_of(want)
    moment = "2022-06-01 00:00:00"
    latest = {}
    for r in rentals.where(F.col("last_update") <= moment).collect():
        if r.rental_id not in latest or r.last_update > latest[r.rental_id].last_update:
            latest[r.rental_id] = r
    got = {r.rental_id: r for r in rental_exports.rentals_as_of(history, moment).collect()}
    assert got.keys() == latest.keys()
    assert all(got[i].return_date == r.return_date for i, r in latest.items())


def _page(titles_and_codes) -> str:
    rows = "".join(f"<tr><td> {t} <td>{c}<td>1" for t, c in titles_and_codes)
    return f'<table id="results0"><tr><th>x</th></tr>{rows}</table><table id="results1"></table>'


def test_draw_archive(spark):
    # made-up draws: code n of tier i is i * 10 + n
    full = [(t, " ".join(str(i * 10 + n) for n in range(size)))
            for i, (t, (_, size)) in enumerate(zip(TIER_ORDER, TIER_SIZES, strict=True), 1)]
    other = [(t, c.replace("1", "5").replace(" ", "<br>")) for t, c in full]
    rows = [("aa", "1-2-2020", t, c, "1", "f") for t, c in full]
    rows += [("aa", "1-2-2020", t, f" {c} ", "1", "f") for t, c in full]  # loaded twice
    rows += [("bb", "2-2-2020", t, c, "1", "f") for t, c in full[1:]]
    rows += [("dd", "x", "G.8", "1", "1", "f")]
    day = dt.datetime(2020, 3, 1)
    host = "https://draws.example.org"
    pages = [
        (1, f"{host}/aa/day-1-2-2020?ref=home", day, 200, _page(other)),
        (2, f"{host}/aa/day-1-2-2020/", day, 200, _page(full)),  # same time, greater id
        (3, f"{host}/aa/day-1-2-2020", day + dt.timedelta(1), 200, _page([*full, full[0]])),
        (4, f"{host}/aa/day-1-2-2020", day + dt.timedelta(2), 500, _page(other)),
        (5, f"{host}/cc/day-3-2-2020", day, 200, _page([(t, "") for t, _ in full])),
        (6, f"{host}/ee/day-3-2-2020", day, 200, None),
    ]
    prize_rows = spark.createDataFrame(
        rows, "province_code string, date string, title string, prize_codes string, "
              "prize_order string, source_file string")
    draw_pages = spark.createDataFrame(
        pages, "page_id long, url string, fetched_at timestamp_ntz, status int, html string")
    path = job_folder(spark, "test")
    for _ in range(2):  # the second run replaces the first
        archive = draw_archive.build_draw_archive(prize_rows, draw_pages, path).collect()
        codes = [c for _, text in full for c in text.split()]
        assert [tuple(r) for r in archive] == [
            ("AA", dt.date(2020, 2, 1), codes, codes[-1], "page")]
    reasons = {r.province: r.reason for r in spark.read.parquet(f"{path}/quarantine").collect()}
    assert reasons == {"BB": "tiers missing or repeated", "CC": "no results",
                       "DD": "date does not parse"}
    only_rows = draw_archive.build_draw_archive(prize_rows, draw_pages.limit(0), path)
    assert [r.source for r in only_rows.collect()] == ["rows"]
