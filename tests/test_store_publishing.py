from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators.keys import number_in_group
from ledgerline.plans import store_publishing as P
from ledgerline.sources.tables import read_table


def test_login_names_are_plain_and_unique(spark, odd):
    # made-up names
    renters = spark.createDataFrame(
        [(3, " ZOE", "O'Neil"), (1, "Zoé", "Oneil"), (2, "Łæß", "Đør"), (4, "!", "李"), (5, "zoe", "oneil")],
        "customer_id long, first_name string, last_name string")
    got = {r.customer_id: r.login for r in P.renter_login_names(renters).collect()}
    assert got == {1: "zoe.oneil", 3: "zoe.oneil-2", 5: "zoe.oneil-3", 2: "laess.dor", 4: "x.x"}
    assert spark.sql("SELECT login_part(' Zoé')").first()[0] == "zoe"
    logins = P.renter_login_names_job(spark, odd)
    n = read_table(spark, odd, "renters").count()
    assert (logins.count(), logins.select("login").distinct().count()) == (n, n)


def test_a_large_group_is_numbered_over_several_tasks(spark):
    rows = spark.range(50_000).select("id", F.when(F.col("id") % 10 == 0, "b").otherwise("a").alias("g"))
    got = number_in_group(rows, "g", "id").where("g = 'b'")
    assert got.where("number <> id div 10 + 1").count() == 0 and got.count() == 5_000


def test_catalogue_survives_the_documents(spark, sf0001, odd):
    for folder in (sf0001, odd):
        tables = [read_table(spark, folder, t) for t in ("films", "film_actor", "actors", "inventory")]
        want = P.film_catalogue(*tables)
        got = P.film_catalogue_job(spark, folder)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
        assert got.count() == tables[0].count()


def test_rekeyed_rows_keep_everything_else(spark, tmp_path):
    own = spark.createDataFrame([(1,), (7,)], "customer_id long")
    renters = spark.createDataFrame([(7,), (2,)], "customer_id long")
    rentals = spark.createDataFrame([(10, 7), (10, 7), (11, 99)], "rental_id long, customer_id long")
    payments = spark.createDataFrame([(5, 2)], "payment_id long, customer_id long")
    report = P.rekey_renters(own, renters, rentals, payments, f"{tmp_path}/new")
    assert sorted(map(tuple, report.collect())) == [(2, 8, 0, 1), (7, 9, 2, 0)]
    moved = spark.read.parquet(f"{tmp_path}/new/rentals")
    assert sorted(map(tuple, moved.collect())) == [(10, 9), (10, 9), (11, 99)]
