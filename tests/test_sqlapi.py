from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from ledgerline import sqlapi
from ledgerline.operators import relational as R


def test_views_and_shared_views(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    name = sqlapi.register_view(df, "kv_local")
    assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == 2
    shared = sqlapi.register_view(df, "kv_shared", shared=True)
    assert spark.newSession().sql(f"SELECT sum(k) FROM {shared}").first()[0] == 3


def test_vectorized_function_in_sql(spark):
    def double_it(s: pd.Series) -> pd.Series:
        return s * 2

    sqlapi.register_vectorized(spark, "double_it", double_it, "long")
    assert spark.sql("SELECT double_it(id) FROM range(3)").collect()[2][0] == 4


def test_table_functions_for_stock(spark):
    inventory = spark.createDataFrame([(1, 10, 1), (2, 10, 1), (3, 10, 2)],
                                      "inventory_id long, film_id int, store_id int")
    t = dt.datetime(2024, 1, 1)
    rentals = spark.createDataFrame(
        [(100, t, 2, 5, None, 1, t)],
        "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, "
        "return_date timestamp_ntz, staff_id int, last_update timestamp_ntz")
    sqlapi.register_store_functions(spark, inventory, rentals)
    assert [r[0] for r in spark.sql("SELECT * FROM film_in_stock(10, 1)").collect()] == [1]
    assert [r[0] for r in spark.sql("SELECT * FROM film_not_in_stock(10, 1)").collect()] == [2]
    b = spark.sql("SELECT month_bounds(DATE'2024-02-10') AS b").first().b
    assert (b.first_day, b.last_day) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))


def test_predicate_share_and_gap(spark):
    df = spark.range(10)
    r = R.predicate_share(df, df.id < 3).first()
    assert (r.matching, r.rows, r.share) == (3, 10, 0.3)
    none = spark.range(0)
    empty = R.predicate_share(none, none.id < 3).first()
    assert empty.share is None
    gaps = {r.id: r.delta for r in R.gap_below_max(df, "id").collect()}
    assert gaps[9] == 0 and gaps[0] == 9


def test_correlated_scalar_and_partition_sizes(spark):
    outer = spark.createDataFrame([(1,), (2,)], "k int")
    inner = spark.createDataFrame([(1, 5), (1, 7)], "k int, v int")
    got = {r.k: r.total for r in R.correlated_scalar(outer, inner, ["k"], F.sum("v"), "total").collect()}
    assert got == {1: 12, 2: None}
    sizes = R.partition_sizes(spark.range(100).repartition(4)).collect()
    assert sum(r.rows for r in sizes) == 100 and len(sizes) == 4
