from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.sequence import previous_in_key


def test_previous_matches_a_plain_window_with_a_hot_key(spark):
    rng = random.Random(3)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 == 0 else rng.randint(2, 60)
        rows.append((key, i, t0 + dt.timedelta(minutes=rng.randint(0, 100000))))
    df = spark.createDataFrame(rows, "k long, id long, ts timestamp_ntz").repartition(5)
    got = previous_in_key(df, "k", ["ts", "id"], "ts", partitions=7)
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.withColumn("previous", F.lag("ts").over(w))
    assert sorted(got.collect()) == sorted(want.collect())
    # the hot key is spread over several range partitions
    ranged = df.repartitionByRange(7, "k", "ts", "id").filter("k = 1")
    assert ranged.select(F.spark_partition_id()).distinct().count() > 1


def test_single_row_keys_have_no_previous(spark):
    df = spark.createDataFrame([(1, 5), (2, 6)], "k long, v long")
    got = {r.k: r.previous for r in previous_in_key(df, "k", ["v"], "v").collect()}
    assert got == {1: None, 2: None}


def test_previous_without_exchange_reuse(spark):
    df = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 7)], "k long, v long")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = previous_in_key(df, "k", ["v"], "v", partitions=4).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    prev = {(r.k, r.v): r.previous for r in got}
    assert prev[(1, 0)] is None and prev[(2, 7)] is None
    assert all(prev[(1, i)] == i - 1 for i in range(1, 50))


def test_columns_beside_the_order_change_nothing(spark):
    df = spark.range(200_000).select(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 997).alias("k"), "id",
        F.xxhash64("id").alias("extra"), (F.col("id") * 2).alias("v"))
    got = previous_in_key(df, "k", ["id"], "v", partitions=16)
    want = df.withColumn("previous", F.lag("v").over(Window.partitionBy("k").orderBy("id")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
