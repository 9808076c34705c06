"""JSON feeds with declared schemas, bounded document files, and released intermediates."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import analyses, store_publishing
from ledgerline.session import checkpoint_root, job_folder, remove_job_folder, reused


def _local(path: str) -> str:
    return path.removeprefix("file:")


def _write(spark, lines) -> str:
    path = job_folder(spark, "test")
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    return path


def test_document_files_have_a_bounded_size(spark):
    rows = spark.range(25).select(F.col("id").cast("int").alias("film_id"),
                                  F.lit('a "quote"\nand a break').alias("title"))
    path = job_folder(spark, "test")
    store_publishing.write_documents(rows.coalesce(1), path, per_file=10)
    written = [json.load(open(f, encoding="utf-8")) for f in glob.glob(f"{_local(path)}/file=*/part-*")]
    assert sorted(map(len, written)) == [5, 10, 10]
    back = store_publishing.read_documents(spark, path, "film_id int, title string")
    assert back.columns == ["film_id", "title"] and sorted(back.collect()) == sorted(rows.collect())


def test_reused_tables_are_released(spark):
    folder = _local(f"{checkpoint_root(spark)}/ledgerline/reused")
    before = os.listdir(folder) if os.path.isdir(folder) else []
    books = spark.createDataFrame([("a", 1995, 5), ("b", 1996, 5), ("a", 1996, 1)],
                                  "author string, year int, rating int")
    plain = sorted(analyses.top_rated_counts(books).collect())
    for mode in ("written", "cached"):
        held = spark.sparkContext._jsc.getPersistentRDDs().size()
        assert sorted(analyses.top_rated_counts(books, mode).collect()) == plain
        assert spark.sparkContext._jsc.getPersistentRDDs().size() == held
    with pytest.raises(RuntimeError), reused(books) as kept:
        assert kept.count() == 3
        raise RuntimeError
    assert sorted(os.listdir(folder)) == sorted(before)


def test_only_own_folders_are_removed(spark, tmp_path):
    with pytest.raises(ValueError):
        remove_job_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_hot_postcode_is_dealt_to_many_tasks(spark):
    institutions = spark.range(2_000).select(
        "id", F.lit("Institution").alias("kind"), F.lit("1 Main St Town ST 00001-1234").alias("address"))
    postcodes = spark.createDataFrame([(1, 7), (1, 8), (1, 8)], "zip int, county int").select(
        F.lpad(F.col("zip").cast("string"), 5, "0").alias("zip"), "county")
    census = spark.createDataFrame([(7, 5), (7, 9)], "county int, population long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = analyses.institution_population(institutions, postcodes, census)
        parts = got.groupBy(F.spark_partition_id()).count().count()
        assert parts > 3
        assert {(r.county, r.population): r.n for r in got.groupBy("county", "population").agg(
            F.count("*").alias("n")).collect()} == {(7, 9): 2_000, (8, None): 2_000}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
