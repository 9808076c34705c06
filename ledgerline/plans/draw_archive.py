"""One archive of all lottery draws, from the crawler's yearly rows and the fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import split_codes
from ledgerline.functions.urls import first_segment, url_date
from ledgerline.plans.lottery import RESULTS_TABLE, TIER_ORDER, TIER_SIZES
from ledgerline.session import job_folder, reused
from ledgerline.sources.html import extract_table_records
from ledgerline.sources.tables import read_table

VERSION = ["province", "draw_date", "source", "fetched_at", "page_id"]


def draw_versions(prize_rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Title and codes of every prize row, with the draw and the version that it belongs to.

    A draw's yearly rows are one version, in which repeats count once; each successfully fetched
    page with a results table is another.
    """
    title = F.regexp_replace("title", r"^\s+|\s+$", "").alias("title")
    codes = split_codes(F.coalesce("prize_codes", F.lit(""))).alias("codes")
    yearly = prize_rows.select(
        F.upper("province_code").alias("province"),
        F.try_to_date("date", "d-M-yyyy").alias("draw_date"), F.lit("rows").alias("source"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(None).cast("long").alias("page_id"), title, codes).distinct()
    fetched = pages.where("status = 200")
    records = extract_table_records(fetched, RESULTS_TABLE, keep_empty=True)
    times = fetched.select("page_id", F.col("fetched_at").cast("timestamp_ntz"))
    from_pages = records.join(times, "page_id").select(
        F.upper(first_segment(F.col("url"))).alias("province"), url_date(F.col("url")).alias("draw_date"),
        F.lit("page").alias("source"), "fetched_at", "page_id", title, codes)
    return yearly.union(from_pages)


def judge_versions(rows: DataFrame) -> DataFrame:
    """Every version's codes in tier order, and what keeps it from being complete."""
    tier = F.array_position(F.array(*map(F.lit, TIER_ORDER)), F.col("title"))
    versions = (rows.withColumn("tier", tier.cast("int")).where("tier > 0")
                .groupBy(*VERSION).agg(F.array_sort(F.collect_list(F.struct("tier", "codes")))
                                       .alias("tiers")))
    # versions in which no row has a known title
    versions = rows.select(*VERSION).distinct().join(
        versions.select(F.struct(*VERSION).alias("version"), "tiers"),
        F.struct(*VERSION).eqNullSafe(F.col("version")), "left").drop("version")
    sizes = F.transform("tiers", lambda t: F.size(t["codes"]))
    found = F.flatten(F.col("tiers.codes"))
    reason = (
        F.when(F.col("draw_date").isNull(), "date does not parse")
        .when(F.col("tiers").isNull() | (F.aggregate(sizes, F.lit(0), lambda a, n: a + n) == 0),
              "no results")
        .when(F.col("tiers.tier") != F.sequence(F.lit(1), F.lit(len(TIER_ORDER))),
              "tiers missing or repeated")
        .when(sizes != F.array(*(F.lit(n) for _, n in TIER_SIZES)), "wrong number of codes")
        .when(F.exists(found, lambda c: ~c.rlike("^[0-9]+$")), "code is not a number"))
    return versions.select(*VERSION, found.alias("codes"), reason.alias("reason"))


def build_draw_archive(prize_rows: DataFrame, pages: DataFrame, path: str) -> DataFrame:
    """Write one complete version of each draw to ``path``/archive, replacing the previous archive.

    The complete page that was fetched last wins, then the yearly rows.  Draws without a complete
    version go to ``path``/quarantine with the reason of their best version.
    """
    spark = prize_rows.sparkSession
    judged = judge_versions(draw_versions(prize_rows, pages))
    preference = F.struct(F.col("reason").isNull(), F.col("source") == "page", "fetched_at", "page_id")
    best = judged.groupBy("province", "draw_date").agg(
        F.max_by(F.struct("codes", "source", "reason"), preference).alias("best"))
    with reused(best.select("province", "draw_date", "best.*")) as judged:
        (judged.where("reason is not null").select("province", "draw_date", "source", "reason")
         .write.mode("overwrite").parquet(f"{path}/quarantine"))
        (judged.where("reason is null")
         .select("province", "draw_date", "codes", F.element_at("codes", -1).alias("special"), "source")
         .write.mode("overwrite").parquet(f"{path}/archive"))
    return spark.read.parquet(f"{path}/archive")


def draw_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_draw_archive(read_table(spark, tables_dir, "prize_rows"),
                              read_table(spark, tables_dir, "draw_pages"),
                              job_folder(spark, "draw_archive"))
