"""One clean attendance row per school and day from feeds that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import job_folder, side_table
from ledgerline.sources.tables import read_table

#: The feeds, later ones preferred, with the pattern of their dates (year, month, day).
FEEDS = [
    ("historical_2006_2015", r"^(?<y>\d{4})(?<m>\d{2})(?<d>\d{2})$", "$1-$2-$3"),
    ("historical_2015_2018", r"^(?<m>\d{2})/(?<d>\d{2})/(?<y>\d{4})$", "$3-$1-$2"),
    ("daily_2018", r"^(?<y>\d{4})(?<m>\d{2})(?<d>\d{2})$", "$1-$2-$3"),
]
COUNTS = ["enrolled", "present", "absent", "released"]


def dated_rows(attendance: DataFrame) -> DataFrame:
    """Add ``day``, the feed's ``rank`` and, for a row that cannot be used, its ``reason``."""
    day, rank = F.lit(None).cast("date"), F.lit(None).cast("int")
    for i, (feed, pattern, iso) in enumerate(FEEDS):
        own = F.col("feed") == feed
        parsed = F.when(F.col("date").rlike(pattern),
                        F.regexp_replace("date", pattern, iso).try_cast("date"))
        day, rank = F.when(own, parsed).otherwise(day), F.when(own, i).otherwise(rank)
    reason = (F.when(F.col("rank").isNull(), "unknown feed")
              .when(F.col("day").isNull(), "not a date in the feed's format"))
    return attendance.withColumns({"day": day, "rank": rank}).withColumn("reason", reason)


def daily_attendance(dated: DataFrame) -> DataFrame:
    """The row of the latest feed for every school and day, and whether another feed disagrees."""
    year = F.when(F.col("feed") == "daily_2018", "2018").otherwise(F.substring("school_year", 1, 4))
    counts = F.struct(*COUNTS)
    best = F.max(F.struct("rank", year.alias("school_year"), *COUNTS, "feed"))
    return (dated.where("reason IS NULL").groupBy("school", F.col("day").alias("date"))
            .agg(best.alias("best"), F.min(counts).alias("low"), F.max(counts).alias("high"))
            .select("school", "date", "best.school_year", *(f"best.{c}" for c in COUNTS),
                    "best.feed", (~F.col("low").eqNullSafe(F.col("high"))).alias("disagrees")))


def attendance_daily_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean table and, as the view ``attendance_quarantine``, the rejected rows."""
    attendance = read_table(spark, tables_dir, "attendance")
    dated = dated_rows(attendance)
    side_table(dated.where("reason IS NOT NULL").select(*attendance.columns, "reason"),
               "attendance_quarantine")
    path = job_folder(spark, "attendance_daily")
    daily_attendance(dated).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def attendance_unusual_days(attendance: DataFrame, days: int = 20, spreads: float = 3.0) -> DataFrame:
    """Days on which a far larger share of a school's pupils was absent than usual.

    A day is compared with the mean of the school's ``days`` days before it, and is unusual if
    its share of absent pupils is more than ``spreads`` standard deviations above.  Days without
    both counts are left out first.  A school has one row a day, so its window stays small.
    """
    daily = daily_attendance(dated_rows(attendance)).where("absent IS NOT NULL AND enrolled > 0")
    before = Window.partitionBy("school").orderBy("date").rowsBetween(-days, -1)
    share = F.col("share")
    judged = daily.select("school", "date", (F.col("absent") / F.col("enrolled")).alias("share")).select(
        "school", "date", "share", F.avg(share).over(before).alias("usual"),
        F.stddev_pop(share).over(before).alias("spread"), F.count(share).over(before).alias("n"))
    # the small margin keeps rounding errors from making a constant share unusual
    return judged.where((F.col("n") == days)
                        & (share > F.col("usual") + spreads * F.col("spread") + 0.000001)).select(
        "school", "date", "share", "usual")


def attendance_unusual_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attendance_unusual_days(read_table(spark, tables_dir, "attendance"))


DAILY_ATTENDANCE_SQL = """
WITH rows AS (
  SELECT *, CASE feed WHEN 'historical_2006_2015' THEN 0 WHEN 'historical_2015_2018' THEN 1
                      WHEN 'daily_2018' THEN 2 END AS rank,
         CASE WHEN feed = 'historical_2015_2018' AND regexp_full_match(date, '\\d{2}/\\d{2}/\\d{4}')
              THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE)
              WHEN feed IN ('historical_2006_2015', 'daily_2018')
                   AND regexp_full_match(date, '\\d{8}')
              THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS day
  FROM attendance),
good AS (SELECT *, count(DISTINCT concat_ws('|', coalesce(CAST(enrolled AS VARCHAR), '-'),
                   coalesce(CAST(present AS VARCHAR), '-'), coalesce(CAST(absent AS VARCHAR), '-'),
                   coalesce(CAST(released AS VARCHAR), '-'))) OVER (PARTITION BY school, day) > 1
                   AS disagrees
         FROM rows WHERE day IS NOT NULL)
SELECT school, day AS date,
       CASE WHEN feed = 'daily_2018' THEN '2018' ELSE substr(school_year, 1, 4) END AS school_year,
       enrolled, present, absent, released, feed, disagrees
FROM good QUALIFY row_number() OVER (PARTITION BY school, day ORDER BY rank DESC) = 1
"""

UNUSUAL_DAYS_SQL = f"""
WITH d AS (SELECT school, date, absent / enrolled AS share FROM ({DAILY_ATTENDANCE_SQL}) a
           WHERE absent IS NOT NULL AND enrolled > 0),
j AS (SELECT school, date, share, avg(share) OVER w AS usual, stddev_pop(share) OVER w AS spread,
             count(*) OVER w AS n
      FROM d WINDOW w AS (PARTITION BY school ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT school, date, share, usual FROM j WHERE n = 20 AND share > usual + 3 * spread + 0.000001
"""
