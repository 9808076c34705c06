"""School attendance: unify the three daily feeds and report enrolment and absence.

The feeds come in two layouts and two date formats and are stored in one
table.  It is read once, and each row is parsed with the format of its feed.  Every report
aggregates with Spark's partial (map-side) aggregation, so the shuffle
carries one row per school and year per task, not the daily rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.ranking import both_ends
from ledgerline.operators.relational import gap_below_max
from ledgerline.session import job_folder
from ledgerline.sources.files import write_csv
from ledgerline.sources.tables import read_table

# Date format of each feed, and the school year written for a feed that
# carries no school-year column.
FEED_FORMATS = {
    "historical_2006_2015": ("yyyyMMdd", None),
    "historical_2015_2018": ("MM/dd/yyyy", None),
    "daily_2018": ("yyyyMMdd", "2018"),
}


def unified_attendance(attendance: DataFrame) -> DataFrame:
    """Every attendance row, repeats kept, with parsed date and school year.

    The table is read once; each row's feed picks its formats.  A feed that is not in
    ``FEED_FORMATS`` raises an error when its rows are read.
    """
    text, feed = F.col("date").cast("string"), F.col("feed")
    date = year = None
    for name, (date_format, fixed_year) in FEED_FORMATS.items():
        parsed = F.try_to_date(text, date_format)
        own = F.lit(fixed_year) if fixed_year is not None else F.substring("school_year", 1, 4)
        date = F.when(feed == name, parsed) if date is None else date.when(feed == name, parsed)
        year = F.when(feed == name, own) if year is None else year.when(feed == name, own)
    unknown = F.raise_error(F.concat(F.lit("unknown attendance feed: "),
                                     F.coalesce(feed, F.lit("null"))))
    return attendance.select(
        F.col("school").cast("string").alias("school"),
        date.otherwise(unknown.cast("date")).alias("date"),
        year.otherwise(unknown.cast("string")).alias("school_year"),
        *(F.col(c).cast("int").alias(c) for c in ("enrolled", "present", "absent", "released")),
    )


def enrollment_average(att: DataFrame) -> DataFrame:
    """Mean non-null enrolment per school and year, largest first."""
    return (
        att.groupBy("school", "school_year")
        .agg(F.avg("enrolled").alias("average_enrollment"))
        .orderBy(F.col("average_enrollment").desc_nulls_last(), "school", "school_year")
    )


def enrollment_max(att: DataFrame) -> DataFrame:
    """Highest daily enrolment per school and year."""
    return att.groupBy("school", "school_year").agg(F.max("enrolled").alias("max_enrollment"))


def absence_min(att: DataFrame) -> DataFrame:
    """Lowest daily absence per school and year."""
    return att.groupBy("school", "school_year").agg(F.min("absent").alias("min_absence"))


def _exact_mean(col: str) -> Column:
    # A mean as a decimal with 18 fractional digits: sums of many means stay
    # exact far past the point where a double sum would drift.
    total = F.sum(F.col(col).cast(T.DecimalType(38, 0)))
    return F.try_divide(total.cast(T.DecimalType(38, 18)), F.count(col).cast(T.DecimalType(20, 0)))


def enrollment_by_year(att: DataFrame) -> DataFrame:
    """Sum of the schools' mean enrolments per year, truncated to an integer.

    Means are carried as wide decimals and the total is rounded to nine
    places before truncation, so rounding noise cannot move the integer.
    """
    per_school = att.groupBy("school_year", "school").agg(_exact_mean("enrolled").alias("mean"))
    total = F.sum("mean")
    return per_school.groupBy("school_year").agg(
        F.round(total, 9).cast("bigint").alias("enrollment")
    )


def enrollment_gap_to_peak(att: DataFrame) -> DataFrame:
    """Each year's enrolment total and its gap below the peak year's total."""
    yearly = enrollment_by_year(att).filter(F.col("enrollment").isNotNull())
    return gap_below_max(yearly, "enrollment", "delta").select("school_year", "enrollment", "delta")


def attendance_rate(att: DataFrame) -> DataFrame:
    """Share of enrolled pupils present, per school and year, over days with both counts.

    Days without an enrolment count or with zero enrolled are left out of
    both sums; a school-year with no such day has a null rate.
    """
    usable = F.col("enrolled").isNotNull() & (F.col("enrolled") > 0)
    agg = att.groupBy("school", "school_year").agg(
        F.sum(F.when(usable, F.col("present"))).alias("present"),
        F.sum(F.when(usable, F.col("enrolled"))).alias("enrolled"),
        F.count_if(usable).alias("days"),
    )
    return agg.select(
        "school", "school_year",
        F.col("days").cast("bigint").alias("days"),
        F.col("present").cast("bigint").alias("present"),
        F.col("enrolled").cast("bigint").alias("enrolled"),
        F.try_divide(F.col("present").cast("double"), F.col("enrolled")).alias("rate"),
    )


def rating_band(percentage: Column) -> Column:
    """'Good' below 20, 'Not bad' below 50, 'Bad' from 50; null stays null."""
    return (
        F.when(percentage < 20, F.lit("Good"))
        .when(percentage < 50, F.lit("Not bad"))
        .when(percentage.isNotNull(), F.lit("Bad"))
    )


def school_rating(att: DataFrame) -> DataFrame:
    """Absence percentage per school as a ratio of means, with its rating band."""
    per_school = att.groupBy("school").agg(
        F.avg("enrolled").alias("average_enrollment"),
        F.avg("absent").alias("average_absenteeism"),
    )
    pct = F.try_divide(F.col("average_absenteeism"), F.col("average_enrollment")) * F.lit(100.0)
    return per_school.withColumn("percentage", pct).withColumn(
        "rating", rating_band(F.col("percentage"))
    )


def absenteeism_extremes(att: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` schools with the most and the ``k`` with the least absenteeism."""
    rated = school_rating(att).filter(F.col("percentage").isNotNull())
    ends = both_ends(rated, "percentage", "school", k, "most", "least")
    return ends.select("side", F.col("rank").cast("int"), "school", "percentage", "rating")


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("school", T.StringType()),
        T.StructField("average_enrollment", T.DoubleType()),
        T.StructField("average_absenteeism", T.DoubleType()),
        T.StructField("percentage", T.DoubleType()),
        T.StructField("rating", T.StringType()),
    ]
)


def export_report(report: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the rating report as CSV with a header, replacing earlier output."""
    write_csv(report, path, single_file=single_file)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported rating report back with its declared column types."""
    return spark.read.schema(REPORT_SCHEMA).option("header", True).option("multiLine", True).csv(path)


# --- jobs over a folder of tables -------------------------------------------------


def _unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unified_attendance(read_table(spark, tables_dir, "attendance"))


def attendance_unify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _unified(spark, tables_dir)


def enrollment_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment_average(_unified(spark, tables_dir))


def enrollment_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment_by_year(_unified(spark, tables_dir))


def enrollment_gap_to_peak_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment_gap_to_peak(_unified(spark, tables_dir))


def enrollment_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment_max(_unified(spark, tables_dir))


def absence_min_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return absence_min(_unified(spark, tables_dir))


def attendance_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attendance_rate(_unified(spark, tables_dir))


def absenteeism_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return school_rating(_unified(spark, tables_dir))


def absenteeism_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return absenteeism_extremes(_unified(spark, tables_dir))


def attendance_report_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate every school, export the report as CSV and return what was written."""
    path = job_folder(spark, "attendance_report")
    export_report(school_rating(_unified(spark, tables_dir)), path)
    return read_report(spark, path)


# --- DuckDB statements of the same results, used by the tests ---------------------

UNIFIED_ATTENDANCE_SQL = """
SELECT school,
       CAST(CASE WHEN feed = 'historical_2015_2018' THEN try_strptime(date, '%m/%d/%Y')
                 ELSE try_strptime(date, '%Y%m%d') END AS DATE) AS date,
       CASE WHEN feed = 'daily_2018' THEN '2018' ELSE substr(school_year, 1, 4) END AS school_year,
       enrolled, present, absent, released
FROM attendance
"""

ENROLLMENT_AVERAGE_SQL = f"""
SELECT school, school_year, avg(enrolled) AS average_enrollment
FROM ({UNIFIED_ATTENDANCE_SQL}) a GROUP BY school, school_year
"""

ENROLLMENT_MAX_SQL = f"""
SELECT school, school_year, max(enrolled) AS max_enrollment
FROM ({UNIFIED_ATTENDANCE_SQL}) a GROUP BY school, school_year
"""

ABSENCE_MIN_SQL = f"""
SELECT school, school_year, min(absent) AS min_absence
FROM ({UNIFIED_ATTENDANCE_SQL}) a GROUP BY school, school_year
"""

ENROLLMENT_BY_YEAR_SQL = f"""
SELECT school_year, CAST(trunc(round(sum(m), 9)) AS BIGINT) AS enrollment
FROM (SELECT school_year, school,
             CAST(sum(enrolled) AS DECIMAL(38, 0)) / count(enrolled) AS m
      FROM ({UNIFIED_ATTENDANCE_SQL}) a GROUP BY school_year, school) s
GROUP BY school_year
"""

ENROLLMENT_GAP_TO_PEAK_SQL = f"""
SELECT school_year, enrollment, max(enrollment) OVER () - enrollment AS delta
FROM ({ENROLLMENT_BY_YEAR_SQL}) y WHERE enrollment IS NOT NULL
"""

SCHOOL_RATING_SQL = f"""
SELECT school, average_enrollment, average_absenteeism, percentage,
       CASE WHEN percentage < 20 THEN 'Good' WHEN percentage < 50 THEN 'Not bad'
            WHEN percentage IS NOT NULL THEN 'Bad' END AS rating
FROM (SELECT school, average_enrollment, average_absenteeism,
             CASE WHEN average_enrollment <> 0
                  THEN average_absenteeism / average_enrollment * 100 END AS percentage
      FROM (SELECT school, avg(enrolled) AS average_enrollment,
                   avg(absent) AS average_absenteeism
            FROM ({UNIFIED_ATTENDANCE_SQL}) a GROUP BY school) g) p
"""

ABSENTEEISM_EXTREMES_SQL = f"""
WITH r AS (SELECT * FROM ({SCHOOL_RATING_SQL}) s WHERE percentage IS NOT NULL)
SELECT side, CAST(rank AS INTEGER) AS rank, school, percentage, rating FROM (
  SELECT 'most' AS side, row_number() OVER (ORDER BY percentage DESC, school) AS rank, *
  FROM r
  UNION ALL
  SELECT 'least' AS side, row_number() OVER (ORDER BY percentage ASC, school) AS rank, *
  FROM r) t
WHERE rank <= 5
"""

ATTENDANCE_RATE_SQL = f"""
SELECT school, school_year, CAST(count(*) FILTER (WHERE enrolled > 0) AS BIGINT) AS days,
       CAST(sum(present) FILTER (WHERE enrolled > 0) AS BIGINT) AS present,
       CAST(sum(enrolled) FILTER (WHERE enrolled > 0) AS BIGINT) AS enrolled,
       CAST(sum(present) FILTER (WHERE enrolled > 0) AS DOUBLE)
         / sum(enrolled) FILTER (WHERE enrolled > 0) AS rate
FROM ({UNIFIED_ATTENDANCE_SQL}) a GROUP BY school, school_year
"""
