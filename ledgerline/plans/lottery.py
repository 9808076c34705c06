"""Lottery draws: from fetched result pages to prize rows, draws and features.

Pages are parsed inside Spark tasks; prize rows are folded into draws (one
row per province and date) with their codes in prize-tier order.  Every
draw-level step groups by (province, date), a key with about nine rows, so
no group grows with the data.  Windows over a province's draws are bounded
by the calendar: one draw per province per week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import split_codes
from ledgerline.functions.urls import date_text, first_segment, url_date, without_query
from ledgerline.operators.ranking import both_ends
from ledgerline.operators.sampling import hash_split_label
from ledgerline.session import job_folder
from ledgerline.sources.html import extract_table_records
from ledgerline.sources.tables import read_table

# Prize tiers in draw order, lowest prize first.
TIER_ORDER = ["G.8", "G.7", "G.6", "G.5", "G.4", "G.3", "G.2", "G.1", "ĐB"]
# Number of codes drawn in each tier, in the same order.
TIER_SIZES = [("g8", 1), ("g7", 1), ("g6", 3), ("g5", 1), ("g4", 7), ("g3", 2), ("g2", 1),
              ("g1", 1), ("db", 1)]
CODES_PER_DRAW = sum(n for _, n in TIER_SIZES)

RESULTS_TABLE = "results0"
URL_TEMPLATE_HOST = "https://draws.example.org/"


def tier_rank(title: Column) -> Column:
    """Position of a tier title in draw order; unknown titles sort last."""
    expr = F.when(title == TIER_ORDER[0], F.lit(0))
    for i, t in enumerate(TIER_ORDER[1:], start=1):
        expr = expr.when(title == t, F.lit(i))
    return expr.otherwise(F.lit(len(TIER_ORDER)))


# --- pages ------------------------------------------------------------------------


def page_url_date(pages: DataFrame) -> DataFrame:
    """Each page's province and the draw date written in its URL."""
    return pages.select(
        "page_id",
        first_segment(F.col("url")).alias("province"),
        url_date(F.col("url")).alias("draw_date"),
    )


def calendar_urls(
    pages: DataFrame, first_year: int = 2010, last_year: int = 2024, host: str = URL_TEMPLATE_HOST
) -> DataFrame:
    """A result-page URL for every day of the years, per province seen in pages.

    Each province row generates its own days, so no cross join is involved.
    """
    provinces = pages.select(first_segment(F.col("url")).alias("province")).distinct()
    days = F.sequence(
        F.make_date(F.lit(first_year), F.lit(1), F.lit(1)),
        F.make_date(F.lit(last_year), F.lit(12), F.lit(31)),
        F.expr("INTERVAL 1 DAY"),
    )
    out = provinces.select("province", F.explode(days).alias("day"))
    url = F.concat(
        F.lit(host), F.col("province"), F.lit("/day-"),
        F.dayofmonth("day").cast("string"), F.lit("-"),
        F.month("day").cast("string"), F.lit("-"),
        F.year("day").cast("string"),
    )
    return out.select("province", "day", url.alias("url"))


def html_prize_records(pages: DataFrame, table_id: str = RESULTS_TABLE) -> DataFrame:
    """One record per row of the results table in each successfully fetched page."""
    ok = pages.filter((F.col("status") == 200) & F.col("html").isNotNull())
    recs = extract_table_records(ok, table_id)
    return recs.select(
        "page_id",
        first_segment(F.col("url")).alias("province"),
        date_text(F.col("url")).alias("date"),
        "title", "prize_codes", "prize_order", "row_position",
    )


def latest_fetches(pages: DataFrame) -> DataFrame:
    """page_id of the latest fetch per URL (query and trailing slash ignored)."""
    return (
        pages.groupBy(without_query(F.col("url")).alias("_u"))
        .agg(F.max(F.struct("fetched_at", "page_id")).alias("_w"))
        .select(F.col("_w.page_id").alias("page_id"))
    )


def prize_rows_from_pages(pages: DataFrame) -> DataFrame:
    """Records of the latest fetch of each URL in the crawler's CSV layout."""
    records = html_prize_records(pages)
    latest = latest_fetches(pages.select("page_id", "url", "fetched_at"))
    return records.join(latest, "page_id", "left_semi").select(
        F.upper("province").alias("province_code"), "date", "title", "prize_codes", "prize_order"
    )


def write_prize_csv(rows: DataFrame, path: str) -> None:
    """Write one CSV file set per province and year, replacing only those years."""
    year = F.regexp_extract("date", r"(\d{4})$", 1)
    (
        rows.withColumn("province", F.lower("province_code"))
        .withColumn("year", year)
        .hint("rebalance", "province", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("province", "year")
        .csv(path)
    )


def read_prize_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read prize-row CSV drops back with every field as text."""
    schema = "province_code string, date string, title string, prize_codes string, prize_order string"
    rows = spark.read.schema(schema).option("header", True).option("multiLine", True).csv(path)
    return rows.select("province_code", "date", "title", "prize_codes", "prize_order")


# --- draws ------------------------------------------------------------------------


def clean_prize_rows(prize_rows: DataFrame) -> DataFrame:
    """Distinct prize rows with a parsed draw date; rows whose date fails are dropped."""
    return (
        prize_rows.select("province_code", "date", "title", "prize_codes", "prize_order",
                          "source_file")
        .distinct()
        .withColumn("draw_date", F.try_to_date("date", "d-M-yyyy"))
        .filter(F.col("draw_date").isNotNull())
    )


def assemble_draws(prize_rows: DataFrame) -> DataFrame:
    """One row per draw with its codes in tier order and their comma-joined text."""
    rows = clean_prize_rows(prize_rows).select(
        "province_code", "draw_date",
        F.struct(
            tier_rank(F.col("title")).alias("tier"), F.col("title"),
            F.col("prize_codes"), split_codes(F.col("prize_codes")).alias("codes"),
        ).alias("part"),
    )
    draws = rows.groupBy("province_code", "draw_date").agg(
        F.array_sort(F.collect_list("part")).alias("parts")
    )
    numbers = F.flatten(F.transform("parts", lambda p: p["codes"]))
    return draws.select(
        "province_code", "draw_date", numbers.alias("numbers")
    ).select(
        "province_code", "draw_date", "numbers",
        F.array_join("numbers", ",").alias("numbers_raw_string"),
        F.size("numbers").alias("n_codes"),
    )


def number_frequency(prize_rows: DataFrame) -> DataFrame:
    """Occurrences of each code over all draws, codes compared as text.

    Codes are counted straight from the cleaned prize rows; no per-draw
    grouping is needed for a count.
    """
    codes = clean_prize_rows(prize_rows).select(
        F.explode(split_codes(F.col("prize_codes"))).alias("number")
    )
    return codes.groupBy("number").agg(F.count(F.lit(1)).alias("count"))


def hot_cold(prize_rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most and ``k`` least frequent codes, ties by code."""
    ends = both_ends(number_frequency(prize_rows), "count", "number", k, "hot", "cold")
    return ends.select("side", F.col("rank").cast("int"), "number", "count")


def prize_tiers(draws: DataFrame) -> DataFrame:
    """Complete draws with their codes cut into the nine tiers."""
    complete = draws.filter(F.col("n_codes") == CODES_PER_DRAW)
    cols = []
    start = 1
    for name, size in TIER_SIZES:
        cols.append(F.slice("numbers", start, size).alias(name))
        start += size
    return complete.select("province_code", "draw_date", *cols)


def draw_vector(numbers: Column, n_codes: Column) -> Column:
    """The codes as doubles when there are exactly 18, all plain digits; else null."""
    ok = (n_codes == CODES_PER_DRAW) & F.forall(numbers, lambda x: x.rlike("^[0-9]+$"))
    return F.when(ok, F.transform(numbers, lambda x: x.cast("double")))


def lag_features(draws: DataFrame) -> DataFrame:
    """Draws with their province's previous two draw vectors (both must exist)."""
    w = Window.partitionBy("province_code").orderBy("draw_date")
    with_vec = draws.withColumn("vector", draw_vector(F.col("numbers"), F.col("n_codes")))
    lagged = with_vec.select(
        "province_code", "draw_date", "numbers", "vector",
        F.lag("vector", 1).over(w).alias("lag1"),
        F.lag("vector", 2).over(w).alias("lag2"),
    )
    return lagged.filter(
        F.col("vector").isNotNull() & F.col("lag1").isNotNull() & F.col("lag2").isNotNull()
    ).select(
        "province_code", "draw_date", F.col("vector").alias("numbers"), "lag1", "lag2",
        F.col("numbers").alias("codes"),
    )


def code_gaps(draws: DataFrame) -> DataFrame:
    """For each province and code: the last draw showing it and the draws since.

    Draws are numbered within their province by date (a window bounded by the
    draw calendar); codes are then folded per (province, code) with plain
    aggregates, and the province's latest draw number comes from a small
    per-province aggregate.
    """
    w = Window.partitionBy("province_code").orderBy("draw_date")
    numbered = draws.select(
        "province_code", "draw_date", "numbers", F.row_number().over(w).alias("draw_no")
    )
    latest = numbered.groupBy("province_code").agg(F.max("draw_no").alias("last_no"))
    seen = numbered.select(
        "province_code", "draw_date", "draw_no", F.explode(F.array_distinct("numbers")).alias("number")
    ).groupBy("province_code", "number").agg(
        F.max("draw_no").alias("seen_no"),
        F.max("draw_date").alias("last_seen"),
        F.count(F.lit(1)).alias("draws_with_code"),
    )
    return seen.join(latest, "province_code").select(
        "province_code", "number", "last_seen", "draws_with_code",
        (F.col("last_no") - F.col("seen_no")).cast("bigint").alias("draws_since"),
    )


def train_test_split(
    draws: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 40
) -> DataFrame:
    """A repeatable split fixed by (province_code, draw_date) and the seed."""
    label = hash_split_label(["province_code", "draw_date"], list(weights), ["train", "test"], seed)
    return draws.select("province_code", "draw_date", label.alias("split"))


# --- jobs over a folder of tables -------------------------------------------------


def _draws(spark: SparkSession, d: str) -> DataFrame:
    return assemble_draws(read_table(spark, d, "prize_rows"))


def page_url_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_url_date(read_table(spark, tables_dir, "draw_pages"))


def calendar_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar_urls(read_table(spark, tables_dir, "draw_pages"))


def html_prize_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return html_prize_records(read_table(spark, tables_dir, "draw_pages"))


def prize_csv_handover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract prize rows from the latest fetches and write the yearly CSV drops."""
    path = job_folder(spark, "prize_csv")
    write_prize_csv(prize_rows_from_pages(read_table(spark, tables_dir, "draw_pages")), path)
    return read_prize_csv(spark, path)


def draw_assemble_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _draws(spark, tables_dir)


def draw_number_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_frequency(read_table(spark, tables_dir, "prize_rows"))


def draw_hot_cold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_cold(read_table(spark, tables_dir, "prize_rows"))


def draw_prize_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prize_tiers(_draws(spark, tables_dir))


def draw_lag_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lag_features(_draws(spark, tables_dir)).drop("codes")


def draw_code_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_gaps(_draws(spark, tables_dir))


def draw_train_test_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_test_split(_draws(spark, tables_dir))


# --- DuckDB statements of the same results, used by the tests ---------------------

PAGE_URL_DATE_SQL = r"""
SELECT page_id,
       regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^/?#]*)', 1) AS province,
       CAST(try_strptime(regexp_replace(split_part(regexp_replace(regexp_replace(url, '[?#].*$', ''),
            '/+$', ''), '/', -1), '^day-', ''), '%d-%m-%Y') AS DATE) AS draw_date
FROM draw_pages
"""

CALENDAR_URLS_SQL = r"""
SELECT p.province, CAST(d.day AS DATE) AS day,
       'https://draws.example.org/' || p.province || '/day-' || day(d.day) || '-' || month(d.day)
       || '-' || year(d.day) AS url
FROM (SELECT DISTINCT regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^/?#]*)', 1)
        AS province FROM draw_pages) p,
     (SELECT unnest(generate_series(DATE '2010-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS day) d
"""

_CLEAN_ROWS = """
(SELECT *, CAST(try_strptime(date, '%d-%m-%Y') AS DATE) AS draw_date,
        list_filter(regexp_split_to_array(prize_codes, '\\s+'), lambda x: x <> '') AS codes,
        CASE title WHEN 'G.8' THEN 0 WHEN 'G.7' THEN 1 WHEN 'G.6' THEN 2 WHEN 'G.5' THEN 3
                   WHEN 'G.4' THEN 4 WHEN 'G.3' THEN 5 WHEN 'G.2' THEN 6 WHEN 'G.1' THEN 7
                   WHEN 'ĐB' THEN 8 ELSE 9 END AS tier
 FROM (SELECT DISTINCT province_code, date, title, prize_codes, prize_order, source_file
       FROM prize_rows) d
 WHERE try_strptime(date, '%d-%m-%Y') IS NOT NULL)
"""

DRAW_ASSEMBLE_SQL = f"""
SELECT province_code, draw_date, numbers, array_to_string(numbers, ',') AS numbers_raw_string,
       CAST(len(numbers) AS INTEGER) AS n_codes
FROM (SELECT province_code, draw_date,
             flatten(list(codes ORDER BY tier, title, prize_codes, codes)) AS numbers
      FROM {_CLEAN_ROWS} r GROUP BY province_code, draw_date) x
"""

NUMBER_FREQUENCY_SQL = f"""
SELECT number, count(*) AS count FROM (SELECT unnest(codes) AS number FROM {_CLEAN_ROWS} r) x
GROUP BY number
"""

HOT_COLD_SQL = f"""
WITH f AS ({NUMBER_FREQUENCY_SQL})
SELECT side, CAST(rank AS INTEGER) AS rank, number, count FROM (
  SELECT 'hot' AS side, row_number() OVER (ORDER BY count DESC, number) AS rank, number, count FROM f
  UNION ALL
  SELECT 'cold', row_number() OVER (ORDER BY count ASC, number), number, count FROM f) t
WHERE rank <= 5
"""

PRIZE_TIERS_SQL = f"""
SELECT province_code, draw_date, numbers[1:1] AS g8, numbers[2:2] AS g7, numbers[3:5] AS g6,
       numbers[6:6] AS g5, numbers[7:13] AS g4, numbers[14:15] AS g3, numbers[16:16] AS g2,
       numbers[17:17] AS g1, numbers[18:18] AS db
FROM ({DRAW_ASSEMBLE_SQL}) d WHERE n_codes = 18
"""

LAG_FEATURES_SQL = f"""
WITH v AS (
  SELECT province_code, draw_date,
         CASE WHEN n_codes = 18 AND len(list_filter(numbers, lambda x: NOT regexp_full_match(x, '[0-9]+'))) = 0
              THEN list_transform(numbers, lambda x: CAST(x AS DOUBLE)) END AS vector
  FROM ({DRAW_ASSEMBLE_SQL}) d),
l AS (
  SELECT province_code, draw_date, vector,
         lag(vector, 1) OVER (PARTITION BY province_code ORDER BY draw_date) AS lag1,
         lag(vector, 2) OVER (PARTITION BY province_code ORDER BY draw_date) AS lag2
  FROM v)
SELECT province_code, draw_date, vector AS numbers, lag1, lag2 FROM l
WHERE vector IS NOT NULL AND lag1 IS NOT NULL AND lag2 IS NOT NULL
"""

CODE_GAPS_SQL = f"""
WITH n AS (SELECT province_code, draw_date, numbers,
                  row_number() OVER (PARTITION BY province_code ORDER BY draw_date) AS draw_no
           FROM ({DRAW_ASSEMBLE_SQL}) d),
l AS (SELECT province_code, max(draw_no) AS last_no FROM n GROUP BY province_code),
s AS (SELECT province_code, number, max(draw_no) AS seen_no, max(draw_date) AS last_seen,
             count(*) AS draws_with_code
      FROM (SELECT province_code, draw_date, draw_no, unnest(list_distinct(numbers)) AS number FROM n) x
      GROUP BY province_code, number)
SELECT s.province_code, s.number, s.last_seen, s.draws_with_code,
       CAST(l.last_no - s.seen_no AS BIGINT) AS draws_since
FROM s JOIN l ON s.province_code = l.province_code
"""
