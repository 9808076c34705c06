"""Catalog-level jobs: film search terms, table profiles and shared views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table

# English stop words dropped from film search terms (they keep their positions).
STOP_WORDS = ["a", "an", "and", "in", "of", "the", "who", "must"]

# A word is a maximal run of letters (any script) or decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def term_vector(df: DataFrame, key: str, text_cols: list[str]) -> DataFrame:
    """Per row and distinct word: the word's 1-based positions in the text.

    The text is the non-null parts joined by a space and lower-cased; stop
    words are numbered but give no term.  No stemming is applied.
    """
    text = F.lower(F.concat_ws(" ", *[F.col(c) for c in text_cols]))
    words = df.select(key, F.posexplode(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)))
    kept = words.filter(~F.col("col").isin(*STOP_WORDS))
    return kept.groupBy(key, F.col("col").alias("term")).agg(
        F.array_sort(F.collect_list((F.col("pos") + 1).cast("int"))).alias("positions")
    )


def film_term_vector(films: DataFrame) -> DataFrame:
    """Searchable terms with positions from each film's title and description."""
    return term_vector(films, "film_id", ["title", "description"])


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type, row count and non-null count.

    All counts come from one aggregate over the table.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"),
            F.col(f"_c{i}").alias("non_nulls"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*entries)))


def renters_per_store_from_new_session(spark: SparkSession, renters: DataFrame) -> DataFrame:
    """Publish renters as a global view and count per store from a second session."""
    renters.createOrReplaceGlobalTempView("renters")
    other = spark.newSession()
    db = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return other.sql(
        f"SELECT store_id, count(*) AS renters, count_if(activebool) AS active_renters "
        f"FROM {db}.renters GROUP BY store_id"
    )


def film_term_vector_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_term_vector(read_table(spark, tables_dir, "films"))


def table_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_profile(read_table(spark, tables_dir, "rentals"))


def global_view_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renters_per_store_from_new_session(spark, read_table(spark, tables_dir, "renters"))


# --- DuckDB statements of the same results, used by the tests ---------------------

FILM_TERM_VECTOR_SQL = r"""
WITH w AS (
  SELECT film_id, unnest(words) AS term, unnest(generate_series(1, len(words))) AS pos
  FROM (SELECT film_id,
               regexp_extract_all(lower(concat_ws(' ', title, description)),
                                  '[\p{L}\p{Nd}]+') AS words
        FROM films) f)
SELECT film_id, term, list_sort(list(CAST(pos AS INTEGER))) AS positions FROM w
WHERE term NOT IN ('a', 'an', 'and', 'in', 'of', 'the', 'who', 'must')
GROUP BY film_id, term
"""

_RENTAL_TYPES = [
    ("rental_id", "bigint"), ("rental_date", "timestamp_ntz"), ("inventory_id", "bigint"),
    ("customer_id", "bigint"), ("return_date", "timestamp_ntz"), ("staff_id", "int"),
    ("last_update", "timestamp_ntz"),
]

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{name}' AS column_name, '{kind}' AS data_type, "
    f"count(*) AS rows, count({name}) AS non_nulls FROM rentals"
    for i, (name, kind) in enumerate(_RENTAL_TYPES)
)

GLOBAL_VIEW_SQL = """
SELECT store_id, count(*) AS renters, count(*) FILTER (WHERE activebool) AS active_renters
FROM renters GROUP BY store_id
"""
