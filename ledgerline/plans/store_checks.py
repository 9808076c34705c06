"""Integrity checks and maintenance jobs for the rental-store tables.

The store's declared keys, references and domain rules are checked as
batch jobs that return tables of violations.  Maintenance steps (defaults
for missing columns, stamped updates, deleting a parent with set-null,
new surrogate ids) return new tables instead of mutating rows in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.keys import assign_consecutive_ids
from ledgerline.operators.quality import (
    orphan_keys_by_parent,
    repeated_keys,
    rule_violations,
    union_all,
)
from ledgerline.session import job_folder
from ledgerline.sources.tables import read_table

# Primary keys of the rental-store tables.
PRIMARY_KEYS = {
    "films": ["film_id"],
    "actors": ["actor_id"],
    "film_actor": ["actor_id", "film_id"],
    "stores": ["store_id"],
    "staff": ["staff_id"],
    "renters": ["customer_id"],
    "inventory": ["inventory_id"],
    "rentals": ["rental_id", "last_update"],
    "payments": ["payment_id"],
}

# References between the tables: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("inventory", "film_id", "films", "film_id"),
    ("film_actor", "film_id", "films", "film_id"),
    ("film_actor", "actor_id", "actors", "actor_id"),
    ("inventory", "store_id", "stores", "store_id"),
    ("staff", "store_id", "stores", "store_id"),
    ("renters", "store_id", "stores", "store_id"),
    ("stores", "manager_staff_id", "staff", "staff_id"),
    ("rentals", "staff_id", "staff", "staff_id"),
    ("payments", "staff_id", "staff", "staff_id"),
    ("rentals", "customer_id", "renters", "customer_id"),
    ("payments", "customer_id", "renters", "customer_id"),
    ("rentals", "inventory_id", "inventory", "inventory_id"),
    ("payments", "rental_id", "rentals", "rental_id"),
]

# The five ratings a film may carry, exactly as written.
FILM_RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]


def film_rules() -> dict[str, Column]:
    """The film table's declared not-null, enumeration, range and length rules."""
    c = F.col
    return {
        "title_not_null": c("title").isNull(),
        "title_length": F.length("title") > 255,
        "language_not_null": c("language").isNull(),
        "rental_duration_not_null": c("rental_duration").isNull(),
        "rental_rate_not_null": c("rental_rate").isNull(),
        "replacement_cost_not_null": c("replacement_cost").isNull(),
        "rating_enum": c("rating").isNotNull() & ~c("rating").isin(*FILM_RATINGS),
        "release_year_range": c("release_year").isNotNull()
        & ((c("release_year") < 1901) | (c("release_year") > 2155)),
        "length_positive": c("length").isNotNull() & (c("length") <= 0),
    }


def check_unique_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated or null primary-key values across the tables."""
    return union_all([repeated_keys(tables[t], t, k) for t, k in PRIMARY_KEYS.items()])


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child key values without a parent row, for every declared reference."""
    return orphan_keys_by_parent(FOREIGN_KEYS, tables)


def check_film_domain(films: DataFrame) -> DataFrame:
    """Number of films breaking each declared rule, zero included."""
    return rule_violations(films, film_rules())


def apply_defaults(batch: DataFrame, defaults: Mapping[str, Column], columns: list[str]) -> DataFrame:
    """Add missing columns from ``defaults``; present columns (and their nulls) stay."""
    missing = {k: v for k, v in defaults.items() if k not in batch.columns}
    return batch.withColumns(missing).select(*columns)


def renter_defaults(load_time: dt.datetime) -> dict[str, Column]:
    """Declared defaults of the renters table for a batch loaded at ``load_time``."""
    ts = F.lit(load_time).cast("timestamp_ntz")
    return {
        "activebool": F.lit(True),
        "create_date": F.to_date(ts),
        "last_update": ts,
    }


def update_with_timestamp(
    table: DataFrame, updates: DataFrame, key: str, now: dt.datetime, stamp: str = "last_update"
) -> DataFrame:
    """Apply ``updates`` by ``key`` and stamp ``stamp`` on every matched row.

    Columns named in ``updates`` replace the stored values of matched rows;
    updates for unknown keys add nothing.  Updates should hold one row per key.
    """
    changed = [c for c in updates.columns if c != key]
    renamed = updates.select(
        F.col(key), F.lit(True).alias("_hit"), *[F.col(c).alias(f"_new_{c}") for c in changed]
    )
    joined = table.join(renamed, key, "left")
    hit = F.col("_hit").isNotNull()
    out = []
    for c in table.columns:
        if c in changed:
            out.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == stamp:
            ts = F.lit(now).cast(table.schema[stamp].dataType)
            out.append(F.when(hit, ts).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def delete_set_null(
    parent: DataFrame, parent_key: str, value, children: Mapping[str, tuple[DataFrame, str]]
) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Delete a parent row and null the references to it in child tables.

    Returns the remaining parent rows, the updated children and a table of
    rows changed per child.  Nulls in not-null columns are left for the
    domain checks to report.
    """
    remaining = parent.filter(~F.col(parent_key).eqNullSafe(F.lit(value)))
    updated = {}
    counts = []
    for name, (df, col) in children.items():
        hit = F.col(col).eqNullSafe(F.lit(value))
        typed_null = F.lit(None).cast(df.schema[col].dataType)
        updated[name] = df.withColumn(col, F.when(hit, typed_null).otherwise(F.col(col)))
        counts.append(
            df.agg(F.count_if(hit).alias("rows_changed")).select(
                F.lit(name).alias("child_table"), "rows_changed"
            )
        )
    return remaining, updated, union_all(counts)


def cascade_key_changes(child: DataFrame, column: str, changes: DataFrame) -> DataFrame:
    """Apply parent key changes (old_key, new_key) to a child's referencing column.

    Changes should hold one row per old key; unchanged rows pass through.
    """
    mapped = changes.select(F.col("old_key").alias("_old"), F.col("new_key").alias("_new"))
    joined = child.join(mapped, F.col(column) == F.col("_old"), "left")
    new_value = F.when(F.col("_old").isNotNull(), F.col("_new")).otherwise(F.col(column))
    return joined.withColumn(column, new_value.cast(child.schema[column].dataType)).select(
        *child.columns
    )


def blocked_deletes(deleted: DataFrame, key: str, children: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """For a restricting reference: parent keys that cannot be deleted, with the child rows holding them."""
    parts = []
    for name, (df, col) in children.items():
        holders = (
            df.filter(F.col(col).isNotNull())
            .groupBy(F.col(col).alias(key))
            .agg(F.count(F.lit(1)).alias("rows"))
            .join(deleted.select(key).distinct(), key, "left_semi")
        )
        parts.append(holders.select(key, F.lit(name).alias("child_table"), "rows"))
    return union_all(parts)


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the table at ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


# --- jobs over a folder of tables -------------------------------------------------

STORE_TABLES = list(PRIMARY_KEYS)


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in STORE_TABLES}


def check_unique_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_unique_keys(_tables(spark, tables_dir))


def check_foreign_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_foreign_keys(_tables(spark, tables_dir))


def check_film_domain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_film_domain(read_table(spark, tables_dir, "films"))


def store_delete_set_null_job(
    spark: SparkSession, tables_dir: str, store_id: int = 2
) -> DataFrame:
    """Delete one store, null its references, write all four tables, report changes."""
    t = {n: read_table(spark, tables_dir, n) for n in ("stores", "staff", "renters", "inventory")}
    children = {n: (t[n], "store_id") for n in ("staff", "renters", "inventory")}
    remaining, updated, counts = delete_set_null(t["stores"], "store_id", store_id, children)
    root = job_folder(spark, "store_delete")
    replace_table(remaining, f"{root}/stores")
    for name, df in updated.items():
        replace_table(df, f"{root}/{name}")
    return counts


def assign_ids(
    existing: DataFrame, new: DataFrame, key: str, order: list[str], source_col: str = "source_id"
) -> DataFrame:
    """New rows numbered after the largest existing ``key``: (source_id, new_id)."""
    top = existing.select(F.max(key)).scalar()
    batch = new.withColumnRenamed(key, source_col)
    order_cols = [source_col if c == key else c for c in order]
    return assign_consecutive_ids(batch, top, order_cols).select(source_col, "new_id")


# --- DuckDB statements of the same results, used by the tests ---------------------


def _key_text_sql(col: str, is_ts: bool) -> str:
    text = f"strftime({col}, '%Y-%m-%d %H:%M:%S')" if is_ts else f"CAST({col} AS VARCHAR)"
    return f"coalesce({text}, 'NULL')"


def _unique_sql() -> str:
    parts = []
    for t, keys in PRIMARY_KEYS.items():
        text = " || '|' || ".join(_key_text_sql(k, k == "last_update") for k in keys)
        nulls = " OR ".join(f"{k} IS NULL" for k in keys)
        parts.append(
            f"SELECT '{t}' AS table_name, {text} AS key_value, count(*) AS rows FROM {t} "
            f"GROUP BY {', '.join(keys)} HAVING count(*) > 1 OR {nulls}"
        )
    return "\nUNION ALL\n".join(parts)


def _foreign_sql() -> str:
    parts = []
    for c, cc, p, pc in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{c}' AS child_table, '{cc}' AS child_column, CAST({cc} AS BIGINT) AS key_value, "
            f"count(*) AS rows FROM {c} x WHERE {cc} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc}) GROUP BY {cc}"
        )
    return "\nUNION ALL\n".join(parts)


UNIQUE_KEYS_SQL = _unique_sql()
FOREIGN_KEYS_SQL = _foreign_sql()

FILM_DOMAIN_SQL = """
SELECT rule, violations FROM (
  SELECT count(*) FILTER (WHERE title IS NULL) AS title_not_null,
         count(*) FILTER (WHERE length(title) > 255) AS title_length,
         count(*) FILTER (WHERE language IS NULL) AS language_not_null,
         count(*) FILTER (WHERE rental_duration IS NULL) AS rental_duration_not_null,
         count(*) FILTER (WHERE rental_rate IS NULL) AS rental_rate_not_null,
         count(*) FILTER (WHERE replacement_cost IS NULL) AS replacement_cost_not_null,
         count(*) FILTER (WHERE rating IS NOT NULL
                          AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')) AS rating_enum,
         count(*) FILTER (WHERE release_year IS NOT NULL
                          AND (release_year < 1901 OR release_year > 2155)) AS release_year_range,
         count(*) FILTER (WHERE length IS NOT NULL AND length <= 0) AS length_positive
  FROM films) UNPIVOT (violations FOR rule IN (
    title_not_null, title_length, language_not_null, rental_duration_not_null,
    rental_rate_not_null, replacement_cost_not_null, rating_enum, release_year_range,
    length_positive))
"""

STORE_DELETE_SQL = """
SELECT 'staff' AS child_table, count(*) FILTER (WHERE store_id = 2) AS rows_changed FROM staff
UNION ALL
SELECT 'renters', count(*) FILTER (WHERE store_id = 2) FROM renters
UNION ALL
SELECT 'inventory', count(*) FILTER (WHERE store_id = 2) FROM inventory
"""
