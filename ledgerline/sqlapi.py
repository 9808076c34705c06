"""The SQL surface: views, user functions in Python and in SQL, table functions.

Prefer SQL functions (their bodies are Spark expressions and stay in
generated code) and vectorised pandas functions over row-at-a-time Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_view(df: DataFrame, name: str, shared: bool = False) -> str:
    """Name ``df`` for SQL; ``shared`` makes it visible to every session of the app.

    Returns the name to use in SQL (shared views live in the global temp database).
    """
    if shared:
        df.createOrReplaceGlobalTempView(name)
        db = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
        return f"{db}.{name}"
    df.createOrReplaceTempView(name)
    return name


def register_vectorized(
    spark: SparkSession, name: str, fn: Callable, return_type: T.DataType | str
) -> Callable:
    """Register a pandas function (Series in, Series out) for SQL and the DataFrame API.

    Batches cross to Python through Arrow, not row by row.
    """
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def create_sql_function(
    spark: SparkSession, name: str, params: str, return_type: str, body: str
) -> None:
    """``CREATE TEMPORARY FUNCTION name(params) RETURNS type RETURN body``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {return_type} RETURN {body}"
    )


def create_table_function(
    spark: SparkSession, name: str, params: str, columns: str, query: str
) -> None:
    """A parameterised, set-returning SQL function over registered views."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS TABLE ({columns}) "
        f"RETURN {query}"
    )


def register_store_functions(spark: SparkSession, inventory: DataFrame, rentals: DataFrame) -> None:
    """The store's stock lookups as SQL table functions over the given tables.

    ``film_in_stock(film, store)`` and ``film_not_in_stock(film, store)``
    return inventory ids available or out on rental; ``month_bounds(d)``
    gives the first and last day of a date's month.
    """
    from ledgerline.plans.rental import current_rentals

    register_view(inventory, "store_inventory")
    register_view(current_rentals(rentals).filter("return_date IS NULL"), "store_open_rentals")
    create_table_function(
        spark, "film_in_stock", "p_film_id INT, p_store_id INT", "inventory_id BIGINT",
        "SELECT inventory_id FROM store_inventory i WHERE film_id = p_film_id "
        "AND store_id = p_store_id AND NOT EXISTS (SELECT 1 FROM store_open_rentals r "
        "WHERE r.inventory_id = i.inventory_id)",
    )
    create_table_function(
        spark, "film_not_in_stock", "p_film_id INT, p_store_id INT", "inventory_id BIGINT",
        "SELECT inventory_id FROM store_inventory i WHERE film_id = p_film_id "
        "AND store_id = p_store_id AND EXISTS (SELECT 1 FROM store_open_rentals r "
        "WHERE r.inventory_id = i.inventory_id)",
    )
    create_sql_function(
        spark, "month_bounds", "d DATE", "STRUCT<first_day: DATE, last_day: DATE>",
        "named_struct('first_day', trunc(d, 'MM'), 'last_day', last_day(d))",
    )
