"""Data that the rental store hands to others: login names, nested film documents, merged renters."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import sqlapi
from ledgerline.operators.keys import number_in_group
from ledgerline.plans.store_checks import assign_ids, cascade_key_changes
from ledgerline.session import job_folder
from ledgerline.sources.tables import read_table

#: Letters that have no canonical decomposition, and what stands for them in a login name.
PLAIN_LETTERS = str.maketrans({"ø": "o", "đ": "d", "ł": "l", "æ": "ae", "œ": "oe", "ß": "ss"})


def login_part(name: str | None) -> str:
    """A name in plain a-z and 0-9; ``x`` if nothing is left of it."""
    letters = unicodedata.normalize("NFD", (name or "").lower())
    return re.sub("[^a-z0-9]", "", letters.translate(PLAIN_LETTERS)) or "x"


def login_parts(names: pd.Series) -> pd.Series:
    return names.map(login_part)


def renter_login_names(renters: DataFrame) -> DataFrame:
    """A unique login per renter; later renters with the same name get ``-2``, ``-3`` and so on.

    The name rule stays callable in SQL as ``login_part(name)``.
    """
    part = sqlapi.register_vectorized(renters.sparkSession, "login_part", login_parts, "string")
    named = renters.select(
        "customer_id", F.concat_ws(".", part("first_name"), part("last_name")).alias("base"))
    number = F.col("number")
    suffix = F.when(number > 1, F.concat(F.lit("-"), number.cast("string"))).otherwise("")
    return number_in_group(named, "base", "customer_id").select(
        "customer_id", F.concat("base", suffix).alias("login"))


def renter_login_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renter_login_names(read_table(spark, tables_dir, "renters"))


# --- film documents ---------------------------------------------------------------

CATALOGUE = ("film_id int, title string, description string, rating string, "
             "categories array<string>, performers array<string>, "
             "stores array<struct<store_id:int,copies:bigint>>")


def film_catalogue(films: DataFrame, film_actor: DataFrame, actors: DataFrame,
                   inventory: DataFrame) -> DataFrame:
    """One nested row per film with its cast and its copies per store."""
    name = F.concat_ws(" ", "first_name", "last_name").alias("name")
    cast = (film_actor.select("film_id", "actor_id").distinct()
            .join(actors.select("actor_id", "last_name", "first_name", name), "actor_id")
            .groupBy("film_id")
            .agg(F.sort_array(F.collect_list(
                F.struct("last_name", "first_name", "actor_id", "name"))).alias("people"))
            .select("film_id", F.col("people.name").alias("performers")))
    copies = (inventory.groupBy("film_id", "store_id").agg(F.count("*").alias("copies"))
              .groupBy("film_id")
              .agg(F.sort_array(F.collect_list(F.struct("store_id", "copies"))).alias("stores")))
    return (films.select("film_id", "title", "description", "rating", "categories")
            .join(cast, "film_id", "left").join(copies, "film_id", "left")
            .withColumns({"performers": F.coalesce("performers", F.array().cast("array<string>")),
                          "stores": F.coalesce("stores", F.array().cast(
                              "array<struct<store_id:int,copies:bigint>>"))}))


def _json_arrays(per_file: int):
    """Put every ``per_file`` documents of a partition into a JSON array of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lines(texts: pa.Array, file: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [texts, pa.array([file] * len(texts), pa.int32())], names=["value", "file"])

        written = 0
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                file, place = divmod(written, per_file)
                texts = batch.column("value").slice(at, per_file - place)
                marks = pa.array(["," if place + i else "[" for i in range(len(texts))])
                yield lines(pc.binary_join_element_wise(marks, texts, ""), file)
                at, written = at + len(texts), written + len(texts)
                if written % per_file == 0:
                    yield lines(pa.array(["]"]), file)
        if written % per_file:
            yield lines(pa.array(["]"]), written // per_file)
    return run


def write_documents(df: DataFrame, path: str, per_file: int = 10_000) -> None:
    """Write rows as indented JSON documents, in files of one array with ``per_file`` at most.

    A file of documents that span lines is read by one task, so its size is bounded.
    """
    pretty = {"pretty": "true", "ignoreNullFields": "false"}
    (df.select(F.to_json(F.struct(*df.columns), pretty).alias("value"))
     .mapInArrow(_json_arrays(per_file), "value string, file int")
     .write.partitionBy("file").text(path))


def read_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows from the documents below ``path``."""
    return spark.read.schema(schema).option("multiLine", True).json(path).drop("file")


def film_catalogue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the film catalogue as JSON documents and load it back from them."""
    path = job_folder(spark, "film_catalogue")
    write_documents(film_catalogue(*(read_table(spark, tables_dir, t) for t in (
        "films", "film_actor", "actors", "inventory"))), path)
    return read_documents(spark, path, CATALOGUE)


# --- renters of an acquired chain -------------------------------------------------


def rekey_renters(own: DataFrame, renters: DataFrame, rentals: DataFrame, payments: DataFrame,
                  path: str) -> DataFrame:
    """Give acquired renters ids above our own and carry them into their rentals and payments.

    Writes the three tables with the new ids below the new folder ``path``.  Returns each
    renter's old and new id and the number of rows that took it.
    """
    spark = own.sparkSession
    assign_ids(own, renters, "customer_id", ["customer_id"]).select(
        F.col("source_id").alias("old_key"), F.col("new_id").alias("new_key")
    ).write.parquet(f"{path}/ids")
    ids = spark.read.parquet(f"{path}/ids")
    report = ids.select(F.col("old_key").alias("old_customer_id"),
                        F.col("new_key").alias("new_customer_id"))
    for name, table in (("renters", renters), ("rentals", rentals), ("payments", payments)):
        cascade_key_changes(table, "customer_id", ids).write.parquet(f"{path}/{name}")
        if name != "renters":
            rows = table.groupBy(F.col("customer_id").alias("old_customer_id")).agg(
                F.count("*").alias("n"))
            report = report.join(rows, "old_customer_id", "left").withColumn(
                f"{name}_changed", F.coalesce("n", F.lit(0))).drop("n")
    return report
