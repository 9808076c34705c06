"""Rental-store reports, written as set-based queries over whole tables.

The store's tables are a change feed of rentals, a payments log and a set
of dimension snapshots.  "Current rentals" are the latest version of each
rental.  Money is summed as decimals, so totals are exact.

Revenue reports aggregate before every join: payments fold to one row per
rental, then per inventory item, then per film or store.  Each join then
carries fewer rows than the fact table it started from, and a hot customer
or film never lands whole in one task, because partial aggregation combines
its rows on the map side.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.names import capitalise_first, full_name, sorted_join
from ledgerline.operators.ranking import top_k_per_group
from ledgerline.operators.sequence import previous_in_key
from ledgerline.operators.versions import latest_versions, one_per_key
from ledgerline.session import job_folder
from ledgerline.sources.tables import read_table

MONEY = T.DecimalType(18, 2)
RENTAL_COLUMNS = [
    "rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id",
    "last_update",
]


def current_rentals(rentals: DataFrame) -> DataFrame:
    """One row per rental_id: the version with the greatest last_update."""
    return latest_versions(rentals.select(*RENTAL_COLUMNS), "rental_id", "last_update")


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per payment_id (repeated deliveries are exact copies)."""
    return one_per_key(payments, "payment_id")


def film_categories(films: DataFrame) -> DataFrame:
    """(film_id, category) pairs; a film in two categories gives two rows."""
    return films.select(
        "film_id", F.explode(F.array_distinct("categories")).alias("category")
    ).filter(F.col("category").isNotNull())


def open_item_ids(current: DataFrame) -> DataFrame:
    """Distinct inventory ids held by an open (unreturned) current rental."""
    return current.filter(F.col("return_date").isNull()).select("inventory_id").distinct()


def whole_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end`` (truncated toward zero)."""
    return F.timestamp_diff("DAY", start, end)


# --- stock ------------------------------------------------------------------------


def inventory_in_stock(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Every inventory item with in_stock = not held by an open rental."""
    out_ids = open_item_ids(current_rentals(rentals)).withColumn("_out", F.lit(True))
    return inventory.select("inventory_id", "film_id", "store_id").join(
        out_ids, "inventory_id", "left"
    ).select(
        "inventory_id", "film_id", "store_id", F.col("_out").isNull().alias("in_stock")
    )


def _filter_items(inventory: DataFrame, film_id: int | None, store_id: int | None) -> DataFrame:
    items = inventory.select("film_id", "store_id", "inventory_id")
    if film_id is not None:
        items = items.filter(F.col("film_id") == film_id)
    if store_id is not None:
        items = items.filter(F.col("store_id") == store_id)
    return items


def film_in_stock(
    inventory: DataFrame, rentals: DataFrame, film_id: int | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """Copies available to rent now, optionally for one film and store."""
    items = _filter_items(inventory, film_id, store_id)
    out = items.join(open_item_ids(current_rentals(rentals)), "inventory_id", "left_anti")
    return out.select("film_id", "store_id", "inventory_id")


def film_not_in_stock(
    inventory: DataFrame, rentals: DataFrame, film_id: int | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """Copies out on rental now, each once, optionally for one film and store."""
    items = _filter_items(inventory, film_id, store_id)
    out = items.join(open_item_ids(current_rentals(rentals)), "inventory_id", "left_semi")
    return out.select("film_id", "store_id", "inventory_id")


def inventory_holder(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """The renter holding each item (latest open rental, then highest id), or null."""
    open_rentals = current_rentals(rentals).filter(F.col("return_date").isNull())
    holder = open_rentals.groupBy("inventory_id").agg(
        F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias("customer_id")
    )
    return inventory.select("inventory_id").join(holder, "inventory_id", "left")


# --- money ------------------------------------------------------------------------


def item_revenue(
    payments: DataFrame, rentals: DataFrame, by: list[Column] | None = None
) -> DataFrame:
    """Exact payment totals per inventory item (and extra keys ``by``).

    Payments count once per payment_id and null amounts are ignored; a
    payment reaches its item through the current version of its rental.
    Totals are folded per rental before the join and per item after it.
    """
    by = by or []
    keyed = payments.filter(
        F.col("amount").isNotNull() & F.col("rental_id").isNotNull()
    ).select("rental_id", "payment_id", "amount", *by)
    key_names = [
        f.name for f in keyed.schema.fields if f.name not in ("rental_id", "payment_id", "amount")
    ]
    # Copies of a payment share its rental, and rental ids are not skewed: one
    # shuffle by rental_id serves both the de-duplication and the per-rental sum.
    per_rental = (
        keyed.repartition("rental_id")
        .groupBy("rental_id", "payment_id", *key_names)
        .agg(F.first("amount").alias("amount"))
        .groupBy("rental_id", *key_names)
        .agg(F.sum("amount").alias("amount"))
    )
    links = current_rentals(rentals).select("rental_id", "inventory_id")
    return (
        per_rental.join(links, "rental_id")
        .groupBy("inventory_id", *key_names)
        .agg(F.sum("amount").alias("amount"))
    )


def sales_by_film_category(
    payments: DataFrame, rentals: DataFrame, inventory: DataFrame, films: DataFrame
) -> DataFrame:
    """Exact payment totals per film category, largest first."""
    per_item = item_revenue(payments, rentals)
    per_film = (
        per_item.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        per_film.join(film_categories(films), "film_id")
        .groupBy("category")
        .agg(F.sum("amount").cast(MONEY).alias("total_sales"))
        .orderBy(F.col("total_sales").desc(), "category")
    )


def actor_revenue(
    payments: DataFrame, rentals: DataFrame, inventory: DataFrame, film_actor: DataFrame,
    actors: DataFrame,
) -> DataFrame:
    """Exact payment totals of each actor's films, for every actor (0 when none).

    Payments are folded per film before the join to the cast, so the fan-out
    to several actors per film multiplies film totals, not payments.
    """
    per_film = (
        item_revenue(payments, rentals)
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("amount").alias("amount"))
    )
    cast = one_per_key(film_actor.select("actor_id", "film_id"), ["actor_id", "film_id"])
    per_actor = cast.join(per_film, "film_id").groupBy("actor_id").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("films")
    )
    zero = F.lit(Decimal("0.00")).cast(MONEY)
    return actors.select("actor_id", "first_name", "last_name").join(
        per_actor, "actor_id", "left"
    ).select(
        "actor_id", "first_name", "last_name",
        F.coalesce("films", F.lit(0)).cast("bigint").alias("films_with_sales"),
        F.coalesce(F.col("amount").cast(MONEY), zero).alias("total_sales"),
    )


def store_inventory_turnover(
    rentals: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Per store and month: rentals of the store's items, its item count, and
    rentals per item.

    Rentals are counted per item and month before the join to inventory, and
    the item count per store is a separate small aggregate.
    """
    month = F.trunc("rental_date", "month")
    per_item = current_rentals(rentals).groupBy("inventory_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_store = (
        per_item.join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id", "month")
        .agg(F.sum("n").alias("rentals"))
    )
    items = inventory.groupBy("store_id").agg(F.count(F.lit(1)).alias("items"))
    return per_store.join(items, "store_id").select(
        "store_id", "month", "rentals", "items",
        (F.col("rentals").cast("double") / F.col("items")).alias("rentals_per_item"),
    )


def _store_labels(stores: DataFrame, staff: DataFrame) -> DataFrame:
    managers = staff.select(
        F.col("staff_id").alias("manager_staff_id"),
        full_name(F.col("first_name"), F.col("last_name")).alias("manager"),
    )
    return stores.select(
        "store_id", "manager_staff_id",
        F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"),
    ).join(managers, "manager_staff_id", "left").select("store_id", "store", "manager")


def sales_by_store(
    payments: DataFrame, rentals: DataFrame, inventory: DataFrame, stores: DataFrame,
    staff: DataFrame,
) -> DataFrame:
    """Exact payment totals per store that owns the rented item, with labels."""
    per_store = (
        item_revenue(payments, rentals)
        .join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id")
        .agg(F.sum("amount").cast(MONEY).alias("total_sales"))
    )
    return (
        per_store.join(_store_labels(stores, staff), "store_id")
        .select("store_id", "store", "manager", "total_sales")
        .orderBy(F.col("total_sales").desc(), "store_id")
    )


def store_monthly_revenue(
    payments: DataFrame, rentals: DataFrame, inventory: DataFrame, stores: DataFrame,
    staff: DataFrame,
) -> DataFrame:
    """Exact payment totals per store and calendar month of payment_date."""
    month = F.trunc(F.col("payment_date"), "month").alias("month")
    per_store = (
        item_revenue(payments, rentals, by=[month])
        .join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id", "month")
        .agg(F.sum("amount").cast(MONEY).alias("total_sales"))
    )
    return per_store.join(_store_labels(stores, staff), "store_id").select(
        "store_id", "month", "store", "manager", "total_sales"
    )


def customer_balance(
    renters: DataFrame, rentals: DataFrame, inventory: DataFrame, films: DataFrame,
    payments: DataFrame, as_of: dt.datetime = dt.datetime(2024, 12, 31, 23, 59, 59),
) -> DataFrame:
    """Rental fees plus late fees minus payments, per renter, at ``as_of``.

    A late fee is 1.00 per whole day a returned rental was kept beyond the
    film's rental duration; unreturned rentals and replacement cost add nothing.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    rented = (
        current_rentals(rentals)
        .filter(F.col("rental_date") <= cutoff)
        .select("customer_id", "inventory_id", "rental_date", "return_date")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(films.select("film_id", "rental_rate", "rental_duration"), "film_id")
    )
    overdue = F.greatest(
        whole_days(F.col("rental_date"), F.col("return_date")) - F.col("rental_duration"),
        F.lit(0),
    )
    late = F.when(F.col("return_date").isNotNull(), overdue).otherwise(F.lit(0))
    # Charges and payments meet in one aggregation per renter (partial
    # aggregation folds a busy renter's rows before the shuffle), then one
    # join to the renters table.
    # wide enough for the late fee of any return date that a timestamp can hold
    row_money = T.DecimalType(12, 2)
    charges = rented.select(
        "customer_id", (F.col("rental_rate") + late).cast(row_money).alias("delta")
    )
    credits = (
        distinct_payments(payments)
        .filter(F.col("amount").isNotNull() & (F.col("payment_date") <= cutoff))
        .select("customer_id", (-F.col("amount")).cast(row_money).alias("delta"))
    )
    per_renter = charges.unionByName(credits).groupBy("customer_id").agg(
        F.sum("delta").alias("balance")
    )
    zero = F.lit(Decimal("0.00")).cast(MONEY)
    return renters.select("customer_id").join(per_renter, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("balance").cast(MONEY), zero).alias("balance")
    )


def rewards_report(
    payments: DataFrame, renters: DataFrame, min_count: int = 7,
    min_amount: Decimal = Decimal("20.00"), today: dt.date = dt.date(2025, 2, 15),
    months_back: int = 3,
) -> DataFrame:
    """Renters above both thresholds in the calendar month ``months_back`` ago."""
    if min_count <= 0 or Decimal(min_amount) <= 0:
        raise ValueError("min_count and min_amount must both be greater than zero")
    first = F.trunc(F.add_months(F.lit(today), -months_back), "month")
    start = first.cast("timestamp_ntz")
    end = F.add_months(first, 1).cast("timestamp_ntz")
    # A half-open timestamp range folds to constants and reaches the Parquet scan.
    per_customer = (
        distinct_payments(payments.filter((F.col("payment_date") >= start) & (F.col("payment_date") < end)))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
        .filter(
            (F.col("n") > min_count)
            & (F.col("total") > F.lit(Decimal(min_amount)).cast(MONEY))
        )
    )
    return renters.join(per_customer.select("customer_id"), "customer_id", "left_semi")


def renter_lifetime_value(renters: DataFrame, rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Per renter: current rental count, first and last rental, net amount paid.

    Rentals and payments are stacked and folded in one aggregation per
    renter, then joined once to the renters table.
    """
    rented = current_rentals(rentals).select(
        "customer_id", F.lit(1).alias("is_rental"), "rental_date",
        F.lit(None).cast("decimal(5,2)").alias("amount"),
    )
    paid = distinct_payments(payments).filter(F.col("amount").isNotNull()).select(
        "customer_id", F.lit(0).alias("is_rental"),
        F.lit(None).cast("timestamp_ntz").alias("rental_date"), "amount",
    )
    per_renter = rented.unionByName(paid).groupBy("customer_id").agg(
        F.sum("is_rental").alias("rentals"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
        F.sum("amount").alias("paid"),
    )
    return renters.select("customer_id").join(per_renter, "customer_id", "left").select(
        "customer_id",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        "first_rental",
        "last_rental",
        F.coalesce(F.col("paid"), F.lit(Decimal("0.00"))).cast(MONEY).alias("paid"),
    )


# --- rentals and films ------------------------------------------------------------


def renter_rental_gaps(rentals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per renter: rentals, the days between consecutive rentals (mean, median,
    longest) and the last rental, to spot lapsed customers.

    The previous rental of each renter comes from ``previous_in_key``, which
    splits a busy renter over several tasks; the median is an approximate
    percentile (rank error about 1 / ``accuracy``) so no renter's gaps are
    held in one buffer.
    """
    cur = current_rentals(rentals).select("customer_id", "rental_id", "rental_date")
    with_prev = previous_in_key(
        cur, "customer_id", ["rental_date", "rental_id"], "rental_date", "previous_date"
    )
    gap = F.timestamp_diff("MICROSECOND", F.col("previous_date"), F.col("rental_date")) / F.lit(86400e6)
    return with_prev.withColumn("gap_days", gap).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count("gap_days").alias("gaps"),
        F.avg("gap_days").alias("mean_gap_days"),
        F.percentile_approx("gap_days", 0.5, accuracy).alias("median_gap_days"),
        F.max("gap_days").alias("longest_gap_days"),
        F.max("rental_date").alias("last_rental"),
    )


def late_return_share(rentals: DataFrame, inventory: DataFrame, films: DataFrame) -> DataFrame:
    """Per store: returned rentals, late ones, and the late share."""
    returned = (
        current_rentals(rentals)
        .filter(F.col("return_date").isNotNull())
        .select("inventory_id", "rental_date", "return_date")
        .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
        .join(films.select("film_id", "rental_duration"), "film_id")
    )
    is_late = whole_days(F.col("rental_date"), F.col("return_date")) > F.col("rental_duration")
    return (
        returned.groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("returned"), F.count_if(is_late).alias("late"))
        .withColumn("late_share", F.col("late").cast("double") / F.col("returned"))
    )


def overdue_rentals(
    rentals: DataFrame, inventory: DataFrame, films: DataFrame, renters: DataFrame,
    as_of: dt.datetime = dt.datetime(2025, 1, 1),
) -> DataFrame:
    """Open rentals past their due date at ``as_of``, with renter and film."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    open_rentals = current_rentals(rentals).filter(
        F.col("return_date").isNull() & (F.col("rental_date") <= cutoff)
    )
    due = F.col("rental_date") + F.make_dt_interval(days=F.col("rental_duration").cast("int"))
    linked = (
        open_rentals.select("rental_id", "customer_id", "inventory_id", "rental_date")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(films.select("film_id", "title", "rental_duration"), "film_id")
        .withColumn("due", due)
        .filter(F.col("due") < cutoff)
    )
    names = renters.select(
        "customer_id", full_name(F.col("first_name"), F.col("last_name")).alias("renter_name")
    )
    return linked.join(names, "customer_id", "left").select(
        "rental_id", "customer_id", "renter_name", "title", "due",
        whole_days(F.col("due"), cutoff).cast("bigint").alias("days_overdue"),
    )


def top_films_per_category(
    rentals: DataFrame, inventory: DataFrame, films: DataFrame, k: int = 5
) -> DataFrame:
    """The ``k`` most rented films of each category, ties by film_id."""
    per_item = current_rentals(rentals).groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    per_film = (
        per_item.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("n").alias("rentals"))
    )
    ranked = per_film.join(film_categories(films), "film_id").join(
        films.select("film_id", "title"), "film_id"
    )
    top = top_k_per_group(
        ranked, ["category"], [F.col("rentals").desc(), F.col("film_id").asc()], k
    )
    return top.select(
        "category", F.col("rank").cast("int"), "film_id", "title", "rentals"
    )


def _cast(film_actor: DataFrame, actors: DataFrame, name: Column) -> DataFrame:
    """Per film, the sorted, comma-joined names of its cast (existing actors only)."""
    pairs = one_per_key(film_actor.select("actor_id", "film_id"), ["actor_id", "film_id"])
    named = pairs.join(actors.select("actor_id", name.alias("name")), "actor_id")
    return named.groupBy("film_id").agg(sorted_join(F.collect_list("name")).alias("actors"))


def film_list(
    films: DataFrame, film_actor: DataFrame, actors: DataFrame, capitalised: bool = False
) -> DataFrame:
    """Each film per category with price, length, rating and its cast."""
    if capitalised:
        name = F.concat(capitalise_first(F.col("first_name")), capitalise_first(F.col("last_name")))
    else:
        name = full_name(F.col("first_name"), F.col("last_name"))
    cast = _cast(film_actor, actors, name)
    base = films.select(
        F.col("film_id").alias("fid"), "title", "description",
        F.explode(F.array_distinct("categories")).alias("category"),
        F.col("rental_rate").alias("price"), "length", "rating", "film_id",
    ).filter(F.col("category").isNotNull())
    return base.join(cast, "film_id").select(
        "fid", "title", "description", "category", "price", "length", "rating", "actors"
    )


def actor_info(actors: DataFrame, film_actor: DataFrame, films: DataFrame) -> DataFrame:
    """Each actor's films listed per category as 'category: title, title'."""
    pairs = one_per_key(film_actor.select("actor_id", "film_id"), ["actor_id", "film_id"])
    titled = pairs.join(film_categories(films), "film_id").join(
        films.select("film_id", "title"), "film_id"
    )
    entries = titled.groupBy("actor_id", "category").agg(
        F.concat(F.col("category"), F.lit(": "), sorted_join(F.collect_list("title"))).alias("entry")
    )
    info = entries.groupBy("actor_id").agg(
        sorted_join(F.collect_set("entry")).alias("film_info")
    )
    return actors.select("actor_id", "first_name", "last_name").join(info, "actor_id", "left")


def staff_list(staff: DataFrame) -> DataFrame:
    """Staff with name, address, phone, city, country and store."""
    return staff.select(
        F.col("staff_id").alias("id"),
        full_name(F.col("first_name"), F.col("last_name")).alias("name"),
        "address", "phone", "city", "country", F.col("store_id").alias("sid"),
    )


def customer_list(renters: DataFrame) -> DataFrame:
    """Renters with name, address, zip code, phone, city, country, notes and store.

    notes is 'active' for renters flagged active, otherwise ''.
    """
    return renters.select(
        F.col("customer_id").alias("id"),
        full_name(F.col("first_name"), F.col("last_name")).alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone", "city", "country",
        F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
        F.col("store_id").alias("sid"),
    )


def write_current_state(rentals: DataFrame, path: str) -> None:
    """Replace the current-state table at ``path``; reruns give the same table."""
    current_rentals(rentals).write.mode("overwrite").parquet(path)


# --- jobs over a folder of tables -------------------------------------------------


def _t(spark: SparkSession, d: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, d, n) for n in names]


def rentals_current_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = job_folder(spark, "rentals_current_state")
    (rentals,) = _t(spark, tables_dir, "rentals")
    write_current_state(rentals, path)
    return spark.read.parquet(path)


def inventory_in_stock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_in_stock(*_t(spark, tables_dir, "inventory", "rentals"))


def film_in_stock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_in_stock(*_t(spark, tables_dir, "inventory", "rentals"))


def film_not_in_stock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_not_in_stock(*_t(spark, tables_dir, "inventory", "rentals"))


def inventory_holder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_holder(*_t(spark, tables_dir, "inventory", "rentals"))


def customer_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_balance(
        *_t(spark, tables_dir, "renters", "rentals", "inventory", "films", "payments")
    )


def rewards_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rewards_report(*_t(spark, tables_dir, "payments", "renters"))


def renter_lifetime_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renter_lifetime_value(*_t(spark, tables_dir, "renters", "rentals", "payments"))


def sales_by_film_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_film_category(
        *_t(spark, tables_dir, "payments", "rentals", "inventory", "films")
    )


def sales_by_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_store(
        *_t(spark, tables_dir, "payments", "rentals", "inventory", "stores", "staff")
    )


def store_monthly_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_monthly_revenue(
        *_t(spark, tables_dir, "payments", "rentals", "inventory", "stores", "staff")
    )


def late_return_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_return_share(*_t(spark, tables_dir, "rentals", "inventory", "films"))


def overdue_rentals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overdue_rentals(*_t(spark, tables_dir, "rentals", "inventory", "films", "renters"))


def top_films_per_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_films_per_category(*_t(spark, tables_dir, "rentals", "inventory", "films"))


def film_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_list(*_t(spark, tables_dir, "films", "film_actor", "actors"))


def film_list_capitalized_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_list(*_t(spark, tables_dir, "films", "film_actor", "actors"), capitalised=True)


def actor_info_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actor_info(*_t(spark, tables_dir, "actors", "film_actor", "films"))


def staff_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff_list(*_t(spark, tables_dir, "staff"))


def actor_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actor_revenue(
        *_t(spark, tables_dir, "payments", "rentals", "inventory", "film_actor", "actors")
    )


def store_inventory_turnover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_inventory_turnover(*_t(spark, tables_dir, "rentals", "inventory"))


def renter_rental_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renter_rental_gaps(*_t(spark, tables_dir, "rentals"))


def customer_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_list(*_t(spark, tables_dir, "renters"))


# --- DuckDB statements of the same results, used by the tests ---------------------

CURRENT_RENTALS_SQL = """
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
FROM rentals
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
"""

_CUR = f"({CURRENT_RENTALS_SQL})"
_PAY = "(SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1)"
_FILM_CATEGORIES = (
    "(SELECT DISTINCT film_id, category FROM "
    "(SELECT film_id, unnest(categories) AS category FROM films) x WHERE category IS NOT NULL)"
)


def _whole_days_sql(start: str, end: str) -> str:
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"


_OPEN_IDS = f"(SELECT DISTINCT inventory_id FROM {_CUR} c WHERE return_date IS NULL)"

INVENTORY_IN_STOCK_SQL = f"""
SELECT i.inventory_id, i.film_id, i.store_id, o.inventory_id IS NULL AS in_stock
FROM inventory i LEFT JOIN {_OPEN_IDS} o ON i.inventory_id = o.inventory_id
"""

FILM_IN_STOCK_SQL = f"""
SELECT film_id, store_id, inventory_id FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM {_OPEN_IDS} o WHERE o.inventory_id = i.inventory_id)
"""

FILM_NOT_IN_STOCK_SQL = f"""
SELECT film_id, store_id, inventory_id FROM inventory i
WHERE EXISTS (SELECT 1 FROM {_OPEN_IDS} o WHERE o.inventory_id = i.inventory_id)
"""

INVENTORY_HOLDER_SQL = f"""
SELECT i.inventory_id, h.customer_id
FROM inventory i LEFT JOIN (
  SELECT inventory_id, customer_id FROM {_CUR} c WHERE return_date IS NULL
  QUALIFY row_number() OVER (PARTITION BY inventory_id
                             ORDER BY rental_date DESC, rental_id DESC) = 1) h
ON i.inventory_id = h.inventory_id
"""

CUSTOMER_BALANCE_SQL = f"""
WITH r AS (
  SELECT c.customer_id, f.rental_rate,
         CASE WHEN c.return_date IS NOT NULL
              THEN greatest({_whole_days_sql("c.rental_date", "c.return_date")} - f.rental_duration, 0)
              ELSE 0 END AS late
  FROM {_CUR} c JOIN inventory i ON c.inventory_id = i.inventory_id
  JOIN films f ON i.film_id = f.film_id
  WHERE c.rental_date <= TIMESTAMP '2024-12-31 23:59:59'),
fees AS (SELECT customer_id, sum(rental_rate) + sum(late) AS fees FROM r GROUP BY customer_id),
paid AS (SELECT customer_id, sum(amount) AS paid FROM {_PAY} p
         WHERE amount IS NOT NULL AND payment_date <= TIMESTAMP '2024-12-31 23:59:59'
         GROUP BY customer_id)
SELECT u.customer_id, CAST(coalesce(fees, 0) - coalesce(paid, 0) AS DECIMAL(18, 2)) AS balance
FROM renters u LEFT JOIN fees ON u.customer_id = fees.customer_id
LEFT JOIN paid ON u.customer_id = paid.customer_id
"""

REWARDS_REPORT_SQL = f"""
SELECT * FROM renters WHERE customer_id IN (
  SELECT customer_id FROM {_PAY} p
  WHERE CAST(payment_date AS DATE) BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
  GROUP BY customer_id HAVING count(*) > 7 AND sum(amount) > 20.00)
"""

RENTER_LIFETIME_VALUE_SQL = f"""
WITH a AS (SELECT customer_id, count(*) AS rentals, min(rental_date) AS first_rental,
                  max(rental_date) AS last_rental FROM {_CUR} c GROUP BY customer_id),
p AS (SELECT customer_id, sum(amount) AS paid FROM {_PAY} p
      WHERE amount IS NOT NULL GROUP BY customer_id)
SELECT u.customer_id, CAST(coalesce(a.rentals, 0) AS BIGINT) AS rentals, a.first_rental,
       a.last_rental, CAST(coalesce(p.paid, 0) AS DECIMAL(18, 2)) AS paid
FROM renters u LEFT JOIN a ON u.customer_id = a.customer_id
LEFT JOIN p ON u.customer_id = p.customer_id
"""

_LINKED_PAYMENTS = f"""
  {_PAY} p JOIN {_CUR} c ON p.rental_id = c.rental_id
  JOIN inventory i ON c.inventory_id = i.inventory_id
"""

SALES_BY_FILM_CATEGORY_SQL = f"""
SELECT fc.category, CAST(sum(p.amount) AS DECIMAL(18, 2)) AS total_sales
FROM {_LINKED_PAYMENTS} JOIN {_FILM_CATEGORIES} fc ON i.film_id = fc.film_id
WHERE p.amount IS NOT NULL GROUP BY fc.category
"""

SALES_BY_STORE_SQL = f"""
SELECT s.store_id, s.city || ',' || s.country AS store,
       m.first_name || ' ' || m.last_name AS manager,
       CAST(sum(p.amount) AS DECIMAL(18, 2)) AS total_sales
FROM {_LINKED_PAYMENTS} JOIN stores s ON i.store_id = s.store_id
LEFT JOIN staff m ON m.staff_id = s.manager_staff_id
WHERE p.amount IS NOT NULL GROUP BY 1, 2, 3
"""

STORE_MONTHLY_REVENUE_SQL = f"""
SELECT s.store_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
       s.city || ',' || s.country AS store,
       m.first_name || ' ' || m.last_name AS manager,
       CAST(sum(p.amount) AS DECIMAL(18, 2)) AS total_sales
FROM {_LINKED_PAYMENTS} JOIN stores s ON i.store_id = s.store_id
LEFT JOIN staff m ON m.staff_id = s.manager_staff_id
WHERE p.amount IS NOT NULL GROUP BY 1, 2, 3, 4
"""

LATE_RETURN_SHARE_SQL = f"""
SELECT store_id, count(*) AS returned, count(*) FILTER (WHERE late) AS late,
       CAST(count(*) FILTER (WHERE late) AS DOUBLE) / count(*) AS late_share
FROM (SELECT i.store_id,
             {_whole_days_sql("c.rental_date", "c.return_date")} > f.rental_duration AS late
      FROM {_CUR} c JOIN inventory i ON c.inventory_id = i.inventory_id
      JOIN films f ON i.film_id = f.film_id WHERE c.return_date IS NOT NULL) x
GROUP BY store_id
"""

OVERDUE_RENTALS_SQL = f"""
SELECT rental_id, customer_id, renter_name, title, due,
       {_whole_days_sql("due", "TIMESTAMP '2025-01-01 00:00:00'")} AS days_overdue
FROM (SELECT c.rental_id, c.customer_id, u.first_name || ' ' || u.last_name AS renter_name,
             f.title, c.rental_date + f.rental_duration * INTERVAL 1 DAY AS due
      FROM {_CUR} c JOIN inventory i ON c.inventory_id = i.inventory_id
      JOIN films f ON i.film_id = f.film_id
      LEFT JOIN renters u ON u.customer_id = c.customer_id
      WHERE c.return_date IS NULL AND c.rental_date <= TIMESTAMP '2025-01-01 00:00:00') x
WHERE due < TIMESTAMP '2025-01-01 00:00:00'
"""

TOP_FILMS_PER_CATEGORY_SQL = f"""
WITH pf AS (SELECT i.film_id, count(*) AS rentals
            FROM {_CUR} c JOIN inventory i ON c.inventory_id = i.inventory_id GROUP BY 1)
SELECT category, CAST(rank AS INTEGER) AS rank, film_id, title, rentals FROM (
  SELECT fc.category, pf.film_id, f.title, pf.rentals,
         row_number() OVER (PARTITION BY fc.category ORDER BY pf.rentals DESC, pf.film_id) AS rank
  FROM pf JOIN {_FILM_CATEGORIES} fc ON pf.film_id = fc.film_id
  JOIN films f ON f.film_id = pf.film_id) x
WHERE rank <= 5
"""

_CAST_SQL = """
castn AS (SELECT fa.film_id, list_sort(list({name}) FILTER (WHERE {name} IS NOT NULL)) AS names
          FROM (SELECT DISTINCT actor_id, film_id FROM film_actor) fa
          JOIN actors a ON fa.actor_id = a.actor_id GROUP BY fa.film_id)
"""


def _film_list_sql(name: str) -> str:
    return f"""
WITH {_CAST_SQL.format(name=name)}
SELECT f.film_id AS fid, f.title, f.description, fc.category, f.rental_rate AS price,
       f.length, f.rating, array_to_string(castn.names, ', ') AS actors
FROM films f JOIN {_FILM_CATEGORIES} fc ON f.film_id = fc.film_id
JOIN castn ON castn.film_id = f.film_id
"""


FILM_LIST_SQL = _film_list_sql("a.first_name || ' ' || a.last_name")
FILM_LIST_CAPITALIZED_SQL = _film_list_sql(
    "upper(substr(a.first_name, 1, 1)) || lower(substr(a.first_name, 2)) || "
    "upper(substr(a.last_name, 1, 1)) || lower(substr(a.last_name, 2))"
)

ACTOR_INFO_SQL = f"""
WITH t AS (SELECT fa.actor_id, fc.category, f.title
           FROM (SELECT DISTINCT actor_id, film_id FROM film_actor) fa
           JOIN {_FILM_CATEGORIES} fc ON fa.film_id = fc.film_id
           JOIN films f ON f.film_id = fa.film_id),
e AS (SELECT actor_id, category || ': ' || array_to_string(list_sort(list(title)), ', ') AS entry
      FROM t GROUP BY actor_id, category),
i AS (SELECT actor_id, array_to_string(list_sort(list(DISTINCT entry)), ', ') AS film_info
      FROM e GROUP BY actor_id)
SELECT a.actor_id, a.first_name, a.last_name, i.film_info
FROM actors a LEFT JOIN i ON a.actor_id = i.actor_id
"""

STAFF_LIST_SQL = """
SELECT staff_id AS id, first_name || ' ' || last_name AS name, address, phone, city, country,
       store_id AS sid
FROM staff
"""

CUSTOMER_LIST_SQL = """
SELECT customer_id AS id, first_name || ' ' || last_name AS name, address, postal_code AS zip_code,
       phone, city, country, CASE WHEN activebool THEN 'active' ELSE '' END AS notes,
       store_id AS sid
FROM renters
"""

ACTOR_REVENUE_SQL = f"""
WITH pf AS (SELECT i.film_id, sum(p.amount) AS amount FROM {_LINKED_PAYMENTS}
            WHERE p.amount IS NOT NULL GROUP BY i.film_id),
pa AS (SELECT fa.actor_id, sum(pf.amount) AS amount, count(*) AS films
       FROM (SELECT DISTINCT actor_id, film_id FROM film_actor) fa
       JOIN pf ON pf.film_id = fa.film_id GROUP BY fa.actor_id)
SELECT a.actor_id, a.first_name, a.last_name, CAST(coalesce(pa.films, 0) AS BIGINT) AS films_with_sales,
       CAST(coalesce(pa.amount, 0) AS DECIMAL(18, 2)) AS total_sales
FROM actors a LEFT JOIN pa ON pa.actor_id = a.actor_id
"""

STORE_INVENTORY_TURNOVER_SQL = f"""
WITH r AS (SELECT i.store_id, CAST(date_trunc('month', c.rental_date) AS DATE) AS month,
                  count(*) AS rentals
           FROM {_CUR} c JOIN inventory i ON c.inventory_id = i.inventory_id GROUP BY 1, 2),
n AS (SELECT store_id, count(*) AS items FROM inventory GROUP BY store_id)
SELECT r.store_id, r.month, r.rentals, n.items, CAST(r.rentals AS DOUBLE) / n.items AS rentals_per_item
FROM r JOIN n ON r.store_id = n.store_id
"""
