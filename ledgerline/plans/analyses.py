"""Analyses from the example jobs: population change, census parts,
institutions by postcode, facilities, invoices, shipments, opening hours,
order summaries, top-rated books, word counts and interval midpoints.

Each function takes DataFrames in the shape its source feed has and
returns a DataFrame; readers for those feeds live in ``ledgerline.sources``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.hours import open_in_week, weekly_ranges
from ledgerline.operators.ranking import top_k
from ledgerline.session import job_folder, reused
from ledgerline.sources.files import write_csv

# --- population -------------------------------------------------------------------


def population_change(
    df: DataFrame, geo: str, first: str, last: str, exclude: DataFrame | Sequence[str]
) -> DataFrame:
    """Change between two yearly columns, aggregate rows removed, largest place first.

    ``evolution`` is ``round((last - first) * 1e6)``, half away from zero,
    computed in decimal so it is exact for values given in exact millions.
    ``exclude`` lists aggregate rows by name, as values or as a one-column table.
    """
    if isinstance(exclude, DataFrame):
        names = exclude.select(F.col(exclude.columns[0]).alias(geo)).distinct()
        kept = df.filter(F.col(geo).isNotNull()).join(names, geo, "left_anti")
    else:
        kept = df.filter(F.col(geo).isNotNull() & ~F.col(geo).isin(*exclude))
    dec = T.DecimalType(38, 12)
    change = (F.col(last).cast(dec) - F.col(first).cast(dec)) * F.lit(1000000)
    return kept.select(
        F.col(geo).alias("geo"),
        F.col(first).cast("double").alias(first),
        F.col(last).cast("double").alias(last),
        F.round(change, 0).cast("bigint").alias("evolution"),
    ).orderBy(F.col(last).desc_nulls_last(), "geo")


def population_decline(changes: DataFrame, first: str, last: str, k: int = 10) -> DataFrame:
    """The ``k`` places with the most negative evolution, ties by name."""
    falling = changes.filter(F.col("evolution") < 0)
    ranked = top_k(falling, [F.col("evolution").asc(), F.col("geo").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "geo", first, last, "evolution")


def population_threshold(
    changes: DataFrame, first: str, threshold: float = 1.0, k: int = 5
) -> DataFrame:
    """The ``k`` smallest places below ``threshold`` in the first year, and at or above it."""
    known = changes.filter(F.col(first).isNotNull())
    order = [F.col(first).asc(), F.col("geo").asc()]
    below = top_k(known.filter(F.col(first) < threshold), order, k).withColumn("side", F.lit("below"))
    above = top_k(known.filter(F.col(first) >= threshold), order, k).withColumn("side", F.lit("above"))
    return below.unionByName(above).select("side", F.col("rank").cast("int"), "geo", first)


# --- census and institutions ------------------------------------------------------


def census_growth(census: DataFrame) -> DataFrame:
    """Split county labels and ids; estimate error and growth per county.

    ``label`` is 'County, State'; ``id`` packs the state id (thousands) and
    the county id (remainder).
    """
    label = F.col("label")
    has_comma = F.instr(label, ",") > 0
    return census.select(
        F.col("id").cast("bigint").alias("id"),
        F.expr("id div 1000").cast("bigint").alias("state_id"),
        (F.col("id") % 1000).cast("bigint").alias("county_id"),
        F.substring_index(label, ",", 1).alias("county"),
        F.when(has_comma, F.trim(F.expr("substr(label, instr(label, ',') + 1)"))).alias("state"),
        (F.col("est2010") - F.col("real2010")).cast("bigint").alias("diff"),
        (F.col("est2017") - F.col("real2010")).cast("bigint").alias("growth"),
    )


def address_postcode(address: Column) -> Column:
    """The address's last space-separated token, up to any '-' (ZIP+4 to ZIP)."""
    return F.substring_index(F.substring_index(address, " ", -1), "-", 1)


def institution_population(
    institutions: DataFrame, postcodes: DataFrame, census: DataFrame, kind: str = "Institution",
    spread: int = 16,
) -> DataFrame:
    """County and county population for each institution, through its postcode.

    One row per institution and county: a postcode in several counties gives
    several rows, repeated postcode rows give one.  If the census lists a county
    more than once, its largest population counts; a county missing from it keeps
    a null population.

    Postcodes are few, and one can hold most institutions.  Each postcode's
    institutions are therefore dealt to ``spread`` tasks, and its counties are
    sent to all of them.
    """
    inst = institutions.filter(F.col("kind") == kind).select(
        "id", address_postcode(F.col("address")).alias("postcode")
    )
    zips = postcodes.select(F.col("zip").cast("string").alias("postcode"), "county").distinct()
    people = census.groupBy("county").agg(F.max("population").alias("population"))
    places = zips.join(people, "county", "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    share = F.pmod(F.xxhash64("id"), F.lit(spread)).cast("int")
    return (
        inst.withColumn("_share", share).join(places, ["postcode", "_share"])
        .select("id", "postcode", F.col("county").cast("bigint"), F.col("population").cast("bigint"))
    )


# --- facilities -------------------------------------------------------------------

FACILITY_COLUMNS = [
    "id", "dataset_id", "name", "address1", "address2", "city", "state", "zip", "tel",
    "county", "type", "date_start", "date_end", "geox", "geoy",
]


# Declared layout of the flat facility feed; codes stay text so leading zeros survive.
FLAT_FACILITY_SCHEMA = (
    "OBJECTID int, HSISID string, NAME string, ADDRESS1 string, ADDRESS2 string, CITY string, STATE string, "
    "POSTALCODE string, PHONENUMBER string, FACILITYTYPE string, RESTAURANTOPENDATE date, "
    "X double, Y double"
)

# Declared layout of the nested facility feed.
NESTED_FACILITY_SCHEMA = (
    "datasetid string, fields struct<id string, premise_name string, premise_address1 string, "
    "premise_address2 string, premise_city string, premise_state string, premise_zip string, "
    "premise_phone string, opening_date string, closing_date string, type_description string, "
    "geolocation array<double>>"
)


def _facility_types(df: DataFrame) -> DataFrame:
    casts = {
        "date_start": "date", "date_end": "date", "geox": "double", "geoy": "double",
    }
    return df.select(*[F.col(c).cast(casts.get(c, "string")).alias(c) for c in FACILITY_COLUMNS])


def facility_normalize_flat(flat: DataFrame, county: str) -> DataFrame:
    """A flat facility feed in the common 15-column layout."""
    out = flat.select(
        F.concat(F.col("STATE"), F.lit(f"_{county}_"), F.col("HSISID")).alias("id"),
        F.col("HSISID").alias("dataset_id"),
        F.col("NAME").alias("name"),
        F.col("ADDRESS1").alias("address1"),
        F.col("ADDRESS2").alias("address2"),
        F.col("CITY").alias("city"),
        F.col("STATE").alias("state"),
        F.col("POSTALCODE").alias("zip"),
        F.col("PHONENUMBER").alias("tel"),
        F.lit(county).alias("county"),
        F.col("FACILITYTYPE").alias("type"),
        F.col("RESTAURANTOPENDATE").alias("date_start"),
        F.lit(None).cast("date").alias("date_end"),
        F.col("X").alias("geox"),
        F.col("Y").alias("geoy"),
    )
    return _facility_types(out)


def _struct_field(df: DataFrame, struct: str, field: str, missing_type: str = "string") -> Column:
    """A nested field, or a typed null when the feed's schema does not carry it.

    Inferred JSON schemas leave out fields that are null in every document.
    """
    dtype = df.schema[struct].dataType
    if isinstance(dtype, T.StructType) and field in dtype.fieldNames():
        return F.col(struct).getField(field)
    return F.lit(None).cast(missing_type)


def facility_normalize_nested(nested: DataFrame, county: str) -> DataFrame:
    """A nested facility feed in the same layout; the type is the second ' - ' token."""

    def field(name: str, missing_type: str = "string") -> Column:
        return _struct_field(nested, "fields", name, missing_type)

    out = nested.select(
        F.concat(field("premise_state"), F.lit(f"_{county}_"), field("id")).alias("id"),
        field("id").alias("dataset_id"),
        field("premise_name").alias("name"),
        field("premise_address1").alias("address1"),
        field("premise_address2").alias("address2"),
        field("premise_city").alias("city"),
        field("premise_state").alias("state"),
        field("premise_zip").alias("zip"),
        field("premise_phone").alias("tel"),
        F.lit(county).alias("county"),
        F.get(F.split(field("type_description"), " - "), 1).alias("type"),
        field("opening_date").alias("date_start"),
        field("closing_date").alias("date_end"),
        F.get(field("geolocation", "array<double>"), 0).alias("geox"),
        F.get(field("geolocation", "array<double>"), 1).alias("geoy"),
    )
    return _facility_types(out)


def facility_unify(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Stack both normalised feeds by column name, without de-duplication."""
    return flat.unionByName(nested)


# --- invoices and shipments -------------------------------------------------------

# Declared layout of the invoice documents.
INVOICE_SCHEMA = (
    "invoice_id bigint, accountId string, totalPaymentDue struct<price double, priceCurrency string>, "
    "referencesOrder array<struct<orderedItem struct<`@type` string, description string, name string>>>"
)


def invoice_amounts(invoices: DataFrame, id_col: str = "invoice_id") -> DataFrame:
    """The invoice id and every field of its amount-due structure as columns."""
    return invoices.select(id_col, "totalPaymentDue.*")


def invoice_items(invoices: DataFrame, item_type: str = "Service") -> DataFrame:
    """One row per ordered item of ``item_type`` that has a description."""
    items = invoices.select("accountId", F.explode("referencesOrder").alias("ref"))
    item = F.col("ref.orderedItem")
    return items.select(
        "accountId",
        item.getField("@type").alias("type"),
        item.getField("description").alias("description"),
        item.getField("name").alias("name"),
    ).filter((F.col("type") == item_type) & F.col("description").isNotNull())


def shipment_lines(shipments: DataFrame) -> DataFrame:
    """One row per book line of each shipment document."""
    return shipments.select(
        F.col("customer.name").alias("customer_name"),
        F.col("customer.city").alias("customer_city"),
        F.col("customer.country").alias("customer_country"),
        F.col("supplier.name").alias("supplier_name"),
        F.inline("books"),
    ).select(
        "customer_name", "customer_city", "customer_country", "supplier_name",
        "title", F.col("qty").cast("int").alias("qty"),
    )


def shipment_counts(shipments: DataFrame) -> DataFrame:
    """Book lines and shipment documents, counted separately in one pass."""
    return shipments.agg(
        F.coalesce(F.sum(F.size("books")), F.lit(0)).cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("shipments"),
    )


def export_shipment_lines(shipments: DataFrame, path: str) -> dict[str, int]:
    """Write the flattened book lines as headed CSV (replacing earlier output).

    Returns the side report: book lines and shipment documents, counted
    separately in one aggregate.
    """
    with reused(shipments) as shipments:  # read twice, made once
        write_csv(shipment_lines(shipments), path)
        counts = shipment_counts(shipments).first()
    return {"lines": counts["lines"], "shipments": counts["shipments"]}


# --- opening hours ----------------------------------------------------------------

WEEKDAY_COLUMNS = [
    "Opening_Hours_Monday", "Opening_Hours_Tuesday", "Opening_Hours_Wednesday",
    "Opening_Hours_Thursday", "Opening_Hours_Friday", "Opening_Hours_Saturday",
]


def opening_hours_check(
    places: DataFrame, instants: DataFrame, key: str, instant: str = "instant", grid: int = 16,
) -> DataFrame:
    """Whether each place is open at each instant.

    Each place's week is parsed once into seven ranges, so the per-pair work
    is a lookup and two comparisons.  The output has one row per place and
    instant.  Both sides are spread over a grid of ``grid`` by ``grid``
    buckets, and each bucket pairs one slice of the places with one slice of
    the instants; raise ``grid`` for larger tables.
    """
    week = [F.col(c) for c in WEEKDAY_COLUMNS] + [F.lit("Closed")]
    lines = F.explode(F.sequence(F.lit(0), F.lit(grid - 1)))
    left = places.select(key, weekly_ranges(week).alias("_week")).withColumn(
        "_row", F.pmod(F.xxhash64(key), F.lit(grid)).cast("int")).withColumn("_col", lines)
    right = instants.select(
        instant, F.pmod(F.xxhash64(instant), F.lit(grid)).cast("int").alias("_col")
    ).withColumn("_row", lines)
    pairs = left.join(right, ["_row", "_col"])
    ts = F.col(instant)
    return pairs.select(key, ts.alias("instant"), open_in_week(F.col("_week"), ts).alias("is_open"))


# --- orders, books, words, intervals ----------------------------------------------


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Total quantity, total revenue and mean revenue per name and state."""
    return orders.groupBy("firstName", "lastName", "state").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("revenue").alias("avg_revenue"),
    )


def customer_order_summary_sql(spark: SparkSession, orders: DataFrame, view: str = "orders_feed") -> DataFrame:
    """The same summary written in SQL over a temporary view."""
    orders.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT firstName, lastName, state, CAST(sum(quantity) AS BIGINT) AS total_quantity, "
        f"sum(revenue) AS total_revenue, avg(revenue) AS avg_revenue "
        f"FROM {view} GROUP BY firstName, lastName, state"
    )


def top_rated_counts(books: DataFrame, mode: str = "plain", min_rating: int = 5) -> DataFrame:
    """Counts of top-rated books by author and by year.

    ``mode`` 'cached' keeps the filtered books in memory for both counts;
    'written' keeps them in the shared checkpoint folder.  Both write the
    counts and then release the books.  All modes give the same rows.
    """
    spark = books.sparkSession
    top = books.filter(F.col("rating") >= min_rating).select("author", "year")
    if mode == "plain":
        return _author_and_year_counts(top)
    folder = job_folder(spark, "top_rated_counts")
    with reused(top, mode) as top:
        _author_and_year_counts(top).write.parquet(folder)
    return spark.read.schema("dimension string, value string, count bigint").parquet(folder)


def _author_and_year_counts(top: DataFrame) -> DataFrame:
    by_author = top.groupBy(F.col("author").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    by_year = top.groupBy(F.col("year").cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return by_author.select(F.lit("author").alias("dimension"), "value", "count").unionByName(
        by_year.select(F.lit("year").alias("dimension"), "value", "count")
    )


def word_frequency(lines: DataFrame, letters: str = "a-z", col: str = "value") -> DataFrame:
    """Word counts over text split on single spaces (and on line breaks).

    Each token is lower-cased and its word is the longest prefix of
    ``letters``; tokens without one give no word.  One regular expression
    over the lower-cased text finds exactly those prefixes (a letter run that
    starts the text or follows a space or line break), so no row is made for
    tokens that are not words, and multi-line texts count like their lines.
    """
    pattern = f"(?:^|[ \\r\\n])([{letters}]+)"
    words = lines.select(
        F.explode(F.regexp_extract_all(F.lower(F.col(col)), F.lit(pattern), 1)).alias("word")
    )
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(freq: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word."""
    return top_k(freq, [F.col("count").desc(), F.col("word").asc()], k)


def lines_of(texts: DataFrame, col: str = "text") -> DataFrame:
    """Every line of every text (split at \\n, \\r\\n or \\r); null text gives none."""
    return texts.filter(F.col(col).isNotNull()).select(
        F.explode(F.split(F.col(col), r"\r\n|\r|\n", -1)).alias("value")
    )


def replicate(df: DataFrame, times: int) -> DataFrame:
    """``times + 1`` copies of every row, generated per row in one scan."""
    copies = F.explode(F.sequence(F.lit(0), F.lit(times)))
    return df.select("*", copies.alias("_copy")).drop("_copy")


def interval_midpoint(limits: DataFrame, times: int = 60, mode: str = "normal") -> DataFrame:
    """Replicate confidence limits, rename them lcl/ucl, and add midpoint and copies.

    Mode 'noob' stops after renaming; 'normal' adds avg, lcl2 and ucl2;
    'full' adds them and then drops them again.
    """
    # Columns are derived once per input row, then the rows are replicated.
    df = limits.withColumnsRenamed({"Lower Confidence Limit": "lcl", "Upper Confidence Limit": "ucl"})
    if mode != "noob":
        df = df.withColumns({
            "avg": (F.col("lcl") + F.col("ucl")) / 2,
            "lcl2": F.col("lcl"),
            "ucl2": F.col("ucl"),
        })
        if mode == "full":
            df = df.drop("avg", "ucl2", "lcl2")
    return replicate(df, times)
