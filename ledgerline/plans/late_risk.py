"""Which open rentals are likely to come back late, learned from returned ones."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import ml
from ledgerline.plans.rental import current_rentals, whole_days
from ledgerline.session import side_table
from ledgerline.sources.tables import read_table

KNOWN_AT_RENTAL = ["rental_duration", "rental_rate", "replacement_cost", "length", "rating",
                   "store_id", "weekday", "hour"]


def rental_late_risk(rentals: DataFrame, inventory: DataFrame, films: DataFrame, seed: int = 40
                     ) -> tuple[DataFrame, DataFrame]:
    """Score open rentals by a logistic model of returned ones; also gives the test metrics.

    The model sees only the film, the store and the time of the rental.  Missing values count as
    absent features, and values unseen in training have no weight.  At least one rental must have
    been returned.
    """
    numbers = [F.col(c).cast("double").alias(c) for c in KNOWN_AT_RENTAL[:4]]
    late = whole_days(F.col("rental_date"), F.col("return_date")) > F.col("rental_duration")
    linked = (current_rentals(rentals)
              .join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id")
              .join(films.select("film_id", *KNOWN_AT_RENTAL[:5]), "film_id")
              .select("rental_id", "customer_id", "return_date", late.cast("double").alias("late"),
                      *numbers, "rating", F.col("store_id").cast("string").alias("store_id"),
                      F.dayofweek("rental_date").cast("string").alias("weekday"),
                      F.hour("rental_date").cast("string").alias("hour")))
    examples = ml.split_rows(linked.where("return_date IS NOT NULL"), ["rental_id"], seed)
    hasher = FeatureHasher(inputCols=KNOWN_AT_RENTAL, outputCol="features", numFeatures=1 << 12)
    model = Pipeline(stages=[hasher, LogisticRegression(labelCol="late", maxIter=20)]).fit(
        examples.where("split = 'train'"))
    metrics = ml.test_metrics(model.transform(examples.where("split = 'test'")), "late", "prediction")
    chance = vector_to_array("probability")[1]
    scored = model.transform(linked.where("return_date IS NULL")).select(
        "rental_id", "customer_id", chance.alias("late_probability"),
        (chance > 0.5).alias("likely_late"))
    return scored, metrics


def rental_late_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every open rental; the metrics are the side table ``rental_late_metrics``."""
    scored, metrics = rental_late_risk(*(read_table(spark, tables_dir, t)
                                         for t in ("rentals", "inventory", "films")))
    side_table(metrics, "rental_late_metrics")
    return scored
