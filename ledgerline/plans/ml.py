"""Classification with MLlib: index labels, assemble features, fit a random
forest, evaluate on a held-out split and decode predictions to label text.

Splits are decided by a hash of each row's key, so they are repeatable and
independent of partitioning.  A forest's labels go to the driver, as MLlib's
indexer needs them there; ``label_index`` numbers any number of labels in tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.sampling import hash_split_label
from ledgerline.operators.keys import assign_consecutive_ids
from ledgerline.plans.lottery import assemble_draws, draw_vector, lag_features
from ledgerline.session import side_table
from ledgerline.sources.tables import read_table


@dataclass
class ForestResult:
    model: PipelineModel  # indexer, forest and decoder
    test_predictions: DataFrame
    accuracy: float
    weighted_f1: float

    @property
    def labels(self) -> list[str]:
        return list(self.model.stages[0].labelsArray[0])

    def predict(self, rows: DataFrame) -> DataFrame:
        """Score rows that carry only features; adds the decoded 'predicted' label."""
        return PipelineModel(stages=self.model.stages[1:]).transform(rows)


def label_index(df: DataFrame, label: str) -> DataFrame:
    """Each distinct label with its row count and frequency index (ties by label)."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("count"))
    ranked = counts.withColumn("_rarity", -F.col("count"))
    numbered = assign_consecutive_ids(ranked, F.lit(-1), ["_rarity", "label"], "_index")
    return numbered.select("label", "count", F.col("_index").cast("double").alias("index"))


def split_rows(df: DataFrame, keys: list[str], seed: int = 40, weights=(0.8, 0.2)) -> DataFrame:
    """Add a 'split' column ('train' or 'test') fixed by the key hash and seed."""
    return df.withColumn("split", hash_split_label(keys, list(weights), ["train", "test"], seed))


def fit_forest(
    examples: DataFrame, label: str, features: str, keys: list[str], seed: int = 40
) -> ForestResult:
    """Fit indexer + forest + decoder on the train split and score the test split.

    The split examples are kept in memory (spilling to disk) while the indexer,
    the forest and the two metrics read them; the returned predictions
    recompute from lineage when used later.
    """
    split = split_rows(examples, keys, seed).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    indexer = StringIndexer(inputCol=label, outputCol="label_index",
                            stringOrderType="frequencyDesc")
    forest = RandomForestClassifier(featuresCol=features, labelCol="label_index")
    pipeline = Pipeline(stages=[indexer, forest])
    fitted = pipeline.fit(train)
    labels = fitted.stages[0].labelsArray[0]
    decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=list(labels))
    model = PipelineModel(stages=[*fitted.stages, decode])
    # Test rows are scored from their features alone, so a label that the
    # training split lacks costs accuracy instead of dropping the row.
    scored = PipelineModel(stages=model.stages[1:]).transform(test)
    metrics = test_metrics(scored, label).first()
    split.unpersist()
    return ForestResult(model, scored, metrics["accuracy"], metrics["weighted_f1"])


def test_metrics(scored: DataFrame, label: str, predicted: str = "predicted") -> DataFrame:
    """Row count, accuracy and weighted F1; a label that is never predicted has F1 0."""
    right = F.count_if(F.col(label) == F.col(predicted))
    actual = scored.groupBy(F.col(label).alias("l")).agg(
        F.count(F.lit(1)).alias("n"), right.alias("hits"))
    guessed = scored.groupBy(F.col(predicted).alias("l")).agg(F.count(F.lit(1)).alias("p"))
    f1 = 2 * F.col("hits") / (F.col("n") + F.coalesce("p", F.lit(0)))
    return actual.join(guessed, "l", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("test_rows"),
        F.coalesce(F.sum("hits") / F.sum("n"), F.lit(0.0)).alias("accuracy"),
        F.coalesce(F.sum(F.col("n") * f1) / F.sum("n"), F.lit(0.0)).alias("weighted_f1"))


def report_metrics(spark: SparkSession, result: ForestResult, name: str) -> None:
    """Publish the test metrics as the side table ``name``."""
    row = [(result.accuracy, result.weighted_f1)]
    side_table(spark.createDataFrame(row, "accuracy double, weighted_f1 double"), name)


def embedding_forest(embeddings: DataFrame, seed: int = 40) -> ForestResult:
    """Random forest on embedding vectors with the label as text."""
    rows = embeddings.filter(F.col("embedding").isNotNull() & F.col("label").isNotNull()).select(
        "vec_id",
        F.col("label").cast("string").alias("label"),
        array_to_vector(F.transform("embedding", lambda x: x.cast("double"))).alias("features"),
    )
    return fit_forest(rows, "label", "features", ["vec_id"], seed)


def assemble_lags(df: DataFrame, out: str = "features") -> DataFrame:
    """Concatenate the lag1 and lag2 vectors into one feature vector."""
    vectors = df.withColumns({"_lag1": array_to_vector("lag1"), "_lag2": array_to_vector("lag2")})
    assembler = VectorAssembler(inputCols=["_lag1", "_lag2"], outputCol=out)
    return assembler.transform(vectors).drop("_lag1", "_lag2")


def draw_examples(draws: DataFrame, tier_position: int = 0) -> DataFrame:
    """Lagged draws as examples: features lag1 ++ lag2, label the code at a position."""
    lagged = lag_features(draws).withColumn("label", F.get("codes", tier_position))
    return assemble_lags(lagged).select("province_code", "draw_date", "label", "features")


def predict_next(draws: DataFrame, seed: int = 40) -> tuple[ForestResult, DataFrame]:
    """Fit on lagged draws, then predict each province's next label from its last two vectors."""
    examples = draw_examples(draws)
    result = fit_forest(examples, "label", "features", ["province_code", "draw_date"], seed)
    provinces = examples.select("province_code").distinct()
    latest = (
        assemble_vectors(draws)
        .join(provinces, "province_code", "left_semi")
        .withColumn(
            "_r",
            F.row_number().over(Window.partitionBy("province_code").orderBy(F.col("draw_date").desc())),
        )
        .filter(F.col("_r") <= 2)
        .groupBy("province_code")
        .agg(
            F.max_by("vector", F.when(F.col("_r") == 1, 1).otherwise(0)).alias("lag1"),
            F.max_by("vector", F.when(F.col("_r") == 2, 1).otherwise(0)).alias("lag2"),
            F.count(F.lit(1)).alias("_n"),
        )
        .filter(F.col("_n") == 2)
    )
    latest = assemble_lags(latest).select("province_code", "features")
    predictions = result.predict(latest).select("province_code", "predicted")
    return result, predictions


def assemble_vectors(draws: DataFrame) -> DataFrame:
    """Draws that have a vector (18 plain-digit codes)."""
    return draws.select(
        "province_code", "draw_date", draw_vector(F.col("numbers"), F.col("n_codes")).alias("vector")
    ).filter(F.col("vector").isNotNull())


def embedding_label_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = embedding_forest(read_table(spark, tables_dir, "embeddings"))
    report_metrics(spark, result, "embedding_label_forest_metrics")
    return result.test_predictions.select("vec_id", "label", "predicted")


def draw_predict_next_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    result, predictions = predict_next(
        assemble_draws(read_table(spark, tables_dir, "prize_rows")))
    report_metrics(spark, result, "draw_predict_next_metrics")
    return predictions


def ml_index_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_index(read_table(spark, tables_dir, "events"), "event_type")


ML_INDEX_LABELS_SQL = """
SELECT event_type AS label, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, event_type) - 1 AS DOUBLE) AS index
FROM events WHERE event_type IS NOT NULL GROUP BY event_type
"""
