from __future__ import annotations

from ledgerline.plans import ml as M
from tests.conftest import assert_same


def test_index_labels_matches_sql(spark, sf001):
    assert_same(M.ml_index_labels_job(spark, sf001), sf001, M.ML_INDEX_LABELS_SQL)


def test_index_ties_alphabetical(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "t string")
    got = {r["label"]: (r["count"], r["index"]) for r in M.label_index(df, "t").collect()}
    assert got == {"c": (2, 0.0), "a": (1, 1.0), "b": (1, 2.0)}


def test_forest_learns_separable_data(spark):
    # made-up separable vectors: the label is the sign of the first coordinate
    rows = [(i, [float(i % 2) * 2 - 1, 0.5], i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    result = M.embedding_forest(df)
    assert result.accuracy > 0.95 and 0 <= result.weighted_f1 <= 1
    preds = result.test_predictions.select("vec_id", "label", "predicted").collect()
    assert preds and all(p.predicted in {"0", "1"} for p in preds)


def test_embedding_job_scores_test_rows(spark, sf001):
    got = M.embedding_label_forest_job(spark, sf001)
    rows = got.collect()
    assert rows and set(got.columns) == {"vec_id", "label", "predicted"}
    labels = {r.label for r in rows}
    assert all(isinstance(r.predicted, str) for r in rows)
    assert len({r.vec_id for r in rows}) == len(rows) and labels


def test_predict_next_one_row_per_province(spark, sf001):
    from ledgerline.plans.lottery import assemble_draws
    draws = assemble_draws(spark.read.parquet(f"{sf001}/prize_rows.parquet"))
    result, preds = M.predict_next(draws)
    rows = preds.collect()
    provinces = {r.province_code for r in M.draw_examples(draws).collect()}
    assert {r.province_code for r in rows} == provinces
    labels = set(result.labels)
    assert all(r.predicted in labels for r in rows)
    assert 0 <= result.accuracy <= 1 and 0 <= result.weighted_f1 <= 1


def test_rows_with_unseen_labels_are_scored(spark):
    # made-up labels: each row has its own, so the test split holds only unseen ones
    rows = [(i, [float(i), 1.0], i) for i in range(60)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    result = M.embedding_forest(df)
    split = M.split_rows(df, ["vec_id"]).filter("split = 'test'")
    assert result.test_predictions.count() == split.count() > 0
    assert result.accuracy == 0 and result.weighted_f1 == 0


def test_forest_metrics_are_published(spark, sf0001):
    M.embedding_label_forest_job(spark, sf0001)
    metrics = spark.table("embedding_label_forest_metrics").collect()
    assert len(metrics) == 1 and 0 <= metrics[0].accuracy <= 1
