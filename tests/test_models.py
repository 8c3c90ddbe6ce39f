import os

from pyspark.sql import functions as F

from tidewater.plans import models as M


def test_failure_model_beats_chance_on_later_intervals(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    preds = M.task_failure_model(spark, tables)
    assert preds.columns == ["pipeline_id", "task_id", "interval_start", "failed", "failure_probability", "predicted_failure"]
    bounds = preds.agg(F.min("failure_probability"), F.max("failure_probability")).collect()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert M.failure_auc(preds) > 0.5
    train, test = M.split_by_time(M.failure_examples(spark, tables), "interval_start")
    assert train.agg(F.max("interval_start")).collect()[0][0] <= test.agg(F.min("interval_start")).collect()[0][0]


def test_duration_model_beats_the_mean(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    preds = M.task_duration_model(spark, tables)
    train, _ = M.split_by_time(M.duration_examples(spark, tables), "ts")
    mean = train.agg(F.avg("label")).collect()[0][0]
    baseline = preds.withColumn("flat", F.expm1(F.lit(mean)))
    assert M.log_rmse(preds) < M.log_rmse(baseline, "flat")


def test_duration_features_are_known_before_the_try(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/odd"
    examples = M.duration_examples(spark, tables)
    wrong = examples.where(F.col("hour") != F.coalesce(F.hour("interval_start"), F.lit(0)))
    assert examples.count() > 0 and wrong.count() == 0
    assert examples.dropna(subset=[*M.DURATION_CATEGORIES, *M.DURATION_NUMBERS]).count() == examples.count()
