"""Learned forecasts from task history, trained and scored with Spark MLlib.

Both models split history by time: they learn from the earlier intervals and are scored on the
later ones, so the held-out figures show how they would do on intervals yet to run. The feature
table is checkpointed once, so the fitting passes read it instead of recomputing the history. Features are
ones known before a task interval runs: its pipeline and task, the pipeline's declared settings,
and the calendar position of the interval.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import config
from tidewater.plans.task_history import latest_states, successful_durations, task_runs

CATEGORIES = ["pipeline_id", "task_id", "schedule", "timezone"]
NUMBERS = ["hour", "weekday", "max_active_tasks", "upstream_count", "tag_count"]
TRAIN_FRACTION = 0.8


def _pipeline_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return config.read_table(spark, tables_dir, "pipelines").select(
        "pipeline_id",
        F.coalesce("schedule", F.lit("manual")).alias("schedule"),
        "timezone",
        F.col("max_active_tasks").cast("double").alias("max_active_tasks"),
        F.size("upstream").cast("double").alias("upstream_count"),
        F.size("tags").cast("double").alias("tag_count"),
    )


def _calendar(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("hour", F.hour(time_col).cast("double")).withColumn(
        "weekday", F.dayofweek(time_col).cast("double")
    )


def time_cutoff(df: DataFrame, time_col: str, train_fraction: float = TRAIN_FRACTION):
    """The time below which ``train_fraction`` of rows fall (an approximate quantile)."""
    seconds = F.unix_micros(F.col(time_col).cast("timestamp"))
    cut = df.agg(F.percentile_approx(seconds, train_fraction, 10_000)).collect()[0][0]
    return cut


def split_by_time(df: DataFrame, time_col: str, train_fraction: float = TRAIN_FRACTION) -> tuple[DataFrame, DataFrame]:
    cut = time_cutoff(df, time_col, train_fraction)
    micros = F.unix_micros(F.col(time_col).cast("timestamp"))
    return df.filter(micros < F.lit(cut)), df.filter(micros >= F.lit(cut))


def _featurizer(categories: list[str], numbers: list[str]) -> list:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__ix", handleInvalid="keep") for c in categories]
    encoder = OneHotEncoder(
        inputCols=[f"{c}__ix" for c in categories], outputCols=[f"{c}__oh" for c in categories], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}__oh" for c in categories] + numbers, outputCol="features", handleInvalid="keep"
    )
    return [*indexers, encoder, assembler]


def failure_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished task intervals (latest state success or failed) with features and a ``failed`` label."""
    latest = latest_states(task_runs(spark, tables_dir)).filter(F.col("latest_state").isin("success", "failed"))
    labelled = latest.select(
        "pipeline_id", "task_id", "interval_start", (F.col("latest_state") == "failed").cast("double").alias("label")
    )
    return _calendar(labelled.join(_pipeline_features(spark, tables_dir), "pipeline_id", "left"), "interval_start").fillna(
        {"schedule": "unknown", "timezone": "unknown", "max_active_tasks": 0.0, "upstream_count": 0.0, "tag_count": 0.0}
    )


def fit_failure_model(train: DataFrame) -> PipelineModel:
    """Logistic regression with classes weighted to equal total weight."""
    rate = train.agg(F.avg("label")).collect()[0][0] or 0.5
    weighted = train.withColumn(
        "weight", F.when(F.col("label") == 1.0, F.lit(0.5 / max(rate, 1e-9))).otherwise(F.lit(0.5 / max(1 - rate, 1e-9)))
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01, maxIter=15)
    return Pipeline(stages=[*_featurizer(CATEGORIES, NUMBERS), model]).fit(weighted)


def task_failure_model(spark: SparkSession, tables_dir: str, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Failure probability of each held-out task interval, from a model trained on earlier ones.

    Columns: ``pipeline_id, task_id, interval_start, failed, failure_probability, predicted_failure``.
    """
    config.shared_dir(spark)
    examples = failure_examples(spark, tables_dir).checkpoint()
    train, test = split_by_time(examples, "interval_start", train_fraction)
    scored = fit_failure_model(train).transform(test)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "pipeline_id",
        "task_id",
        "interval_start",
        (F.col("label") == 1.0).alias("failed"),
        p.alias("failure_probability"),
        (F.col("prediction") == 1.0).alias("predicted_failure"),
    )


def failure_auc(predictions: DataFrame) -> float:
    """Area under the ROC curve of held-out failure probabilities."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="failure_probability", labelCol="label")
    return ev.evaluate(predictions.withColumn("label", F.col("failed").cast("double")))


DURATION_CATEGORIES = [*CATEGORIES, "queue"]
DURATION_NUMBERS = [*NUMBERS, "try_number"]
_UNKNOWN = {"schedule": "unknown", "timezone": "unknown", "queue": "unknown", **dict.fromkeys(DURATION_NUMBERS, 0.0)}


def duration_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful tries with features and ``label`` = log(1 + duration in seconds).

    Hour and weekday are those of the data interval, which are known before the try runs; its end is not.
    """
    events = task_runs(spark, tables_dir)
    known = events.select("event_id", "ts", "interval_start", "queue", F.col("try_number").cast("double").alias("try_number"))
    ok = successful_durations(events).join(known.dropDuplicates(["event_id"]), "event_id")
    shaped = ok.withColumn("label", F.log1p(F.greatest(F.col("duration_s"), F.lit(0.0))))
    declared = shaped.join(_pipeline_features(spark, tables_dir), "pipeline_id", "left")
    return _calendar(declared, "interval_start").fillna(_UNKNOWN)


def fit_duration_model(train: DataFrame) -> PipelineModel:
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0)
    return Pipeline(stages=[*_featurizer(DURATION_CATEGORIES, DURATION_NUMBERS), model]).fit(train)


def task_duration_model(spark: SparkSession, tables_dir: str, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Forecast run time of each held-out successful try from a model trained on earlier tries.

    Columns: ``event_id, pipeline_id, task_id, duration_s, predicted_s`` (the forecast is the
    geometric-mean style estimate ``exp(prediction) - 1``).
    """
    config.shared_dir(spark)
    examples = duration_examples(spark, tables_dir).checkpoint()
    train, test = split_by_time(examples, "ts", train_fraction)
    scored = fit_duration_model(train).transform(test)
    return scored.select(
        "event_id", "pipeline_id", "task_id", "duration_s", F.expm1(F.col("prediction")).alias("predicted_s")
    )


def log_rmse(predictions: DataFrame, column: str = "predicted_s") -> float:
    """Root mean squared error in log(1 + seconds) between forecasts and actual run times."""
    scored = predictions.select(
        F.log1p(F.greatest("duration_s", F.lit(0.0))).alias("label"), F.log1p(F.greatest(column, F.lit(0.0))).alias("p")
    )
    return RegressionEvaluator(predictionCol="p", labelCol="label", metricName="rmse").evaluate(scored)
