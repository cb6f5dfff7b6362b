"""Violation-code classifier jobs: train, save, reload, score and measure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import tickets
from curbside.functions.buckets import key_bucket
from curbside.ml.classifier import CODE, CodeClassifier, fit_classifier, predict_codes, training_rows, with_features
from curbside.operators.cleaning import fill_defaults
from curbside.operators.ranking import ordered_index
from curbside.plans import inputs
from curbside.plans.revenue import revenue_of
from curbside.session import job_output
from curbside.sources.csv import write_csv

KEY = tickets.TICKET_KEY
TRAIN_CUT = 8000


def split_featured(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Filled merged tickets, and their training and held-out rows with every feature present.

    A row trains when its ticket-number bucket (purpose ``split``, seed 42)
    is below 8000; only training rows with a non-negative code are learnt from.
    """
    filled = inputs.filled_tickets(spark, data_dir, tickets.CLEANING_DEFAULTS)
    featured = with_features(filled).withColumn("__bucket", key_bucket(KEY, "split", 42))
    train = training_rows(featured.where(F.col("__bucket") < TRAIN_CUT)).drop("__bucket")
    held_out = featured.where(F.col("__bucket") >= TRAIN_CUT).drop("__bucket")
    return filled, train, held_out


def revenue_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write precinct revenue, then train, save, reload and apply the classifier.

    Returns the held-out predictions of the reloaded model.
    """
    filled, train, held_out = split_featured(spark, data_dir)
    write_csv(revenue_of(filled), job_output(spark, data_dir, "revenue_and_classify", "precinct_revenue"), "overwrite")
    path = fit_classifier(train).save(job_output(spark, data_dir, "revenue_and_classify", "model"), overwrite=True)
    return predict_codes(CodeClassifier.load(spark, path), held_out)


def classifier_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows, the majority-code share among them, and the classifier's accuracy."""
    _, train, held_out = split_featured(spark, data_dir)
    fitted = fit_classifier(train)
    scored = predict_codes(fitted, held_out)
    majority = F.lit(fitted.majority_code())
    return scored.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg((F.col(CODE) == majority).cast("double")).alias("majority_share"),
        F.avg((F.col("prediction") == F.col(CODE)).cast("double")).alias("accuracy"),
    )


def classifier_model_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fitted and of the saved-then-reloaded classifier, side by side."""
    _, train, held_out = split_featured(spark, data_dir)
    model = fit_classifier(train)
    path = model.save(job_output(spark, data_dir, "classifier_model_reload", "model"), overwrite=True)
    reloaded = CodeClassifier.load(spark, path)
    first = predict_codes(model, held_out, keep=held_out.columns).withColumnRenamed("prediction", "__first")
    both = predict_codes(reloaded, first, keep=[KEY, "__first"])
    return both.select(KEY, F.col("__first").alias("prediction"), F.col("prediction").alias("reloaded_prediction"))


def index_body_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body types (``'unknown'`` for missing) with their tickets and frequency index."""
    merged = inputs.merged_tickets(spark, data_dir).select("vehicle_body_type")
    filled = fill_defaults(merged, {"vehicle_body_type": "unknown"})
    counts = filled.groupBy("vehicle_body_type").agg(F.count(F.lit(1)).alias("tickets"))
    ranked = ordered_index(counts, [F.col("tickets").desc(), F.col("vehicle_body_type").asc()], "body_type_index")
    return ranked.withColumn("body_type_index", F.col("body_type_index").cast("int"))


INDEX_BODY_TYPES_SQL = """
WITH t AS (
  SELECT coalesce(vehicle_body_type, 'unknown') AS vehicle_body_type FROM summons_fy2016 UNION ALL
  SELECT coalesce(vehicle_body_type, 'unknown') FROM summons_fy2017
), c AS (SELECT vehicle_body_type, CAST(count(*) AS BIGINT) AS tickets FROM t GROUP BY 1)
SELECT vehicle_body_type, tickets,
       CAST(row_number() OVER (ORDER BY tickets DESC, vehicle_body_type ASC) - 1 AS INTEGER) AS body_type_index
FROM c
"""


def score_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on all of fy2016 and score every fy2017 ticket with it.

    The model is saved and the scores are written as Parquet.
    """
    frames = inputs.extracts(spark, data_dir, ("fy2016", "fy2017"))
    featured = {n: with_features(fill_defaults(df, tickets.MODEL_INPUT_DEFAULTS)) for n, df in frames.items()}
    model = fit_classifier(featured["fy2016"])
    model.save(job_output(spark, data_dir, "score_next_year", "model"), overwrite=True)
    scores = predict_codes(model, featured["fy2017"])
    path = job_output(spark, data_dir, "score_next_year", "scores")
    scores.write.mode("overwrite").parquet(path)
    return spark.read.schema(scores.schema).parquet(path)
