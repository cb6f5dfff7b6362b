"""Violation-code classifier: calendar and clock features plus the body type.

A frequency-ordered index of the body types (unseen types share the next
number), kept as a table, feature assembly and a multinomial logistic
regression. The fitted stages end with one that turns predicted label indexes
back into codes, so a saved and reloaded model predicts codes directly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import clock_hour
from curbside.functions.dates import calendar_parts, strict_us_date
from curbside.operators.ranking import ordered_index
from curbside.sources.models import load_pipeline, save_model

TIME_FEATURES = ("year", "month", "day", "hour")
BODY = "vehicle_body_type"
BODY_INDEX = "body_type_index"
CODE = "violation_code"
FEATURES = (*TIME_FEATURES, BODY_INDEX)


def with_features(filled: DataFrame, keep=("summons_number",)) -> DataFrame:
    """Rows with every feature present: kept columns, time features, body type and code."""
    date = strict_us_date("issue_date")
    parts = calendar_parts(date)
    rows = filled.select(
        *keep,
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        clock_hour("violation_time").alias("hour"),
        BODY,
        F.col(CODE).cast("int").alias(CODE),
    )
    return rows.na.drop(subset=[*TIME_FEATURES, BODY])


def training_rows(featured: DataFrame) -> DataFrame:
    """Rows a classifier may learn from: a known, non-negative code."""
    return featured.where(F.col(CODE).isNotNull() & (F.col(CODE) >= 0))


def category_index(counts: DataFrame, category: str, rows: str, name: str) -> DataFrame:
    """The categories numbered from 0 by falling ``rows``, ties by text, as a table.

    Categories are free text and their number may grow with the data, so they
    are ranked by a distributed sort and never gathered in one place.
    """
    ranked = ordered_index(counts.where(F.col(category).isNotNull()), [F.col(rows).desc(), F.col(category)], name)
    return ranked.select(category, F.col(name).cast("double").alias(name))


def with_category_index(df: DataFrame, index: DataFrame, category: str, name: str) -> DataFrame:
    """``df`` with the number of each row's category; unknown and null ones share the next number."""
    unseen = F.lit(float(index.count()))
    return df.join(index, category, "left").withColumn(name, F.coalesce(name, unseen))


@dataclass
class CodeClassifier:
    """A fitted classifier: its MLlib stages, the numbered body types and the training rows per code."""

    stages: PipelineModel
    body_types: DataFrame
    code_counts: dict[int, int]

    def majority_code(self) -> int:
        """The most frequent training code, ties to the smaller code."""
        return min(self.code_counts, key=lambda c: (-self.code_counts[c], c))

    def save(self, path: str, overwrite: bool = False) -> str:
        """Write the stages, the body types and the counts below ``path``; see :meth:`load`."""
        mode = "overwrite" if overwrite else "errorifexists"
        save_model(self.stages, f"{path}/stages", overwrite)
        self.body_types.write.mode(mode).parquet(f"{path}/body_types")
        counts = self.body_types.sparkSession.createDataFrame(list(self.code_counts.items()), "code int, rows bigint")
        counts.coalesce(1).write.mode(mode).parquet(f"{path}/code_counts")
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> CodeClassifier:
        """A classifier written by :meth:`save`, which predicts as the saved one did."""
        counts = {r.code: r.rows for r in spark.read.parquet(f"{path}/code_counts").collect()}
        return CodeClassifier(load_pipeline(f"{path}/stages"), spark.read.parquet(f"{path}/body_types"), counts)


def fit_classifier(train: DataFrame, max_iter: int = 10) -> CodeClassifier:
    """Fit the classifier on training rows only.

    The features are discrete (calendar day, hour, body type), so identical
    (features, code) rows are first collapsed into one row weighted by its
    count: the weighted loss and the weighted standardisation equal those of
    the repeated rows, while the regression iterates over a table bounded by
    the number of distinct combinations instead of the number of tickets.
    That table is read from the tickets once, spread over the cluster's
    cores and kept (memory, spilling to disk; lost blocks are rebuilt from
    lineage) for the iterations. Body types are numbered from its totals.
    Only the violation codes, which are the model's classes, reach the driver.
    """
    train = training_rows(train)
    weighted = train.groupBy(*TIME_FEATURES, BODY, CODE).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    parallelism = train.sparkSession.sparkContext.defaultParallelism
    weighted = weighted.repartition(parallelism).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = weighted.groupBy(CODE).agg(F.sum("weight").cast("bigint").alias("n")).collect()
        codes = {str(r[CODE]): r.n for r in sorted(totals, key=lambda r: (-r.n, str(r[CODE])))}
        if not codes:
            raise ValueError("no training rows with every feature and a non-negative code")
        body_types = category_index(weighted.groupBy(BODY).agg(F.sum("weight").alias("n")), BODY, "n", BODY_INDEX)
        labels = StringIndexerModel.from_labels(list(codes), inputCol=CODE, outputCol="label", handleInvalid="keep")
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="error")
        numbered = labels.transform(with_category_index(weighted, body_types, BODY, BODY_INDEX))
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            maxIter=max_iter,
            regParam=0.0,
            family="multinomial",
        ).fit(assembler.transform(numbered).select("features", "label", "weight").repartition(parallelism))
    finally:
        weighted.unpersist()
    to_code = IndexToString(inputCol="prediction", outputCol="predicted_code", labels=list(codes))
    return CodeClassifier(PipelineModel(stages=[assembler, lr, to_code]), body_types, {int(c): n for c, n in codes.items()})


def predict_codes(classifier: CodeClassifier, featured: DataFrame, keep=("summons_number", CODE)) -> DataFrame:
    """Kept columns and ``prediction``, the predicted violation code.

    Rows whose code was never seen in training, or is missing, are scored
    like any other. The body types join by their text; Spark sends their table to
    the tasks when it is small, and shuffles otherwise.
    """
    scored = classifier.stages.transform(with_category_index(featured, classifier.body_types, BODY, BODY_INDEX))
    return scored.select(*keep, F.col("predicted_code").cast("int").alias("prediction"))
