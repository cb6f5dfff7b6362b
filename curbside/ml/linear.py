"""Penalised linear regression of one label on one feature, fitted exactly.

With one feature, standardisation and an intercept, the ridge (L2) and
lasso (L1) fits that MLlib's ``LinearRegression`` converges to have closed
forms. With ``b`` the least-squares slope, ``sx`` and ``sy`` the population
standard deviations of feature and label, and ``reg`` the penalty:

* ridge: ``w = b / (1 + reg / sy)``
* lasso: ``w = sign(b) * max(|b| - reg / sx, 0)``

and the intercept is ``mean(label) - w * mean(feature)``. All statistics come
from one aggregate over the training rows, so fitting is a single
distributed pass with partial aggregation, whatever the row count, and the
coefficients are exact rather than the end of an iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RIDGE = "ridge"
LASSO = "lasso"


@dataclass(frozen=True)
class LinearFit:
    """A fitted one-feature linear model."""

    kind: str
    feature: str
    label: str
    reg: float
    train_rows: int
    slope: float | None
    intercept: float | None

    def transform(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the model's prediction for every row."""
        if self.slope is None:
            return df.withColumn(name, F.lit(None).cast("double"))
        value = F.lit(self.intercept) + F.lit(self.slope) * F.col(self.feature).cast("double")
        return df.withColumn(name, value.cast("double"))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """One row: ``train_rows``, ``slope``, ``intercept``."""
        return spark.createDataFrame(
            [(self.train_rows, self.slope, self.intercept)],
            "train_rows bigint, slope double, intercept double",
        )

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> str:
        """Write the model as a one-row table; with ``overwrite``, replacing an earlier copy."""
        spark.createDataFrame(
            [(self.kind, self.feature, self.label, self.reg, self.train_rows, self.slope, self.intercept)],
            _MODEL_SCHEMA,
        ).coalesce(1).write.mode("overwrite" if overwrite else "errorifexists").json(path)
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> LinearFit:
        """Read a model written by :meth:`save`."""
        row = spark.read.schema(_MODEL_SCHEMA).json(path).first()
        return LinearFit(**row.asDict())


_MODEL_SCHEMA = (
    "kind string, feature string, label string, reg double, train_rows bigint, slope double, intercept double"
)


def fit_linear(train: DataFrame, feature: str, label: str, kind: str, reg: float = 0.1) -> LinearFit:
    """Fit ridge or lasso of ``label`` on ``feature`` over ``train`` in one aggregate."""
    if kind not in (RIDGE, LASSO):
        raise ValueError(f"kind must be {RIDGE!r} or {LASSO!r}")
    x = F.col(feature).cast("double")
    y = F.col(label).cast("double")
    stats = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("b"),
        F.stddev_pop(x).alias("sx"),
        F.stddev_pop(y).alias("sy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    ).first()
    n, b, sx, sy, mx, my = stats
    if n == 0:
        raise ValueError("no training rows")
    if b is None:
        slope = 0.0
    elif kind == RIDGE:
        slope = b / (1.0 + reg / sy) if sy else 0.0
    else:
        slope = (1.0 if b > 0 else -1.0) * max(abs(b) - reg / sx, 0.0) if sx else 0.0
    intercept = my - slope * mx
    return LinearFit(kind, feature, label, float(reg), int(n), float(slope), float(intercept))


def fit_least_squares(train: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Least squares of ``label`` on several features, without an intercept.

    ``train`` must be small, such as one row per group and month: it is read by
    one task in a fixed order, so that every run gives the same coefficients.
    """
    rows = train.select(*features, F.col(label).cast("double").alias(label)).repartition(1)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    fit = LinearRegression(featuresCol="features", labelCol=label, fitIntercept=False, solver="normal")
    return Pipeline(stages=[assembler, fit]).fit(rows.sortWithinPartitions(*features, label))
