"""Model laws: classifier accuracy and reload, exact linear fits, tree bounds."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from curbside.ml.classifier import category_index, with_category_index
from curbside.ml.linear import LASSO, RIDGE, fit_linear
from curbside.operators.sampling import keyed_split
from curbside.plans import classifier


def test_body_type_index_order_and_unseen_values(spark):
    counts = spark.createDataFrame([("a", 1), ("z", 2), ("b", 1), (None, 1)], "body string, n long")
    apply = spark.createDataFrame([("z",), ("a",), ("b",), ("q",), (None,)], "body string")
    index = category_index(counts, "body", "n", "place")
    got = {r.body: r.place for r in with_category_index(apply, index, "body", "place").collect()}
    assert got == {"z": 0.0, "a": 1.0, "b": 2.0, "q": 3.0, None: 3.0}


@pytest.fixture(scope="module")
def noisy(spark, data_root):
    """Per customer: order count and total price in thousands, a noisy linear relation."""
    orders = spark.read.parquet(f"{data_root}/sf0.01/orders.parquet")
    return orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("x"), (F.sum("o_totalprice") / 1000).alias("y")
    )


@pytest.mark.parametrize("kind, alpha, reg", [(RIDGE, 0.0, 0.1), (LASSO, 1.0, 0.1), (RIDGE, 0.0, 500.0)])
def test_closed_form_equals_mllib(noisy, kind, alpha, reg):
    train, _ = keyed_split(noisy, "o_custkey")
    ours = fit_linear(train, "x", "y", kind, reg)
    assembled = VectorAssembler(inputCols=["x"], outputCol="features").transform(train)
    mllib = LinearRegression(
        featuresCol="features", labelCol="y", regParam=reg, elasticNetParam=alpha, maxIter=200, tol=1e-12
    ).fit(assembled)
    assert ours.slope == pytest.approx(mllib.coefficients[0], rel=1e-6)
    assert ours.intercept == pytest.approx(mllib.intercept, rel=1e-6, abs=1e-6)


def test_classifier_laws(spark, odd_dir):
    measured = classifier.classifier_holdout_accuracy(spark, odd_dir).first()
    assert measured.held_out_rows > 0
    assert measured.accuracy >= measured.majority_share - 0.01
    _, train, _ = classifier.split_featured(spark, odd_dir)
    codes = {r.violation_code for r in train.select("violation_code").distinct().collect()}
    predicted = classifier.revenue_and_classify(spark, odd_dir)
    assert {r.prediction for r in predicted.select("prediction").distinct().collect()} <= codes
    assert predicted.count() == measured.held_out_rows


def test_classifier_reload_predicts_the_same(spark, odd_dir):
    rows = classifier.classifier_model_reload(spark, odd_dir).collect()
    assert rows and all(r.prediction == r.reloaded_prediction for r in rows)


def test_score_next_year_laws(spark, small_dir):
    from curbside.ml.classifier import training_rows, with_features
    from curbside.operators.cleaning import fill_defaults
    from curbside.tickets import MODEL_INPUT_DEFAULTS

    scores = classifier.score_next_year(spark, small_dir)
    fy2016 = spark.read.parquet(f"{small_dir}/summons_fy2016.parquet")
    train = training_rows(with_features(fill_defaults(fy2016, MODEL_INPUT_DEFAULTS)))
    counts = {r.violation_code: r["count"] for r in train.groupBy("violation_code").count().collect()}
    top = min(counts, key=lambda c: (-counts[c], c))
    rows = scores.collect()
    assert {r.prediction for r in rows} <= set(counts)
    accuracy = sum(r.prediction == r.violation_code for r in rows) / len(rows)
    share = sum(r.violation_code == top for r in rows) / len(rows)
    assert accuracy >= share - 0.02


def test_weighted_distinct_rows_fit_like_the_repeated_rows(spark):
    from pyspark.ml.classification import LogisticRegression

    # Made-up discrete features with many repeated rows, three classes.
    base = spark.range(0, 3000).select(
        (F.col("id") % 4).cast("double").alias("a"),
        (F.col("id") % 7).cast("double").alias("b"),
        (((F.col("id") % 4) + (F.col("id") % 3)) % 3).cast("double").alias("label"),
    )
    repeated = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(base)
    weighted = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        base.groupBy("a", "b", "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    settings = dict(maxIter=200, tol=1e-10, regParam=0.0, family="multinomial")
    plain = LogisticRegression(**settings).fit(repeated)
    folded = LogisticRegression(weightCol="weight", **settings).fit(weighted)
    assert plain.coefficientMatrix.toArray() == pytest.approx(folded.coefficientMatrix.toArray(), abs=1e-4)
    assert plain.interceptVector.toArray() == pytest.approx(folded.interceptVector.toArray(), abs=1e-4)


def test_negative_codes_never_train(spark):
    from curbside.ml.classifier import fit_classifier, predict_codes

    # Made-up tickets: -1 stands for a missing code and is the commonest value.
    rows = []
    for i in range(60):
        rows.append((i, 2016, 1 + i % 12, 1 + i % 28, i % 24, "SUBN" if i % 2 else "VAN", -1))
    for i in range(40):
        rows.append((100 + i, 2016, 1 + i % 12, 1 + i % 28, i % 24, "SUBN", 21 if i % 4 else 38))
    df = spark.createDataFrame(
        rows, "summons_number bigint, year int, month int, day int, hour int, vehicle_body_type string, violation_code int"
    )
    fitted = fit_classifier(df)
    assert set(fitted.code_counts) == {21, 38}
    assert fitted.majority_code() == 21
    predicted = {r.prediction for r in predict_codes(fitted, df).collect()}
    assert predicted <= {21, 38}
