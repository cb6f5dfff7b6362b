"""Revenue along real time: monthly forecasts, and days on which a precinct's level changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside import tickets
from curbside.ml.linear import fit_least_squares
from curbside.ml.metrics import regression_metrics
from curbside.operators.series import filled_series, level_shifts
from curbside.plans.cleaning import STRICT_DATE_DUCKDB
from curbside.plans.time_patterns import tickets_in_period
from curbside.session import checkpointed, job_output
from curbside.sources.csv import write_csv
from curbside.sources.models import save_model

PRECINCT = "violation_precinct"
FIRST_DAY = tickets.fiscal_year(tickets.ALL_EXTRACTS[0])[0]
LAST_DAY = tickets.fiscal_year(tickets.ALL_EXTRACTS[-1])[1]
LEARNED_FROM, FORECAST_FROM = (tickets.fiscal_year(name)[0] for name in tickets.ALL_EXTRACTS[1:])
FEATURES = ["year_mean", "quarter_mean", "last_month", "year_mean_at_city_level"]


def precinct_counts(spark: SparkSession, data_dir: str, unit: str) -> DataFrame:
    """Tickets dated in their extract's fiscal year, per precinct and ``unit`` of time (day, month)."""
    dated = tickets_in_period(spark, data_dir, PRECINCT).where(F.col(PRECINCT).isNotNull())
    time = F.trunc("date", unit) if unit != "day" else F.col("date")
    return dated.groupBy(F.col(PRECINCT).cast("bigint").alias(PRECINCT), time.alias(unit)).agg(
        F.count(F.lit(1)).alias("tickets")
    )


def with_lagged_features(monthly: DataFrame) -> DataFrame:
    """``monthly`` revenue per precinct with what was known before each month.

    Features are the precinct's mean over the last twelve and the last three
    months, its last month, and the twelve-month mean brought to the level that the whole city
    had in the last three. None looks at the month itself or a later one. The
    table has one row per precinct and month, whatever the number of tickets.
    """
    history = Window.partitionBy(PRECINCT).orderBy("month")
    year, quarter = history.rowsBetween(-12, -1), history.rowsBetween(-3, -1)
    city = monthly.withColumn("city", F.sum("actual_revenue").over(Window.partitionBy("month")))
    level = F.try_divide(F.avg("city").over(quarter), F.avg("city").over(year))
    year_mean, quarter_mean = (F.avg("actual_revenue").over(w) for w in (year, quarter))
    last_month = F.lag("actual_revenue").over(history).cast("double")
    features = (year_mean, quarter_mean, last_month, year_mean * F.coalesce(level, F.lit(1.0)))
    return city.withColumns(dict(zip(FEATURES, features, strict=True))).drop("city")


def monthly_forecasts(monthly: DataFrame, learned_from: dt.date, forecast_from: dt.date):
    """(fitted model, forecasts) of ``monthly`` revenue (precinct, month, ``actual_revenue``).

    The model learns from the months from ``learned_from`` up to
    ``forecast_from`` and predicts each later month from the ones before it.
    Beside it stands ``baseline_revenue``, the precinct's mean over the months learned
    from. Precincts without revenue before ``forecast_from`` are left out; if
    none is left there is no model.
    """
    learned = (F.col("month") >= F.lit(learned_from)) & (F.col("month") < F.lit(forecast_from))
    precinct = Window.partitionBy(PRECINCT)
    known = checkpointed(
        with_lagged_features(monthly)
        .withColumn("baseline_revenue", F.avg(F.when(learned, F.col("actual_revenue"))).over(precinct))
        .withColumn("earlier", F.sum(F.when(F.col("month") < F.lit(forecast_from), F.col("actual_revenue"))).over(precinct))
        .where("earlier > 0").drop("earlier")
    )
    later = known.where(F.col("month") >= F.lit(forecast_from))
    if known.isEmpty():
        return None, later.withColumn("prediction", F.lit(None).cast("double"))
    model = fit_least_squares(known.where(learned), FEATURES, "actual_revenue")
    return model, model.transform(later).withColumn("prediction", F.greatest("prediction", F.lit(0.0)))


def forecast_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each precinct and month of fy2017, forecast from earlier months only.

    The model is learned from fy2016 and saved; forecasts and their errors, next to
    those of the precincts' fy2016 means, are written as CSV folders.
    """
    counts = precinct_counts(spark, data_dir, "month")
    series = filled_series(counts, PRECINCT, "month", "tickets", FIRST_DAY, LAST_DAY, "1 month")
    monthly = series.select(PRECINCT, F.explode(F.arrays_zip("month", "tickets")).alias("m")).select(
        PRECINCT, F.col("m.month").alias("month"), (F.col("m.tickets") * tickets.FLAT_FINE).alias("actual_revenue")
    )
    model, forecasts = monthly_forecasts(monthly, LEARNED_FROM, FORECAST_FROM)
    output = [job_output(spark, data_dir, "forecast_monthly_revenue", part) for part in ("model", "predictions", "metrics")]
    if model is not None:
        save_model(model, output[0], overwrite=True)
    result = forecasts.select(
        PRECINCT, "month", "actual_revenue", "baseline_revenue", F.col("prediction").alias("predicted_revenue")
    )
    write_csv(result, output[1], "overwrite")
    errors = [
        regression_metrics(result, "actual_revenue", f"{kind}_revenue").select(F.lit(kind).alias("forecast"), "*")
        for kind in ("predicted", "baseline")
    ]
    write_csv(errors[0].unionByName(errors[1]), output[2], "overwrite")
    return result


# What the forecasts are held against; the predictions themselves come from the model.
ACTUAL_AND_BASELINE_SQL = f"""
WITH t AS (
  SELECT violation_precinct AS p, {STRICT_DATE_DUCKDB.format(c="issue_date")} AS d, DATE '2014-07-01' AS s FROM summons_fy2015
  UNION ALL SELECT violation_precinct, {STRICT_DATE_DUCKDB.format(c="issue_date")}, DATE '2015-07-01' FROM summons_fy2016
  UNION ALL SELECT violation_precinct, {STRICT_DATE_DUCKDB.format(c="issue_date")}, DATE '2016-07-01' FROM summons_fy2017
), n AS (
  SELECT CAST(p AS BIGINT) AS p, CAST(date_trunc('month', d) AS DATE) AS m, count(*) AS n
  FROM t WHERE p IS NOT NULL AND d >= s AND d < s + INTERVAL 1 YEAR GROUP BY 1, 2
), b AS (
  SELECT p, coalesce(sum(n) FILTER (WHERE m >= DATE '2015-07-01'), 0) * 50 / 12.0 AS baseline
  FROM n WHERE m < DATE '2016-07-01' GROUP BY p
), months AS (SELECT CAST(DATE '2016-07-01' + to_months(CAST(range AS INTEGER)) AS DATE) AS m FROM range(12))
SELECT b.p AS violation_precinct, months.m AS month, CAST(50 * coalesce(n.n, 0) AS BIGINT) AS actual_revenue,
       CAST(b.baseline AS DOUBLE) AS baseline_revenue
FROM b CROSS JOIN months LEFT JOIN n ON n.p = b.p AND n.m = months.m
"""


def precinct_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a precinct's daily tickets jumped or fell for good, with the means around them."""
    counts = precinct_counts(spark, data_dir, "day")
    series = filled_series(counts, PRECINCT, "day", "tickets", FIRST_DAY, LAST_DAY)
    return level_shifts(series, PRECINCT, "day", "tickets").withColumnsRenamed(
        {"before": "daily_before", "after": "daily_after"}
    )
