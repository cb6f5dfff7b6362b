"""Tickets each plate will get next quarter, from its history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import tickets
from curbside.plans.cleaning import STRICT_DATE_DUCKDB
from curbside.plans.time_patterns import tickets_in_period
from curbside.session import checkpointed, job_output
from curbside.sources.csv import write_csv

PLATE = "plate_id"
FIRST_DAY = tickets.fiscal_year(tickets.ALL_EXTRACTS[0])[0]
QUARTERS = 4 * len(tickets.ALL_EXTRACTS)
LEVELS = ["last_level", "year_level"]


def plate_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """(plate, ``counts``): tickets per quarter, the first being that in which the extracts begin."""
    dated = tickets_in_period(spark, data_dir, PLATE).where(F.col(PLATE).isNotNull())
    begin = FIRST_DAY.year * 4 + (FIRST_DAY.month + 2) // 3
    quarter = F.year("date") * 4 + F.quarter("date") - begin
    return dated.groupBy(PLATE).agg(F.array(*[F.count_if(quarter == i) for i in range(QUARTERS)]).alias("counts"))


def _seen_before(quarter: int) -> list[Column]:
    """What is known of a plate when ``quarter`` begins, and its ``next`` tickets, those of that quarter."""
    counts = [F.col("counts")[i] for i in range(quarter + 1)]
    last, year, ever = counts[-2], sum(counts[-5:-1], F.lit(0)), sum(counts[:-1], F.lit(0))
    return [
        counts[-1].alias("next"),
        last.alias("last"),
        F.greatest(year, F.lit(1)).alias("year"),
        ever.alias("ever"),
        F.floor(F.log2(last + 1)).cast("int").alias(LEVELS[0]),
        F.floor(F.log2(year + 1)).cast("int").alias(LEVELS[1]),
    ]


def usual_changes(histories: DataFrame, target: int) -> DataFrame:
    """The model: ``change``, the usual share of a year's quarterly mean that follows, per level of earlier tickets.

    It is the median over all plates and quarters before ``target``, weighted by the
    mean, which makes the absolute error of the forecasts least. Levels double, so
    the table stays small whatever the number of plates or tickets.
    """
    examples = histories.select(F.inline(F.array(*[F.struct(*_seen_before(q)) for q in range(4, target)]))).where("ever > 0")
    change = F.col("next") * 4 / F.col("year")
    return examples.groupBy(*LEVELS).agg(F.percentile(change, F.lit(0.5), F.col("year")).alias("change"))


def next_quarter(histories: DataFrame, model: DataFrame, target: int) -> DataFrame:
    """Forecasts for quarter ``target`` of plates seen before; at levels never met, the last quarter's tickets."""
    known = histories.select(PLATE, *_seen_before(target)).where("ever > 0").join(F.broadcast(model), LEVELS, "left")
    return known.select(
        PLATE,
        F.col("next").alias("actual_tickets"),
        F.col("last").alias("baseline_tickets"),
        F.coalesce(F.col("change") * F.col("year") / 4, F.col("last").cast("double")).alias("predicted_tickets"),
    )


def forecast_plate_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per plate in the last quarter of the extracts, forecast from the quarters before.

    The model is saved as a table; the mean absolute errors of the forecast and
    of repeating the last quarter are written as a CSV folder.
    """
    histories = checkpointed(plate_histories(spark, data_dir))
    target = QUARTERS - 1
    path = job_output(spark, data_dir, "forecast_plate_tickets", "model")
    model = usual_changes(histories, target)
    model.write.mode("overwrite").parquet(path)
    result = next_quarter(histories, spark.read.schema(model.schema).parquet(path), target)
    errors = [
        F.avg(F.abs(F.col(f"{kind}_tickets") - F.col("actual_tickets"))).alias(f"{kind}_error") for kind in ("predicted", "baseline")
    ]
    write_csv(result.agg(*errors), job_output(spark, data_dir, "forecast_plate_tickets", "metrics"), "overwrite")
    return result


# What the forecasts are held against; the predictions themselves come from the model.
PLATE_QUARTERS_SQL = f"""
WITH t AS (
  SELECT plate_id, {STRICT_DATE_DUCKDB.format(c="issue_date")} AS d, DATE '2014-07-01' AS s FROM summons_fy2015
  UNION ALL SELECT plate_id, {STRICT_DATE_DUCKDB.format(c="issue_date")}, DATE '2015-07-01' FROM summons_fy2016
  UNION ALL SELECT plate_id, {STRICT_DATE_DUCKDB.format(c="issue_date")}, DATE '2016-07-01' FROM summons_fy2017
)
SELECT plate_id, count(*) FILTER (WHERE d >= DATE '2017-04-01') AS actual_tickets,
       count(*) FILTER (WHERE d >= DATE '2017-01-01' AND d < DATE '2017-04-01') AS baseline_tickets
FROM t WHERE plate_id IS NOT NULL AND d >= s AND d < s + INTERVAL 1 YEAR
GROUP BY plate_id HAVING min(d) < DATE '2017-04-01'
"""
