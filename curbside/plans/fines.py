"""Revenue by the schedule of fines instead of a flat amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside import tickets
from curbside.functions.dates import strict_us_date
from curbside.plans import inputs
from curbside.plans.cleaning import STRICT_DATE_DUCKDB
from curbside.session import checkpointed, job_output
from curbside.sources.csv import write_csv


def fine_periods(fines: DataFrame) -> DataFrame:
    """(code, valid_from, valid_until, fine): the fine in force per code and period.

    The highest ``fine_id`` wins where several entries start on one day, and a
    period ends where the code's next one starts (null: still in force).
    Entries without a code, start date or amount are ignored.
    """
    entries = fines.dropna(subset=["violation_code", "valid_from", "fine_amount"])
    latest = entries.groupBy(F.col("violation_code").alias("code"), "valid_from").agg(
        F.max(F.struct("fine_id", "fine_amount"))["fine_amount"].alias("fine")
    )
    following = F.lead("valid_from").over(Window.partitionBy("code").orderBy("valid_from"))
    return latest.withColumn("valid_until", following)


def scheduled_fine_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract and violation precinct: tickets, their scheduled fines, and the flat estimate.

    A ticket brings the fine in force for its code on its issue date; tickets
    without one are counted as unpriced and listed per violation code in a CSV
    report. Tickets are counted per precinct, code and day before they meet
    the schedule, so a common code joins as few rows.
    """
    columns = ["violation_precinct", "violation_code", "issue_date"]
    rows = inputs.tagged_extracts(spark, data_dir, tickets.ALL_EXTRACTS, columns)
    counted = rows.groupBy(
        tickets.SOURCE_COLUMN, "violation_precinct", "violation_code", strict_us_date("issue_date").alias("day")
    ).agg(F.count(F.lit(1)).alias("n"))
    periods = fine_periods(spark.read.parquet(f"{data_dir.rstrip('/')}/fines.parquet"))
    in_force = (
        (F.col("violation_code") == F.col("code"))
        & (F.col("day") >= F.col("valid_from"))
        & (F.col("valid_until").isNull() | (F.col("day") < F.col("valid_until")))
    )
    priced = checkpointed(
        counted.join(periods, in_force, "left")
        .groupBy(tickets.SOURCE_COLUMN, "violation_precinct", "violation_code")
        .agg(
            F.sum("n").alias("tickets"),
            F.sum(F.when(F.col("fine").isNull(), F.col("n")).otherwise(0)).alias("unpriced_tickets"),
            F.coalesce(F.sum(F.col("n") * F.col("fine")), F.lit(0)).cast("bigint").alias("revenue"),
        )
    )
    unpriced = priced.groupBy("violation_code").agg(F.sum("unpriced_tickets").alias("unpriced_tickets"))
    write_csv(
        unpriced.where("unpriced_tickets > 0"), job_output(spark, data_dir, "scheduled_fine_revenue", "unpriced_codes"), "overwrite"
    )
    return priced.groupBy(tickets.SOURCE_COLUMN, "violation_precinct").agg(
        F.sum("tickets").alias("tickets"),
        F.sum("unpriced_tickets").alias("unpriced_tickets"),
        F.sum("revenue").alias("revenue"),
        (F.sum("tickets") * tickets.FLAT_FINE).cast("bigint").alias("estimated_revenue"),
    )


SCHEDULED_FINE_REVENUE_SQL = f"""
WITH t AS (
  SELECT 'fy2015' AS source_extract, violation_precinct, violation_code, issue_date FROM summons_fy2015 UNION ALL
  SELECT 'fy2016', violation_precinct, violation_code, issue_date FROM summons_fy2016 UNION ALL
  SELECT 'fy2017', violation_precinct, violation_code, issue_date FROM summons_fy2017
), c AS (
  SELECT source_extract, violation_precinct, violation_code, {STRICT_DATE_DUCKDB.format(c="issue_date")} AS day, count(*) AS n
  FROM t GROUP BY ALL
), p AS (
  SELECT c.*, (SELECT f.fine_amount FROM fines f
               WHERE f.violation_code = c.violation_code AND f.valid_from <= c.day AND f.fine_amount IS NOT NULL
               ORDER BY f.valid_from DESC, f.fine_id DESC LIMIT 1) AS fine
  FROM c
)
SELECT source_extract, violation_precinct, CAST(sum(n) AS BIGINT) AS tickets,
       CAST(coalesce(sum(n) FILTER (WHERE fine IS NULL), 0) AS BIGINT) AS unpriced_tickets,
       CAST(coalesce(sum(n * fine), 0) AS BIGINT) AS revenue, CAST(50 * sum(n) AS BIGINT) AS estimated_revenue
FROM p GROUP BY 1, 2
"""
