"""Approximate answers at bounded cost: distinct plates, plate quantiles, heavy-hitter streets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import tickets
from curbside.operators.sketches import approx_distinct_by, approx_quantiles, heavy_hitters
from curbside.plans import inputs

PLATE_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_plates_by_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an estimate of distinct plates per violation precinct (raw number; null a group).

    HyperLogLog++ at 1% relative standard error keeps every estimate well
    inside 5% of the exact count.
    """
    merged = inputs.merged_tickets(spark, data_dir).select("violation_precinct", "plate_id")
    return approx_distinct_by(merged, "violation_precinct", "plate_id", rsd=0.01).withColumnRenamed(
        "estimated_distinct", "estimated_distinct_plates"
    )


APPROX_DISTINCT_PLATES_BY_PRECINCT_EXACT_SQL = """
WITH t AS (
  SELECT violation_precinct, plate_id FROM summons_fy2016 UNION ALL
  SELECT violation_precinct, plate_id FROM summons_fy2017
)
SELECT violation_precinct, CAST(count(*) AS BIGINT) AS tickets,
       CAST(count(DISTINCT plate_id) AS DOUBLE) AS estimated_distinct_plates
FROM t GROUP BY 1
"""


def approx_plate_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of tickets per plate over all three years.

    Plates are counted with one aggregate (the placeholder plate, over 1% of
    rows, is combined map-side); the quantile summary has a rank error of at
    most 1/10000 of the plate count.
    """
    rows = inputs.tagged_extracts(spark, data_dir, tickets.ALL_EXTRACTS, ["plate_id"])
    per_plate = rows.where(F.col("plate_id").isNotNull()).groupBy("plate_id").agg(
        F.count(F.lit(1)).alias("tickets_per_plate")
    )
    return approx_quantiles(per_plate, "tickets_per_plate", PLATE_QUANTILES, accuracy=10000)


def approx_top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streets with at least 1% of merged tickets, with approximate counts, in bounded memory."""
    streets = inputs.merged_tickets(spark, data_dir).select("street_name")
    return heavy_hitters(streets, "street_name", support=0.01).withColumnRenamed(
        "estimated_count", "estimated_tickets"
    )


APPROX_TOP_STREETS_EXACT_SQL = """
WITH t AS (
  SELECT street_name FROM summons_fy2016 UNION ALL SELECT street_name FROM summons_fy2017
)
SELECT street_name, CAST(count(*) AS DOUBLE) AS exact_tickets, (SELECT count(*) FROM t) AS n
FROM t WHERE street_name IS NOT NULL GROUP BY 1
"""
