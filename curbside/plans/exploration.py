"""Exploration of the merged tickets: profile, rankings, hours, enriched rows."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import clock_hour, clock_token
from curbside.operators.profiling import WriteProfile, null_counts, table_shape
from curbside.operators.ranking import counts_by_each, rank_top
from curbside.plans import inputs
from curbside.plans.cleaning import CLOCK_HOUR_DUCKDB
from curbside.session import job_output
from curbside.sources.csv import write_csv


@dataclass
class Exploration:
    """Enriched rows and the side reports of :func:`explore_tickets`."""

    enriched: DataFrame
    shape: DataFrame
    null_counts: DataFrame
    top_violation_precincts: DataFrame
    top_issuer_precincts: DataFrame
    top_body_types: DataFrame
    hourly_counts: DataFrame


def with_clock_columns(df: DataFrame) -> DataFrame:
    """Add ``violation_time_valid`` (the clock text, ``''`` when invalid) and ``violation_hour``."""
    return df.withColumns(
        {
            "violation_time_valid": clock_token("violation_time"),
            "violation_hour": clock_hour("violation_time"),
        }
    )


RANKED = ("violation_precinct", "issuer_precinct", "vehicle_body_type")


def explore(merged: DataFrame) -> Exploration:
    """Build the enriched rows and every side report of a merged ticket table.

    The three rankings and the hourly counts come from one grouping-sets
    aggregate, so they cost one scan of the tickets together. The shape and the
    null counts are computed when used, with a scan each.
    """
    enriched = with_clock_columns(merged)
    counted = enriched.select(*RANKED, "violation_hour")
    counts = counts_by_each(counted, [*RANKED, "violation_hour"], "tickets")
    ranked = {}
    for key in RANKED:
        order = [F.col("tickets").desc(), F.col(key).asc_nulls_last()]
        ranked[key] = rank_top(counts[key], order, 10).select(F.col("rank").cast("int"), key, "tickets")
    return Exploration(
        enriched=enriched,
        shape=table_shape(merged, "merged"),
        null_counts=null_counts(merged),
        top_violation_precincts=ranked["violation_precinct"],
        top_issuer_precincts=ranked["issuer_precinct"],
        top_body_types=ranked["vehicle_body_type"],
        hourly_counts=counts["violation_hour"],
    )


def explore_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and rank the merged tickets and write every ticket with its clock columns.

    The enriched rows go to a CSV folder; the reports are written beside
    them (the shape as Parquet, as its column list is an array). The tickets are
    read twice: for the rankings, and for the write, which also counts rows and nulls.
    """
    merged = inputs.merged_tickets(spark, data_dir)
    result = explore(merged)
    base = "explore_tickets"
    profile = WriteProfile(result.enriched, merged.columns)
    write_csv(profile.watched, job_output(spark, data_dir, base, "enriched"), "overwrite")
    result = replace(result, shape=profile.shape(spark, "merged"), null_counts=profile.null_counts(spark))
    result.shape.write.mode("overwrite").parquet(job_output(spark, data_dir, base, "shape"))
    for name in ("null_counts", "top_violation_precincts", "top_issuer_precincts", "top_body_types", "hourly_counts"):
        write_csv(getattr(result, name), job_output(spark, data_dir, base, name), "overwrite")
    return result.enriched


EXPLORE_TICKETS_SQL = f"""
SELECT *,
  CASE WHEN violation_time IS NULL THEN NULL
       WHEN regexp_full_match(violation_time, '[0-9]{{4}}[AP]') THEN violation_time ELSE '' END AS violation_time_valid,
  {CLOCK_HOUR_DUCKDB.format(c="violation_time")} AS violation_hour
FROM ({inputs.MERGED_TICKETS_SQL})
"""
