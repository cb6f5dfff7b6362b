"""Cleaning jobs and the reports built on the cleaned tickets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import tickets
from curbside.functions.clock import clock_hour
from curbside.functions.dates import calendar_parts, strict_us_date
from curbside.operators.cleaning import complete_rows, fill_defaults, replace_values
from curbside.operators.counting import segment_share
from curbside.operators.ranking import counts_by_each, top_counted
from curbside.plans import inputs
from curbside.session import job_output
from curbside.sources.csv import write_csv


def replace_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration state ``'99'`` and plate type ``'999'`` become ``'unknown'``."""
    merged = inputs.merged_tickets(spark, data_dir)
    cols = [tickets.TICKET_KEY, "registration_state", "plate_type"]
    return replace_values(merged.select(*cols), tickets.SENTINELS)


REPLACE_SENTINELS_SQL = """
WITH t AS (
  SELECT summons_number, registration_state, plate_type FROM summons_fy2016 UNION ALL
  SELECT summons_number, registration_state, plate_type FROM summons_fy2017
)
SELECT summons_number,
       CASE WHEN registration_state = '99' THEN 'unknown' ELSE registration_state END AS registration_state,
       CASE WHEN plate_type = '999' THEN 'unknown' ELSE plate_type END AS plate_type
FROM t
"""


def fill_defaults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged tickets with nulls filled by the project's defaults; precincts become text."""
    return fill_defaults(inputs.merged_tickets(spark, data_dir), tickets.MODEL_INPUT_DEFAULTS)


def complete_core_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seventeen core columns of merged tickets that have all of them."""
    return complete_rows(inputs.merged_tickets(spark, data_dir), tickets.CORE_COLUMNS)


COMPLETE_CORE_ROWS_SQL = """
WITH t AS (
  SELECT summons_number, plate_id, registration_state, plate_type, issue_date, vehicle_expiration_date,
         violation_time, violation_code, violation_description, violation_precinct, issuer_precinct,
         issuing_agency, street_name, vehicle_make, vehicle_body_type, violation_post_code, feet_from_curb
  FROM summons_fy2016
  UNION ALL
  SELECT summons_number, plate_id, registration_state, plate_type, issue_date, vehicle_expiration_date,
         violation_time, violation_code, violation_description, violation_precinct, issuer_precinct,
         issuing_agency, street_name, vehicle_make, vehicle_body_type, violation_post_code, feet_from_curb
  FROM summons_fy2017
)
SELECT * FROM t
WHERE summons_number IS NOT NULL AND plate_id IS NOT NULL AND registration_state IS NOT NULL
  AND plate_type IS NOT NULL AND issue_date IS NOT NULL AND vehicle_expiration_date IS NOT NULL
  AND violation_time IS NOT NULL AND violation_code IS NOT NULL AND violation_description IS NOT NULL
  AND violation_precinct IS NOT NULL AND issuer_precinct IS NOT NULL AND issuing_agency IS NOT NULL
  AND street_name IS NOT NULL AND vehicle_make IS NOT NULL AND vehicle_body_type IS NOT NULL
  AND violation_post_code IS NOT NULL AND feet_from_curb IS NOT NULL
"""


def parse_issue_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct issue-date text of the three extracts, its strict parse and its rows.

    Rows are counted per text first; the parse then runs once per distinct
    text instead of once per row.
    """
    rows = inputs.tagged_extracts(spark, data_dir, tickets.ALL_EXTRACTS, ["issue_date"])
    per_text = rows.groupBy(F.col("issue_date").alias("issue_date_text")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_text.select(
        "issue_date_text", strict_us_date("issue_date_text").alias("issue_date"), "rows"
    )


# Strict MM/dd/yyyy in DuckDB: the regex keeps out one-digit parts, which
# strptime would accept.
STRICT_DATE_DUCKDB = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND substr({c}, 7, 4) <> '0000' "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)

PARSE_ISSUE_DATES_SQL = f"""
WITH t AS (
  SELECT issue_date FROM summons_fy2015 UNION ALL
  SELECT issue_date FROM summons_fy2016 UNION ALL
  SELECT issue_date FROM summons_fy2017
)
SELECT issue_date AS issue_date_text,
       {STRICT_DATE_DUCKDB.format(c="issue_date")} AS issue_date,
       CAST(count(*) AS BIGINT) AS rows
FROM t GROUP BY issue_date
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day of the parsed issue date, and the clock hour, per merged ticket."""
    merged = inputs.merged_tickets(spark, data_dir)
    date = strict_us_date("issue_date")
    parts = calendar_parts(date)
    return merged.select(
        tickets.TICKET_KEY,
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        clock_hour("violation_time").alias("hour"),
    )


# Clock hour in DuckDB.
CLOCK_HOUR_DUCKDB = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}[AP]') "
    "THEN CAST(CAST(substr({c}, 1, 2) AS INTEGER) % 12 + CASE WHEN substr({c}, 5, 1) = 'P' THEN 12 ELSE 0 END "
    "AS INTEGER) END"
)

CALENDAR_FEATURES_SQL = f"""
WITH t AS (
  SELECT summons_number, issue_date, violation_time FROM summons_fy2016 UNION ALL
  SELECT summons_number, issue_date, violation_time FROM summons_fy2017
), p AS (
  SELECT summons_number, {STRICT_DATE_DUCKDB.format(c="issue_date")} AS d,
         {CLOCK_HOUR_DUCKDB.format(c="violation_time")} AS hour
  FROM t
)
SELECT summons_number, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, hour
FROM p
"""


@dataclass
class CleanReport:
    """The cleaned tickets and the reports computed from them."""

    cleaned: DataFrame
    dropped_columns: list[str]
    top_streets: DataFrame
    luxury_share: DataFrame
    top_violations: DataFrame
    top_agencies: DataFrame


def luxury_share_of(cleaned: DataFrame, by=()) -> DataFrame:
    """Share of non-null post codes on rows of a luxury make."""
    return segment_share(
        cleaned,
        "vehicle_make",
        tickets.LUXURY_MAKES,
        "violation_post_code",
        by=by,
        member_name="luxury_post_codes",
        all_name="all_post_codes",
        share_name="luxury_share",
    )


def luxury_share_of_makes(makes: DataFrame) -> DataFrame:
    """:func:`luxury_share_of` from a table of ``post_codes`` per make."""
    luxury = F.when(F.col("vehicle_make").isin(*tickets.LUXURY_MAKES), F.col("post_codes"))
    sums = makes.agg(
        F.coalesce(F.sum(luxury), F.lit(0)).alias("luxury_post_codes"),
        F.coalesce(F.sum("post_codes"), F.lit(0)).alias("all_post_codes"),
    )
    return sums.withColumn("luxury_share", F.try_divide("luxury_post_codes", "all_post_codes").cast("double"))


def clean_and_report_all(spark: SparkSession, data_dir: str) -> CleanReport:
    """Clean the merged tickets and build the four reports; the reports are written as CSV.

    The three rankings and the luxury share come from one grouping-sets aggregate over
    the cleaned rows, after one scan that finds the sparse columns.
    """
    cleaned, dropped = inputs.cleaned_tickets(spark, data_dir)
    ranking = ["street_name", "violation_description", "issuing_agency"]
    counts = counts_by_each(
        cleaned, [*ranking, "vehicle_make"], "__n", tickets.TICKET_KEY, {"post_codes": F.count("violation_post_code")}
    )
    ranked = {key: top_counted(counts[key], key, 10, "__n") for key in ranking}
    report = CleanReport(
        cleaned=cleaned,
        dropped_columns=dropped,
        top_streets=ranked["street_name"].withColumnRenamed("__n", "num_fines"),
        luxury_share=luxury_share_of_makes(counts["vehicle_make"]),
        top_violations=ranked["violation_description"].withColumnRenamed("__n", "ticket_count"),
        top_agencies=ranked["issuing_agency"].where(F.col("rank") <= 5).withColumnRenamed("__n", "ticket_count"),
    )
    base = ("clean_and_report",)
    dropped_df = spark.createDataFrame([(c,) for c in dropped], "column_name string")
    write_csv(dropped_df, job_output(spark, data_dir, *base, "dropped_columns"), "overwrite")
    for name in ("top_streets", "luxury_share", "top_violations", "top_agencies"):
        write_csv(getattr(report, name), job_output(spark, data_dir, *base, name), "overwrite")
    return report


def clean_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned tickets: dates parsed, sentinels replaced, sparse columns dropped, nulls filled."""
    return clean_and_report_all(spark, data_dir).cleaned


FILL_DEFAULTS_SQL = f"""
SELECT * REPLACE (
  coalesce(summons_number, 0) AS summons_number,
  coalesce(vehicle_make, 'unknown') AS vehicle_make,
  coalesce(plate_id, '-1') AS plate_id,
  coalesce(CAST(violation_precinct AS VARCHAR), 'unknown') AS violation_precinct,
  coalesce(CAST(issuer_precinct AS VARCHAR), 'unknown') AS issuer_precinct,
  coalesce(issuing_agency, 'unknown') AS issuing_agency,
  coalesce(violation_code, -1) AS violation_code,
  coalesce(violation_time, '00:00') AS violation_time,
  coalesce(feet_from_curb, -1) AS feet_from_curb,
  coalesce(street_name, 'unknown') AS street_name,
  coalesce(plate_type, 'unknown') AS plate_type,
  coalesce(vehicle_body_type, 'unknown') AS vehicle_body_type,
  coalesce(registration_state, 'unknown') AS registration_state)
FROM ({inputs.MERGED_TICKETS_SQL})
"""

CLEAN_AND_REPORT_SQL = f"""
SELECT * EXCLUDE (time_first_observed, unregistered_vehicle) REPLACE (
  {STRICT_DATE_DUCKDB.format(c="issue_date")} AS issue_date,
  {STRICT_DATE_DUCKDB.format(c="vehicle_expiration_date")} AS vehicle_expiration_date,
  coalesce(summons_number, 0) AS summons_number,
  coalesce(vehicle_make, 'unknown') AS vehicle_make,
  coalesce(plate_id, '-1') AS plate_id,
  coalesce(CAST(violation_precinct AS VARCHAR), 'unknown') AS violation_precinct,
  coalesce(CAST(issuer_precinct AS VARCHAR), 'unknown') AS issuer_precinct,
  coalesce(issuing_agency, 'unknown') AS issuing_agency,
  coalesce(violation_code, -1) AS violation_code,
  coalesce(violation_time, '00:00') AS violation_time,
  coalesce(feet_from_curb, -1) AS feet_from_curb,
  coalesce(street_name, 'unknown') AS street_name,
  coalesce(CASE WHEN plate_type = '999' THEN 'unknown' ELSE plate_type END, 'unknown') AS plate_type,
  coalesce(violation_description, 'unknown') AS violation_description,
  coalesce(vehicle_body_type, 'unknown') AS vehicle_body_type,
  coalesce(CASE WHEN registration_state = '99' THEN 'unknown' ELSE registration_state END, 'unknown')
    AS registration_state)
FROM ({inputs.MERGED_TICKETS_SQL})
"""
