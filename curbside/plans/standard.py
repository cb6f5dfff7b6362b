"""One typed ticket table for all extracts, and the summary reports count from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import tickets
from curbside.functions.clock import clock_hour
from curbside.functions.dates import any_date, strict_us_date
from curbside.functions.text import fold_spacing_and_case
from curbside.operators.cleaning import replace_values
from curbside.plans import inputs
from curbside.plans.cleaning import CLOCK_HOUR_DUCKDB, STRICT_DATE_DUCKDB
from curbside.session import job_output

DATES = ("vehicle_expiration_date", "date_first_observed")
NUMBERS = ("violation_code", "violation_precinct", "issuer_precinct")
TEXTS = (
    "plate_id", "registration_state", "plate_type", "vehicle_body_type", "vehicle_make", "vehicle_color",
    "issuing_agency", "street_name",
)


def standardize_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tickets with real dates, clock hours and text folded by case and spacing.

    Every date form of the extracts is read; unreal dates become null. Unknown
    state and plate codes become ``'unknown'``. The table is written, replacing
    earlier output, and returned as read back.
    """
    typed = inputs.all_extracts(spark, data_dir).select(
        tickets.SOURCE_COLUMN,
        tickets.TICKET_KEY,
        any_date("issue_date").alias("issue_date"),
        clock_hour("violation_time").alias("violation_hour"),
        *[any_date(c).alias(c) for c in DATES],
        *NUMBERS,
        *[fold_spacing_and_case(c).alias(c) for c in TEXTS],
    )
    typed = replace_values(typed, tickets.SENTINELS)
    path = job_output(spark, data_dir, "standardize_tickets", "tickets")
    typed.write.mode("overwrite").parquet(path)
    return spark.read.schema(typed.schema).parquet(path)


SUMMARY_KEYS = ("issue_month", "violation_hour", "violation_precinct", "violation_code", "issuing_agency")
SUMMARY_SCHEMA = (
    "issue_month date, violation_hour int, violation_precinct bigint, violation_code bigint, "
    f"issuing_agency string, tickets bigint, {tickets.SOURCE_COLUMN} string"
)


def load_summary(extract: DataFrame, name: str, path: str) -> None:
    """Count one extract's tickets and replace its figures in the summary at ``path``.

    Each extract has a partition folder of its own, so a load neither reads nor
    touches the others, and repeating a stopped load completes it.
    """
    counts = (
        extract.select(
            F.trunc(strict_us_date("issue_date"), "month").alias("issue_month"),
            clock_hour("violation_time").alias("violation_hour"),
            F.col("violation_precinct").cast("bigint").alias("violation_precinct"),
            F.col("violation_code").cast("bigint").alias("violation_code"),
            "issuing_agency",
        )
        .groupBy(*SUMMARY_KEYS)
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    counts.write.mode("overwrite").parquet(f"{path}/{tickets.SOURCE_COLUMN}={name}")


def refresh_ticket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per extract, month, hour, precinct, code and agency, loaded extract by extract.

    The three extracts are loaded in turn, then fy2016 once more, as when a
    corrected delivery arrives.
    """
    path = job_output(spark, data_dir, "refresh_ticket_summary", "summary")
    frames = inputs.extracts(spark, data_dir)
    for name in (*tickets.ALL_EXTRACTS, "fy2016"):
        load_summary(frames[name], name, path)
    summary = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    return summary.select(tickets.SOURCE_COLUMN, *SUMMARY_KEYS, "tickets")


_COLUMNS = "issue_date, violation_time, violation_precinct, violation_code, issuing_agency"

REFRESH_TICKET_SUMMARY_SQL = f"""
WITH t AS (
  SELECT 'fy2015' AS source_extract, {_COLUMNS} FROM summons_fy2015 UNION ALL
  SELECT 'fy2016', {_COLUMNS} FROM summons_fy2016 UNION ALL
  SELECT 'fy2017', {_COLUMNS} FROM summons_fy2017
)
SELECT source_extract, CAST(date_trunc('month', {STRICT_DATE_DUCKDB.format(c="issue_date")}) AS DATE) AS issue_month,
       {CLOCK_HOUR_DUCKDB.format(c="violation_time")} AS violation_hour,
       violation_precinct, violation_code, issuing_agency, CAST(count(*) AS BIGINT) AS tickets
FROM t GROUP BY ALL
"""


def _date_sql(column: str) -> str:
    text = f"split_part(trim(CAST({column} AS VARCHAR)), ' ', 1)"
    return f"""CASE
    WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND {text} NOT LIKE '%/0000'
      THEN CAST(try_strptime({text}, '%m/%d/%Y') AS DATE)
    WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} NOT LIKE '0000%'
      THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match({text}, '[0-9]{{8}}') AND {text} NOT LIKE '0000%'
      THEN CAST(try_strptime({text}, '%Y%m%d') AS DATE) END AS {column}"""


def _text_sql(column: str) -> str:
    folded = f"nullif(upper(trim(regexp_replace({column}, '[\\s\\x0b\\x{{85}}\\p{{Z}}]+', ' ', 'g'))), '')"
    for code, word in tickets.SENTINELS.get(column, {}).items():
        folded = f"CASE WHEN {folded} = '{code}' THEN '{word}' ELSE {folded} END"
    return f"{folded} AS {column}"


STANDARDIZE_TICKETS_SQL = f"""
SELECT source_extract, summons_number, {_date_sql("issue_date")},
       {CLOCK_HOUR_DUCKDB.format(c="violation_time")} AS violation_hour,
       {", ".join(_date_sql(c) for c in DATES)}, {", ".join(NUMBERS)}, {", ".join(_text_sql(c) for c in TEXTS)}
FROM ({inputs.ALL_EXTRACTS_SQL})
"""
