"""Data quality: repeated ticket numbers, current versions, upserts and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import tickets
from curbside.functions.clock import is_clock
from curbside.functions.dates import strict_us_date
from curbside.operators.schema import conform, shared_fields
from curbside.operators.validation import QUARANTINE, STATUS, check_rules, rule_failures, status
from curbside.operators.versions import (
    duplicate_keys,
    latest_version,
    one_row_per_key,
    upsert_by_key,
    upsert_counts,
)
from curbside.plans import inputs
from curbside.session import job_output

KEY = tickets.TICKET_KEY
SOURCE = tickets.SOURCE_COLUMN


def duplicate_summons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket numbers held by two or more rows across the extracts: copies, versions, extracts."""
    rows = inputs.all_extracts(spark, data_dir)
    return duplicate_keys(rows, KEY, SOURCE, tickets.ALL_EXTRACTS)




def extract_rank(tag: Column) -> Column:
    """Position of an extract in time (a later extract ranks higher)."""
    out = None
    for name in tickets.ALL_EXTRACTS:
        out = (F if out is None else out).when(tag == name, F.lit(tickets.extract_rank(name)))
    return out


def latest_ticket_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per ticket number, the newest extract winning.

    The whole current row is written as a Parquet table, one row per number.
    """
    rows = inputs.all_extracts(spark, data_dir)
    rank = extract_rank(F.col(SOURCE))
    current = latest_version(rows, KEY, SOURCE, rank, tickets.ALL_EXTRACTS)
    current = current.withColumnRenamed("__latest", "latest_extract")
    path = job_output(spark, data_dir, "latest_ticket_version", "current")
    current.write.mode("overwrite").parquet(path)
    written = spark.read.schema(current.schema).parquet(path)
    return written.select(
        KEY, "latest_extract", "rows_in_latest", "violation_precinct", "violation_code", "issue_date", "plate_id"
    )


LATEST_TICKET_VERSION_KEYS_SQL = """
WITH t AS (
  SELECT summons_number, 2015 AS r, 'fy2015' AS s FROM summons_fy2015 UNION ALL
  SELECT summons_number, 2016, 'fy2016' FROM summons_fy2016 UNION ALL
  SELECT summons_number, 2017, 'fy2017' FROM summons_fy2017
), m AS (SELECT summons_number, max(r) AS r FROM t WHERE summons_number IS NOT NULL GROUP BY 1)
SELECT m.summons_number, any_value(t.s) AS latest_extract, CAST(count(*) AS BIGINT) AS rows_in_latest
FROM m JOIN t ON t.summons_number = m.summons_number AND t.r = m.r
GROUP BY m.summons_number
"""


def upsert_next_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fy2017 into a master table keyed by ticket number built from fy2016.

    The fy2016 master and the upserted master are written as Parquet tables
    under fixed paths, replacing earlier runs, so a rerun or a restart after
    a stop ends in the same state as one complete run. Returns the counts of
    inserted, matched and rejected keys and the master's final size.
    """
    frames = inputs.extracts(spark, data_dir, tickets.MERGED_EXTRACTS)
    fields = shared_fields(list(frames.values()))
    base = conform(frames["fy2016"], fields)
    updates = conform(frames["fy2017"], fields)
    first_path = job_output(spark, data_dir, "upsert_next_extract", "master_fy2016")
    one_row_per_key(base, KEY).write.mode("overwrite").parquet(first_path)
    master = spark.read.schema(base.schema).parquet(first_path)
    final_path = job_output(spark, data_dir, "upsert_next_extract", "master")
    upsert_by_key(master, updates, KEY).write.mode("overwrite").parquet(final_path)
    return upsert_counts(master, updates, KEY)


UPSERT_NEXT_EXTRACT_SQL = """
WITH a AS (SELECT DISTINCT summons_number AS k FROM summons_fy2016 WHERE summons_number IS NOT NULL),
     b AS (SELECT DISTINCT summons_number AS k FROM summons_fy2017 WHERE summons_number IS NOT NULL)
SELECT CAST((SELECT count(*) FROM b WHERE k NOT IN (SELECT k FROM a)) AS BIGINT) AS inserted_keys,
       CAST((SELECT count(*) FROM b WHERE k IN (SELECT k FROM a)) AS BIGINT) AS matched_keys,
       CAST((SELECT count(*) FROM summons_fy2017 WHERE summons_number IS NULL) AS BIGINT) AS rejected_rows,
       CAST((SELECT count(*) FROM (SELECT k FROM a UNION SELECT k FROM b)) AS BIGINT) AS master_keys
"""


def ticket_rules() -> dict[str, Column]:
    """Format rules every ticket must pass; each condition is true on failure."""
    code = F.col("violation_code")
    return {
        "missing_summons_number": F.col(KEY).isNull(),
        "bad_issue_date": strict_us_date("issue_date").isNull(),
        "bad_violation_time": ~F.coalesce(is_clock("violation_time"), F.lit(False)),
        "missing_violation_precinct": F.col("violation_precinct").isNull(),
        "bad_violation_code": code.isNull() | ~code.between(1, 99),
    }


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all rows of the three extracts; write clean and quarantined rows; count failures.

    One pass checks every row and writes it under ``status=clean`` or
    ``status=quarantine``, per extract; quarantined rows keep the list of
    rules they broke. The counts read only the quarantine partitions.
    """
    rules = ticket_rules()
    checked = check_rules(inputs.all_extracts(spark, data_dir), rules)
    path = job_output(spark, data_dir, "validate_and_quarantine", "checked")
    marked = checked.withColumn(STATUS, status())
    marked.write.mode("overwrite").partitionBy(STATUS, SOURCE).parquet(path)
    quarantined = spark.read.schema(marked.schema).parquet(path).where(F.col(STATUS) == QUARANTINE)
    return rule_failures(quarantined, SOURCE, list(tickets.ALL_EXTRACTS), list(rules))


VALIDATE_AND_QUARANTINE_SQL = """
WITH t AS (
  SELECT 'fy2015' AS source_extract, summons_number, issue_date, violation_time,
         CAST(violation_precinct AS BIGINT) AS violation_precinct, CAST(violation_code AS BIGINT) AS violation_code
  FROM summons_fy2015 UNION ALL
  SELECT 'fy2016', summons_number, issue_date, violation_time, violation_precinct, violation_code FROM summons_fy2016
  UNION ALL
  SELECT 'fy2017', summons_number, issue_date, violation_time, violation_precinct, violation_code FROM summons_fy2017
), f AS (
  SELECT source_extract,
    summons_number IS NULL AS missing_summons_number,
    (CASE WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND substr(issue_date, 7, 4) <> '0000'
          THEN CAST(try_strptime(issue_date, '%m/%d/%Y') AS DATE) END) IS NULL AS bad_issue_date,
    NOT coalesce(regexp_full_match(violation_time, '[0-9]{4}[AP]'), false) AS bad_violation_time,
    violation_precinct IS NULL AS missing_violation_precinct,
    violation_code IS NULL OR violation_code NOT BETWEEN 1 AND 99 AS bad_violation_code
  FROM t
)
SELECT source_extract, rule, CAST(failed_rows AS BIGINT) AS failed_rows FROM (
  SELECT source_extract,
    count(*) FILTER (WHERE missing_summons_number) AS missing_summons_number,
    count(*) FILTER (WHERE bad_issue_date) AS bad_issue_date,
    count(*) FILTER (WHERE bad_violation_time) AS bad_violation_time,
    count(*) FILTER (WHERE missing_violation_precinct) AS missing_violation_precinct,
    count(*) FILTER (WHERE bad_violation_code) AS bad_violation_code
  FROM f GROUP BY source_extract
) UNPIVOT (failed_rows FOR rule IN (missing_summons_number, bad_issue_date, bad_violation_time,
                                    missing_violation_precinct, bad_violation_code))
"""


DUPLICATE_SUMMONS_SQL = f"""
WITH a AS ({inputs.ALL_EXTRACTS_SQL}),
v AS (
  SELECT summons_number, count(*) AS versions
  FROM (SELECT DISTINCT * EXCLUDE (source_extract) FROM a WHERE summons_number IS NOT NULL) GROUP BY 1
), c AS (
  SELECT summons_number, count(*) AS copies, list_sort(list(DISTINCT source_extract)) AS extracts
  FROM a WHERE summons_number IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
)
SELECT summons_number, CAST(copies AS BIGINT) AS copies, CAST(versions AS BIGINT) AS versions, extracts
FROM c JOIN v USING (summons_number)
"""
