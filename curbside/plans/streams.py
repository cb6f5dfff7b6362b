"""Streaming jobs run over the extract folder until every file present is processed.

Each job keeps its checkpoint and tables under a folder named after the
input folder, so running a job again on the same input resumes from its
checkpoint (finding nothing new) and ends with the same tables, while a
different input gets its own state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside import tickets
from curbside.functions.clock import clock_hour
from curbside.functions.dates import strict_us_date
from curbside.operators.validation import BROKEN, QUARANTINE, STATUS, rule_failures
from curbside.plans.cleaning import STRICT_DATE_DUCKDB
from curbside.plans.quality import ticket_rules
from curbside.plans.time_patterns import CLOCK_HOUR_DUCKDB
from curbside.session import job_output
from curbside.streaming.jobs import start_daily_counts, start_merge, start_running_counts, start_selection, start_validation
from curbside.streaming.landing import file_reader, landed, read_batches
from curbside.streaming.sprees import sprees_so_far, start_sprees

ALL_SCHEMA = tickets.all_extracts_schema()
TAGGED_SCHEMA = tickets.all_extracts_schema(tagged=True)


# Layout version of the streaming jobs' tables and checkpoints; a change of
# layout starts new state instead of resuming an incompatible checkpoint.
STATE_LAYOUT = "v5"


def state_dir(spark: SparkSession, job: str, data_dir: str, *parts: str) -> str:
    """Folder of one job's checkpoint and tables for one input folder."""
    return job_output(spark, data_dir, job, STATE_LAYOUT, *parts)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_merge_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append extract files as they arrive to a merged ticket table; returns the table."""
    job = "stream_merge_extracts"
    table = state_dir(spark, job, data_dir, "merged")
    _run(
        start_merge(
            spark,
            data_dir,
            tickets.ALL_EXTRACTS_GLOB,
            ALL_SCHEMA,
            tickets.SOURCE_COLUMN,
            tickets.EXTRACT_NAME_PATTERN,
            table,
            state_dir(spark, job, data_dir, "checkpoint"),
        )
    )
    return read_batches(spark, table, TAGGED_SCHEMA)


def stream_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate arriving tickets into clean and quarantine tables; returns failures per extract and rule."""
    job = "stream_validate_quarantine"
    checked = state_dir(spark, job, data_dir, "checked")
    rules = ticket_rules
    _run(
        start_validation(
            spark,
            data_dir,
            tickets.ALL_EXTRACTS_GLOB,
            ALL_SCHEMA,
            tickets.SOURCE_COLUMN,
            tickets.EXTRACT_NAME_PATTERN,
            rules,
            checked,
            state_dir(spark, job, data_dir, "checkpoint"),
        )
    )
    schema = T.StructType([*ALL_SCHEMA.fields, T.StructField(BROKEN, T.ArrayType(T.StringType()))])
    rows = read_batches(spark, checked, schema)
    # Extracts are folders of the table, so this reads no column.
    seen = {r[0] for r in rows.select(tickets.SOURCE_COLUMN).distinct().collect()}
    names = sorted(seen | set(tickets.ALL_EXTRACTS))
    return rule_failures(rows.where(F.col(STATUS) == QUARANTINE), tickets.SOURCE_COLUMN, names, list(rules()))


def _running(spark, data_dir, job, schema, derive, keys, finish, result_schema) -> DataFrame:
    result = state_dir(spark, job, data_dir, "result")
    _run(
        start_running_counts(
            spark,
            data_dir,
            tickets.MERGED_EXTRACTS_GLOB,
            schema,
            derive,
            keys,
            result,
            state_dir(spark, job, data_dir, "checkpoint"),
            finish=finish,
        )
    )
    return spark.read.schema(result_schema).parquet(result)


def stream_precinct_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per precinct kept up to date while merged tickets stream in."""
    precinct = "violation_precinct"

    def derive(rows: DataFrame) -> DataFrame:
        return rows.select(F.coalesce(F.col(precinct).cast("string"), F.lit("unknown")).alias(precinct))

    def finish(counts: DataFrame) -> DataFrame:
        return counts.select(
            precinct,
            F.col("__count").alias("violation_count"),
            (F.col("__count") * tickets.FLAT_FINE).cast("bigint").alias("estimated_revenue"),
        )

    return _running(
        spark, data_dir, "stream_precinct_revenue", "violation_precinct bigint", derive, [precinct], finish,
        "violation_precinct string, violation_count bigint, estimated_revenue bigint",
    )


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per clock hour kept up to date while merged tickets stream in."""

    def derive(rows: DataFrame) -> DataFrame:
        return rows.select(clock_hour("violation_time").alias("violation_hour"))

    def finish(counts: DataFrame) -> DataFrame:
        return counts.select("violation_hour", F.col("__count").alias("tickets"))

    return _running(
        spark, data_dir, "stream_hourly_counts", "violation_time string", derive, ["violation_hour"], finish,
        "violation_hour int, tickets bigint",
    )


LATENESS = "30 days"
SPREE_GAP = "4 hours"


def ticket_moments(rows: DataFrame) -> DataFrame:
    """Plate, time and number of streamed tickets with a readable time inside their extract's fiscal year."""
    minute = F.when(F.col("violation_time").substr(3, 1) < "6", F.col("violation_time").substr(3, 2).try_cast("int"))
    seconds = clock_hour("violation_time") * 3600 + minute * 60
    in_year = F.col("date").between(F.date_add(F.add_months("period_end", -12), 1), F.col("period_end"))
    dated = with_period_end(rows).where(in_year & F.col("plate_id").isNotNull() & seconds.isNotNull())
    moment = F.timestamp_seconds(F.unix_date("date").cast("bigint") * 86400 + seconds)
    return dated.select("plate_id", moment.alias("event_time"), F.col("summons_number").alias("event_id"))


def stream_plate_sprees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of tickets on one plate, each at most four hours after the one before, as extracts stream in.

    Extracts should arrive whole and in the order of their years. Rows that come more than a
    day behind the newest ticket still count, but can't lengthen a burst already finished.
    """
    job = "stream_plate_sprees"
    finished, still_open = (state_dir(spark, job, data_dir, part) for part in ("finished", "open"))
    schema = "summons_number bigint, plate_id string, issue_date string, violation_time string"
    rows = file_reader(spark, None, None).schema(schema).parquet(landed(data_dir, tickets.ALL_EXTRACTS_GLOB))
    _run(start_sprees(
        ticket_moments(rows), "plate_id", SPREE_GAP, "1 day", finished, still_open,
        state_dir(spark, job, data_dir, "checkpoint"),
    ))
    return sprees_so_far(spark, "plate_id string", finished, still_open).withColumnsRenamed(
        {"first_event": "first_ticket", "last_event": "last_ticket", "events": "tickets"}
    )


PLATE_SPREES_SQL = f"""
WITH t AS (
  SELECT plate_id, summons_number, issue_date, violation_time, DATE '2014-07-01' AS s FROM summons_fy2015
  UNION ALL SELECT plate_id, summons_number, issue_date, violation_time, DATE '2015-07-01' FROM summons_fy2016
  UNION ALL SELECT plate_id, summons_number, issue_date, violation_time, DATE '2016-07-01' FROM summons_fy2017
), d AS (
  SELECT plate_id, summons_number, s, {STRICT_DATE_DUCKDB.format(c="issue_date")} AS d,
         {CLOCK_HOUR_DUCKDB.format(c="violation_time")} AS h, TRY_CAST(substr(violation_time, 3, 2) AS INTEGER) AS m FROM t
), e AS (
  SELECT DISTINCT plate_id, summons_number, epoch(CAST(d AS TIMESTAMP)) + h * 3600 + m * 60 AS sec FROM d
  WHERE plate_id IS NOT NULL AND d >= s AND d < s + INTERVAL 1 YEAR AND h IS NOT NULL AND m <= 59
), g AS (SELECT *, sec - lag(sec) OVER (PARTITION BY plate_id ORDER BY sec, summons_number) <= 14400 AS near FROM e),
n AS (SELECT *, sum(CASE WHEN near THEN 0 ELSE 1 END) OVER (PARTITION BY plate_id ORDER BY sec, summons_number) AS spree FROM g)
SELECT plate_id, CAST(make_timestamp(CAST(min(sec) * 1000000 AS BIGINT)) AS TIMESTAMP) AS first_ticket,
       CAST(make_timestamp(CAST(max(sec) * 1000000 AS BIGINT)) AS TIMESTAMP) AS last_ticket,
       CAST(count(*) AS BIGINT) AS tickets
FROM n GROUP BY plate_id, spree HAVING count(*) > 1
"""


def with_period_end(rows: DataFrame) -> DataFrame:
    """Streamed ticket rows with a readable date: ``date`` and ``period_end`` of their extract added."""
    extract = F.regexp_extract(F.col("_metadata.file_path"), tickets.EXTRACT_NAME_PATTERN, 1)
    # An extract named fyNNNN ends on 30 June of that year.
    period_end = F.try_to_date(F.concat(F.regexp_extract(extract, "([0-9]{4})$", 1), F.lit("-06-30")), "yyyy-MM-dd")
    return rows.withColumns({"date": strict_us_date("issue_date"), "period_end": period_end}).where("date is not null")


def plausible_event_time(rows: DataFrame) -> DataFrame:
    """``event_time`` of streamed ticket rows: the strictly parsed issue date.

    Rows without a readable date, or dated after the end of their
    extract's fiscal year, are left out (see :func:`stream_daily_counts_watermark`).
    """
    return with_period_end(rows).where("date <= period_end").select(day_start(F.col("date")).alias("event_time"))


def implausible_dates(rows: DataFrame) -> DataFrame:
    """The rows that :func:`plausible_event_time` leaves out for a date after their fiscal year."""
    return with_period_end(rows).where("date > period_end").select("summons_number", "issue_date", "period_end")


def day_start(date: Column) -> Column:
    """The instant a calendar day starts in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * 86400)


def stream_daily_counts_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per issue day as extracts stream in, closing days 30 days behind the newest ticket.

    Unparseable dates carry no event time and are left out. Dates after the
    end of their extract's fiscal year are typos (some lie decades ahead);
    they go to the table of :func:`stream_dates_set_aside`, as a single one would otherwise move the watermark past every real day and
    close them all. Rows dated before a
    day that has closed arrive too late and are dropped, which is the
    point of the allowance. All files waiting at a start are one batch, so
    their order doesn't matter; part files of one extract must land together
    or within the allowance. Days still open when the input ends are not
    emitted yet.
    """
    job = "stream_daily_counts_watermark"
    result = state_dir(spark, job, data_dir, "days")
    _run(
        start_daily_counts(
            spark,
            data_dir,
            tickets.ALL_EXTRACTS_GLOB,
            plausible_event_time,
            LATENESS,
            result,
            state_dir(spark, job, data_dir, "checkpoint"),
        )
    )
    stream_dates_set_aside(spark, data_dir)
    return spark.read.schema("issue_date date, tickets bigint").parquet(result)


def stream_dates_set_aside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets dated after the end of their extract's fiscal year, kept to be corrected.

    These are the rows :func:`stream_daily_counts_watermark` doesn't count.
    """
    job = "stream_dates_set_aside"
    result = state_dir(spark, job, data_dir, "tickets")
    _run(
        start_selection(
            spark,
            data_dir,
            tickets.ALL_EXTRACTS_GLOB,
            "summons_number bigint, issue_date string",
            implausible_dates,
            result,
            state_dir(spark, job, data_dir, "checkpoint"),
        )
    )
    return spark.read.schema("summons_number bigint, issue_date string, period_end date").parquet(result)
