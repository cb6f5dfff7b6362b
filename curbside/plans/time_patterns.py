"""When tickets are written: hours, weekdays, months and fiscal periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside import tickets
from curbside.functions.clock import clock_hour
from curbside.functions.dates import strict_us_date
from curbside.operators.counting import count_rows_by
from curbside.plans import inputs
from curbside.plans.cleaning import CLOCK_HOUR_DUCKDB, STRICT_DATE_DUCKDB

HOUR = "violation_hour"
PEAK_WIDTH = 8


def hourly_counts_of(df: DataFrame) -> DataFrame:
    """Tickets per clock hour; a null hour (invalid clock text) is a group."""
    return count_rows_by(df.select(clock_hour("violation_time").alias(HOUR)), HOUR, name="tickets")


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged tickets per hour of the day parsed from the clock text."""
    return hourly_counts_of(inputs.merged_tickets(spark, data_dir))


_MERGED = """
WITH merged AS (SELECT {cols} FROM summons_fy2016 UNION ALL SELECT {cols} FROM summons_fy2017)
"""

HOURLY_COUNTS_SQL = _MERGED.format(cols="violation_time") + f"""
SELECT {CLOCK_HOUR_DUCKDB.format(c="violation_time")} AS violation_hour, CAST(count(*) AS BIGINT) AS tickets
FROM merged GROUP BY 1
"""


def hourly_counts_by_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged tickets per violation precinct and clock hour; nulls are groups."""
    merged = inputs.merged_tickets(spark, data_dir)
    hours = merged.select("violation_precinct", clock_hour("violation_time").alias(HOUR))
    return count_rows_by(hours, "violation_precinct", HOUR, name="tickets")


HOURLY_COUNTS_BY_PRECINCT_SQL = _MERGED.format(cols="violation_precinct, violation_time") + f"""
SELECT violation_precinct, {CLOCK_HOUR_DUCKDB.format(c="violation_time")} AS violation_hour,
       CAST(count(*) AS BIGINT) AS tickets
FROM merged GROUP BY 1, 2
"""


def weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged tickets per ISO day of week (1 Monday to 7 Sunday) and clock hour."""
    merged = inputs.merged_tickets(spark, data_dir)
    cells = merged.select(
        F.weekday(strict_us_date("issue_date")).alias("weekday0"),
        clock_hour("violation_time").alias(HOUR),
    ).where(F.col("weekday0").isNotNull() & F.col(HOUR).isNotNull())
    cells = cells.select((F.col("weekday0") + 1).cast("int").alias("day_of_week"), HOUR)
    return count_rows_by(cells, "day_of_week", HOUR, name="tickets")


WEEKDAY_HOUR_COUNTS_SQL = _MERGED.format(cols="issue_date, violation_time") + f"""
, c AS (
  SELECT CAST(isodow({STRICT_DATE_DUCKDB.format(c="issue_date")}) AS INTEGER) AS day_of_week,
         {CLOCK_HOUR_DUCKDB.format(c="violation_time")} AS violation_hour
  FROM merged
)
SELECT day_of_week, violation_hour, CAST(count(*) AS BIGINT) AS tickets
FROM c WHERE day_of_week IS NOT NULL AND violation_hour IS NOT NULL GROUP BY 1, 2
"""


def _fiscal_bounds(source: Column) -> tuple[Column, Column]:
    """First and last day of each row's extract fiscal year, as date columns."""
    start = None
    end = None
    for name in tickets.ALL_EXTRACTS:
        first, last = tickets.fiscal_year(name)
        start = (F if start is None else start).when(source == name, F.lit(first))
        end = (F if end is None else end).when(source == name, F.lit(last))
    return start, end


def _dated_extracts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    rows = inputs.tagged_extracts(spark, data_dir, tickets.ALL_EXTRACTS, ["issue_date", *columns])
    start, end = _fiscal_bounds(F.col(tickets.SOURCE_COLUMN))
    return rows.select(
        tickets.SOURCE_COLUMN,
        *columns,
        strict_us_date("issue_date").alias("date"),
        start.alias("period_start"),
        end.alias("period_end"),
    )


def tickets_in_period(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``columns`` and ``date`` of the tickets of all extracts dated inside their extract's fiscal year."""
    dated = _dated_extracts(spark, data_dir, *columns)
    return dated.where(F.col("date").between(F.col("period_start"), F.col("period_end"))).select(*columns, "date")


def monthly_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per extract and issue month, flagging months outside the extract's fiscal year."""
    dated = _dated_extracts(spark, data_dir).withColumn("issue_month", F.trunc("date", "month"))
    counts = dated.groupBy(tickets.SOURCE_COLUMN, "issue_month", "period_start", "period_end").agg(
        F.count(F.lit(1)).alias("tickets")
    )
    in_period = F.col("issue_month").between(F.col("period_start"), F.col("period_end"))
    return counts.select(tickets.SOURCE_COLUMN, "issue_month", "tickets", in_period.alias("in_period"))


def _periods_sql() -> str:
    rows = []
    for name in tickets.ALL_EXTRACTS:
        first, last = tickets.fiscal_year(name)
        rows.append(f"SELECT '{name}' AS source_extract, DATE '{first}' AS ps, DATE '{last}' AS pe")
    return " UNION ALL ".join(rows)


_DATED = f"""
WITH t AS (
  SELECT 'fy2015' AS source_extract, issue_date FROM summons_fy2015 UNION ALL
  SELECT 'fy2016', issue_date FROM summons_fy2016 UNION ALL
  SELECT 'fy2017', issue_date FROM summons_fy2017
), p AS ({_periods_sql()}),
d AS (
  SELECT t.source_extract, {STRICT_DATE_DUCKDB.format(c="issue_date")} AS date, ps, pe
  FROM t JOIN p USING (source_extract)
)
"""

MONTHLY_TICKET_COUNTS_SQL = _DATED + """
SELECT source_extract, CAST(date_trunc('month', date) AS DATE) AS issue_month, CAST(count(*) AS BIGINT) AS tickets,
       CAST(date_trunc('month', date) AS DATE) BETWEEN ps AND pe AS in_period
FROM d GROUP BY source_extract, issue_month, ps, pe
"""


def late_tickets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: tickets dated inside, before and after its fiscal year, and unreadable."""
    dated = _dated_extracts(spark, data_dir)
    d, ps, pe = F.col("date"), F.col("period_start"), F.col("period_end")
    counts = dated.groupBy(tickets.SOURCE_COLUMN).agg(
        F.count_if(d.between(ps, pe)).alias("in_period"),
        F.count_if(d < ps).alias("before_period"),
        F.count_if(d > pe).alias("after_period"),
        F.count_if(d.isNull()).alias("unparsed"),
    )
    # An extract without rows still has its line of zeros.
    names = spark.createDataFrame([(name,) for name in tickets.ALL_EXTRACTS], f"{tickets.SOURCE_COLUMN} string")
    return names.join(counts, tickets.SOURCE_COLUMN, "left").na.fill(0)


LATE_TICKETS_REPORT_SQL = _DATED + """
SELECT source_extract,
       CAST(count(*) FILTER (WHERE date BETWEEN ps AND pe) AS BIGINT) AS in_period,
       CAST(count(*) FILTER (WHERE date < ps) AS BIGINT) AS before_period,
       CAST(count(*) FILTER (WHERE date > pe) AS BIGINT) AS after_period,
       CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS unparsed
FROM d GROUP BY source_extract
"""


def peak_enforcement_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 24 hours with tickets, rank, and whether they lie in the busiest eight-hour window.

    Hours are counted with one aggregate; everything after works on the
    fixed 24-row table of hours, so its windows are bounded by construction.
    """
    counts = hourly_counts(spark, data_dir).where(F.col(HOUR).isNotNull())
    hours = spark.range(24).select(F.col("id").cast("int").alias(HOUR))
    day = hours.join(F.broadcast(counts), on=HOUR, how="left").select(
        HOUR, F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets")
    )
    by_hour = Window.orderBy(HOUR)
    ahead = by_hour.rowsBetween(0, PEAK_WIDTH - 1)
    windows = day.withColumn("window_tickets", F.sum("tickets").over(ahead)).withColumn(
        "hour_rank", F.row_number().over(Window.orderBy(F.col("tickets").desc(), F.col(HOUR).asc()))
    )
    last_start = 24 - PEAK_WIDTH
    best = (
        windows.where(F.col(HOUR) <= last_start)
        .orderBy(F.col("window_tickets").desc(), F.col(HOUR).asc())
        .limit(1)
        .select(F.col(HOUR).alias("peak_start"))
    )
    start = best.scalar()
    in_peak = (F.col(HOUR) >= start) & (F.col(HOUR) < start + PEAK_WIDTH)
    return windows.select(HOUR, "tickets", F.col("hour_rank").cast("int"), in_peak.alias("in_peak_window"))


PEAK_ENFORCEMENT_HOURS_SQL = _MERGED.format(cols="violation_time") + f"""
, c AS (
  SELECT {CLOCK_HOUR_DUCKDB.format(c="violation_time")} AS h, count(*) AS n FROM merged GROUP BY 1
), day AS (
  SELECT CAST(r.range AS INTEGER) AS violation_hour, CAST(coalesce(c.n, 0) AS BIGINT) AS tickets
  FROM range(24) r LEFT JOIN c ON c.h = r.range
), w AS (
  SELECT violation_hour, tickets,
         sum(tickets) OVER (ORDER BY violation_hour ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS wt,
         CAST(row_number() OVER (ORDER BY tickets DESC, violation_hour ASC) AS INTEGER) AS hour_rank
  FROM day
), best AS (
  SELECT violation_hour AS s FROM w WHERE violation_hour <= 16 ORDER BY wt DESC, violation_hour ASC LIMIT 1
)
SELECT violation_hour, tickets, hour_rank,
       violation_hour >= (SELECT s FROM best) AND violation_hour < (SELECT s FROM best) + 8 AS in_peak_window
FROM w
"""
