"""Where and when enforcement happens: boroughs, cameras, months, street codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import tickets
from curbside.functions.dates import strict_us_date
from curbside.functions.text import fold_spacing_and_case
from curbside.operators.counting import share_within
from curbside.plans import inputs
from curbside.plans.cleaning import STRICT_DATE_DUCKDB


def borough_of(county: Column) -> Column:
    """Borough named by a violation county code in any of its spellings; null when unknown."""
    code = F.upper(F.trim(county))
    out = None
    for key, borough in tickets.BOROUGH_CODES.items():
        out = (F if out is None else out).when(code == key, F.lit(borough))
    return out


def tickets_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, revenue and share of the extract per extract and borough (null when the code is unknown).

    The county column spells boroughs several ways (``K``, ``KINGS``,
    ``Kings``, ``BK``); they are folded to one name before counting.
    """
    rows = inputs.tagged_extracts(spark, data_dir, tickets.ALL_EXTRACTS, ["violation_county"])
    boroughs = rows.select(tickets.SOURCE_COLUMN, borough_of(F.col("violation_county")).alias("borough"))
    n = F.count(F.lit(1))
    counts = boroughs.groupBy(tickets.SOURCE_COLUMN, "borough").agg(
        n.alias("tickets"), (n * tickets.FLAT_FINE).cast("bigint").alias("estimated_revenue")
    )
    return share_within(counts, "tickets", [tickets.SOURCE_COLUMN], "share_of_extract")


_BOROUGH_CASE = "CASE upper(trim(violation_county)) " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in tickets.BOROUGH_CODES.items()
) + " END"

TICKETS_BY_BOROUGH_SQL = f"""
WITH t AS (
  SELECT 'fy2015' AS source_extract, violation_county FROM summons_fy2015 UNION ALL
  SELECT 'fy2016', violation_county FROM summons_fy2016 UNION ALL
  SELECT 'fy2017', violation_county FROM summons_fy2017
)
SELECT source_extract, {_BOROUGH_CASE} AS borough, CAST(count(*) AS BIGINT) AS tickets,
       CAST(50 * count(*) AS BIGINT) AS estimated_revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY source_extract) AS share_of_extract
FROM t GROUP BY 1, 2
"""


def camera_ticket_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract and violation precinct (null a group): tickets, camera tickets and their share.

    Camera tickets are those of the camera agency ``V``, matched exactly.
    """
    rows = inputs.tagged_extracts(
        spark, data_dir, tickets.ALL_EXTRACTS, ["violation_precinct", "issuing_agency"]
    )
    agg = rows.groupBy(tickets.SOURCE_COLUMN, "violation_precinct").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("issuing_agency") == tickets.CAMERA_AGENCY).alias("camera_tickets"),
    )
    return agg.withColumn("camera_share", (F.col("camera_tickets") / F.col("tickets")).cast("double"))


CAMERA_TICKET_SHARE_SQL = """
WITH t AS (
  SELECT 'fy2015' AS source_extract, CAST(violation_precinct AS BIGINT) AS violation_precinct, issuing_agency
  FROM summons_fy2015 UNION ALL
  SELECT 'fy2016', violation_precinct, issuing_agency FROM summons_fy2016 UNION ALL
  SELECT 'fy2017', violation_precinct, issuing_agency FROM summons_fy2017
)
SELECT source_extract, violation_precinct, CAST(count(*) AS BIGINT) AS tickets,
       CAST(count(*) FILTER (WHERE issuing_agency = 'V') AS BIGINT) AS camera_tickets,
       count(*) FILTER (WHERE issuing_agency = 'V') / count(*) AS camera_share
FROM t GROUP BY 1, 2
"""


def precinct_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per extract, violation precinct (a number; null a group) and issue month.

    The month is the first day of the strictly parsed issue date's month,
    null when the date does not parse.
    """
    rows = inputs.tagged_extracts(spark, data_dir, tickets.ALL_EXTRACTS, ["violation_precinct", "issue_date"])
    months = rows.select(
        tickets.SOURCE_COLUMN,
        "violation_precinct",
        F.trunc(strict_us_date("issue_date"), "month").alias("issue_month"),
    )
    n = F.count(F.lit(1))
    return months.groupBy(tickets.SOURCE_COLUMN, "violation_precinct", "issue_month").agg(
        n.alias("tickets"), (n * tickets.FLAT_FINE).cast("bigint").alias("estimated_revenue")
    )


PRECINCT_REVENUE_BY_MONTH_SQL = f"""
WITH t AS (
  SELECT 'fy2015' AS source_extract, CAST(violation_precinct AS BIGINT) AS violation_precinct, issue_date
  FROM summons_fy2015 UNION ALL
  SELECT 'fy2016', violation_precinct, issue_date FROM summons_fy2016 UNION ALL
  SELECT 'fy2017', violation_precinct, issue_date FROM summons_fy2017
)
SELECT source_extract, violation_precinct,
       CAST(date_trunc('month', {STRICT_DATE_DUCKDB.format(c="issue_date")}) AS DATE) AS issue_month,
       CAST(count(*) AS BIGINT) AS tickets, CAST(50 * count(*) AS BIGINT) AS estimated_revenue
FROM t GROUP BY 1, 2, 3
"""


def street_code_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street codes written with more than one street name once case and spacing are folded.

    Per non-zero ``street_code1`` over all three extracts: ``street_names``,
    the distinct folded names, and ``tickets``. Codes with one name have no
    row. Names are counted per code and name first, so a busy code is
    combined in every map task before its names are counted.
    """
    rows = inputs.tagged_extracts(spark, data_dir, tickets.ALL_EXTRACTS, ["street_code1", "street_name"])
    named = rows.where(F.col("street_code1").isNotNull() & (F.col("street_code1") != 0)).select(
        "street_code1", fold_spacing_and_case("street_name").alias("street_key")
    )
    per_name = named.groupBy("street_code1", "street_key").agg(F.count(F.lit(1)).alias("n"))
    per_code = per_name.groupBy("street_code1").agg(
        F.count("street_key").alias("street_names"), F.sum("n").cast("bigint").alias("tickets")
    )
    return per_code.where(F.col("street_names") > 1)


STREET_CODE_NAME_CONFLICTS_SQL = """
WITH t AS (
  SELECT CAST(street_code1 AS BIGINT) AS street_code1, street_name FROM summons_fy2015 UNION ALL
  SELECT street_code1, street_name FROM summons_fy2016 UNION ALL
  SELECT street_code1, street_name FROM summons_fy2017
), k AS (
  SELECT street_code1, nullif(upper(trim(regexp_replace(street_name, '[\\s\\x0b\\x{85}\\p{Z}]+', ' ', 'g'))), '') AS street_key
  FROM t WHERE street_code1 IS NOT NULL AND street_code1 <> 0
)
SELECT street_code1, CAST(count(DISTINCT street_key) AS BIGINT) AS street_names, CAST(count(*) AS BIGINT) AS tickets
FROM k GROUP BY 1 HAVING count(DISTINCT street_key) > 1
"""
