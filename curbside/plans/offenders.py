"""Repeat offenders: how often the same plate is ticketed again."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside import tickets
from curbside.functions.dates import strict_us_date
from curbside.operators.counting import count_rows_by
from curbside.plans import inputs
from curbside.plans.cleaning import STRICT_DATE_DUCKDB
from curbside.session import checkpointed

REPEAT_WINDOW_DAYS = 30


def plate_repeat_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plate with two or more dated tickets over the three years: span and gaps between tickets.

    ``dated_tickets`` counts rows whose issue date parses strictly;
    ``max_gap_days`` is the longest wait between consecutive tickets and
    ``repeats_within_30_days`` the consecutive pairs at most 30 days apart.
    Tickets are first counted per plate and day, so even a placeholder plate
    reaches the window with at most one row per calendar day. Tickets of one
    day are gaps of 0.
    """
    rows = inputs.tagged_extracts(spark, data_dir, tickets.ALL_EXTRACTS, ["plate_id", "issue_date"])
    days = (
        rows.select("plate_id", strict_us_date("issue_date").alias("d"))
        .where(F.col("plate_id").isNotNull() & F.col("d").isNotNull())
        .groupBy("plate_id", "d")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    previous = F.lag("d").over(Window.partitionBy("plate_id").orderBy("d"))
    gaps = days.withColumn("gap", F.datediff("d", previous))
    same_day = F.when(F.col("n") > 1, 0)
    per_plate = gaps.groupBy("plate_id").agg(
        F.sum("n").alias("dated_tickets"),
        F.min("d").alias("first_issue_date"),
        F.max("d").alias("last_issue_date"),
        F.max(F.greatest("gap", same_day)).cast("int").alias("max_gap_days"),
        (F.sum(F.col("n") - 1) + F.count_if(F.col("gap") <= REPEAT_WINDOW_DAYS)).alias("repeats_within_30_days"),
    )
    return per_plate.where(F.col("dated_tickets") >= 2)


PLATE_REPEAT_INTERVALS_SQL = f"""
WITH t AS (
  SELECT plate_id, issue_date FROM summons_fy2015 UNION ALL
  SELECT plate_id, issue_date FROM summons_fy2016 UNION ALL
  SELECT plate_id, issue_date FROM summons_fy2017
), d AS (
  SELECT plate_id, {STRICT_DATE_DUCKDB.format(c="issue_date")} AS d FROM t
), g AS (
  SELECT plate_id, d, datediff('day', lag(d) OVER (PARTITION BY plate_id ORDER BY d), d) AS gap
  FROM d WHERE plate_id IS NOT NULL AND d IS NOT NULL
)
SELECT plate_id, CAST(count(*) AS BIGINT) AS dated_tickets, min(d) AS first_issue_date, max(d) AS last_issue_date,
       CAST(max(gap) AS INTEGER) AS max_gap_days,
       CAST(count(*) FILTER (WHERE gap <= 30) AS BIGINT) AS repeats_within_30_days
FROM g GROUP BY plate_id HAVING count(*) >= 2
"""


LEAST_SUPPORT_PERCENT = 5
LEAST_CONFIDENCE = 0.5


def violation_code_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parking rules that the same plates break together, as rules with one consequent.

    A plate is the set of its codes, so a placeholder plate with very many tickets
    counts once and never gathers more than 99 codes. Rules hold for at
    least 5% of all plates and for at least half of those with the antecedent.
    """
    rows = inputs.tagged_extracts(spark, data_dir, tickets.ALL_EXTRACTS, ["plate_id", "violation_code"])
    rows = rows.where(F.col("plate_id").isNotNull() & F.col("violation_code").between(1, 99))
    plates = checkpointed(
        rows.groupBy("plate_id").agg(F.collect_set(F.col("violation_code").cast("bigint")).alias("items")).select("items")
    )
    n = plates.count()
    schema = "antecedent array<bigint>, consequent bigint, plates bigint, confidence double, lift double"
    if not n:
        return spark.createDataFrame([], schema)
    # Half a plate below the smallest allowed number, which rounding can't reach.
    least = (-(-n * LEAST_SUPPORT_PERCENT // 100) - 0.5) / n
    rules = FPGrowth(minSupport=least, minConfidence=LEAST_CONFIDENCE).fit(plates).associationRules
    return rules.select(
        F.sort_array("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * n).cast("bigint").alias("plates"),
        "confidence",
        "lift",
    )


VIOLATION_CODE_PAIRS_SQL = """
WITH t AS (
  SELECT plate_id, violation_code FROM summons_fy2015 UNION ALL
  SELECT plate_id, violation_code FROM summons_fy2016 UNION ALL
  SELECT plate_id, violation_code FROM summons_fy2017
), p AS (SELECT DISTINCT plate_id, CAST(violation_code AS BIGINT) AS c FROM t
         WHERE plate_id IS NOT NULL AND violation_code BETWEEN 1 AND 99),
n AS (SELECT count(DISTINCT plate_id) AS n FROM p),
one AS (SELECT c, count(*) AS k FROM p GROUP BY c),
two AS (SELECT a.c AS a, b.c AS b, count(*) AS k FROM p a JOIN p b ON a.plate_id = b.plate_id AND a.c <> b.c GROUP BY 1, 2)
SELECT [two.a] AS antecedent, two.b AS consequent, CAST(two.k AS BIGINT) AS plates,
       two.k / x.k AS confidence, (two.k / x.k) / (y.k / n.n) AS lift
FROM two JOIN one x ON x.c = two.a JOIN one y ON y.c = two.b CROSS JOIN n
WHERE 20 * two.k >= n.n AND 2 * two.k >= x.k
"""


def fleet_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets of commercial plates per body type and rule, and each plate's total.

    Only rows with a commercial plate type count. Rows are counted per
    combination before a plate's total is taken, so a placeholder plate brings
    one row per body type and rule to its window.
    """
    columns = ["plate_id", "plate_type", "vehicle_body_type", "violation_code"]
    rows = inputs.tagged_extracts(spark, data_dir, tickets.ALL_EXTRACTS, columns)
    fleet = rows.where(F.col("plate_type").isin(*tickets.COMMERCIAL_PLATE_TYPES) & F.col("plate_id").isNotNull())
    counts = count_rows_by(fleet, "plate_id", "vehicle_body_type", "violation_code", name="tickets")
    return counts.withColumn("plate_tickets", F.sum("tickets").over(Window.partitionBy("plate_id")))


FLEET_OFFENDERS_SQL = """
WITH t AS (
  SELECT plate_id, plate_type, vehicle_body_type, violation_code FROM summons_fy2015 UNION ALL
  SELECT plate_id, plate_type, vehicle_body_type, violation_code FROM summons_fy2016 UNION ALL
  SELECT plate_id, plate_type, vehicle_body_type, violation_code FROM summons_fy2017
)
SELECT plate_id, vehicle_body_type, violation_code, CAST(count(*) AS BIGINT) AS tickets,
       CAST(sum(count(*)) OVER (PARTITION BY plate_id) AS BIGINT) AS plate_tickets
FROM t WHERE plate_type IN ('COM', 'OMT', 'IRP', 'TRC', 'CMB') AND plate_id IS NOT NULL
GROUP BY plate_id, vehicle_body_type, violation_code
"""
