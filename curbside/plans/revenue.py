"""Revenue per precinct: ticket counts times a flat fine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import tickets
from curbside.operators.cleaning import fill_defaults
from curbside.operators.counting import estimate_revenue
from curbside.operators.ranking import ordered_index
from curbside.operators.sampling import keyed_sample, redrawn_range
from curbside.plans import inputs
from curbside.session import job_output
from curbside.sources.csv import read_csv, write_csv

PRECINCT = "violation_precinct"


def revenue_of(filled: DataFrame) -> DataFrame:
    """Revenue per text precinct of filled tickets."""
    return estimate_revenue(filled, PRECINCT, tickets.FLAT_FINE)


def precinct_revenue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per precinct of the filled merged tickets; nothing is written."""
    return revenue_of(inputs.filled_tickets(spark, data_dir))


def precinct_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per violation precinct, written as a CSV folder with a header.

    A null precinct is the group ``'unknown'``; precinct numbers are text.
    The written table is returned, read back with its schema declared, so
    using the result does not scan the tickets again.
    """
    revenue = precinct_revenue_table(spark, data_dir)
    path = write_csv(revenue, job_output(spark, data_dir, "precinct_revenue"), "overwrite")
    return read_csv(spark, path, revenue.schema)


PRECINCT_REVENUE_SQL = """
WITH merged AS (
  SELECT violation_precinct FROM summons_fy2016
  UNION ALL
  SELECT violation_precinct FROM summons_fy2017
)
SELECT coalesce(CAST(violation_precinct AS VARCHAR), 'unknown') AS violation_precinct,
       CAST(count(*) AS BIGINT) AS violation_count,
       CAST(50 * count(*) AS BIGINT) AS estimated_revenue
FROM merged
GROUP BY 1
"""


def precinct_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per extract and violation precinct (a number; null is a group)."""
    rows = inputs.tagged_extracts(
        spark, data_dir, tickets.ALL_EXTRACTS, [PRECINCT]
    )
    n = F.count(F.lit(1))
    return rows.groupBy(tickets.SOURCE_COLUMN, PRECINCT).agg(
        n.alias("violation_count"), (n * F.lit(tickets.FLAT_FINE)).cast("bigint").alias("estimated_revenue")
    )


PRECINCT_REVENUE_BY_YEAR_SQL = """
WITH rows AS (
  SELECT 'fy2015' AS source_extract, CAST(violation_precinct AS BIGINT) AS violation_precinct FROM summons_fy2015
  UNION ALL SELECT 'fy2016', CAST(violation_precinct AS BIGINT) FROM summons_fy2016
  UNION ALL SELECT 'fy2017', CAST(violation_precinct AS BIGINT) FROM summons_fy2017
)
SELECT source_extract, violation_precinct,
       CAST(count(*) AS BIGINT) AS violation_count,
       CAST(50 * count(*) AS BIGINT) AS estimated_revenue
FROM rows GROUP BY 1, 2
"""


def precinct_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per precinct in fy2016 and fy2017, the change, and its rank.

    Each year is aggregated on its own before a full outer join on the
    precinct, so the join only sees one row per precinct and year.
    """
    frames = inputs.extracts(spark, data_dir, ("fy2016", "fy2017"))
    per_year = []
    for name, df in frames.items():
        per_year.append(
            df.where(F.col(PRECINCT).isNotNull())
            .groupBy(F.col(PRECINCT).cast("int").alias(PRECINCT))
            .agg((F.count(F.lit(1)) * F.lit(tickets.FLAT_FINE)).cast("bigint").alias(f"revenue_{name}"))
        )
    joined = per_year[0].join(per_year[1], on=PRECINCT, how="full_outer").na.fill(
        0, ["revenue_fy2016", "revenue_fy2017"]
    )
    change = joined.withColumn("change", F.col("revenue_fy2017") - F.col("revenue_fy2016")).withColumn(
        "change_ratio",
        F.when(F.col("revenue_fy2016") == 0, F.lit(None)).otherwise(
            F.col("change") / F.col("revenue_fy2016")
        ).cast("double"),
    )
    ranked = ordered_index(change, [F.col("change").desc(), F.col(PRECINCT).asc()], "change_rank")
    return ranked.select(
        PRECINCT,
        "revenue_fy2016",
        "revenue_fy2017",
        "change",
        "change_ratio",
        (F.col("change_rank") + 1).cast("int").alias("change_rank"),
    )


PRECINCT_REVENUE_CHANGE_SQL = """
WITH a AS (SELECT violation_precinct AS p, 50 * count(*) AS r FROM summons_fy2016
           WHERE violation_precinct IS NOT NULL GROUP BY 1),
     b AS (SELECT violation_precinct AS p, 50 * count(*) AS r FROM summons_fy2017
           WHERE violation_precinct IS NOT NULL GROUP BY 1),
     j AS (SELECT CAST(coalesce(a.p, b.p) AS INTEGER) AS violation_precinct,
                  CAST(coalesce(a.r, 0) AS BIGINT) AS revenue_fy2016,
                  CAST(coalesce(b.r, 0) AS BIGINT) AS revenue_fy2017
           FROM a FULL OUTER JOIN b ON a.p = b.p)
SELECT violation_precinct, revenue_fy2016, revenue_fy2017,
       revenue_fy2017 - revenue_fy2016 AS change,
       CASE WHEN revenue_fy2016 = 0 THEN NULL
            ELSE CAST(revenue_fy2017 - revenue_fy2016 AS DOUBLE) / revenue_fy2016 END AS change_ratio,
       CAST(row_number() OVER (ORDER BY revenue_fy2017 - revenue_fy2016 DESC, violation_precinct ASC) AS INTEGER)
         AS change_rank
FROM j
"""


def precinct_order(col: str = PRECINCT) -> list[Column]:
    """Order of text precincts: by number ascending, non-numbers after, by text."""
    number = F.col(col).try_cast("bigint")
    return [number.asc_nulls_last(), F.col(col).asc_nulls_last()]


def add_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precinct revenue with a dense 0-based ``index`` ordered by precinct number.

    ``'unknown'`` sorts last. The index stands in for a time axis.
    """
    return ordered_index(precinct_revenue_table(spark, data_dir), precinct_order(), "index")


ADD_ROW_INDEX_SQL = """
WITH merged AS (
  SELECT violation_precinct FROM summons_fy2016
  UNION ALL SELECT violation_precinct FROM summons_fy2017
), rev AS (
  SELECT coalesce(CAST(violation_precinct AS VARCHAR), 'unknown') AS violation_precinct,
         CAST(count(*) AS BIGINT) AS violation_count,
         CAST(50 * count(*) AS BIGINT) AS estimated_revenue
  FROM merged GROUP BY 1
)
SELECT violation_precinct, violation_count, estimated_revenue,
       CAST(row_number() OVER (ORDER BY TRY_CAST(violation_precinct AS BIGINT) ASC NULLS LAST,
                                        violation_precinct ASC) - 1 AS BIGINT) AS index
FROM rev
"""


SAMPLE_SCALE = 100  # tickets per sampled one


def revenue_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per precinct estimated from the 1% sample, with the range that 95% of redrawn samples give."""
    sample = keyed_sample(inputs.merged_tickets(spark, data_dir), tickets.TICKET_KEY, 1 / SAMPLE_SCALE, 42)
    filled = fill_defaults(sample.select(PRECINCT, tickets.TICKET_KEY), {PRECINCT: "unknown"})
    worth = SAMPLE_SCALE * tickets.FLAT_FINE
    return redrawn_range(filled, tickets.TICKET_KEY, PRECINCT).select(
        PRECINCT,
        F.col("rows").alias("sampled_tickets"),
        (F.col("rows") * worth).alias("estimated_revenue"),
        (F.col("low") * worth).alias("revenue_low"),
        (F.col("high") * worth).alias("revenue_high"),
    )


def sample_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per precinct estimated from the 1% keyed sample, scaled by 100."""
    sample = keyed_sample(inputs.merged_tickets(spark, data_dir), tickets.TICKET_KEY, 0.01, 42)
    filled = fill_defaults(sample.select(PRECINCT), {PRECINCT: "unknown"})
    scale = 100
    return filled.groupBy(PRECINCT).agg(F.count(F.lit(1)).alias("sampled_tickets")).select(
        PRECINCT,
        "sampled_tickets",
        (F.col("sampled_tickets") * scale).cast("bigint").alias("estimated_tickets"),
        (F.col("sampled_tickets") * scale * tickets.FLAT_FINE).cast("bigint").alias("estimated_revenue"),
    )


SAMPLE_REVENUE_ESTIMATE_SQL = """
WITH merged AS (
  SELECT summons_number, violation_precinct FROM summons_fy2016
  UNION ALL SELECT summons_number, violation_precinct FROM summons_fy2017
), s AS (
  SELECT * FROM merged
  WHERE CAST(('0x' || substr(md5('sample:42:' || coalesce(CAST(summons_number AS VARCHAR), 'NULL')), 1, 8))
             AS BIGINT) % 10000 < 100
)
SELECT coalesce(CAST(violation_precinct AS VARCHAR), 'unknown') AS violation_precinct,
       CAST(count(*) AS BIGINT) AS sampled_tickets,
       CAST(100 * count(*) AS BIGINT) AS estimated_tickets,
       CAST(5000 * count(*) AS BIGINT) AS estimated_revenue
FROM s GROUP BY 1
"""
