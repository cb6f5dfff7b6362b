"""Profiles of the raw extracts and of the merged tickets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import tickets
from curbside.operators.cleaning import null_fractions_row
from curbside.operators.profiling import null_counts as null_counts_of
from curbside.operators.profiling import null_fractions as null_fractions_of
from curbside.operators.profiling import table_shape as shape_of
from curbside.plans import inputs
from curbside.session import checkpointed, job_output
from curbside.sources.csv import write_csv


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts and column names of each extract and of the merged tickets."""
    frames = inputs.extracts(spark, data_dir, tickets.ALL_EXTRACTS)
    shapes = [shape_of(df, name) for name, df in frames.items()]
    shapes.append(shape_of(inputs.merged_tickets(spark, data_dir), "merged"))
    return reduce(DataFrame.unionByName, shapes)


TABLE_SHAPE_COUNTS_SQL = """
SELECT 'fy2015' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM summons_fy2015
UNION ALL SELECT 'fy2016', CAST(count(*) AS BIGINT) FROM summons_fy2016
UNION ALL SELECT 'fy2017', CAST(count(*) AS BIGINT) FROM summons_fy2017
UNION ALL SELECT 'merged', CAST((SELECT count(*) FROM summons_fy2016) + (SELECT count(*) FROM summons_fy2017) AS BIGINT)
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the raw merged tickets, from one scan."""
    return null_counts_of(inputs.merged_tickets(spark, data_dir))


def null_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share per column of each raw extract."""
    frames = inputs.extracts(spark, data_dir, tickets.ALL_EXTRACTS)
    parts = [
        null_fractions_of(df).select(F.lit(name).alias(tickets.SOURCE_COLUMN), "column_name", "null_fraction")
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share per column after date parsing and sentinel replacement, and the drop decision.

    The decision rows are also written as a CSV report.
    """
    parsed = inputs.parsed_tickets(spark, data_dir)
    wide = checkpointed(null_fractions_row(parsed))
    report = wide.unpivot([], parsed.columns, "column_name", "null_fraction").withColumn(
        "dropped", F.coalesce(F.col("null_fraction") > tickets.SPARSE_THRESHOLD, F.lit(False))
    )
    write_csv(report, job_output(spark, data_dir, "drop_sparse_columns", "report"), "overwrite")
    return report


NULL_COUNTS_SQL = f"""
WITH m AS ({inputs.MERGED_TICKETS_SQL})
UNPIVOT (SELECT CAST(count(*) - count(COLUMNS(*)) AS BIGINT) FROM m)
ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""

NULL_FRACTIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source_extract, column_name, null_fraction FROM (
  UNPIVOT (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) - count(COLUMNS(*)) AS DOUBLE) / count(*) END
           FROM summons_{name})
  ON COLUMNS(*) INTO NAME column_name VALUE null_fraction)"""
    for name in tickets.ALL_EXTRACTS
)

TABLE_SHAPE_SQL = """
WITH cols AS (
  SELECT replace(table_name, 'summons_', '') AS t, column_name AS n, ordinal_position AS p
  FROM information_schema.columns WHERE table_name IN ('summons_fy2015', 'summons_fy2016', 'summons_fy2017')
), merged_cols AS (
  SELECT 'merged' AS t, n, p FROM cols WHERE t = 'fy2016' AND n IN (SELECT n FROM cols WHERE t = 'fy2017')
), all_cols AS (SELECT * FROM cols UNION ALL SELECT * FROM merged_cols),
counts AS (
  SELECT 'fy2015' AS t, count(*) AS c FROM summons_fy2015 UNION ALL
  SELECT 'fy2016', count(*) FROM summons_fy2016 UNION ALL
  SELECT 'fy2017', count(*) FROM summons_fy2017 UNION ALL
  SELECT 'merged', (SELECT count(*) FROM summons_fy2016) + (SELECT count(*) FROM summons_fy2017)
)
SELECT a.t AS table_name, CAST(c.c AS BIGINT) AS row_count, CAST(count(*) AS INTEGER) AS column_count,
       list(a.n ORDER BY a.p) AS column_names
FROM all_cols a JOIN counts c ON c.t = a.t GROUP BY a.t, c.c
"""

DROP_SPARSE_COLUMNS_SQL = f"""
WITH m AS ({inputs.MERGED_TICKETS_SQL}), parsed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(issue_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND substr(issue_date, 7, 4) <> '0000'
         THEN CAST(try_strptime(issue_date, '%m/%d/%Y') AS DATE) END AS issue_date,
    CASE WHEN regexp_full_match(vehicle_expiration_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
              AND substr(vehicle_expiration_date, 7, 4) <> '0000'
         THEN CAST(try_strptime(vehicle_expiration_date, '%m/%d/%Y') AS DATE) END AS vehicle_expiration_date)
  FROM m
), f AS (
  UNPIVOT (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) - count(COLUMNS(*)) AS DOUBLE) / count(*) END
           FROM parsed)
  ON COLUMNS(*) INTO NAME column_name VALUE null_fraction
)
SELECT column_name, null_fraction, coalesce(null_fraction > 0.85, false) AS dropped FROM f
"""
