"""How far the values of each column shift from one yearly extract to the next."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import tickets
from curbside.plans import inputs
from curbside.session import checkpointed


def extract_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shared column and later extract: how its values differ from the year before.

    ``shift`` is half the summed difference of all values' shares, from 0 (same
    distribution) to 1 (no value in common); ``new_value_share`` the share of
    rows with a value the earlier extract lacks; ``null_share_change`` the
    later null share minus the earlier one. All are null when either extract
    has no rows. Every column is counted from one scan, with partial counts
    per value in each task.
    """
    merged = inputs.all_extracts(spark, data_dir)
    columns = [c for c in merged.columns if c != tickets.SOURCE_COLUMN]
    values = merged.select(tickets.SOURCE_COLUMN, *[F.col(c).cast("string") for c in columns]).unpivot(
        [tickets.SOURCE_COLUMN], columns, "column_name", "value"
    )
    counts = checkpointed(
        values.groupBy("column_name", "value").agg(
            *[F.count_if(F.col(tickets.SOURCE_COLUMN) == name).alias(name) for name in tickets.ALL_EXTRACTS]
        )
    )
    # Each row has one value per column, so any column's counts add up to the rows.
    rows = counts.where(F.col("column_name") == columns[0]).agg(*[F.sum(n).alias(n) for n in tickets.ALL_EXTRACTS]).first()
    steps = list(pairwise(tickets.ALL_EXTRACTS))
    measures = []
    for earlier, later in steps:
        known = bool(rows[earlier] and rows[later])
        before = F.col(earlier) / F.lit(rows[earlier] if known else None)
        after = F.col(later) / F.lit(rows[later] if known else None)
        empty = F.col("value").isNull()
        new = F.when(~empty & (F.col(earlier) == 0), after)
        zero = F.lit(0.0 if known else None)
        measures.append(
            F.struct(
                F.lit(later).alias("to_extract"),
                (F.sum(F.abs(after - before)) / 2).cast("double").alias("shift"),
                F.coalesce(F.sum(new), zero).cast("double").alias("new_value_share"),
                F.coalesce(F.sum(F.when(empty, after - before)), zero).cast("double").alias("null_share_change"),
            )
        )
    found = counts.groupBy("column_name").agg(F.array(*measures).alias("steps")).select("column_name", F.inline("steps"))
    # Columns of empty extracts have no values, yet their line.
    every = spark.createDataFrame([(c, later) for c in columns for _, later in steps], "column_name string, to_extract string")
    return every.join(found, ["column_name", "to_extract"], "left")


EXTRACT_VALUE_DRIFT_SQL = f"""
WITH m AS (SELECT * FROM ({inputs.ALL_EXTRACTS_SQL})), n AS (
  SELECT count(*) FILTER (WHERE source_extract = 'fy2015') AS n15, count(*) FILTER (WHERE source_extract = 'fy2016') AS n16,
         count(*) FILTER (WHERE source_extract = 'fy2017') AS n17 FROM m
), v AS (
  FROM (SELECT source_extract, CAST(COLUMNS(* EXCLUDE (source_extract)) AS VARCHAR) FROM m)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (source_extract)))
), c AS (
  SELECT column_name, value, count(*) FILTER (WHERE source_extract = 'fy2015') AS c15,
         count(*) FILTER (WHERE source_extract = 'fy2016') AS c16, count(*) FILTER (WHERE source_extract = 'fy2017') AS c17
  FROM v GROUP BY 1, 2
), s AS (
  SELECT column_name, value, 'fy2016' AS to_extract, c15 / n15 AS a, c16 / n16 AS b FROM c, n UNION ALL
  SELECT column_name, value, 'fy2017', c16 / n16, c17 / n17 FROM c, n
)
SELECT column_name, to_extract, sum(abs(b - a)) / 2 AS shift,
       coalesce(sum(b) FILTER (WHERE value IS NOT NULL AND a = 0), 0) AS new_value_share,
       coalesce(sum(b - a) FILTER (WHERE value IS NULL), 0) AS null_share_change
FROM s GROUP BY 1, 2
"""
