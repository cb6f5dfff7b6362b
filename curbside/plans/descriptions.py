"""One description per violation code, for tickets that lack theirs or spell it differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.plans import inputs
from curbside.session import checkpointed, job_output

CODE, TEXT = "violation_code", "violation_description"


def _has_text() -> Column:
    return F.coalesce(F.col(TEXT).rlike(r"\S"), F.lit(False))


def usual_descriptions(counts: DataFrame) -> DataFrame:
    """(code, ``description``): the text most tickets of a code hold; of equally common ones the smaller.

    ``counts`` has the number of ``tickets`` per code and text. Null and blank texts don't compete.
    """
    best = F.min(F.struct((-F.col("tickets")).alias("rank"), F.col(TEXT).alias("description")))
    return counts.where(_has_text()).groupBy(CODE).agg(best["description"].alias("description"))


def restore_violation_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all extracts with one description per violation code; returns what changed per code.

    Codes outside 1 to 99 are no rules, so their tickets keep what they have. The
    texts are counted first; the tickets then meet a table of at most 99 rows.
    """
    merged = inputs.all_extracts(spark, data_dir)
    rules = merged.where(F.col(CODE).between(1, 99))
    counts = checkpointed(rules.groupBy(F.col(CODE).cast("bigint").alias(CODE), TEXT).agg(F.count(F.lit(1)).alias("tickets")))
    usual = F.broadcast(usual_descriptions(counts))
    restored = merged.join(usual, CODE, "left").withColumn(TEXT, F.coalesce("description", TEXT))
    path = job_output(spark, data_dir, "restore_violation_descriptions", "tickets")
    restored.select(*merged.columns).write.mode("overwrite").parquet(path)

    def changed(rows):
        return F.sum(F.when(rows, F.col("tickets")).otherwise(0))

    return counts.join(usual, CODE, "left").groupBy(CODE, "description").agg(
        F.sum("tickets").alias("tickets"),
        changed(~_has_text() & F.col("description").isNotNull()).alias("restored_tickets"),
        changed(_has_text() & (F.col(TEXT) != F.col("description"))).alias("respelled_tickets"),
    )


RESTORED_DESCRIPTIONS_SQL = f"""
WITH t AS (
  SELECT CAST(violation_code AS BIGINT) AS code, violation_description AS own,
         coalesce(regexp_matches(violation_description, '\\S'), false) AS has_text
  FROM ({inputs.ALL_EXTRACTS_SQL}) WHERE violation_code BETWEEN 1 AND 99
), u AS (
  SELECT code, own AS description FROM t WHERE has_text GROUP BY code, own
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, own) = 1
)
SELECT code AS violation_code, description, count(*) AS tickets,
       count(*) FILTER (WHERE NOT has_text AND description IS NOT NULL) AS restored_tickets,
       count(*) FILTER (WHERE has_text AND own <> description) AS respelled_tickets
FROM t LEFT JOIN u USING (code) GROUP BY code, description
"""
