"""Exact duplicates: groups of documents whose whole texts are equal.

Texts are combined in three steps so that one text held by a large share of
all rows never gathers in one task: inside each task, then per digest and
salt, then over the salts. Every step groups by the text itself beside its
digest, so two texts merge only when they really are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.tables import lower_ascii, read_table

SALTS = 64


def duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = SALTS
) -> DataFrame:
    """One row per row of ``docs``: which document of its group stays.

    Texts are equal when identical after lower-casing A to Z; a null text
    counts as empty. Returns ``doc_id``, ``keep_id`` (the largest id of the
    group), ``group_size`` (its rows), ``kept`` and ``text_sha256`` (lowercase
    hex of the lower-cased text).

    Rows that repeat an id together with its text each count in
    ``group_size`` and share one answer. A null id stays only in a group
    without any other id. An empty table gives an empty result; further
    columns of ``docs`` are ignored, whatever their names.
    """
    content = lower_ascii(F.coalesce(F.col(text_column), F.lit("")))
    rows = docs.select(F.col(id_column).alias("doc_id"), content.alias("content")).withColumn(
        "digest", F.unhex(F.sha2("content", 256))
    )
    by_task = F.pmod(F.spark_partition_id(), F.lit(salts))
    salted = (
        rows.withColumn("salt", by_task)
        .groupBy("digest", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    winners = (
        salted.groupBy("digest", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select("digest", F.xxhash64("content").alias("second"), "keep_id", "group_size")
    )
    members = rows.select("doc_id", "digest", F.xxhash64("content").alias("second"))
    return members.join(winners, ["digest", "second"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents of the folder."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz') AS content
  FROM documents
)
SELECT doc_id,
       max(doc_id) OVER g AS keep_id,
       count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept,
       sha256(content) AS text_sha256
FROM t
WINDOW g AS (PARTITION BY content)
"""
