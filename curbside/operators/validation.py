"""Row validation against named rules, with a list of broken rules per row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROKEN = "broken_rules"
STATUS = "status"
CLEAN = "clean"
QUARANTINE = "quarantine"


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``broken_rules``: the names of the rules a row fails, in rule order.

    Each rule is a condition that is true when the row fails it; a null
    condition counts as passing, so rules should say how nulls fail.
    """
    failed = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return df.withColumn(BROKEN, F.array_compact(F.array(*failed)))


def is_clean() -> Column:
    """True for rows that broke no rule."""
    return F.size(F.col(BROKEN)) == 0


def status() -> Column:
    """``'clean'`` for rows that broke no rule, else ``'quarantine'``."""
    return F.when(is_clean(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))


def rule_failures(checked: DataFrame, group: str, groups: list[str], rules: list[str]) -> DataFrame:
    """Rows failing each rule per group, zero counts included.

    Failures are counted from the rule lists; the grid of every group and
    rule (a small, fixed table) supplies the zeros.
    """
    counts = (
        checked.where(~is_clean())
        .select(group, F.explode(BROKEN).alias("rule"))
        .groupBy(group, "rule")
        .agg(F.count(F.lit(1)).alias("failed_rows"))
    )
    spark = checked.sparkSession
    grid = spark.createDataFrame([(g, r) for g in groups for r in rules], f"{group} string, rule string")
    return grid.join(counts, on=[group, "rule"], how="left").select(
        group, "rule", F.coalesce("failed_rows", F.lit(0)).cast("bigint").alias("failed_rows")
    )
