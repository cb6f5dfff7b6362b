"""Group counts, revenue estimates and shares.

Every count is a hash aggregate with a map-side partial step, so a hot key
(precinct 0 holds about a tenth of all tickets) is combined inside each map
task before the shuffle and never reaches one reducer as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators._names import ref


def count_rows_by(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Rows per group; null is a group of its own."""
    cols = [ref(k) if isinstance(k, str) else k for k in keys]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def count_values_by(df: DataFrame, key: str, value: str, name: str = "count") -> DataFrame:
    """Non-null values of ``value`` per group; an all-null group gives 0."""
    return df.groupBy(ref(key)).agg(F.count(ref(value)).alias(name))


def estimate_revenue(
    df: DataFrame,
    key: str,
    fine: int,
    count_name: str = "violation_count",
    revenue_name: str = "estimated_revenue",
) -> DataFrame:
    """Rows per ``key`` and the revenue they bring at a flat ``fine``."""
    n = F.count(F.lit(1))
    return df.groupBy(ref(key)).agg(
        n.alias(count_name), (n * F.lit(fine)).cast("bigint").alias(revenue_name)
    )


def share_within(df: DataFrame, count_col: str, by: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Each row's ``count_col`` divided by the total of its ``by`` group (or of all rows).

    Meant for tables that are already counts: a window partitioned by the
    group sums its rows, so each window group holds one row per remaining key
    (for body type and violation code, at most one row per code) and a null
    group is a group like any other. With no ``by`` the total is a scalar
    subquery that Spark computes once.
    """
    if not by:
        total = df.agg(F.sum(ref(count_col))).scalar()
        return df.withColumn(name, F.try_divide(ref(count_col), total).cast("double"))
    total = F.sum(ref(count_col)).over(Window.partitionBy(*[ref(c) for c in by]))
    return df.withColumn(name, F.try_divide(ref(count_col), total).cast("double"))


def segment_share(
    df: DataFrame,
    key: str,
    members: Sequence[str],
    counted: str,
    by: Sequence[str] = (),
    member_name: str = "member_values",
    all_name: str = "all_values",
    share_name: str = "share",
) -> DataFrame:
    """Share of non-null ``counted`` values held by rows whose ``key`` is a member.

    One conditional aggregate. The share is 0.0 when members hold none and
    null when there is no non-null value at all.
    """
    member = ref(key).isin(list(members))
    agg = df.groupBy(*[ref(c) for c in by]).agg(
        F.count(F.when(member, ref(counted))).alias(member_name),
        F.count(ref(counted)).alias(all_name),
    )
    share = F.when(F.col(all_name) == 0, F.lit(None)).otherwise(
        F.col(member_name) / F.col(all_name)
    )
    return agg.withColumn(share_name, share.cast("double"))
