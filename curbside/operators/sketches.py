"""Approximate aggregates that keep bounded state per group.

HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles, and a frequent-items sketch for heavy hitters. Each is a
built-in aggregate with partial merging, so memory per task is fixed by the
accuracy asked for, not by the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators._names import ref


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def approx_distinct_by(df: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Rows per ``key`` and an estimate of distinct non-null ``value`` (relative std. error ``rsd``)."""
    return df.groupBy(ref(key)).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.approx_count_distinct(ref(value), rsd).cast("double").alias("estimated_distinct"),
    )


def approx_quantiles(
    df: DataFrame, col: str, probabilities: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """One row per probability: ``quantile`` and the approximate value of ``col``.

    The rank error is at most ``1 / accuracy`` of the row count.
    """
    probs = [float(p) for p in probabilities]
    values = df.agg(F.percentile_approx(ref(col), probs, accuracy).alias("__values"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("__values").alias("v"))
    return values.select(F.explode(pairs).alias("__p")).select(
        F.col("__p.q").alias("quantile"), F.col("__p.v").alias(col)
    )


def heavy_hitters(
    df: DataFrame,
    col: str,
    support: float,
    candidates: int = 500,
    tracked: int = 20000,
) -> DataFrame:
    """Values of ``col`` with at least ``support`` of all rows, with estimated counts.

    A frequent-items sketch tracking ``tracked`` items per task gives every
    value an estimate within a small fraction of the row count (about
    3.5 / tracked); values whose estimate clears ``0.75 * support`` are
    reported, so every value at ``support`` is kept and none below half of
    it. Nulls are left out of the sketch but counted in the total. At most
    ``1 / (0.75 * support)`` values can clear the reporting threshold, so a
    candidate list at least that long never cuts off a reported value.
    """
    if candidates * 0.75 * support < 1.0:
        raise ValueError("candidates must be able to hold every value that can clear the threshold")
    sketch = df.agg(
        F.count(F.lit(1)).alias("__n"),
        F.expr(
            f"approx_top_k({_quoted(col)}, {candidates}, {tracked}) FILTER (WHERE {_quoted(col)} IS NOT NULL)"
        ).alias("__top"),
    )
    items = sketch.select("__n", F.explode("__top").alias("__item"))
    return items.where(F.col("__item.count") >= F.col("__n") * (0.75 * support)).select(
        F.col("__item.item").alias(col), F.col("__item.count").cast("double").alias("estimated_count")
    )
