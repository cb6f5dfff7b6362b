"""Keyed samples and splits that do not depend on partitioning or reruns.

``DataFrame.sample`` and ``randomSplit`` draw per partition, so their members
change when the input is repartitioned. Here membership is a function of the
key alone (see :mod:`curbside.functions.buckets`), computed inside the scan
with no shuffle, and rows sharing a key are in or out together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.buckets import BUCKETS, key_bucket
from curbside.operators._names import ref

SAMPLE = "sample"
SPLIT = "split"


def _cut(fraction: float) -> int:
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return int(round(fraction * BUCKETS))


def keyed_sample(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Rows whose key bucket is below ``fraction`` times 10000."""
    return df.where(key_bucket(ref(key), SAMPLE, seed) < _cut(fraction))


def split_side(key: str, train_fraction: float = 0.8, seed: int = 42) -> Column:
    """Column that is ``'train'`` or ``'test'`` for each row's key."""
    train = key_bucket(ref(key), SPLIT, seed) < _cut(train_fraction)
    return F.when(train, F.lit("train")).otherwise(F.lit("test"))


def keyed_split(
    df: DataFrame, key: str, train_fraction: float = 0.8, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test rows that together hold every row."""
    bucket = key_bucket(ref(key), SPLIT, seed)
    cut = _cut(train_fraction)
    return df.where(bucket < cut), df.where(bucket >= cut)


def redrawn_range(
    sample: DataFrame, key: str, group: str, redraws: int = 1000, level: float = 0.95, seed: int = 42
) -> DataFrame:
    """Per ``group``: ``rows`` of the sample, and the range ``low`` to ``high`` they take when it is redrawn.

    In a redraw each ``key`` comes up a Poisson number of times, once on average,
    independently of the others and with all its rows. Keys with equally many rows
    in a group needn't be drawn one by one: the sum of n such numbers is a
    Poisson number with mean n. So the sample is counted once, and the draws, seeded by
    the group's text, take the same time whatever its size. The range covers
    ``level`` of the redraws and always holds ``rows`` itself.
    """
    per_key = sample.groupBy(ref(group), ref(key)).agg(F.count(F.lit(1)).alias("size"))
    sizes = per_key.groupBy(ref(group), "size").agg(F.count(F.lit(1)).alias("keys"))
    known = sizes.groupBy(ref(group)).agg(
        F.sum(F.col("size") * F.col("keys")).alias("rows"), F.sort_array(F.collect_list(F.struct("size", "keys"))).alias("sizes")
    )
    tail = round(50 * (1 - level), 6)

    @F.pandas_udf("low double, high double")
    def drawn(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for names, all_sizes in columns:
            ends = []
            for name, of_group in zip(names, all_sizes, strict=True):
                draw = np.random.default_rng([seed, zlib.crc32(str(name).encode())])
                totals = sum(s["size"] * draw.poisson(s["keys"], redraws) for s in of_group)
                ends.append(np.percentile(totals, [tail, 100 - tail]))
            yield pd.DataFrame(np.array(ends).reshape(-1, 2), columns=["low", "high"])

    found = known.withColumn("range", drawn(ref(group).cast("string"), "sizes"))
    rows = F.col("rows").cast("double")
    return found.select(
        ref(group), "rows", F.least("range.low", rows).alias("low"), F.greatest("range.high", rows).alias("high")
    )
