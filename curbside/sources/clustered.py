"""Tables whose files are clustered by two columns, so that filters on either skip most of them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators._names import ref

BLOCK_ROWS = 1_000_000
LEAST_BLOCKS = 36


def write_clustered(
    df: DataFrame, path: str, first: str, second: str, spread: str, mode: str = "errorifexists"
) -> str:
    """Write ``df`` as Parquet files that each cover a short range of ``first`` and of ``second``.

    The rows are cut into bands of ``first`` with equally many rows each, and
    every band into as many files by ``second``. Rows with equal values of both are
    dealt by a hash of the column ``spread``, so a value that holds a third of all rows fills
    several files, not one task. Files are sorted, so their row groups are
    clustered too. Before the write, ``df`` is read for these three columns only.
    """
    blocks = max(LEAST_BLOCKS, math.ceil(df.count() / BLOCK_ROWS))
    bands = round(math.sqrt(blocks))
    ranked = df.withColumn("__rank", _number(df, first))
    edges = ranked.approxQuantile("__rank", [i / bands for i in range(1, bands)], 0.1 / bands)
    band = sum((F.when(F.col("__rank") > edge, 1).otherwise(0) for edge in sorted(set(edges))), F.lit(0))
    dealt = ranked.withColumn("__band", band).withColumn("__row", F.xxhash64(ref(spread)))
    order = ["__band", ref(second), ref(first), "__row"]
    files = dealt.repartitionByRange(blocks, *order).sortWithinPartitions(*order)
    files.drop("__rank", "__band", "__row").write.mode(mode).parquet(path)
    return path


def _number(df: DataFrame, column: str) -> Column:
    """A date or number as a number that sorts alike."""
    value = ref(column)
    return F.unix_date(value) if df.schema[column].dataType.typeName() == "date" else value.cast("double")


def file_ranges(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Per file of a table: the smallest and largest value of each column, as ``<column>_low`` and ``_high``.

    These are the bounds that readers find in the file's footer and skip it by.
    """
    rows = spark.read.parquet(path)
    ends = [end(c).alias(f"{c}_{name}") for c in columns for end, name in ((F.min, "low"), (F.max, "high"))]
    return rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(*ends)
