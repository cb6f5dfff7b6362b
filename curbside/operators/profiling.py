"""Table profiles: shape and missing values, each in a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curbside.operators._names import ref


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table name, row count, column count and column names in order."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("column_names"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name`` and ``null_count``.

    Every count comes from one aggregate over one scan; only SQL nulls count,
    so empty strings, NaN and sentinel codes count as present.
    """
    wide = df.agg(*[F.count_if(ref(c).isNull()).alias(c) for c in df.columns])
    return wide.unpivot([], [ref(c) for c in df.columns], "column_name", "null_count")


def null_fractions(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name`` and ``null_fraction`` (null when no rows)."""
    total = F.count(F.lit(1))
    wide = df.agg(
        *[F.try_divide(F.count_if(ref(c).isNull()), total).cast("double").alias(c) for c in df.columns]
    )
    return wide.unpivot([], [ref(c) for c in df.columns], "column_name", "null_fraction")


class WriteProfile:
    """Row count and nulls per column, measured while a table is written.

    Write ``profile.watched`` instead of the table; the counts are there once the
    write has ended, without reading the rows again. The write must not shuffle
    the rows after this point, as repeated tasks would then count twice.
    """

    def __init__(self, df: DataFrame, columns: list[str]) -> None:
        self.columns = columns
        self._seen = Observation()
        nulls = [F.count_if(ref(c).isNull()).alias(f"nulls_{i}") for i, c in enumerate(columns)]
        self.watched = df.observe(self._seen, F.count(F.lit(1)).alias("rows"), *nulls)

    def shape(self, spark: SparkSession, table_name: str) -> DataFrame:
        """What :func:`table_shape` returns for the watched columns."""
        schema = "table_name string, row_count bigint, column_count int, column_names array<string>"
        return spark.createDataFrame([(table_name, self._seen.get["rows"], len(self.columns), self.columns)], schema)

    def null_counts(self, spark: SparkSession) -> DataFrame:
        """What :func:`null_counts` returns for the watched columns."""
        found = [(c, self._seen.get[f"nulls_{i}"]) for i, c in enumerate(self.columns)]
        return spark.createDataFrame(found, "column_name string, null_count bigint")
