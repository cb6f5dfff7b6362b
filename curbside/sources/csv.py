"""CSV folders with a header, the format the project's stages exchange.

Under Spark's default options a round trip trims text at both ends and turns
an empty string into null; everything else comes back unchanged when the
reader declares the writer's schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, **options
) -> DataFrame:
    """Read a CSV folder with a header; declared schema, or inferred when none."""
    reader = spark.read.options(header=True, **options)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", **options) -> str:
    """Write a folder of CSV parts with a header.

    An existing folder is an error unless ``mode`` says otherwise; jobs pass
    ``"overwrite"`` for the output folders they own.
    """
    df.write.mode(mode).options(header=True, **options).csv(path)
    return path


def write_single_csv(df: DataFrame, path: str, mode: str = "errorifexists", **options) -> str:
    """Write exactly one CSV part file with a header.

    ``repartition(1)`` adds a shuffle so that all work upstream of the write
    keeps its parallelism; only the final write runs as one task.
    """
    return write_csv(df.repartition(1), path, mode, **options)
