"""Reading the yearly ticket extracts, each with its own schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from curbside.tickets import extract_path


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """One extract as stored; the file's own schema is kept."""
    return spark.read.format(fmt).options(**options).load(path)


def read_extracts(
    spark: SparkSession, base_dir: str, extracts: Iterable[str]
) -> dict[str, DataFrame]:
    """Named extracts below ``base_dir``, in the order given."""
    return {name: read_extract(spark, extract_path(base_dir, name)) for name in extracts}
