"""Arrival of extract files whose schemas drift.

A file stream cannot read files of different schemas under one declared
schema when a type changes kind (a number in one year, text in the next).
So the stream only tracks which files have arrived (file paths, no
content), and each micro-batch reads its new files one by one with their
own schemas and conforms them to the declared schema by name. Each batch
then replaces only its own ``batch_id`` partition of the output table, so a
batch replayed after a failure rewrites the same rows instead of adding
them again.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from curbside.operators.schema import conform

BATCH_COLUMN = "batch_id"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def file_reader(spark: SparkSession, glob: str | None, max_files_per_trigger: int | None) -> DataStreamReader:
    """A stream reader of files whose own names match ``glob``, if given.

    Without ``max_files_per_trigger`` a batch takes every arrived file.
    """
    reader = spark.readStream
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def landed(source_dir: str, glob: str) -> str:
    """The path of everything in ``source_dir`` that matches ``glob``: files, and folders of part files.

    Part files have names of their own, so a filter on file names would miss them.
    """
    return f"{source_dir.rstrip('/')}/{glob}"


def file_arrivals(
    spark: SparkSession, source_dir: str, glob: str, max_files_per_trigger: int | None = 1000
) -> DataFrame:
    """Streaming DataFrame of the paths of newly arrived files matching ``glob``, or in folders that do.

    Only paths are read, never file contents. A batch takes at most
    ``max_files_per_trigger`` files, which bounds the paths a batch handles.
    """
    reader = file_reader(spark, None, max_files_per_trigger)
    return reader.format("binaryFile").schema(_FILE_SCHEMA).load(landed(source_dir, glob)).select("path")


def read_conformed(
    spark: SparkSession,
    paths: Sequence[str],
    fields: Sequence[T.StructField],
    tag_column: str,
    tag_pattern: str,
) -> DataFrame:
    """Rows of the given files, read with their own schemas, conformed to ``fields`` and tagged.

    The tag is taken from each file path with ``tag_pattern``'s first group.
    Files with the same tag (the part files of one extract) share a schema
    and are read by one scan, so the plan grows with the number of
    extracts in the batch, not the number of files.
    """
    groups: dict[str, list[str]] = {}
    for path in paths:
        match = re.search(tag_pattern, path)
        groups.setdefault(match.group(1) if match else "", []).append(path)
    parts = []
    for tag, group in sorted(groups.items()):
        part = conform(spark.read.parquet(*group), fields)
        parts.append(part.withColumn(tag_column, F.lit(tag)))
    if not parts:
        schema = T.StructType([*fields, T.StructField(tag_column, T.StringType())])
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def replace_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as ``batch_id`` of ``table_dir``, replacing only that batch.

    Folders follow ``partition_by`` first, so each of its values has a folder
    of its own that holds all batches.
    """
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(table_dir)
    )


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`replace_batch`, without the batch column."""
    rows = spark.read.schema(schema).option("basePath", table_dir).parquet(table_dir)
    return rows.drop(BATCH_COLUMN)
