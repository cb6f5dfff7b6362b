"""Raw yearly CSV files, as published: headers such as ``Violation Precinct``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Quotes inside text are doubled, and quoted text may hold line breaks.
RAW_OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": True}


def column_name(header: str) -> str:
    """The table's name of a raw header: ``Violation Precinct`` is ``violation_precinct``."""
    return "_".join(header.strip().lower().split())


def raw_headers(spark: SparkSession, path: str) -> list[str]:
    """The column headers of a raw extract; only its first line is read."""
    return spark.read.options(**RAW_OPTIONS).csv(path).columns


def read_raw_extract(spark: SparkSession, path: str, schema: StructType, damaged: str | None = None) -> DataFrame:
    """One raw extract with the columns and types of ``schema``.

    Columns are found by header name, so their order in the file doesn't
    matter, and columns that ``schema`` lacks are left out. All files of a
    folder must share one header; another one is an error. Text loses outer
    spaces, and text then empty is null. Only the first line is read to learn
    the order. As text may hold line breaks, each file is read by one task:
    large extracts should come in several files.

    With ``damaged``, a column of that name holds the text of each record that doesn't
    fit: one with more or fewer fields than the header, or with a number that can't be
    read. It is null for all others. Without it, such values silently become null.
    """
    headers = raw_headers(spark, path)
    types = {f.name: f.dataType for f in schema.fields}
    missing = set(types) - {column_name(h) for h in headers}
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    declared = StructType([StructField(h, types.get(column_name(h), StringType())) for h in headers])
    # Pruned columns would not be checked.
    reader = spark.read.options(**RAW_OPTIONS, enforceSchema=False, columnPruning=damaged is None)
    if damaged:
        declared = declared.add(damaged, StringType())
        reader = reader.option("columnNameOfCorruptRecord", damaged)
    rows = reader.schema(declared).csv(path)
    named = {column_name(h): F.col(f"`{h}`") for h in headers}
    return rows.select(
        *[
            (F.nullif(F.trim(named[f.name]), F.lit("")) if f.dataType == StringType() else named[f.name]).alias(f.name)
            for f in schema.fields
        ],
        *([damaged] if damaged else []),
    )


def damage_kind(record: Column, fields: int) -> Column:
    """Why the text of a record doesn't fit a header of ``fields`` columns; null for a null text."""
    bare = F.regexp_replace(record, '"[^"]*"', "")
    found = F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1
    return (
        F.when(found < fields, "too_few_fields").when(found > fields, "too_many_fields")
        .when(record.isNotNull(), "bad_number")
    )
