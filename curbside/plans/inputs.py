"""The ticket tables every job starts from.

* the **merged tickets**: fy2016 and fy2017 on their shared columns, in
  fy2016's column order, widened where types differ;
* **all extracts**: fy2015 to fy2017 on the columns all three share, in
  fy2015's order, each row tagged with its ``source_extract``;
* the **filled** and **cleaned** tickets derived from the merged ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import tickets
from curbside.operators.cleaning import (
    drop_sparse_columns,
    fill_defaults,
    parse_dates,
    replace_values,
)
from curbside.operators.schema import union_aligned
from curbside.session import checkpointed
from curbside.sources.extracts import read_extracts


def extracts(spark: SparkSession, data_dir: str, names=tickets.ALL_EXTRACTS) -> dict[str, DataFrame]:
    """The named yearly extracts, each with its own schema."""
    return read_extracts(spark, data_dir, names)


def merged_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """fy2016 and fy2017 rows on their shared columns, repeats kept."""
    return union_aligned(extracts(spark, data_dir, tickets.MERGED_EXTRACTS))


def all_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all three extracts on their shared columns, tagged by extract."""
    return union_aligned(extracts(spark, data_dir, tickets.ALL_EXTRACTS), tickets.SOURCE_COLUMN)


def tagged_extracts(spark: SparkSession, data_dir: str, names=tickets.ALL_EXTRACTS, columns=None) -> DataFrame:
    """Selected columns of several extracts, tagged by extract.

    Unlike :func:`all_extracts` the columns are chosen by the caller, which
    keeps only what a job needs and reads nothing else.
    """
    frames = extracts(spark, data_dir, names)
    if columns is not None:
        frames = {n: df.select(*columns) for n, df in frames.items()}
    return union_aligned(frames, tickets.SOURCE_COLUMN)


def filled_tickets(
    spark: SparkSession, data_dir: str, defaults=tickets.MODEL_INPUT_DEFAULTS
) -> DataFrame:
    """Merged tickets with nulls replaced by the project's defaults."""
    return fill_defaults(merged_tickets(spark, data_dir), defaults)


def parsed_tickets(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Merged tickets after the first two cleaning steps: dates parsed, sentinels replaced."""
    merged = merged_tickets(spark, data_dir)
    if columns:
        merged = merged.select(*columns)
    df = parse_dates(merged, tickets.DATE_COLUMNS)
    return replace_values(df, tickets.SENTINELS)


def cleaned_tickets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Merged tickets cleaned in order: dates, sentinels, sparse columns, defaults.

    Returns the cleaned rows and the names of the dropped sparse columns.
    Finding the sparse columns runs one aggregate over the parsed rows.
    """
    kept, dropped = drop_sparse_columns(parsed_tickets(spark, data_dir), tickets.SPARSE_THRESHOLD)
    return fill_defaults(kept, tickets.CLEANING_DEFAULTS), dropped


def cleaned_counts(spark: SparkSession, data_dir: str, *keys: str, counted: str | None = None) -> DataFrame:
    """Cleaned tickets counted per ``keys``: ``tickets`` and, if asked, non-null ``counted`` values.

    The rows are counted first, in one scan of only these columns, and the
    small table of counts is cleaned: null shares come from it, and defaults
    then join the null group with rows that held the default already. A column
    that cleaning drops as sparse is an error.
    """
    parsed = parsed_tickets(spark, data_dir, [*keys, *([counted] if counted else [])])
    values = F.count(counted if counted else F.lit(1)).alias("values")
    counts = checkpointed(parsed.groupBy(*keys).agg(F.count(F.lit(1)).alias("tickets"), values))
    nulls = {key: F.sum(F.when(F.col(key).isNull(), F.col("tickets")).otherwise(0)) for key in keys}
    if counted:
        nulls[counted] = F.sum(F.col("tickets") - F.col("values"))
    total = F.sum("tickets")
    share = counts.agg(*[F.try_divide(n, total).cast("double").alias(c) for c, n in nulls.items()]).first()
    sparse = [c for c in nulls if share[c] is not None and share[c] > tickets.SPARSE_THRESHOLD]
    if sparse:
        raise ValueError(f"columns dropped by cleaning as over {tickets.SPARSE_THRESHOLD:.0%} null: {sparse}")
    filled = fill_defaults(counts, {k: v for k, v in tickets.CLEANING_DEFAULTS.items() if k in keys})
    return filled.groupBy(*keys).agg(F.sum("tickets").alias("tickets"), F.sum("values").alias("values"))


# DuckDB text of the merged tickets over views named like the extracts. The
# flag columns fy2017 lacks are left out, as the merge keeps shared columns.
MERGED_TICKETS_SQL = """
SELECT * EXCLUDE (no_standing_or_stopping_violation, hydrant_violation, double_parking_violation)
FROM summons_fy2016
UNION ALL BY NAME
SELECT * FROM summons_fy2017
"""

# DuckDB text of all three extracts on their shared columns, tagged.
ALL_EXTRACTS_SQL = """
SELECT * EXCLUDE (no_standing_or_stopping_violation, hydrant_violation, double_parking_violation),
       'fy2015' AS source_extract
FROM summons_fy2015
UNION ALL BY NAME
SELECT * EXCLUDE (violation_legal_code, unregistered_vehicle, no_standing_or_stopping_violation,
                  hydrant_violation, double_parking_violation), 'fy2016' AS source_extract
FROM summons_fy2016
UNION ALL BY NAME
SELECT * EXCLUDE (violation_legal_code, unregistered_vehicle), 'fy2017' AS source_extract
FROM summons_fy2017
"""
