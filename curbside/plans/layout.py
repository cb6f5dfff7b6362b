"""The merged tickets stored for reports on one month or one precinct."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import tickets
from curbside.functions.dates import strict_us_date
from curbside.plans import inputs
from curbside.session import checkpointed, job_output
from curbside.sources.clustered import file_ranges, write_clustered

DATE, PRECINCT = "issue_date", "violation_precinct"


def _cost(rows: DataFrame, files: DataFrame, name: str, value: Column, low: Column, high: Column, text: Column) -> DataFrame:
    """Matching tickets and files to read for every value of one filter.

    The values are few (months, precincts), so each file looks its own up in a list of them all.
    """
    counts = rows.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.sum("tickets").alias("tickets"))
    listed = files.withColumn("values", counts.agg(F.collect_list("value")).scalar())
    met = listed.select(F.explode(F.filter("values", lambda v: v.between(low, high))).alias("value"))
    reads = met.groupBy("value").agg(F.count("*").alias("blocks_read"))
    return counts.join(reads, "value").select(
        F.lit(name).alias("filter_column"), text.alias("filter_value"), "tickets", "blocks_read"
    )


def clustered_ticket_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all extracts clustered by issue date and precinct; returns what each filter has to read.

    One row per issue month and per precinct: the matching ``tickets``, the ``blocks`` of the
    table and ``blocks_read``, those whose range of dates or precincts meets the filter. A block is one file.
    """
    merged = inputs.all_extracts(spark, data_dir).withColumn(DATE, strict_us_date(DATE))
    path = job_output(spark, data_dir, "clustered_ticket_layout")
    write_clustered(merged, path, DATE, PRECINCT, tickets.TICKET_KEY, "overwrite")
    files = checkpointed(file_ranges(spark, path, DATE, PRECINCT))
    month = F.trunc(DATE, "month")
    rows = checkpointed(spark.read.parquet(path).groupBy(month.alias("month"), PRECINCT).agg(F.count("*").alias("tickets")))
    value = F.col("value")
    costs = _cost(
        rows, files, "issue_month", F.col("month"), F.trunc(f"{DATE}_low", "month"), F.col(f"{DATE}_high"),
        F.date_format(value, "yyyy-MM"),
    ).unionByName(_cost(
        rows, files, PRECINCT, F.col(PRECINCT), F.col(f"{PRECINCT}_low"), F.col(f"{PRECINCT}_high"), value.cast("string")
    ))
    return costs.select("filter_column", "filter_value", "tickets", "blocks_read", F.lit(files.count()).alias("blocks"))
