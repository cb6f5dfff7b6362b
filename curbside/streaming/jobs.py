"""Streaming jobs: merging arrivals, validating them, running counts and daily counts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from curbside.operators.validation import STATUS, check_rules, status
from curbside.streaming.landing import file_arrivals, file_reader, landed, read_conformed, replace_batch


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_merge(
    spark: SparkSession,
    source_dir: str,
    glob: str,
    schema: T.StructType,
    tag_column: str,
    tag_pattern: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = 1000,
) -> StreamingQuery:
    """Append every arriving extract file, conformed to ``schema`` and tagged, to ``table_dir``."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.collect()]
        rows = read_conformed(spark, paths, schema.fields, tag_column, tag_pattern)
        replace_batch(rows, table_dir, batch_id)

    arrivals = file_arrivals(spark, source_dir, glob, max_files_per_trigger)
    return _start(arrivals.writeStream.foreachBatch(merge_batch), checkpoint_dir, available_now)


def start_validation(
    spark: SparkSession,
    source_dir: str,
    glob: str,
    schema: T.StructType,
    tag_column: str,
    tag_pattern: str,
    rules: Callable[[], Mapping[str, Column]],
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = 1000,
) -> StreamingQuery:
    """Check arriving rows against ``rules``; clean and quarantined rows go to separate folders.

    Each row is written once, under ``status=clean`` or ``status=quarantine``
    and its extract; quarantined rows keep the list of rules they broke.
    Batches are written with :func:`replace_batch`, so every row lands in
    exactly one place exactly once, also across restarts.
    """

    def validate_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.collect()]
        rows = read_conformed(spark, paths, schema.fields, tag_column, tag_pattern)
        checked = check_rules(rows, rules()).withColumn(STATUS, status())
        replace_batch(checked, table_dir, batch_id, [STATUS, tag_column])

    arrivals = file_arrivals(spark, source_dir, glob, max_files_per_trigger)
    return _start(arrivals.writeStream.foreachBatch(validate_batch), checkpoint_dir, available_now)


def start_running_counts(
    spark: SparkSession,
    source_dir: str,
    glob: str,
    schema: str | T.StructType,
    derive: Callable[[DataFrame], DataFrame],
    keys: list[str],
    result_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = 1000,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Keep counts per ``keys`` of all rows seen so far, rewriting ``result_dir`` after each batch.

    The counts are Spark's streaming aggregation state, stored with the
    checkpoint; the sink writes the complete result each batch, so a
    replayed batch writes the same table again.
    """
    rows = file_reader(spark, None, max_files_per_trigger).schema(schema).parquet(landed(source_dir, glob))
    counts = derive(rows).groupBy(*keys).agg(F.count(F.lit(1)).alias("__count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(result_dir)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint_dir, available_now)


def start_daily_counts(
    spark: SparkSession,
    source_dir: str,
    glob: str,
    event_time: Callable[[DataFrame], DataFrame],
    lateness: str,
    result_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count rows per event day, closing a day once the watermark passes it.

    ``event_time`` turns the raw stream into rows with an ``event_time``
    timestamp at the UTC start of their day; days are UTC days, so the
    session's time zone does not move them. A day's count is appended to ``result_dir`` once no row
    later than ``lateness`` behind the newest event can still arrive; rows
    arriving after their day closed are dropped. The watermark moves between
    batches, so by default all waiting files are taken in one: a smaller
    ``max_files_per_trigger`` makes counts depend on the order of files. The file sink and the
    checkpoint make the appends exactly once.
    """
    rows = file_reader(spark, None, max_files_per_trigger).schema("issue_date string").parquet(landed(source_dir, glob))
    events = event_time(rows).withWatermark("event_time", lateness)
    daily = events.groupBy(F.window("event_time", "1 day").alias("day")).agg(F.count(F.lit(1)).alias("tickets"))
    day_number = F.floor(F.unix_seconds(F.col("day.start")) / 86400).cast("int")
    out = daily.select(F.date_from_unix_date(day_number).alias("issue_date"), "tickets")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", result_dir)
    return _start(writer, checkpoint_dir, available_now)


def start_selection(
    spark: SparkSession,
    source_dir: str,
    glob: str,
    schema: str,
    select: Callable[[DataFrame], DataFrame],
    result_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = 1000,
) -> StreamingQuery:
    """Append the rows that ``select`` takes from each arriving file to ``result_dir``, exactly once."""
    rows = file_reader(spark, None, max_files_per_trigger).schema(schema).parquet(landed(source_dir, glob))
    writer = select(rows).writeStream.outputMode("append").format("parquet").option("path", result_dir)
    return _start(writer, checkpoint_dir, available_now)
