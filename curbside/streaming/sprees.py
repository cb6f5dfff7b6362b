"""Series of events of one key that follow each other closely, found while events stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.operators._names import ref
from curbside.session import checkpointed
from curbside.streaming.landing import BATCH_COLUMN, replace_batch

SPREE_COLUMNS = "first_event timestamp, last_event timestamp, events bigint"


def joined_series(parts: DataFrame, key: str, gap: str) -> DataFrame:
    """``parts`` (``key``, first and last event, number of events) joined where at most ``gap`` lies between them."""
    order = Window.partitionBy(ref(key)).orderBy("first_event", "last_event")
    reached = F.max("last_event").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first_event") <= reached + F.expr(f"interval {gap}"), 0).otherwise(1)
    numbered = parts.withColumn("__series", F.sum(starts).over(order))
    return numbered.groupBy(ref(key), "__series").agg(
        F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"), F.sum("events").alias("events")
    ).drop("__series")


def counted_moments(events: DataFrame, key: str) -> DataFrame:
    """``events`` (``key``, ``event_time``, ``event_id``) as one part per key and moment; repeated events count once.

    A key with very many events thus reaches :func:`joined_series` with at most one row per moment.
    """
    moments = events.select(key, "event_time", "event_id").distinct().groupBy(ref(key), "event_time")
    return moments.agg(F.count("*").alias("events")).select(
        ref(key), F.col("event_time").alias("first_event"), F.col("event_time").alias("last_event"), "events"
    )


def start_sprees(
    events: DataFrame,
    key: str,
    gap: str,
    lateness: str,
    finished_dir: str,
    open_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Follow the series of every key in streamed ``events``; see :func:`counted_moments` for the columns.

    A series is finished once the newest event is more than ``gap`` and ``lateness`` past
    its end. It then moves to ``finished_dir`` and leaves the running state in ``open_dir``.
    Of that two states are kept, the latest and the one before, so a batch
    repeated after a stop starts from what it started from before and writes the same again.
    """
    spark = events.sparkSession
    schema = f"{key} {events.schema[key].dataType.simpleString()}, {SPREE_COLUMNS}"

    def follow(batch: DataFrame, batch_id: int) -> None:
        parts = counted_moments(batch, key)
        if batch_id:
            parts = parts.unionByName(_state(spark, open_dir, schema, (batch_id - 1) % 2))
        series = checkpointed(joined_series(parts, key, gap))
        bound = F.expr(f"interval {gap}") + F.expr(f"interval {lateness}")
        done = F.col("last_event") + bound < F.lit(series.agg(F.max("last_event")).first()[0]).cast("timestamp")
        replace_batch(series.where(done), finished_dir, batch_id)
        still_open = series.where(~F.coalesce(done, F.lit(False))).withColumns(
            {BATCH_COLUMN: F.lit(batch_id).cast("bigint"), "slot": F.lit(batch_id % 2)}
        )
        writer = still_open.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("slot").parquet(open_dir)

    writer = events.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _state(spark: SparkSession, open_dir: str, schema: str, slot: int) -> DataFrame:
    return spark.read.schema(f"{schema}, slot int").parquet(open_dir).where(F.col("slot") == slot).drop("slot")


def sprees_so_far(spark: SparkSession, key_type: str, finished_dir: str, open_dir: str, least: int = 2) -> DataFrame:
    """Finished series and those still open, with at least ``least`` events. ``key_type`` is like ``plate string``."""
    schema = f"{key_type}, {SPREE_COLUMNS}"
    finished = spark.read.schema(schema).option("basePath", finished_dir).parquet(finished_dir).drop(BATCH_COLUMN)
    states = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint, slot int").parquet(open_dir).drop("slot")
    latest = states.agg(F.max(BATCH_COLUMN)).first()[0]
    still_open = states.where(F.col(BATCH_COLUMN) == latest).drop(BATCH_COLUMN)
    return finished.unionByName(still_open).where(F.col("events") >= least)
