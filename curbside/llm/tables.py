"""Small helpers the text operators share: readers, written steps, column names."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.session import checkpoint_root

# Narrow rows that may be sent to every task.
BROADCAST_ROWS = 1_000_000
# Most bytes of rows that a task sends to its Python worker at once.
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"
# Whether a query's shuffle files go when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def limit_batches(spark: SparkSession) -> None:
    """Has the session send whole texts to Python workers a few megabytes at a time.

    Spark's own limit lets each task hold over 60 MB several times over: in
    the executor on the way out and back, and in its worker. A limit that the
    session already has stays.
    """
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, BATCH_BYTES)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Several later steps can then read it without repeating the work, and a
    lost executor costs no more than the tasks it was running.
    """
    return _written(df, _new_path(df.sparkSession, name))


def _new_path(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/llm-{name}-{uuid.uuid4().hex}"


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a ``stored`` whose tables are deleted when the block ends.

    What is needed afterwards must be written by then with the lasting one.
    Inside the block, the shuffle files of a table go as soon as it is
    written, so that steps do not add up on disk.
    """
    made = []
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")

    def kept_for_now(df: DataFrame, name: str) -> DataFrame:
        made.append(_new_path(spark, name))
        return _written(df, made[-1])

    try:
        yield kept_for_now
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
        context = spark.sparkContext
        for path in made:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def small(df: DataFrame) -> DataFrame:
    """A written table of a few narrow columns, marked for broadcast when its row count allows it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def lower_ascii(text: Column) -> Column:
    """Lower-cases the letters A to Z only, so no other character changes."""
    return F.translate(text, UPPER, UPPER.lower())


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores, that is no column of ``df`` yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
