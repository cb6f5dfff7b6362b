"""Where jobs keep checkpoints and write their outputs.

Both live under the shared folder named by ``spark.checkpoint.dir``, so that a
job restarted on another executor or driver finds what an earlier run wrote.
A different output folder can be chosen with ``spark.curbside.output.dir``.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.curbside.output.dir"
# Records the folder chosen for a single-machine session that named none.
LOCAL_CHECKPOINT_CONF = "spark.curbside.local.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    When neither is set, a single-machine session (``local`` master) gets a
    new temporary folder of its own; any other session must name a folder
    every executor can reach, and an error says so.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach "
                "(HDFS, object store or a shared mount)"
            )
        root = tempfile.mkdtemp(prefix="curbside-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set(LOCAL_CHECKPOINT_CONF, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's reliable checkpoints at the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Folder under which the jobs write tables, reports and models."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/curbside-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of one job output below :func:`output_root`."""
    return "/".join([output_root(spark), *parts])


def job_output(spark: SparkSession, data_dir: str, job: str, *parts: str) -> str:
    """Path of one output of a job for one input folder.

    Each input has a folder of its own, so a run on other data leaves earlier
    results readable, while a rerun on the same folder replaces its output.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, job, f"input-{digest}", *parts)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, its lineage cut.

    Later reads use the written copy, so a lost executor does not force the
    plan that produced it to run again, and every reader sees the same rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
