"""Session settings and shared run folders used by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: every stored timestamp is a UTC instant."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Tables written by a run and streaming checkpoints live below it, so that
    any executor and a restarted driver can reach them. Only a local session
    without the setting gets a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/tillroll/{label}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame) -> DataFrame:
    """The table, written once to the cluster's checkpoint folder.

    Later steps read the files instead of computing the table again, also
    after executors were lost.
    """
    shared_root(table.sparkSession)
    return table.checkpoint()
