"""Session helpers: UTC time zone and a shared work folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Post times are UTC instants; calendar-day and window logic assume a UTC session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (HDFS, S3, ...): executors may be lost and
    every intermediate table or checkpoint has to live on shared storage. Only a
    local-mode session without the setting gets a fresh local folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if base and not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    if not base:
        base = sc.getCheckpointDir()
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder on a cluster"
                )
            base = tempfile.mkdtemp(prefix="postlens-")
            spark.conf.set("spark.checkpoint.dir", base)
            sc.setCheckpointDir(base)
    return base.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/postlens/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df`` materialised by a reliable checkpoint under the shared folder (cuts its lineage)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
