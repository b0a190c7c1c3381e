"""Session settings and storage locations shared by every job."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC.

    Every timestamp in the feeds is a UTC instant, and calendar parts (hour,
    weekday, month) are defined on the UTC clock, so the session time zone must
    not follow the host's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local-mode session without either gets a private
    temporary folder, which is then also set as the checkpoint directory.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster"
        )
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="voltaic-ckpt-")
    spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def dataset_key(data_dir: str) -> str:
    """Short stable name for a folder of landed tables."""
    norm = os.path.abspath(data_dir).rstrip("/")
    return hashlib.sha1(norm.encode()).hexdigest()[:12]


def lake_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder holding the bronze/silver/gold tables a job writes for a dataset.

    ``spark.voltaic.lake.dir`` overrides the default, which lies under the
    shared checkpoint folder. Each job gets its own namespace so that jobs
    which each start from the landed tables do not see each other's appends.
    """
    base = spark.conf.get("spark.voltaic.lake.dir", None)
    if not base:
        base = checkpoint_root(spark) + "/voltaic-lake"
    return f"{base.rstrip('/')}/{dataset_key(data_dir)}/{job}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a reader of it.

    Used before multi-pass statistics so that the upstream plan runs once;
    the reliable checkpoint also survives the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
