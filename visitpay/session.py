"""Spark session helpers and shared-folder resolution.

Jobs that write files (archives, tables, streaming checkpoints) need a folder
that every executor can reach.  On a cluster that is the shared folder named by
``spark.checkpoint.dir``; the helpers here read it from the running session and
never invent a machine-local one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "visitpay",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if the session has one."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback


def join_path(root: str, *parts: str) -> str:
    root = root.rstrip("/")
    return "/".join([root, *[p.strip("/") for p in parts if p]])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for code that opens local paths."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir \
        else join_path(data_dir, f"{name}.parquet")


def output_root(spark: SparkSession) -> str:
    """Default home of job outputs: the folder named by ``spark.checkpoint.dir``.

    A session that runs on this machine alone may leave it unset; outputs then go
    to the warehouse folder.  On a cluster that folder can be local to the driver,
    so a missing setting is an error there.
    """
    root = checkpoint_dir(spark)
    if root:
        return root
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return spark.conf.get("spark.sql.warehouse.dir")
    raise ValueError("set spark.checkpoint.dir to a folder that the driver and every "
                     "executor can reach, or name an output folder")


def job_output(spark: SparkSession, job: str, explicit: str | None = None) -> str:
    """Output folder of one run of ``job`` (fresh unless the caller names one)."""
    if explicit:
        return explicit.rstrip("/")
    return join_path(output_root(spark), "visitpay", f"{job}-{uuid.uuid4().hex[:12]}")
