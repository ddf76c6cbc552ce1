"""Session settings the jobs rely on, and the shared work folder.

* Trip times are wall-clock text without a zone; every job pins the session
  time zone to UTC so a parsed day is the calendar day written in the data.
* Jobs that write (exports, serving tables, stream checkpoints) write below the
  cluster's shared checkpoint folder, ``spark.checkpoint.dir``. On a local
  session where it is unset, a fresh folder is created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local session without one, a new folder is made and registered as the
    checkpoint folder. On a cluster it must be configured: a machine-local
    folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF) or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tripgraph-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tripgraph/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Plain file-system path of a ``file:`` URI (for Python-side reads in tests)."""
    return path[len("file:"):] if path.startswith("file:") else path


def build_session(app: str = "tripgraph", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and partition counts from real sizes and
    splits skewed join partitions; the time zone is UTC.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark
