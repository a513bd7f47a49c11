"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write (tab-separated results, quarantines, staged inserts, stream
checkpoints) put their files under the folder named by ``spark.checkpoint.dir``.
On a cluster that setting must name a shared, fault-tolerant folder (HDFS, S3,
ABFS ...); the jobs read it from the session.  Only a local-mode session with no
setting gets a private folder made here, which is what tests and laptops use.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "reelhouse") -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Order: the context's checkpoint folder, then the ``spark.checkpoint.dir``
    setting.  When neither is set and the master is local, a private folder is
    created and registered as the checkpoint folder; on a cluster an unset value
    is an error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder (hdfs://, s3a:// ...)")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the checkpoint root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/reelhouse-runs/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
