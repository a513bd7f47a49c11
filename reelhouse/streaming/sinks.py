"""Exactly-once plumbing for ``foreachBatch`` sinks, and stream sources over table paths.

Structured Streaming replays a micro-batch whose commit was not recorded (the
process died between writing output and committing the batch).  The replay
has the same batch id and the same rows, so output written under the batch id
is idempotent if it appears atomically: each attempt writes to its own folder
under ``_attempts`` (ignored by readers because of the leading underscore) and
is then renamed to ``batch_id=<n>``; a batch whose folder already exists is
complete and is skipped.  A rename is atomic on HDFS and local disks; on object
stores use a committer that publishes a folder atomically.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a single file becomes a glob matching only itself."""
    p, fs = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        trimmed = path.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path


def write_batch_once(df: DataFrame, table: str, batch_id: int, fmt: str = "parquet") -> bool:
    """Publish ``df`` as ``<table>/batch_id=<batch_id>`` unless that batch is already published."""
    spark = df.sparkSession
    final = f"{table.rstrip('/')}/batch_id={batch_id}"
    if path_exists(spark, final):
        # Already published by an earlier attempt.  The batch must still run to
        # the end so that stateful operators commit their state for it.
        df.write.format("noop").mode("overwrite").save()
        return False
    attempt = f"{table.rstrip('/')}/_attempts/{batch_id}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").format(fmt).save(attempt)
    src, fs = _fs(spark, attempt)
    dst, _ = _fs(spark, final)
    if not fs.rename(src, dst):
        if path_exists(spark, final):
            return False
        raise OSError(f"could not publish {attempt} as {final}")
    return True


def published_batches(spark: SparkSession, table: str) -> list[int]:
    """Batch ids published under ``table`` (its ``batch_id=<n>`` folders)."""
    root, fs = _fs(spark, table)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)
