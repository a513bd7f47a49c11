"""Line-oriented text: raw user record lines in, ``key<TAB>value`` results out and back in.

The chained analyses hand their first result to the second stage through a
folder of tab-separated lines.  The second stage
reads only that folder and keeps lines with exactly two tab fields, so a
complete intermediate folder can be reused after a stop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet", column: str = "value") -> DataFrame:
    """Raw lines as a one-column ``value`` DataFrame, from text files or a Parquet column."""
    if fmt == "text":
        return spark.read.text(path, lineSep="\n")
    return spark.read.schema(f"{column} string").parquet(path).select(F.col(column).alias("value"))


def write_kv_text(df: DataFrame, key: str, value: str, path: str) -> str:
    """Write ``key<TAB>value`` lines to the folder ``path`` and return the folder that holds them.

    When a stopped run left ``path`` unfinished, its files stay as they are and
    the lines go to a new folder inside it, which ``finished_text`` finds.
    """
    target = f"{path.rstrip('/')}/attempt-{uuid.uuid4().hex}" if _glob(df.sparkSession, path) else path
    lines = df.select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value"))
    lines.write.mode("errorifexists").text(target, lineSep="\n")
    return target


def write_fields_text(df: DataFrame, path: str) -> None:
    """Write each row as one line of tab-separated fields to the new folder ``path``; a null is an empty field."""
    fields = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in df.columns]
    df.select(F.concat_ws("\t", *fields).alias("value")).write.mode("errorifexists").text(path, lineSep="\n")


def read_kv_text(spark: SparkSession, path: str, key: str, value: str, value_type: str) -> DataFrame:
    """Read ``key<TAB>value`` lines, skipping lines without exactly two tab fields or a bad value."""
    parts = F.split(F.col("value"), "\t", -1)
    typed = F.get(parts, 1).try_cast(value_type)
    return (
        spark.read.text(path, lineSep="\n")
        .where(F.size(parts) == 2)
        .select(F.get(parts, 0).alias(key), typed.alias(value))
        .where(F.col(value).isNotNull())
    )


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, on any file system that Spark can reach."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(status.getPath()) for status in fs.globStatus(path) or []]


def finished_text(spark: SparkSession, path: str) -> str | None:
    """The folder of a finished write to ``path``: ``path`` itself or an attempt inside it; None when there is none."""
    for place in (path.rstrip("/"), f"{path.rstrip('/')}/attempt-*"):
        for marker in _glob(spark, f"{place}/_SUCCESS"):
            return marker.rsplit("/", 1)[0]
    return None
