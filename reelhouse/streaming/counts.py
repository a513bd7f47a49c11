"""Per-domain and per-group counts kept current while user record lines arrive as a stream.

The stream applies the same line rules as the batch analyses
(``reelhouse.plans.users``) and keeps running totals in Spark's state store with
``groupBy(...).count()`` in update mode.  Every micro-batch publishes the rows
whose totals changed, under its batch id, through an idempotent ``foreachBatch``
sink; the counts table is read back as the latest published total per key,
starting from the newest snapshot written by ``compact_counts``.

Progress (source offsets and aggregation state) lives in the checkpoint
folder, so after a stop the query resumes where it left off: a batch that was
published but not committed is replayed with the same id and skipped by the
sink, and nothing is counted twice or lost.  State holds one row per key, and
each batch writes only the keys it touched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.plans.users import domain_lines, group_occurrences
from reelhouse.session import new_run_folder
from reelhouse.sources.tables import table_path
from reelhouse.streaming.sinks import published_batches, stream_path, write_batch_once


def read_line_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines (``value``) as a stream from Parquet files with a ``value`` column, or text files."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        return reader.text(stream_path(spark, path))
    return reader.schema("value string").parquet(stream_path(spark, path))


def _start(counts: DataFrame, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, table, batch_id)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_domain_counts(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping ``(domain, num_users)`` current in ``table``."""
    counts = domain_lines(lines).groupBy("domain").agg(F.count(F.lit(1)).alias("num_users"))
    return _start(counts, table, checkpoint, available_now)


def start_group_counts(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping ``(group_id, num_members)`` current in ``table``."""
    counts = group_occurrences(lines).groupBy("group_id").agg(F.count(F.lit(1)).alias("num_members"))
    return _start(counts, table, checkpoint, available_now)


def _counts_as_of(spark: SparkSession, table: str, key: str, value: str, value_type: str,
                  upto: int | None) -> DataFrame:
    root = table.rstrip("/")
    updates = spark.read.schema(f"{key} string, {value} {value_type}, batch_id bigint").parquet(root)
    if upto is not None:
        updates = updates.where(F.col("batch_id") <= upto)
    snapshots = [b for b in published_batches(spark, f"{root}/_snapshots") if upto is None or b <= upto]
    if snapshots:
        last = max(snapshots)
        snap = spark.read.schema(f"{key} string, {value} {value_type}").parquet(f"{root}/_snapshots/batch_id={last}")
        updates = updates.where(F.col("batch_id") > last).unionByName(
            snap.withColumn("batch_id", F.lit(last).cast("bigint"))
        )
    return updates.groupBy(key).agg(F.max_by(value, "batch_id").alias(value))


def read_counts(spark: SparkSession, table: str, key: str, value: str, value_type: str = "bigint") -> DataFrame:
    """The current counts: the newest snapshot, updated by the totals published after it.

    Every published batch holds the new totals of the keys it touched, so a key's
    current count is the one from the latest batch that touched it; a snapshot
    (``compact_counts``) stands in for all batches up to its own id.
    """
    return _counts_as_of(spark, table, key, value, value_type, upto=None)


def compact_counts(spark: SparkSession, table: str, key: str, value: str, value_type: str = "bigint") -> int | None:
    """Write the counts as of the latest published batch as a snapshot under that batch id; return the id.

    Readers then combine the snapshot with later batches only, so reading stays
    proportional to the number of keys rather than to the stream's history.
    Batches published while this runs are left for later readers; the
    published batches themselves are kept.
    """
    batches = published_batches(spark, table)
    if not batches:
        return None
    last = max(batches)
    current = _counts_as_of(spark, table, key, value, value_type, upto=last)
    write_batch_once(current, f"{table.rstrip('/')}/_snapshots", last)
    return last


def _run(spark: SparkSession, folder: str, job: str, start: Callable, key: str, value: str) -> DataFrame:
    run = new_run_folder(spark, job)
    lines = read_line_stream(spark, table_path(folder, "user_lines"))
    query = start(lines, f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return read_counts(spark, f"{run}/table", key, value)


def users_per_domain_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consume all user lines as a stream and return the per-domain counts table."""
    return _run(spark, folder, "users_per_domain_stream", start_domain_counts, "domain", "num_users")


def users_per_group_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consume all user lines as a stream and return the per-group counts table."""
    return _run(spark, folder, "users_per_group_stream", start_group_counts, "group_id", "num_members")
