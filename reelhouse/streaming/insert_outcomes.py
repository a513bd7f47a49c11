"""Daily numbers of accepted and rejected insert requests, kept current while requests arrive.

A request's outcome is the reason for which it fails validation, ``duplicate_key``
when its key is stored already or a valid request with a smaller sequence number
has it too, and else ``accepted``.  A late request can therefore turn an accepted
one of another day into a duplicate.

Each micro-batch publishes two small outputs under its batch id:

* ``changes``: by how much it changes the number of requests of a day and outcome;
* ``winners``: the request that now holds each key for which the batch brought a
  smaller sequence number.

Both follow from the batch and from the winners of earlier batches, so a batch
replayed after a stop publishes the same, once.  The counts are the sums of the
changes, a few rows a batch, however many requests there were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.operators.table_writes import STORED_ROWS_SPEC, TableSpec, validate_requests
from reelhouse.session import new_run_folder
from reelhouse.sources.tables import table_path
from reelhouse.streaming.inserts import read_request_stream
from reelhouse.streaming.sinks import path_exists, write_batch_once

MICROS_PER_DAY = 86_400_000_000


def utc_date(time: Column) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / MICROS_PER_DAY).cast("int"))


class InsertOutcomes:
    """Folders and rules of the counts for one table that requests are inserted into."""

    def __init__(self, spark: SparkSession, base_table: str, out: str, spec: TableSpec = STORED_ROWS_SPEC):
        self.spark = spark
        self.base_table = base_table
        self.out = out.rstrip("/")
        self.spec = spec

    def _published(self, name: str, schema: str) -> DataFrame:
        schema = f"{schema}, batch_id bigint"
        if not path_exists(self.spark, f"{self.out}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.out}/{name}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch's changes and winners."""
        dated = batch.select("seq", "vals", utc_date(F.col("submitted_at")).alias("day"))
        checked = validate_requests(dated, self.spec, "vals", keep=("seq", "day"))
        checked = checked.select("seq", "day", F.col(self.spec.key).alias("key"), "reason").persist()
        stored = self.spark.read.schema(self.spec.ddl).parquet(self.base_table).select(F.col(self.spec.key).alias("key"))

        def first(requests: DataFrame) -> DataFrame:
            return requests.groupBy("key").agg(F.min(F.struct("seq", "day")).alias("first"))

        new = first(checked.where(F.col("reason").isNull())).join(stored, "key", "left_anti")
        before = self._published("winners", "key bigint, seq bigint, day date").where(F.col("batch_id") < batch_id)
        old = first(before.join(new, "key", "left_semi")).withColumnRenamed("first", "old")
        moved = new.join(old, "key", "left").where(F.col("old").isNull() | (F.col("first.seq") < F.col("old.seq"))).persist()

        def change(day: str, outcome: str, by: int) -> Column:
            return F.struct(F.col(day).alias("day"), F.lit(outcome).alias("outcome"), F.lit(by).alias("change"))

        # Every valid request counts as a duplicate until it holds its key.
        arrived = checked.select("day", F.coalesce("reason", F.lit("duplicate_key")).alias("outcome"), F.lit(1).alias("change"))
        gained = F.array(change("first.day", "accepted", 1), change("first.day", "duplicate_key", -1))
        lost = F.array(change("old.day", "accepted", -1), change("old.day", "duplicate_key", 1))
        switched = moved.select(F.inline(F.when(F.col("old").isNull(), gained).otherwise(F.concat(gained, lost))))
        changes = arrived.unionByName(switched).groupBy("day", "outcome").agg(F.sum("change").alias("change"))
        write_batch_once(changes.where("change <> 0"), f"{self.out}/changes", batch_id)
        write_batch_once(moved.select("key", "first.*"), f"{self.out}/winners", batch_id)
        moved.unpersist()
        checked.unpersist()

    def start(self, requests: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def counts(self) -> DataFrame:
        """``(day, outcome, num_requests)`` after all batches published so far."""
        changes = self._published("changes", "day date, outcome string, change bigint")
        return changes.groupBy("day", "outcome").agg(F.sum("change").alias("num_requests")).where("num_requests <> 0")


def insert_outcomes_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each day's insert requests were accepted or rejected, and why."""
    run = new_run_folder(spark, "insert_outcomes_by_day")
    outcomes = InsertOutcomes(spark, table_path(folder, "stored_rows"), f"{run}/output")
    requests = read_request_stream(spark, table_path(folder, "insert_batch"))
    outcomes.start(requests, f"{run}/checkpoint").awaitTermination()
    return outcomes.counts()


INSERT_OUTCOMES_BY_DAY_SQL = r"""
WITH r AS (
  SELECT seq, CAST(make_timestamp(epoch_us(submitted_at)) AS DATE) AS day,
         CASE WHEN len(vals) <> 4 THEN 'wrong_arity' WHEN vals[1] IS NULL THEN 'null_key'
              WHEN NOT regexp_full_match(vals[1], '-?[0-9]{1,18}')
                OR NOT coalesce(regexp_full_match(vals[4], '[+-]?[0-9]+(\.[0-9]+)?'), true) THEN 'invalid_value' END AS reason,
         CASE WHEN reason IS NULL THEN CAST(vals[1] AS BIGINT) END AS key
  FROM insert_batch),
o AS (
  SELECT day, CASE WHEN reason IS NOT NULL THEN reason
                   WHEN key IN (SELECT id FROM stored_rows) OR seq > min(seq) OVER (PARTITION BY key) THEN 'duplicate_key'
                   ELSE 'accepted' END AS outcome
  FROM r)
SELECT day, outcome, count(*) AS num_requests FROM o GROUP BY day, outcome
"""
