"""Apply insert requests to the keyed table as they arrive, never overwriting a key.

Per key, the valid request with the smallest sequence number wins unless the key
is already stored, however late it arrives.  Each micro-batch therefore only
publishes what it saw, and the winners follow from all batches together:

* ``first``: for each key, the batch's valid request with the smallest sequence
  number, found with a grouped ``min_by`` that combines before the shuffle;
* ``valid``: the sequence numbers and values of all valid requests;
* ``invalid``: requests that fail validation, with the reason.

Every output is published under the batch id with ``write_batch_once`` and depends
on the batch's rows alone, so a batch replayed after a stop publishes nothing
twice.  Source offsets are kept in the stream's checkpoint, so a stream can be
stopped, given more files and started again at any time.  The table is the base
table plus, for each key not in it, the smallest of its ``first`` requests
(``InsertStream.table_after``); the base table is never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.operators.table_writes import STORED_ROWS_SPEC, TableSpec, validate_requests
from reelhouse.session import new_run_folder
from reelhouse.sources.tables import TABLE_SCHEMAS, table_path
from reelhouse.streaming.sinks import path_exists, stream_path, write_batch_once

REQUEST_SCHEMA = "seq bigint, vals array<string>"


class InsertStream:
    """Folders and rules of one streaming insert into a base table."""

    def __init__(self, spark: SparkSession, base_table: str, out: str, spec: TableSpec = STORED_ROWS_SPEC):
        self.spark = spark
        self.base_table = base_table
        self.out = out.rstrip("/")
        self.spec = spec

    def _published(self, name: str, schema: str) -> DataFrame:
        """All batches of one output."""
        if not path_exists(self.spark, f"{self.out}/{name}"):
            return self.spark.createDataFrame([], schema)
        logged = self.spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{self.out}/{name}")
        return logged.drop("batch_id")

    def _smallest(self, requests: DataFrame) -> DataFrame:
        """Each key's request with the smallest sequence number."""
        whole = F.struct("seq", *self.spec.names)
        return requests.groupBy(self.spec.key).agg(F.min_by(whole, "seq").alias("first")).select("first.*")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch: validate its requests and publish them."""
        checked = validate_requests(batch, self.spec, "vals", keep=("seq", "vals")).persist()
        valid = checked.where(F.col("reason").isNull())
        invalid = checked.where(F.col("reason").isNotNull())
        write_batch_once(invalid.select("seq", "vals", "reason"), f"{self.out}/invalid", batch_id)
        write_batch_once(valid.select("seq", "vals"), f"{self.out}/valid", batch_id)
        write_batch_once(self._smallest(valid), f"{self.out}/first", batch_id)
        checked.unpersist()

    def start(self, requests: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def accepted(self) -> DataFrame:
        """The winning request of every key that the base table does not have."""
        base = self.spark.read.schema(self.spec.ddl).parquet(self.base_table)
        firsts = self._smallest(self._published("first", f"seq bigint, {self.spec.ddl}"))
        return firsts.join(base.select(self.spec.key), self.spec.key, "left_anti")

    def table_after(self) -> DataFrame:
        """The keyed table: base rows plus every accepted request."""
        base = self.spark.read.schema(self.spec.ddl).parquet(self.base_table)
        return base.unionByName(self.accepted().select(*self.spec.names))

    def rejects(self) -> DataFrame:
        """Every rejected request with its reason (invalid ones and duplicate keys)."""
        lost = self._published("valid", REQUEST_SCHEMA).join(self.accepted().select("seq"), "seq", "left_anti")
        invalid = self._published("invalid", f"{REQUEST_SCHEMA}, reason string")
        return invalid.unionByName(lost.select("seq", "vals", F.lit("duplicate_key").alias("reason")))


def read_request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TABLE_SCHEMAS["insert_batch"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def insert_batch_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``insert_batch`` into ``stored_rows`` (read-only base plus accepted log); return the table."""
    run = new_run_folder(spark, "insert_batch_stream")
    inserts = InsertStream(spark, table_path(folder, "stored_rows"), f"{run}/output")
    query = inserts.start(read_request_stream(spark, table_path(folder, "insert_batch")), f"{run}/checkpoint")
    query.awaitTermination()
    inserts.rejects().write.parquet(f"{run}/quarantine")
    return inserts.table_after()
