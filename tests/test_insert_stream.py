"""Streaming inserts: equal to the batch insert, late requests respected, exactly once on replay."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from reelhouse.operators.table_writes import decide_requests
from reelhouse.streaming import inserts as I
from tests.conftest import assert_same_bag, rows_of


def _batch_answer(spark, folder):
    stored = spark.read.parquet(f"{folder}/stored_rows.parquet")
    batch = spark.read.parquet(f"{folder}/insert_batch.parquet")
    accepted = decide_requests(stored, batch).where("reason IS NULL")
    return rows_of(stored.unionByName(accepted.select(*stored.columns)))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_stream_equals_batch(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    want = _batch_answer(spark, folder)
    got = I.insert_batch_stream_job(spark, folder)
    assert_same_bag(rows_of(got), want)


def _requests(spark, rows, folder, name):
    spark.createDataFrame(rows, "seq bigint, submitted_at timestamp, vals array<string>").coalesce(1).write.parquet(f"{folder}/{name}")


def test_late_requests_restarts_and_replays(spark, scratch):
    base = f"{scratch}/base"
    spark.createDataFrame([(1, "a  ", "x", 1.0)], "id bigint, code string, label string, score double").write.parquet(base)
    # Made-up requests and arrival times.
    t0 = dt.datetime(2026, 1, 1)
    src = f"{scratch}/in"
    _requests(spark, [(6, t0, ["7", "b", "loser", "2"]), (12, t0, ["8", "b", "loser", "2"]), (2, t0, ["1", "c", "stored", "3"])], src, "p0")
    ins = I.InsertStream(spark, base, f"{scratch}/out")

    def run():
        stream = I.read_request_stream(spark, f"{src}/*", max_files_per_trigger=1)
        ins.start(stream, f"{scratch}/ckpt").awaitTermination()
        return sorted(rows_of(ins.table_after()))

    assert run() == [(1, "a  ", "x", 1.0), (7, "b  ", "loser", 2.0), (8, "b  ", "loser", 2.0)]
    # Two days late exactly, and a week late, after the stream had stopped.
    _requests(spark, [(5, t0 + dt.timedelta(days=2), ["7", "d", "winner", "4"]), (13, t0, ["12\n", "e", "bad", "5"])], src, "p1")
    _requests(spark, [(9, t0 + dt.timedelta(days=7), ["8", "f", "winner", None])], src, "p2")
    table = [(1, "a  ", "x", 1.0), (7, "d  ", "winner", 4.0), (8, "f  ", "winner", None)]
    assert run() == table
    reasons = sorted((r.seq, r.reason) for r in ins.rejects().collect())
    assert reasons == [(2, "duplicate_key"), (6, "duplicate_key"), (12, "duplicate_key"), (13, "invalid_value")]

    last = max(int(f) for f in os.listdir(f"{scratch}/ckpt/commits") if f.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{scratch}/ckpt/commits/{name}"):
            os.remove(f"{scratch}/ckpt/commits/{name}")
    assert run() == table and ins.rejects().count() == 4
