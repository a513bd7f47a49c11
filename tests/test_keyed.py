"""Keyed table: selection, validation and the never-overwrite insert."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.table_writes import TableSpec, insert_unique, validate_requests
from reelhouse.plans import keyed as K
from tests.conftest import assert_same_bag, duck_rows, rows_of


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_select_and_validate_match_sql(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same_bag(rows_of(K.select_stored_rows_job(spark, folder)), duck_rows(folder, K.SELECT_STORED_ROWS_SQL))
    assert_same_bag(rows_of(K.validate_insert_batch_job(spark, folder)), duck_rows(folder, K.VALIDATE_INSERT_BATCH_SQL))


def test_select_counts_rows(spark, sf001, scratch):
    table = spark.read.parquet(f"{sf001}/stored_rows.parquet")
    rows, n = K.select_and_count(spark, table, f"{scratch}/sel", "code", "AB ")
    assert n == rows.count() == table.where(F.col("code") == "AB ").count()
    _, n_all = K.select_and_count(spark, table, f"{scratch}/all")
    assert n_all == table.count()
    high = K.select_rows(table, where=F.col("score") > 50)
    assert high.count() == table.where("score > 50").count()
    assert "GreaterThan(score,50" in high._jdf.queryExecution().executedPlan().toString()


def test_validation_rules(spark):
    # Made-up insert requests, several deliberately malformed.
    batch = spark.createDataFrame([
        (1, ["2", "a", "abcdefghijklm", "1.5"]),
        (2, ["x", "a", "b", "1"]),
        (3, [None, "a", "b", "1"]),
        (4, ["5", "a", "b"]),
        (5, ["6", "abcd", None, None]),
        (6, ["7", "a", "b", "1,5"]),
        (7, ["-8", None, "b", "+2"]),
        (8, ["9", "a", "b", "3."]),
    ], "seq bigint, vals array<string>")
    got = {r.seq: tuple(r)[1:] for r in validate_requests(batch).collect()}
    assert got[1] == (2, "a  ", "abcdefghij", 1.5, None)
    assert got[2][-1] == "invalid_value" and got[2][:4] == (None, None, None, None)
    assert got[3][-1] == "null_key" and got[4][-1] == "wrong_arity"
    assert got[5] == (6, "abc", None, None, None)
    assert got[6][-1] == "invalid_value" and got[8][-1] == "invalid_value"
    assert got[7] == (-8, None, "b", 2.0, None)


def test_insert_never_overwrites_and_is_idempotent(spark, scratch):
    table = f"{scratch}/table"
    spark.createDataFrame([(1, "a  ", "x", 1.0)], "id bigint, code string, label string, score double").write.parquet(table)
    batch = spark.createDataFrame([
        (10, ["257", "b", "first", "2"]),
        (11, ["1", "c", "clash", "3"]),
        (12, ["257", "d", "second", "4"]),
        (13, [None, "e", "f", "5"]),
        (14, ["3", "f", "g"]),
    ], "seq bigint, vals array<string>")
    counts = insert_unique(spark, table, batch, f"{scratch}/stage1", f"{scratch}/q1")
    assert counts == {"requests": 5, "accepted": 1, "rejected": 4}
    assert sorted(rows_of(spark.read.parquet(table))) == [(1, "a  ", "x", 1.0), (257, "b  ", "first", 2.0)]
    reasons = sorted((r.seq, r.reason) for r in spark.read.parquet(f"{scratch}/q1").collect())
    assert reasons == [(11, "duplicate_key"), (12, "duplicate_key"), (13, "null_key"), (14, "wrong_arity")]
    again = insert_unique(spark, table, batch, f"{scratch}/stage2", f"{scratch}/q2")
    assert again["accepted"] == 0 and again["rejected"] == 5
    assert spark.read.parquet(table).count() == 2


def test_insert_on_shared_batch_keeps_first_seq(spark, sf001, scratch):
    table = f"{scratch}/stored"
    spark.read.parquet(f"{sf001}/stored_rows.parquet").write.parquet(table)
    batch = spark.read.parquet(f"{sf001}/insert_batch.parquet")
    counts = insert_unique(spark, table, batch, f"{scratch}/stage", f"{scratch}/q")
    assert counts["requests"] == batch.count()
    after = spark.read.parquet(table)
    assert after.count() == after.select("id").distinct().count()


def test_stopped_insert_resumes_in_its_folders(spark, scratch):
    table, folders = f"{scratch}/table", (f"{scratch}/stage", f"{scratch}/q")
    ddl = "id bigint, code string, label string, score double"
    spark.createDataFrame([(1, "a  ", "x", 1.0)], ddl).write.parquet(table)
    # Made-up insert requests.
    batch = spark.createDataFrame([(1, ["2", "b", "y", "2"]), (2, ["1", "c", "z", "3"])], "seq bigint, vals array<string>")
    first = insert_unique(spark, table, batch, *folders)
    assert insert_unique(spark, table, batch, *folders) == first == {"requests": 2, "accepted": 1, "rejected": 1}
    assert sorted(r.id for r in spark.read.parquet(table).collect()) == [1, 2]
    # A copy of the table as it was before the append: the kept decision is applied to it.
    lost = f"{scratch}/lost"
    spark.createDataFrame([(1, "a  ", "x", 1.0)], ddl).write.parquet(lost)
    insert_unique(spark, lost, batch, *folders)
    assert sorted(r.id for r in spark.read.parquet(lost).collect()) == [1, 2]


def test_insert_without_a_key_appends_every_valid_row(spark, scratch):
    table, spec = f"{scratch}/notes", TableSpec.of("n INTEGER, note VARCHAR(3)")
    spark.createDataFrame([(1, "old")], spec.ddl).write.parquet(table)
    # Made-up insert requests: a repeated value, a null, and one that is not a number.
    rows = [(1, ["1", "newer"]), (2, ["1", "new"]), (3, [None, None]), (4, ["x", "y"])]
    batch = spark.createDataFrame(rows, "seq bigint, vals array<string>")
    counts = insert_unique(spark, table, batch, f"{scratch}/stage", f"{scratch}/q", spec)
    assert counts == {"requests": 4, "accepted": 3, "rejected": 1}
    assert sorted(rows_of(spark.read.parquet(table)), key=str) == [(1, "new"), (1, "new"), (1, "old"), (None, None)]
    with pytest.raises(ValueError, match="no key"):
        insert_unique(spark, table, batch, f"{scratch}/stage", f"{scratch}/q", spec)


def test_layouts_are_read_strictly():
    assert TableSpec.of("id integer, code CHAR(3)", "id").ddl == "id bigint, code string"
    for columns, key in [("id BLOB", None), ("code CHAR", None), ("id INTEGER", "other")]:
        with pytest.raises(ValueError):
            TableSpec.of(columns, key)
