"""Awards appended in batches: every valid line once, wherever an earlier run stopped."""

from __future__ import annotations

import pytest

from reelhouse.plans import awards
from reelhouse.plans.awards import AWARD_COLUMNS, append_award_documents
from reelhouse.sources.tables import TABLE_SCHEMAS
from reelhouse.streaming.sinks import write_batch_once
from tests.conftest import assert_same_bag, rows_of

# Made-up export lines, and the award each gives, if any.
LINES = {
    '{"year":1991,"type":"T","movie":{"id":"M1"},"person":{"id":"P1"}}': ("M1", "P1", "T", 1991),
    ' {"year":-1,"type":"","movie":{"id":" é"},"person":{"id":7}} ': (" é", None, "", -1),
    '{"year":"1991","type":"T","movie":{"id":"M1"}}': None,
    '{"year":3000000000,"type":"T","movie":{"id":"M1"}}': None,
    '{"year":1991.5,"type":"T","movie":{"id":"M1"}}': None,
    '{"year":1991,"type":"T","movie":"M1"}': None,
    '{"year":1991,"movie":{"id":"M1"}}': None,
    '{"year":1991,"type":"T","movie":{"id":"M1"}}]': None,
    '{"year":1991,"type":"T","movie":{"id":"M1"}': None,
    "": None,
}
STORED = [("M9", None, "T", 1990)]


def start(spark, table):
    write_batch_once(spark.createDataFrame(STORED, TABLE_SCHEMAS["oscar"]), table, 0)
    return spark.createDataFrame([(line,) for line in [*LINES, next(iter(LINES))]], "doc string").repartition(3)


def expected() -> list[tuple]:
    return STORED + [row for row in LINES.values() if row] + [next(iter(LINES.values()))]


def test_valid_lines_are_added_and_others_kept_apart(spark, scratch):
    lines = start(spark, f"{scratch}/oscar")
    assert_same_bag(rows_of(append_award_documents(lines, f"{scratch}/oscar", scratch, 1)), expected())
    rejected = [row.doc for row in spark.read.parquet(f"{scratch}/quarantine").collect()]
    assert sorted(rejected) == sorted(line for line, row in LINES.items() if row is None)
    assert spark.read.parquet(f"{scratch}/oscar").select(AWARD_COLUMNS).count() == len(expected())


@pytest.mark.parametrize("writes", [0, 1, 2, 3])
def test_a_stopped_load_runs_again(spark, scratch, monkeypatch, writes):
    lines = start(spark, f"{scratch}/oscar")
    done = []

    def stop_after(df, table, batch_id):
        if len(done) == writes:
            raise KeyboardInterrupt
        done.append(table)
        return write_batch_once(df, table, batch_id)

    with monkeypatch.context() as patch:
        patch.setattr(awards, "write_batch_once", stop_after)
        try:
            append_award_documents(lines, f"{scratch}/oscar", scratch, 1)
        except KeyboardInterrupt:
            pass
    assert_same_bag(rows_of(append_award_documents(lines, f"{scratch}/oscar", scratch, 1)), expected())
    assert_same_bag(rows_of(append_award_documents(lines.limit(0), f"{scratch}/oscar", scratch, 2)), expected())
