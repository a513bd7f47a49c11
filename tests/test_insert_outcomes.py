"""Daily outcomes of streamed insert requests: equal to SQL, and exact for late, repeated and replayed batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from reelhouse.streaming.insert_outcomes import INSERT_OUTCOMES_BY_DAY_SQL, InsertOutcomes, insert_outcomes_by_day_job
from reelhouse.streaming.inserts import read_request_stream
from tests.conftest import assert_same_bag, duck_rows, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    found = rows_of(insert_outcomes_by_day_job(spark, path))
    assert_same_bag(found, duck_rows(path, INSERT_OUTCOMES_BY_DAY_SQL))


def test_late_requests_move_outcomes_between_days(spark, scratch):
    base = f"{scratch}/base"
    spark.createDataFrame([(1, "a  ", "x", 1.0)], "id bigint, code string, label string, score double").write.parquet(base)
    outcomes = InsertOutcomes(spark, base, f"{scratch}/out")
    days = [dt.date(2026, 1, day) for day in (1, 2, 3)]

    def arrive(batch_id, *requests):
        """Made-up requests: sequence number, day, key."""
        rows = [(seq, dt.datetime(2026, 1, day, 12), [key, "b", "c", None]) for seq, day, key in requests]
        outcomes.process(spark.createDataFrame(rows, "seq bigint, submitted_at timestamp, vals array<string>"), batch_id)
        return sorted(rows_of(outcomes.counts()))

    first = [(days[1], "accepted", 1), (days[1], "duplicate_key", 2), (days[1], "null_key", 1)]
    assert arrive(0, (10, 2, "7"), (11, 2, "07"), (12, 2, "1"), (13, 2, None)) == first
    late = [(days[0], "accepted", 1), (days[1], "duplicate_key", 3), (days[1], "null_key", 1)]
    assert arrive(1, (5, 1, "7")) == late
    assert arrive(1, (5, 1, "7")) == late  # replayed after a stop
    last = [*late, (days[2], "accepted", 1), (days[2], "duplicate_key", 1), (days[2], "invalid_value", 1)]
    assert arrive(2, (6, 3, "7"), (20, 3, "8"), (21, 3, "8\n")) == last


def test_a_restarted_stream_goes_on(spark, scratch):
    base, source = f"{scratch}/base", f"{scratch}/in"
    spark.createDataFrame([], "id bigint, code string, label string, score double").write.parquet(base)
    outcomes = InsertOutcomes(spark, base, f"{scratch}/out")
    for part in range(3):
        rows = [(10 - part, dt.datetime(2026, 1, 1 + part, 12), ["7", "b", "c", "1"])]
        spark.createDataFrame(rows, "seq bigint, submitted_at timestamp, vals array<string>").write.parquet(f"{source}/{part}")
        stream = read_request_stream(spark, f"{source}/*", max_files_per_trigger=1)
        outcomes.start(stream, f"{scratch}/checkpoint").awaitTermination()
    expected = [(dt.date(2026, 1, 1), "duplicate_key", 1), (dt.date(2026, 1, 2), "duplicate_key", 1), (dt.date(2026, 1, 3), "accepted", 1)]
    assert sorted(rows_of(outcomes.counts())) == expected
