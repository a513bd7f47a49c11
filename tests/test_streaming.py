"""Streaming counts: equal to the batch analyses, and exactly once across restarts."""

from __future__ import annotations

import os

import pytest

from reelhouse.plans import users as U
from reelhouse.streaming import counts as S
from tests.conftest import assert_same_bag, rows_of


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_stream_counts_equal_batch(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    lines = U._lines(spark, folder)
    assert_same_bag(rows_of(S.users_per_domain_stream_job(spark, folder)), rows_of(U.users_per_domain(lines)))
    assert_same_bag(rows_of(S.users_per_group_stream_job(spark, folder)), rows_of(U.users_per_group(lines)))


def _write_part(spark, lines, folder, name):
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.parquet(f"{folder}/{name}")


def test_restart_counts_each_line_once(spark, scratch):
    src = f"{scratch}/incoming"
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    # Made-up user records arriving in two files.
    first = ["1,A,A,1990,a@x.org,g1", "2,B,B,1990,b@x.org,g1,g2", "3,C,C,1990,c@y.org;1"]
    second = ["4,D,D,1990,d@x.org", "5,E,E,1990,e@y.org,g2", "5,E,E,1990,e@y.org,g2"]
    _write_part(spark, first, src, "part1")
    S.start_domain_counts(S.read_line_stream(spark, f"{src}/*"), table, ckpt).awaitTermination()
    _write_part(spark, second, src, "part2")
    S.start_domain_counts(S.read_line_stream(spark, f"{src}/*"), table, ckpt).awaitTermination()
    got = sorted(rows_of(S.read_counts(spark, table, "domain", "num_users")))
    assert got == [("x.org", 3), ("y.org", 3)]

    # Simulate a crash after the last batch was published but before it was committed.
    commits = sorted(int(f) for f in os.listdir(f"{ckpt}/commits") if f.isdigit())
    os.remove(f"{ckpt}/commits/{commits[-1]}")
    if os.path.exists(f"{ckpt}/commits/.{commits[-1]}.crc"):
        os.remove(f"{ckpt}/commits/.{commits[-1]}.crc")
    S.start_domain_counts(S.read_line_stream(spark, f"{src}/*"), table, ckpt).awaitTermination()
    assert sorted(rows_of(S.read_counts(spark, table, "domain", "num_users"))) == got


def test_group_stream_in_several_batches(spark, scratch):
    src = f"{scratch}/incoming"
    lines = ["1,A,A,1990,g1,,g1", "2,B,B,1990,a@b,g2;g9", "3,C,C,1990,g2"]
    for i, v in enumerate(lines):
        _write_part(spark, [v], src, f"p{i}")
    stream = S.read_line_stream(spark, f"{src}/*", max_files_per_trigger=1)
    S.start_group_counts(stream, f"{scratch}/t", f"{scratch}/c").awaitTermination()
    got = sorted(rows_of(S.read_counts(spark, f"{scratch}/t", "group_id", "num_members")))
    assert got == [("", 1), ("g1", 2), ("g2", 2)]


def test_text_file_stream(spark, scratch):
    src = f"{scratch}/lines"
    os.makedirs(src)
    # Made-up user records as a plain text file.
    with open(f"{src}/part-0.txt", "w", encoding="utf-8") as fh:
        fh.write("1,A,A,1990,a@x.org,g1\n2,B,B,1991,b@x.org\n3,C,C,1992,c@y.org;9\n")
    stream = S.read_line_stream(spark, src, fmt="text")
    S.start_domain_counts(stream, f"{scratch}/t", f"{scratch}/c").awaitTermination()
    assert sorted(rows_of(S.read_counts(spark, f"{scratch}/t", "domain", "num_users"))) == [("x.org", 2), ("y.org", 1)]


def test_compacted_counts_equal_full_history(spark, scratch):
    src = f"{scratch}/in"
    table, ckpt = f"{scratch}/t", f"{scratch}/c"
    # Made-up user records in three files, streamed one file per batch.
    parts = [["1,A,A,1990,a@x.org", "2,B,B,1990,b@y.org"], ["3,C,C,1990,c@x.org"], ["4,D,D,1990,d@z.org", "5,E,E,1990,e@x.org"]]
    _write_part(spark, parts[0], src, "p0")
    _write_part(spark, parts[1], src, "p1")
    S.start_domain_counts(S.read_line_stream(spark, f"{src}/*", max_files_per_trigger=1), table, ckpt).awaitTermination()
    assert S.compact_counts(spark, table, "domain", "num_users") == 1
    _write_part(spark, parts[2], src, "p2")
    S.start_domain_counts(S.read_line_stream(spark, f"{src}/*", max_files_per_trigger=1), table, ckpt).awaitTermination()
    got = sorted(rows_of(S.read_counts(spark, table, "domain", "num_users")))
    assert got == [("x.org", 3), ("y.org", 1), ("z.org", 1)]
    assert S.compact_counts(spark, table, "domain", "num_users") == 2
    assert sorted(rows_of(S.read_counts(spark, table, "domain", "num_users"))) == got
