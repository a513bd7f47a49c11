"""The command line lists every job and runs one."""

from __future__ import annotations

from reelhouse.__main__ import jobs, main


def test_job_names():
    names = set(jobs())
    assert {"sql_frequent_winners", "doc_movies_by_year", "xml_movies_by_year", "xml_to_tables",
            "parse_movie_documents", "build_movie_documents", "users_per_domain", "insert_batch_stream",
            "costar_components", "select_stored_rows"} <= names
    assert not any(n.startswith(("doc__", "sql__", "xml__", "_")) for n in names)


def test_run_writes_result(spark, sf0001, scratch):
    out = f"{scratch}/winners"
    assert main(["run", "sql_frequent_winners", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_insert_command(spark, scratch, capsys):
    table = f"{scratch}/table"
    spark.createDataFrame([(1, "a  ", "x", 1.0)], "id bigint, code string, label string, score double").write.parquet(table)
    # Made-up insert requests: one new key, one clash with the stored key.
    spark.createDataFrame([(1, ["2", "b", "y", "2"]), (2, ["1", "c", "z", "3"])], "seq bigint, vals array<string>").write.parquet(
        f"{scratch}/batch"
    )
    assert main(["insert", table, f"{scratch}/batch", "--work", f"{scratch}/work"]) == 0
    assert "requests 2, accepted 1, rejected 1" in capsys.readouterr().out
    assert spark.read.parquet(table).count() == 2


def test_insert_command_with_another_layout(spark, scratch, capsys):
    table = f"{scratch}/people"
    spark.createDataFrame([("P1", 30)], "name string, age bigint").write.parquet(table)
    # Made-up insert requests: one new key, one clash with the stored key.
    spark.createDataFrame([(1, ["P2", "41"]), (2, ["P1", "5"])], "seq bigint, vals array<string>").write.parquet(f"{scratch}/batch")
    layout = ["--columns", "name VARCHAR(5), age INTEGER", "--key", "name"]
    assert main(["insert", table, f"{scratch}/batch", "--work", f"{scratch}/work", *layout]) == 0
    assert "requests 2, accepted 1, rejected 1" in capsys.readouterr().out
    assert sorted(map(tuple, spark.read.parquet(table).collect())) == [("P1", 30), ("P2", 41)]


def test_lines_reads_and_writes_the_callers_text(spark, scratch):
    with open(f"{scratch}/lines.txt", "w") as file:
        file.write("1,A,B,2000,a@x.y,g1\n2,A,B,1990,b@x.y,g1,g2\n3,A,B,1980,c@z,g2\n")
    assert main(["lines", "users_per_domain", f"{scratch}/lines.txt", f"{scratch}/domains"]) == 0
    assert sorted(row.value for row in spark.read.text(f"{scratch}/domains").collect()) == ["x.y\t2", "z\t1"]
    assert main(["lines", "users_youngest_domain", f"{scratch}/lines.txt", f"{scratch}/youngest"]) == 0
    assert [row.value for row in spark.read.text(f"{scratch}/youngest").collect()] == ["x.y\t29.0"]
    assert main(["lines", "group_profiles", f"{scratch}/lines.txt", f"{scratch}/groups"]) == 0
    assert spark.read.text(f"{scratch}/groups/text").count() == 2
