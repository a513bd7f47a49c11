"""Command line: list the jobs, or run one against a folder of tables.

    python -m reelhouse list
    python -m reelhouse run sql_frequent_winners /data/movies --show 20
    python -m reelhouse run users_per_domain /data/movies --out /data/results/domains
    python -m reelhouse lines users_per_domain /data/users.txt /data/results/domains-text
    python -m reelhouse insert /data/stored_rows /data/requests --work /data/insert-runs/2026-01-05

``run`` starts a session from the environment (``spark-submit`` settings apply;
without a master it runs locally), runs the job, and either shows the first
rows or writes the result as Parquet to ``--out`` (which must not exist).
``lines`` runs an analysis of user record lines on the caller's own text files
and writes tab-separated text to a new folder.
``insert`` appends a Parquet batch of ``(seq, vals)`` requests to the keyed
Parquet table (id, code CHAR(3), label VARCHAR(10), score), never overwriting
a key; decisions are staged and rejects quarantined under ``--work``, and a
stopped insert resumes when run again with the same folder.  ``--columns`` and
``--key`` describe a table of another layout, with or without a key.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    from reelhouse.plans import catalog, costars, documents, keyed, relational, user_profiles, users, xml_database, xml_queries
    from reelhouse.streaming import counts, inserts

    table: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    prefixed = {relational: "sql_", documents: "doc_", xml_queries: "xml_"}
    for module in (relational, documents, xml_queries, xml_database, users, user_profiles, keyed, catalog, costars, counts, inserts):
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_") and callable(getattr(module, name)):
                base = name[: -len("_job")]
                if module in prefixed and not base.startswith(("parse_", "build_", "xml_to_")):
                    base = prefixed[module] + base
                table[base] = getattr(module, name)
    return dict(sorted(table.items()))


def line_jobs() -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Analyses that read raw user record lines from text files."""
    from reelhouse.plans import users

    return {
        "users_per_domain": users.users_per_domain,
        "users_avg_age_by_domain": users.avg_age_by_domain,
        "users_youngest_domain": lambda lines: users.youngest_domain(users.avg_age_by_domain(lines)),
        "users_per_group": users.users_per_group,
        "users_largest_group": lambda lines: users.largest_group(users.users_per_group(lines)),
        "users_most_groups": users.most_groups,
    }


def run_lines(job: str, source: str, target: str) -> None:
    from reelhouse.plans.user_profiles import profile_groups
    from reelhouse.sources.text import read_lines, write_fields_text

    spark = SparkSession.builder.appName(f"reelhouse-{job}").getOrCreate()
    lines = read_lines(spark, source, fmt="text")
    if job == "group_profiles":
        profile_groups(lines, target)
    else:
        write_fields_text(line_jobs()[job](lines), target)


def describe(fn: Callable) -> str:
    """First docstring line of a job, or of the query function it runs."""
    doc = fn.__doc__
    if not doc:
        module = sys.modules.get(fn.__module__)
        inner = getattr(module, fn.__name__[: -len("_job")], None) if fn.__name__.endswith("_job") else None
        doc = getattr(inner, "__doc__", None)
    lines = (doc or "").strip().splitlines()
    return lines[0] if lines else ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelhouse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet files")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    text = sub.add_parser("lines", help="analyse text files of raw user record lines")
    text.add_argument("job", choices=[*line_jobs(), "group_profiles"])
    text.add_argument("source", help="text files, one record a line")
    text.add_argument("target", help="new folder for the tab-separated result; group_profiles also puts its tables there")
    ins = sub.add_parser("insert", help="append insert requests to a keyed Parquet table")
    ins.add_argument("table", help="the keyed Parquet table to append to")
    ins.add_argument("batch", help="Parquet requests with seq and vals columns")
    ins.add_argument("--work", required=True, help="folder of this insert, for staged rows and the quarantine")
    ins.add_argument("--columns", help="the table's layout, such as 'id INTEGER, name VARCHAR(20)'")
    ins.add_argument("--key", help="the key column of --columns; without it every valid row is appended")
    args = parser.parse_args(argv)

    if args.command == "lines":
        run_lines(args.job, args.source, args.target)
        return 0

    if args.command == "insert":
        from reelhouse.operators.table_writes import STORED_ROWS_SPEC, TableSpec, insert_unique

        if args.key and not args.columns:
            parser.error("--key needs --columns")
        spec = TableSpec.of(args.columns, args.key) if args.columns else STORED_ROWS_SPEC
        spark = SparkSession.builder.appName("reelhouse-insert").getOrCreate()
        batch = spark.read.parquet(args.batch)
        counts = insert_unique(spark, args.table, batch, f"{args.work}/staging", f"{args.work}/quarantine", spec)
        print(f"requests {counts['requests']}, accepted {counts['accepted']}, rejected {counts['rejected']}")
        return 0

    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            print(f"{name:36s} {describe(fn)}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    builder = SparkSession.builder.appName(f"reelhouse-{args.job}")
    spark = builder.getOrCreate()
    result = table[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
