"""Command line: run one named query over a folder of input tables.

    python -m rollcall QUERY TABLES_DIR [--out PATH] [--format parquet|csv] [--show N]
    python -m rollcall --list
"""

from __future__ import annotations

import argparse
import sys

from rollcall.catalog import all_queries
from rollcall.session import build_session
from rollcall.sources.csv import write_csv_report
from rollcall.sources.files import write_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rollcall", description="Run a rollcall query over a tables folder.")
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder with one <table>.parquet per input table")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    queries = all_queries()
    if args.list:
        print("\n".join(queries))
        return 0
    if not args.query or not args.tables_dir or args.query not in queries:
        parser.error("give a known query name and a tables folder (see --list)")
    spark = build_session(args.master)
    df = queries[args.query](spark, args.tables_dir)
    if args.out:
        if args.format == "csv":
            write_csv_report(df, args.out)
        else:
            write_table(df, args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
