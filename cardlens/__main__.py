"""Command line: list the jobs, or run one over a folder of tables.

    python -m cardlens list
    python -m cardlens run watch_list /data/cards --show 15
    python -m cardlens run snapshot_audit /data/cards --out /data/reports/audit --format csv
    python -m cardlens run snapshot_history_append /data/cards --target /lake/prices
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cardlens.jobs import jobs
from cardlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job over a folder of <table>.parquet files")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("--out", help="write the result here (the folder must not exist yet)")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    run.add_argument("--target", help="continue the history, log or snapshot table kept in this folder")
    run.add_argument("--master", default=None, help="Spark master; the session's default when omitted")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m cardlens list'")
    options = {"target": args.target} if args.target else {}
    if options and "target" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"job {args.job!r} keeps no table to continue")
    spark = build_session(args.master) if args.master else build_session()
    result = registry[args.job](spark, args.tables, **options)
    if args.out:
        if args.format == "csv":
            from cardlens.sources.files import export_csv
            export_csv(result, args.out)
        else:
            result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
