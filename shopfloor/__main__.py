"""Command line: ``python -m shopfloor list`` or
``python -m shopfloor run QUERY --data DIR [--out PATH] [--show N]``."""

from __future__ import annotations

import argparse

from shopfloor.plans.registry import QUERIES
from shopfloor.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopfloor")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query over a folder of store tables")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", help="Spark master, e.g. local[8]; leave unset under spark-submit")
    run.add_argument("--cluster", action="store_true", help="use the large-store session settings")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name in sorted(QUERIES):
            doc = (QUERIES[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return
    spark = build_session(args.master, cluster=args.cluster)
    df = QUERIES[args.query](spark, args.data)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
