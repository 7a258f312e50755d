"""Command line: run one named job over a folder of claims tables.

    python -m claimscope list
    python -m claimscope run monthly_performance --root /data/claims [--out /data/out/monthly] [--master local[8]]

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from claimscope.plans.catalog import JOBS
from claimscope.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one named job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--root", required=True, help="folder holding the tables as <name>.parquet")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--rows", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(args.master, f"claimscope-{args.job}")
    result = JOBS[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
