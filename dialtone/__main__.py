"""Command line: ``python -m dialtone <job> --data DIR [--out PATH] [--show N]``.

Runs one job over the tables in ``DIR`` and writes the result as Parquet to
``PATH`` (or prints the first rows).  ``python -m dialtone --list`` names
the jobs.
"""

from __future__ import annotations

import argparse
import sys

from dialtone.jobs import catalogue
from dialtone.session import build_session


def main(argv: list[str] | None = None) -> int:
    jobs = catalogue()
    parser = argparse.ArgumentParser(prog="dialtone", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="JOB")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--data", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and work tables")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.data:
        parser.error("--data is required")
    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    result = jobs[args.job](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
