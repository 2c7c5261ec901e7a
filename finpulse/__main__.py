"""Command line: run one report over a data folder.

    python -m finpulse list
    python -m finpulse run card_monthly_pnl --data /path/to/tables [--show 20] [--out /path/result.parquet]

The session gets the settings of :func:`finpulse.session.cluster_conf` (AQE,
partition sizing, skew handling) wherever submit time left them unset; results
are printed or written as Parquet.
"""

from __future__ import annotations

import argparse

from finpulse.jobs.registry import JOBS
from finpulse.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="finpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="write the report as Parquet to this new path")
    run.add_argument("--input-bytes", type=int, help="total input size, to size shuffle partitions")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    spark = build_session(f"finpulse-{args.job}", input_bytes=args.input_bytes)
    df = JOBS[args.job](spark, args.data)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
