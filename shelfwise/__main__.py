"""Run one job from the command line.

    python -m shelfwise JOB RAW_DIR [--out PATH] [--show N] [--master URL]

JOB is any job function in ``shelfwise.plans`` (for example
``weekly_sales_inventory_fact`` or ``low_stock_alerts``). Without ``--out``
the first rows are shown; with it the result is written there as Parquet.
"""

from __future__ import annotations

import argparse

from shelfwise.plans import audits, customers, facts, ingest, profiles, quality, refresh, repair, schedule, stock
from shelfwise.session import build_session

MODULES = (facts, stock, customers, profiles, quality, audits, refresh, repair, schedule, ingest)


def find_job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="shelfwise")
    ap.add_argument("job")
    ap.add_argument("raw_dir")
    ap.add_argument("--out")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--master")
    args = ap.parse_args(argv)
    spark = build_session(f"shelfwise-{args.job}", args.master)
    df = find_job(args.job)(spark, args.raw_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
