"""Command line: run one job over a data folder and show or save its result.

    spark-submit --py-files adfunnel.zip -m adfunnel daily_run /data/raw --day 20260309
    python -m adfunnel dm_customer_sources /data/raw --out /data/marts/customer_sources
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from adfunnel.jobs import analytics, detail, loads, marts, media, operators, reports, runs, streams
from adfunnel.session import configure

MODULES = (detail, marts, loads, runs, reports, media, analytics, streams, operators)


def job_table() -> dict:
    """Every public job function taking (spark, data_dir, ...)."""
    jobs = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = job_table()
    ap = argparse.ArgumentParser(prog="adfunnel", description="Run an adfunnel job over a folder of input tables.")
    ap.add_argument("job", choices=sorted(jobs))
    ap.add_argument("data_dir", help="folder holding session_log, customer_history and stage_codes")
    ap.add_argument("--day", help="day for daily_run (yyyyMMdd)")
    ap.add_argument("--begin", help="first day for backfills (yyyyMMdd)")
    ap.add_argument("--end", help="end day for backfills, excluded unless equal to --begin")
    ap.add_argument("--warehouse", help="folder of the tables that daily_run and backfill_days keep up to date")
    ap.add_argument("--out", help="write the result here as Parquet instead of showing it")
    args = ap.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"adfunnel-{args.job}").getOrCreate())
    kwargs = {}
    for opt in ("day", "begin", "end", "warehouse"):
        if getattr(args, opt) is not None:
            kwargs[opt] = getattr(args, opt)
    df = jobs[args.job](spark, args.data_dir, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
