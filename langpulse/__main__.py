"""Run one job from the command line.

    python -m langpulse JOB RAW_ROOT [--out OUT] [--years 2007 2019] [--top-n 50] [--show N]
    spark-submit --py-files langpulse.zip langpulse/__main__.py refresh_all_reports RAW_ROOT --out OUT

``JOB`` is any public job of :mod:`langpulse.jobs`. Options a job does not take are ignored. The session
comes from the environment (``spark-submit`` or a local default), so cluster settings stay with the cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from langpulse import DEFAULT_TOP_N, DEFAULT_YEARS, jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and name not in jobs.HELPERS
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="langpulse", description="Run a langpulse job on a raw zone.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding the raw tables as <table>.parquet")
    parser.add_argument("--out", help="output zone (default: under spark.checkpoint.dir)")
    parser.add_argument("--previous", help="the saved repository panel of an earlier dump, to compare with")
    parser.add_argument("--year", type=int, help="the one year to replace in the stored tables")
    parser.add_argument("--years", nargs=2, type=int, default=list(DEFAULT_YEARS), metavar=("FIRST", "LAST"))
    parser.add_argument("--top-n", type=int, default=DEFAULT_TOP_N)
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print (0 for none)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"langpulse-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    options = {"out": args.out, "years": tuple(args.years), "n": args.top_n, "previous": args.previous, "year": args.year}
    result = fn(spark, args.root, **{k: v for k, v in options.items() if k in params})
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
