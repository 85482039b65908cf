"""Command line: ``python -m kinderlens <job> <table_root> [--as-of DATE] [--out-root DIR] [--show]``.

Without ``--show`` the result is written as Parquet to ``--output`` (or only
computed, through Spark's no-op sink, when no output is given).
"""

from __future__ import annotations

import argparse
import inspect

from kinderlens import jobs
from kinderlens.session import build_session


def _runnable(fn) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    return (
        [p.name for p in params[:2]] == ["spark", "root"]
        and all(p.default is not inspect.Parameter.empty for p in params[2:])
    )


def _job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_") and _runnable(fn)
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kinderlens")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("root", help="folder holding the exported tables")
    parser.add_argument("--as-of", help="run date YYYY-MM-DD (default: latest filed log day)")
    parser.add_argument("--dates", help="comma-separated run dates, for monthly_report_backfill")
    parser.add_argument("--out-root", help="folder of published snapshots")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--show", action="store_true", help="print the result instead of writing it")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.dates and "dates" in params:
        kwargs["dates"] = [d.strip() for d in args.dates.split(",") if d.strip()]
    if args.out_root and "out_root" in params:
        kwargs["out_root"] = args.out_root
    df = fn(spark, args.root, **kwargs)
    if args.show:
        df.show(200, truncate=False)
    elif args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
