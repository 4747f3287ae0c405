"""Command line: run one job over a folder of landed tables.

    python -m marketlens JOB DATA_DIR [--store DIR] [--out DIR] [--format parquet|csv]
                         [--master local[8]] [--show N] [--param NAME=VALUE ...]

Without ``--out`` the first rows are printed; with it the result is written
(Parquet by default). ``--store`` is passed to jobs that store tables;
``--param`` sets a job parameter such as ``min_year=2016`` or ``n=20``.
``python -m marketlens --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlens.jobs import JOBS
from marketlens.session import build_session


def _value(text: str):
    """A parameter value: int, float or boolean when it reads as one, else text."""
    lowered = text.lower()
    if lowered in ("true", "false"):
        return lowered == "true"
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--store", help="folder of stored tables, for jobs that store")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="a job parameter; repeat for several")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        width = max(map(len, JOBS))
        for name in sorted(JOBS):
            doc = (inspect.getdoc(JOBS[name]) or "").split("\n")[0]
            print(f"{name:<{width}}  {doc}".rstrip())
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; use --list")
    job = JOBS[args.job]
    spark = build_session(args.master)
    accepted = inspect.signature(job).parameters
    kwargs = {}
    if args.store and "store_dir" in accepted:
        kwargs["store_dir"] = args.store
    for item in args.param:
        name, _, text = item.partition("=")
        if name not in accepted or name in ("spark", "data_dir"):
            parser.error(f"{args.job} takes no parameter {name!r}")
        kwargs[name] = _value(text)
    result = job(spark, args.data_dir, **kwargs)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).option("escape", '"').csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
