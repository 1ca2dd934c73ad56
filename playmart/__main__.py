"""Command line: run one job over a source folder.

    python -m playmart JOB SOURCE_FOLDER [--show N] [--out PATH] [--master URL]
    python -m playmart --list

The exit status is 1 when a quality rule or a step of the job failed, so that
a scheduler stops there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.ml import jobs as ml_jobs
from playmart.plans import jobs, publish, report_jobs
from playmart.quality import gates
from playmart.session import build_session
from playmart.streaming import jobs as stream_jobs


def registry() -> dict:
    """Every runnable job by name."""
    out = {}
    for module in (jobs, publish, report_jobs, gates, stream_jobs, ml_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            returns = getattr(fn, "__annotations__", {}).get("return")
            if code and code.co_varnames[:2] == ("spark", "source_root") and returns in ("DataFrame", DataFrame):
                out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="playmart")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source", nargs="?")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--out", help="also write the result as Parquet here")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    known = registry()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.source:
        parser.error(f"unknown job {args.job!r} or missing source folder")
    spark = build_session(master=args.master)
    result = known[args.job](spark, args.source)
    verdict = next((c for c in ("passed", "status") if c in result.columns), None)
    if verdict:
        result = result.cache()
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    elif not args.out:
        result.write.format("noop").mode("overwrite").save()
    if verdict and result.where(F.col(verdict).cast("string").isin("false", "failed")).limit(1).count():
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
