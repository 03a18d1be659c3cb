"""Run one job from the command line and write its result.

    spark-submit pitboss/cli.py JOB BASE_DIR [OUTPUT] [--format parquet]
    python -m pitboss JOB BASE_DIR [OUTPUT]

Without OUTPUT the first rows are printed. `--list` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys


def job_names() -> list[str]:
    from pitboss import jobs
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pitboss", description="Run a pitboss job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?", help="folder holding one <table>.parquet per table")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing BASE_DIR")

    from pitboss import jobs
    from pitboss.session import build_session

    spark = build_session(app_name=f"pitboss-{args.job}")
    result = getattr(jobs, args.job)(spark, args.base_dir)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    sys.exit(main())
